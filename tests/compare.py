"""Multiset comparison of a Spark result with a DuckDB result.

Rows are compared as multisets: both sides are sorted with a key that
tolerates NULLs, then compared value by value, floats within a relative
tolerance, NaN equal to NaN and NULL equal to NULL.
"""

from __future__ import annotations

import math


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key_part(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, (int, float)):
        return (2, float(value), "")
    return (3, str(value))


def _sort_key(row):
    return tuple(_key_part(v) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (
            isinstance(a, tuple)
            and isinstance(b, tuple)
            and len(a) == len(b)
            and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
        )
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row count: spark {len(a)} != sql {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_) or not all(_close(x, y, rel, abs_tol) for x, y in zip(ra, re_)):
            raise AssertionError(f"row {i} differs:\n  spark {ra}\n  sql   {re_}")


def check_against_sql(df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> int:
    """Compare a Spark DataFrame with SQL run on DuckDB; returns the row count."""
    cursor = con.execute(sql)
    sql_columns = [d[0] for d in cursor.description]
    expected = cursor.fetchall()
    assert df.columns == sql_columns, f"columns: spark {df.columns} != sql {sql_columns}"
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, rel, abs_tol)
    return len(actual)
