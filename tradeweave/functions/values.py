"""Value and code helpers as native Column expressions.

Trade values follow one convention throughout: NaN is a missing value, a sum
over a group whose values are all missing is 0, and a difference that would
go negative is floored at 0 after both sides have been filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(value: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    col = F.col(value) if isinstance(value, str) else value
    return F.when(F.isnan(col), F.lit(None).cast(T.DoubleType())).otherwise(col)


def na_to_zero(value: Column | str) -> Column:
    """NULL and NaN become 0."""
    col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(nan_to_null(col), F.lit(0.0))


def zero_to_null(value: Column | str) -> Column:
    """0 (also -0.0) and NaN become NULL; other values are kept."""
    col = F.col(value) if isinstance(value, str) else value
    return F.when(F.isnan(col) | (col == 0), F.lit(None).cast(T.DoubleType())).otherwise(
        col
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum that skips NULLs and gives 0 for a group with no value."""
    col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(col), F.lit(0.0))


def clamped_difference(a: Column, b: Column) -> Column:
    """``max(a - b, 0)`` with missing operands read as 0.

    Both sides are filled before the subtraction: ``greatest`` skips NULLs,
    so an unfilled ``greatest(a - NULL, 0)`` would turn every flow without a
    re-flow into 0.
    """
    return F.greatest(na_to_zero(a) - na_to_zero(b), F.lit(0.0))


def heading(code: Column | str, digits: int = 4) -> Column:
    """The first ``digits`` characters of a code; shorter codes stay whole."""
    col = F.col(code) if isinstance(code, str) else code
    return F.substring(col, 1, digits)


def strip_key_prefix(value: Column | str) -> Column:
    """Drop everything up to the last ``=``: ``year=2015`` becomes ``2015``."""
    col = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(col, ".*=", "")


def clean_columns(df: DataFrame) -> DataFrame:
    """Apply the column conventions by type over a whole table.

    String columns lose any ``key=`` prefix left by hive-style paths, and
    floating-point columns turn NaN into NULL.
    """
    replacements = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            replacements[field.name] = strip_key_prefix(field.name)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            replacements[field.name] = nan_to_null(field.name)
    return df.withColumns(replacements) if replacements else df
