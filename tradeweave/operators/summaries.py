"""Roll-ups of the bilateral table.

Each roll-up is derived from its smallest parent: ``yrp`` and ``yrc`` from
``yrpc``, ``yr`` from ``yrp`` and ``yc`` from ``yrc``, so the larger tables
are aggregated once and the coarse ones read already reduced rows. Sums run
with map-side partial aggregation, so a large reporter never meets its rows
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("trade_value_usd_exp", "trade_value_usd_imp")

ROLLUP_KEYS = {
    "yrp": ("year", "reporter_iso", "partner_iso"),
    "yrc": ("year", "reporter_iso", "commodity_code"),
    "yr": ("year", "reporter_iso"),
    "yc": ("year", "commodity_code"),
}


def summarize(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum both measures per key; a NULL key value is a group of its own."""
    return df.groupBy(*keys).agg(
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in MEASURES]
    )


def rollups(yrpc: DataFrame) -> dict[str, DataFrame]:
    """The four roll-ups of ``yrpc``, each from its smallest parent."""
    yrp = summarize(yrpc, ROLLUP_KEYS["yrp"])
    yrc = summarize(yrpc, ROLLUP_KEYS["yrc"])
    return {
        "yrp": yrp,
        "yrc": yrc,
        "yr": summarize(yrp, ROLLUP_KEYS["yr"]),
        "yc": summarize(yrc, ROLLUP_KEYS["yc"]),
    }


def summary_grouping_sets(yrpc: DataFrame) -> DataFrame:
    """All four roll-ups in one table, tagged by grouping; absent keys are NULL."""
    columns = ["year", "reporter_iso", "partner_iso", "commodity_code"]
    frames = []
    for name, df in rollups(yrpc).items():
        frames.append(
            df.select(
                F.lit(name).alias("grouping"),
                *[
                    F.col(c) if c in ROLLUP_KEYS[name] else F.lit(None).cast("string").alias(c)
                    for c in columns
                ],
                *MEASURES,
            )
        )
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def summarize_by(yrc: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Totals per year, reporter and a dimension attribute of the heading.

    ``dimension`` maps ``commodity_code`` to ``key`` and must be unique on
    the code. Headings it lacks fall into a NULL group. The dimension is a
    fixed code list; Spark broadcasts it through its size check.
    """
    joined = yrc.join(dimension.select("commodity_code", key), "commodity_code", "left")
    return summarize(joined, ["year", "reporter_iso", key])
