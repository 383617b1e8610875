"""Approximate summaries: distinct counts, quantiles and heavy hitters.

Quantiles use Greenwald-Khanna summaries and distinct counts can use
HyperLogLog++ sketches; both merge map-side, so a group's rows are never
gathered.
Heavy-hitter shares are exact: a grouped sum with partial aggregation is as
cheap as a sketch here, and exact shares are well inside any tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys, column: str, rsd: float | None = None) -> DataFrame:
    """Distinct ``column`` values per key.

    With ``rsd`` a HyperLogLog++ estimate; by default the exact count, which
    Spark runs as a two-phase aggregation (distinct pairs first, de-duplicated
    map-side). For a column with a small, fixed value space such as partner
    countries that costs no more than a sketch, and small counts stay exact,
    where a single register collision would already be a 20% error.
    """
    count = (
        F.approx_count_distinct(column, rsd) if rsd is not None else F.count_distinct(column)
    )
    return df.groupBy(*keys).agg(count.cast("double").alias("partners_estimate"))


def approx_quantiles(
    cells: DataFrame, key: str, value: str, accuracy: int = 10000
) -> DataFrame:
    """Exact count and approximate median and 90th percentile of ``value`` per key."""
    quantiles = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return (
        cells.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_cells"), quantiles.alias("_q"))
        .select(key, "n_cells", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def heavy_hitters(
    rows: DataFrame, group: str, item: str, value: str, threshold: float = 0.01
) -> DataFrame:
    """Items carrying at least ``threshold`` of their group's total, with their share."""
    sums = rows.groupBy(group, item).agg(F.sum(value).alias("_v"))
    totals = sums.groupBy(group).agg(F.sum("_v").alias("_total"))
    return (
        sums.join(totals, group)
        .select(group, item, (F.col("_v") / F.col("_total")).alias("share_estimate"))
        .where(F.col("share_estimate") >= threshold)
    )
