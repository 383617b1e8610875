"""Combine the harmonised sources into one series.

Two rules exist. The level-4 series keeps, per flow and cell, the largest of
the sources' sums (``consolidate``); the level-6 series takes, per flow, year
and reporter, the rows of one source by precedence (``prefer_source``).

``source_maximum`` fuses roll-up and maximum: from the stacked, mapped
records of all sources it computes each source's cell sum as a conditional
sum and takes the greatest, in one aggregation. Records shuffle once, after
map-side partial aggregation, instead of once per source and again for the
maximum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeweave.functions import heading
from tradeweave.schemas import CELL_KEY, FACT_COLUMNS

SOURCES = ("hs92", "sitc1", "sitc2")
# Order in which the level-6 series takes a source: converted SITC Rev.2
# first, then SITC Rev.1, then the HS 1992 records.
LEVEL6_PRECEDENCE = ("sitc2", "sitc1", "hs92")
# Era order of the alternative cut-over series.
CUTOVER_PRECEDENCE = ("hs92", "sitc2", "sitc1")


def stack_sources(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union the frames by name, tagging each row with its source."""
    tagged = [df.withColumn("source", F.lit(name)) for name, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def greatest_of(cols: Sequence[Column]) -> Column:
    """``greatest`` that also accepts a single column; NULLs are skipped."""
    return cols[0] if len(cols) == 1 else F.greatest(*cols)


def source_sum(source: str, extra: Column | None = None) -> Column:
    """Sum of a source's values in the group; NULL if the source has no row.

    Missing values count 0 so that a cell with rows but no value still
    exists with sum 0.
    """
    condition = F.col("source") == source
    if extra is not None:
        condition = condition & extra
    return F.sum(F.when(condition, F.coalesce(F.col("trade_value_usd"), F.lit(0.0))))


def source_maximum(
    mapped: DataFrame,
    sources: Sequence[str] = SOURCES,
    digits: int | None = 4,
) -> DataFrame:
    """Per flow and cell, the largest of the sources' sums, from record rows.

    ``mapped`` holds records of all sources with HS codes and a ``source``
    column. Codes are cut to ``digits`` characters (whole codes with None).
    A source without rows in a cell does not take part.
    """
    code = heading("commodity_code", digits) if digits else F.col("commodity_code")
    level = digits or 6
    sums = [source_sum(s).alias(f"_sum_{s}") for s in sources]
    return (
        mapped.groupBy(
            "trade_flow", "year", "reporter_iso", "partner_iso", code.alias("commodity_code")
        )
        .agg(*sums)
        .select(
            F.lit(level).alias("aggregate_level"),
            *CELL_KEY,
            greatest_of([F.col(f"_sum_{s}") for s in sources]).alias("trade_value_usd"),
        )
    )


def consolidate(headings: DataFrame, level: int = 4) -> DataFrame:
    """Largest value per flow and cell over stacked per-source cell rows.

    The year is part of the cell. The result does not depend on the order of
    the sources and consolidating it again changes nothing.
    """
    return (
        headings.groupBy(*CELL_KEY)
        .agg(F.max("trade_value_usd").alias("trade_value_usd"))
        .select(F.lit(level).alias("aggregate_level"), *CELL_KEY, "trade_value_usd")
    )


def prefer_source(
    frames: Mapping[str, DataFrame],
    precedence: Sequence[str] = LEVEL6_PRECEDENCE,
    keep_source: bool = False,
    presence: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Per flow, year and reporter, all rows of the first source present there.

    Rows pass as they are (repeats and NULL values kept). The winning rank
    per (flow, year, reporter) is an aggregate bounded by that key space, one row
    per key. It is broadcast: adaptive execution would learn its size only after all
    rows had been shuffled for the join.
    ``presence`` may give, per source, a cheaper frame with the same
    (flow, year, reporter) keys as its rows (such as the unconverted detail
    slice), so the rank does not recompute conversions.
    """
    ranked = stack_sources({name: frames[name] for name in precedence if name in frames})
    rank = F.array_position(F.array(*[F.lit(s) for s in precedence]), F.col("source"))
    ranked = ranked.withColumn("_rank", rank.cast("int"))
    group = ["trade_flow", "year", "reporter_iso"]
    keys = ranked
    if presence is not None:
        keys = stack_sources(
            {n: presence[n].select(*group) for n in precedence if n in frames}
        ).withColumn("_rank", rank.cast("int"))
    best = keys.groupBy(*group).agg(F.min("_rank").alias("_rank"))
    chosen = ranked.join(F.broadcast(best), [*group, "_rank"]).drop("_rank")
    cols = [*FACT_COLUMNS, "source"] if keep_source else FACT_COLUMNS
    return chosen.select(*cols)
