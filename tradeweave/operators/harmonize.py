"""Harmonise raw records to HS 1992: crosswalks, detail slice, conversion, roll-up.

Conversion keeps the record grain (a narrow map through two small lookup
joins) until the first aggregation, so a source reaches its 6-digit or
4-digit cells with a single shuffle, and partial aggregation runs before it.

The crosswalks come from the fixed correlation table: their size is bounded
by its distinct codes and does not grow with the records. They are not
hinted; Spark's size check (``spark.sql.autoBroadcastJoinThreshold``, fed by
the file statistics of the lookup) broadcasts them, and would fall back to a
shuffle join for a lookup above the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeweave.functions import heading, nan_to_null, sum_or_zero
from tradeweave.schemas import CELL_KEY, FACT_COLUMNS

# Finest level reported by each source and the years it covers.
DETAIL_LEVEL = {"hs92": 6, "sitc1": 5, "sitc2": 5}
SOURCE_YEARS = {"hs92": (1988, 2020), "sitc1": (1962, 2020), "sitc2": (1976, 2020)}

# HS code given to records whose code has no HS 1992 counterpart.
UNMAPPED_CODE = "999999"
WORLD = "wld"


def build_crosswalk(correlation: DataFrame, source: str, target: str) -> DataFrame:
    """One target per distinct source code: the smallest non-NULL one.

    A NULL source code is a key of its own; a code whose rows all lack a
    target maps to NULL. ``min`` skips NULLs and compares strings by code
    point, so the choice does not depend on row order.
    """
    return correlation.groupBy(source).agg(F.min(target).alias(target))


def select_detail(
    raw: DataFrame,
    level: int,
    years: tuple[int, int],
    world: str = WORLD,
) -> DataFrame:
    """Finest-level records of a year window, without world or NULL partners.

    The level, year and partner predicates reach the Parquet scan (partition
    pruning on hive layouts, pushed filters otherwise). All flows pass; NaN
    values become NULL.
    """
    first, last = years
    return raw.where(
        (F.col("aggregate_level") == level)
        & F.col("year").between(first, last)
        & F.col("partner_iso").isNotNull()
        & (F.col("partner_iso") != world)
    ).select(
        *FACT_COLUMNS[:-1],
        nan_to_null("trade_value_usd").alias("trade_value_usd"),
    )


def source_detail(raw: DataFrame, source: str) -> DataFrame:
    """The detail slice of one source with its own level and years."""
    return select_detail(raw, DETAIL_LEVEL[source], SOURCE_YEARS[source])


def map_codes(
    facts: DataFrame,
    hops: Sequence[tuple[DataFrame, str, str]],
    match_nulls: bool = True,
    unmapped: str = UNMAPPED_CODE,
) -> DataFrame:
    """Replace each record's code by following crosswalk hops, record by record.

    ``hops`` lists ``(crosswalk, source_column, target_column)``; the first
    hop looks up ``commodity_code``, each later one the previous target.
    With ``match_nulls`` a NULL code matches a crosswalk's NULL key, so an
    unknown SITC Rev.1 code takes the HS code of the correlation rows without
    a SITC Rev.2 code. A code with no result becomes ``unmapped``. Output
    keeps the record grain and adds ``source_code`` (the original code).
    """
    df = facts.withColumn("source_code", F.col("commodity_code"))
    current = "commodity_code"
    for i, (crosswalk, source, target) in enumerate(hops):
        key, value = f"_hop{i}_key", f"_hop{i}_value"
        lookup = crosswalk.select(F.col(source).alias(key), F.col(target).alias(value))
        condition = (
            F.col(current).eqNullSafe(F.col(key))
            if match_nulls
            else F.col(current) == F.col(key)
        )
        df = df.join(lookup, condition, "left").drop(key)
        if current != "commodity_code":
            df = df.drop(current)
        current = value
    return df.withColumn("commodity_code", F.coalesce(F.col(current), F.lit(unmapped))).drop(
        current
    )


def aggregate_cells(facts: DataFrame, level: int, digits: int | None = None) -> DataFrame:
    """Sum values per flow and cell, optionally truncating codes first.

    NULL values are skipped and a cell whose values are all missing sums to
    0. With ``digits`` the code is cut to its first ``digits`` characters
    (shorter codes stay whole, NULL stays NULL), which is the roll-up.
    """
    code = heading("commodity_code", digits) if digits else F.col("commodity_code")
    return (
        facts.groupBy(
            "trade_flow", "year", "reporter_iso", "partner_iso", code.alias("commodity_code")
        )
        .agg(sum_or_zero("trade_value_usd").alias("trade_value_usd"))
        .select(F.lit(level).alias("aggregate_level"), *CELL_KEY, "trade_value_usd")
    )


def rollup_codes(facts: DataFrame, digits: int = 4) -> DataFrame:
    """Roll 6-digit rows up to ``digits``-character headings; 999999 becomes 9999."""
    return aggregate_cells(facts, level=digits, digits=digits)


def sitc_hops(
    correlation: DataFrame, source: str, match_nulls: bool = True
) -> list[tuple[DataFrame, str, str]]:
    """Crosswalk hops from a SITC revision to HS 1992.

    SITC Rev.2 takes one hop; SITC Rev.1 goes through SITC Rev.2 first,
    although the table also links it to HS directly (``crosswalk_route_diff``
    lists the codes where the two routes disagree).
    Without ``match_nulls`` the NULL keys are dropped from the crosswalks.
    """
    to_hs92 = build_crosswalk(correlation, "sitc2", "hs92")
    if not match_nulls:
        to_hs92 = to_hs92.where(F.col("sitc2").isNotNull())
    if source == "sitc2":
        return [(to_hs92, "sitc2", "hs92")]
    if source == "sitc1":
        to_sitc2 = build_crosswalk(correlation, "sitc1", "sitc2")
        if not match_nulls:
            to_sitc2 = to_sitc2.where(F.col("sitc1").isNotNull())
        return [(to_sitc2, "sitc1", "sitc2"), (to_hs92, "sitc2", "hs92")]
    raise ValueError(f"no conversion for source {source!r}")


def mapped_detail(
    raw: DataFrame,
    source: str,
    correlation: DataFrame | None = None,
    match_nulls: bool = True,
) -> DataFrame:
    """A source's detail records with HS 1992 codes, still one row per record.

    HS 1992 records pass unchanged; SITC records are looked up through
    ``sitc_hops``. ``source_code`` keeps the code as reported.
    """
    detail = source_detail(raw, source)
    if source == "hs92":
        return detail.withColumn("source_code", F.col("commodity_code"))
    if correlation is None:
        raise ValueError("SITC conversion needs the correlation table")
    return map_codes(detail, sitc_hops(correlation, source, match_nulls), match_nulls)


def convert_codes(
    raw: DataFrame,
    source: str,
    correlation: DataFrame,
    match_nulls: bool = True,
) -> DataFrame:
    """Converted level-6 HS rows of a SITC source, summed per flow and cell.

    Colliding records add up, so the total value equals the detail total.
    """
    mapped = mapped_detail(raw, source, correlation, match_nulls)
    return aggregate_cells(mapped, level=6)


def mapping_report(converted: DataFrame, source: str, unmapped: str = UNMAPPED_CODE) -> DataFrame:
    """Per year: converted rows with a NULL code, and rows and value sent to ``unmapped``."""
    is_unmapped = F.col("commodity_code") == unmapped
    return converted.groupBy("year").agg(
        F.count_if(F.col("commodity_code").isNull()).alias("null_codes"),
        F.count_if(is_unmapped).alias("sentinel_rows"),
        F.coalesce(
            F.sum(F.when(is_unmapped, F.col("trade_value_usd"))), F.lit(0.0)
        ).alias("sentinel_value"),
    ).select(F.lit(source).alias("source"), "year", "null_codes", "sentinel_rows", "sentinel_value")


def fail_on_null_codes(report: DataFrame) -> DataFrame:
    """The report with an in-plan assertion: evaluating it fails on a NULL code."""
    return report.withColumn(
        "null_codes",
        F.when(
            F.col("null_codes") > 0,
            F.raise_error(F.concat(F.lit("converted codes left NULL in "), F.col("source"))),
        ).otherwise(F.col("null_codes")),
    )


def check_mapped(report: DataFrame) -> None:
    """Raise before any write if a converted code is NULL."""
    bad = report.where(F.col("null_codes") > 0).select("source", "year").limit(5).collect()
    if bad:
        raise ValueError(f"converted codes left NULL: {[tuple(r) for r in bad]}")
