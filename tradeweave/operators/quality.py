"""Data-quality checks on raw records, lookups and the harmonised series.

Every check is an aggregation (with map-side partial aggregation) or a
narrow tagging pass; none gathers a group into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeweave.functions import nan_to_null
from tradeweave.operators.harmonize import DETAIL_LEVEL, UNMAPPED_CODE, build_crosswalk
from tradeweave.operators.series import source_sum
from tradeweave.schemas import FACT_COLUMNS

FLOW_NAMES = ("export", "import", "re-export", "re-import")
RAW_CELL = ["aggregate_level", "trade_flow", "year", "reporter_iso", "partner_iso", "commodity_code"]


# ---------------------------------------------------------------- lookups


def lookup_checks(
    correlation: DataFrame,
    product_codes: DataFrame,
    names: DataFrame,
    palette: DataFrame,
    communities: DataFrame,
) -> DataFrame:
    """One row per lookup check with its violation count and whether it is fatal.

    ``communities`` lists the distinct community codes the palette must
    cover (NULL counting as one).
    """
    repeated_codes = (
        product_codes.groupBy("classification", "code").count().where(F.col("count") > 1)
    ).agg(F.count(F.lit(1)).alias("v"))
    repeated_names = (
        names.groupBy("hs").count().where(F.col("count") > 1)
    ).agg(F.count(F.lit(1)).alias("v"))

    def bad(col: str, digits: int) -> Column:
        return F.col(col).isNotNull() & ~F.col(col).rlike(f"^[0-9]{{{digits}}}$")

    bad_codes = correlation.agg(
        F.count_if(bad("sitc1", 5) | bad("sitc2", 5) | bad("hs92", 6)).alias("v")
    )
    repeated_rows = (
        correlation.groupBy("sitc1", "sitc2", "hs92")
        .count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v"))
    )
    bad_colours = palette.agg(F.count_if(~F.col("color").rlike("^#[0-9a-f]{6}$")).alias("v"))
    gap = (
        communities.select(F.lit(1).alias("_c"), F.lit(0).alias("_p"))
        .unionByName(palette.select(F.lit(0).alias("_c"), F.lit(1).alias("_p")))
        .agg(F.abs(F.sum("_c") - F.sum("_p")).alias("v"))
    )
    checks = [
        ("product_codes_repeated_keys", repeated_codes, True),
        ("hs_names_repeated_keys", repeated_names, True),
        ("correlation_bad_codes", bad_codes, False),
        ("correlation_repeated_rows", repeated_rows, False),
        ("palette_bad_colors", bad_colours, False),
        ("palette_community_gap", gap, True),
    ]
    out = None
    for name, df, fatal in checks:
        row = df.select(
            F.lit(name).alias("check"),
            F.col("v").cast("bigint").alias("violations"),
            (F.lit(fatal) & (F.col("v") > 0)).alias("fatal"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def require_lookups(checks: DataFrame) -> None:
    """Stop the run when a fatal lookup check fails."""
    failed = checks.where(F.col("fatal")).collect()
    if failed:
        raise ValueError(f"lookup checks failed: {[(r.check, r.violations) for r in failed]}")


# ---------------------------------------------------------------- raw records


def quarantine_reason(raw: DataFrame) -> DataFrame:
    """Tag each record with the first reason it cannot be used, NULL if clean."""
    code, level = F.col("commodity_code"), F.col("aggregate_level")
    partner, value = F.col("partner_iso"), F.col("trade_value_usd")
    well_formed = ((code == "TOTAL") & (level == 0)) | (
        code.rlike("^[0-9]+$") & (F.length(code) == level)
    )
    reason = (
        F.when(~F.col("trade_flow").isin(*FLOW_NAMES) | F.col("trade_flow").isNull(), "bad_flow")
        .when(code.isNull(), "null_code")
        .when(~well_formed, "bad_code")
        .when(partner.isNull(), "null_partner")
        .when(partner != F.lower(partner), "upper_partner")
        .when(F.isnan(value) | (value < 0), "bad_value")
    )
    return raw.withColumn("reason", reason)


def quality_profile(raw: DataFrame, source: str) -> DataFrame:
    """Per year: row counts and counts of each kind of dirty row.

    Identical rows are first grouped (NULL equal to NULL, NaN to NaN), so
    the repeat count is rows minus groups and every other count weighs a
    group by its size.
    """
    grouped = raw.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    partner, code, value = F.col("partner_iso"), F.col("commodity_code"), F.col("trade_value_usd")

    def weighted(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("bigint")

    return grouped.groupBy("year").agg(
        F.lit(source).alias("source"),
        F.sum(n).cast("bigint").alias("rows"),
        weighted(F.col("aggregate_level") == DETAIL_LEVEL[source]).alias("detail_rows"),
        weighted(partner == "wld").alias("world_partner"),
        weighted(partner.isNull()).alias("null_partner"),
        weighted(partner.isNotNull() & (partner != F.lower(partner))).alias("upper_partner"),
        weighted(code.isNull()).alias("null_code"),
        weighted(value.isNull()).alias("null_value"),
        weighted(F.isnan(value)).alias("nan_value"),
        weighted(value == 0).alias("zero_value"),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    ).select(
        "source",
        "year",
        "rows",
        "detail_rows",
        "world_partner",
        "null_partner",
        "upper_partner",
        "null_code",
        "null_value",
        "nan_value",
        "zero_value",
        "repeated_rows",
    )


def duplicate_cells(tagged: DataFrame) -> DataFrame:
    """Raw cells reported more than once, with row count and value spread.

    Few cells repeat. Counting a cell's rows in place leaves only those for the
    aggregation, so records shuffle once and no task holds all its cells in memory.
    """
    value = nan_to_null("trade_value_usd")
    cell = ["source", *RAW_CELL]
    return (
        tagged.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*cell)))
        .where(F.col("_n") >= 2)
        .groupBy(*cell)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def level_reconciliation(raw: DataFrame, years: tuple[int, int] = (1988, 2020)) -> DataFrame:
    """Reporter-filed 4-digit totals against the sums of their 6-digit rows.

    Records are dealt by cell before they are added up, so a task holds the cells of
    its share only, not all cells that a stretch of the input happens to have.
    """
    level = F.col("aggregate_level")
    rows = raw.where(
        F.col("year").between(*years)
        & F.col("partner_iso").isNotNull()
        & (F.col("partner_iso") != "wld")
        & F.col("commodity_code").isNotNull()
        & level.isin(4, 6)
    )
    cell = F.when(level == 4, F.col("commodity_code")).otherwise(
        F.substring("commodity_code", 1, 4)
    )
    value = nan_to_null("trade_value_usd")
    key = ["trade_flow", "year", "reporter_iso", "partner_iso", "commodity_code"]

    def level_sum(lv: int) -> Column:
        return F.when(
            F.count_if(level == lv) > 0,
            F.coalesce(F.sum(F.when(level == lv, value)), F.lit(0.0)),
        )

    return (
        rows.withColumn("commodity_code", cell)
        .repartition(*key)
        .groupBy(*key)
        .agg(level_sum(4).alias("reported"), level_sum(6).alias("summed"))
        .withColumn("diff", F.col("summed") - F.col("reported"))
    )


def world_partner_reconciliation(
    raw: DataFrame, years: tuple[int, int] = (1988, 2020)
) -> DataFrame:
    """World-partner figures against the sum over individual partners."""
    partner = F.col("partner_iso")
    is_world = partner == "wld"
    is_partner = partner.isNotNull() & (partner != "wld")
    rows = raw.where(
        (F.col("aggregate_level") == 6)
        & F.col("year").between(*years)
        & F.col("commodity_code").isNotNull()
        & partner.isNotNull()
    )
    value = nan_to_null("trade_value_usd")

    def part_sum(condition: Column) -> Column:
        return F.when(
            F.count_if(condition) > 0, F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0))
        )

    return (
        rows.groupBy("trade_flow", "year", "reporter_iso", "commodity_code")
        .agg(part_sum(is_world).alias("world"), part_sum(is_partner).alias("partners"))
        .withColumn("gap", F.col("world") - F.col("partners"))
    )


# ---------------------------------------------------------------- crosswalks


def crosswalk_conflicts(correlation: DataFrame) -> DataFrame:
    """Source codes linked to two or more distinct targets, with the one chosen."""
    out = None
    for mapping, source, target in (("sitc1_sitc2", "sitc1", "sitc2"), ("sitc2_hs92", "sitc2", "hs92")):
        df = (
            correlation.groupBy(source)
            .agg(
                F.count_distinct(target).alias("targets"),
                F.min(target).alias("chosen"),
                F.max(F.col(target).isNull()).alias("has_null_target"),
            )
            .where(F.col("targets") >= 2)
            .select(
                F.lit(mapping).alias("mapping"),
                F.col(source).alias("source_code"),
                "targets",
                "chosen",
                "has_null_target",
            )
        )
        out = df if out is None else out.unionByName(df)
    return out


def crosswalk_route_diff(correlation: DataFrame) -> DataFrame:
    """SITC Rev.1 codes whose route through Rev.2 and direct link disagree."""
    to_sitc2 = build_crosswalk(correlation, "sitc1", "sitc2")
    to_hs92 = build_crosswalk(correlation, "sitc2", "hs92").select(
        F.col("sitc2").alias("_k"), F.col("hs92").alias("via_sitc2")
    )
    direct = correlation.groupBy(F.col("sitc1").alias("_s1")).agg(F.min("hs92").alias("direct"))
    via = to_sitc2.join(to_hs92, F.col("sitc2").eqNullSafe(F.col("_k")), "left")
    return (
        via.join(direct, F.col("sitc1").eqNullSafe(F.col("_s1")), "left")
        .where(~F.col("via_sitc2").eqNullSafe(F.col("direct")))
        .select("sitc1", "via_sitc2", "direct")
    )


def unmapped_codes(mapped: DataFrame, unmapped: str = UNMAPPED_CODE) -> DataFrame:
    """Original codes whose records land on the unmapped code, per source."""
    return (
        mapped.where(F.col("commodity_code") == unmapped)
        .groupBy("source", F.col("source_code").alias("commodity_code"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum("trade_value_usd"), F.lit(0.0)).alias("trade_value_usd"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


# ---------------------------------------------------------------- series


def _cell_sums(mapped: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Per level-4 cell, each source's heading sum (NULL where absent)."""
    return mapped.groupBy(
        "trade_flow",
        "year",
        "reporter_iso",
        "partner_iso",
        F.substring("commodity_code", 1, 4).alias("commodity_code"),
    ).agg(*[source_sum(s).alias(s) for s in sources])


def source_coverage(mapped: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Per flow, year and reporter: cells per source and consolidated cells."""
    sums = _cell_sums(mapped, sources)
    counts = [F.count_if(F.col(s).isNotNull()).alias(f"{s}_cells") for s in sources]
    out = sums.groupBy("trade_flow", "year", "reporter_iso").agg(
        *counts, F.count(F.lit(1)).alias("consolidated_cells")
    )
    n_sources = sum((F.col(f"{s}_cells") > 0).cast("int") for s in sources)
    return out.withColumn("sources", n_sources)


def source_winner_share(mapped: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Per year and source: cells present, cells where it gave the maximum, value won."""
    sums = _cell_sums(mapped, sources).withColumn(
        "_max", F.greatest(*[F.col(s) for s in sources])
    )
    stacked = sums.select(
        "year",
        "_max",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("source"), F.col(s).alias("value")) for s in sources])
        ).alias("_s"),
    ).where(F.col("_s.value").isNotNull())
    won = F.col("_s.value") == F.col("_max")
    return stacked.groupBy("year", F.col("_s.source").alias("source")).agg(
        F.count(F.lit(1)).alias("cells_present"),
        F.count_if(won).alias("cells_won"),
        F.coalesce(F.sum(F.when(won, F.col("_max"))), F.lit(0.0)).alias("value_won"),
    )


def value_conservation(
    detail: DataFrame, level6: DataFrame, level4: DataFrame, rel: float = 1e-9
) -> DataFrame:
    """Per source, year and flow: detail, level-6 and level-4 totals and whether they agree.

    Each input carries ``source``; evaluating the result fails if any row
    is not conserved.
    """
    key = ["source", "year", "trade_flow"]

    def total(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*key).agg(F.coalesce(F.sum("trade_value_usd"), F.lit(0.0)).alias(name))

    joined = (
        total(detail, "detail_total")
        .join(total(level6, "level6_total"), key, "left")
        .join(total(level4, "level4_total"), key, "left")
    )

    def close(a: str, b: str) -> Column:
        scale = F.greatest(F.abs(F.col(a)), F.abs(F.col(b)), F.lit(1.0))
        return F.coalesce(F.abs(F.col(a) - F.col(b)) <= F.lit(rel) * scale, F.lit(False))

    conserved = close("detail_total", "level6_total") & close("detail_total", "level4_total")
    return joined.withColumn(
        "conserved",
        F.when(conserved, F.lit(True)).otherwise(
            F.raise_error(F.lit("value not conserved by conversion or roll-up"))
        ),
    )


def stack_raw(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Raw tables tagged by source, the tag first."""
    out = None
    for name, df in frames.items():
        tagged = df.select(F.lit(name).alias("source"), *FACT_COLUMNS)
        out = tagged if out is None else out.unionByName(tagged)
    return out

