"""Published queries: each takes ``(spark, root)`` and returns a lazy DataFrame.

``root`` is the folder holding the raw tables (``hs92_trade``,
``sitc1_trade``, ``sitc2_trade``) and the lookups. Queries that describe the
bilateral tables use the HS 1992 records alone as the series ("stand-in
series": detail rows summed to headings); the ``*_all_sources`` and job
queries use the consolidated three-source series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeweave.functions import zero_to_null
from tradeweave.operators import flows, harmonize, indicators, quality, series, sketches, summaries
from tradeweave import schemas
from tradeweave.operators import network
from tradeweave.plans import jobs
from tradeweave.streaming import incremental
from tradeweave.schemas import CELL_KEY, FACT_COLUMNS
from tradeweave.session import run_dir
from tradeweave.sources import RAW_TABLES, TradeTables, load_tables, read_partitioned, table_path, write_partitioned, write_single_file

# ---------------------------------------------------------------- building blocks


def mapped_sources(
    t: TradeTables, sources=series.SOURCES, match_nulls: bool = True
) -> DataFrame:
    """Detail records of the given sources with HS 1992 codes and a source tag."""
    corr = t.product_correlation
    return series.stack_sources(
        {s: harmonize.mapped_detail(t.raw(s), s, corr, match_nulls) for s in sources}
    )


def stand_in_flows(t: TradeTables) -> DataFrame:
    """Flows per bilateral heading cell of the HS 1992 records alone."""
    return flows.pivot_flows_by_source(mapped_sources(t, ["hs92"]), ["hs92"])


def consolidated_flows(t: TradeTables) -> DataFrame:
    """Flows per bilateral heading cell of the consolidated three-source series."""
    return flows.pivot_flows_by_source(mapped_sources(t))


def stored(spark: SparkSession, df: DataFrame, name: str, layout: list[str] | None = None) -> DataFrame:
    """Write a table below the shared folder and read it back.

    It is partitioned by ``layout``; without one it is a dimension, written as a single file.
    """
    path = f"{run_dir(spark, name)}/{name}"
    if layout:
        write_partitioned(df, path, layout, overwrite="static")
    else:
        write_single_file(df, path)
    return read_partitioned(spark, path, df.schema)


def stand_in_yrpc(t: TradeTables) -> DataFrame:
    return flows.bilateral_table(stand_in_flows(t))


def stand_in_rollups(t: TradeTables) -> dict[str, DataFrame]:
    return summaries.rollups(stand_in_yrpc(t))


# ---------------------------------------------------------------- harmonisation


def crosswalk_sitc1_sitc2(spark: SparkSession, root: str) -> DataFrame:
    """One SITC Rev.2 code per SITC Rev.1 code: the smallest linked one."""
    return harmonize.build_crosswalk(load_tables(spark, root).product_correlation, "sitc1", "sitc2")


def crosswalk_sitc2_hs92(spark: SparkSession, root: str) -> DataFrame:
    """One HS 1992 code per SITC Rev.2 code: the smallest linked one."""
    return harmonize.build_crosswalk(load_tables(spark, root).product_correlation, "sitc2", "hs92")


def detail_slice(spark: SparkSession, root: str) -> DataFrame:
    """Finest-level records of each source in its years, without world partners."""
    t = load_tables(spark, root)
    frames = {s: harmonize.source_detail(t.raw(s), s) for s in series.SOURCES}
    return series.stack_sources(frames).select("source", *FACT_COLUMNS)


def convert_sitc2(spark: SparkSession, root: str) -> DataFrame:
    """SITC Rev.2 records converted to HS 1992 subheadings in one hop."""
    t = load_tables(spark, root)
    return harmonize.convert_codes(t.sitc2, "sitc2", t.product_correlation)


def convert_sitc1(spark: SparkSession, root: str) -> DataFrame:
    """SITC Rev.1 records converted to HS 1992 in two hops, NULL matching NULL."""
    t = load_tables(spark, root)
    return harmonize.convert_codes(t.sitc1, "sitc1", t.product_correlation)


def convert_sitc1_strict(spark: SparkSession, root: str) -> DataFrame:
    """Two-hop SITC Rev.1 conversion where NULL never matches NULL."""
    t = load_tables(spark, root)
    return harmonize.convert_codes(t.sitc1, "sitc1", t.product_correlation, match_nulls=False)


def heading_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Each source's HS rows rolled up to 4-character headings, per flow and cell.

    Rolling the converted records up directly gives the same sums as rolling
    up the converted 6-digit cells, with one aggregation instead of two.
    """
    t = load_tables(spark, root)
    return (
        mapped_sources(t)
        .groupBy(
            "source",
            "trade_flow",
            "year",
            "reporter_iso",
            "partner_iso",
            F.substring("commodity_code", 1, 4).alias("commodity_code"),
        )
        .agg(F.coalesce(F.sum("trade_value_usd"), F.lit(0.0)).alias("trade_value_usd"))
        .select("source", F.lit(4).alias("aggregate_level"), *CELL_KEY, "trade_value_usd")
    )


def mapping_check(spark: SparkSession, root: str) -> DataFrame:
    """Per SITC source and year: NULL codes left (fails if any), rows and value unmapped."""
    t = load_tables(spark, root)
    reports = [
        harmonize.mapping_report(harmonize.convert_codes(t.raw(s), s, t.product_correlation), s)
        for s in ("sitc1", "sitc2")
    ]
    return harmonize.fail_on_null_codes(reports[0].unionByName(reports[1]))


# ---------------------------------------------------------------- series


def subheading_series(spark: SparkSession, root: str) -> DataFrame:
    """Level-6 series: per flow, year and reporter the rows of one source."""
    t = load_tables(spark, root)
    corr = t.product_correlation
    frames = {
        "sitc2": harmonize.convert_codes(t.sitc2, "sitc2", corr),
        "sitc1": harmonize.convert_codes(t.sitc1, "sitc1", corr),
        "hs92": harmonize.source_detail(t.hs92, "hs92"),
    }
    presence = {s: harmonize.source_detail(t.raw(s), s) for s in series.SOURCES}
    return series.prefer_source(frames, presence=presence)


def consolidate_max(spark: SparkSession, root: str) -> DataFrame:
    """Level-4 series: largest of the three sources' heading sums per cell."""
    return series.source_maximum(mapped_sources(load_tables(spark, root)), digits=4)


def consolidate_max_level6(spark: SparkSession, root: str) -> DataFrame:
    """Level-6 series by the same maximum rule, over whole subheading codes."""
    return series.source_maximum(mapped_sources(load_tables(spark, root)), digits=None)


def cutover_series(spark: SparkSession, root: str) -> DataFrame:
    """Level-4 series by era: HS 1992 where reported, else SITC Rev.2, else Rev.1."""
    t = load_tables(spark, root)
    rolled = heading_rollup(spark, root)
    frames = {s: rolled.where(F.col("source") == s).drop("source") for s in series.SOURCES}
    presence = {s: harmonize.source_detail(t.raw(s), s) for s in series.SOURCES}
    return series.prefer_source(
        frames, series.CUTOVER_PRECEDENCE, keep_source=True, presence=presence
    )


# ---------------------------------------------------------------- net flows and tables


def net_exports(spark: SparkSession, root: str) -> DataFrame:
    """Export minus re-export per cell, floored at zero."""
    return flows.net_flow(stand_in_flows(load_tables(spark, root)), "export")


def net_imports(spark: SparkSession, root: str) -> DataFrame:
    """Import minus re-import per cell, floored at zero."""
    return flows.net_flow(stand_in_flows(load_tables(spark, root)), "import")


def yrpc(spark: SparkSession, root: str) -> DataFrame:
    """Bilateral product table: net exports and imports side by side."""
    return stand_in_yrpc(load_tables(spark, root))


def yrp(spark: SparkSession, root: str) -> DataFrame:
    """Bilateral totals per year, reporter and partner, written by year and reporter."""
    return stored(spark, stand_in_rollups(load_tables(spark, root))["yrp"], "yrp", ["year", "reporter_iso"])


def yrc(spark: SparkSession, root: str) -> DataFrame:
    """Each reporter's product basket per year, written by year and reporter."""
    return stored(spark, stand_in_rollups(load_tables(spark, root))["yrc"], "yrc", ["year", "reporter_iso"])


def yr(spark: SparkSession, root: str) -> DataFrame:
    """Country totals per year."""
    return stand_in_rollups(load_tables(spark, root))["yr"]


def yc(spark: SparkSession, root: str) -> DataFrame:
    """World totals per year and heading."""
    return stand_in_rollups(load_tables(spark, root))["yc"]


def summary_grouping_sets(spark: SparkSession, root: str) -> DataFrame:
    """The four roll-ups in one table, tagged by grouping."""
    return summaries.summary_grouping_sets(stand_in_yrpc(load_tables(spark, root)))


def country_totals_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """End to end: each reporter's net exports and imports over the consolidated series."""
    table = flows.bilateral_table(consolidated_flows(load_tables(spark, root)))
    return summaries.summarize(table, ["year", "reporter_iso"])


def reexport_excess(spark: SparkSession, root: str) -> DataFrame:
    """Cells where re-exports exceed exports (or re-imports imports), with the loss."""
    return flows.reflow_excess(stand_in_flows(load_tables(spark, root)))


def mirror_asymmetry(spark: SparkSession, root: str) -> DataFrame:
    """A reporter's exports against its partner's mirror imports, per heading."""
    return flows.mirror_flows(stand_in_yrpc(load_tables(spark, root)))


# ---------------------------------------------------------------- dimensions


def dim_countries(spark: SparkSession, root: str) -> DataFrame:
    """The supplied country table, unchanged."""
    return stored(spark, load_tables(spark, root).countries, "countries")


# ---------------------------------------------------------------- raw record views


def zero_values_to_null(spark: SparkSession, root: str) -> DataFrame:
    """HS 1992 records with zero (and NaN) values turned into missing values."""
    raw = load_tables(spark, root).hs92
    return raw.withColumn("trade_value_usd", zero_to_null("trade_value_usd"))


def slice_coverage(spark: SparkSession, root: str, year: int = 2015) -> DataFrame:
    """Each reporter's sorted distinct partners in one year of HS 1992 detail."""
    detail = harmonize.select_detail(load_tables(spark, root).hs92, 6, (year, year))
    return (
        detail.groupBy("reporter_iso")
        .agg(F.sort_array(F.collect_set("partner_iso")).alias("partners"))
        .withColumn("n_partners", F.size("partners").cast("bigint"))
    )



# ---------------------------------------------------------------- indicators


def trade_balance(spark: SparkSession, root: str) -> DataFrame:
    """Each reporter's net exports minus net imports per year."""
    return indicators.trade_balance(yr(spark, root))


def top_partners(spark: SparkSession, root: str) -> DataFrame:
    """Each reporter's five largest export partners per year."""
    return indicators.top_partners(stand_in_rollups(load_tables(spark, root))["yrp"])


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """Each reporter's ten largest export headings per year, with shares."""
    return indicators.top_products(stand_in_rollups(load_tables(spark, root))["yrc"])


def yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Growth of net exports and imports against the preceding year."""
    return indicators.yoy_growth(yr(spark, root))


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Years missing inside each reporter's consolidated series, per flow."""
    return indicators.series_gaps(consolidate_max(spark, root))


def partner_concentration_hhi(spark: SparkSession, root: str) -> DataFrame:
    """Herfindahl-Hirschman index of export partners per reporter and year."""
    return indicators.partner_concentration_hhi(stand_in_rollups(load_tables(spark, root))["yrp"])


def product_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Number of headings exported and imported per reporter and year."""
    return indicators.product_diversity(stand_in_rollups(load_tables(spark, root))["yrc"])


def rca(spark: SparkSession, root: str) -> DataFrame:
    """Revealed comparative advantage per reporter, heading and year."""
    return indicators.rca(stand_in_rollups(load_tables(spark, root))["yrc"])


def continent_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per year and reporter continent."""
    t = load_tables(spark, root)
    return indicators.continent_totals(stand_in_rollups(t)["yr"], t.countries)


def dimension_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Traded headings missing from a dimension, with the value affected."""
    t = load_tables(spark, root)
    return indicators.dimension_coverage(
        stand_in_rollups(t)["yrc"], t.product_codes, t.hs_product_names
    )


# ---------------------------------------------------------------- quality


def raw_records(t: TradeTables) -> DataFrame:
    return quality.stack_raw({s: t.raw(s) for s in series.SOURCES})


def raw_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and dirty-row counts per source and year."""
    t = load_tables(spark, root)
    frames = [quality.quality_profile(t.raw(s), s) for s in series.SOURCES]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def duplicate_cells(spark: SparkSession, root: str) -> DataFrame:
    """Raw cells reported more than once, with the spread of their values."""
    return quality.duplicate_cells(raw_records(load_tables(spark, root)))


def dedup_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw records without exact repeats; revisions of a cell are kept."""
    return raw_records(load_tables(spark, root)).distinct()


def level_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reporter-filed 4-digit totals against sums of their 6-digit records."""
    return quality.level_reconciliation(load_tables(spark, root).hs92)


def world_partner_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """World-partner figures against sums over individual partners."""
    return quality.world_partner_reconciliation(load_tables(spark, root).hs92)


def crosswalk_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Correlation codes linked to several targets, with the target chosen."""
    return quality.crosswalk_conflicts(load_tables(spark, root).product_correlation)


def crosswalk_route_diff(spark: SparkSession, root: str) -> DataFrame:
    """SITC Rev.1 codes whose two-hop HS code differs from the direct link."""
    return quality.crosswalk_route_diff(load_tables(spark, root).product_correlation)


def unmapped_codes(spark: SparkSession, root: str) -> DataFrame:
    """SITC codes whose records go to the unmapped HS code."""
    return quality.unmapped_codes(mapped_sources(load_tables(spark, root), ["sitc1", "sitc2"]))


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Cells per source and consolidated cells per flow, year and reporter."""
    return quality.source_coverage(mapped_sources(load_tables(spark, root)), series.SOURCES)


def source_winner_share(spark: SparkSession, root: str) -> DataFrame:
    """How often each source supplies the consolidated maximum, per year."""
    return quality.source_winner_share(mapped_sources(load_tables(spark, root)), series.SOURCES)


def value_conservation_check(spark: SparkSession, root: str) -> DataFrame:
    """Detail, level-6 and level-4 totals per source, year and flow must agree."""
    t = load_tables(spark, root)
    corr = t.product_correlation
    detail = detail_slice(spark, root)
    level6 = series.stack_sources(
        {
            "hs92": harmonize.source_detail(t.hs92, "hs92"),
            "sitc1": harmonize.convert_codes(t.sitc1, "sitc1", corr),
            "sitc2": harmonize.convert_codes(t.sitc2, "sitc2", corr),
        }
    )
    level4 = heading_rollup(spark, root)
    return quality.value_conservation(detail, level6, level4)


# ---------------------------------------------------------------- jobs, written and read back


def historic_series(spark: SparkSession, root: str) -> DataFrame:
    """Run the series job into a fresh folder; the series read back (levels 6 and 4)."""
    out = run_dir(spark, "historic-series")
    return jobs.historic_series_job(spark, root, out)


def sitc1_harmonisation(spark: SparkSession, root: str) -> DataFrame:
    """Run the SITC Rev.1 harmonisation for 1962-2020; both written levels read back."""
    out = run_dir(spark, "sitc1-harmonisation")
    years = list(range(1962, 2021))
    jobs.sitc_to_hs92_job(spark, root, out, "sitc1", years, heading_layout=jobs.SERIES_LAYOUT)
    level6 = jobs.read_series(spark, out, 6)
    level4 = read_partitioned(spark, f"{out}/headings/sitc1", schemas.TRADE)
    return level6.unionByName(level4)


def consolidated_from_headings(spark: SparkSession, root: str) -> DataFrame:
    """Write the three heading tables, consolidate them from storage; level 4 read back."""
    out = run_dir(spark, "consolidate")
    jobs.build_headings(spark, root, out)
    jobs.consolidate_job(spark, out)
    return jobs.read_series(spark, out, 4)


def published_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the level-4 series and publish all tables from it; ``yrpc`` read back."""
    out = run_dir(spark, "published")
    level4 = jobs.level4_cells(spark, root)
    jobs.publish(spark, level4, f"{out}/series", jobs.HEADING_LAYOUT, schemas.TRADE)
    return jobs.visualization_tables_job(spark, out, root)


def product_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Write the dimension files; one attribute row per HS 1992 heading."""
    return jobs.attributes_job(spark, root, run_dir(spark, "attributes"))


def raw_landing_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw tables in the partitioned layout and read them back typed."""
    return jobs.land_raw(spark, root, run_dir(spark, "raw-landing"))


def raw_ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split raw records into usable and quarantined tables; all rows with reasons."""
    return jobs.quarantine_job(spark, root, run_dir(spark, "quarantine"))


# ---------------------------------------------------------------- approximate summaries


def approx_distinct_partners(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct partners per reporter, year and flow of the HS 1992 detail."""
    raw = load_tables(spark, root).hs92
    rows = raw.where(
        (F.col("aggregate_level") == 6)
        & F.col("partner_iso").isNotNull()
        & (F.col("partner_iso") != harmonize.WORLD)
    )
    return sketches.approx_distinct(rows, ["year", "reporter_iso", "trade_flow"], "partner_iso")


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of export cell values per heading."""
    t = load_tables(spark, root)
    cells = series.source_maximum(mapped_sources(t, ["hs92"]), ["hs92"], digits=4).where(
        (F.col("trade_flow") == "export") & F.col("commodity_code").isNotNull()
    )
    return sketches.approx_quantiles(cells, "commodity_code", "trade_value_usd")


def approx_top_headings(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the headings carrying at least one percent of detailed export value."""
    raw = load_tables(spark, root).hs92
    rows = raw.where(
        (F.col("aggregate_level") == 6)
        & (F.col("trade_flow") == "export")
        & F.col("partner_iso").isNotNull()
        & (F.col("partner_iso") != harmonize.WORLD)
        & F.col("trade_value_usd").isNotNull()
        & ~F.isnan("trade_value_usd")
        & F.col("commodity_code").isNotNull()
    ).select("year", F.substring("commodity_code", 1, 4).alias("commodity_code"), "trade_value_usd")
    return sketches.heavy_hitters(rows, "year", "commodity_code", "trade_value_usd")


# ---------------------------------------------------------------- streams


def stream_heading_sums(spark: SparkSession, root: str) -> DataFrame:
    """HS 1992 heading sums maintained from the records read as a stream."""
    out = run_dir(spark, "stream-heading-sums")
    incremental.heading_sums_stream(
        spark, table_path(root, "hs92_trade"), f"{out}/table", f"{out}/checkpoint"
    )
    return incremental.read_heading_sums(spark, f"{out}/table")


def stream_yrpc(spark: SparkSession, root: str) -> DataFrame:
    """The bilateral table maintained from HS 1992 records read as a stream."""
    out = run_dir(spark, "stream-yrpc")
    incremental.bilateral_stream(
        spark, table_path(root, "hs92_trade"), f"{out}/table", f"{out}/checkpoint"
    )
    return incremental.read_bilateral(spark, f"{out}/table")


def stream_dedup_raw(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw rows of the three sources, passed on once from streams."""
    out = run_dir(spark, "stream-dedup")
    paths = {s: table_path(root, t) for s, t in RAW_TABLES.items()}
    incremental.dedup_stream(spark, paths, f"{out}/table", f"{out}/checkpoint")
    return incremental.read_dedup(spark, f"{out}/table")


# ---------------------------------------------------------------- networks


def partner_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank of countries in each year's export network."""
    return network.partner_pagerank(stand_in_rollups(load_tables(spark, root))["yrp"])


def economic_complexity(spark: SparkSession, root: str) -> DataFrame:
    """Economic complexity index of each reporter per year."""
    return network.economic_complexity(rca(spark, root))


def product_proximity(spark: SparkSession, root: str) -> DataFrame:
    """Proximity of heading pairs exported with advantage by the same reporters."""
    return network.product_proximity(rca(spark, root))


# ---------------------------------------------------------------- forecasting and review


def export_forecast(spark: SparkSession, root: str) -> DataFrame:
    """2020 net-export forecast of each established exporter from years up to 2019."""
    return indicators.level_forecast(yr(spark, root))


def anomalous_cells(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated bilateral cells breaking from their history or mirror, for review."""
    table = flows.bilateral_table(consolidated_flows(load_tables(spark, root)))
    return indicators.anomalous_cells(table)
