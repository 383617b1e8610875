"""Batch jobs that write the historic series and the published tables.

Layout below an output folder ``out``:

- ``out/series``: the historic series, partitioned by aggregate_level,
  trade_flow, year and reporter_iso; level 6 by winning source, level 4 as
  the maximum over sources.
- ``out/headings/<source>``: each source's level-4 heading table. It is only read
  whole or by year, so by default reporters get no folders of their own.
- ``out/mapping_report``: rows and value sent to the unmapped code.
- ``out/progress``: years whose build is complete (one row per year and run),
  used to resume a stopped run.
- ``out/tables/<name>``: the bilateral table ``yrpc`` and its roll-ups;
  ``out/tables/attributes/<name>``: the dimension files.

Every write is a Spark job with a commit protocol: a failed or lost task is
retried and a failed job commits nothing, so executor loss never leaves
partial files behind. Years to rebuild are a parameter; a rebuild replaces
only the partitions of those years.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeweave import schemas
from tradeweave.operators import dimensions as dims
from tradeweave.operators import flows, harmonize, quality, series, summaries
from tradeweave.session import run_dir
from tradeweave.sources import (
    TradeTables,
    load_tables,
    partition_folder,
    path_exists,
    read_partitioned,
    refresh_partitions,
    write_partitioned,
    write_single_file,
)

SERIES_LAYOUT = schemas.SERIES_PARTITIONS
HEADING_LAYOUT = ["aggregate_level", "trade_flow", "year"]

TABLE_SCHEMAS = {
    "yrpc": schemas.BILATERAL,
    "yrp": T.StructType(
        [schemas.BILATERAL[c] for c in ("year", "reporter_iso", "partner_iso")]
        + [schemas.BILATERAL["trade_value_usd_exp"], schemas.BILATERAL["trade_value_usd_imp"]]
    ),
    "yrc": T.StructType(
        [schemas.BILATERAL[c] for c in ("year", "reporter_iso", "commodity_code")]
        + [schemas.BILATERAL["trade_value_usd_exp"], schemas.BILATERAL["trade_value_usd_imp"]]
    ),
    "yr": T.StructType(
        [schemas.BILATERAL[c] for c in ("year", "reporter_iso")]
        + [schemas.BILATERAL["trade_value_usd_exp"], schemas.BILATERAL["trade_value_usd_imp"]]
    ),
    "yc": T.StructType(
        [schemas.BILATERAL[c] for c in ("year", "commodity_code")]
        + [schemas.BILATERAL["trade_value_usd_exp"], schemas.BILATERAL["trade_value_usd_imp"]]
    ),
    "yr-communities": T.StructType(
        [
            schemas.BILATERAL["year"],
            schemas.BILATERAL["reporter_iso"],
            T.StructField("community_code", T.StringType()),
            schemas.BILATERAL["trade_value_usd_exp"],
            schemas.BILATERAL["trade_value_usd_imp"],
        ]
    ),
    "yr-groups": T.StructType(
        [
            schemas.BILATERAL["year"],
            schemas.BILATERAL["reporter_iso"],
            T.StructField("group_code", T.StringType()),
            schemas.BILATERAL["trade_value_usd_exp"],
            schemas.BILATERAL["trade_value_usd_imp"],
        ]
    ),
}

TABLE_LAYOUT = {
    "yrpc": ["year", "reporter_iso"],
    "yrp": ["year", "reporter_iso"],
    "yrc": ["year", "reporter_iso"],
    "yr": ["year"],
    "yc": ["year"],
    "yr-communities": ["year"],
    "yr-groups": ["year"],
}

REPORT = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("null_codes", T.LongType()),
        T.StructField("sentinel_rows", T.LongType()),
        T.StructField("sentinel_value", T.DoubleType()),
    ]
)


PROGRESS = T.StructType(
    [T.StructField("year", T.IntegerType()), T.StructField("run", T.StringType())]
)


# ---------------------------------------------------------------- storage helpers


def publish(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    schema: T.StructType,
    years: Sequence[int] | None = None,
    within: Mapping[str, object] | None = None,
) -> None:
    """Replace a partitioned table, one part of it, or some years.

    ``within`` names the part by its leading partition columns (for example
    one level of the series); the rest of the table is not touched. Without
    ``years`` that part is replaced whole, so nothing survives that ``df``
    does not hold. With ``years`` only those years' partitions change, stale
    ones included.
    """
    within = dict(within or {})
    if years is None:
        folder = "/".join([path, *(partition_folder(c, v) for c, v in within.items())])
        inner = [c for c in partition_cols if c not in within]
        write_partitioned(df.drop(*within), folder, inner, overwrite="static")
        return
    if not path_exists(spark, path):
        write_partitioned(df, path, partition_cols, overwrite="static")
        return
    condition = F.col("year").isin(list(years))
    for column, value in within.items():
        condition = condition & (F.col(column) == value)
    refresh_partitions(spark, df, path, partition_cols, schema, condition)


def read_series(spark: SparkSession, out: str, level: int | None = None) -> DataFrame:
    df = read_partitioned(spark, f"{out}/series", schemas.TRADE)
    return df if level is None else df.where(F.col("aggregate_level") == level)


def read_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    return read_partitioned(spark, f"{out}/tables/{name}", TABLE_SCHEMAS[name])


def _in_years(df: DataFrame, years: Sequence[int] | None) -> DataFrame:
    return df if years is None else df.where(F.col("year").isin(list(years)))


# ---------------------------------------------------------------- historic series


def harmonise_source(
    t: TradeTables, source: str, years: Sequence[int] | None = None
) -> DataFrame:
    """A source's level-6 HS rows: converted and summed for SITC, as reported for HS."""
    raw = _in_years(t.raw(source), years)
    if source == "hs92":
        return harmonize.source_detail(raw, "hs92")
    return harmonize.convert_codes(raw, source, t.product_correlation)


def converted_source(
    spark: SparkSession, t: TradeTables, source: str, years: Sequence[int] | None = None
) -> tuple[DataFrame, DataFrame]:
    """A SITC source's converted level-6 rows and their mapping report.

    Several tables derive from the converted rows, so they are written once to
    the shared working folder and read back. Raises if a converted code is NULL.
    """
    path = run_dir(spark, f"converted-{source}")
    harmonise_source(t, source, years).write.parquet(path)
    level6 = spark.read.parquet(path)
    report = harmonize.mapping_report(level6, source)
    harmonize.check_mapped(report)
    return level6, report


def write_heading_table(
    spark: SparkSession,
    out: str,
    source: str,
    level6: DataFrame,
    report: DataFrame | None = None,
    years: Sequence[int] | None = None,
    layout: Sequence[str] = HEADING_LAYOUT,
) -> None:
    """Write one source's level-4 heading table and, if given, its mapping report.

    A stored heading table must be written with the same ``layout`` each time.
    """
    publish(
        spark,
        harmonize.rollup_codes(level6),
        f"{out}/headings/{source}",
        layout,
        schemas.TRADE,
        years,
    )
    if report is not None:
        publish(
            spark,
            report,
            f"{out}/mapping_report",
            ["source", "year"],
            REPORT,
            years,
            {"source": source},
        )


def sitc_to_hs92_job(
    spark: SparkSession,
    tables_root: str,
    out: str,
    source: str = "sitc1",
    years: Sequence[int] | None = None,
    heading_layout: Sequence[str] = HEADING_LAYOUT,
) -> DataFrame:
    """Harmonise one SITC source for a list of years.

    Writes converted level-6 rows into the series and their level-4 roll-up
    into the source's heading table; fails before writing if a converted
    code is NULL. The level-6 write replaces only the partitions it reaches,
    so the two SITC sources can write the same years (the later write wins
    a shared partition). Returns the mapping report of the run.
    """
    t = load_tables(spark, tables_root)
    level6, report = converted_source(spark, t, source, years)
    path = f"{out}/series"
    overwrite = "dynamic" if path_exists(spark, path) else "static"
    write_partitioned(level6, path, SERIES_LAYOUT, overwrite=overwrite)
    write_heading_table(spark, out, source, level6, report, years, heading_layout)
    return report


def build_headings(
    spark: SparkSession,
    tables_root: str,
    out: str,
    years: Sequence[int] | None = None,
    sources: Sequence[str] = series.SOURCES,
) -> dict[str, DataFrame]:
    """Write each source's level-4 heading table (and the SITC mapping reports).

    All conversions are checked before the first table is written. Returns the
    sources' level-6 rows.
    """
    t = load_tables(spark, tables_root)
    checked = {
        s: (harmonise_source(t, s, years), None)
        if s == "hs92"
        else converted_source(spark, t, s, years)
        for s in sources
    }
    for source, (level6, report) in checked.items():
        write_heading_table(spark, out, source, level6, report, years)
    return {source: level6 for source, (level6, _) in checked.items()}


def build_level6(
    spark: SparkSession,
    tables_root: str,
    out: str,
    level6: Mapping[str, DataFrame],
    years: Sequence[int] | None = None,
    layout: Sequence[str] = SERIES_LAYOUT,
) -> None:
    """Write the level-6 series: per flow, year and reporter the preferred source."""
    t = load_tables(spark, tables_root)
    frames = {s: level6[s] for s in series.LEVEL6_PRECEDENCE if s in level6}
    presence = {
        s: harmonize.source_detail(_in_years(t.raw(s), years), s) for s in frames
    }
    publish(
        spark,
        series.prefer_source(frames, presence=presence),
        f"{out}/series",
        layout,
        schemas.TRADE,
        years,
        {"aggregate_level": 6},
    )


def consolidate_job(
    spark: SparkSession,
    out: str,
    years: Sequence[int] | None = None,
    layout: Sequence[str] = SERIES_LAYOUT,
) -> None:
    """Reread the three heading tables and write the level-4 series as their maximum.

    Only level-4 partitions of the series are written; level 6 stays.
    """
    stacked = None
    for source in series.SOURCES:
        path = f"{out}/headings/{source}"
        if not path_exists(spark, path):
            continue
        df = _in_years(read_partitioned(spark, path, schemas.TRADE), years)
        stacked = df if stacked is None else stacked.unionByName(df)
    publish(
        spark,
        series.consolidate(stacked),
        f"{out}/series",
        layout,
        schemas.TRADE,
        years,
        {"aggregate_level": 4},
    )


def historic_series_job(
    spark: SparkSession,
    tables_root: str,
    out: str,
    years: Sequence[int] | None = None,
    sources: Sequence[str] = series.SOURCES,
    layout: Sequence[str] = SERIES_LAYOUT,
) -> DataFrame:
    """Whole first job: harmonise, write the level-6 series, headings and level 4.

    With ``years`` only those years are rebuilt, other years stay as stored.
    ``sources`` limits the build to some of the raw sources. ``layout`` must start
    with the level and stay the same for a stored series. Returns the written
    series read back. ``resumable_series_job`` runs it in steps.
    """
    level6 = build_headings(spark, tables_root, out, years, sources)
    build_level6(spark, tables_root, out, level6, years, layout)
    consolidate_job(spark, out, years, layout)
    return read_series(spark, out)


def level4_cells(
    spark: SparkSession,
    tables_root: str,
    years: Sequence[int] | None = None,
    sources: Sequence[str] = series.SOURCES,
) -> DataFrame:
    """The level-4 series of the given years computed in one pass, without writing.

    The same rows the job writes (per cell the largest of the sources'
    heading sums), from one fused aggregation over the sources' mapped
    records instead of written and reread heading tables.
    """
    t = load_tables(spark, tables_root)
    corr = t.product_correlation
    mapped = series.stack_sources(
        {s: harmonize.mapped_detail(_in_years(t.raw(s), years), s, corr) for s in sources}
    )
    return series.source_maximum(mapped, list(sources), digits=4)


def refresh_level4(
    spark: SparkSession,
    tables_root: str,
    out: str,
    years: Sequence[int],
    sources: Sequence[str] = series.SOURCES,
) -> None:
    """Rebuild the level-4 series of ``years`` in place; other years stay as stored.

    The refreshed years' partitions are replaced whole and partitions those
    years no longer reach are emptied, so no stale row of them survives.
    """
    publish(
        spark,
        level4_cells(spark, tables_root, years, sources),
        f"{out}/series",
        SERIES_LAYOUT,
        schemas.TRADE,
        list(years),
        {"aggregate_level": 4},
    )


# ---------------------------------------------------------------- resumable build


def completed_years(spark: SparkSession, out: str, run: str) -> set[int]:
    """Years that the named run has recorded as complete; other runs' years don't count."""
    path = f"{out}/progress"
    if not path_exists(spark, path):
        return set()
    rows = spark.read.schema(PROGRESS).parquet(path).where(F.col("run") == run).select("year").distinct().collect()
    return {r.year for r in rows}


def mark_complete(spark: SparkSession, out: str, years: Iterable[int], run: str) -> None:
    rows = [(int(y), run) for y in years]
    spark.createDataFrame(rows, PROGRESS).coalesce(1).write.mode("append").parquet(
        f"{out}/progress"
    )


def build_missing_years(
    spark: SparkSession,
    out: str,
    years: Sequence[int],
    build: Callable[[list[int]], object],
    batch_size: int | None = None,
    run: str = "run",
) -> list[int]:
    """Call ``build`` for batches of the years that ``run`` has not completed, recording each batch.

    To go on with a stopped build, start it again under the same name; a new name
    builds all years anew. A year written only in part is not recorded, so it is
    built again; ``build`` must replace its years whole. Returns the years built by
    this call.
    """
    done = completed_years(spark, out, run)
    todo = [y for y in years if y not in done]
    size = batch_size or len(todo) or 1
    for i in range(0, len(todo), size):
        batch = todo[i : i + size]
        build(batch)
        mark_complete(spark, out, batch, run)
    return todo


def resumable_series_job(
    spark: SparkSession,
    tables_root: str,
    out: str,
    years: Sequence[int],
    batch_size: int | None = None,
    run: str = "run",
    layout: Sequence[str] = SERIES_LAYOUT,
) -> list[int]:
    """``historic_series_job`` over the years that this run has not completed."""
    return build_missing_years(
        spark,
        out,
        years,
        lambda batch: historic_series_job(spark, tables_root, out, batch, layout=layout),
        batch_size,
        run,
    )


def resumable_level4_build(
    spark: SparkSession,
    tables_root: str,
    out: str,
    years: Sequence[int],
    batch_size: int | None = None,
    run: str = "run",
) -> list[int]:
    """``refresh_level4`` over the years that this run has not completed."""
    return build_missing_years(
        spark,
        out,
        years,
        lambda batch: refresh_level4(spark, tables_root, out, batch),
        batch_size,
        run,
    )


# ---------------------------------------------------------------- merge


def merge_series(
    spark: SparkSession,
    out: str,
    batch: DataFrame,
    batch_years: Sequence[int],
    level: int = 4,
) -> None:
    """Merge newly built cells into the stored series by cell key.

    Cells of the batch replace stored ones with the same key, new cells are
    inserted and stored cells of ``batch_years`` missing from the batch are
    deleted. Since the batch holds all cells of its years, that is the same as
    replacing those years' partitions, and no stored row has to be joined.
    Merging the same batch twice gives the same table. ``batch`` must not be
    computed from the stored series.
    """
    publish(
        spark,
        batch.select(*schemas.FACT_COLUMNS),
        f"{out}/series",
        SERIES_LAYOUT,
        schemas.TRADE,
        batch_years,
        {"aggregate_level": level},
    )


# ---------------------------------------------------------------- published tables


def validate_lookups(t: TradeTables) -> None:
    """Stop before publishing if a lookup repeats a key or the palette does not fit."""
    dims.assert_unique(t.product_codes, ["classification", "code"], "product_codes")
    dims.assert_unique(t.hs_product_names, ["hs"], "hs_product_names")
    communities = dims.heading_communities(t.product_codes, t.hs_product_names)
    checks = quality.lookup_checks(
        t.product_correlation,
        t.product_codes,
        t.hs_product_names,
        t.palette,
        communities.select("community_code").distinct(),
    )
    quality.require_lookups(checks)


def attributes_job(spark: SparkSession, tables_root: str, out: str) -> DataFrame:
    """Write the four dimension files; return one attribute row per heading."""
    t = load_tables(spark, tables_root)
    validate_lookups(t)
    base = f"{out}/tables/attributes"
    commodities = dims.commodity_dimension(t.product_codes)
    write_single_file(commodities, f"{base}/commodities")
    write_single_file(
        dims.community_dimension(t.product_codes, t.hs_product_names, t.palette),
        f"{base}/communities",
    )
    write_single_file(
        dims.shortname_dimension(commodities, t.hs_product_names), f"{base}/commodities_shortnames"
    )
    write_single_file(t.countries, f"{base}/countries")
    return dims.attribute_table(t.product_codes, t.hs_product_names, t.palette)


def publish_tables(
    spark: SparkSession,
    out: str,
    lookups_root: str,
    years: Sequence[int] | None = None,
    layouts: Mapping[str, Sequence[str]] = TABLE_LAYOUT,
) -> None:
    """Net the level-4 series and publish ``yrpc`` and its roll-ups.

    ``yrpc`` is written first and read back; the roll-ups derive from the
    stored table (``yrp``, ``yrc``) and from their own stored parents
    (``yr``, ``yc``, community and group totals), so each stage reads
    compact Parquet rather than recomputing the chain.
    """
    t = load_tables(spark, lookups_root)
    level4 = _in_years(read_series(spark, out, 4), years)
    yrpc = flows.bilateral_table(flows.pivot_flows(level4))

    def put(name: str, df: DataFrame) -> DataFrame:
        publish(
            spark,
            df.select(*TABLE_SCHEMAS[name].fieldNames()),
            f"{out}/tables/{name}",
            layouts[name],
            TABLE_SCHEMAS[name],
            years,
        )
        return _in_years(read_table(spark, out, name), years)

    stored = put("yrpc", yrpc)
    yrp = put("yrp", summaries.summarize(stored, summaries.ROLLUP_KEYS["yrp"]))
    yrc = put("yrc", summaries.summarize(stored, summaries.ROLLUP_KEYS["yrc"]))
    put("yr", summaries.summarize(yrp, summaries.ROLLUP_KEYS["yr"]))
    put("yc", summaries.summarize(yrc, summaries.ROLLUP_KEYS["yc"]))
    communities = dims.heading_communities(t.product_codes, t.hs_product_names)
    put("yr-communities", summaries.summarize_by(yrc, communities, "community_code"))
    groups = dims.commodity_dimension(t.product_codes)
    put("yr-groups", summaries.summarize_by(yrc, groups, "group_code"))


def visualization_tables_job(
    spark: SparkSession,
    out: str,
    lookups_root: str,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Whole second job: dimensions and all published tables; returns ``yrpc``."""
    attributes_job(spark, lookups_root, out)
    publish_tables(spark, out, lookups_root, years)
    return read_table(spark, out, "yrpc")


# ---------------------------------------------------------------- raw landing


def land_raw(spark: SparkSession, tables_root: str, out: str) -> DataFrame:
    """Write the raw tables in the partitioned layout the jobs read; read them back."""
    t = load_tables(spark, tables_root)
    frames = []
    for source in series.SOURCES:
        path = f"{out}/raw/{source}"
        write_partitioned(t.raw(source), path, SERIES_LAYOUT, overwrite="static")
        back = read_partitioned(spark, path, schemas.TRADE)
        frames.append(back.select(F.lit(source).alias("source"), *schemas.FACT_COLUMNS))
    out_df = frames[0]
    for df in frames[1:]:
        out_df = out_df.unionByName(df)
    return out_df


def quarantine_job(spark: SparkSession, tables_root: str, out: str) -> DataFrame:
    """Split raw records into usable and quarantined tables; return all, tagged.

    Both tables keep the source tag and the quarantined one the reason.
    """
    t = load_tables(spark, tables_root)
    tagged = quality.quarantine_reason(
        quality.stack_raw({s: t.raw(s) for s in series.SOURCES})
    )
    clean_path, held_path = f"{out}/raw_clean", f"{out}/raw_quarantine"
    clean_rows = tagged.where(F.col("reason").isNull()).drop("reason")
    write_partitioned(clean_rows, clean_path, ["source"], overwrite="static")
    held_rows = tagged.where(F.col("reason").isNotNull())
    write_partitioned(held_rows, held_path, ["source", "reason"], overwrite="static")
    schema = T.StructType([T.StructField("source", T.StringType()), *schemas.TRADE.fields])
    clean = spark.read.schema(schema).parquet(clean_path).withColumn(
        "reason", F.lit(None).cast("string")
    )
    held = spark.read.schema(
        T.StructType([*schema.fields, T.StructField("reason", T.StringType())])
    ).parquet(held_path)
    columns = ["source", *schemas.FACT_COLUMNS, "reason"]
    return clean.select(*columns).unionByName(held.select(*columns))
