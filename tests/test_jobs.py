"""Jobs that write tables: results read back, layouts and refresh behaviour."""

from __future__ import annotations

import glob
import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import check_against_sql
from tradeweave import schemas
from tradeweave.plans import expected_sql as sql
from tradeweave.plans import jobs
from tradeweave.plans import queries as q
from tradeweave.session import run_dir
from tradeweave.sources import read_partitioned

CASES = {
    "historic_series": (q.historic_series, sql.HISTORIC_SERIES_SQL),
    "sitc1_harmonisation": (q.sitc1_harmonisation, sql.SITC1_HARMONISATION_SQL),
    "consolidated_from_headings": (
        q.consolidated_from_headings,
        sql.CONSOLIDATED_FROM_HEADINGS_SQL,
    ),
    "published_tables": (q.published_tables, sql.PUBLISHED_TABLES_SQL),
    "product_attributes": (q.product_attributes, sql.ATTRIBUTES_SQL),
    "raw_landing_roundtrip": (q.raw_landing_roundtrip, sql.RAW_LANDING_ROUNDTRIP_SQL),
    "raw_ingest_quarantine": (q.raw_ingest_quarantine, sql.RAW_INGEST_QUARANTINE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_results(spark, golden, duck_golden, name):
    query, statement = CASES[name]
    check_against_sql(query(spark, golden), duck_golden, statement)


def test_series_layout_and_year_rebuild(spark, golden):
    out = run_dir(spark, "layout")
    jobs.historic_series_job(spark, golden, out)
    series_dir = f"{out}/series"
    assert os.path.isdir(f"{series_dir}/aggregate_level=4/trade_flow=export")
    assert os.path.isdir(f"{series_dir}/aggregate_level=6/trade_flow=import")
    for source in ("hs92", "sitc1", "sitc2"):
        assert glob.glob(f"{out}/headings/{source}/aggregate_level=4/trade_flow=*/year=*/")
    before = {
        p: os.path.getmtime(p)
        for p in glob.glob(f"{series_dir}/aggregate_level=4/trade_flow=*/year=1990/*/*.parquet")
    }
    assert before
    first = jobs.read_series(spark, out).count()
    jobs.historic_series_job(spark, golden, out, years=[2010])
    after = {
        p: os.path.getmtime(p)
        for p in glob.glob(f"{series_dir}/aggregate_level=4/trade_flow=*/year=1990/*/*.parquet")
    }
    assert before == after
    assert jobs.read_series(spark, out).count() == first


def test_refresh_removes_stale_partitions(spark):
    out = run_dir(spark, "stale")
    rows = [
        (4, "export", 2001, "aaa", "bbb", "0101", 5.0),
        (4, "import", 2001, "ccc", "bbb", "0101", 6.0),
        (4, "export", 2002, "aaa", "bbb", "0101", 7.0),
    ]
    df = spark.createDataFrame(rows, schemas.TRADE)
    jobs.publish(spark, df, f"{out}/series", schemas.SERIES_PARTITIONS, schemas.TRADE)
    fresh = spark.createDataFrame([(4, "export", 2001, "aaa", "bbb", "0101", 9.0)], schemas.TRADE)
    jobs.publish(
        spark, fresh, f"{out}/series", schemas.SERIES_PARTITIONS, schemas.TRADE, years=[2001]
    )
    back = sorted(tuple(r) for r in read_partitioned(spark, f"{out}/series", schemas.TRADE).collect())
    assert back == [
        (4, "export", 2001, "aaa", "bbb", "0101", 9.0),
        (4, "export", 2002, "aaa", "bbb", "0101", 7.0),
    ]


def test_refresh_computes_its_rows_once(spark):
    out, computed = run_dir(spark, "once"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = [(4, "export", 2001, r, "bbb", "0101", 5.0) for r in ("aaa", "ccc")]
    df = spark.createDataFrame(rows, schemas.TRADE)
    put = lambda df, years: jobs.publish(spark, df, f"{out}/series", schemas.SERIES_PARTITIONS, schemas.TRADE, years)
    put(df, None)
    put(df.where("reporter_iso = 'ccc'").mapInArrow(counted, schemas.TRADE), [2001])
    assert computed.value == 1
    assert [r.reporter_iso for r in jobs.read_series(spark, out).collect()] == ["ccc"]


def test_full_rebuild_replaces_its_level_only(spark):
    out = run_dir(spark, "full-rebuild")
    path, layout = f"{out}/series", schemas.SERIES_PARTITIONS
    cell = lambda level, reporter: (level, "export", 2001, reporter, "bbb", "0101", 5.0)
    put = lambda level, *reporters: jobs.publish(
        spark,
        spark.createDataFrame([cell(level, r) for r in reporters], schemas.TRADE),
        path,
        layout,
        schemas.TRADE,
        within={"aggregate_level": level},
    )
    put(6, "aaa", "ccc")
    put(4, "aaa", "c/c")
    put(4, "aaa")
    back = sorted(tuple(r) for r in read_partitioned(spark, path, schemas.TRADE).collect())
    assert back == [cell(4, "aaa"), cell(6, "aaa"), cell(6, "ccc")]


def test_refresh_empties_folders_with_escaped_names(spark):
    out = run_dir(spark, "escaped")
    rows = [(4, "export", 2001, r, "bbb", "0101", 5.0) for r in ("a/a", "ccc")]
    publish = lambda rows, **years: jobs.publish(
        spark,
        spark.createDataFrame(rows, schemas.TRADE),
        f"{out}/series",
        schemas.SERIES_PARTITIONS,
        schemas.TRADE,
        **years,
    )
    publish(rows)
    publish(rows[1:], years=[2001])
    assert read_partitioned(spark, f"{out}/series", schemas.TRADE).count() == 1


def test_published_layout(spark, golden):
    out = run_dir(spark, "published-layout")
    jobs.historic_series_job(spark, golden, out)
    jobs.visualization_tables_job(spark, out, golden)
    tables = f"{out}/tables"
    for name in ("yrpc", "yrp", "yrc"):
        assert glob.glob(f"{tables}/{name}/year=*/reporter_iso=*/")
    for name in ("yr", "yc", "yr-communities", "yr-groups"):
        assert glob.glob(f"{tables}/{name}/year=*/")
        assert not glob.glob(f"{tables}/{name}/year=*/reporter_iso=*/")
    for name in ("countries", "commodities", "communities", "commodities_shortnames"):
        assert len(glob.glob(f"{tables}/attributes/{name}/*.parquet")) == 1
    totals = {}
    for name in ("yrpc", "yrp", "yrc", "yr", "yc", "yr-communities", "yr-groups"):
        row = jobs.read_table(spark, out, name).agg(
            F.sum("trade_value_usd_exp"), F.sum("trade_value_usd_imp")
        ).first()
        totals[name] = (row[0], row[1])
    assert len(set(totals.values())) == 1, totals


def test_null_code_stops_the_job_before_any_write(spark, golden, monkeypatch):
    out = run_dir(spark, "null-code")
    convert = jobs.harmonise_source
    lose_code = lambda t, source, years=None: convert(t, source, years).withColumn(
        "commodity_code", F.when(F.lit(source != "sitc2"), F.col("commodity_code"))
    )
    monkeypatch.setattr(jobs, "harmonise_source", lose_code)
    with pytest.raises(ValueError, match="left NULL"):
        jobs.historic_series_job(spark, golden, out)
    assert not os.path.exists(out)


def test_stopped_series_job_resumes(spark, golden):
    root = shutil.copytree(golden, run_dir(spark, "two-years"))
    for name in ("hs92_trade", "sitc1_trade", "sitc2_trade"):
        rows = pq.read_table(f"{golden}/{name}.parquet")
        later = pc.add(rows["year"], pa.scalar(1, rows["year"].type))
        place = rows.schema.get_field_index("year")
        both = pa.concat_tables([rows, rows.set_column(place, rows.schema.field(place), later)])
        pq.write_table(both, f"{root}/{name}.parquet")
    whole, out = run_dir(spark, "whole"), run_dir(spark, "stopped")
    expected = sorted(map(str, jobs.historic_series_job(spark, root, whole).collect()))
    years = sorted(r.year for r in jobs.read_series(spark, whole).select("year").distinct().collect())
    jobs.resumable_series_job(spark, root, out, years[:1])
    # The stopped run left a made-up row of the next year.
    stray = spark.createDataFrame([(4, "export", years[1], "zzz", "bbb", "0101", 1.0)], schemas.TRADE)
    jobs.write_partitioned(stray, f"{out}/series", schemas.SERIES_PARTITIONS)
    assert jobs.resumable_series_job(spark, root, out, years) == years[1:]
    assert sorted(map(str, jobs.read_series(spark, out).collect())) == expected
