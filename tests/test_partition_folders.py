"""Tables of many small folders: written with Arrow, read by several scans."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from tradeweave import schemas
from tradeweave.session import run_dir
from tradeweave.sources import read_partitioned, write_partitioned
from tradeweave.sources.sinks import folder_scans

# Made-up records with odd values in folder names and data.
ROWS = [
    (level, flow, 2001, reporter, partner, "0101", value)
    for level in (4, 6)
    for flow in ("export", "re-import")
    for reporter in ("aaa", "a/a b", None)
    for partner, value in (("bbb", 5.0), ("bbb", 5.0), (None, None), ("ccc", float("nan")))
]


def test_round_trip_with_one_scan_for_each_level_and_flow(spark):
    path = run_dir(spark, "folders")
    df = spark.createDataFrame(ROWS, schemas.TRADE)
    write_partitioned(df, path, schemas.SERIES_PARTITIONS, max_records_per_file=3)
    back = read_partitioned(spark, path, schemas.TRADE)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    # Spark sorts NaN above all numbers.
    assert back.where("trade_value_usd > 100").count() == 12
    scans = folder_scans(spark, path, schemas.TRADE)
    assert [len(scan.inputFiles()) for scan in scans] == [6] * 4


def test_empty_table_can_be_read(spark):
    path = run_dir(spark, "no-rows")
    write_partitioned(spark.createDataFrame([], schemas.TRADE), path, schemas.SERIES_PARTITIONS)
    assert read_partitioned(spark, path, schemas.TRADE).count() == 0


def test_failed_write_shows_no_rows(spark):
    path = run_dir(spark, "failed")
    df = spark.createDataFrame(ROWS, schemas.TRADE)
    broken = F.when(F.col("reporter_iso") == "aaa", F.raise_error(F.lit("made-up failure"))).otherwise("0101")
    with pytest.raises(Exception, match="made-up failure"):
        write_partitioned(df.withColumn("commodity_code", broken), path, schemas.SERIES_PARTITIONS)
    assert not glob.glob(f"{path}/**/*.parquet", recursive=True)
