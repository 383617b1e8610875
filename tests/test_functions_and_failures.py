"""Column helpers on small made-up rows, and the checks that must stop a run."""

from __future__ import annotations

import math
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeweave.functions import (
    clamped_difference,
    clean_columns,
    heading,
    na_to_zero,
    nan_to_null,
    strip_key_prefix,
    zero_to_null,
)
from tradeweave.plans import jobs
from tradeweave.plans import queries as q
from tradeweave.session import run_dir

VALUES = [(1.5,), (0.0,), (-0.0,), (float("nan"),), (None,), (-3.0,)]


def column(spark, expr):
    df = spark.createDataFrame(VALUES, "v double")
    return [r[0] for r in df.select(expr.alias("x")).collect()]


def test_nan_and_zero_helpers(spark):
    assert column(spark, nan_to_null("v")) == [1.5, 0.0, -0.0, None, None, -3.0]
    assert column(spark, na_to_zero("v")) == [1.5, 0.0, -0.0, 0.0, 0.0, -3.0]
    assert column(spark, zero_to_null("v")) == [1.5, None, None, None, None, -3.0]


def test_clamped_difference_fills_before_subtracting(spark):
    df = spark.createDataFrame([(5.0, None), (5.0, 7.0), (None, 2.0), (9.0, 4.0)], "a double, b double")
    got = [r[0] for r in df.select(clamped_difference(F.col("a"), F.col("b"))).collect()]
    assert got == [5.0, 0.0, 0.0, 5.0]


def test_heading_and_prefix(spark):
    df = spark.createDataFrame([("010210",), ("01",), (None,), ("year=2015",), ("a=b=c",)], "c string")
    assert [r[0] for r in df.select(heading("c")).collect()] == ["0102", "01", None, "year", "a=b="]
    assert [r[0] for r in df.select(strip_key_prefix("c")).collect()] == ["010210", "01", None, "2015", "c"]


def test_clean_columns_by_type(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType())])
    df = spark.createDataFrame([("trade_flow=export", float("nan")), ("import", 2.0)], schema)
    assert [tuple(r) for r in clean_columns(df).collect()] == [("export", None), ("import", 2.0)]


def copy_with(golden, out, name, table):
    shutil.copytree(golden, out)
    pq.write_table(table, os.path.join(out, f"{name}.parquet"))
    return out


def test_repeated_lookup_key_stops_publishing(spark, golden):
    # Made-up short names repeating the key 0101.
    names = pa.table(
        {
            "hs": ["0101", "0101", "0102"],
            "product_name": ["Short a", "Short b", "Short c"],
            "group_id": ["c1", "c1", "c1"],
            "group_name": ["Community c1"] * 3,
        }
    )
    root = copy_with(golden, run_dir(spark, "names"), "hs_product_names", names)
    with pytest.raises(ValueError, match="repeats keys"):
        jobs.attributes_job(spark, root, run_dir(spark, "attributes"))


def test_value_conservation_holds(spark, golden):
    rows = q.value_conservation_check(spark, golden).collect()
    assert rows and all(r.conserved for r in rows)
    assert not any(math.isnan(r.detail_total) for r in rows)
