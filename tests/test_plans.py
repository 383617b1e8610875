"""Plan shape: filters reach the scan, lookups are broadcast, records shuffle once."""

from __future__ import annotations

import pytest

from tradeweave.operators import series
from tradeweave.plans import analyses
from tradeweave.plans import queries as q
from tradeweave.sources import load_tables


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_detail_filters_reach_the_scan(spark, sf001):
    text = formatted(spark, q.yrpc(spark, sf001))
    assert "EqualTo(aggregate_level,6)" in text
    assert "Not(EqualTo(partner_iso,wld))" in text
    assert "GreaterThanOrEqual(year,1988)" in text


def test_bilateral_table_shuffles_records_once(spark, sf001):
    assert physical(q.yrpc(spark, sf001)).count("Exchange hashpartitioning") == 1


def test_crosswalks_are_broadcast(spark, sf001):
    plan = physical(q.consolidate_max(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "name", ["consolidate_max", "country_totals_all_sources", "rca", "mirror_asymmetry"]
)
def test_no_python_in_core_plans(spark, sf001, name):
    assert "Python" not in physical(getattr(q, name)(spark, sf001))


def test_rankings_limit_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in physical(q.top_products(spark, sf001))


@pytest.mark.parametrize(
    "name, scans", [("subheading_series", 6), ("cutover_series", 6), ("anomalous_cells", 3), ("rca", 1)]
)
def test_trade_tables_are_scanned_no_more_than_needed(spark, sf001, name, scans):
    df = getattr(q, name)(spark, sf001)
    df.collect()
    plan = physical(df).split("== Initial Plan ==")[0]
    reads = [line for line in plan.splitlines() if "FileScan" in line and "aggregate_level" in line]
    assert len(reads) == scans


def test_repeated_cells_shuffle_records_once(spark, sf001):
    assert physical(q.duplicate_cells(spark, sf001)).count("Exchange hashpartitioning") == 1


def test_levels_are_added_up_after_the_shuffle_only(spark, sf001):
    before_shuffle = physical(q.level_reconciliation(spark, sf001)).split("Exchange hashpartitioning")[1]
    assert "Aggregate" not in before_shuffle


def test_opportunities_start_from_stored_baskets(spark, golden):
    assert "partner_iso" not in physical(analyses.export_opportunities(spark, golden))


def test_choosing_a_source_does_not_shuffle_its_rows(spark, golden):
    t = load_tables(spark, golden)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical(series.prefer_source({"hs92": t.hs92, "sitc1": t.sitc1}))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
