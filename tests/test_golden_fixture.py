"""Hand-worked results of the 16-row fixture (year 1990, reporter chl)."""

from __future__ import annotations

from tradeweave.plans import jobs
from tradeweave.plans import queries as q
from tradeweave.session import run_dir


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_level4_series(spark, golden):
    got = rows(q.consolidate_max(spark, golden), "trade_flow", "partner_iso", "commodity_code", "trade_value_usd")
    assert got == sorted(
        [
            ("export", "arg", "0102", 120.0),
            ("export", "arg", "0201", 8.0),
            ("import", "arg", "0101", 15.0),
            ("import", "arg", "0201", 10.0),
            ("import", "bra", "0101", 0.0),
            ("import", "bra", "9999", 4.0),
            ("re-export", "arg", "0102", 30.0),
            ("re-export", "per", "0102", 7.0),
            ("re-import", "arg", "0201", 25.0),
        ]
    )


def test_published_tables(spark, golden):
    out = run_dir(spark, "golden")
    jobs.historic_series_job(spark, golden, out)
    yrpc = jobs.visualization_tables_job(spark, out, golden)
    cols = ("trade_value_usd_exp", "trade_value_usd_imp")
    assert rows(yrpc, "partner_iso", "commodity_code", *cols) == [
        ("arg", "0101", 0.0, 15.0),
        ("arg", "0102", 90.0, 0.0),
        ("arg", "0201", 8.0, 0.0),
        ("bra", "9999", 0.0, 4.0),
    ]
    assert rows(jobs.read_table(spark, out, "yrp"), "partner_iso", *cols) == [
        ("arg", 98.0, 15.0),
        ("bra", 0.0, 4.0),
    ]
    assert rows(jobs.read_table(spark, out, "yr"), *cols) == [(98.0, 19.0)]
    communities = {r.community_code: (r.trade_value_usd_exp, r.trade_value_usd_imp)
                   for r in jobs.read_table(spark, out, "yr-communities").collect()}
    assert communities == {"c1": (90.0, 15.0), None: (8.0, 4.0)}
    groups = {r.group_code: (r.trade_value_usd_exp, r.trade_value_usd_imp)
              for r in jobs.read_table(spark, out, "yr-groups").collect()}
    assert groups == {"01": (90.0, 15.0), "02": (8.0, 0.0), None: (0.0, 4.0)}


def test_country_totals(spark, golden):
    got = rows(q.country_totals_all_sources(spark, golden), "year", "reporter_iso", "trade_value_usd_exp", "trade_value_usd_imp")
    assert got == [(1990, "chl", 98.0, 19.0)]


def test_crosswalks(spark, golden):
    assert rows(q.crosswalk_sitc1_sitc2(spark, golden), "sitc1", "sitc2") == [
        ("00110", "00111"),
        ("00120", "00111"),
    ]
    got = {r.sitc2: r.hs92 for r in q.crosswalk_sitc2_hs92(spark, golden).collect()}
    assert got == {"00111": "010210", "00119": "010111", None: "020110"}


def test_strict_conversion_moves_unknown_code_to_unmapped(spark, golden):
    got = {r.commodity_code: r.trade_value_usd for r in q.convert_sitc1_strict(spark, golden).collect()}
    assert got["999999"] == 8.0
