"""Analyses of the bilateral table against plain SQL, and on small made-up tables."""

from __future__ import annotations

import pytest

from compare import check_against_sql
from tradeweave import schemas
from tradeweave.operators import links, relationships
from tradeweave.plans import analyses as a
from tradeweave.plans import analysis_sql as sql
from tradeweave.plans import queries as q

CASES = {
    "trade_spells": (a.trade_spells, sql.TRADE_SPELLS_SQL),
    "completed_exports": (a.completed_exports, sql.COMPLETED_EXPORTS_SQL),
    "reconciled_flows": (a.reconciled_flows, sql.RECONCILED_FLOWS_SQL),
    "union_as_trader": (a.union_as_trader, sql.UNION_AS_TRADER_SQL),
    "export_growth": (a.export_growth, sql.EXPORT_GROWTH_SQL),
    "export_opportunities": (a.export_opportunities, sql.EXPORT_OPPORTUNITIES_SQL),
    "labelled_table": (a.labelled_table, sql.LABELLED_TABLE_SQL),
}
WRITTEN = ("reconciled_flows", "union_as_trader", "labelled_table")


@pytest.mark.parametrize("name", sorted(set(CASES) - set(WRITTEN)))
def test_regular_tables(spark, sf001, duck_sf001, name):
    query, statement = CASES[name]
    assert check_against_sql(query(spark, sf001), duck_sf001, statement) > 0


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd, duck_odd, name, monkeypatch):
    # Thousands of small folders take minutes on a local disk; their layout is tested below.
    monkeypatch.setattr(a, "stored", lambda spark, df, name, layout: df)
    query, statement = CASES[name]
    check_against_sql(query(spark, odd), duck_odd, statement)


@pytest.mark.parametrize("name", WRITTEN)
def test_written_tables(spark, golden, duck_golden, name):
    query, statement = CASES[name]
    assert check_against_sql(query(spark, golden), duck_golden, statement) > 0


def table(spark, rows):
    return spark.createDataFrame(rows, schemas.BILATERAL)


def test_spells_end_at_gaps(spark):
    # Made-up exports: a gap in 2002, and a reporter that reports nothing in 2004.
    rows = [(y, "aaa", "bbb", None, 1.0, 0.0) for y in (2000, 2001, 2003)] + [(2002, "aaa", "ccc", "0101", 2.0, 0.0)]
    rows += [(2004, "aaa", "bbb", None, 0.0, 5.0)]
    got = sorted(map(tuple, relationships.trade_spells(table(spark, rows)).collect()), key=str)
    assert got == [
        ("aaa", "bbb", None, 2000, 2001, 2, 2.0, False, True),
        ("aaa", "bbb", None, 2003, 2003, 1, 1.0, True, False),
        ("aaa", "ccc", "0101", 2002, 2002, 1, 2.0, True, True),
    ]


def test_more_reliable_reports_count_more(spark):
    # Made-up reports: ccc disagrees with ddd as well, aaa only with ccc.
    rows = [(2000, "aaa", "ccc", "0101", 100.0, 0.0), (2000, "ccc", "aaa", "0101", 0.0, 400.0)]
    rows += [(2000, "ccc", "ddd", None, 100.0, 0.0), (2000, "ddd", "ccc", None, 0.0, 6400.0)]
    rows += [(2000, "aaa", "eee", None, 7.0, 0.0), (2000, "eee", "aaa", None, 0.0, 7.0)]
    got = {(r.exporter_iso, r.importer_iso): r.trade_value_usd for r in relationships.reconciled_flows(table(spark, rows)).collect()}
    # Errors in units of ln 2: aaa (2 + 0) / 2 = 1, ccc (2 + 6) / 2 = 4.
    assert got["aaa", "ccc"] == pytest.approx((100 * 4 + 400 * 1) / 5) and got["aaa", "eee"] == 7.0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_links_are_found_from_trade_alone(spark, request, tables):
    root = request.getfixturevalue(tables)
    rows = a.suggested_links(spark, root).collect()
    detail = q.detail_slice(spark, root).where("source <> 'hs92' AND commodity_code IS NOT NULL")
    codes = {tuple(r) for r in detail.select("source", "commodity_code").distinct().collect()}
    assert len(rows) == len(codes) and {(r.source, r.commodity_code) for r in rows} == codes
    for source in ("sitc1", "sitc2"):
        known = [r for r in rows if r.source == source and r.known_heading]
        assert sum(r.proposed_heading == r.known_heading for r in known) * 3 >= len(known) > 0


def test_proposals_follow_values(spark):
    # Made-up records: 00111 tracks heading 0101 closely, 0202 is far off; 00222 shares no cell.
    record = lambda level, year, partner, code, value: (level, "export", year, "aaa", partner, code, value)
    hs = [record(6, y, "bbb", c, v) for y in (2000, 2001) for c, v in (("010111", 100.0), ("020211", 9e9), ("030311", None))]
    sitc = [record(5, y, "bbb", "00111", 110.0) for y in (2000, 2001)] + [record(5, 2000, "zzz", "00222", 100.0)]
    got = links.propose_headings(spark.createDataFrame(sitc, schemas.TRADE), spark.createDataFrame(hs, schemas.TRADE))
    assert [(r.code, r.proposed_heading) for r in got.collect()] == [("00111", "0101")]
