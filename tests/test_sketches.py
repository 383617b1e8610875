"""Approximate queries against brute-force exact answers, within their tolerances."""

from __future__ import annotations

import math

from tradeweave.plans import queries as q

DETAIL = """
    SELECT * FROM hs92_trade
    WHERE aggregate_level = 6 AND partner_iso IS NOT NULL AND partner_iso <> 'wld'"""


def test_distinct_partners_within_ten_percent(spark, sf001, duck_sf001):
    exact = {
        (y, r, f): n
        for y, r, f, n in duck_sf001.execute(
            f"SELECT year, reporter_iso, trade_flow, count(DISTINCT partner_iso) FROM ({DETAIL}) d "
            "GROUP BY ALL"
        ).fetchall()
    }
    got = {(r.year, r.reporter_iso, r.trade_flow): r.partners_estimate
           for r in q.approx_distinct_partners(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.1 * n, (key, got[key], n)


def test_value_quantiles_within_rank_band(spark, sf001, duck_sf001):
    rows = duck_sf001.execute(
        """
        SELECT substr(commodity_code, 1, 4) AS h,
               coalesce(sum(CASE WHEN isnan(trade_value_usd) THEN NULL ELSE trade_value_usd END), 0)
        FROM hs92_trade
        WHERE aggregate_level = 6 AND year BETWEEN 1988 AND 2020 AND partner_iso IS NOT NULL
          AND partner_iso <> 'wld' AND trade_flow = 'export' AND commodity_code IS NOT NULL
        GROUP BY trade_flow, year, reporter_iso, partner_iso, substr(commodity_code, 1, 4)
        """
    ).fetchall()
    values: dict[str, list[float]] = {}
    for h, v in rows:
        values.setdefault(h, []).append(v)
    got = {r.commodity_code: r for r in q.approx_value_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for h, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[h].n_cells == n

        def at(k):
            return vs[max(math.ceil(k * n / 100), 1) - 1]

        assert at(49) <= got[h].p50 <= at(51), (h, got[h].p50)
        assert at(89) <= got[h].p90 <= at(91), (h, got[h].p90)


def test_top_headings_cover_large_shares(spark, sf001, duck_sf001):
    exact = duck_sf001.execute(
        f"""
        WITH d AS (SELECT year, substr(commodity_code, 1, 4) AS h, trade_value_usd AS v
                   FROM ({DETAIL}) x
                   WHERE trade_flow = 'export' AND trade_value_usd IS NOT NULL
                     AND NOT isnan(trade_value_usd) AND commodity_code IS NOT NULL),
        s AS (SELECT year, h, sum(v) AS v FROM d GROUP BY ALL)
        SELECT year, h, v / sum(v) OVER (PARTITION BY year) FROM s
        """
    ).fetchall()
    share = {(y, h): s for y, h, s in exact}
    got = {(r.year, r.commodity_code): r.share_estimate
           for r in q.approx_top_headings(spark, sf001).collect()}
    for key, s in share.items():
        if s >= 0.012:
            assert key in got, key
        if s < 0.008:
            assert key not in got, key
    for key, s in got.items():
        assert abs(s - share[key]) <= 0.001
