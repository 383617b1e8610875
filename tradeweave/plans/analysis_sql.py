"""The analyses of the published table restated in plain SQL, used by the tests."""

from __future__ import annotations

from tradeweave.plans.expected_sql import ATTRIBUTES_SQL, CONSOLIDATED_YRPC_SQL, rca_sql, sum_by

_EXPORTS = f"SELECT * FROM ({CONSOLIDATED_YRPC_SQL}) t WHERE trade_value_usd_exp > 0"

TRADE_SPELLS_SQL = f"""
WITH e AS ({_EXPORTS}),
a AS (SELECT DISTINCT reporter_iso, year FROM e),
n AS (SELECT *, year - row_number() OVER (PARTITION BY reporter_iso, partner_iso, commodity_code
                                         ORDER BY year) AS run FROM e),
s AS (SELECT reporter_iso, partner_iso, commodity_code, min(year) AS start_year, max(year) AS end_year,
             count(*)::INT AS years, sum(trade_value_usd_exp) AS total_exp
      FROM n GROUP BY reporter_iso, partner_iso, commodity_code, run)
SELECT s.*, (reporter_iso, start_year - 1) IN (SELECT (reporter_iso, year) FROM a) AS start_seen,
       (reporter_iso, end_year + 1) IN (SELECT (reporter_iso, year) FROM a) AS end_seen
FROM s"""

COMPLETED_EXPORTS_SQL = f"""
WITH t AS ({CONSOLIDATED_YRPC_SQL})
SELECT year, reporter_iso AS exporter_iso, partner_iso AS importer_iso, commodity_code,
       trade_value_usd_exp AS trade_value_usd, 'reported' AS basis
FROM t WHERE trade_value_usd_exp > 0
UNION ALL
SELECT year, partner_iso, reporter_iso, commodity_code, trade_value_usd_imp, 'mirrored'
FROM t WHERE trade_value_usd_imp > 0
  AND partner_iso IN (SELECT country_iso FROM countries WHERE continent_id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM t o WHERE o.year = t.year AND o.reporter_iso = t.partner_iso
                                      AND o.trade_value_usd_exp > 0)"""

RECONCILED_FLOWS_SQL = f"""
WITH t AS ({CONSOLIDATED_YRPC_SQL}),
e AS (SELECT year, reporter_iso AS x, partner_iso AS m, commodity_code AS c, trade_value_usd_exp AS v
      FROM t WHERE trade_value_usd_exp > 0),
i AS (SELECT year, partner_iso AS x, reporter_iso AS m, commodity_code AS c, trade_value_usd_imp AS v
      FROM t WHERE trade_value_usd_imp > 0),
b AS (SELECT coalesce(e.year, i.year) AS year, coalesce(e.x, i.x) AS exporter_iso,
             coalesce(e.m, i.m) AS importer_iso, coalesce(e.c, i.c) AS commodity_code,
             e.v AS exp_reported, i.v AS imp_reported
      FROM e FULL JOIN i ON e.year = i.year AND e.x = i.x AND e.m = i.m AND e.c IS NOT DISTINCT FROM i.c),
d AS (SELECT *, abs(ln(exp_reported / imp_reported)) AS gap FROM b
      WHERE exp_reported IS NOT NULL AND imp_reported IS NOT NULL),
r AS (SELECT country, avg(gap) AS error
      FROM (SELECT exporter_iso AS country, gap FROM d
            UNION ALL SELECT importer_iso, gap FROM d WHERE importer_iso <> exporter_iso) g
      GROUP BY country)
SELECT b.*, CASE WHEN exp_reported IS NULL OR imp_reported IS NULL THEN coalesce(exp_reported, imp_reported)
                 WHEN rx.error + rm.error = 0 THEN exp_reported
                 ELSE (exp_reported * rm.error + imp_reported * rx.error) / (rm.error + rx.error)
            END AS trade_value_usd
FROM b LEFT JOIN r rx ON rx.country = exporter_iso LEFT JOIN r rm ON rm.country = importer_iso"""

UNION_AS_TRADER_SQL = f"""
WITH u AS (SELECT country_iso FROM countries WHERE customs_union_member),
t AS (SELECT *, reporter_iso IN (SELECT country_iso FROM u) AS r, partner_iso IN (SELECT country_iso FROM u) AS p
      FROM ({CONSOLIDATED_YRPC_SQL}) y)
SELECT year, CASE WHEN r THEN 'union' ELSE reporter_iso END AS reporter_iso,
       CASE WHEN p THEN 'union' ELSE partner_iso END AS partner_iso, commodity_code,
       sum(trade_value_usd_exp) AS trade_value_usd_exp, sum(trade_value_usd_imp) AS trade_value_usd_imp
FROM t WHERE NOT (r AND p) GROUP BY ALL"""

EXPORT_GROWTH_SQL = f"""
WITH e AS ({_EXPORTS}),
a AS (SELECT reporter_iso AS r, year AS y, sum(trade_value_usd_exp) AS x FROM e GROUP BY ALL),
c AS (SELECT n.r, n.y, o.x AS before, n.x AS after FROM a n JOIN a o ON o.r = n.r AND o.y = n.y - 1),
b AS (SELECT c.y, c.r, partner_iso AS p, commodity_code AS h, trade_value_usd_exp AS x
      FROM e JOIN c ON c.r = reporter_iso AND c.y = year + 1),
n AS (SELECT c.y, partner_iso AS p, commodity_code AS h, trade_value_usd_exp AS x
      FROM e JOIN c ON c.r = reporter_iso AND c.y = year),
bm AS (SELECT y, p, h, sum(x) AS x FROM b GROUP BY ALL), nm AS (SELECT y, p, h, sum(x) AS x FROM n GROUP BY ALL),
bh AS (SELECT y, h, sum(x) AS x FROM b GROUP BY ALL), nh AS (SELECT y, h, sum(x) AS x FROM n GROUP BY ALL),
w AS (SELECT y, sum(after) / sum(before) AS g FROM c GROUP BY y),
s AS (SELECT b.y, b.r, sum(b.x * coalesce(nh.x, 0) / bh.x) AS at_product, sum(b.x * coalesce(nm.x, 0) / bm.x) AS at_market
      FROM b JOIN bh ON bh.y = b.y AND bh.h IS NOT DISTINCT FROM b.h
      JOIN bm ON bm.y = b.y AND bm.p = b.p AND bm.h IS NOT DISTINCT FROM b.h
      LEFT JOIN nh ON nh.y = b.y AND nh.h IS NOT DISTINCT FROM b.h
      LEFT JOIN nm ON nm.y = b.y AND nm.p = b.p AND nm.h IS NOT DISTINCT FROM b.h
      GROUP BY b.y, b.r)
SELECT c.y AS year, c.r AS reporter_iso, c.before AS exp_before, c.before * w.g AS at_world_growth,
       s.at_product AS at_product_growth, s.at_market AS at_market_growth, c.after AS exp_after
FROM c JOIN w ON w.y = c.y JOIN s ON s.y = c.y AND s.r = c.r"""

_BASKETS = sum_by(CONSOLIDATED_YRPC_SQL, "year, reporter_iso, commodity_code")

EXPORT_OPPORTUNITIES_SQL = f"""
WITH b AS ({_BASKETS}),
a AS (SELECT year AS y, reporter_iso AS r, commodity_code AS h FROM ({rca_sql(_BASKETS)}) x WHERE advantage),
k AS (SELECT y, h, count(*) AS k FROM a GROUP BY ALL),
f AS (SELECT p.y, p.h AS h, q.h AS g, count(*) / greatest(any_value(kp.k), any_value(kq.k)) AS f
      FROM a p JOIN a q ON q.y = p.y AND q.r = p.r AND q.h <> p.h
      JOIN k kp ON kp.y = p.y AND kp.h = p.h JOIN k kq ON kq.y = q.y AND kq.h = q.h GROUP BY p.y, p.h, q.h),
t AS (SELECT y, h, sum(f) AS f FROM f GROUP BY ALL),
d AS (SELECT a.y, a.r, f.h, sum(f.f) AS f FROM a JOIN f ON f.y = a.y AND f.g = a.h GROUP BY ALL)
SELECT d.y AS year, d.r AS reporter_iso, d.h AS commodity_code, d.f / t.f AS density,
       coalesce(b.trade_value_usd_exp, 0) AS exports_now
FROM d JOIN t ON t.y = d.y AND t.h = d.h
LEFT JOIN b ON b.year = d.y AND b.reporter_iso = d.r AND b.commodity_code = d.h
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.y = d.y AND a.r = d.r AND a.h = d.h)"""

LABELLED_TABLE_SQL = f"""
SELECT t.year, t.reporter_iso, r.country_name_english AS reporter_name, t.partner_iso,
       p.country_name_english AS partner_name, t.commodity_code, a.commodity_fullname_english,
       a.commodity_shortname_english, a.group_code, a.group_fullname_english, a.community_code,
       a.community_name, a.community_color, t.trade_value_usd_exp, t.trade_value_usd_imp
FROM ({CONSOLIDATED_YRPC_SQL}) t
LEFT JOIN countries r ON r.country_iso = t.reporter_iso
LEFT JOIN countries p ON p.country_iso = t.partner_iso
LEFT JOIN ({ATTRIBUTES_SQL}) a ON a.commodity_code = t.commodity_code"""


def release_changes_sql(old: str, new: str) -> str:
    """Added, removed and revised cells between two level-4 releases given as SQL."""
    return f"""
SELECT coalesce(o.trade_flow, n.trade_flow) AS trade_flow, coalesce(o.year, n.year) AS year,
       coalesce(o.reporter_iso, n.reporter_iso) AS reporter_iso,
       coalesce(o.partner_iso, n.partner_iso) AS partner_iso,
       coalesce(o.commodity_code, n.commodity_code) AS commodity_code,
       CASE WHEN o.year IS NULL THEN 'added' WHEN n.year IS NULL THEN 'removed' ELSE 'revised' END AS change,
       o.trade_value_usd AS old_value, n.trade_value_usd AS new_value
FROM ({old}) o FULL JOIN ({new}) n
  ON o.trade_flow = n.trade_flow AND o.year = n.year AND o.reporter_iso = n.reporter_iso
 AND o.partner_iso = n.partner_iso AND o.commodity_code IS NOT DISTINCT FROM n.commodity_code
WHERE o.year IS NULL OR n.year IS NULL
   OR abs(o.trade_value_usd - n.trade_value_usd) > 1e-9 * greatest(abs(o.trade_value_usd), abs(n.trade_value_usd))"""
