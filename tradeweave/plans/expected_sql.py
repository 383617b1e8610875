"""The queries stated once more in plain SQL, as an independent check.

Each constant is a complete SELECT over the input tables registered as views
under their names (``hs92_trade``, ``product_correlation``, ...). The SQL
follows a step-by-step join form (filter, join, sum, join again) rather than
the fused plans of ``queries``, so a test that compares the two checks the
fusion as well as the rules. The dialect is
the common subset of DuckDB and Spark SQL where possible.
"""

from __future__ import annotations

SOURCE_SPEC = {
    # source: (table, detail level, first year, last year)
    "hs92": ("hs92_trade", 6, 1988, 2020),
    "sitc1": ("sitc1_trade", 5, 1962, 2020),
    "sitc2": ("sitc2_trade", 5, 1976, 2020),
}


def _detail(source: str) -> str:
    table, level, first, last = SOURCE_SPEC[source]
    return f"""
    SELECT aggregate_level, trade_flow, year, reporter_iso, partner_iso, commodity_code,
           CASE WHEN isnan(trade_value_usd) THEN NULL ELSE trade_value_usd END AS trade_value_usd
    FROM {table}
    WHERE aggregate_level = {level} AND year BETWEEN {first} AND {last}
      AND partner_iso IS NOT NULL AND partner_iso <> 'wld'"""


CROSSWALK_SITC1_SITC2_SQL = """
SELECT sitc1, min(sitc2) AS sitc2 FROM product_correlation GROUP BY sitc1"""

CROSSWALK_SITC2_HS92_SQL = """
SELECT sitc2, min(hs92) AS hs92 FROM product_correlation GROUP BY sitc2"""


def _converted(source: str, strict: bool = False) -> str:
    """Converted level-6 rows of a SITC source, joined step by step."""
    eq = "=" if strict else "IS NOT DISTINCT FROM"
    x1 = CROSSWALK_SITC1_SITC2_SQL + (" HAVING sitc1 IS NOT NULL" if strict else "")
    x2 = CROSSWALK_SITC2_HS92_SQL + (" HAVING sitc2 IS NOT NULL" if strict else "")
    if source == "sitc1":
        joins = f"""
        LEFT JOIN ({x1}) x1 ON d.commodity_code {eq} x1.sitc1
        LEFT JOIN ({x2}) x2 ON x1.sitc2 {eq} x2.sitc2"""
    else:
        joins = f"""
        LEFT JOIN ({x2}) x2 ON d.commodity_code {eq} x2.sitc2"""
    return f"""
    SELECT 6 AS aggregate_level, trade_flow, year, reporter_iso, partner_iso, commodity_code,
           coalesce(sum(trade_value_usd), 0) AS trade_value_usd
    FROM (
        SELECT d.trade_flow, d.year, d.reporter_iso, d.partner_iso,
               coalesce(x2.hs92, '999999') AS commodity_code, d.trade_value_usd
        FROM ({_detail(source)}) d {joins}
    ) m
    GROUP BY trade_flow, year, reporter_iso, partner_iso, commodity_code"""


def _level6(source: str) -> str:
    return _detail(source) if source == "hs92" else _converted(source)


def _headings(source: str) -> str:
    """A source's level-4 heading table, rolled up from its level-6 rows."""
    return f"""
    SELECT '{source}' AS source, 4 AS aggregate_level, trade_flow, year, reporter_iso,
           partner_iso, substr(commodity_code, 1, 4) AS commodity_code,
           coalesce(sum(trade_value_usd), 0) AS trade_value_usd
    FROM ({_level6(source)}) l6
    GROUP BY trade_flow, year, reporter_iso, partner_iso, substr(commodity_code, 1, 4)"""


DETAIL_SLICE_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS source, * FROM ({_detail(s)}) d{i}" for i, s in enumerate(SOURCE_SPEC)
)

CONVERT_SITC2_SQL = _converted("sitc2")
CONVERT_SITC1_SQL = _converted("sitc1")
CONVERT_SITC1_STRICT_SQL = _converted("sitc1", strict=True)

HEADING_ROLLUP_SQL = " UNION ALL ".join(_headings(s) for s in SOURCE_SPEC)

CONSOLIDATE_MAX_SQL = f"""
SELECT 4 AS aggregate_level, trade_flow, year, reporter_iso, partner_iso, commodity_code,
       max(trade_value_usd) AS trade_value_usd
FROM ({HEADING_ROLLUP_SQL}) h
GROUP BY trade_flow, year, reporter_iso, partner_iso, commodity_code"""

_LEVEL6_SUMMED = " UNION ALL ".join(
    f"""
    SELECT trade_flow, year, reporter_iso, partner_iso, commodity_code,
           coalesce(sum(trade_value_usd), 0) AS trade_value_usd
    FROM ({_level6(s)}) s{i}
    GROUP BY trade_flow, year, reporter_iso, partner_iso, commodity_code"""
    for i, s in enumerate(SOURCE_SPEC)
)

CONSOLIDATE_MAX_LEVEL6_SQL = f"""
SELECT 6 AS aggregate_level, trade_flow, year, reporter_iso, partner_iso, commodity_code,
       max(trade_value_usd) AS trade_value_usd
FROM ({_LEVEL6_SUMMED}) c
GROUP BY trade_flow, year, reporter_iso, partner_iso, commodity_code"""

SUBHEADING_SERIES_SQL = f"""
WITH ranked AS (
    SELECT *, 1 AS rk FROM ({_converted('sitc2')}) a
    UNION ALL SELECT *, 2 AS rk FROM ({_converted('sitc1')}) b
    UNION ALL SELECT *, 3 AS rk FROM ({_detail('hs92')}) c
), best AS (
    SELECT trade_flow, year, reporter_iso, min(rk) AS rk FROM ranked
    GROUP BY trade_flow, year, reporter_iso
)
SELECT r.aggregate_level, r.trade_flow, r.year, r.reporter_iso, r.partner_iso,
       r.commodity_code, r.trade_value_usd
FROM ranked r JOIN best b
  ON r.trade_flow = b.trade_flow AND r.year = b.year AND r.reporter_iso = b.reporter_iso
 AND r.rk = b.rk"""

CUTOVER_SERIES_SQL = f"""
WITH ranked AS (
    SELECT *, CASE source WHEN 'hs92' THEN 1 WHEN 'sitc2' THEN 2 ELSE 3 END AS rk
    FROM ({HEADING_ROLLUP_SQL}) h
), best AS (
    SELECT trade_flow, year, reporter_iso, min(rk) AS rk FROM ranked
    GROUP BY trade_flow, year, reporter_iso
)
SELECT r.aggregate_level, r.trade_flow, r.year, r.reporter_iso, r.partner_iso,
       r.commodity_code, r.trade_value_usd, r.source
FROM ranked r JOIN best b
  ON r.trade_flow = b.trade_flow AND r.year = b.year AND r.reporter_iso = b.reporter_iso
 AND r.rk = b.rk"""

MAPPING_CHECK_SQL = " UNION ALL ".join(
    f"""
    SELECT '{s}' AS source, year,
           count(*) FILTER (WHERE commodity_code IS NULL) AS null_codes,
           count(*) FILTER (WHERE commodity_code = '999999') AS sentinel_rows,
           coalesce(sum(trade_value_usd) FILTER (WHERE commodity_code = '999999'), 0)
               AS sentinel_value
    FROM ({_converted(s)}) c{i}
    GROUP BY year"""
    for i, s in enumerate(["sitc1", "sitc2"])
)

# Level-4 series standing in for the published one: HS 1992 records alone.
_STAND_IN_SERIES = f"""
    SELECT trade_flow, year, reporter_iso, partner_iso,
           substr(commodity_code, 1, 4) AS commodity_code,
           coalesce(sum(trade_value_usd), 0) AS trade_value_usd
    FROM ({_detail('hs92')}) d
    GROUP BY trade_flow, year, reporter_iso, partner_iso, substr(commodity_code, 1, 4)"""

_CELL_MATCH = """a.year = b.year AND a.reporter_iso = b.reporter_iso
     AND a.partner_iso = b.partner_iso
     AND a.commodity_code IS NOT DISTINCT FROM b.commodity_code"""


def _net(series: str, flow: str, reflow: str) -> str:
    return f"""
    SELECT a.year, a.reporter_iso, a.partner_iso, a.commodity_code,
           greatest(a.trade_value_usd - coalesce(b.trade_value_usd, 0), 0) AS trade_value_usd
    FROM (SELECT * FROM ({series}) s WHERE trade_flow = '{flow}') a
    LEFT JOIN (SELECT * FROM ({series}) s WHERE trade_flow = '{reflow}') b
      ON {_CELL_MATCH}"""


def _bilateral(series: str) -> str:
    return f"""
    SELECT coalesce(a.year, b.year) AS year,
           coalesce(a.reporter_iso, b.reporter_iso) AS reporter_iso,
           coalesce(a.partner_iso, b.partner_iso) AS partner_iso,
           CASE WHEN a.year IS NOT NULL THEN a.commodity_code ELSE b.commodity_code END
               AS commodity_code,
           coalesce(a.trade_value_usd, 0) AS trade_value_usd_exp,
           coalesce(b.trade_value_usd, 0) AS trade_value_usd_imp
    FROM ({_net(series, 'export', 're-export')}) a
    FULL JOIN ({_net(series, 'import', 're-import')}) b ON {_CELL_MATCH}
    WHERE coalesce(a.trade_value_usd, 0) + coalesce(b.trade_value_usd, 0) > 0"""


NET_EXPORTS_SQL = _net(_STAND_IN_SERIES, "export", "re-export")
NET_IMPORTS_SQL = _net(_STAND_IN_SERIES, "import", "re-import")
YRPC_SQL = _bilateral(_STAND_IN_SERIES)


def sum_by(source: str, keys: str) -> str:
    return f"""
    SELECT {keys}, sum(trade_value_usd_exp) AS trade_value_usd_exp,
           sum(trade_value_usd_imp) AS trade_value_usd_imp
    FROM ({source}) t GROUP BY {keys}"""


YRP_SQL = sum_by(YRPC_SQL, "year, reporter_iso, partner_iso")
YRC_SQL = sum_by(YRPC_SQL, "year, reporter_iso, commodity_code")
YR_SQL = sum_by(YRPC_SQL, "year, reporter_iso")
YC_SQL = sum_by(YRPC_SQL, "year, commodity_code")

SUMMARY_GROUPING_SETS_SQL = f"""
SELECT 'yrp' AS grouping, year, reporter_iso, partner_iso, CAST(NULL AS VARCHAR) AS commodity_code,
       trade_value_usd_exp, trade_value_usd_imp FROM ({YRP_SQL}) a
UNION ALL
SELECT 'yrc', year, reporter_iso, NULL, commodity_code, trade_value_usd_exp, trade_value_usd_imp
FROM ({YRC_SQL}) b
UNION ALL
SELECT 'yr', year, reporter_iso, NULL, NULL, trade_value_usd_exp, trade_value_usd_imp
FROM ({YR_SQL}) c
UNION ALL
SELECT 'yc', year, NULL, NULL, commodity_code, trade_value_usd_exp, trade_value_usd_imp
FROM ({YC_SQL}) d"""

_H0_HEADINGS = """
    SELECT code AS commodity_code, description FROM product_codes
    WHERE classification = 'H0' AND length(code) = 4"""

DIM_COMMODITIES_SQL = f"""
SELECT h.commodity_code, h.description AS commodity_fullname_english,
       substr(h.commodity_code, 1, 2) AS group_code, g.description AS group_fullname_english
FROM ({_H0_HEADINGS}) h
LEFT JOIN (SELECT code, description FROM product_codes
           WHERE classification = 'H0' AND length(code) = 2) g
  ON g.code = substr(h.commodity_code, 1, 2)"""

_HEADING_COMMUNITY = f"""
    SELECT h.commodity_code, n.group_id AS community_code, n.group_name AS community_name
    FROM ({_H0_HEADINGS}) h LEFT JOIN hs_product_names n ON n.hs = h.commodity_code"""

COMMUNITY_PALETTE_SQL = f"""
WITH firsts AS (
    SELECT community_code, min(commodity_code) AS first_code
    FROM ({_HEADING_COMMUNITY}) c GROUP BY community_code
), numbered AS (
    SELECT community_code, row_number() OVER (ORDER BY first_code) AS n FROM firsts
)
SELECT n.community_code, p.color AS community_color
FROM numbered n JOIN palette p ON p.position = n.n"""

DIM_COMMUNITIES_SQL = f"""
SELECT c.commodity_code, c.community_code, c.community_name, p.community_color
FROM ({_HEADING_COMMUNITY}) c
LEFT JOIN ({COMMUNITY_PALETTE_SQL}) p ON p.community_code IS NOT DISTINCT FROM c.community_code"""

DIM_SHORTNAMES_SQL = f"""
SELECT h.commodity_code, h.description AS commodity_fullname_english,
       n.product_name AS commodity_shortname_english
FROM ({_H0_HEADINGS}) h
LEFT JOIN (SELECT hs, product_name FROM hs_product_names WHERE length(hs) = 4) n
  ON n.hs = h.commodity_code"""

DIM_COUNTRIES_SQL = """
SELECT country_iso, country_name_english, country_fullname_english, continent_id,
       continent_name_english, customs_union_member FROM countries"""

ATTRIBUTES_SQL = f"""
SELECT d.commodity_code, d.commodity_fullname_english, d.group_code, d.group_fullname_english,
       s.commodity_shortname_english, c.community_code, c.community_name, c.community_color
FROM ({DIM_COMMODITIES_SQL}) d
LEFT JOIN ({DIM_SHORTNAMES_SQL}) s ON s.commodity_code = d.commodity_code
LEFT JOIN ({DIM_COMMUNITIES_SQL}) c ON c.commodity_code = d.commodity_code"""

YR_COMMUNITIES_SQL = f"""
SELECT y.year, y.reporter_iso, c.community_code,
       sum(y.trade_value_usd_exp) AS trade_value_usd_exp,
       sum(y.trade_value_usd_imp) AS trade_value_usd_imp
FROM ({YRC_SQL}) y LEFT JOIN ({_HEADING_COMMUNITY}) c ON c.commodity_code = y.commodity_code
GROUP BY y.year, y.reporter_iso, c.community_code"""

YR_GROUPS_SQL = f"""
SELECT y.year, y.reporter_iso, d.group_code,
       sum(y.trade_value_usd_exp) AS trade_value_usd_exp,
       sum(y.trade_value_usd_imp) AS trade_value_usd_imp
FROM ({YRC_SQL}) y LEFT JOIN ({DIM_COMMODITIES_SQL}) d ON d.commodity_code = y.commodity_code
GROUP BY y.year, y.reporter_iso, d.group_code"""

_CONSOLIDATED_SERIES = f"""
    SELECT trade_flow, year, reporter_iso, partner_iso, commodity_code, trade_value_usd
    FROM ({CONSOLIDATE_MAX_SQL}) c"""

CONSOLIDATED_YRPC_SQL = _bilateral(_CONSOLIDATED_SERIES)

COUNTRY_TOTALS_ALL_SOURCES_SQL = sum_by(CONSOLIDATED_YRPC_SQL, "year, reporter_iso")

ZERO_VALUES_TO_NULL_SQL = """
SELECT aggregate_level, trade_flow, year, reporter_iso, partner_iso, commodity_code,
       CASE WHEN trade_value_usd = 0 OR isnan(trade_value_usd) THEN NULL
            ELSE trade_value_usd END AS trade_value_usd
FROM hs92_trade"""

SLICE_COVERAGE_SQL = f"""
SELECT reporter_iso, list_sort(list(DISTINCT partner_iso)) AS partners,
       count(DISTINCT partner_iso) AS n_partners
FROM ({_detail('hs92')}) d WHERE year = 2015 GROUP BY reporter_iso"""

REEXPORT_EXCESS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{direction}' AS direction, b.year, b.reporter_iso, b.partner_iso, b.commodity_code,
           coalesce(a.trade_value_usd, 0) AS flow_value, b.trade_value_usd AS reflow_value,
           b.trade_value_usd - coalesce(a.trade_value_usd, 0) AS excess,
           a.year IS NOT NULL AS has_flow
    FROM (SELECT * FROM ({_STAND_IN_SERIES}) s WHERE trade_flow = '{reflow}') b
    LEFT JOIN (SELECT * FROM ({_STAND_IN_SERIES}) s WHERE trade_flow = '{direction}') a
      ON {_CELL_MATCH}
    WHERE b.trade_value_usd > coalesce(a.trade_value_usd, 0)"""
    for direction, reflow in (("export", "re-export"), ("import", "re-import"))
)

MIRROR_ASYMMETRY_SQL = f"""
WITH y AS ({YRPC_SQL}),
a AS (SELECT year, reporter_iso, partner_iso, commodity_code, trade_value_usd_exp AS v
      FROM y WHERE trade_value_usd_exp > 0),
b AS (SELECT year, partner_iso AS reporter_iso, reporter_iso AS partner_iso, commodity_code,
             trade_value_usd_imp AS v
      FROM y WHERE trade_value_usd_imp > 0)
SELECT coalesce(a.year, b.year) AS year,
       coalesce(a.reporter_iso, b.reporter_iso) AS reporter_iso,
       coalesce(a.partner_iso, b.partner_iso) AS partner_iso,
       CASE WHEN a.year IS NOT NULL THEN a.commodity_code ELSE b.commodity_code END
           AS commodity_code,
       coalesce(a.v, 0) AS exp_reported, coalesce(b.v, 0) AS imp_mirror,
       coalesce(b.v, 0) - coalesce(a.v, 0) AS gap
FROM a FULL JOIN b ON {_CELL_MATCH}"""

TRADE_BALANCE_SQL = f"""
SELECT year, reporter_iso, trade_value_usd_exp, trade_value_usd_imp,
       trade_value_usd_exp - trade_value_usd_imp AS balance,
       (trade_value_usd_exp - trade_value_usd_imp) / (trade_value_usd_exp + trade_value_usd_imp)
           AS balance_share
FROM ({YR_SQL}) y"""


def _top(source: str, item: str, k: int, nulls: str) -> str:
    return f"""
    WITH p AS ({source}),
    t AS (SELECT year, reporter_iso, sum(trade_value_usd_exp) AS total FROM p
          GROUP BY year, reporter_iso),
    r AS (SELECT *, row_number() OVER (PARTITION BY year, reporter_iso
                 ORDER BY trade_value_usd_exp DESC, {item} ASC {nulls}) AS rk
          FROM p WHERE trade_value_usd_exp > 0)
    SELECT r.year, r.reporter_iso, CAST(r.rk AS INTEGER) AS "rank", r.{item},
           r.trade_value_usd_exp, r.trade_value_usd_exp / t.total AS share
    FROM r JOIN t ON t.year = r.year AND t.reporter_iso = r.reporter_iso
    WHERE r.rk <= {k}"""


TOP_PARTNERS_SQL = _top(YRP_SQL, "partner_iso", 5, "")
TOP_PRODUCTS_SQL = _top(YRC_SQL, "commodity_code", 10, "NULLS LAST")

YOY_GROWTH_SQL = f"""
WITH y AS ({YR_SQL})
SELECT c.year, c.reporter_iso, c.trade_value_usd_exp, c.trade_value_usd_imp,
       p.trade_value_usd_exp AS prev_exp, p.trade_value_usd_imp AS prev_imp,
       CASE WHEN p.trade_value_usd_exp <> 0
            THEN c.trade_value_usd_exp / p.trade_value_usd_exp - 1 END AS exp_growth,
       CASE WHEN p.trade_value_usd_imp <> 0
            THEN c.trade_value_usd_imp / p.trade_value_usd_imp - 1 END AS imp_growth
FROM y c LEFT JOIN y p ON p.reporter_iso = c.reporter_iso AND p.year = c.year - 1"""

SERIES_GAPS_SQL = f"""
WITH s AS (SELECT DISTINCT trade_flow, reporter_iso, year FROM ({CONSOLIDATE_MAX_SQL}) c),
sp AS (SELECT trade_flow, reporter_iso, min(year) AS f, max(year) AS l FROM s
       GROUP BY trade_flow, reporter_iso),
cand AS (SELECT trade_flow, reporter_iso, CAST(unnest(range(f + 1, l)) AS INTEGER) AS year,
                f AS first_year, l AS last_year FROM sp)
SELECT cand.trade_flow, cand.reporter_iso, cand.year, cand.first_year, cand.last_year
FROM cand WHERE NOT EXISTS (
    SELECT 1 FROM s WHERE s.trade_flow = cand.trade_flow
      AND s.reporter_iso = cand.reporter_iso AND s.year = cand.year)"""

PRODUCT_EXPORT_SHARE_SQL = f"""
WITH j AS (
    SELECT y.*, h.community_code
    FROM ({YRC_SQL}) y LEFT JOIN ({_HEADING_COMMUNITY}) h ON h.commodity_code = y.commodity_code
), r AS (
    SELECT year, reporter_iso, sum(trade_value_usd_exp) AS rt FROM j GROUP BY year, reporter_iso
), c AS (
    SELECT year, reporter_iso, community_code, sum(trade_value_usd_exp) AS ct FROM j
    GROUP BY year, reporter_iso, community_code
)
SELECT j.year, j.reporter_iso, j.commodity_code, j.community_code, j.trade_value_usd_exp,
       j.trade_value_usd_exp / r.rt AS share_of_reporter,
       j.trade_value_usd_exp / c.ct AS share_of_community
FROM j JOIN r ON r.year = j.year AND r.reporter_iso = j.reporter_iso
JOIN c ON c.year = j.year AND c.reporter_iso = j.reporter_iso
      AND c.community_code IS NOT DISTINCT FROM j.community_code
WHERE j.trade_value_usd_exp > 0"""

PARTNER_CONCENTRATION_HHI_SQL = f"""
WITH p AS ({YRP_SQL}),
t AS (SELECT year, reporter_iso, sum(trade_value_usd_exp) AS total,
             count(*) FILTER (WHERE trade_value_usd_exp > 0) AS partners
      FROM p GROUP BY year, reporter_iso)
SELECT t.year, t.reporter_iso,
       sum((p.trade_value_usd_exp / t.total) * (p.trade_value_usd_exp / t.total)) AS hhi,
       t.partners, t.total AS total_exp
FROM p JOIN t ON t.year = p.year AND t.reporter_iso = p.reporter_iso
WHERE t.total > 0
GROUP BY t.year, t.reporter_iso, t.partners, t.total"""

PRODUCT_DIVERSITY_SQL = f"""
SELECT year, reporter_iso,
       count(*) FILTER (WHERE trade_value_usd_exp > 0) AS exported_headings,
       count(*) FILTER (WHERE trade_value_usd_imp > 0) AS imported_headings
FROM ({YRC_SQL}) y GROUP BY year, reporter_iso"""


def rca_sql(yrc: str) -> str:
    """The Balassa index over any table of reporter and heading totals."""
    return f"""
WITH x AS (SELECT year, reporter_iso, commodity_code, trade_value_usd_exp AS x
           FROM ({yrc}) y WHERE commodity_code IS NOT NULL),
r AS (SELECT year, reporter_iso, sum(x) AS xr FROM x GROUP BY year, reporter_iso),
p AS (SELECT year, commodity_code, sum(x) AS xp FROM x GROUP BY year, commodity_code),
a AS (SELECT year, sum(x) AS xa FROM x GROUP BY year)
SELECT x.year, x.reporter_iso, x.commodity_code, (x.x / r.xr) / (p.xp / a.xa) AS rca,
       (x.x / r.xr) / (p.xp / a.xa) >= 1 AS advantage
FROM x JOIN r ON r.year = x.year AND r.reporter_iso = x.reporter_iso
JOIN p ON p.year = x.year AND p.commodity_code = x.commodity_code
JOIN a ON a.year = x.year
WHERE x.x > 0"""


RCA_SQL = rca_sql(YRC_SQL)

COMMUNITY_WORLD_TOTALS_SQL = f"""
WITH t AS (SELECT year, community_code, sum(trade_value_usd_exp) AS trade_value_usd_exp,
                  sum(trade_value_usd_imp) AS trade_value_usd_imp
           FROM ({YR_COMMUNITIES_SQL}) c GROUP BY year, community_code)
SELECT t.year, t.community_code, p.community_color, t.trade_value_usd_exp, t.trade_value_usd_imp
FROM t LEFT JOIN ({COMMUNITY_PALETTE_SQL}) p
  ON p.community_code IS NOT DISTINCT FROM t.community_code"""

CONTINENT_TOTALS_SQL = f"""
SELECT y.year, c.continent_id, min(c.continent_name_english) AS continent_name_english,
       count(*) AS reporters, sum(y.trade_value_usd_exp) AS trade_value_usd_exp,
       sum(y.trade_value_usd_imp) AS trade_value_usd_imp
FROM ({YR_SQL}) y LEFT JOIN countries c ON c.country_iso = y.reporter_iso
GROUP BY y.year, c.continent_id"""

DIMENSION_COVERAGE_SQL = f"""
WITH y AS (SELECT commodity_code, sum(trade_value_usd_exp) AS e, sum(trade_value_usd_imp) AS i
           FROM ({YRC_SQL}) t GROUP BY commodity_code),
f AS (
    SELECT y.commodity_code,
           EXISTS (SELECT 1 FROM product_codes p WHERE p.classification = 'H0'
                   AND length(p.code) = 4 AND p.code = y.commodity_code) AS in_commodities,
           EXISTS (SELECT 1 FROM hs_product_names n WHERE n.hs = y.commodity_code) AS has_shortname,
           EXISTS (SELECT 1 FROM hs_product_names n WHERE n.hs = y.commodity_code
                   AND n.group_id IS NOT NULL) AS grouped,
           e, i
    FROM y
)
SELECT commodity_code, in_commodities, has_shortname, in_commodities AND grouped AS has_community,
       e AS trade_value_usd_exp, i AS trade_value_usd_imp
FROM f WHERE NOT (in_commodities AND has_shortname AND grouped)"""

_COMMUNITY_COUNT = f"""
    (SELECT count(*) FROM (SELECT DISTINCT community_code FROM ({_HEADING_COMMUNITY}) h) d)"""

LOOKUP_VALIDATION_SQL = f"""
SELECT 'product_codes_repeated_keys' AS "check", v AS violations, v > 0 AS fatal FROM (
    SELECT count(*) AS v FROM (SELECT classification, code FROM product_codes
                               GROUP BY classification, code HAVING count(*) > 1) a) a
UNION ALL
SELECT 'hs_names_repeated_keys', v, v > 0 FROM (
    SELECT count(*) AS v FROM (SELECT hs FROM hs_product_names GROUP BY hs
                               HAVING count(*) > 1) b) b
UNION ALL
SELECT 'correlation_bad_codes', v, false FROM (
    SELECT count(*) AS v FROM product_correlation
    WHERE (sitc1 IS NOT NULL AND NOT regexp_full_match(sitc1, '[0-9]{{5}}'))
       OR (sitc2 IS NOT NULL AND NOT regexp_full_match(sitc2, '[0-9]{{5}}'))
       OR (hs92 IS NOT NULL AND NOT regexp_full_match(hs92, '[0-9]{{6}}'))) c
UNION ALL
SELECT 'correlation_repeated_rows', v, false FROM (
    SELECT (SELECT count(*) FROM product_correlation)
         - (SELECT count(*) FROM (SELECT DISTINCT sitc1, sitc2, hs92 FROM product_correlation) x)
         AS v) d
UNION ALL
SELECT 'palette_bad_colors', v, false FROM (
    SELECT count(*) AS v FROM palette WHERE NOT regexp_full_match(color, '#[0-9a-f]{{6}}')) e
UNION ALL
SELECT 'palette_community_gap', v, v > 0 FROM (
    SELECT abs({_COMMUNITY_COUNT} - (SELECT count(*) FROM palette)) AS v) f"""


def _raw_union() -> str:
    return " UNION ALL ".join(
        f"SELECT '{s}' AS source, * FROM {spec[0]}" for s, spec in SOURCE_SPEC.items()
    )


RAW_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{s}' AS source, t.year, count(*) AS rows,
           count(*) FILTER (WHERE aggregate_level = {level}) AS detail_rows,
           count(*) FILTER (WHERE partner_iso = 'wld') AS world_partner,
           count(*) FILTER (WHERE partner_iso IS NULL) AS null_partner,
           count(*) FILTER (WHERE partner_iso IS NOT NULL AND partner_iso <> lower(partner_iso))
               AS upper_partner,
           count(*) FILTER (WHERE commodity_code IS NULL) AS null_code,
           count(*) FILTER (WHERE trade_value_usd IS NULL) AS null_value,
           count(*) FILTER (WHERE isnan(trade_value_usd)) AS nan_value,
           count(*) FILTER (WHERE trade_value_usd = 0) AS zero_value,
           count(*) - min(dd.n) AS repeated_rows
    FROM {table} t
    JOIN (SELECT year, count(*) AS n FROM (SELECT DISTINCT * FROM {table}) u GROUP BY year) dd
      ON dd.year = t.year
    GROUP BY t.year"""
    for s, (table, level, _, _) in SOURCE_SPEC.items()
)

DUPLICATE_CELLS_SQL = f"""
SELECT source, aggregate_level, trade_flow, year, reporter_iso, partner_iso, commodity_code,
       count(*) AS rows, count(DISTINCT v) AS distinct_values, min(v) AS min_value,
       max(v) AS max_value
FROM (SELECT *, CASE WHEN isnan(trade_value_usd) THEN NULL ELSE trade_value_usd END AS v
      FROM ({_raw_union()}) r) t
GROUP BY source, aggregate_level, trade_flow, year, reporter_iso, partner_iso, commodity_code
HAVING count(*) >= 2"""

DEDUP_RAW_ROWS_SQL = f"SELECT DISTINCT * FROM ({_raw_union()}) r"

_RECON_ROWS = """
    SELECT trade_flow, year, reporter_iso, partner_iso, commodity_code, aggregate_level,
           CASE WHEN isnan(trade_value_usd) THEN NULL ELSE trade_value_usd END AS v
    FROM hs92_trade
    WHERE year BETWEEN 1988 AND 2020 AND partner_iso IS NOT NULL AND partner_iso <> 'wld'
      AND commodity_code IS NOT NULL"""

LEVEL_RECONCILIATION_SQL = f"""
WITH r AS ({_RECON_ROWS}),
rep AS (SELECT trade_flow, year, reporter_iso, partner_iso, commodity_code,
               coalesce(sum(v), 0) AS reported
        FROM r WHERE aggregate_level = 4
        GROUP BY trade_flow, year, reporter_iso, partner_iso, commodity_code),
sm AS (SELECT trade_flow, year, reporter_iso, partner_iso, substr(commodity_code, 1, 4)
               AS commodity_code, coalesce(sum(v), 0) AS summed
       FROM r WHERE aggregate_level = 6
       GROUP BY trade_flow, year, reporter_iso, partner_iso, substr(commodity_code, 1, 4))
SELECT coalesce(a.trade_flow, b.trade_flow) AS trade_flow, coalesce(a.year, b.year) AS year,
       coalesce(a.reporter_iso, b.reporter_iso) AS reporter_iso,
       coalesce(a.partner_iso, b.partner_iso) AS partner_iso,
       coalesce(a.commodity_code, b.commodity_code) AS commodity_code,
       a.reported, b.summed, b.summed - a.reported AS diff
FROM rep a FULL JOIN sm b
  ON a.trade_flow = b.trade_flow AND a.year = b.year AND a.reporter_iso = b.reporter_iso
 AND a.partner_iso = b.partner_iso AND a.commodity_code = b.commodity_code"""

WORLD_PARTNER_RECONCILIATION_SQL = """
WITH r AS (
    SELECT trade_flow, year, reporter_iso, partner_iso, commodity_code,
           CASE WHEN isnan(trade_value_usd) THEN NULL ELSE trade_value_usd END AS v
    FROM hs92_trade
    WHERE aggregate_level = 6 AND year BETWEEN 1988 AND 2020 AND commodity_code IS NOT NULL
), w AS (
    SELECT trade_flow, year, reporter_iso, commodity_code, coalesce(sum(v), 0) AS world
    FROM r WHERE partner_iso = 'wld' GROUP BY trade_flow, year, reporter_iso, commodity_code
), p AS (
    SELECT trade_flow, year, reporter_iso, commodity_code, coalesce(sum(v), 0) AS partners
    FROM r WHERE partner_iso IS NOT NULL AND partner_iso <> 'wld'
    GROUP BY trade_flow, year, reporter_iso, commodity_code
)
SELECT coalesce(w.trade_flow, p.trade_flow) AS trade_flow, coalesce(w.year, p.year) AS year,
       coalesce(w.reporter_iso, p.reporter_iso) AS reporter_iso,
       coalesce(w.commodity_code, p.commodity_code) AS commodity_code,
       w.world, p.partners, w.world - p.partners AS gap
FROM w FULL JOIN p
  ON w.trade_flow = p.trade_flow AND w.year = p.year AND w.reporter_iso = p.reporter_iso
 AND w.commodity_code = p.commodity_code"""

CROSSWALK_CONFLICTS_SQL = """
SELECT 'sitc1_sitc2' AS mapping, sitc1 AS source_code, count(DISTINCT sitc2) AS targets,
       min(sitc2) AS chosen, bool_or(sitc2 IS NULL) AS has_null_target
FROM product_correlation GROUP BY sitc1 HAVING count(DISTINCT sitc2) >= 2
UNION ALL
SELECT 'sitc2_hs92', sitc2, count(DISTINCT hs92), min(hs92), bool_or(hs92 IS NULL)
FROM product_correlation GROUP BY sitc2 HAVING count(DISTINCT hs92) >= 2"""

CROSSWALK_ROUTE_DIFF_SQL = f"""
WITH x1 AS ({CROSSWALK_SITC1_SITC2_SQL}), x2 AS ({CROSSWALK_SITC2_HS92_SQL}),
d AS (SELECT sitc1, min(hs92) AS direct FROM product_correlation GROUP BY sitc1)
SELECT x1.sitc1, x2.hs92 AS via_sitc2, d.direct
FROM x1 LEFT JOIN x2 ON x1.sitc2 IS NOT DISTINCT FROM x2.sitc2
JOIN d ON d.sitc1 IS NOT DISTINCT FROM x1.sitc1
WHERE x2.hs92 IS DISTINCT FROM d.direct"""

UNMAPPED_CODES_SQL = f"""
SELECT 'sitc1' AS source, d.commodity_code, count(*) AS records,
       coalesce(sum(d.trade_value_usd), 0) AS trade_value_usd,
       min(d.year) AS first_year, max(d.year) AS last_year
FROM ({_detail('sitc1')}) d
LEFT JOIN ({CROSSWALK_SITC1_SITC2_SQL}) x1 ON d.commodity_code IS NOT DISTINCT FROM x1.sitc1
LEFT JOIN ({CROSSWALK_SITC2_HS92_SQL}) x2 ON x1.sitc2 IS NOT DISTINCT FROM x2.sitc2
WHERE coalesce(x2.hs92, '999999') = '999999'
GROUP BY d.commodity_code
UNION ALL
SELECT 'sitc2', d.commodity_code, count(*), coalesce(sum(d.trade_value_usd), 0),
       min(d.year), max(d.year)
FROM ({_detail('sitc2')}) d
LEFT JOIN ({CROSSWALK_SITC2_HS92_SQL}) x2 ON d.commodity_code IS NOT DISTINCT FROM x2.sitc2
WHERE coalesce(x2.hs92, '999999') = '999999'
GROUP BY d.commodity_code"""

SOURCE_COVERAGE_SQL = f"""
WITH h AS ({HEADING_ROLLUP_SQL}), c AS ({CONSOLIDATE_MAX_SQL}),
hc AS (SELECT trade_flow, year, reporter_iso,
              count(*) FILTER (WHERE source = 'hs92') AS hs92_cells,
              count(*) FILTER (WHERE source = 'sitc1') AS sitc1_cells,
              count(*) FILTER (WHERE source = 'sitc2') AS sitc2_cells
       FROM h GROUP BY trade_flow, year, reporter_iso),
cc AS (SELECT trade_flow, year, reporter_iso, count(*) AS consolidated_cells FROM c
       GROUP BY trade_flow, year, reporter_iso)
SELECT hc.trade_flow, hc.year, hc.reporter_iso, hs92_cells, sitc1_cells, sitc2_cells,
       cc.consolidated_cells,
       CAST((hs92_cells > 0)::INT + (sitc1_cells > 0)::INT + (sitc2_cells > 0)::INT AS INTEGER)
           AS sources
FROM hc JOIN cc ON cc.trade_flow = hc.trade_flow AND cc.year = hc.year
               AND cc.reporter_iso = hc.reporter_iso"""

SOURCE_WINNER_SHARE_SQL = f"""
WITH h AS ({HEADING_ROLLUP_SQL}), c AS ({CONSOLIDATE_MAX_SQL})
SELECT h.year, h.source, count(*) AS cells_present,
       count(*) FILTER (WHERE h.trade_value_usd = c.trade_value_usd) AS cells_won,
       coalesce(sum(c.trade_value_usd) FILTER (WHERE h.trade_value_usd = c.trade_value_usd), 0)
           AS value_won
FROM h JOIN c ON c.trade_flow = h.trade_flow AND c.year = h.year
             AND c.reporter_iso = h.reporter_iso AND c.partner_iso = h.partner_iso
             AND c.commodity_code IS NOT DISTINCT FROM h.commodity_code
GROUP BY h.year, h.source"""

_TOTALS_BY = "source, year, trade_flow"

VALUE_CONSERVATION_CHECK_SQL = f"""
WITH d AS (SELECT {_TOTALS_BY}, coalesce(sum(trade_value_usd), 0) AS detail_total
           FROM ({DETAIL_SLICE_SQL}) x GROUP BY {_TOTALS_BY}),
l6 AS (SELECT {_TOTALS_BY}, coalesce(sum(trade_value_usd), 0) AS level6_total FROM (
           SELECT 'hs92' AS source, * FROM ({_detail('hs92')}) a
           UNION ALL SELECT 'sitc1', * FROM ({_converted('sitc1')}) b
           UNION ALL SELECT 'sitc2', * FROM ({_converted('sitc2')}) c) y
       GROUP BY {_TOTALS_BY}),
l4 AS (SELECT {_TOTALS_BY}, coalesce(sum(trade_value_usd), 0) AS level4_total
       FROM ({HEADING_ROLLUP_SQL}) z GROUP BY {_TOTALS_BY})
SELECT d.source, d.year, d.trade_flow, d.detail_total, l6.level6_total, l4.level4_total,
       abs(d.detail_total - l6.level6_total)
           <= 1e-9 * greatest(abs(d.detail_total), abs(l6.level6_total), 1)
       AND abs(d.detail_total - l4.level4_total)
           <= 1e-9 * greatest(abs(d.detail_total), abs(l4.level4_total), 1) AS conserved
FROM d LEFT JOIN l6 ON l6.source = d.source AND l6.year = d.year AND l6.trade_flow = d.trade_flow
LEFT JOIN l4 ON l4.source = d.source AND l4.year = d.year AND l4.trade_flow = d.trade_flow"""

HISTORIC_SERIES_SQL = f"""
SELECT * FROM ({SUBHEADING_SERIES_SQL}) l6
UNION ALL
SELECT * FROM ({CONSOLIDATE_MAX_SQL}) l4"""

SITC1_HARMONISATION_SQL = f"""
SELECT * FROM ({CONVERT_SITC1_SQL}) l6
UNION ALL
SELECT aggregate_level, trade_flow, year, reporter_iso, partner_iso, commodity_code,
       trade_value_usd
FROM ({_headings('sitc1')}) l4"""

CONSOLIDATED_FROM_HEADINGS_SQL = CONSOLIDATE_MAX_SQL

PUBLISHED_TABLES_SQL = CONSOLIDATED_YRPC_SQL

RAW_LANDING_ROUNDTRIP_SQL = _raw_union()

RAW_INGEST_QUARANTINE_SQL = f"""
SELECT *, CASE
    WHEN trade_flow IS NULL OR trade_flow NOT IN ('export', 'import', 're-export', 're-import')
        THEN 'bad_flow'
    WHEN commodity_code IS NULL THEN 'null_code'
    WHEN NOT ((commodity_code = 'TOTAL' AND aggregate_level = 0)
              OR (regexp_full_match(commodity_code, '[0-9]+')
                  AND length(commodity_code) = aggregate_level)) THEN 'bad_code'
    WHEN partner_iso IS NULL THEN 'null_partner'
    WHEN partner_iso <> lower(partner_iso) THEN 'upper_partner'
    WHEN isnan(trade_value_usd) OR trade_value_usd < 0 THEN 'bad_value'
    END AS reason
FROM ({_raw_union()}) r"""

STREAM_HEADING_SUMS_SQL = f"""
SELECT aggregate_level, trade_flow, year, reporter_iso, partner_iso, commodity_code,
       trade_value_usd
FROM ({_headings('hs92')}) h"""


def bilateral_sql(series: str) -> str:
    """``yrpc`` over any level-4 series given as SQL with flow-keyed cells."""
    return _bilateral(series)
