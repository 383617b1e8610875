"""The hand-worked 16-row fixture: one year (1990), one reporter (chl).

The rows are made up for the tests; each exercises one rule (world and NULL
partners dropped, a coarse level dropped, netting, clamping at zero, two-hop
conversion, NULL matching NULL, the unmapped code, the maximum over sources).
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

TRADE = pa.schema(
    [
        ("aggregate_level", pa.int32()),
        ("trade_flow", pa.string()),
        ("year", pa.int32()),
        ("reporter_iso", pa.string()),
        ("partner_iso", pa.string()),
        ("commodity_code", pa.string()),
        ("trade_value_usd", pa.float64()),
    ]
)

HS92 = [
    (6, "export", "arg", "010210", 60.0),
    (6, "export", "arg", "010290", 40.0),
    (6, "export", "wld", "010210", 999.0),
    (6, "export", None, "010210", 5.0),
    (2, "export", "arg", "01", 777.0),
    (6, "re-export", "arg", "010210", 30.0),
    (6, "re-export", "per", "010210", 7.0),
    (6, "import", "bra", "010111", None),
    (6, "import", "arg", "020110", 10.0),
    (6, "re-import", "arg", "020110", 25.0),
]
SITC1 = [
    (5, "export", "arg", "00110", 70.0),
    (5, "export", "arg", "00120", 50.0),
    (5, "export", "arg", "77777", 8.0),
]
SITC2 = [
    (5, "export", "arg", "00111", 90.0),
    (5, "import", "bra", "88888", 4.0),
    (5, "import", "arg", "00119", 15.0),
]
CORRELATION = [
    ("00110", "00111", "010290"),
    ("00110", "00119", "010111"),
    ("00120", "00111", "010210"),
    ("00120", None, "020110"),
]
CODES = [("H0", "01"), ("H0", "0101"), ("H0", "0102"), ("H0", "0201"), ("H0", "010210"), ("H1", "0101")]
NAMES = [("0101", "c1"), ("0102", "c1"), ("010210", "c1")]


def _trade(rows):
    cols = list(zip(*[(lv, fl, 1990, "chl", p, c, v) for lv, fl, p, c, v in rows]))
    return pa.table([pa.array(c, type=f.type) for c, f in zip(cols, TRADE)], schema=TRADE)


def write_fixture(folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, rows in (("hs92_trade", HS92), ("sitc1_trade", SITC1), ("sitc2_trade", SITC2)):
        pq.write_table(_trade(rows), f"{folder}/{name}.parquet")
    s1, s2, hs = zip(*CORRELATION)
    pq.write_table(pa.table({"sitc1": list(s1), "sitc2": list(s2), "hs92": list(hs)}), f"{folder}/product_correlation.parquet")
    cls, code = zip(*CODES)
    pq.write_table(
        pa.table({"classification": list(cls), "code": list(code), "description": [f"Product {c}" for c in code]}),
        f"{folder}/product_codes.parquet",
    )
    hs_codes, groups = zip(*NAMES)
    pq.write_table(
        pa.table(
            {
                "hs": list(hs_codes),
                "product_name": [f"Short {h}" for h in hs_codes],
                "group_id": list(groups),
                "group_name": [f"Community {g}" for g in groups],
            }
        ),
        f"{folder}/hs_product_names.parquet",
    )
    pq.write_table(
        pa.table({"position": pa.array([1, 2], pa.int32()), "color": ["#000001", "#000002"]}),
        f"{folder}/palette.parquet",
    )
    pq.write_table(
        pa.table(
            {
                "country_iso": ["chl", "arg", "bra", "wld"],
                "country_name_english": ["Chile", "Argentina", "Brazil", "World"],
                "country_fullname_english": ["Chile", "Argentina", "Brazil", "World"],
                "continent_id": pa.array([2, 2, 2, None], pa.int32()),
                "continent_name_english": ["Americas", "Americas", "Americas", None],
                "customs_union_member": pa.array([False, True, True, None], pa.bool_()),
            }
        ),
        f"{folder}/countries.parquet",
    )
    return folder
