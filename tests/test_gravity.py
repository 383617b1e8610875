"""Ratios of the gravity model: recovered from made-up trade, and compared with plain scaling."""

from __future__ import annotations

import numpy as np
import pytest

from tradeweave import schemas
from tradeweave.operators.gravity import gravity_effects, pair_trade
from tradeweave.plans import analyses
from tradeweave.session import run_dir
from tradeweave.sources import load_tables

# Made-up countries: three on each of two continents; a, b and d are in the union; x has no continent.
PLACES = [(c, c, c, 1 + (c > "c"), None, c in "abd") for c in "abcdef"] + [("x", "x", "x", None, None, True)]


def ties(i, j):
    (*_, ci, _, ui), (*_, cj, _, uj) = i, j
    return ci == cj, ui and uj


def effects(spark, trade, places=PLACES):
    yrpc = spark.createDataFrame([(y, i, j, h, float(v), 0.0) for y, i, j, h, v in trade], schemas.BILATERAL)
    rows = gravity_effects(yrpc, spark.createDataFrame(places, schemas.COUNTRIES), run_dir(spark, "gravity")).collect()
    return {(r.decade, r.effect): (r.trade_ratio, r.pairs) for r in rows}


def test_known_ratios_are_found(spark):
    draw = np.random.default_rng(3)
    trade = []
    for year, ratios in ((1968, (3.0, 0.2)), (1969, (3.0, 0.2)), (1970, (0.5, 40.0))):
        out, into = np.exp(draw.normal(8, 3, (2, 6)))
        for a, i in enumerate(PLACES[:6]):
            for b, j in enumerate(PLACES[:6]):
                value = out[a] * into[b] * np.prod([r for r, tie in zip(ratios, ties(i, j)) if tie])
                # Two headings add up; trade with itself and with x doesn't count.
                trade += [(year, i[0], j[0], "0101", value / 4), (year, i[0], j[0], None, value * 3 / 4)]
        trade.append((year, "a", "x", "0101", 1e12))
    got = effects(spark, trade)
    assert got == {
        (1960, "same_continent"): (pytest.approx(3.0), 60),
        (1960, "customs_union"): (pytest.approx(0.2), 60),
        (1970, "same_continent"): (pytest.approx(0.5), 30),
        (1970, "customs_union"): (pytest.approx(40.0), 30),
    }


def test_no_ratios_where_none_or_many_fit(spark):
    every = [(i[0], j[0], ties(i, j)) for i in PLACES[:6] for j in PLACES[:6] if i != j]
    trade = [(1965, i, j, "0101", 5 + ord(i) % 3 * ord(j) % 7) for i, j, (_, union) in every if not union]  # ratio 0
    trade += [(1975, i, j, "0101", 5 + ord(i) * ord(j) % 7) for i, j, _ in every if "a" in (i, j)]  # settled by totals
    trade += [(1985, i, j, "0101", 5 + ord(i) * ord(j) % 7) for i, j, _ in every if not {"a", "b"} & {i, j}]  # no union
    got = effects(spark, trade)
    assert {ratio for ratio, _ in got.values()} == {None}
    assert [got[decade, "customs_union"][1] for decade in (1960, 1970, 1980)] == [30, 30, 12]
    assert effects(spark, []) == {}


def scaled_ratios(pairs):
    """One decade's ratios by scaling exporters, importers and ties in turn until nothing moves."""
    years = {}
    for r in pairs:
        years.setdefault(r.year, {})[r.reporter_iso, r.partner_iso] = r.value
    place = {r.reporter_iso: (r.from_continent, r.from_member) for r in pairs}
    place |= {r.partner_iso: (r.to_continent, r.to_member) for r in pairs}
    keys = [(y, i, j) for y, t in years.items() for i in {a for a, _ in t} for j in {b for _, b in t} if i != j]
    actual = np.array([years[y].get((i, j), 0.0) for y, i, j in keys])
    groups = [np.unique([f"{k[0]} {k[side]}" for k in keys], return_inverse=True)[1] for side in (1, 2)]
    marks = [np.array([place[i][0] == place[j][0] for _, i, j in keys]), np.array([place[i][1] and place[j][1] for _, i, j in keys])]
    fitted, ratios = np.ones(len(keys)), np.ones(2)
    for _ in range(20000):
        for own in groups:
            fitted *= (np.bincount(own, actual) / np.bincount(own, fitted))[own]
        moves = [actual[m].sum() / fitted[m].sum() for m in marks]
        for k, m in enumerate(marks):
            move = actual[m].sum() / fitted[m].sum()
            fitted[m] *= move
            ratios[k] *= move
        if max(abs(np.log(moves))) < 1e-11:
            break
    return ratios, len(keys)


def test_given_tables_agree_with_plain_scaling(spark, sf001):
    got = {(r.decade, r.effect): (r.trade_ratio, r.pairs) for r in analyses.gravity_effects(spark, sf001).collect()}
    assert {d for d, _ in got} == {1960, 1970, 1980, 1990, 2000, 2010, 2020}
    t = load_tables(spark, sf001)
    pairs = pair_trade(analyses.bilateral(t), t.countries).where("decade = 2020").collect()
    ratios, n = scaled_ratios(pairs)
    assert got[2020, "same_continent"] == (pytest.approx(ratios[0], rel=1e-6), n)
    assert got[2020, "customs_union"] == (pytest.approx(ratios[1], rel=1e-6), n)
