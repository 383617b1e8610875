"""Forecasts, anomalies and complexity on small made-up tables, and on the given ones."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from conftest import data_dir
from tradeweave import schemas
from tradeweave.operators import indicators, network
from tradeweave.plans import queries as q

YR = "year int, reporter_iso string, trade_value_usd_exp double, trade_value_usd_imp double"


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_forecast_is_no_worse_than_last_year(spark, tables):
    root = data_dir(tables)
    if not os.path.isdir(root):
        pytest.skip(f"no {tables} tables")
    yr = {(r.year, r.reporter_iso): r.trade_value_usd_exp for r in q.yr(spark, root).collect()}
    forecast = {r.reporter_iso: r.predicted_exp for r in q.export_forecast(spark, root).collect()}
    targets = {c for _, c in yr if all((yr.get((y, c)) or 0) > 0 for y in range(2015, 2020))}
    assert forecast.keys() == targets and min(forecast.values(), default=1) > 0
    known = [c for c in targets if (yr.get((2020, c)) or 0) > 0]
    error = lambda guess: np.median([abs(math.log(guess(c) / yr[2020, c])) for c in known])
    assert not known or error(forecast.get) <= error(lambda c: yr[2019, c])


@pytest.mark.parametrize("swings", [True, False])
def test_forecast_blends_only_where_that_did_better(spark, swings):
    # Made-up exports: swinging around a level, or growing by a tenth each year.
    value = lambda y: 100.0 * (2 if y % 2 else 1) if swings else 100.0 * 1.1 ** (y - 2000)
    rows = [(y, c, value(y), 0.0) for y in range(2000, 2021) for c in ("aaa", "bbb")]
    got = indicators.level_forecast(spark.createDataFrame(rows, YR)).collect()
    last, before = value(2019), value(2018)
    expected = last**0.9 * before**0.1 if swings else last
    assert len(got) == 2 and all(abs(r.predicted_exp / expected - 1) < 1e-9 for r in got)


def test_anomalies_are_known_breaks(spark):
    # Made-up cells: a jump in 2003, a partner reporting 20 times as much, a steady one.
    rows = [(y, "aaa", "bbb", "0101", 1.0 if y < 2003 else 50.0, 0.0) for y in range(2000, 2004)]
    rows += [(2000, "ccc", "ddd", None, 5.0, 0.0), (2000, "ddd", "ccc", None, 0.0, 100.0)]
    rows += [(y, "eee", "bbb", "0101", 7.0, 0.0) for y in range(2000, 2004)]
    got = indicators.anomalous_cells(spark.createDataFrame(rows, schemas.BILATERAL)).collect()
    found = {(r.year, r.reporter_iso, r.history_break, r.mirror_break) for r in got}
    assert found == {(2003, "aaa", True, False), (2000, "ccc", False, True)}


def test_complexity_on_a_connected_table(spark):
    # Made-up advantages that connect all four reporters.
    held = {"aaa": "pqrs", "bbb": "pq", "ccc": "qr", "ddd": "s"}
    rows = [(2000, c, p, True) for c, products in held.items() for p in products]
    rca = spark.createDataFrame(rows, "year int, reporter_iso string, commodity_code string, advantage boolean")
    got = {r.reporter_iso: r for r in network.economic_complexity(rca).collect()}
    m = np.array([[float(p in products) for p in "pqrs"] for products in held.values()])
    diversity = m.sum(1)
    w = (m / diversity[:, None]) @ (m / m.sum(0)).T
    values, vectors = np.linalg.eig(w)
    v = vectors[:, np.argsort(-values.real)[1]].real
    v = (v - v.mean()) / v.std()
    v *= np.sign(np.corrcoef(v, diversity)[0, 1])
    assert [got[c].diversity for c in held] == list(diversity)
    assert np.allclose([got[c].eci for c in held], v, atol=1e-6)
