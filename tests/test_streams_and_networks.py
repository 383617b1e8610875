"""Streams against their batch queries; network measures against direct solutions."""

from __future__ import annotations

import os

import numpy as np

from compare import assert_same_rows
from tradeweave import schemas
from tradeweave.operators import network
from tradeweave.plans import queries as q
from tradeweave.session import run_dir
from tradeweave.sources import table_path
from tradeweave.streaming import incremental


def split_copy(spark, root, table, out, parts=4):
    """The table rewritten as several files, so a stream sees several batches."""
    path = f"{out}/{table}"
    spark.read.parquet(table_path(root, table)).repartition(parts).write.parquet(path)
    return path


def test_heading_sums_stream_in_batches(spark, odd):
    out = run_dir(spark, "stream-test")
    source = split_copy(spark, odd, "hs92_trade", out)
    incremental.heading_sums_stream(spark, source, f"{out}/t", f"{out}/c", files_per_batch=1)
    got = [tuple(r) for r in incremental.read_heading_sums(spark, f"{out}/t").collect()]
    batch = q.heading_rollup(spark, odd).where("source = 'hs92'").drop("source")
    assert_same_rows(got, [tuple(r) for r in batch.collect()])


def test_heading_sums_stream_goes_on_after_a_restart(spark, odd):
    out = run_dir(spark, "stream-test")
    source, rows = f"{out}/hs92_trade", spark.read.parquet(table_path(odd, "hs92_trade"))
    for part in (rows.where("year % 2 = 0"), rows.where("year % 2 = 1 OR year IS NULL"), rows.limit(0)):
        part.write.mode("append").parquet(source)
        incremental.heading_sums_stream(spark, source, f"{out}/t", f"{out}/c")
    got = [tuple(r) for r in incremental.read_heading_sums(spark, f"{out}/t").collect()]
    batch = q.heading_rollup(spark, odd).where("source = 'hs92'").drop("source")
    assert_same_rows(got, [tuple(r) for r in batch.collect()])


def test_yrpc_stream_in_batches(spark, odd):
    out = run_dir(spark, "stream-test")
    source = split_copy(spark, odd, "hs92_trade", out)
    incremental.bilateral_stream(spark, source, f"{out}/t", f"{out}/c", files_per_batch=1)
    got = [tuple(r) for r in incremental.read_bilateral(spark, f"{out}/t").collect()]
    assert_same_rows(got, [tuple(r) for r in q.yrpc(spark, odd).collect()])


def test_dedup_stream_in_batches(spark, odd):
    out = run_dir(spark, "stream-test")
    sources = {
        s: split_copy(spark, odd, t, out) for s, t in (("hs92", "hs92_trade"), ("sitc1", "sitc1_trade"), ("sitc2", "sitc2_trade"))
    }
    incremental.dedup_stream(spark, sources, f"{out}/t", f"{out}/c", files_per_batch=1)
    got = [tuple(r) for r in incremental.read_dedup(spark, f"{out}/t").collect()]
    assert_same_rows(got, [tuple(r) for r in q.dedup_raw_rows(spark, odd).collect()])


def test_dedup_stream_drops_repeats_after_a_restart(spark):
    out = run_dir(spark, "stream-test")
    row = lambda year, value: (6, "export", year, "aaa", None, "010101", value)
    for rows in ([row(2001, 1.0), row(2001, 1.0)], [row(2001, 1.0), row(2001, None), row(2002, float("nan"))], [row(2002, float("nan"))]):
        spark.createDataFrame(rows, schemas.TRADE).write.mode("append").parquet(f"{out}/raw")
        incremental.dedup_stream(spark, {"hs92": f"{out}/raw"}, f"{out}/t", f"{out}/c")
    got = sorted(str(r.trade_value_usd) for r in incremental.read_dedup(spark, f"{out}/t").collect())
    assert got == ["1.0", "None", "nan"]
    # The stored rows are the only state; no second copy of them lies beside the checkpoint.
    assert not os.path.exists(f"{out}/c/state")


def test_pagerank_solves_its_equation(spark, sf001):
    ranks = q.partner_pagerank(spark, sf001).toPandas()
    edges = q.yrp(spark, sf001).where("trade_value_usd_exp > 0").toPandas()
    for year, r in ranks.groupby("year"):
        assert abs(r["rank"].sum() - 1) < 1e-9
        e = edges[edges.year == year]
        rank = dict(zip(r.country_iso, r["rank"]))
        n = len(rank)
        out_w = e.groupby("reporter_iso").trade_value_usd_exp.sum()
        dangling = sum(v for c, v in rank.items() if c not in out_w.index)
        inflow = {c: 0.0 for c in rank}
        for row in e.itertuples():
            inflow[row.partner_iso] += rank[row.reporter_iso] * row.trade_value_usd_exp / out_w[row.reporter_iso]
        for c in rank:
            assert abs(rank[c] - (0.15 / n + 0.85 * (inflow[c] + dangling / n))) < 1e-9


def test_eci_matches_direct_eigenvector(spark, sf001):
    eci = q.economic_complexity(spark, sf001).toPandas()
    adv = q.rca(spark, sf001).where("advantage").toPandas()
    year = int(eci.year.mode()[0]) if len(eci) else int(adv.year.min())
    pairs = adv[adv.year == year]
    reporters = sorted(pairs.reporter_iso.unique())
    products = sorted(pairs.commodity_code.unique())
    m = np.zeros((len(reporters), len(products)))
    for row in pairs.itertuples():
        m[reporters.index(row.reporter_iso), products.index(row.commodity_code)] = 1
    k_c, k_p = m.sum(1), m.sum(0)
    w = (m / k_c[:, None]) @ (m / k_p[None, :]).T
    values, vectors = np.linalg.eig(w)
    order = np.argsort(-values.real)
    if eci[eci.year == year].empty:
        # No rows is only right when the second-largest eigenvalue repeats.
        top = values.real[order]
        assert abs(top[1] - top[0]) < 1e-6 or abs(top[1] - top[2]) < 1e-6
        return
    v = vectors[:, order[1]].real
    v = (v - v.mean()) / v.std()
    if np.corrcoef(v, k_c)[0, 1] < 0:
        v = -v
    got = eci[eci.year == year].set_index("reporter_iso").loc[reporters]
    assert np.allclose(got.eci.to_numpy(), v, atol=1e-6)
    assert (got.diversity.to_numpy() == k_c).all()


def test_proximity_matches_pair_counts(spark, sf001):
    adv = q.rca(spark, sf001).where("advantage").where("year = 2000").toPandas()
    held = adv.groupby("reporter_iso").commodity_code.apply(set)
    k = adv.groupby("commodity_code").reporter_iso.nunique()
    got = q.product_proximity(spark, sf001).where("year = 2000").toPandas()
    assert len(got) > 0
    for row in got.sample(min(200, len(got)), random_state=1).itertuples():
        co = sum(1 for s in held if row.commodity_code_a in s and row.commodity_code_b in s)
        assert row.co_reporters == co
        assert abs(row.proximity - co / max(k[row.commodity_code_a], k[row.commodity_code_b])) < 1e-12
    assert (got.commodity_code_a < got.commodity_code_b).all()
