"""Trade-network and product-space measures per year.

Proximities are joins and sums. PageRank, economic complexity and the support of
headings by a reporter's advantages are solved exactly per year, in one ``applyInPandas`` task with numpy, from the
sparse inputs that Spark aggregates. A year's matrix is bounded by the fixed key
space (countries x countries or countries x headings), not by the number of
records, so the group handed to one task does not grow with the data volume;
years run in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAMPING = 0.85
# Eigenvalues closer than this count as repeated (the ECI is then undefined).
EIGEN_TOL = 1e-9

PAGERANK_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("country_iso", T.StringType()),
        T.StructField("rank", T.DoubleType()),
    ]
)

ECI_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("reporter_iso", T.StringType()),
        T.StructField("diversity", T.LongType()),
        T.StructField("eci", T.DoubleType()),
    ]
)


def _pagerank_year(edges: pd.DataFrame) -> pd.DataFrame:
    year = int(edges["year"].iloc[0])
    nodes = np.array(sorted(set(edges["src"]) | set(edges["dst"])), dtype=object)
    index = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    np.add.at(
        weights,
        (edges["src"].map(index).to_numpy(), edges["dst"].map(index).to_numpy()),
        edges["w"].to_numpy(dtype=float),
    )
    out_weight = weights.sum(axis=1)
    dangling = out_weight == 0
    transition = np.divide(weights, out_weight[:, None], out=np.zeros_like(weights), where=~dangling[:, None])
    # rank = (1-d)/N + d * (P^T rank + (dangling . rank)/N): solve the linear system.
    system = np.eye(n) - DAMPING * (transition.T + np.outer(np.ones(n), dangling) / n)
    rank = np.linalg.solve(system, np.full(n, (1 - DAMPING) / n))
    rank = rank / rank.sum()
    return pd.DataFrame({"year": year, "country_iso": nodes, "rank": rank})


def partner_pagerank(yrp: DataFrame) -> DataFrame:
    """Weighted PageRank of each year's reporter-to-partner net-export network."""
    edges = yrp.where(F.col("trade_value_usd_exp") > 0).select(
        "year",
        F.col("reporter_iso").alias("src"),
        F.col("partner_iso").alias("dst"),
        F.col("trade_value_usd_exp").alias("w"),
    )
    return edges.groupBy("year").applyInPandas(_pagerank_year, PAGERANK_SCHEMA)


def _advantage_matrix(pairs: pd.DataFrame):
    reporters = np.array(sorted(pairs["reporter_iso"].unique()), dtype=object)
    products = np.array(sorted(pairs["commodity_code"].unique()), dtype=object)
    r_index = {c: i for i, c in enumerate(reporters)}
    p_index = {c: i for i, c in enumerate(products)}
    m = np.zeros((len(reporters), len(products)))
    m[pairs["reporter_iso"].map(r_index).to_numpy(), pairs["commodity_code"].map(p_index).to_numpy()] = 1.0
    return reporters, products, m


def _eci_year(pairs: pd.DataFrame) -> pd.DataFrame:
    year = int(pairs["year"].iloc[0])
    reporters, _, m = _advantage_matrix(pairs)
    empty = pd.DataFrame(
        {
            "year": pd.Series(dtype="int32"),
            "reporter_iso": pd.Series(dtype=object),
            "diversity": pd.Series(dtype="int64"),
            "eci": pd.Series(dtype="float64"),
        }
    )
    if len(reporters) < 3:
        return empty
    k_c = m.sum(axis=1)
    k_p = m.sum(axis=0)
    # W = D_c^-1 M D_p^-1 M^T is similar to the symmetric S = D_c^-1/2 M D_p^-1 M^T D_c^-1/2.
    scaled = m / np.sqrt(k_c)[:, None] / np.sqrt(k_p)[None, :]
    s = scaled @ scaled.T
    values, vectors = np.linalg.eigh(s)
    if len(values) < 2 or abs(values[-1] - values[-2]) <= EIGEN_TOL or (
        len(values) > 2 and abs(values[-2] - values[-3]) <= EIGEN_TOL
    ):
        return empty
    v = vectors[:, -2] / np.sqrt(k_c)
    eci = (v - v.mean()) / v.std()
    if np.corrcoef(eci, k_c)[0, 1] < 0:
        eci = -eci
    return pd.DataFrame(
        {"year": year, "reporter_iso": reporters, "diversity": k_c.astype("int64"), "eci": eci}
    )


def economic_complexity(rca: DataFrame) -> DataFrame:
    """Economic complexity index per reporter and year from advantage headings."""
    pairs = rca.where(F.col("advantage")).select("year", "reporter_iso", "commodity_code")
    return pairs.groupBy("year").applyInPandas(_eci_year, ECI_SCHEMA)


def product_proximity(rca: DataFrame) -> DataFrame:
    """Co-advantage proximity of heading pairs per year, min of the two conditionals.

    A reporter's headings of a year (at most the heading list) are paired where they
    are gathered; the counts are then added up over reporters.
    """
    held = (
        rca.where(F.col("advantage"))
        .groupBy("year", "reporter_iso")
        .agg(F.collect_set("commodity_code").alias("headings"))
    )
    one = held.select("year", "headings", F.explode("headings").alias("commodity_code_a"))
    later = F.filter("headings", lambda h: h > F.col("commodity_code_a"))
    pairs = (
        one.select("year", "commodity_code_a", F.explode(later).alias("commodity_code_b"))
        .groupBy("year", "commodity_code_a", "commodity_code_b")
        .agg(F.count("*").alias("co_reporters"))
    )
    holders = one.groupBy("year", "commodity_code_a").agg(F.count("*").alias("k_a"))
    others = holders.select("year", F.col("commodity_code_a").alias("commodity_code_b"), F.col("k_a").alias("k_b"))
    return (
        pairs.join(holders, ["year", "commodity_code_a"])
        .join(others, ["year", "commodity_code_b"])
        .select(
            "year",
            "commodity_code_a",
            "commodity_code_b",
            "co_reporters",
            (F.col("co_reporters") / F.greatest("k_a", "k_b")).alias("proximity"),
        )
    )


def _support_year(held: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    a, b = pairs["commodity_code_a"], pairs["commodity_code_b"]
    codes = pd.Index(sorted(set(a) | set(b)))
    reporters = pd.Index(sorted(held["reporter_iso"].unique()))
    near = np.zeros((len(codes), len(codes)))
    near[codes.get_indexer(a), codes.get_indexer(b)] = pairs["proximity"]
    held = held[held["commodity_code"].isin(codes)]
    has = np.zeros((len(reporters), len(codes)))
    has[reporters.get_indexer(held["reporter_iso"]), codes.get_indexer(held["commodity_code"])] = 1.0
    support = has @ (near + near.T)
    row, column = np.nonzero(support)
    return pd.DataFrame(
        {
            "year": pairs["year"].iloc[0] if len(pairs) else 0,
            "reporter_iso": reporters.to_numpy(dtype=object)[row],
            "commodity_code": codes.to_numpy(dtype=object)[column],
            "proximity": support[row, column],
        }
    )


def export_opportunities(yrc: DataFrame, rca: DataFrame, pairs: DataFrame) -> DataFrame:
    """Headings that a reporter has no advantage in, by how close they are to those it has.

    ``density`` is the share of a heading's proximity that lies with the reporter's
    advantages. It is a matrix product for each year, advantages times proximities; headings
    that the reporter doesn't export at all are included, with ``exports_now`` 0.
    ``pairs`` is the ``product_proximity`` of ``rca``; it is read several times, so it
    should be a stored table.
    """
    one_way = lambda code: pairs.select("year", F.col(code).alias("commodity_code"), "proximity")
    near = one_way("commodity_code_a").unionByName(one_way("commodity_code_b"))
    advantages = rca.where(F.col("advantage")).select("year", "reporter_iso", "commodity_code")
    cell = ["year", "reporter_iso", "commodity_code"]
    none = F.lit(0.0)
    # Support, present exports and present advantages meet in one aggregation.
    products = advantages.groupBy("year").cogroup(pairs.groupBy("year")).applyInPandas(
        _support_year, "year int, reporter_iso string, commodity_code string, proximity double"
    )
    support = products.select(*cell, "proximity", none.alias("exports"), F.lit(False).alias("has"))
    exports = yrc.where(F.col("commodity_code").isNotNull()).select(
        *cell, none.alias("proximity"), F.col("trade_value_usd_exp").alias("exports"), F.lit(False).alias("has")
    )
    has = advantages.select(*cell, none.alias("proximity"), none.alias("exports"), F.lit(True).alias("has"))
    total = near.groupBy("year", "commodity_code").agg(F.sum("proximity").alias("total"))
    return (
        support.unionByName(exports)
        .unionByName(has)
        .groupBy(*cell)
        .agg(F.sum("proximity").alias("near"), F.sum("exports").alias("exports_now"), F.max("has").alias("has"))
        .where(~F.col("has") & (F.col("near") > 0))
        .join(total, ["year", "commodity_code"])
        .select(*cell, F.least(F.col("near") / F.col("total"), F.lit(1.0)).alias("density"), "exports_now")
    )
