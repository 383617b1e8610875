"""Analyses of the published bilateral table: ``(spark, root) -> DataFrame``.

All of them start from the bilateral table of the consolidated three-source
series, computed from the raw records below ``root`` in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeweave.operators import dimensions as dims
from tradeweave.operators import flows, gravity, indicators, links, network, relationships, summaries
from tradeweave.plans.queries import consolidated_flows, stored
from tradeweave.session import run_dir
from tradeweave.sources import TradeTables, load_tables


def bilateral(t: TradeTables) -> DataFrame:
    return flows.bilateral_table(consolidated_flows(t))


def trade_spells(spark: SparkSession, root: str) -> DataFrame:
    """How long export relationships last."""
    return relationships.trade_spells(bilateral(load_tables(spark, root)))


def completed_exports(spark: SparkSession, root: str) -> DataFrame:
    """World exports, with partners' imports for countries that report none."""
    t = load_tables(spark, root)
    return relationships.completed_exports(bilateral(t), t.countries)


def reconciled_flows(spark: SparkSession, root: str) -> DataFrame:
    """One value per trade flow, written by year and exporter."""
    table = relationships.reconciled_flows(bilateral(load_tables(spark, root)))
    return stored(spark, table, "reconciled", ["year", "exporter_iso"])


def union_as_trader(spark: SparkSession, root: str) -> DataFrame:
    """The bilateral table with the customs union as one trader, written by year and reporter."""
    t = load_tables(spark, root)
    return stored(spark, relationships.union_as_trader(bilateral(t), t.countries), "union", ["year", "reporter_iso"])


def export_growth(spark: SparkSession, root: str) -> DataFrame:
    """Export growth split into world demand, product mix, markets and the country's own share."""
    return relationships.export_growth(bilateral(load_tables(spark, root)))


def gravity_effects(spark: SparkSession, root: str) -> DataFrame:
    """How many times as much countries trade within a continent or the customs union, by decade."""
    t = load_tables(spark, root)
    return gravity.gravity_effects(bilateral(t), t.countries, run_dir(spark, "gravity"))


def export_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """Headings near those that a country already exports with advantage."""
    work = run_dir(spark, "opportunities")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    # Each of these is read several times, so it is computed once and stored.
    baskets = kept(summaries.summarize(bilateral(load_tables(spark, root)), summaries.ROLLUP_KEYS["yrc"]), "baskets")
    advantages = kept(indicators.rca(baskets), "advantages")
    pairs = kept(network.product_proximity(advantages), "pairs")
    return network.export_opportunities(baskets, advantages, pairs)


def suggested_links(spark: SparkSession, root: str) -> DataFrame:
    """A proposed HS 1992 heading for every SITC code in use."""
    t = load_tables(spark, root)
    first, second = (links.suggested_links(t.raw(s), s, t.hs92, t.product_correlation) for s in ("sitc1", "sitc2"))
    return first.unionByName(second)


def labelled_table(spark: SparkSession, root: str) -> DataFrame:
    """The bilateral table with all names on every row, written by year and reporter."""
    t = load_tables(spark, root)
    attributes = dims.attribute_table(t.product_codes, t.hs_product_names, t.palette)
    table = dims.label_table(bilateral(t), t.countries, attributes)
    return stored(spark, table, "labelled", ["year", "reporter_iso"])
