"""Net flows and the bilateral product table.

The four flows of a cell are put side by side with one conditional
aggregation instead of four filtered scans and three joins; net exports,
net imports and ``yrpc`` are then row expressions over that single table.
It relies on a series with at most one row per flow and cell, which the
consolidated series guarantees (and summing makes it hold for any input).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeweave.functions import clamped_difference, heading
from tradeweave.operators.series import SOURCES, greatest_of, source_sum
from tradeweave.schemas import BILATERAL_KEY

FLOWS = {"export": "exp", "re-export": "reexp", "import": "imp", "re-import": "reimp"}
NET_PAIRS = {"export": ("export", "re-export"), "import": ("import", "re-import")}


def pivot_flows(series: DataFrame) -> DataFrame:
    """One row per bilateral cell with each flow's value (NULL when absent)."""
    aggs = [
        F.sum(F.when(F.col("trade_flow") == flow, F.col("trade_value_usd"))).alias(name)
        for flow, name in FLOWS.items()
    ]
    return series.groupBy(*BILATERAL_KEY).agg(*aggs)


def pivot_flows_by_source(
    mapped: DataFrame,
    sources: Sequence[str] = SOURCES,
    digits: int = 4,
) -> DataFrame:
    """The consolidated series' flows per bilateral cell, straight from records.

    Each flow's value is the greatest of the sources' sums for the cell,
    exactly as in ``source_maximum``, but all four flows land in one row, so
    records shuffle once on their way to the bilateral table.
    """
    aggs = [
        source_sum(s, F.col("trade_flow") == flow).alias(f"_{name}_{s}")
        for flow, name in FLOWS.items()
        for s in sources
    ]
    grouped = mapped.groupBy(
        "year",
        "reporter_iso",
        "partner_iso",
        heading("commodity_code", digits).alias("commodity_code"),
    ).agg(*aggs)
    flows = [
        greatest_of([F.col(f"_{name}_{s}") for s in sources]).alias(name)
        for name in FLOWS.values()
    ]
    return grouped.select(*BILATERAL_KEY, *flows)


def net_value(flow: str) -> Column:
    """Net value of a flow over its re-flow, NULL where the cell lacks the flow."""
    main, reflow = NET_PAIRS[flow]
    a, b = F.col(FLOWS[main]), F.col(FLOWS[reflow])
    return F.when(a.isNotNull(), clamped_difference(a, b))


def net_flow(pivoted: DataFrame, flow: str) -> DataFrame:
    """Net exports (``flow="export"``) or net imports per cell, floored at 0.

    Cells with only a re-flow give no row.
    """
    return pivoted.select(*BILATERAL_KEY, net_value(flow).alias("trade_value_usd")).where(
        F.col("trade_value_usd").isNotNull()
    )


def bilateral_table(pivoted: DataFrame) -> DataFrame:
    """``yrpc``: net exports and net imports side by side, cells with any trade.

    A missing side counts 0; both sides are the reporter's own figures.
    """
    return pivoted.select(
        *BILATERAL_KEY,
        F.coalesce(net_value("export"), F.lit(0.0)).alias("trade_value_usd_exp"),
        F.coalesce(net_value("import"), F.lit(0.0)).alias("trade_value_usd_imp"),
    ).where((F.col("trade_value_usd_exp") + F.col("trade_value_usd_imp")) > 0)


def reflow_excess(pivoted: DataFrame) -> DataFrame:
    """Cells whose re-flow exceeds the flow, so the net is clamped at 0."""
    frames = []
    for direction, (main, reflow) in NET_PAIRS.items():
        a, b = F.col(FLOWS[main]), F.col(FLOWS[reflow])
        frames.append(
            pivoted.where(b.isNotNull() & (b > F.coalesce(a, F.lit(0.0)))).select(
                F.lit(direction).alias("direction"),
                *BILATERAL_KEY,
                F.coalesce(a, F.lit(0.0)).alias("flow_value"),
                b.alias("reflow_value"),
                (b - F.coalesce(a, F.lit(0.0))).alias("excess"),
                a.isNotNull().alias("has_flow"),
            )
        )
    return frames[0].unionByName(frames[1])


def mirror_flows(yrpc: DataFrame) -> DataFrame:
    """A reporter's exports beside its partner's mirror imports, per heading.

    Instead of a self-join, each row contributes its export under its own
    key and its import under the swapped key (partner as reporter); one
    aggregation then meets both figures without a join or its skew.
    """
    none = F.lit(0.0)
    sides = F.array(
        F.struct(
            "reporter_iso",
            "partner_iso",
            F.col("trade_value_usd_exp").alias("exp_reported"),
            none.alias("imp_mirror"),
        ),
        F.struct(
            F.col("partner_iso").alias("reporter_iso"),
            F.col("reporter_iso").alias("partner_iso"),
            none.alias("exp_reported"),
            F.col("trade_value_usd_imp").alias("imp_mirror"),
        ),
    )
    return (
        yrpc.select("year", "commodity_code", F.inline(sides))
        .where((F.col("exp_reported") > 0) | (F.col("imp_mirror") > 0))
        .groupBy(*BILATERAL_KEY)
        .agg(F.sum("exp_reported").alias("exp_reported"), F.sum("imp_mirror").alias("imp_mirror"))
        .withColumn("gap", F.col("imp_mirror") - F.col("exp_reported"))
    )
