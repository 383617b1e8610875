"""Propose HS 1992 headings for SITC codes from the trade that both classifications report.

The same trade is often filed under both classifications, with values that differ a
little. In every cell of flow, year, reporter and partner, the records of both are put
in order of value; an SITC record then speaks for the headings next to it, above and
below. Over many cells the right heading collects the most support. Each record is
compared with two others only, however many products a pair of countries trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeweave.functions import heading
from tradeweave.operators import harmonize

CELL = ["trade_flow", "year", "reporter_iso", "partner_iso"]


def traded_values(detail: DataFrame, code) -> DataFrame:
    """Log value per cell and code, of codes with a positive value."""
    return (
        detail.where(F.col("commodity_code").isNotNull())
        .groupBy(*CELL, code.alias("code"))
        .agg(F.sum("trade_value_usd").alias("value"))
        .where(F.col("value") > 0)
        .select(*CELL, "code", F.log("value").alias("size"))
    )


def propose_headings(sitc_detail: DataFrame, hs_detail: DataFrame) -> DataFrame:
    """For each SITC code the best supported heading: ``code``, ``proposed_heading``, ``support``.

    A heading's support is the sum over cells of ``exp(-distance)`` between the log
    values; ties go to the smaller heading. No correlation table is used. Codes that
    never share a cell with a heading have no row.
    """
    sitc = traded_values(sitc_detail, F.col("commodity_code")).withColumn("heading", F.lit(None).cast("string"))
    hs = traded_values(hs_detail, heading("commodity_code")).select(
        *CELL, F.lit(None).cast("string").alias("code"), "size", F.col("code").alias("heading")
    )
    by_size = Window.partitionBy(*CELL).orderBy("size", "heading", "code")
    here = F.when(F.col("heading").isNotNull(), F.struct("heading", "size"))
    below = F.last(here, ignorenulls=True).over(by_size.rowsBetween(Window.unboundedPreceding, 0))
    # The same in descending order, since a frame that only grows takes one pass.
    above = F.last(here, ignorenulls=True).over(
        Window.partitionBy(*CELL).orderBy(F.desc("size"), F.desc("heading"), F.desc("code")).rowsBetween(
            Window.unboundedPreceding, 0
        )
    )
    support = (
        sitc.unionByName(hs)
        .select("code", "size", F.array(below, above).alias("near"))
        .where(F.col("code").isNotNull())
        .select("code", "size", F.explode("near").alias("near"))
        .where(F.col("near").isNotNull())
        .groupBy("code", F.col("near.heading").alias("heading"))
        .agg(F.sum(F.exp(-F.abs(F.col("size") - F.col("near.size")))).alias("support"))
    )
    best = Window.partitionBy("code").orderBy(F.desc("support"), "heading")
    return (
        support.withColumn("place", F.row_number().over(best))
        .where(F.col("place") == 1)
        .select("code", F.col("heading").alias("proposed_heading"), "support")
    )


def suggested_links(raw: DataFrame, source: str, hs_raw: DataFrame, correlation: DataFrame) -> DataFrame:
    """Every SITC code in use with the heading it is linked to, if any, and the proposed one."""
    detail = harmonize.source_detail(raw, source)
    codes = detail.where(F.col("commodity_code").isNotNull()).select("commodity_code").distinct()
    known = harmonize.map_codes(codes, harmonize.sitc_hops(correlation, source))
    proposed = propose_headings(detail, harmonize.source_detail(hs_raw, "hs92"))
    linked = F.nullif("commodity_code", F.lit(harmonize.UNMAPPED_CODE))
    return (
        known.select(F.col("source_code").alias("code"), heading(linked).alias("known_heading"))
        .join(proposed, "code", "left")
        .select(
            F.lit(source).alias("source"), F.col("code").alias("commodity_code"), "known_heading", "proposed_heading"
        )
    )
