"""Relationships between traders, from the bilateral table of net exports and imports.

Every measure here starts from ``yrpc`` rows: ``year``, ``reporter_iso``,
``partner_iso``, ``commodity_code`` (NULL for an unknown heading) and both nets.
Windows run over keys whose rows are bounded by the country and heading lists,
not by the number of records behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeweave.operators.flows import mirror_flows
from tradeweave.schemas import BILATERAL_KEY

UNION = "union"


def trade_spells(yrpc: DataFrame) -> DataFrame:
    """Unbroken runs of years in which a reporter exports a heading to a partner.

    ``start_seen`` and ``end_seen`` tell whether the reporter reported any exports
    in the year before or after the run, so that its start or end is real and not
    just where the reporting starts or ends.
    """
    exports = yrpc.where(F.col("trade_value_usd_exp") > 0)
    relation = ["reporter_iso", "partner_iso", "commodity_code"]
    # Within a run, the year and its position grow alike, so their difference stays.
    position = F.row_number().over(Window.partitionBy(*relation).orderBy("year"))
    spells = (
        exports.withColumn("run", F.col("year") - position)
        .groupBy(*relation, "run")
        .agg(
            F.min("year").alias("start_year"),
            F.max("year").alias("end_year"),
            F.count("*").cast("int").alias("years"),
            F.sum("trade_value_usd_exp").alias("total_exp"),
        )
    )
    active = exports.select("reporter_iso", "year").distinct()
    before = active.select("reporter_iso", (F.col("year") + 1).alias("start_year"), F.lit(True).alias("before"))
    after = active.select("reporter_iso", (F.col("year") - 1).alias("end_year"), F.lit(True).alias("after"))
    return (
        spells.join(before, ["reporter_iso", "start_year"], "left")
        .join(after, ["reporter_iso", "end_year"], "left")
        .select(
            *relation,
            "start_year",
            "end_year",
            "years",
            "total_exp",
            F.coalesce("before", F.lit(False)).alias("start_seen"),
            F.coalesce("after", F.lit(False)).alias("end_seen"),
        )
    )


def completed_exports(yrpc: DataFrame, countries: DataFrame) -> DataFrame:
    """Export table in which partners' imports stand in for countries that report no exports.

    The basis is chosen per country and year, before rows are turned round, so an
    exporter's rows of a year are either all reported or all mirrored. Only countries
    with a continent are mirrored, not areas or unknown codes.
    """
    reported = yrpc.where(F.col("trade_value_usd_exp") > 0)
    silent = (
        yrpc.where(F.col("trade_value_usd_imp") > 0)
        .join(
            countries.where(F.col("continent_id").isNotNull()).select(F.col("country_iso").alias("partner_iso")),
            "partner_iso",
            "left_semi",
        )
        .join(
            reported.select("year", F.col("reporter_iso").alias("partner_iso")).distinct(),
            ["year", "partner_iso"],
            "left_anti",
        )
    )

    def exports(rows: DataFrame, exporter: str, importer: str, value: str, basis: str) -> DataFrame:
        return rows.select(
            "year",
            F.col(exporter).alias("exporter_iso"),
            F.col(importer).alias("importer_iso"),
            "commodity_code",
            F.col(value).alias("trade_value_usd"),
            F.lit(basis).alias("basis"),
        )

    return exports(reported, "reporter_iso", "partner_iso", "trade_value_usd_exp", "reported").unionByName(
        exports(silent, "partner_iso", "reporter_iso", "trade_value_usd_imp", "mirrored")
    )


def reconciled_flows(yrpc: DataFrame) -> DataFrame:
    """One value per flow from the exporter's and the importer's report.

    A country's error is the mean absolute log ratio of the two reports over all flows
    it takes part in. Each report is weighted by the other side's error, so the country
    that agrees more with its partners counts more. A single report stands as it is.
    """
    both = mirror_flows(yrpc).select(
        "year",
        F.col("reporter_iso").alias("exporter_iso"),
        F.col("partner_iso").alias("importer_iso"),
        "commodity_code",
        F.nullif("exp_reported", F.lit(0.0)).alias("exp_reported"),
        F.nullif("imp_mirror", F.lit(0.0)).alias("imp_reported"),
    )
    exp, imp = F.col("exp_reported"), F.col("imp_reported")
    errors = (
        both.where(exp.isNotNull() & imp.isNotNull())
        .select(
            F.explode(F.array_distinct(F.array("exporter_iso", "importer_iso"))).alias("country"),
            F.abs(F.log(exp / imp)).alias("error"),
        )
        .groupBy("country")
        .agg(F.avg("error").alias("error"))
    )
    side = lambda name: errors.select(F.col("country").alias(f"{name}_iso"), F.col("error").alias(f"{name}_error"))
    of_exporter, of_importer = F.col("exporter_error"), F.col("importer_error")
    mean = (exp * of_importer + imp * of_exporter) / (of_importer + of_exporter)
    value = F.when(exp.isNull() | imp.isNull(), F.coalesce(exp, imp)).when(of_importer + of_exporter == 0, exp)
    return (
        both.join(side("exporter"), "exporter_iso", "left")
        .join(side("importer"), "importer_iso", "left")
        .select(
            *["year", "exporter_iso", "importer_iso", "commodity_code", "exp_reported", "imp_reported"],
            # Rounding must not push a mean outside the reports.
            value.otherwise(F.least(F.greatest(mean, F.least(exp, imp)), F.greatest(exp, imp))).alias(
                "trade_value_usd"
            ),
        )
    )


def union_as_trader(yrpc: DataFrame, countries: DataFrame) -> DataFrame:
    """The bilateral table with the customs union's members as one trader, without their internal trade."""
    members = countries.where(F.col("customs_union_member")).select("country_iso")
    flag = lambda side: members.select(F.col("country_iso").alias(side), F.lit(True).alias(f"{side}_in"))
    inside = lambda side: F.coalesce(F.col(f"{side}_in"), F.lit(False))
    trader = lambda side: F.when(inside(side), F.lit(UNION)).otherwise(F.col(side)).alias(side)
    return (
        yrpc.join(flag("reporter_iso"), "reporter_iso", "left")
        .join(flag("partner_iso"), "partner_iso", "left")
        .where(~(inside("reporter_iso") & inside("partner_iso")))
        .groupBy("year", trader("reporter_iso"), trader("partner_iso"), "commodity_code")
        .agg(
            F.sum("trade_value_usd_exp").alias("trade_value_usd_exp"),
            F.sum("trade_value_usd_imp").alias("trade_value_usd_imp"),
        )
    )


def export_growth(yrpc: DataFrame) -> DataFrame:
    """What each country's exports would have become had they grown like the world's.

    Compares each year with the one before, over reporters with exports in both. Last
    year's value of every (partner, heading) cell is scaled by the growth of all
    exports, of the heading's exports, and of the heading's exports to that partner.
    """
    x = F.col("trade_value_usd_exp")
    none = F.lit(0.0)
    sides = F.array(
        F.struct("year", none.alias("before"), x.alias("after")),
        F.struct((F.col("year") + 1).alias("year"), x.alias("before"), none.alias("after")),
    )
    cells = (
        yrpc.where(x > 0)
        .select("reporter_iso", "partner_iso", "commodity_code", F.inline(sides))
        .groupBy(*BILATERAL_KEY)
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    )
    counted = (
        cells.groupBy("year", "reporter_iso")
        .agg(F.sum("before").alias("exp_before"), F.sum("after").alias("exp_after"))
        .where((F.col("exp_before") > 0) & (F.col("exp_after") > 0))
    )

    def grown(value: str, after: str, *keys: str):
        group = Window.partitionBy("year", *keys)
        return F.col(value) * F.sum(after).over(group) / F.nullif(F.sum(value).over(group), none)

    return (
        cells.join(counted, ["year", "reporter_iso"])
        .withColumn("by_product", grown("before", "after", "commodity_code"))
        .withColumn("by_market", grown("before", "after", "commodity_code", "partner_iso"))
        .groupBy("year", "reporter_iso", "exp_before", "exp_after")
        .agg(
            F.coalesce(F.sum("by_product"), none).alias("at_product_growth"),
            F.coalesce(F.sum("by_market"), none).alias("at_market_growth"),
        )
        .select(
            "year",
            "reporter_iso",
            "exp_before",
            grown("exp_before", "exp_after").alias("at_world_growth"),
            "at_product_growth",
            "at_market_growth",
            "exp_after",
        )
    )
