"""Indicators over the bilateral tables: balances, rankings, shares, growth.

Group totals come from aggregations (partial on the map side) joined back on
their small key, rather than from windows over the whole group, so a large
reporter's rows are never gathered in one task just to be summed. Rankings
use a rank-only window followed by a limit, which Spark turns into a
per-partition top-k before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeweave.operators.flows import mirror_flows


def trade_balance(yr: DataFrame) -> DataFrame:
    """Net exports minus net imports, and that balance as a share of all trade."""
    exp, imp = F.col("trade_value_usd_exp"), F.col("trade_value_usd_imp")
    return yr.select(
        "year",
        "reporter_iso",
        "trade_value_usd_exp",
        "trade_value_usd_imp",
        (exp - imp).alias("balance"),
        ((exp - imp) / (exp + imp)).alias("balance_share"),
    )


def top_k(
    df: DataFrame,
    group: Sequence[str],
    item: str,
    value: str,
    k: int,
    item_order: Column,
) -> DataFrame:
    """The ``k`` largest positive ``value`` items per group, ranked, with shares.

    ``share`` divides by the group's total over all its items.
    """
    totals = df.groupBy(*group).agg(F.sum(value).alias("_total"))
    window = Window.partitionBy(*group).orderBy(F.col(value).desc(), item_order)
    ranked = (
        df.where(F.col(value) > 0)
        .withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= k)
    )
    return ranked.join(totals, list(group)).select(
        *group,
        "rank",
        item,
        value,
        (F.col(value) / F.col("_total")).alias("share"),
    )


def top_partners(yrp: DataFrame, k: int = 5) -> DataFrame:
    return top_k(
        yrp,
        ["year", "reporter_iso"],
        "partner_iso",
        "trade_value_usd_exp",
        k,
        F.col("partner_iso").asc(),
    )


def top_products(yrc: DataFrame, k: int = 10) -> DataFrame:
    return top_k(
        yrc,
        ["year", "reporter_iso"],
        "commodity_code",
        "trade_value_usd_exp",
        k,
        F.col("commodity_code").asc_nulls_last(),
    )


def yoy_growth(yr: DataFrame) -> DataFrame:
    """Growth against the immediately preceding year; a gap year is not bridged.

    The window runs per reporter over its years, at most one row per year.
    """
    window = Window.partitionBy("reporter_iso").orderBy("year")
    consecutive = F.lag("year").over(window) == F.col("year") - 1

    def previous(col: str) -> Column:
        return F.when(consecutive, F.lag(col).over(window))

    def growth(cur: str, prev: str) -> Column:
        return F.when(F.col(prev) != 0, F.col(cur) / F.col(prev) - 1)

    return (
        yr.withColumn("prev_exp", previous("trade_value_usd_exp"))
        .withColumn("prev_imp", previous("trade_value_usd_imp"))
        .withColumn("exp_growth", growth("trade_value_usd_exp", "prev_exp"))
        .withColumn("imp_growth", growth("trade_value_usd_imp", "prev_imp"))
        .select(
            "year",
            "reporter_iso",
            "trade_value_usd_exp",
            "trade_value_usd_imp",
            "prev_exp",
            "prev_imp",
            "exp_growth",
            "imp_growth",
        )
    )


def series_gaps(series: DataFrame) -> DataFrame:
    """Years missing between a reporter's first and last year in a flow.

    Works on the distinct (flow, reporter, year) triples, which the key space
    bounds; candidate years come from ``sequence`` and present years are
    removed with an anti join.
    """
    present = series.select("trade_flow", "reporter_iso", "year").distinct()
    spans = present.groupBy("trade_flow", "reporter_iso").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    candidates = spans.where(F.col("last_year") - F.col("first_year") > 1).select(
        "trade_flow",
        "reporter_iso",
        F.explode(F.sequence(F.col("first_year") + 1, F.col("last_year") - 1)).alias("year"),
        "first_year",
        "last_year",
    )
    return candidates.join(present, ["trade_flow", "reporter_iso", "year"], "left_anti").select(
        "trade_flow", "reporter_iso", "year", "first_year", "last_year"
    )


def product_export_share(yrc: DataFrame, heading_community: DataFrame) -> DataFrame:
    """Each heading's share of its reporter's and of its community's exports."""
    with_community = yrc.join(heading_community, "commodity_code", "left")
    by_reporter = with_community.groupBy("year", "reporter_iso").agg(
        F.sum("trade_value_usd_exp").alias("_reporter_total")
    )
    by_community = with_community.groupBy("year", "reporter_iso", "community_code").agg(
        F.sum("trade_value_usd_exp").alias("_community_total")
    ).select(
        F.col("year").alias("_year"),
        F.col("reporter_iso").alias("_reporter"),
        F.col("community_code").alias("_community"),
        "_community_total",
    )
    exp = F.col("trade_value_usd_exp")
    return (
        with_community.where(exp > 0)
        .join(by_reporter, ["year", "reporter_iso"])
        .join(
            by_community,
            (F.col("year") == F.col("_year"))
            & (F.col("reporter_iso") == F.col("_reporter"))
            & F.col("community_code").eqNullSafe(F.col("_community")),
        )
        .select(
            "year",
            "reporter_iso",
            "commodity_code",
            "community_code",
            "trade_value_usd_exp",
            (exp / F.col("_reporter_total")).alias("share_of_reporter"),
            (exp / F.col("_community_total")).alias("share_of_community"),
        )
    )


def partner_concentration_hhi(yrp: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index of each reporter's export partners per year.

    ``sum((e / total)^2)`` equals ``sum(e^2) / total^2``, so one aggregation
    gives the index without joining the total back.
    """
    exp = F.col("trade_value_usd_exp")
    return (
        yrp.groupBy("year", "reporter_iso")
        .agg(
            F.sum(exp * exp).alias("_sq"),
            F.count_if(exp > 0).alias("partners"),
            F.sum(exp).alias("total_exp"),
        )
        .where(F.col("total_exp") > 0)
        .select(
            "year",
            "reporter_iso",
            (F.col("_sq") / (F.col("total_exp") * F.col("total_exp"))).alias("hhi"),
            "partners",
            "total_exp",
        )
    )


def product_diversity(yrc: DataFrame) -> DataFrame:
    """How many headings a reporter exports and imports per year."""
    return yrc.groupBy("year", "reporter_iso").agg(
        F.count_if(F.col("trade_value_usd_exp") > 0).alias("exported_headings"),
        F.count_if(F.col("trade_value_usd_imp") > 0).alias("imported_headings"),
    )


def rca(yrc: DataFrame) -> DataFrame:
    """Balassa index ``(x / x_r) / (x_p / x_all)`` per reporter, heading and year."""
    # The joins need these conditions; stated here, they are the same in all branches,
    # which then share one scan and shuffle.
    has_keys = (
        F.col("year").isNotNull()
        & F.col("reporter_iso").isNotNull()
        & F.col("commodity_code").isNotNull()
    )
    x = yrc.where(has_keys).select(
        "year", "reporter_iso", "commodity_code", F.col("trade_value_usd_exp").alias("x")
    )
    by_reporter = x.groupBy("year", "reporter_iso").agg(F.sum("x").alias("x_r"))
    by_product = x.groupBy("year", "commodity_code").agg(F.sum("x").alias("x_p"))
    by_year = x.groupBy("year").agg(F.sum("x").alias("x_all"))
    value = (F.col("x") / F.col("x_r")) / (F.col("x_p") / F.col("x_all"))
    return (
        x.where(F.col("x") > 0)
        .join(by_reporter, ["year", "reporter_iso"])
        .join(by_product, ["year", "commodity_code"])
        .join(by_year, "year")
        .select("year", "reporter_iso", "commodity_code", value.alias("rca"))
        .withColumn("advantage", F.col("rca") >= 1)
    )


def community_world_totals(yr_communities: DataFrame, colours: DataFrame) -> DataFrame:
    """World totals per year and community, with the community's colour."""
    totals = yr_communities.groupBy("year", "community_code").agg(
        F.sum("trade_value_usd_exp").alias("trade_value_usd_exp"),
        F.sum("trade_value_usd_imp").alias("trade_value_usd_imp"),
    )
    colours = colours.withColumnRenamed("community_code", "_community")
    return totals.join(
        colours, F.col("community_code").eqNullSafe(F.col("_community")), "left"
    ).select(
        "year", "community_code", "community_color", "trade_value_usd_exp", "trade_value_usd_imp"
    )


def continent_totals(yr: DataFrame, countries: DataFrame) -> DataFrame:
    """Totals per year and reporter continent; unknown continents form a NULL group."""
    continents = countries.select(
        F.col("country_iso").alias("reporter_iso"), "continent_id", "continent_name_english"
    )
    return (
        yr.join(continents, "reporter_iso", "left")
        .groupBy("year", "continent_id")
        .agg(
            F.min("continent_name_english").alias("continent_name_english"),
            F.count(F.lit(1)).alias("reporters"),
            F.sum("trade_value_usd_exp").alias("trade_value_usd_exp"),
            F.sum("trade_value_usd_imp").alias("trade_value_usd_imp"),
        )
    )


def dimension_coverage(
    yrc: DataFrame, product_codes: DataFrame, names: DataFrame
) -> DataFrame:
    """Traded headings lacking a commodity row, a short name or a community."""
    traded = yrc.groupBy("commodity_code").agg(
        F.sum("trade_value_usd_exp").alias("trade_value_usd_exp"),
        F.sum("trade_value_usd_imp").alias("trade_value_usd_imp"),
    )
    h0 = (
        product_codes.where((F.col("classification") == "H0") & (F.length("code") == 4))
        .select(F.col("code").alias("commodity_code"), F.lit(True).alias("_in"))
        .distinct()
    )
    short = names.select(
        F.col("hs").alias("commodity_code"),
        F.lit(True).alias("_named"),
        F.col("group_id").isNotNull().alias("_grouped"),
    )
    in_commodities = F.coalesce(F.col("_in"), F.lit(False))
    has_shortname = F.coalesce(F.col("_named"), F.lit(False))
    has_community = in_commodities & F.coalesce(F.col("_grouped"), F.lit(False))
    return (
        traded.join(h0, "commodity_code", "left")
        .join(short, "commodity_code", "left")
        .select(
            "commodity_code",
            in_commodities.alias("in_commodities"),
            has_shortname.alias("has_shortname"),
            has_community.alias("has_community"),
            "trade_value_usd_exp",
            "trade_value_usd_imp",
        )
        .where(~(F.col("in_commodities") & F.col("has_shortname") & F.col("has_community")))
    )


def level_forecast(
    yr: DataFrame,
    target_year: int = 2020,
    required_years: int = 5,
    weight: float = 0.9,
    needed_wins: float = 0.75,
) -> DataFrame:
    """Forecast each established exporter's net exports for ``target_year``.

    Targets are reporters with positive exports in each of the
    ``required_years`` years before the target. The forecast is last year's
    value, or a blend of the last two years (in logs, ``weight`` on the last)
    if that did better in the past: every earlier year is forecast in the same
    way, and the blend is used only if its median error was the smaller one in
    a share of at least ``needed_wins`` of those years. No row of the target
    year or later is read.
    """
    exp = F.col("trade_value_usd_exp")
    age = F.col("age")
    # Each row serves as the outcome of its own year and as history of the next ones.
    cases = (
        yr.where(F.col("year") < target_year)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(required_years))))
        .groupBy("reporter_iso", (F.col("year") + age).alias("target"))
        .agg(
            F.count_if((age > 0) & (exp > 0)).alias("positive_years"),
            F.max(F.when(age == 0, exp)).alias("actual"),
            F.max(F.when(age == 1, exp)).alias("last"),
            F.max(F.when(age == 2, exp)).alias("before"),
        )
        .where(F.col("positive_years") == required_years)
        .withColumn(
            "blend", F.exp(weight * F.log("last") + (1 - weight) * F.log("before"))
        )
    )

    def error(forecast: str) -> Column:
        return F.median(F.abs(F.log(F.col(forecast) / F.col("actual"))))

    backtests = (
        cases.where((F.col("target") < target_year) & (F.col("actual") > 0))
        .groupBy("target")
        .agg((error("blend") < error("last")).cast("int").alias("won"))
    )
    wins = backtests.agg(F.coalesce(F.avg("won"), F.lit(0.0))).scalar()
    return cases.where(F.col("target") == target_year).select(
        "reporter_iso",
        F.when(wins >= needed_wins, F.col("blend")).otherwise(F.col("last")).alias("predicted_exp"),
    )


def anomalous_cells(
    yrpc: DataFrame,
    jump: float = 10.0,
    history: int = 3,
) -> DataFrame:
    """Bilateral cells whose exports break from their own history or their mirror.

    ``history_break``: the export value differs by more than ``jump`` times
    from the geometric mean of the cell's previous ``history`` reported
    years. ``mirror_break``: it differs by more than ``jump`` times from the
    partner's reported imports from the reporter. The history window runs per
    cell over its years (at most one row per year).
    """
    exp = F.col("trade_value_usd_exp")
    cell = ["reporter_iso", "partner_iso", "commodity_code"]
    past = Window.partitionBy(*cell).orderBy("year").rowsBetween(-history, -1)

    def breaks(other: str) -> Column:
        ratio = F.greatest(exp / F.col(other), F.col(other) / exp)
        return F.coalesce(ratio > jump, F.lit(False))

    return (
        mirror_flows(yrpc)
        .where(F.col("exp_reported") > 0)
        .select(
            "year",
            *cell,
            F.col("exp_reported").alias("trade_value_usd_exp"),
            F.exp(F.avg(F.log("exp_reported")).over(past)).alias("history_value"),
            F.nullif("imp_mirror", F.lit(0.0)).alias("mirror_value"),
        )
        .withColumn("history_break", breaks("history_value"))
        .withColumn("mirror_break", breaks("mirror_value"))
        .where(F.col("history_break") | F.col("mirror_break"))
    )
