"""Gravity model of bilateral trade: what a shared continent or customs union does to it.

The expected trade of two countries in a year is the product of an exporter effect, an
importer effect and, where they apply, the ratios of the ties between the two countries.
Effects are free in every year, so a country's size, prices and openness drop out; ratios
hold for a decade. The estimate is the one at which expected and reported trade agree for
every exporter, importer and tie (Poisson pseudo-maximum likelihood), so pairs without
trade count as well.

Given the ratios, years don't depend on each other: Spark balances each one in a task of
its own, from at most countries x countries sums, however many records are behind them.
Only a few numbers per decade come back, from which Newton's method takes the next ratios.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIES = ["same_continent", "customs_union"]
#: Log ratios beyond this size are on their way to zero or infinity.
LARGEST_LOG_RATIO = 30.0
MAX_STEPS = 200
#: Shares of a tie's variation below this are rounding errors: the ties can't be told
#: apart from the countries' effects or from each other.
LEAST_VARIATION = 1e-9

MOMENTS = (
    "decade int, pairs long, gap_1 double, gap_2 double, "
    "info_11 double, info_12 double, info_22 double, size_1 double, size_2 double"
)


def pair_trade(yrpc: DataFrame, countries: DataFrame) -> DataFrame:
    """Exports per year and pair of different countries of known continent, with the pair's ties."""
    known = countries.where(F.col("continent_id").isNotNull()).select(
        "country_iso", "continent_id", F.coalesce("customs_union_member", F.lit(False)).alias("member")
    )
    exporter = known.toDF("reporter_iso", "from_continent", "from_member")
    importer = known.toDF("partner_iso", "to_continent", "to_member")
    return (
        yrpc.where((F.col("trade_value_usd_exp") > 0) & (F.col("reporter_iso") != F.col("partner_iso")))
        .groupBy("year", "reporter_iso", "partner_iso")
        .agg(F.sum("trade_value_usd_exp").alias("value"))
        .join(exporter, "reporter_iso")
        .join(importer, "partner_iso")
        .withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
    )


def balance(ratios: np.ndarray, sent: np.ndarray, received: np.ndarray) -> np.ndarray:
    """The table ``a[i] * b[j] * ratios[i, j]`` with the given row and column sums.

    Takes turns between scaling rows and columns and a Newton step on all effects at
    once, which is kept if it brings the row sums closer.
    """

    def scaled(table: np.ndarray) -> tuple[np.ndarray, float]:
        table = table * (sent / table.sum(axis=1))[:, None]
        table = table * (received / table.sum(axis=0))
        return table, np.abs(table.sum(axis=1) / sent - 1).max()

    table, error = scaled(ratios)
    for _ in range(MAX_STEPS):
        if error < 1e-13:
            break
        rows = solve_effects(table, sent - table.sum(axis=1), received - table.sum(axis=0))
        step = np.clip(rows[0], -2, 2)[:, None] + np.clip(rows[1], -2, 2)
        better, less = scaled(table * np.exp(step))
        table, error = (better, less) if less < error else scaled(table)
    return table


def solve_effects(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column effects whose sum, weighted by ``table``, adds up to ``rows`` and ``columns``."""
    a, b = np.sqrt(table.sum(axis=1)), np.sqrt(table.sum(axis=0))
    link = table / a[:, None] / b
    # A constant can move between row and column effects; the added term fixes it.
    free = np.concatenate([a, -b]) / np.sqrt(a @ a + b @ b)
    system = np.block([[np.eye(len(a)), link], [link.T, np.eye(len(b))]]) + np.outer(free, free)
    effects = np.linalg.solve(system, np.concatenate([rows / a, columns / b]))
    return effects[: len(a)] / a, effects[len(a) :] / b


def year_moments(trade: pd.DataFrame, log_ratios: dict[int, tuple[float, float]]) -> pd.DataFrame:
    """How far one year's expected trade is from the reported one under given ratios.

    ``gap``: reported less expected trade by tie; ``info``: how expected trade reacts to
    the log ratios, all countries' effects adjusted; ``size``: expected trade by tie.
    """
    decade = int(trade["decade"].iloc[0])
    exporters, row = np.unique(trade["reporter_iso"].to_numpy(str), return_inverse=True)
    importers, column = np.unique(trade["partner_iso"].to_numpy(str), return_inverse=True)
    possible = exporters[:, None] != importers
    pairs, value = int(possible.sum()), trade["value"].to_numpy(float)

    # If one country takes part in all trade, its partners' totals settle every pair.
    names = trade[["reporter_iso", "partner_iso"]].to_numpy(str)
    if any((names == name).any(axis=1).all() for name in names[0]):
        return pd.DataFrame([[decade, pairs, *[0.0] * 7]])

    def by_country(place: np.ndarray, name: str) -> np.ndarray:
        out = np.zeros(place.max() + 1, dtype=int)
        out[place] = trade[name].to_numpy(int)
        return out

    from_continent, to_continent = by_country(row, "from_continent"), by_country(column, "to_continent")
    from_member, to_member = by_country(row, "from_member"), by_country(column, "to_member")
    ties = [
        (from_continent[:, None] == to_continent) & possible,
        (from_member[:, None] & to_member).astype(bool) & possible,
    ]
    reported = np.zeros(possible.shape)
    reported[row, column] = value
    effect = sum(ratio * tie for ratio, tie in zip(log_ratios.get(decade, (0.0, 0.0)), ties))
    expected = balance(np.exp(effect) * possible, reported.sum(axis=1), reported.sum(axis=0))

    own = []  # each tie less what exporter and importer effects can stand in for
    for tie in ties:
        weight = expected * tie
        rows, columns = solve_effects(expected, weight.sum(axis=1), weight.sum(axis=0))
        own.append(tie - rows[:, None] - columns)
    info = [(expected * own[i] * own[j]).sum() for i, j in ((0, 0), (0, 1), (1, 1))]
    gaps = [(reported - expected)[tie].sum() for tie in ties]
    return pd.DataFrame([[decade, pairs, *gaps, *info, *(expected[tie].sum() for tie in ties)]])


def next_ratios(gap: np.ndarray, info: np.ndarray, size: np.ndarray) -> np.ndarray | None:
    """Newton's step for a decade's log ratios, or None if the data can't tell the ratios."""
    spread = np.diag(info)
    if (spread <= LEAST_VARIATION * size).any():
        return None
    unit = np.sqrt(spread)
    shared = info[0, 1] / unit.prod()
    if 1 - shared**2 < LEAST_VARIATION:
        return None
    step = np.linalg.solve(info / np.outer(unit, unit), gap / unit) / unit
    return step / max(1.0, np.abs(step).max())


def gravity_effects(yrpc: DataFrame, countries: DataFrame, work_dir: str) -> DataFrame:
    """How many times as much countries trade if they share a continent or the customs union.

    ``yrpc`` is the bilateral table, ``work_dir`` a new folder for the sums per pair. One
    row per decade and tie: ``decade``, ``effect``, ``trade_ratio``, and ``pairs``, the
    decade's yearly pairs of an exporting and an importing country, those without trade
    included. Both ratios are NULL if not exactly one combination of positive, finite
    ratios fits, for instance where no two members of the union trade. Countries without a
    continent are left out; an empty table gives no rows.
    """
    spark = yrpc.sparkSession
    pair_trade(yrpc, countries).write.parquet(f"{work_dir}/pairs")
    trade = spark.read.parquet(f"{work_dir}/pairs")
    ratios: dict[int, np.ndarray] = {}
    settled: dict[int, tuple[int, np.ndarray | None]] = {}
    while True:
        # Years of settled decades are not balanced again.
        now = dict(ratios)
        moments = (
            trade.where(~F.col("decade").isin(list(settled)))
            .groupBy("year")
            .applyInPandas(lambda rows: year_moments(rows, now), MOMENTS)
            .groupBy("decade")
            .agg(*(F.sum(c).alias(c) for c in ("pairs", "gap_1", "gap_2", "info_11", "info_12", "info_22", "size_1", "size_2")))
            .collect()
        )
        if not moments:
            break
        for m in moments:
            info = np.array([[m.info_11, m.info_12], [m.info_12, m.info_22]])
            step = next_ratios(np.array([m.gap_1, m.gap_2]), info, np.array([m.size_1, m.size_2]))
            at = ratios.get(m.decade, np.zeros(2))
            if step is None or np.abs(at + step).max() > LARGEST_LOG_RATIO:
                settled[m.decade] = (m.pairs, None)
                continue
            ratios[m.decade] = at + step
            if np.abs(step).max() < 1e-9:
                settled[m.decade] = (m.pairs, np.exp(at + step))
    rows = [
        (decade, tie, None if found is None else float(found[i]), pairs)
        for decade, (pairs, found) in sorted(settled.items())
        for i, tie in enumerate(TIES)
    ]
    return spark.createDataFrame(rows, "decade int, effect string, trade_ratio double, pairs long")
