"""Studies on the wide multi-asset end-of-day table.

The table is read once into long rows (one per instrument and date); each
instrument then runs through the same operators as the bar-feed symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantfold.operators import crossover, regression, rules, series
from quantfold.sources import wide
from quantfold.sources.tables import read_asset_eod


def read_wide_eod(spark: SparkSession, folder: str) -> DataFrame:
    """Long rows of the end-of-day table, NULL (and NaN) closes kept as NULL."""
    return wide.to_long(read_asset_eod(spark, folder))


def common_calendar(spark: SparkSession, folder: str,
                    instruments: list[str] | None = None) -> DataFrame:
    """The chosen instruments' rows on dates where all of them have a price."""
    eod = read_asset_eod(spark, folder)
    instruments = instruments or wide.value_columns(eod)
    aligned = wide.common_dates(eod, instruments)
    return wide.to_long(aligned, columns=instruments)


def eod_sma_backtest(spark: SparkSession, folder: str) -> DataFrame:
    prices = series.series(read_wide_eod(spark, folder))
    return crossover.crossover_backtest(prices).select(
        "symbol", "scored_rows", "market", "strategy", "market_volatility",
        "strategy_volatility", "outperformance")


def eod_sma_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    return crossover.sma_grid(series.series(read_wide_eod(spark, folder)))


def eod_ols_backtest(spark: SparkSession, folder: str) -> DataFrame:
    prices = common_calendar(spark, folder)
    return rules.ols_backtest(rules.ols_predictions(prices))


def eod_random_walk_regression(spark: SparkSession, folder: str, lags: int = 5) -> DataFrame:
    """Close on its five previous closes, with gaps spoiling the lags."""
    lagged = series.price_lags(read_wide_eod(spark, folder), lags)
    feats = [f"price_lag_{k}" for k in range(1, lags + 1)]
    return regression.least_squares(lagged, feats, "close", min_rows=lags)
