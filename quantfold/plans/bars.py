"""Jobs over the landed bar feed: cleaning, reports and the crossover studies.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  Jobs that publish a table also take the folder to write to;
when it is not given they write below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.functions.columns import half_even
from quantfold.operators import cleaning, crossover, series
from quantfold.plans.prices import over_prices
from quantfold.session import job_folder
from quantfold.sources import bars_store
from quantfold.sources.tables import BAR_COLUMNS, read_bar_feed


def clean_daily_bars(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the feed and publish the price table, partitioned by symbol.

    Alongside the table it writes the duplicate report and the quarantine
    of rejected rows.  One scan of the feed writes the per-day summary
    (``days``), from which the table and the report are derived; the
    quarantine is a second scan joined to the few ambiguous days.
    Overwriting makes a rerun on the same feed leave the table unchanged.
    Returns the table as read back.
    """
    out = out or job_folder(spark, "clean_daily_bars")
    feed = read_bar_feed(spark, folder)
    cleaning.day_summary(feed).write.mode("overwrite").parquet(f"{out}/days")
    days = spark.read.parquet(f"{out}/days")
    cleaning.duplicates_from_summary(days).write.mode("overwrite").parquet(f"{out}/duplicates")
    cleaning.quarantine_from_summary(feed, days).write.mode("overwrite").parquet(
        f"{out}/quarantine")
    bars_store.write_bars(cleaning.clean_from_summary(days), f"{out}/bars")
    return bars_store.read_bars(spark, f"{out}/bars").select(*BAR_COLUMNS)


def quarantine_bad_bars(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every rejected feed row with its reason; returns the quarantine table."""
    out = out or job_folder(spark, "quarantine_bad_bars")
    cleaning.quarantine_bars(read_bar_feed(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def duplicate_bar_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.duplicate_bars(read_bar_feed(spark, folder))


def price_profile(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.price_profile(read_bar_feed(spark, folder))


@over_prices
def latest_closes(prices: DataFrame, n: int = 5) -> DataFrame:
    return series.latest_rows(prices, n).select("symbol", "ts", "close", F.col("recency").cast("int"))


def crossover_summary(prices: DataFrame, fast: int = 42, slow: int = 252) -> DataFrame:
    return crossover.crossover_backtest(prices, fast, slow).select(
        "symbol", F.col("scored_rows").cast("long"), "market", "strategy",
        "market_volatility", "strategy_volatility", "outperformance")


sma_backtest = over_prices(crossover_summary)


@over_prices
def sma_crossover_signals(prices: DataFrame, fast: int = 42, slow: int = 252) -> DataFrame:
    return crossover.crossover_signals(prices, fast, slow).select(*crossover.SIGNAL_COLUMNS)


@over_prices
def first_crossover_rows(prices: DataFrame, n: int = 5, scale: int = 4) -> DataFrame:
    """How each symbol's crossover study begins: its first rows with a position, rounded for reading.

    The study starts on the first of them, which therefore has no return yet.
    """
    signals = crossover.crossover_signals(prices).where(F.col("position").isNotNull())
    started = F.col("nth") > 1
    rows = series.first_rows(signals, n).select(
        "symbol", F.col("nth").cast("int"), "ts", "close", "sma_fast", "sma_slow", "position",
        F.when(started, F.col("returns")).alias("returns"),
        F.when(started, F.col("strategy_return")).alias("strategy_return"))
    return rows.select(*[half_even(c, scale).alias(c) if kind == "double" else F.col(c) for c, kind in rows.dtypes])


@over_prices
def crossover_trades(prices: DataFrame, fast: int = 42, slow: int = 252) -> DataFrame:
    return crossover.crossover_trades(prices, fast, slow)


@over_prices
def sma_leaderboard(prices: DataFrame) -> DataFrame:
    return crossover.leaderboard(crossover_summary(prices))


@over_prices
def rounded_backtest_report(prices: DataFrame, scale: int = 4) -> DataFrame:
    doubles = ["market", "strategy", "market_volatility", "strategy_volatility", "outperformance"]
    return crossover_summary(prices).select(
        "symbol", "scored_rows", *[half_even(c, scale).alias(c) for c in doubles])


@over_prices
def sma_grid_search(prices: DataFrame) -> DataFrame:
    return crossover.sma_grid(prices)


@over_prices
def top_sma_parameters(prices: DataFrame, k: int = 7) -> DataFrame:
    return crossover.top_parameters(crossover.sma_grid(prices), k)


@over_prices(branches=True)
def sma_out_of_sample(prices: DataFrame) -> DataFrame:
    """Windows chosen on each symbol's first half, tested long-short and long-only on its second."""
    return crossover.out_of_sample(prices)
