"""Single-series studies run for every symbol of the clean price table.

Returns, lags, bins, z-scores, price lags and the random-walk regression;
distributions of returns; the least-squares and frequency strategies with
their equity curves; and the train/test assignments shared by the models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.operators import clustering, metrics, regression, rules, series, splits, strategies
from quantfold.plans.prices import over_prices

LAGS = 5
RETURN_COLUMNS = ["returns"] + [f"lag_{k}" for k in range(1, LAGS + 1)]


@over_prices
def return_lag_features(prices: DataFrame) -> DataFrame:
    return series.return_lag_features(prices, LAGS)


@over_prices
def return_zscores(prices: DataFrame) -> DataFrame:
    return series.zscores(series.lagged_returns(prices, LAGS), RETURN_COLUMNS)


@over_prices
def price_lag_features(prices: DataFrame) -> DataFrame:
    return series.price_lags(series.series(prices), LAGS)


def random_walk_fit(price_lags: DataFrame, lags: int = LAGS) -> DataFrame:
    feats = [f"price_lag_{k}" for k in range(1, lags + 1)]
    return regression.least_squares(price_lags, feats, "close", min_rows=lags)


@over_prices
def random_walk_regression(prices: DataFrame) -> DataFrame:
    return random_walk_fit(series.price_lags(series.series(prices), LAGS))


def returns_of(prices: DataFrame) -> DataFrame:
    return series.with_returns(series.series(prices))


daily_returns = over_prices(returns_of)


@over_prices
def return_histogram(prices: DataFrame, bins: int = 35) -> DataFrame:
    return metrics.return_histogram(returns_of(prices), bins)


@over_prices
def approx_return_quantiles(prices: DataFrame) -> DataFrame:
    return metrics.approx_quantiles(returns_of(prices))


@over_prices
def split_assignments(prices: DataFrame) -> DataFrame:
    return splits.with_splits(series.lagged_returns(prices, LAGS)).select("symbol", "ts", "sequential", "random")


ols_predictions = over_prices(rules.ols_predictions)


@over_prices
def ols_backtest(prices: DataFrame) -> DataFrame:
    return rules.ols_backtest(rules.ols_predictions(prices))


@over_prices
def frequency_backtest(prices: DataFrame) -> DataFrame:
    return rules.frequency_backtest(rules.frequency_positions(prices))


@over_prices
def direction_crosstab(prices: DataFrame) -> DataFrame:
    return rules.direction_crosstab(rules.frequency_positions(prices))


strategy_comparison = over_prices(strategies.compare_strategies)
strategy_equity_curves = over_prices(strategies.equity_curves)


def clustered_days(prices: DataFrame) -> DataFrame:
    return clustering.cluster_days(series.lagged_returns(prices, 2))


@over_prices
def kmeans_clusters(prices: DataFrame) -> DataFrame:
    return clustering.cluster_summary(clustered_days(prices))


@over_prices
def cluster_backtest(prices: DataFrame) -> DataFrame:
    """Long in cluster 1, short in cluster 0, position on its own row."""
    days = clustered_days(prices).withColumn(
        "position", F.when(F.col("cluster") == 1, 1).otherwise(-1))
    return days.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        metrics.gross("returns").alias("market"),
        metrics.gross(F.col("position") * F.col("returns")).alias("strategy"),
        metrics.hits("direction", "position").alias("hits"),
        F.count(F.when(F.col("position") == 1, 1)).alias("long_days"))
