"""What the studies say about days to come.

``next_day_signals`` turns every rule and model into a position for the
coming trading day; ``screen_follow_up`` checks whether the stocks and
strategies that a screen picks keep winning on days that had no say in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantfold.functions.columns import digitize, sign_position
from quantfold.operators import classifiers, crossover, series
from quantfold.operators.metrics import gross
from quantfold.operators.ranking import global_rank
from quantfold.operators.regression import ols_two_lags
from quantfold.operators.series import KEY, TIME, by_symbol, whole_symbol
from quantfold.plans.classify import MOMENT_BINS
from quantfold.plans.prices import over_prices
from quantfold.session import staged

LAGS = 5
FLAT = 1e-9  # predictions this close to zero are no signal to buy


def coming_days(prices: DataFrame) -> DataFrame:
    """Every day with its return lags and bins, and with those of the day after it.

    ``next_k`` is lag k as the coming day will see it.  ``kept`` marks days
    with all lags, which alone shape fits and bin edges; ``recency`` is 1 on a
    symbol's latest day.
    """
    days = series.with_return_lags(series.with_returns(series.series(prices)), LAGS)
    lags = [f"lag_{k}" for k in range(1, LAGS + 1)]
    kept = F.lit(True)
    for c in ("returns", *lags):
        kept = kept & F.col(c).isNotNull()
    short = F.col("returns").isNotNull() & F.col("lag_1").isNotNull() & F.col("lag_2").isNotNull()
    days = series.moment_edges(days.withColumn("kept", kept).withColumn("short_kept", short), F.col("kept"))
    edges = [F.col("mu") - F.col("sigma"), F.col("mu"), F.col("mu") + F.col("sigma")]
    late = Window.partitionBy(KEY).orderBy(F.desc(TIME))
    return days.select(
        KEY, TIME, "close", "returns", "direction", "kept", "short_kept", *lags,
        *[digitize(c, edges).alias(f"{c}_bin") for c in lags],
        *[F.col(c).alias(f"next_{k}") for k, c in enumerate(["returns", *lags[:-1]], 1)],
        *[digitize(c, edges).alias(f"next_{k}_bin") for k, c in enumerate(["returns", *lags[:-1]], 1)],
        F.row_number().over(late).alias("recency"))


def two_lag_signals(days: DataFrame) -> DataFrame:
    """(symbol, ts, close, frequency, ols_1, ols_2) for the day after each symbol's latest."""
    fit = F.col("short_kept")
    days = days.select(
        KEY, TIME, "close", "recency", "next_1", "next_2",
        *[F.when(fit, F.col(c)).alias(c) for c in ("returns", "direction", "lag_1", "lag_2")],
        F.count(F.when(fit, 1)).over(whole_symbol()).alias("fitted"))
    days = ols_two_lags(days, "returns", out="next_return", at=("next_1", "next_2"))
    days = ols_two_lags(days, "direction", out="next_direction", at=("next_1", "next_2"))
    frequent = F.when((F.col("next_1") >= 0) & (F.col("next_2") >= 0), -1).otherwise(1)
    return days.where("recency = 1").select(
        KEY, TIME, "close", F.when(F.col("fitted") >= 1, frequent).cast("int").alias("frequency"),
        *[F.when(F.col("fitted") >= 3, sign_position(c, FLAT)).cast("int").alias(name)
          for name, c in (("ols_1", "next_return"), ("ols_2", "next_direction"))])


@over_prices(branches=True)
def next_day_signals(prices: DataFrame) -> DataFrame:
    """Every symbol's position for the coming trading day under each rule and model.

    A position is NULL where the symbol's history is too short for its study.
    """
    days = staged(prices.sparkSession, coming_days(prices), "coming_days")
    crossed = crossover.crossover_signals(prices).groupBy(KEY).agg(
        F.max_by("position", TIME).alias("sma"))
    latest = days.where("recency = 1").select(KEY, *[
        F.col(f"next_{k}_bin").alias(b) for k, b in enumerate(MOMENT_BINS, 1)])
    models = classifiers.cell_predictions(days.where("kept"), latest, MOMENT_BINS)
    return (two_lag_signals(days).join(crossed, KEY, "left").join(models, KEY, "left")
            .select(KEY, TIME, "close", F.col("sma").cast("int").alias("sma"), "frequency", "ols_1", "ols_2",
                    *[F.col(f"pos_{m}").cast("int").alias(m) for m in classifiers.MODELS]))


@over_prices
def screen_follow_up(prices: DataFrame) -> DataFrame:
    """Picks of a screen, and how they did on later days.

    The first half of a symbol's days trains the models and sets the bins, the
    next quarter chooses the strategy, the rest follows up.  Symbols with fewer
    than four days of features are absent.
    """
    spark = prices.sparkSession
    n, at = F.count(F.lit(1)).over(whole_symbol()), F.row_number().over(by_symbol())
    days = series.lagged_returns(prices, LAGS).withColumn("n", n).withColumn("at", at).where("n >= 4")
    train = F.floor(F.col("n") / 2)
    phase = (F.when(F.col("at") <= train, "train").when(F.col("at") <= train + F.floor(F.col("n") / 4), "choose")
             .otherwise("follow"))
    feats = staged(spark, series.moment_bins(days.withColumn("phase", phase), LAGS, F.col("phase") == "train"),
                   "follow_up_features")
    later = feats.where("phase <> 'train'")
    models = classifiers.cell_predictions(feats.where("phase = 'train'"), later, MOMENT_BINS)
    chosen = F.col("phase") == "choose"
    growth = F.col("position") * F.col("returns")
    results = staged(spark, classifiers.scored_positions(later, models, MOMENT_BINS, ["phase"])
                     .groupBy(KEY, "strategy").agg(gross(F.when(chosen, growth)).alias("gross"),
                                                   gross(F.when(~chosen, growth)).alias("later")), "follow_up_results")
    held = results.where("strategy = 'returns'").select(
        F.col(KEY).alias("stock"), F.col("gross").alias("market"), F.col("later").alias("later_market"))
    after = results.select(F.col(KEY).alias("stock"), F.col("strategy").alias("strat"),
                           F.col("later").alias("later_performance"))
    picks = classifiers.best_strategy(results).join(after, ["stock", "strat"]).join(held, "stock")
    return global_rank(picks, "performance", True, ["stock"]).select(
        "rank", "stock", "strat", "performance", "market", "later_performance", "later_market")
