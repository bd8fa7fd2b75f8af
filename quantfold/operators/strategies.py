"""Every in-sample rule and regression strategy from one pass over a symbol.

The crossover, both least-squares strategies and the frequency rule share the
symbol's windows: one exchange and one sort give the returns, lags and
positions of all of them, and each day is then read once per strategy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantfold.functions.columns import direction, sign_position
from quantfold.operators.crossover import crossover_signals
from quantfold.operators.metrics import gross, running_growth
from quantfold.operators.regression import ols_two_lags
from quantfold.operators.series import KEY, TIME, by_symbol, series, whole_symbol


def judged_days(prices: DataFrame) -> tuple[DataFrame, dict[str, tuple[Column, Column]]]:
    """One row per day, and per strategy whether the day is scored and what it earned."""
    w = by_symbol()
    days = crossover_signals(series(prices)).select(
        KEY, TIME, "scored", "returns", F.col("strategy_return").alias("crossed"),
        F.lag("returns", 1).over(w).alias("lag_1"), F.lag("returns", 2).over(w).alias("lag_2"))
    # Rows that lack a lag take no part in the fits.
    kept = F.col("returns").isNotNull() & F.col("lag_1").isNotNull() & F.col("lag_2").isNotNull()
    days = days.withColumn("kept", kept).select(
        KEY, TIME, "scored", "returns", "crossed", "kept",
        F.when(F.col("kept"), F.col("returns")).alias("fit_returns"),
        F.when(F.col("kept"), direction("returns")).alias("fit_direction"),
        *[F.when(F.col("kept"), F.col(c)).alias(c) for c in ("lag_1", "lag_2")],
        (F.count(F.when(F.col("kept"), 1)).over(whole_symbol()) >= 3).alias("fitted"))
    days = ols_two_lags(days, "fit_returns", out="next_return")
    days = ols_two_lags(days, "fit_direction", out="next_direction")
    frequent = F.when((F.col("lag_1") >= 0) & (F.col("lag_2") >= 0), -1).otherwise(1)
    return days, {
        "sma_42_252": (F.col("scored"), F.col("crossed")),
        "ols_returns": (F.col("kept") & F.col("fitted"), sign_position("next_return") * F.col("returns")),
        "ols_direction": (F.col("kept") & F.col("fitted"), sign_position("next_direction") * F.col("returns")),
        "frequency": (F.col("kept"), frequent * F.col("returns")),
    }


def per_strategy(days: DataFrame, arms: dict[str, tuple[Column, Column]], values) -> DataFrame:
    """(symbol, strategy, ts) of each strategy's scored days with ``values(scored, earned)``."""
    arm = F.explode(F.array(*[
        F.struct(F.lit(name).alias("strategy"), scored.alias("in_score"),
                 F.struct(*values(scored, earned)).alias("values"))
        for name, (scored, earned) in arms.items()]))
    return days.select(KEY, TIME, arm.alias("_arm")).where("_arm.in_score").select(
        KEY, "_arm.strategy", TIME, "_arm.values.*")


def strategy_days(prices: DataFrame) -> DataFrame:
    """(symbol, strategy, ts, returns, strategy_return) of each strategy's scored days."""
    return per_strategy(*judged_days(prices), lambda scored, earned: [
        F.col("returns"), earned.alias("strategy_return")])


def compare_strategies(prices: DataFrame) -> DataFrame:
    """Gross growth of every strategy beside buy-and-hold on the same days."""
    return (strategy_days(prices).groupBy(KEY, "strategy")
            .agg(gross("strategy_return").alias("gross"), gross("returns").alias("market"))
            .withColumn("outperformance", F.col("gross") - F.col("market")))


def equity_curves(prices: DataFrame) -> DataFrame:
    """Growth of one unit per strategy and day, beside its buy-and-hold curve.

    The curves are summed over a symbol's days as they lie, before each day
    becomes a row per strategy, so those rows need no sort of their own.
    """
    days, arms = judged_days(prices)
    grown = days.select(KEY, TIME, *[
        column for name, (scored, earned) in arms.items() for column in (
            scored.alias(f"{name}_scored"), running_growth(F.when(scored, earned)).alias(f"{name}_curve"),
            running_growth(F.when(scored, F.col("returns"))).alias(f"{name}_market"))])
    curves = {name: (F.col(f"{name}_scored"), F.struct(
        F.col(f"{name}_curve").alias("curve"), F.col(f"{name}_market").alias("market_curve"))) for name in arms}
    return per_strategy(grown, curves, lambda scored, pair: [
        pair["curve"].alias("curve"), pair["market_curve"].alias("market_curve")])
