"""Moving-average crossover: signals, backtest and the window sweep.

Averages are trailing means of n rows including today, NULL until n rows
exist.  Both averages come from one running sum of the closes as exact
integers (1/10,000 price units): the sum over the last n rows is the
running sum minus its value n rows back.  That is O(rows) instead of a
sliding frame's O(rows x window), and comparing ``fast_sum * slow`` with
``slow_sum * fast`` in integers decides ties exactly, so a tie gives -1
whatever the float rounding.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantfold.functions.columns import PRICE_SCALE, fixed_point, log_return
from quantfold.operators.ranking import global_rank
from quantfold.operators.series import KEY, TIME, by_symbol, whole_symbol

FAST_GRID = list(range(20, 61, 4))
SLOW_GRID = list(range(180, 281, 10))
TRADING_DAYS = 252

# Log returns are summed as integers of 1e-14 units in the sweep, so
# strategies with the same positions on the same rows tie exactly.
RETURN_SCALE = 10 ** 14


def crossover_signals(prices: DataFrame, fast: int = 42, slow: int = 252) -> DataFrame:
    """Day-by-day crossover table for every symbol.

    ``position`` is +1 when the fast average is above the slow one, else -1,
    NULL while either is missing.  ``strategy_return`` is the previous
    row's position times today's return.  Rows after the first ``slow``
    are scored; the curves are exp of running sums over scored rows.
    """
    w = by_symbol()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = prices.select(
        KEY, TIME, "close",
        F.row_number().over(w).alias("_rn"),
        F.sum(fixed_point("close")).over(running).alias("_cs"),
        log_return("close", F.lag("close").over(w)).alias("returns"))
    fast_sum = F.col("_cs") - F.lag("_cs", fast, 0).over(w)
    slow_sum = F.col("_cs") - F.lag("_cs", slow, 0).over(w)
    df = df.select(
        "*",
        F.when(F.col("_rn") >= fast, fast_sum / (fast * PRICE_SCALE)).alias("sma_fast"),
        F.when(F.col("_rn") >= slow, slow_sum / (slow * PRICE_SCALE)).alias("sma_slow"),
        F.when((F.col("_rn") >= fast) & (F.col("_rn") >= slow),
               F.when(fast_sum * slow > slow_sum * fast, 1).otherwise(-1))
        .cast("int").alias("position"))
    df = df.withColumn("strategy_return", F.lag("position").over(w) * F.col("returns"))
    scored = F.col("_rn") > slow
    df = df.select(
        "*",
        F.when(scored, F.exp(F.sum(F.when(scored, F.col("returns"))).over(running)))
        .alias("market_curve"),
        F.when(scored, F.exp(F.sum(F.when(scored, F.col("strategy_return"))).over(running)))
        .alias("strategy_curve"),
        scored.alias("scored"))
    return df.drop("_cs")


SIGNAL_COLUMNS = [KEY, TIME, "close", "returns", "sma_fast", "sma_slow", "position",
                  "strategy_return", "market_curve", "strategy_curve"]


def crossover_backtest(prices: DataFrame, fast: int = 42, slow: int = 252,
                       periods: int = TRADING_DAYS) -> DataFrame:
    """Gross growth and annualized volatility of the crossover and of buy-and-hold.

    One row per symbol with a scored row; volatility is the sample
    standard deviation over scored rows times sqrt(periods).
    """
    sig = crossover_signals(prices, fast, slow).where("scored")
    root = math.sqrt(periods)
    return (sig.groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("scored_rows"),
                 F.exp(F.sum("returns")).alias("market"),
                 F.exp(F.sum("strategy_return")).alias("strategy"),
                 (F.stddev_samp("returns") * root).alias("market_volatility"),
                 (F.stddev_samp("strategy_return") * root).alias("strategy_volatility"))
            .withColumn("outperformance", F.col("strategy") - F.col("market")))


def crossover_trades(prices: DataFrame, fast: int = 42, slow: int = 252) -> DataFrame:
    """Every day on which the crossover position changes; the first position counts."""
    sig = crossover_signals(prices, fast, slow).where(F.col("position").isNotNull())
    w = by_symbol()
    sig = sig.withColumn("previous_position", F.lag("position").over(w))
    return (sig.where(~F.col("position").eqNullSafe(F.col("previous_position")))
            .select(KEY, TIME, "close", "position",
                    F.col("previous_position").cast("int").alias("previous_position")))


def yesterday_sums(prices: DataFrame, lengths: list[int]) -> DataFrame:
    """Row number, fixed-point return and, per length k, the sum of the k closes up to yesterday."""
    w = by_symbol()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = prices.select(
        KEY, TIME,
        F.row_number().over(w).alias("_rn"),
        F.sum(fixed_point("close")).over(running).alias("_cs"),
        F.round(log_return("close", F.lag("close").over(w)) * RETURN_SCALE)
        .cast("long").alias("_r"))
    prev = F.lag("_cs", 1).over(w)
    return base.select(KEY, "_rn", "_r",
                       *[(prev - F.lag("_cs", k + 1, 0).over(w)).alias(f"_y{k}")
                         for k in lengths])


def sma_grid(prices: DataFrame, fasts=FAST_GRID, slows=SLOW_GRID) -> DataFrame:
    """Market, strategy and outperformance of every (fast, slow) pair per symbol.

    Windows run once per symbol; the parameter axes are expanded after
    them and need no extra exchange.  For every length k the window sum
    ending yesterday is ``lag(cs, 1) - lag(cs, k + 1, 0)``, which gives
    yesterday's position for every pair on today's row.  The slow axis is
    exploded (each slow keeps the rows it scores) and the fast axis becomes
    one conditional sum per fast in the same aggregation.
    """
    sums = yesterday_sums(prices, sorted(set(fasts) | set(slows)))
    slow_axis = F.explode(F.array(*[
        F.struct(F.lit(s).alias("slow"), F.col(f"_y{s}").alias("ys")) for s in slows]))
    rows = (sums.select(KEY, "_rn", "_r", *[F.col(f"_y{f}") for f in fasts],
                        slow_axis.alias("_s"))
            .select(KEY, "_rn", "_r", "_s.slow", "_s.ys", *[f"_y{f}" for f in fasts])
            .where(F.col("_rn") > F.col("slow")))
    aggs = [F.sum("_r").alias("_market")]
    for f in fasts:
        pos = F.when(F.col(f"_y{f}") * F.col("slow") > F.col("ys") * f, 1).otherwise(-1)
        aggs.append(F.sum(pos * F.col("_r")).alias(f"_g{f}"))
    per_slow = rows.groupBy(KEY, "slow").agg(*aggs)
    fast_axis = F.explode(F.array(*[
        F.struct(F.lit(f).alias("fast"), F.col(f"_g{f}").alias("g")) for f in fasts
        if f <= max(slows)]))
    out = (per_slow.select(KEY, "slow", "_market", fast_axis.alias("_f"))
           .select(KEY, F.col("_f.fast").cast("int").alias("fast"),
                   F.col("slow").cast("int").alias("slow"),
                   F.exp(F.col("_market") / RETURN_SCALE).alias("market"),
                   F.exp(F.col("_f.g") / RETURN_SCALE).alias("strategy")))
    return out.withColumn("outperformance", F.col("strategy") - F.col("market"))


def top_parameters(grid: DataFrame, k: int = 7, tie: float = 1e-12) -> DataFrame:
    """The k pairs per symbol with the highest outperformance.

    A run of figures, each within ``tie`` of the next, counts as equal; among
    them the smaller fast comes first, then the smaller slow.
    """
    falling = Window.partitionBy(KEY).orderBy(F.desc("outperformance"))
    gap = F.lag("outperformance").over(falling) - F.col("outperformance") > tie
    steps = grid.withColumn("_gap", F.when(gap, 1).otherwise(0))
    band = F.sum("_gap").over(falling.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w = Window.partitionBy(KEY).orderBy("_band", "fast", "slow")
    return (steps.withColumn("_band", band).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(KEY, F.col("rank").cast("int").alias("rank"), "fast", "slow", "outperformance"))


def out_of_sample(prices: DataFrame, fasts=FAST_GRID, slows=SLOW_GRID) -> DataFrame:
    """The best window pair of each symbol's first half, tested on its second half.

    Outperformances within 1e-12 of the highest tie; the smaller fast wins,
    then the smaller slow.  Averages at the start of the test reach back into
    the first half.  ``long_only`` stays out of the market where ``long_short``
    sells.  Symbols whose first half is too short for every pair are absent.
    """
    half = F.floor(F.count(F.lit(1)).over(whole_symbol()) / 2)
    choosing = (prices.select(KEY, TIME, "close", F.row_number().over(by_symbol()).alias("_rn"),
                              half.alias("_half"))
                .where(F.col("_rn") <= F.col("_half")).select(KEY, TIME, "close"))
    best = F.max("outperformance").over(whole_symbol())
    pairs = (sma_grid(choosing, fasts, slows).withColumn("_best", best)
             .where(F.col("outperformance") >= F.col("_best") - 1e-12)
             .groupBy(KEY).agg(F.min(F.struct("fast", "slow", "market", "strategy")).alias("_p"))
             .select(KEY, "_p.fast", "_p.slow", F.col("_p.market").alias("chosen_market"),
                     F.col("_p.strategy").alias("chosen_strategy")))
    testing = (yesterday_sums(prices, sorted(set(fasts) | set(slows))).withColumn("_half", half)
               .where(F.col("_rn") > F.col("_half")).join(pairs, KEY))
    fast_sum = F.coalesce(*[F.when(F.col("fast") == k, F.col(f"_y{k}")) for k in fasts])
    slow_sum = F.coalesce(*[F.when(F.col("slow") == k, F.col(f"_y{k}")) for k in slows])
    above = fast_sum * F.col("slow") > slow_sum * F.col("fast")

    def growth(position):
        return F.exp(F.sum(position * F.col("_r")) / RETURN_SCALE)

    return (testing.groupBy(KEY, "fast", "slow", "chosen_market", "chosen_strategy")
            .agg(F.count(F.lit(1)).alias("test_rows"), growth(F.lit(1)).alias("market"),
                 growth(F.when(above, 1).otherwise(-1)).alias("long_short"),
                 growth(F.when(above, 1).otherwise(0)).alias("long_only")))


def leaderboard(backtest: DataFrame) -> DataFrame:
    """All symbols ranked by outperformance descending, ties by symbol."""
    ranked = global_rank(backtest, "outperformance", True, [KEY])
    return ranked.select("rank", KEY, "market", "strategy", "outperformance")
