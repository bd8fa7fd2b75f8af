"""Classifier backtests, holdouts and the universe screen.

Features come from the clean closes: five return lags binned at
mu - sigma, mu and mu + sigma of the symbol's returns (or two or five
binary lags).  The models map bins to the next direction; positions are
the predicted directions and are scored against buy-and-hold.

As in the original study, the default bin edges use all kept rows before
any split, and the screen picks each ticker's winner on its test half;
both flatter the results.  ``sequential_holdout_no_leak`` learns the edges
from the training half only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.operators import classifiers, naive_bayes, networks, rules, series, splits
from quantfold.operators.metrics import gross
from quantfold.operators.series import KEY, whole_symbol
from quantfold.plans.prices import over_prices
from quantfold.session import job_folder, staged
from quantfold.sources import text

MOMENT_BINS = [f"lag_{k}_bin" for k in range(1, 6)]


def moment_features(prices: DataFrame) -> DataFrame:
    """Five moment-binned return lags, written once for jobs that read them in several branches."""
    return staged(prices.sparkSession, series.return_lag_features(prices, 5), "moment_features")


@over_prices(branches=True)
def classifier_backtest_binary(prices: DataFrame) -> DataFrame:
    """In-sample fits on two and on five binary lags, side by side."""
    out = None
    for lags in (2, 5):
        feats = series.binary_bins(series.lagged_returns(prices, lags), lags)
        bins = [f"bin_{k}" for k in range(1, lags + 1)]
        res = classifiers.backtest(feats, feats, bins).withColumn("lags", F.lit(lags))
        out = res if out is None else out.unionByName(res)
    return out.select(KEY, F.col("lags").cast("int"), "strategy", F.col("rows").cast("long"),
                      "gross")


@over_prices
def classifier_backtest_moments(prices: DataFrame) -> DataFrame:
    feats = moment_features(prices)
    res = classifiers.backtest(feats, feats, MOMENT_BINS)
    return res.select(KEY, "strategy", F.col("rows").cast("long"), "gross")


@over_prices
def classifier_backtest_gauss_nb(prices: DataFrame) -> DataFrame:
    """Naive Bayes alone beside buy-and-hold, in sample on five moment-binned lags."""
    feats = moment_features(prices)
    days = naive_bayes.predict(feats, naive_bayes.fit(feats, MOMENT_BINS), MOMENT_BINS)
    arms = F.explode(F.create_map(F.lit("returns"), F.lit(1), F.lit("strat_gauss_nb"), F.col("position"))
                     ).alias("strategy", "held")
    return days.select(KEY, "returns", arms).groupBy(KEY, "strategy").agg(
        F.count(F.lit(1)).alias("rows"), gross(F.col("held") * F.col("returns")).alias("gross"))


@over_prices
def cell_model_table(prices: DataFrame) -> DataFrame:
    """Per symbol and observed bin pattern: counts and each model's prediction."""
    feats = moment_features(prices)
    counts = feats.groupBy(KEY, *MOMENT_BINS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("direction") == -1, 1)).alias("down"),
        F.count(F.when(F.col("direction") == 0, 1)).alias("flat"),
        F.count(F.when(F.col("direction") == 1, 1)).alias("up"))
    preds = classifiers.cell_predictions(feats, feats, MOMENT_BINS)
    return classifiers.attach_by_cell(counts, preds, MOMENT_BINS).select(
        KEY, *[F.col(b).cast("int") for b in MOMENT_BINS],
        F.col("rows").cast("long"), F.col("down").cast("long"), F.col("flat").cast("long"),
        F.col("up").cast("long"), "pos_log_reg", "pos_gauss_nb", "pos_svm")


def _holdout_rows(feats: DataFrame, split: str, min_train: int = 2) -> tuple[DataFrame, DataFrame]:
    """Training and test rows, from one written table so that each row is split once.

    Only what models and scores read is kept: a draw sorts no raw lags, and a
    sequential split makes no draw.
    """
    needed = [KEY, "ts", "returns", "direction", *MOMENT_BINS]
    labelled = (feats if split in feats.columns else splits.with_splits(feats.select(*needed))).select(*needed, split)
    n_train = F.count(F.when(F.col(split) == "train", 1)).over(whole_symbol())
    labelled = staged(feats.sparkSession, labelled.withColumn("_nt", n_train)
                      .where(F.col("_nt") >= min_train).drop("_nt"), f"holdout_{split}")
    return (labelled.where(F.col(split) == "train"), labelled.where(F.col(split) == "test"))


def _holdout(feats: DataFrame, split: str) -> DataFrame:
    train, test = _holdout_rows(feats, split)
    res = classifiers.backtest(train, test, MOMENT_BINS)
    return res.select(KEY, "strategy", F.col("rows").cast("long"), "gross")


@over_prices
def sequential_holdout(prices: DataFrame) -> DataFrame:
    return _holdout(series.return_lag_features(prices, 5), "sequential")


@over_prices
def sequential_holdout_no_leak(prices: DataFrame) -> DataFrame:
    """Sequential holdout with bin edges from the training half only."""
    lagged = splits.with_splits(series.lagged_returns(prices, 5))
    feats = series.moment_bins(lagged, 5, fit_rows=F.col("sequential") == "train")
    return _holdout(feats, "sequential")


def random_results(prices: DataFrame) -> DataFrame:
    return _holdout(series.return_lag_features(prices, 5), "random")


random_holdout = over_prices(random_results)


@over_prices
def sequential_holdout_curves(prices: DataFrame) -> DataFrame:
    train, test = _holdout_rows(series.return_lag_features(prices, 5), "sequential")
    preds = classifiers.cell_predictions(train, test, MOMENT_BINS)
    return classifiers.strategy_curves(classifiers.attach_by_cell(test, preds, MOMENT_BINS))


def publish_board(board: DataFrame, out: str, top_n: int = 50) -> DataFrame:
    """Write a leaderboard as CSV and the wins per strategy of its best stocks; returns it as stored."""
    spark = board.sparkSession
    text.write_leaderboard(board, f"{out}/leaderboard")
    stored = (spark.read.schema("stock STRING, strat STRING, performance DOUBLE")
              .option("header", True).csv(f"{out}/leaderboard"))
    classifiers.top_strategy_counts(stored, top_n).write.mode("overwrite").parquet(
        f"{out}/top_strategy_counts")
    return stored


def screen_prices(prices: DataFrame) -> DataFrame:
    """Each stock's best strategy on its random holdout, beside buy-and-hold on the same days."""
    prices = series.series(prices)
    results = staged(prices.sparkSession, random_results(prices), "screen_results")
    market = results.where("strategy = 'returns'").select(
        F.col(KEY).alias("stock"), F.col("gross").alias("market"), "rows")
    closes = prices.groupBy(F.col(KEY).alias("stock")).agg(F.count(F.lit(1)).alias("closes"))
    return classifiers.best_strategy(results).join(market, "stock").join(closes, "stock").select(
        "stock", "strat", "performance", "market", "closes", "rows")


@over_prices
def screen_universe(prices: DataFrame, out: str | None = None, top_n: int = 50) -> DataFrame:
    """Random-holdout screen: best strategy per ticker, written as a leaderboard CSV.

    The top-``top_n`` strategy counts are written beside it.
    """
    out = out or job_folder(prices.sparkSession, "screen_universe")
    return publish_board(classifiers.best_strategy(random_results(prices)), out, top_n)


@over_prices
def universe_screen_sequential(prices: DataFrame) -> DataFrame:
    """Each ticker's winner on the sequential split beside that of the random split.

    Agreement between the two says how far a pick depends on the split.
    """
    feats = moment_features(prices)

    def winners(split: str) -> DataFrame:
        results = staged(feats.sparkSession, _holdout(feats, split), f"screen_{split}")
        market = results.where("strategy = 'returns'").select(
            F.col(KEY).alias("stock"), F.col("gross").alias("market"))
        return classifiers.best_strategy(results).join(market, "stock")

    drawn = winners("random").select(
        "stock", F.col("strat").alias("random_strat"), F.col("performance").alias("random_performance"),
        F.col("market").alias("random_market"))
    return winners("sequential").join(drawn, "stock", "left").select(
        "stock", "strat", "performance", "market", "random_strat", "random_performance", "random_market",
        (F.col("strat") == F.col("random_strat")).alias("same_strat"))


@over_prices
def top_strategy_counts(prices: DataFrame, n: int = 50) -> DataFrame:
    # The board feeds both the top-n and the list of strategies: staged so
    # the per-symbol fits run once.
    board = staged(prices.sparkSession, classifiers.best_strategy(random_results(prices)), "universe_leaderboard")
    return classifiers.top_strategy_counts(board, n)


def mlp_days(prices: DataFrame) -> DataFrame:
    """A ReLU network per symbol on the moment bins: in sample and on the random holdout.

    In sample: two hidden layers of 250 units, at most 200 L-BFGS steps.
    Holdout: three hidden layers of 500 units, at most 500 steps, trained
    on the random split's training rows and scored on its test rows.
    """
    feats = moment_features(prices)
    ins = networks.mlp_cell_positions(feats, feats, MOMENT_BINS, (250, 250), 200)
    ins_rows = classifiers.attach_by_cell(feats, ins, MOMENT_BINS).withColumn("split", F.lit("in_sample"))
    train, test = _holdout_rows(feats, "random", min_train=1)
    held = networks.mlp_cell_positions(train, test, MOMENT_BINS, (500, 500, 500), 500,
                                       dtype="float32")
    test_rows = classifiers.attach_by_cell(test, held, MOMENT_BINS).withColumn("split", F.lit("test"))
    cols = [KEY, "split", "ts", "direction", "returns", "position"]
    out = ins_rows.select(*cols).unionByName(test_rows.select(*cols))
    return out.withColumn("strategy_return", F.col("position") * F.col("returns"))


mlp_backtest = over_prices(mlp_days)


def probability_days(prices: DataFrame) -> DataFrame:
    """Up-day probability from five standardized raw lags, in sample and on the holdout."""
    feats = splits.with_splits(series.lagged_returns(prices, 5))
    scored = networks.up_probabilities(feats)
    pos = F.when(F.col("probability") > 0.5, 1).otherwise(-1).cast("int")
    return (scored.withColumn("position", pos)
            .withColumn("strategy_return", F.col("position") * F.col("returns"))
            .select(KEY, "split", "ts", "up", "returns", "probability", "position",
                    "strategy_return"))


probability_backtest = over_prices(probability_days)


@over_prices
def classification_metrics(prices: DataFrame) -> DataFrame:
    return networks.probability_metrics(probability_days(prices))


@over_prices(branches=True)
def network_comparison(prices: DataFrame, out: str | None = None) -> DataFrame:
    """Gross growth of both networks beside buy-and-hold, per symbol and split.

    The daily growth curves of all three are written below ``out``.
    """
    spark = prices.sparkSession
    out = out or job_folder(spark, "network_comparison")
    day = [KEY, "split", "ts"]
    days = staged(spark, mlp_days(prices).select(
        *day, "returns", F.col("strategy_return").alias("mlp")).join(
        probability_days(prices).select(*day, F.col("strategy_return").alias("probability")),
        day), "network_days")
    return networks.compare_days(days, f"{out}/curves")


@over_prices(branches=True)
def classifier_equity_curves(prices: DataFrame) -> DataFrame:
    """Daily growth of every strategy of the in-sample runs and of the random holdout.

    The frequency rule stands beside the classifiers on the two binary lags it reads.
    """
    def curves(train: DataFrame, score: DataFrame, bins: list[str]) -> DataFrame:
        return classifiers.strategy_curves(classifiers.attach_by_cell(
            score, classifiers.cell_predictions(train, score, bins), bins))

    runs = {}
    for lags in (2, 5):
        feats = series.binary_bins(series.lagged_returns(prices, lags), lags)
        runs[f"binary_{lags}"] = curves(feats, feats, [f"bin_{k}" for k in range(1, lags + 1)])
    runs["binary_2"] = runs["binary_2"].unionByName(classifiers.strategy_curves(
        rules.frequency_positions(prices), {"strat_freq": F.col("position")}))
    feats = moment_features(prices)
    runs["moments"] = curves(feats, feats, MOMENT_BINS)
    runs["random_holdout"] = curves(*_holdout_rows(feats, "random"), MOMENT_BINS)
    out = None
    for run, rows in runs.items():
        part = rows.withColumn("run", F.lit(run))
        out = part if out is None else out.unionByName(part)
    return out.select(KEY, "run", "strategy", "ts", "position", "curve")
