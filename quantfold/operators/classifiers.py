"""Per-symbol direction classifiers on binned lag features.

The Spark plan:

1. the feature rows are aggregated to cells, (symbol, bins, direction)
   with a count, which shrinks any history to at most
   levels^lags x 3 rows per symbol;
2. one ``applyInPandas`` task per symbol fits logistic regression,
   Gaussian naive Bayes and an RBF SVM on its weighted cells and predicts
   every cell that has to be scored (including cells seen only in a test
   half);
3. the predictions join back to the scored rows on (symbol, bins).

Because the grouped input is bounded by the number of cells, no symbol,
however long or hot its history, sends an unbounded group to one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantfold.functions import cell_solvers
from quantfold.operators.grouping import map_groups
from quantfold.operators.metrics import gross, running_growth
from quantfold.operators.series import KEY, TIME

# The grouped fits run in Python workers that may not have this package
# installed; the solver module travels with the task instead.
cloudpickle.register_pickle_by_value(cell_solvers)

MODELS = ["log_reg", "gauss_nb", "svm"]
# Strategy labels in the order a tie is resolved: a later label wins a tie.
STRATEGIES = ["returns", "strat_log_reg", "strat_gauss_nb", "strat_svm"]


def cell_counts(rows: DataFrame, bins: list[str]) -> DataFrame:
    """Rows per (symbol, bins, direction): the weighted training set."""
    return rows.groupBy(KEY, *bins, "direction").agg(F.count(F.lit(1)).alias("n"))


def _prediction_schema(bins: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(KEY, T.StringType())]
        + [T.StructField(b, T.IntegerType()) for b in bins]
        + [T.StructField(f"pos_{m}", T.IntegerType()) for m in MODELS])


def _fit_predict(bins: list[str], c: float):
    cols = [KEY, *bins] + [f"pos_{m}" for m in MODELS]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["_role"] == 0]
        score = pdf[pdf["_role"] == 1]
        if train.empty or score.empty:
            return pd.DataFrame(columns=cols)
        x = train[bins].to_numpy(dtype=float)
        y = train["direction"].to_numpy(dtype=int)
        w = train["n"].to_numpy(dtype=float)
        xs = score[bins].to_numpy(dtype=float)
        classes = np.unique(y)
        if len(classes) == 1:
            preds = {m: np.full(len(xs), classes[0]) for m in MODELS}
        else:
            coef, intercept = cell_solvers.logistic_fit(x, y, w, classes, c)
            preds = {
                "log_reg": cell_solvers.logistic_predict(coef, intercept, xs, classes),
                "gauss_nb": cell_solvers.gaussian_nb_predict(x, y, w, classes, xs),
                "svm": cell_solvers.svm_predict(x, y, w, classes, xs, c),
            }
        out = score[[KEY, *bins]].copy()
        for m in MODELS:
            out[f"pos_{m}"] = preds[m].astype("int32")
        return out[cols]

    return run


def cell_predictions(train: DataFrame, score: DataFrame, bins: list[str],
                     c: float = 1.0) -> DataFrame:
    """Each model's predicted direction for every cell of ``score``, per symbol."""
    cells = cell_counts(train, bins).withColumn("_role", F.lit(0))
    wanted = (score.select(KEY, *bins).distinct()
              .withColumn("direction", F.lit(None).cast("int"))
              .withColumn("n", F.lit(None).cast("long"))
              .withColumn("_role", F.lit(1)))
    both = cells.unionByName(wanted)
    return map_groups(both, KEY, _fit_predict(bins, c), _prediction_schema(bins))


def attach_by_cell(rows: DataFrame, preds: DataFrame, bins: list[str]) -> DataFrame:
    """Join predictions to rows on (symbol, bins); NULL bins match NULL bins.

    The bins of a symbol with a single kept row are NULL, as it has no spread.
    """
    keys = [KEY, *bins]
    right = preds.withColumnsRenamed({k: f"_cell_{k}" for k in keys})
    match = F.lit(True)
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_cell_{k}"))
    return rows.join(right, match).drop(*[f"_cell_{k}" for k in keys])


def scored_positions(score: DataFrame, preds: DataFrame, bins: list[str], keep: list[str] = ()) -> DataFrame:
    """Long rows (symbol, ts, strategy, position, returns) for every model and buy-and-hold.

    ``keep`` names further columns of ``score`` to carry along.
    """
    return strategy_rows(attach_by_cell(score, preds, bins), keep)


def strategy_rows(joined: DataFrame, keep: list[str] = ()) -> DataFrame:
    """The rows of ``scored_positions`` from days that carry every model's prediction."""
    arms = [F.struct(F.lit("returns").alias("strategy"), F.lit(1).alias("position"))]
    arms += [F.struct(F.lit(f"strat_{m}").alias("strategy"), F.col(f"pos_{m}").alias("position"))
             for m in MODELS]
    return (joined.select(KEY, TIME, "returns", *keep, F.explode(F.array(*arms)).alias("_a"))
            .select(KEY, TIME, F.col("_a.strategy").alias("strategy"),
                    F.col("_a.position").cast("int").alias("position"), "returns", *keep))


def strategy_gross(positions: DataFrame) -> DataFrame:
    """Rows and gross growth per symbol and strategy."""
    return positions.groupBy(KEY, "strategy").agg(
        F.count(F.lit(1)).alias("rows"),
        gross(F.col("position") * F.col("returns")).alias("gross"))


def strategy_curves(days: DataFrame, positions: dict[str, Column] | None = None) -> DataFrame:
    """Daily growth of each strategy, from days that carry every model's prediction.

    ``positions`` names other strategies and their positions.  The growth is
    summed per symbol before a day becomes a row per strategy, so only the
    days are shuffled and sorted.
    """
    if positions is None:
        positions = {"returns": F.lit(1)} | {f"strat_{m}": F.col(f"pos_{m}") for m in MODELS}
    grown = days.select(KEY, TIME, *[
        F.struct(F.lit(name).alias("strategy"), position.cast("int").alias("position"),
                 running_growth(position * F.col("returns")).alias("curve")).alias(name)
        for name, position in positions.items()])
    return grown.select(KEY, TIME, F.explode(F.array(*positions)).alias("_a")).select(
        KEY, "_a.strategy", TIME, "_a.position", "_a.curve")


def backtest(train: DataFrame, score: DataFrame, bins: list[str]) -> DataFrame:
    """Fit on ``train``, score ``score``: gross growth per symbol and strategy."""
    preds = cell_predictions(train, score, bins)
    return strategy_gross(scored_positions(score, preds, bins))


def best_strategy(results: DataFrame, digits: int = 12) -> DataFrame:
    """Per symbol the strategy with the highest gross; buy-and-hold competes.

    Grosses equal to ``digits`` significant digits tie, and the later label
    of ``STRATEGIES`` wins a tie.
    """
    order = F.create_map(*[x for i, s in enumerate(STRATEGIES) for x in (F.lit(s), F.lit(i))])
    rounded = F.format_string(f"%.{digits - 1}e", F.col("gross")).cast("double")
    keyed = results.select(KEY, F.struct(rounded.alias("g"), order[F.col("strategy")].alias("o"),
                                         F.col("strategy").alias("s"),
                                         F.col("gross").alias("v")).alias("_k"))
    best = keyed.groupBy(KEY).agg(F.max("_k").alias("_b"))
    return best.select(F.col(KEY).alias("stock"), F.col("_b.s").alias("strat"),
                       F.col("_b.v").alias("performance"))


def top_strategy_counts(board: DataFrame, n: int = 50) -> DataFrame:
    """Wins per strategy among the top ``n`` of the leaderboard, 0 for the others.

    The top ``n`` is a distributed top-k (per-partition heaps merged).
    """
    top = board.orderBy(F.col("performance").desc(), F.col("stock")).limit(n)
    wins = top.groupBy("strat").agg(F.count(F.lit(1)).alias("wins"))
    return (board.select("strat").distinct().join(wins, "strat", "left")
            .select("strat", F.coalesce(F.col("wins"), F.lit(0)).cast("long").alias("wins")))
