"""Spark operators without an SQL statement, checked against brute force.

The inputs are small rows built here, with a hot key holding a third of
the rows, NULL keys, ties and one-class groups.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frames import cluster_cost
from quantfold.functions import cell_solvers
from quantfold.operators import classifiers, clustering, naive_bayes
from quantfold.operators.crossover import top_parameters
from quantfold.operators.grouping import map_groups
from quantfold.operators.ranking import global_rank, in_order
from quantfold.operators.regression import least_squares

# Python workers do not have the tests folder on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY0 = dt.date(2020, 1, 1)


def _grouped_rows(spark):
    rows = []
    for i in range(300):
        key = "HOT" if i % 3 == 0 else (None if i % 17 == 0 else f"S{i % 7}")
        rows.append((key, float(i), i % 5))
    return spark.createDataFrame(rows, "symbol string, v double, k int")


def _summary(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "n": [len(pdf)],
                         "total": [float(pdf["v"].sum())]})


SUMMARY = "symbol string, n long, total double"


def test_map_groups_equals_grouped_apply(spark):
    df = _grouped_rows(spark)
    schema = T._parse_datatype_string(SUMMARY)
    got = sorted(map_groups(df, "symbol", _summary, schema, parts=5).collect(),
                 key=lambda r: (r.symbol is None, r.symbol or ""))
    want = sorted(df.groupBy("symbol").applyInPandas(_summary, SUMMARY).collect(),
                  key=lambda r: (r.symbol is None, r.symbol or ""))
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
    assert any(r.symbol is None for r in got)


def test_map_groups_hands_over_whole_groups_together(spark):
    rows = [(f"S{i}", float(j)) for i in range(10) for j in range(i + 1)]
    df = spark.createDataFrame(rows, "symbol string, v double")

    def sizes(groups):
        assert len(groups) <= 4
        return pd.DataFrame([(g["symbol"][0], len(g), len(groups)) for g in groups], columns=["symbol", "n", "of"])

    got = map_groups(df, "symbol", sizes, T._parse_datatype_string("symbol string, n long, of long"), parts=1, together=4).collect()
    assert {r.symbol: r.n for r in got} == {f"S{i}": i + 1 for i in range(10)}
    assert sorted(r.of for r in got) == [2, 2] + [4] * 8


def test_map_groups_with_one_row_per_batch(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        df = _grouped_rows(spark)
        schema = T._parse_datatype_string(SUMMARY)
        got = {r.symbol: (r.n, r.total) for r in map_groups(df, "symbol", _summary, schema,
                                                            parts=3).collect()}
        want = {r.symbol: (r.n, r.total)
                for r in df.groupBy("symbol").agg(F.count("*").alias("n"),
                                                  F.sum("v").alias("total")).collect()}
        assert got == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_global_rank_equals_one_window(spark):
    rng = np.random.default_rng(0)
    vals = [float(v) for v in rng.integers(0, 20, 200)] + [None] * 5
    df = spark.createDataFrame([(f"s{i:03d}", v) for i, v in enumerate(vals)],
                               "stock string, performance double")
    got = {r.stock: r.rank for r in
           global_rank(df, "performance", True, ["stock"], buckets=6).collect()}
    w = Window.orderBy(F.col("performance").desc_nulls_last(), "stock")
    want = {r.stock: r.rank for r in df.select("stock", F.row_number().over(w).alias("rank"))
            .collect()}
    assert got == want


def test_equal_figures_are_ranked_by_many_tasks(spark):
    df = spark.range(100_000).selectExpr("concat('s', id) AS stock", "1.0D AS performance")
    sizes = [r["count"] for r in in_order(df, "performance", True, ["stock"], ranges=8)
             .groupBy(F.shiftright("_at", 33)).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * min(sizes)


def test_outperformances_that_nearly_tie_rank_by_their_windows(spark):
    rows = [("A", 24, 180, 0.5), ("A", 20, 190, 0.5 - 5e-13), ("A", 20, 180, 0.5 - 9e-13), ("A", 28, 180, 0.5 - 4e-12),
            ("A", 20, 200, 0.7), ("B", 60, 280, -0.1)]
    grid = spark.createDataFrame(rows, "symbol string, fast int, slow int, outperformance double")
    got = [(r.symbol, r.fast, r.slow) for r in top_parameters(grid, 4).orderBy("symbol", "rank").collect()]
    assert got == [("A", 20, 200), ("A", 20, 180), ("A", 20, 190), ("A", 24, 180), ("B", 60, 280)]


def test_least_squares_keeps_the_digits_of_steady_prices(spark):
    rng = np.random.default_rng(4)
    series = {"steady": 3.6725 + rng.integers(-1, 2, 900) / 1e4, "calm": 100 + rng.integers(-1, 2, 900) / 1e3,
              "plain": 50 + np.cumsum(rng.normal(size=900)).round(2), "constant": np.full(40, 7.5),
              "short": np.array([3.0, 4, 6, 5, 7, 9, 8, 9, 12, 11]), "few": np.arange(1.0, 10)}
    rows = [(s, *[float(c[k - j]) for j in range(6)]) for s, c in series.items() for k in range(5, len(c))]
    names = [f"x{j}" for j in range(1, 6)]
    df = spark.createDataFrame(rows, "symbol string, y double, " + ", ".join(f"{n} double" for n in names))
    got = {r.symbol: r for r in least_squares(df.repartition(7), names, "y").collect()}
    assert set(got) == set(series) - {"few"}
    for s, row in got.items():
        own = np.array([r[1:] for r in rows if r[0] == s])
        want = np.linalg.lstsq(own[:, 1:], own[:, 0], rcond=None)[0]
        assert [row[f"coef_{j}"] for j in range(1, 6)] == pytest.approx(want, abs=1e-6)
        assert row.residual_rmse == pytest.approx(np.sqrt(np.mean((own[:, 1:] @ want - own[:, 0]) ** 2)), abs=1e-9)
    assert [got["constant"][f"coef_{j}"] for j in range(1, 6)] == pytest.approx([0.2] * 5)


def test_naive_bayes_by_hand(spark):
    # One feature: falls have mean 1 and variance 1, rises mean 4 and variance 1, as many of each.
    rows = [("A", -1, 0), ("A", -1, 2), ("A", 1, 3), ("A", 1, 5), ("ONE", 1, 2), ("ONE", 1, 2), ("NULL", 0, None)]
    df = spark.createDataFrame(rows, "symbol string, direction int, bin int")
    asked = spark.createDataFrame([("A", 2), ("A", 3), ("ONE", 9), ("NULL", None)], "symbol string, bin int")
    got = naive_bayes.predict(asked, naive_bayes.fit(df, ["bin"]), ["bin"]).collect()
    assert {(r.symbol, r.bin): r.position for r in got} == {("A", 2): -1, ("A", 3): 1, ("ONE", 9): 1, ("NULL", None): 0}
    # Half way between the means both classes score the same, and the lowest wins, off by rounding or not.
    middle = asked.selectExpr("symbol", "2.5D + 1e-8D AS bin").where("symbol = 'A'")
    assert {r.position for r in naive_bayes.predict(middle, naive_bayes.fit(df, ["bin"]), ["bin"]).collect()} == {-1}


def test_naive_bayes_agrees_with_the_fit_on_cells(spark):
    df = _feature_rows(spark)
    cells = classifiers.cell_predictions(df, df, BINS)
    got = naive_bayes.predict(cells, naive_bayes.fit(df, BINS), BINS).collect()
    assert len(got) > 30 and all(r.position == r.pos_gauss_nb for r in got)


def _days(spark, counts: dict[str, int]):
    rows = [(s, DAY0 + dt.timedelta(days=i)) for s, n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "symbol string, ts date")


BINS = ["bin_1", "bin_2"]


def _feature_rows(spark):
    rng = np.random.default_rng(11)
    rows = []
    for s in ["AAA", "BBB", "ONE"]:
        for i in range(160):
            b1, b2 = int(rng.integers(0, 4)), int(rng.integers(0, 4))
            if s == "ONE":
                d = 1
            else:
                d = 1 if b1 + rng.normal(0, 1) > 1.5 else -1
                d = 0 if i % 37 == 0 else d
            rows.append((s, DAY0 + dt.timedelta(days=i), b1, b2, d, 0.01 * d))
    return spark.createDataFrame(
        rows, "symbol string, ts date, bin_1 int, bin_2 int, direction int, returns double")


def test_cell_predictions_equal_row_fits(spark):
    df = _feature_rows(spark)
    train = df.where(F.dayofmonth("ts") % 2 == 0)
    preds = classifiers.cell_predictions(train, df, BINS).toPandas()
    pdf = train.toPandas()
    for s, rows in pdf.groupby("symbol"):
        x = rows[BINS].to_numpy(float)
        y = rows["direction"].to_numpy(int)
        w = np.ones(len(y))
        got = preds[preds["symbol"] == s].sort_values(BINS)
        xs = got[BINS].to_numpy(float)
        classes = np.unique(y)
        if len(classes) == 1:
            for m in classifiers.MODELS:
                assert (got[f"pos_{m}"] == classes[0]).all()
            continue
        coef, icpt = cell_solvers.logistic_fit(x, y, w, classes, 1.0)
        np.testing.assert_array_equal(
            got["pos_log_reg"], cell_solvers.logistic_predict(coef, icpt, xs, classes))
        np.testing.assert_array_equal(
            got["pos_gauss_nb"], cell_solvers.gaussian_nb_predict(x, y, w, classes, xs))
        np.testing.assert_array_equal(
            got["pos_svm"], cell_solvers.svm_predict(x, y, w, classes, xs))


def test_backtest_gross_is_exp_of_summed_strategy_returns(spark):
    df = _feature_rows(spark)
    got = {(r.symbol, r.strategy): r.gross for r in classifiers.backtest(df, df, BINS).collect()}
    preds = classifiers.cell_predictions(df, df, BINS).toPandas()
    rows = df.toPandas().merge(preds, on=["symbol", *BINS])
    for s, g in rows.groupby("symbol"):
        assert got[(s, "returns")] == pytest.approx(np.exp(g["returns"].sum()), rel=1e-12)
        for m in classifiers.MODELS:
            want = np.exp((g[f"pos_{m}"] * g["returns"]).sum())
            assert got[(s, f"strat_{m}")] == pytest.approx(want, rel=1e-12)


def test_best_strategy_ties_go_to_the_later_label(spark):
    rows = [("X", "returns", 1.1), ("X", "strat_log_reg", 1.1), ("X", "strat_svm", 1.0),
            ("Y", "returns", 2.0), ("Y", "strat_gauss_nb", 1.5),
            ("Z", "strat_log_reg", 1.2 + 1e-15), ("Z", "strat_gauss_nb", 1.2)]
    df = spark.createDataFrame(rows, "symbol string, strategy string, gross double")
    best = {r.stock: r.strat for r in classifiers.best_strategy(df).collect()}
    assert best == {"X": "strat_log_reg", "Y": "returns", "Z": "strat_gauss_nb"}


def test_cluster_days_match_direct_two_means(spark):
    rng = np.random.default_rng(5)
    rows = []
    for s, shift in [("A", 0.0), ("B", 3.0)]:
        for i in range(40):
            c = i % 2
            rows.append((s, DAY0 + dt.timedelta(days=i),
                         float(rng.normal(c * 2 + shift, 0.3)), float(rng.normal(c, 0.3))))
    df = spark.createDataFrame(rows, "symbol string, ts date, lag_1 double, lag_2 double")
    got = clustering.cluster_days(df).toPandas()
    for s, g in got.groupby("symbol"):
        g = g.sort_values("ts")
        want = clustering.two_means(g[["lag_1", "lag_2"]].to_numpy())
        np.testing.assert_array_equal(g["cluster"].to_numpy(), want)


def test_two_means_find_the_optimum():
    rng = np.random.default_rng(9)
    for _ in range(60):  # against every partition
        p = rng.integers(-3, 4, (rng.integers(2, 10), 2)).astype(float)
        if len(np.unique(p, axis=0)) < 2:
            continue
        parts = [np.array([m >> i & 1 for i in range(len(p))]) for m in range(1, 2 ** len(p) - 1)]
        assert cluster_cost(p, clustering.two_means(p)) == pytest.approx(min(cluster_cost(p, x) for x in parts), rel=1e-9, abs=1e-9)
    for p in (rng.normal(size=(200, 2)) / 100, rng.standard_t(3, (200, 2)), rng.normal(size=(200, 2)) * [1, 3]):
        # Against every split by a line: one on either side of each direction in which two points swap.
        i, j = np.triu_indices(len(p), 1)
        gap = p[i] - p[j]
        angles = np.arctan2(gap[:, 1], gap[:, 0]) + np.pi / 2
        best = np.inf
        for at in range(0, len(angles), 2000):
            for side in (-1e-9, 1e-9):
                turn = angles[at:at + 2000] + side
                order = np.argsort(np.stack([np.cos(turn), np.sin(turn)], axis=1) @ p.T, axis=1)
                sums = np.cumsum(p[order], axis=1)[:, :-1]
                k = np.arange(1, len(p))
                gain = (sums ** 2).sum(2) / k + ((p.sum(0) - sums) ** 2).sum(2) / (len(p) - k)
                best = min(best, (p ** 2).sum() - gain.max())
        assert cluster_cost(p, clustering.two_means(p)) <= best * (1 + 1e-9)


def test_rounding_is_judged_on_the_exact_value(spark):
    from decimal import ROUND_HALF_EVEN, Decimal
    from quantfold.functions.columns import half_even
    values = [0.12345, -0.12345, 0.5, 1.00005, 2.00015, 0.03125, 0.00625, 1e-9, 123456.78905, -7.77775, 0.0]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(half_even("x")).collect()]
    assert got == [float(Decimal(v).quantize(Decimal("0.0001"), ROUND_HALF_EVEN)) for v in values]


def test_prices_finer_than_the_scale_are_an_error(spark):
    from quantfold.functions.columns import fixed_point
    df = spark.createDataFrame([(1.2345,), (250000.01,)], "close double")
    assert [r[0] for r in df.select(fixed_point("close")).collect()] == [12345, 2500000100]
    with pytest.raises(Exception, match="price finer"):
        spark.createDataFrame([(1.23456,)], "close double").select(fixed_point("close")).collect()


def test_global_rank_with_thousands_of_buckets(spark):
    from quantfold.operators.ranking import global_rank
    df = spark.range(6000).selectExpr("id", "cast(id * 7919 % 6007 as double) AS x")
    ranked = global_rank(df, "x", True, ["id"], buckets=2000).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 6001))
    assert all(a.x >= b.x for a, b in zip(ranked, ranked[1:]))
