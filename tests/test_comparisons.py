"""Window choice out of sample, merged ticker files, and growth of both networks."""

import datetime as dt
import math
import random

import pytest

from quantfold.operators import classifiers, crossover, strategies
from quantfold.plans import classify, files

DAY = dt.date(2020, 1, 1)


def growth(closes, fast, slow, rows, sell=-1):
    """Buy-and-hold and crossover growth over some rows, by plain averages."""
    market = strategy = 0.0
    for i in rows:
        step = math.log(closes[i] / closes[i - 1])
        above = sum(closes[i - fast:i]) * slow > sum(closes[i - slow:i]) * fast
        market, strategy = market + step, strategy + (1 if above else sell) * step
    return math.exp(market), math.exp(strategy)


def test_windows_are_chosen_on_the_first_half_alone(spark):
    rng = random.Random(3)
    closes = {s: [rng.randint(900, 1100) for _ in range(n)] for s, n in (("A", 41), ("B", 60), ("C", 8))}
    rows = [(s, DAY + dt.timedelta(i), float(c)) for s, cs in closes.items() for i, c in enumerate(cs)]
    prices = spark.createDataFrame(rows, "symbol string, ts date, close double")
    got = {r.symbol: r for r in crossover.out_of_sample(prices, [2, 3], [4, 6]).collect()}
    assert set(got) == {"A", "B"}  # half of C is no longer than the shortest slow window
    for symbol, row in got.items():
        cs = closes[symbol]
        half = len(cs) // 2
        tried = {(f, s): growth(cs, f, s, range(s, half)) for f in (2, 3) for s in (4, 6)}
        best = max(b - a for a, b in tried.values())
        pair = min(p for p, (a, b) in tried.items() if b - a >= best - 1e-12)
        assert (row.fast, row.slow, row.test_rows) == (*pair, len(cs) - half)
        assert (row.chosen_market, row.chosen_strategy) == pytest.approx(tried[pair])
        test = range(half, len(cs))
        assert (row.market, row.long_short) == pytest.approx(growth(cs, *pair, test))
        assert row.long_only == pytest.approx(growth(cs, *pair, test, sell=0)[1])


def test_ticker_files_merge_into_one_table(spark, tmp_path):
    contents = [("^X.B_data.csv", "Date,High,Close\r\n2020-01-02,9,1.5\r\n2020-01-01,9,\r\n2020-01-01,9,2"),
                ("TS_data.csv", "Close,Date\n3,2020-01-02\n4,2020-01-02\nnull,2020-01-03\n"),
                ("NONE_data.csv", "Date,Close"), ("TS_splits.csv", "no bars"), ("notes.txt", None)]
    schema = "file_name string, content string"
    spark.createDataFrame(contents, schema).write.parquet(str(tmp_path / "symbol_files.parquet"))
    got = {(r.ts.day, r.symbol): r.close
           for r in files.close_table_from_files(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    prices = {(1, "^X.B"): 2.0, (2, "^X.B"): 1.5}
    assert got == {(d, s): prices.get((d, s)) for d in (1, 2, 3) for s in ("^X.B", "TS", "NONE")}
    spark.createDataFrame([("A_data.csv", "Date,Open\n2020-01-02,1")], schema).write.parquet(
        str(tmp_path / "bad" / "symbol_files.parquet"))
    with pytest.raises(Exception, match="has no Close column"):
        files.close_table_from_files(spark, str(tmp_path / "bad"), str(tmp_path / "out2"))


def _nodes_above_explode(df):
    return df._jdf.queryExecution().optimizedPlan().toString().split("Generate explode")[0]


def test_curves_are_summed_before_a_day_becomes_a_row_per_strategy(spark):
    prices = spark.createDataFrame([("AAA", dt.date(2022, 1, 3), 10.0)], "symbol STRING, ts DATE, close DOUBLE")
    assert "Window" not in _nodes_above_explode(strategies.equity_curves(prices))
    days = spark.createDataFrame([("AAA", dt.date(2022, 1, 3), 0.5, 1, -1, 0), ("AAA", dt.date(2022, 1, 4), 0.25, -1, -1, 1)],
                                 "symbol STRING, ts DATE, returns DOUBLE, pos_log_reg INT, pos_gauss_nb INT, pos_svm INT")
    curves = classifiers.strategy_curves(days)
    assert "Window" not in _nodes_above_explode(curves)
    last = {r.strategy: (r.position, math.log(r.curve)) for r in curves.where("ts = DATE'2022-01-04'").collect()}
    want = {"returns": (1, 0.75), "strat_log_reg": (-1, 0.25), "strat_gauss_nb": (-1, -0.75), "strat_svm": (1, 0.25)}
    assert last.keys() == want.keys()
    for name, (position, growth) in want.items():
        assert last[name][0] == position and math.isclose(last[name][1], growth)


def test_holdout_rows_keep_only_what_models_and_scores_read(spark):
    bins = {name: 1 for name in classify.MOMENT_BINS}
    rows = [{"symbol": "AAA", "ts": dt.date(2022, 1, d), "returns": 0.1, "direction": 1, "lag_1": 0.1, **bins}
            for d in range(3, 9)]
    for split in ("sequential", "random"):
        train, test = classify._holdout_rows(spark.createDataFrame(rows), split)
        assert train.count() == test.count() == 3
        assert set(train.columns) == {"symbol", "ts", "returns", "direction", split, *bins}
