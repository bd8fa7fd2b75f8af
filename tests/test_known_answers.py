"""Whole jobs over stored closes made up so that the right answer is known.

ZIG rises and falls by the same step every other day, so the last return says
which way the next day goes: every model must learn it and win every day.
RISE only rises, so there is one direction to predict and all strategies tie.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import os

import pytest

from quantfold.plans import bars, classify, files, nightly, outlook, studies
from quantfold.plans.prices import clean_prices, store_prices
from quantfold.sources import price_table, wide

DAYS = 46
KEPT = DAYS - 6            # days with a return and five lags
STEP = math.log(1.01)
TABLE = "made_up_prices"


@pytest.fixture(scope="module")
def closes(spark):
    start = dt.date(2020, 1, 1)
    rows = [(s, start + dt.timedelta(k), c) for k in range(DAYS) for s, c in
            (("ZIG", 100.0 + k % 2), ("RISE", 100.0 + k))]
    price_table.write_prices(spark.createDataFrame(rows, "symbol string, ts date, close double"), TABLE, buckets=3)
    yield {"ZIG": [c for s, _, c in rows if s == "ZIG"], "RISE": [c for s, _, c in rows if s == "RISE"]}
    spark.sql(f"DROP TABLE {TABLE}")


def by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


MODELS = ["strat_log_reg", "strat_gauss_nb", "strat_svm"]


@pytest.mark.parametrize("job, rows", [
    (classify.classifier_backtest_moments, KEPT), (classify.sequential_holdout, KEPT // 2),
    (classify.sequential_holdout_no_leak, KEPT // 2), (classify.random_holdout, KEPT // 2)])
def test_models_win_every_day_of_a_regular_series(spark, closes, job, rows):
    got = by(job(spark, table=TABLE), "symbol", "strategy")
    assert len(got) == 8 and {r.rows for r in got.values()} == {rows}
    for model in MODELS:
        assert got["ZIG", model].gross == pytest.approx(math.exp(rows * STEP))
        assert got["RISE", model].gross == got["RISE", "returns"].gross > 1


def test_binary_lags_and_naive_bayes_alone(spark, closes):
    got = by(classify.classifier_backtest_binary(spark, table=TABLE), "symbol", "lags", "strategy")
    assert len(got) == 16
    for lags, kept in ((2, DAYS - 3), (5, KEPT)):
        assert got["ZIG", lags, "returns"].rows == kept
        for model in MODELS:
            assert got["ZIG", lags, model].gross == pytest.approx(math.exp(kept * STEP))
    alone = by(classify.classifier_backtest_gauss_nb(spark, table=TABLE), "symbol", "strategy")
    assert len(alone) == 4
    assert alone["ZIG", "strat_gauss_nb"].gross == pytest.approx(math.exp(KEPT * STEP))


def test_cells_of_a_regular_series(spark, closes):
    cells = [r for r in classify.cell_model_table(spark, table=TABLE).collect() if r.symbol == "ZIG"]
    assert sorted((r.lag_1_bin, r.rows, r.down, r.flat, r.up, r.pos_log_reg, r.pos_gauss_nb, r.pos_svm)
                  for r in cells) == [(1, KEPT // 2, 0, 0, KEPT // 2, 1, 1, 1), (2, KEPT // 2, KEPT // 2, 0, 0, -1, -1, -1)]


def test_clusters_of_a_regular_series_lose_every_day(spark, closes):
    # Days after a rise form cluster 1 and are bought, but the price falls on them.
    got = by(studies.cluster_backtest(spark, table=TABLE), "symbol")["ZIG",]
    assert (got.rows, got.hits, got.long_days) == (DAYS - 3, 0, (DAYS - 4) // 2)
    assert got.strategy == pytest.approx(math.exp(-(DAYS - 3) * STEP))


def test_screen_gives_ties_to_the_later_name(spark, closes, scratch):
    board = by(classify.screen_universe(spark, table=TABLE, out=scratch), "stock")
    assert {s: r.strat for (s,), r in board.items()} == {"ZIG": "strat_svm", "RISE": "strat_svm"}
    assert board["ZIG",].performance == pytest.approx(math.exp(KEPT / 2 * STEP))
    names = sorted(n for n in os.listdir(f"{scratch}/leaderboard") if n.startswith("part-"))
    lines = [line.split(",")[0] for n in names for line in open(f"{scratch}/leaderboard/{n}")]
    best = sorted(board.values(), key=lambda r: -r.performance)
    assert [s for s in lines if s != "stock"] == [r.stock for r in best]  # as written, best first
    counts = [tuple(r) for r in classify.top_strategy_counts(spark, table=TABLE, n=1).collect()]
    assert counts == [("strat_svm", 1)]
    both = by(classify.universe_screen_sequential(spark, table=TABLE), "stock")
    assert all(r.same_strat for r in both.values())


def test_curves_end_at_the_gross_figures(spark, closes):
    gross = by(classify.sequential_holdout(spark, table=TABLE), "symbol", "strategy")
    curves = classify.sequential_holdout_curves(spark, table=TABLE).collect()
    for key, row in gross.items():
        own = sorted((r.ts, r.curve) for r in curves if (r.symbol, r.strategy) == key)
        assert len(own) == row.rows and own[-1][1] == pytest.approx(row.gross)
    runs = classify.classifier_equity_curves(spark, table=TABLE).where("symbol = 'ZIG'").collect()
    last = {}
    for r in sorted(runs, key=lambda r: r.ts):
        last[r.run, r.strategy] = r.curve
    assert last["binary_2", "strat_svm"] == pytest.approx(math.exp((DAYS - 3) * STEP))
    assert last["binary_2", "strat_freq"] == pytest.approx(math.exp((-1) ** DAYS * STEP - STEP), abs=0.02)
    assert last["moments", "strat_log_reg"] == pytest.approx(math.exp(KEPT * STEP))
    assert last["random_holdout", "strat_log_reg"] == pytest.approx(math.exp(KEPT / 2 * STEP))


def test_up_probabilities_of_a_regular_series(spark, closes):
    got = by(classify.classification_metrics(spark, table=TABLE), "symbol", "split")
    assert got["ZIG", "in_sample"].accuracy == got["ZIG", "test"].accuracy == 1
    assert 0 < got["ZIG", "in_sample"].log_loss < math.log(2) / 2  # a coin's loss is log 2


def test_signals_for_the_coming_day(spark, closes):
    got = by(outlook.next_day_signals(spark, table=TABLE), "symbol")
    last = got["ZIG",]
    # The series ends on a rise, so a fall comes next; the frequency rule sells after two rises only.
    assert (last.ts, last.close) == (dt.date(2020, 1, 1) + dt.timedelta(DAYS - 1), 101.0)
    assert (last.sma, last.frequency, last.ols_1, last.ols_2) == (None, 1, -1, -1)
    assert (last.log_reg, last.gauss_nb, last.svm) == (-1, -1, -1)
    rise = got["RISE",]
    assert (rise.frequency, rise.ols_1, rise.ols_2, rise.log_reg, rise.gauss_nb, rise.svm) == (-1, 1, 1, 1, 1, 1)


def test_signals_of_short_histories_are_missing(spark):
    start, table = dt.date(2020, 1, 1), "short_prices"
    rows = [(f"S{n}", start + dt.timedelta(k), 100.0 + k % 3) for n in (1, 3, 4, 6, 7) for k in range(n)]
    price_table.write_prices(spark.createDataFrame(rows, "symbol string, ts date, close double"), table)
    got = {r.symbol: r for r in outlook.next_day_signals(spark, table=table).collect()}
    assert {s for s, r in got.items() if r.frequency is None} == {"S1", "S3"}
    assert {s for s, r in got.items() if r.ols_1 is None} == {"S1", "S3", "S4"}
    assert {s for s, r in got.items() if r.svm is None} == {"S1", "S3", "S4", "S6"}
    spark.sql(f"DROP TABLE {table}")


def test_picks_are_followed_up_on_later_days(spark, closes):
    got = by(outlook.screen_follow_up(spark, table=TABLE), "stock")
    zig = got["ZIG",]
    assert zig.strat == "strat_svm"
    assert zig.performance == pytest.approx(math.exp(KEPT // 4 * STEP))
    assert zig.later_performance == pytest.approx(math.exp((KEPT - KEPT // 2 - KEPT // 4) * STEP))
    ranked = sorted(got.values(), key=lambda r: r.rank)
    assert [r.rank for r in ranked] == [1, 2] and ranked[0].performance >= ranked[1].performance


def test_first_rows_of_the_crossover_study(spark, sf0001):
    signals = bars.sma_crossover_signals(spark, sf0001).where("position IS NOT NULL").orderBy("ts").collect()
    got = by(bars.first_crossover_rows(spark, sf0001, n=3), "symbol", "nth")
    for symbol in {r.symbol for r in signals}:
        for k, row in enumerate([r for r in signals if r.symbol == symbol][:3], 1):
            shown = got.pop((symbol, k))
            assert (shown.ts, shown.position) == (row.ts, row.position)
            assert shown.sma_slow == pytest.approx(row.sma_slow, abs=5.1e-5)
            assert (shown.returns is None) == (shown.strategy_return is None) == (k == 1)
    assert not got


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", [
    bars.sma_backtest, bars.sma_grid_search, bars.crossover_trades, studies.return_lag_features,
    studies.return_histogram, studies.ols_backtest, studies.strategy_comparison, studies.strategy_equity_curves])
def test_studies_of_stored_prices_move_no_rows(spark, closes, job):
    plan = plan_of(job(spark, table=TABLE))
    assert "Window" in plan and plan.count("FileScan") == 1
    assert "bar_feed" not in plan and "Exchange" not in plan


def test_stored_prices_give_the_results_of_the_feed(spark, sf0001):
    stored = store_prices(spark, sf0001, "all_prices")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, clean_prices(spark, sf0001).collect()))
    for job in (bars.sma_backtest, studies.frequency_backtest, bars.top_sma_parameters):
        assert sorted(map(tuple, job(spark, table="all_prices").collect())) == \
            sorted(map(tuple, job(spark, sf0001).collect()))
    spark.sql("DROP TABLE all_prices")


def test_nightly_refresh_publishes_everything(spark, sf0001, scratch):
    board = nightly.nightly_refresh(spark, sf0001, out=scratch, top_n=5)
    want = {tuple(r) for r in clean_prices(spark, sf0001).collect()}
    assert {tuple(r) for r in files.read_close_table(spark, f"{scratch}/close_table").collect()} == want
    assert {r.stock for r in board.collect()} <= {s for s, _, _ in want}
    counts = spark.read.parquet(f"{scratch}/top_strategy_counts").collect()
    assert sum(r.wins for r in counts) == min(5, board.count())
    missing = {r.symbol for r in spark.read.parquet(f"{scratch}/missing_symbols").collect()}
    assert not missing & {s for s, _, _ in want}
    assert os.path.isdir(f"{scratch}/retry_lists")
    # The stored bars are not cut into a folder for each symbol.
    assert not [d for d in os.listdir(f"{scratch}/bars/state") if d.startswith("symbol=")]


def test_files_are_compared_with_the_feed(spark, sf0001):
    got = files.compare_files_with_feed(spark, sf0001).collect()
    mine = {(r.symbol, r.ts): r.close for r in files.close_table_from_files(spark, sf0001).collect()}
    feed = {(r.symbol, r.ts): r.close for r in clean_prices(spark, sf0001).collect()
            if r.symbol in {s for s, _ in mine}}
    want = {}
    for day in mine.keys() | feed.keys():
        a, b = mine.get(day), feed.get(day)
        if a is None and b is None or None not in (a, b) and abs(a - b) <= 1e-9 * abs(b):
            continue
        want[day] = (a, b, "feed_only" if a is None else "file_only" if b is None else "close_differs")
    assert {(r.symbol, r.ts): (r.file_close, r.feed_close, r.difference) for r in got} == want and want


def test_stored_closes_are_screened(spark, sf0001, scratch):
    got = files.screen_stored_closes(spark, sf0001, out=scratch).collect()
    stored = wide.read_close_table(spark, f"{scratch}/close_table").where("close > 0").groupBy("symbol").count()
    counts = {r.symbol: r["count"] for r in stored.collect()}
    assert {r.stock: r.closes for r in got} == {s: n for s, n in counts.items() if n >= 10}
    assert all(r.rows == -(-(r.closes - 6) // 2) and r.performance >= r.market * (1 - 1e-11) for r in got)
