"""The maintenance streams end equal to a batch rebuild of everything landed.

Feed and fetch-log rows are built here and landed as files in waves; the
stream is stopped after each wave and restarted from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os

from quantfold.operators import cleaning
from quantfold.operators.universe import failed_fetches
from quantfold.sources.tables import BAR_COLUMNS, BAR_FEED_SCHEMA, FETCH_LOG_SCHEMA
from quantfold.streaming import bar_table, fetch_failures

DAY0 = dt.date(2022, 1, 3)
T0 = dt.datetime(2022, 6, 1, 18, 0)


def _bar(symbol, day, close, fetched_hours, source="f.csv"):
    return (symbol, DAY0 + dt.timedelta(days=day), close, close, close, close, 100, close, 1,
            source, T0 + dt.timedelta(hours=fetched_hours))


def _waves():
    first = [_bar("AAA", d, 10.0 + d, 0) for d in range(6)]
    first += [_bar(" aaa ", 2, 12.0, 0)]                      # re-send under a raw tag
    first += [_bar("BBB", d, 20.0 + d, 0) for d in range(3, 6)]
    first += [_bar("BBB", 4, 30.0, 0, "g.csv")]               # a tie at the latest fetch
    first += [_bar("CCC", 0, float("nan"), 0), _bar("CCC", 1, 0.0, 0),
              _bar("CCC", 2, None, 0), _bar("CCC", 3, 5.0, 0)]
    second = [_bar("AAA", 5, 99.0, 5)]                        # revision of a close
    second += [_bar("BBB", d, 20.0 + d, 5) for d in range(0, 3)]  # late backfill
    third = [_bar("BBB", 4, 24.5, 9)]                         # later fetch ends the tie
    third += [_bar("AAA", 1, 11.0, 0)]                        # a stale repeat changes nothing
    return [first, second, third]


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _sorted(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_bar_stream_equals_batch_rebuild(spark, scratch):
    landing = os.path.join(scratch, "landing")
    root, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    os.makedirs(landing)
    everything = []
    for i, wave in enumerate(_waves()):
        everything += wave
        _land(spark, wave, BAR_FEED_SCHEMA, landing, f"wave={i}")
        stream = bar_table.feed_stream(spark, os.path.join(landing, "*"))
        bar_table.start(stream, root, ck, trigger={"availableNow": True}).awaitTermination()
        want = cleaning.clean_bars(spark.createDataFrame(everything, BAR_FEED_SCHEMA))
        got = bar_table.read_bars(spark, root)
        assert _sorted(got, BAR_COLUMNS) == _sorted(want, BAR_COLUMNS), f"after wave {i}"
    closes = {(r.symbol, r.ts): r.close for r in bar_table.read_bars(spark, root).collect()}
    assert closes[("AAA", DAY0 + dt.timedelta(days=5))] == 99.0
    assert closes[("BBB", DAY0 + dt.timedelta(days=4))] == 24.5
    assert ("CCC", DAY0) not in closes
    returns = bar_table.read_derived(spark, root, "returns")
    want_returns = bar_table.daily_returns_table(
        bar_table.read_bars(spark, root).select("symbol", "ts", "close"))
    cols = ["symbol", "ts", "close", "returns", "direction"]
    assert _sorted(returns, cols) == _sorted(want_returns, cols)


def test_a_backlog_of_many_batches_is_derived_once(spark, scratch):
    landing, root, ck = (os.path.join(scratch, name) for name in ("landing", "table", "ck"))
    os.makedirs(landing)
    calls = []

    def returns(prices):
        calls.append(1)
        return bar_table.daily_returns_table(prices)

    waves = _waves()
    for i, wave in enumerate(waves):
        _land(spark, wave, BAR_FEED_SCHEMA, landing, f"wave={i}")
    stream = bar_table.feed_stream(spark, os.path.join(landing, "*"), files_per_batch=1)
    bar_table.catch_up(stream, root, ck, {"returns": returns})
    assert len(os.listdir(os.path.join(ck, "commits"))) >= len(waves) and len(calls) == 1
    bars = cleaning.clean_bars(spark.createDataFrame(sum(waves, []), BAR_FEED_SCHEMA))
    assert _sorted(bar_table.read_bars(spark, root), BAR_COLUMNS) == _sorted(bars, BAR_COLUMNS)
    cols = ["symbol", "ts", "close", "returns", "direction"]
    assert _sorted(bar_table.read_derived(spark, root, "returns"), cols) == _sorted(
        bar_table.daily_returns_table(bars), cols)


def _folders(root, table):
    return [d for d in os.listdir(os.path.join(root, table)) if "=" in d]


def test_bar_state_has_no_folder_of_its_own_for_each_symbol(spark, scratch):
    rows = [_bar(f"S{i}", d, 10.0 + d, 0) for i in range(300) for d in range(2)]
    bar_table.apply_batch(spark.createDataFrame(rows, BAR_FEED_SCHEMA), scratch)
    assert len(_folders(scratch, "state")) <= bar_table.BUCKETS
    assert bar_table.read_bars(spark, scratch).count() == 600


def test_a_day_is_stored_once_unless_its_latest_rows_differ(spark, scratch):
    rows = [_bar("AAA", d, 10.0 + d, 0) for d in range(6)] + [_bar("AAA", 2, 9.0, 0, "g.csv")]
    bar_table.apply_batch(spark.createDataFrame(rows, BAR_FEED_SCHEMA), scratch)
    stored = spark.read.parquet(os.path.join(scratch, "state"))
    assert [r.ts for r in stored.where("lo IS NOT NULL").collect()] == [DAY0 + dt.timedelta(days=2)]
    # A later batch that disagrees at the same fetch time still withdraws its day.
    bar_table.apply_batch(spark.createDataFrame([_bar("AAA", 4, 1.0, 0, "h.csv")], BAR_FEED_SCHEMA), scratch)
    assert sorted((r.ts - DAY0).days for r in bar_table.read_bars(spark, scratch).collect()) == [0, 1, 3, 5]


def test_returns_of_many_symbols_share_folders_and_follow_withdrawn_days(spark, scratch):
    rows = [_bar(f"S{i}", d, 10.0 + d, 0) for i in range(300) for d in range(2)]
    bar_table.apply_batch(spark.createDataFrame(rows, BAR_FEED_SCHEMA), scratch)
    assert len(_folders(scratch, "returns")) <= bar_table.BUCKETS
    # Every day of S7 becomes ambiguous, so none of its returns may stay.
    ties = [_bar("S7", d, close, 5, f"{close}.csv") for d in range(2) for close in (1.0, 2.0)]
    bar_table.apply_batch(spark.createDataFrame(ties, BAR_FEED_SCHEMA), scratch)
    returns = bar_table.read_derived(spark, scratch, "returns")
    assert returns.count() == 598 and returns.where("symbol = 'S7'").count() == 0


def test_a_table_whose_only_symbol_is_withdrawn_ends_empty(spark, scratch):
    for rows in ([_bar("AAA", 0, 1.0, 0)], [_bar("AAA", 0, c, 5, f"{c}.csv") for c in (2.0, 3.0)]):
        bar_table.apply_batch(spark.createDataFrame(rows, BAR_FEED_SCHEMA), scratch)
    assert bar_table.read_derived(spark, scratch, "returns").count() == 0


def test_crossovers_of_many_symbols_share_folders(spark, scratch):
    rows = [_bar(f"S{i}", d, 10.0 + (d * i) % 7, 0) for i in range(80) for d in range(256)]
    bar_table.apply_batch(spark.createDataFrame(rows, BAR_FEED_SCHEMA), scratch)
    assert len(_folders(scratch, "crossover")) <= bar_table.BUCKETS
    days = bar_table.read_derived(spark, scratch, "crossover")
    want = bar_table.crossover_days(bar_table.read_bars(spark, scratch).select("symbol", "ts", "close"))
    cols = ["symbol", "ts", "position", "previous_position", "change"]
    assert days.count() > 80 and _sorted(days, cols) == _sorted(want, cols)


def _attempt(aid, run, symbol, minutes, status):
    start = T0 + dt.timedelta(minutes=minutes)
    return (aid, run, symbol, DAY0, DAY0, start, start + dt.timedelta(seconds=5), status,
            0, None)


def test_fetch_failure_stream_equals_batch(spark, scratch):
    waves = [
        [_attempt(1, 1, "AAA", 0, "ok"), _attempt(2, 1, "BBB", 0, "http_error"),
         _attempt(3, 1, "CCC", 0, "timeout"), _attempt(4, 2, "AAA", 0, "empty")],
        [_attempt(5, 1, "BBB", 9, "ok"), _attempt(6, 2, "AAA", 9, None),
         _attempt(7, 1, "CCC", 9, "http_error")],
    ]
    landing = os.path.join(scratch, "landing")
    root, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    os.makedirs(landing)
    everything = []
    for i, wave in enumerate(waves):
        everything += wave
        _land(spark, wave, FETCH_LOG_SCHEMA, landing, f"wave={i}")
        stream = fetch_failures.log_stream(spark, os.path.join(landing, "*"))
        fetch_failures.start(stream, root, ck, trigger={"availableNow": True}).awaitTermination()
        cols = ["run_id", "symbol", "last_status", "attempts"]
        want = failed_fetches(spark.createDataFrame(everything, FETCH_LOG_SCHEMA))
        assert _sorted(fetch_failures.read_retry_list(spark, root), cols) == _sorted(want, cols)
    final = {(r.run_id, r.symbol) for r in fetch_failures.read_retry_list(spark, root).collect()}
    assert final == {(1, "CCC"), (2, "AAA")}
