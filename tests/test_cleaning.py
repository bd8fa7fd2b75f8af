"""The publishing job derives its tables from one day summary of the feed.

Its duplicate report and quarantine must equal the stand-alone jobs, whose
rows the SQL statements in ``plans.oracles`` fix.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from quantfold.operators import cleaning
from quantfold.plans import bars
from quantfold.plans.prices import clean_bars
from quantfold.sources.tables import BAR_FEED_SCHEMA


def _rows(df):
    def same_nan(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v
    return sorted((tuple(same_nan(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_published_tables_equal_standalone_jobs(spark, request, scratch, folder):
    path = request.getfixturevalue(folder)
    out = os.path.join(scratch, "published")
    published = bars.clean_daily_bars(spark, path, out=out)
    assert _rows(published) == _rows(clean_bars(spark, path).select(*published.columns))
    dups = spark.read.parquet(os.path.join(out, "duplicates"))
    want = bars.duplicate_bar_report(spark, path)
    assert _rows(dups.select(*want.columns)) == _rows(want)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    want = bars.quarantine_bad_bars(spark, path, out=os.path.join(scratch, "alone"))
    assert _rows(quarantine.select(*want.columns)) == _rows(want)


def test_a_summary_moves_the_feed_once_and_closes_move_alone(spark, sf0001):
    feed = bars.read_bar_feed(spark, sf0001)
    plan = cleaning.day_summary(feed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert cleaning._latest_valid(feed, ["close"]).schema["hi"].dataType.names == ["at", "digest", "close"]


def test_rows_of_a_day_differ_by_any_column(spark):
    nan, at, day = float("nan"), dt.datetime(2020, 1, 3), dt.date(2020, 1, 2)
    base = dict(bar_date=day, open=None, high=2.0, low=0.0, close=1.5, volume=7, adj_close=nan, run_id=1,
                source_file="a.csv", fetched_at=at)
    twins = {"SAME": {}, "ZERO": {"low": -0.0}, "SWAP": {"open": 2.0, "high": None}, "FILE": {"source_file": "b.csv"},
             "NULL": {"adj_close": None}}
    rows = [{**base, "symbol": symbol, **change} for symbol, change in twins.items() for change in ({}, change)]
    feed = spark.createDataFrame([tuple(r[c] for c in BAR_FEED_SCHEMA.names) for r in rows], BAR_FEED_SCHEMA)
    assert {r.symbol for r in cleaning.clean_bars(feed).collect()} == {"SAME", "ZERO"}
    assert {r.symbol for r in cleaning.clean_closes(feed).collect()} == {"SAME", "ZERO"}
    odd = feed.withColumn("close", bars.F.when(bars.F.col("symbol") == "SAME", None).otherwise(bars.F.lit(nan)))
    both = odd.unionByName(feed.where("symbol = 'SAME'"))
    assert {r.symbol: r.distinct_closes for r in cleaning.duplicate_bars(both).collect()} == {
        **dict.fromkeys(twins, 1), "SAME": 2}
