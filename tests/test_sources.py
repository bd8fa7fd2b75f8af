"""Write-then-read round trips of every file layout, in fresh folders.

Symbols with dots, carets, equals signs, pluses and digits only are the
odd cases: they become file and folder names on the way out.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from quantfold.sources import bars_store, symbol_files, wide
from quantfold.sources.tables import BARS_SCHEMA

SYMBOLS = ["TS", "BRK.B", "^GSPC", "EURUSD=X", "A+B", "1234", "MSFT"]
DAY0 = dt.date(2021, 3, 1)


def _bars(spark, symbols=SYMBOLS, days=4, shift=0.0):
    rows = []
    for j, s in enumerate(symbols):
        for i in range(days):
            close = 10.0 + j + i + shift
            rows.append((s, DAY0 + dt.timedelta(days=i), close - 0.5, close + 1, close - 1,
                         close, 1000 + i, close, 7, dt.datetime(2021, 4, 1, 12, 0)))
    return spark.createDataFrame(rows, BARS_SCHEMA)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_bar_table_round_trip_and_symbol_replacement(spark, scratch):
    path = os.path.join(scratch, "bars")
    first = _bars(spark)
    bars_store.write_bars(first, path)
    back = bars_store.read_bars(spark, path)
    assert dict(back.dtypes)["symbol"] == "string"
    assert _rows(back, first.columns) == _rows(first, first.columns)
    # Rewriting one symbol leaves every other symbol's folder alone.
    revised = _bars(spark, ["BRK.B"], days=2, shift=100.0)
    bars_store.write_bars(revised, path, replace_symbols_only=True)
    now = bars_store.read_bars(spark, path)
    want = first.where("symbol <> 'BRK.B'").unionByName(revised)
    assert _rows(now, first.columns) == _rows(want, first.columns)


def test_symbol_files_round_trip(spark, scratch):
    folder = os.path.join(scratch, "files")
    bars = _bars(spark)
    symbol_files.write_symbol_files(bars, folder)
    names = sorted(n for n in os.listdir(folder) if n.endswith("_data.csv"))
    assert names == sorted(f"{s}_data.csv" for s in SYMBOLS)
    assert not os.path.exists(os.path.join(folder, "_staging"))
    back = symbol_files.read_symbol_files(spark, folder)
    assert _rows(back, ["symbol", "ts", "close"]) == _rows(bars, ["symbol", "ts", "close"])


def test_close_table_round_trip_keeps_gaps_and_names(spark, scratch):
    path = os.path.join(scratch, "wide")
    names = [*SYMBOLS, "abc", "ABC", 'say "x", y', "NONE", "é"]
    long = _bars(spark, [s for s in names if s != "NONE"]).select("symbol", "ts", "close")
    long = long.where(~((F.col("symbol") == "^GSPC") & (F.col("ts") == DAY0)))
    symbols = wide.symbol_list(spark.createDataFrame([(s,) for s in names], "symbol string"))
    table = wide.to_wide(long, symbols)
    assert all(len(r.closes) == len(names) for r in table.collect())
    wide.write_close_table(table, symbols, path)
    back = {(r.symbol, r.ts): r.close for r in wide.read_close_table(spark, path).collect()}
    days = {ts for _, ts in back}
    assert back == dict.fromkeys((s, d) for s in names for d in days) | {(r.symbol, r.ts): r.close for r in long.collect()}
    # Each part file is a table of its own for other readers.
    parts = [open(os.path.join(path, n)).read() for n in sorted(os.listdir(path)) if n.startswith("part-")]
    assert parts and all(text.startswith(wide.DAY + ",") for text in parts if text)
    dates = [line[:10] for text in parts for line in text.splitlines() if not line.startswith(wide.DAY)]
    assert dates == sorted(dates) and len(dates) == 4


def test_plan_of_a_close_table_does_not_grow_with_its_symbols(spark):
    def size(count):
        rows = [(f"S{k}", DAY0, 1.0) for k in range(count)]
        long = spark.createDataFrame(rows, "symbol string, ts date, close double")
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            wide.to_wide(long, wide.symbol_list(long)).explain(True)
        return len(re.sub(r"\d+", "", out.getvalue()))

    assert size(3) == size(300)


def test_symbol_files_with_swapped_columns_fail(spark, scratch):
    with open(os.path.join(scratch, "AB_data.csv"), "w") as file:
        file.write("Date,Low,High,Open,Close,Volume,Adj Close,Name\n2020-01-02,1,2,1,2,5,2,AB\n")
    with pytest.raises(Exception, match="(?i)header"):
        symbol_files.read_symbol_files(spark, scratch).collect()
