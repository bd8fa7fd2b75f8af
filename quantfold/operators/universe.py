"""Universe lists, landed history windows and fetch failures.

The universe and listings tables grow with the number of symbols, not
with the number of bars; joins against them are plain equi-joins that AQE
turns into broadcast joins once it has measured them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.functions.columns import normalize_symbol


def universe(lists: DataFrame, list_name: str | None = None) -> DataFrame:
    """Distinct normalized tickers of one user list, or of all of them."""
    chosen = lists if list_name is None else lists.where(F.col("list_name") == list_name)
    return (chosen.select(normalize_symbol("symbol").alias("symbol")).distinct())


def trailing_window(df: DataFrame, as_of: dt.date, years: int = 10) -> DataFrame:
    """Rows with ts from as_of minus ``years`` years (29 February -> 28th) to as_of."""
    end = F.lit(as_of)
    start = F.add_months(end, -12 * years)
    return df.where((F.col("ts") >= start) & (F.col("ts") <= end))


def universe_history(bars: DataFrame, members: DataFrame, as_of: dt.date,
                     years: int = 10) -> DataFrame:
    """Clean bars of universe members inside the trailing window."""
    return trailing_window(bars, as_of, years).join(members, "symbol", "left_semi")


def missing_symbols(members: DataFrame, bars: DataFrame, listings: DataFrame,
                    as_of: dt.date, years: int = 10) -> DataFrame:
    """Members with no bar in the window, flagged by whether any listing names them."""
    present = trailing_window(bars, as_of, years).select("symbol").distinct()
    listed = listings.select(normalize_symbol("symbol").alias("symbol")).distinct() \
        .withColumn("listed", F.lit(True))
    return (members.join(present, "symbol", "left_anti")
            .join(listed, "symbol", "left")
            .select("symbol", F.coalesce(F.col("listed"), F.lit(False)).alias("listed")))


def failed_fetches(log: DataFrame) -> DataFrame:
    """Per run, the tickers with at least one attempt and none that succeeded.

    ``last_status`` is the status of the latest attempt by started_at, ties
    to the larger attempt_id (NULL when the run stopped during it).
    """
    df = log.select("run_id", normalize_symbol("requested_symbol").alias("symbol"),
                    "attempt_id", "started_at", "status")
    latest = F.max(F.struct("started_at", "attempt_id", "status"))
    per = df.groupBy("run_id", "symbol").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("_ok"),
        latest.alias("_last"))
    return per.where(F.col("_ok") == 0).select(
        "run_id", "symbol", F.col("_last.status").alias("last_status"),
        F.col("attempts").cast("long"))
