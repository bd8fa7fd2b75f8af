"""Readers for the landed tables, each with an explicit schema.

An explicit schema keeps a drifting file from silently changing types and
lets the scan push filters and prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BAR_FEED_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FETCH_LOG_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("requested_symbol", T.StringType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_written", T.IntegerType()),
    T.StructField("error_text", T.StringType()),
])

LISTINGS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("issuer_name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
])

UNIVERSE_LISTS_SCHEMA = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("added_on", T.DateType()),
])

# Clean price table: one validated, latest-revision bar per (symbol, ts).
BARS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

BAR_COLUMNS = [f.name for f in BARS_SCHEMA.fields]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_bar_feed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(BAR_FEED_SCHEMA).parquet(table_path(folder, "bar_feed"))


def read_fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FETCH_LOG_SCHEMA).parquet(table_path(folder, "fetch_log"))


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(LISTINGS_SCHEMA).parquet(table_path(folder, "listings"))


def read_universe_lists(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(UNIVERSE_LISTS_SCHEMA).parquet(
        table_path(folder, "universe_lists"))


def read_asset_eod(spark: SparkSession, folder: str) -> DataFrame:
    """The wide end-of-day table; its instrument columns are data-defined."""
    return spark.read.parquet(table_path(folder, "asset_eod"))
