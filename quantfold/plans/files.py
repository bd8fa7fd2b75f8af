"""File layouts of the close table: per-ticker CSVs and the wide close CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.plans.classify import publish_board, screen_prices
from quantfold.plans.prices import clean_prices
from quantfold.session import job_folder, staged
from quantfold.sources import symbol_files, wide


def store_close_table(prices: DataFrame, out: str, symbols: DataFrame | None = None) -> DataFrame:
    """Store closes as a wide CSV at ``out``, a column per symbol; returns its cells as read back.

    ``symbols`` may name columns that have no price.
    """
    spark = prices.sparkSession
    names = staged(spark, wide.symbol_list(prices if symbols is None else symbols), "close_table_symbols")
    wide.write_close_table(wide.to_wide(prices, names), names, out)
    return wide.read_close_table(spark, out)


def build_close_table(spark: SparkSession, files_folder: str, out: str) -> DataFrame:
    """Merge a folder of per-ticker CSVs into one wide close CSV at ``out``."""
    return store_close_table(symbol_files.read_symbol_files(spark, files_folder), out)


def user_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/symbol_files.parquet")


def close_table_from_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One close table from a user's per-ticker files, stored as CSV and returned by cell.

    Every date of any file meets every ticker with a file; missing prices are NULL.
    """
    out = out or job_folder(spark, "close_table_from_files")
    files = user_files(spark, folder)
    return store_close_table(symbol_files.closes_of_contents(files), out, symbol_files.bar_files(files))


def read_close_table(spark: SparkSession, path: str) -> DataFrame:
    """Long (symbol, ts, close) rows of a stored wide close CSV, empty cells dropped."""
    return wide.read_close_table(spark, path).where(F.col("close").isNotNull()).select("symbol", "ts", "close")


def screen_stored_closes(spark: SparkSession, folder: str, out: str | None = None, top_n: int = 50) -> DataFrame:
    """Merge a user's files into the stored close table, then screen its stocks from that table alone.

    Below ``out`` lie the table, the leaderboard as CSV and each strategy's
    wins among the ``top_n`` best stocks.
    """
    out = out or job_folder(spark, "screen_stored_closes")
    close_table_from_files(spark, folder, f"{out}/close_table")
    prices = read_close_table(spark, f"{out}/close_table").where(F.col("close") > 0)
    board = staged(spark, screen_prices(prices), "stored_closes_screen")
    publish_board(board, out, top_n)
    return board


def compare_files_with_feed(spark: SparkSession, folder: str, tolerance: float = 1e-9) -> DataFrame:
    """Days on which a user's own files and the clean feed disagree, for symbols that have a file.

    ``difference`` is ``file_only``, ``feed_only`` or ``close_differs`` (by more
    than ``tolerance`` of the feed's close).  Symbols must match exactly.
    """
    files = user_files(spark, folder)
    own = symbol_files.closes_of_contents(files).where(F.col("close").isNotNull()).select(
        "symbol", "ts", F.col("close").alias("file_close"))
    named = symbol_files.bar_files(files).select("symbol").distinct()
    feed = clean_prices(spark, folder).withColumnRenamed("close", "feed_close").join(named, "symbol", "left_semi")
    gap = F.abs(F.col("file_close") - F.col("feed_close")) > tolerance * F.abs(F.col("feed_close"))
    return (own.join(feed, ["symbol", "ts"], "full")
            .withColumn("difference", F.when(F.col("feed_close").isNull(), "file_only")
                        .when(F.col("file_close").isNull(), "feed_only").when(gap, "close_differs"))
            .where(F.col("difference").isNotNull())
            .select("symbol", "ts", "file_close", "feed_close", "difference"))
