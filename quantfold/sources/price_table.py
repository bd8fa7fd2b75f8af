"""Stored daily closes, laid out for studies that work symbol by symbol.

The table is bucketed and sorted by symbol: a window or an aggregate over a
symbol starts right after the scan, without moving a row.  Each bucket is one
file, written by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantfold.session import job_folder

PRICE_COLUMNS = ["symbol", "ts", "close"]


def write_prices(prices: DataFrame, table: str, buckets: int | None = None) -> None:
    """Store ``symbol, ts, close`` as the catalog table ``table``, replacing it if it exists.

    There are as many buckets as shuffle partitions unless given.  The files
    lie below the shared folder of ``spark.checkpoint.dir``.
    """
    spark = prices.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (prices.select(*PRICE_COLUMNS).repartition(buckets, "symbol").sortWithinPartitions("symbol", "ts")
     .write.mode("overwrite").bucketBy(buckets, "symbol").sortBy("symbol", "ts")
     .option("path", job_folder(spark, "prices")).saveAsTable(table))


def read_prices(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*PRICE_COLUMNS)
