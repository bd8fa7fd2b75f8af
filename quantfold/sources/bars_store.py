"""The stored price table: Parquet partitioned by symbol.

One folder per symbol lets a reader prune to single symbols and lets a
writer replace one symbol's folder alone (dynamic partition overwrite).
Symbols are read back with an explicit schema, so a tag such as ``1234``
stays a string and marks like ``.``, ``^`` and ``=`` survive the path
escaping Spark applies to partition folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantfold.sources.tables import BAR_COLUMNS, BARS_SCHEMA


def write_bars(bars: DataFrame, path: str, replace_symbols_only: bool = False) -> None:
    """Write the bar table partitioned by symbol.

    ``replace_symbols_only`` rewrites just the symbols present in ``bars``
    and leaves every other symbol's folder alone.
    """
    writer = (bars.repartition("symbol")
              .sortWithinPartitions("symbol", "ts")
              .write.partitionBy("symbol"))
    if replace_symbols_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").parquet(path)


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BARS_SCHEMA).parquet(path).select(*BAR_COLUMNS)
