"""Keep the price table current as the bar feed lands, batch by batch.

The clean bar of a day is decided by an associative, idempotent merge: per
(symbol, ts) keep the largest and the smallest valid row among those with
the latest fetch time (see ``operators.cleaning``).  So the stored state
per day is that pair of rows, and a batch is applied by merging its own
per-day aggregate into the stored state of the days it touches.  The
result does not depend on how the feed is cut into batches, on their
order, or on a batch being applied twice after a restart.

The streaming job reads landed feed files with Structured Streaming; the
stream's checkpoint records which files were committed, so a stopped job
resumes after the last committed batch.  Each micro-batch:

1. aggregates its rows per (symbol, ts) (map-side combined);
2. appends them to the stored state, which readers merge per day, so old
   history is neither rewritten nor at risk when the job stops;
3. recomputes the derived tables (daily returns, crossover position
   changes) for the affected buckets of symbols only; ``catch_up`` does so
   once after all batches of a backlog.

All tables are cut into a fixed number of buckets by a hash of the symbol,
so a batch writes as many files for a thousand symbols as for a million.

No row is dropped for lateness: a revision of a day years old simply
merges into that day's state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.streaming import StreamingQuery

from quantfold.functions.columns import is_valid_close, nan_to_null, normalize_symbol
from quantfold.operators import crossover, series
from quantfold.operators.cleaning import normalized_feed
from quantfold.sources.tables import BAR_COLUMNS, BAR_FEED_SCHEMA

BUCKETS = 64  # part of the stored layout: a table keeps the number it was written with


def bucket_of(symbol: Column) -> Column:
    """The bucket of a symbol, numbered as ``repartition(BUCKETS, "symbol")`` deals its rows."""
    return F.pmod(F.hash(symbol), F.lit(BUCKETS))


def batch_state(feed: DataFrame) -> DataFrame:
    """Per (symbol, ts) of a batch: the largest and smallest latest valid rows."""
    rows = normalized_feed(feed).where(is_valid_close("close"))
    content = F.struct("symbol", "open", "high", "low", "close",
                       "volume", "adj_close", "run_id", "source_file").alias("row")
    stamp = F.unix_micros("fetched_at")
    return rows.groupBy("symbol", "ts").agg(
        F.max(F.struct(stamp.alias("at"), content)).alias("hi"),
        F.min(F.struct((-stamp).alias("at"), content)).alias("lo"))


def slim_state(state: DataFrame) -> DataFrame:
    """A state as it is stored: the smallest row only where it differs from the largest, on few days."""
    differs = ~F.col("hi.row").eqNullSafe(F.col("lo.row"))
    return state.withColumn("lo", F.when(differs, F.col("lo")))


def state_bars(state: DataFrame) -> DataFrame:
    """The bar table of a state table: one row per day whose latest rows agree."""
    ok = state.where(F.col("hi.row").eqNullSafe(F.col("lo.row")))
    return ok.select(
        "symbol", "ts",
        nan_to_null("hi.row.open").alias("open"), nan_to_null("hi.row.high").alias("high"),
        nan_to_null("hi.row.low").alias("low"), F.col("hi.row.close").alias("close"),
        F.col("hi.row.volume").alias("volume"),
        nan_to_null("hi.row.adj_close").alias("adj_close"),
        F.col("hi.row.run_id").alias("run_id"),
        F.timestamp_micros(F.col("hi.at")).alias("fetched_at"))


def _bucketed(df: DataFrame) -> DataFrameWriter:
    """A writer into the buckets; ``df`` is dealt by symbol, so a task has the rows of one of them."""
    return df.sortWithinPartitions("bucket", "symbol", "ts").write.partitionBy("bucket")


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stored table with its schema given, the bucket last."""
    return spark.read.schema(schema).parquet(path)


STATE_SCHEMA_DDL = (
    "symbol STRING, ts DATE, "
    "hi STRUCT<at: BIGINT, row: STRUCT<symbol: STRING, open: DOUBLE, high: DOUBLE, low: DOUBLE, "
    "close: DOUBLE, volume: BIGINT, adj_close: DOUBLE, run_id: BIGINT, source_file: STRING>>, "
    "lo STRUCT<at: BIGINT, row: STRUCT<symbol: STRING, open: DOUBLE, high: DOUBLE, low: DOUBLE, "
    "close: DOUBLE, volume: BIGINT, adj_close: DOUBLE, run_id: BIGINT, source_file: STRING>>, "
    "bucket INT")


def read_state(spark: SparkSession, root: str, buckets: list[int] | None = None) -> DataFrame:
    """The stored batches' states, merged per (symbol, ts); of some buckets only if given.

    The rows are dealt by symbol, so windows over a symbol need no further shuffle.
    """
    stored = read_table(spark, f"{root}/state", STATE_SCHEMA_DDL)
    if buckets is not None:
        stored = stored.where(F.col("bucket").isin(buckets))
    same = F.struct((-F.col("hi.at")).alias("at"), F.col("hi.row").alias("row"))
    return (stored.repartition(BUCKETS, "symbol").groupBy("symbol", "ts")
            .agg(F.max("hi").alias("hi"), F.min(F.coalesce("lo", same)).alias("lo")))


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    """The current bar table kept under ``root``."""
    return state_bars(read_state(spark, root)).select(*BAR_COLUMNS)


def daily_returns_table(prices: DataFrame) -> DataFrame:
    """close, returns and direction per clean day."""
    df = series.with_returns(series.series(prices))
    return df.select("symbol", "ts", "close", "returns", "direction")


def crossover_days(prices: DataFrame) -> DataFrame:
    """Every positioned day with its previous position and a change flag."""
    sig = crossover.crossover_signals(prices).where(F.col("position").isNotNull())
    sig = sig.withColumn("previous_position",
                         F.lag("position").over(series.by_symbol()).cast("int"))
    return sig.select("symbol", "ts", "close", "position", "previous_position",
                      (~F.col("position").eqNullSafe(F.col("previous_position"))).alias("change"))


DERIVED: dict[str, Callable[[DataFrame], DataFrame]] = {
    "returns": daily_returns_table,
    "crossover": crossover_days,
}


def apply_batch(batch: DataFrame, root: str, derived=DERIVED) -> None:
    """Merge one batch of feed rows into the state under ``root``."""
    spark = batch.sparkSession
    # Only ever appended to: a stop in between loses nothing, and a batch
    # written twice merges to the same state.
    new = slim_state(batch_state(batch)).repartition(BUCKETS, "symbol").withColumn(
        "bucket", bucket_of(F.col("symbol")))
    _bucketed(new).mode("append").parquet(f"{root}/state")
    if not derived:
        return
    # At most BUCKETS numbers, which let the reader skip all other files.
    touched = batch.select(bucket_of(normalize_symbol("symbol")).alias("bucket")).distinct()
    refresh_derived(spark, root, sorted(r["bucket"] for r in touched.collect()), derived)


def refresh_derived(spark: SparkSession, root: str, buckets: list[int] | None = None, derived=DERIVED) -> None:
    """Bring the derived tables up to date with the stored state; some buckets only if given."""
    # Kept as dealt by symbol, so the derived tables share one merge of the state and one shuffle.
    prices = state_bars(read_state(spark, root, buckets)).select("symbol", "ts", "close").persist(
        StorageLevel.MEMORY_AND_DISK)
    # A row without a date replaces the old rows of a bucket that has none left.
    blank = spark.range(0, BUCKETS, 1, 1).select(F.col("id").cast("int").alias("bucket"))
    if buckets is not None:
        blank = blank.where(F.col("bucket").isin(buckets))
    for name, fn in derived.items():
        rows = fn(prices).withColumn("bucket", bucket_of(F.col("symbol"))).unionByName(blank, allowMissingColumns=True)
        _bucketed(rows).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(f"{root}/{name}")
    prices.unpersist()


def start(feed_stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
          derived=DERIVED) -> StreamingQuery:
    """Start the maintenance stream over a streaming DataFrame of feed rows.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` to drain what has landed and stop).
    """
    writer = (feed_stream.writeStream
              .foreachBatch(lambda df, epoch: apply_batch(df, root, derived))
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def catch_up(feed_stream: DataFrame, root: str, checkpoint: str, derived=DERIVED) -> None:
    """Merge all that has landed, batch by batch, then bring the derived tables up to date once.

    For a backlog of many batches: each is committed on its own, and none
    derives again what the next one changes.  After a stop, the next call
    merges the batches that are left and derives from all of them.
    """
    start(feed_stream, root, checkpoint, {"availableNow": True}, derived={}).awaitTermination()
    refresh_derived(feed_stream.sparkSession, root, derived=derived)


def feed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed feed files (Parquet) as a stream, optionally capped per micro-batch."""
    reader = spark.readStream.schema(BAR_FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def read_derived(spark: SparkSession, root: str, name: str) -> DataFrame:
    schemas = {
        "returns": "symbol STRING, ts DATE, close DOUBLE, returns DOUBLE, direction INT, bucket INT",
        "crossover": ("symbol STRING, ts DATE, close DOUBLE, position INT, previous_position INT, "
                      "change BOOLEAN, bucket INT"),
    }
    return read_table(spark, f"{root}/{name}", schemas[name]).where("ts IS NOT NULL").drop("bucket")
