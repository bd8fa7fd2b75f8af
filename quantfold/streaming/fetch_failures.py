"""Keep the per-run retry list current while fetch attempts stream in.

The state of a (run_id, symbol) is three mergeable figures: the attempt
count, the count of 'ok' attempts and the latest attempt (started_at, then
attempt_id, with its status).  Each micro-batch aggregates its attempts,
adds them to the stored state of the runs it touches, and rewrites only
those runs' partitions.  A symbol is on a run's list while its 'ok' count
is zero, so it leaves the list as soon as a later attempt succeeds.

Unlike the bar state, counts are not idempotent under a replayed batch,
so every batch's aggregate is stored under its epoch id first; the state
of a run is the sum over distinct epochs, which makes a replay harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quantfold.functions.columns import normalize_symbol
from quantfold.session import ensure_checkpoint_dir
from quantfold.sources.tables import FETCH_LOG_SCHEMA

PART_SCHEMA = ("symbol STRING, attempts BIGINT, ok BIGINT, "
               "last STRUCT<started_at: TIMESTAMP, attempt_id: BIGINT, status: STRING>, "
               "run_id BIGINT, epoch BIGINT")


def batch_parts(log: DataFrame) -> DataFrame:
    df = log.select("run_id", normalize_symbol("requested_symbol").alias("symbol"),
                    "attempt_id", "started_at", "status")
    return df.groupBy("run_id", "symbol").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("ok"),
        F.max(F.struct("started_at", "attempt_id", "status")).alias("last"))


def apply_batch(batch: DataFrame, epoch: int, root: str) -> None:
    ensure_checkpoint_dir(batch.sparkSession)
    parts = batch_parts(batch).withColumn("epoch", F.lit(epoch).cast("long"))
    (parts.repartition("run_id", "epoch").write.partitionBy("run_id", "epoch")
     .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(f"{root}/parts"))


def read_retry_list(spark: SparkSession, root: str) -> DataFrame:
    """Current retry list: (run_id, symbol, last_status, attempts)."""
    parts = spark.read.schema(PART_SCHEMA).parquet(f"{root}/parts")
    state = parts.groupBy("run_id", "symbol").agg(
        F.sum("attempts").alias("attempts"), F.sum("ok").alias("ok"),
        F.max("last").alias("last"))
    return state.where(F.col("ok") == 0).select(
        "run_id", "symbol", F.col("last.status").alias("last_status"),
        F.col("attempts").cast("long"))


def start(log_stream: DataFrame, root: str, checkpoint: str,
          trigger: dict | None = None) -> StreamingQuery:
    writer = (log_stream.writeStream
              .foreachBatch(lambda df, epoch: apply_batch(df, epoch, root))
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def log_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FETCH_LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)
