"""Session settings and shared-folder helpers.

Jobs that cut lineage or keep streaming state write below the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be shared by
all executors; the library never falls back to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC dates, AQE for runtime re-planning and
# skew splitting, Arrow for the grouped pandas fits.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None,
                  app_name: str = "quantfold") -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (SparkSession.builder.master(f"local[{cores}]")
               .appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    folder).  In local mode, where the one machine is the whole cluster, an
    unset folder is replaced by a fresh one under /tmp; on a cluster an
    unset folder is an error, since a machine-local folder would break.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that keep state or cut "
            "lineage need a folder shared by all executors")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    run = run or uuid.uuid4().hex
    return f"{checkpoint_root(spark)}/quantfold/{job}/{run}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at ``spark.checkpoint.dir`` for checkpoint()."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def staged(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    A plan that uses one input in several branches (a union of strategies,
    training cells beside scored rows) would otherwise recompute it from
    the raw feed once per branch; Spark does not share such subplans.  The
    written table is computed once, read by every branch, and is where a
    lost executor restarts from.
    """
    path = job_folder(spark, job)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
