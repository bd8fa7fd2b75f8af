"""Per-ticker daily bar files.

The vendor layout is one CSV per ticker named ``<symbol>_data.csv`` with
the header ``Date,High,Low,Open,Close,Volume,Adj Close,Name``.  The reader
scans a whole folder in one job, takes the symbol from each file's name
(up to its first ``_``) and checks every header against the expected
order, so a file with reordered columns fails instead of being misread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VENDOR_SCHEMA = T.StructType([
    T.StructField("Date", T.DateType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
    T.StructField("Adj Close", T.DoubleType()),
    T.StructField("Name", T.StringType()),
])

FILE_SUFFIX = "_data.csv"


def read_symbol_files(spark: SparkSession, folder: str,
                      pattern: str = "*" + FILE_SUFFIX) -> DataFrame:
    """(symbol, ts, close) from every file in ``folder`` matching ``pattern``."""
    df = (spark.read.schema(VENDOR_SCHEMA)
          .option("header", True)
          .option("enforceSchema", False)
          .option("columnPruning", False)  # else headers of unread columns go unchecked
          .option("dateFormat", "yyyy-MM-dd")
          .option("pathGlobFilter", pattern)
          .option("mode", "FAILFAST")
          .csv(folder))
    # The metadata file name is URL-encoded ("^" arrives as "%5E"); a literal
    # "+" must survive the decoding, which would otherwise turn it into a space.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return df.select(F.substring_index(name, "_", 1).alias("symbol"),
                     F.col("Date").alias("ts"), F.col("Close").alias("close"))


def closes_of_contents(files: DataFrame) -> DataFrame:
    """(symbol, ts, close) from rows that hold whole files as ``file_name, content``.

    Columns are found by name, so their order is free; a bar file without a
    ``Date`` or ``Close`` column fails the job.  Empty and non-finite closes are
    NULL.  Of several closes for one day NULLs give way and equal ones count
    once; differing ones leave the day NULL.
    """
    lines = F.split(F.coalesce("content", F.lit("")), "\r?\n")
    header = F.split(F.get(lines, F.lit(0)), ",")

    def column(name: str):
        at = F.array_position(header, name)
        missing = F.raise_error(F.concat(F.col("file_name"), F.lit(f" has no {name} column")))
        return F.when(at > 0, at - 1).otherwise(missing.cast("long")).cast("int")

    cells = F.split("line", ",")
    number = F.get(cells, F.col("close_at")).try_cast("double")
    finite = F.when(~F.isnan(number) & (F.abs(number) < float("inf")), number)
    return (bar_files(files)
            .select("file_name", "symbol", "content", column("Date").alias("date_at"),
                    column("Close").alias("close_at"))  # once a file, before its lines are split off
            .select("symbol", "date_at", "close_at",
                    F.explode(F.slice(lines, 2, F.size(lines))).alias("line"))
            .where(F.trim("line") != "")
            .select("symbol", F.to_date(F.get(cells, F.col("date_at")), "yyyy-MM-dd").alias("ts"),
                    finite.alias("close"))
            .groupBy("symbol", "ts").agg(F.min("close").alias("low"), F.max("close").alias("high"))
            .select("symbol", "ts", F.when(F.col("low") == F.col("high"), F.col("low")).alias("close")))


def bar_files(files: DataFrame) -> DataFrame:
    """The files that hold daily bars, with the symbol each one is named after."""
    return (files.where(F.col("file_name").endswith(FILE_SUFFIX))
            .withColumn("symbol", F.substring_index("file_name", "_", 1)))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), jvm


def write_symbol_files(bars: DataFrame, folder: str) -> None:
    """Write one vendor-layout CSV per symbol, named ``<symbol>_data.csv``.

    Spark writes the files in parallel, one task per symbol group, into a
    staging folder below ``folder``; each symbol's single part file is then
    renamed into place, a metadata-only operation per symbol.  The staging
    folder, made by this call, is removed afterwards.
    """
    staging = folder.rstrip("/") + "/_staging"
    out = bars.select(
        F.col("ts").alias("Date"), F.col("high").alias("High"), F.col("low").alias("Low"),
        F.col("open").alias("Open"), F.col("close").alias("Close"),
        F.col("volume").alias("Volume"), F.col("adj_close").alias("Adj Close"),
        F.col("symbol").alias("Name"), F.col("symbol").alias("_file"))
    (out.repartition("_file").sortWithinPartitions("_file", "Date")
     .write.partitionBy("_file").mode("overwrite")
     .option("header", True).option("dateFormat", "yyyy-MM-dd").csv(staging))
    fs, jvm = _hadoop_fs(spark=bars.sparkSession, path=staging)
    Path = jvm.org.apache.hadoop.fs.Path
    for part_dir in fs.listStatus(Path(staging)):
        if not part_dir.isDirectory():
            continue
        name = part_dir.getPath().getName()
        if not name.startswith("_file="):
            continue
        symbol = jvm.org.apache.hadoop.fs.Path(name).getName()[len("_file="):]
        symbol = jvm.java.net.URLDecoder.decode(symbol.replace("+", "%2B"), "UTF-8")
        parts = [s for s in fs.listStatus(part_dir.getPath())
                 if s.getPath().getName().endswith(".csv")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {symbol}, found {len(parts)}")
        target = Path(folder.rstrip("/") + "/" + symbol + FILE_SUFFIX)
        if fs.exists(target):
            fs.delete(target, False)
        fs.rename(parts[0].getPath(), target)
    fs.delete(Path(staging), True)
