"""Wide date x instrument tables: reading, reshaping and writing.

Studies run on the long form (symbol, ts, close).  Wide tables exist only
at the edges: the multi-asset end-of-day table on the way in and the
close table CSV on the way out.  Instrument names are data, and may hold
``.``, ``^`` or ``=``, so column references are backtick-quoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.functions.columns import nan_to_null


# The date column of a close table: no ticker holds a space, so none can clash with it.
DAY = "trading day"


def quoted(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def value_columns(wide: DataFrame, ts: str = "ts") -> list[str]:
    return [c for c in wide.columns if c != ts]


def to_long(wide: DataFrame, ts: str = "ts", columns: list[str] | None = None) -> DataFrame:
    """One row per date and instrument column; NaN cells become NULL and are kept."""
    columns = columns or value_columns(wide, ts)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("symbol"), quoted(c).cast("double").alias("close"))
        for c in columns]))
    return (wide.select(quoted(ts).cast("date").alias("ts"), cells.alias("_c"))
            .select(F.col("_c.symbol").alias("symbol"), "ts",
                    nan_to_null("_c.close").alias("close")))


def common_dates(wide: DataFrame, columns: list[str], ts: str = "ts") -> DataFrame:
    """Rows of a wide table on which every chosen column has a usable value.

    On the wide form this is a plain filter: no shuffle is needed.
    """
    cond = F.lit(True)
    for c in columns:
        cond = cond & quoted(c).isNotNull() & ~F.isnan(quoted(c))
    return wide.where(cond)


def symbol_list(rows: DataFrame) -> DataFrame:
    """One row with all ``symbols`` in order: the columns of a close table, and as large as its header."""
    return rows.groupBy().agg(F.sort_array(F.collect_set("symbol")).alias("symbols"))


def to_wide(long: DataFrame, symbols: DataFrame) -> DataFrame:
    """One row per date with ``closes`` in the order of ``symbols``, NULL where there is none.

    Symbols are data here, not columns: tickers may differ in case alone, and
    the plan is the same for ten of them and for a million.
    """
    places = symbols.select(F.posexplode("symbols").alias("at", "symbol"))
    cell = F.struct("at", "close")
    dates = long.join(places, "symbol").groupBy("ts").agg(
        F.sort_array(F.collect_list(F.when(F.col("close").isNotNull(), cell))).alias("cells"))

    def gap(after, before):
        return F.array_repeat(F.lit(None).cast("double"), (after - before - 1).cast("int"))

    last = F.coalesce(F.get("cells", F.size("cells") - 1)["at"], F.lit(-1))
    width = F.size(symbols.select("symbols").scalar())
    filled = F.flatten(F.transform("cells", lambda c, i: F.concat(
        gap(c["at"], F.coalesce(F.get("cells", i - 1)["at"], F.lit(-1))), F.array(c["close"]))))
    return dates.select("ts", F.concat(filled, gap(width, last)).alias("closes"))


def write_close_table(table: DataFrame, symbols: DataFrame, path: str) -> None:
    """Store dates with aligned ``closes`` as CSV: the date, then a column per symbol, NULL as empty.

    The lines are written in date order by several tasks; each part file
    starts with the header, so readers take the folder.
    """
    name = F.transform("symbols", lambda s: F.when(s.rlike('[",]'), F.concat(
        F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(s))
    header = symbols.select(F.concat(F.lit(DAY + ","), F.array_join(name, ",")).alias("line")).scalar()
    line = F.concat(F.date_format("ts", "yyyy-MM-dd"), F.lit(","),
                    F.array_join(F.col("closes").cast("array<string>"), ",", ""))
    first = F.col("at").bitwiseAND((1 << 33) - 1) == 0  # of its part file
    lines = table.orderBy("ts").withColumn("at", F.monotonically_increasing_id())
    lines.select(F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line)).write.mode("overwrite").text(path)


def read_close_table(spark: SparkSession, path: str) -> DataFrame:
    """(ts, symbol, close) of every cell of a stored close table, empty ones as NULL.

    Symbols are read exactly as the header names them.
    """
    lines = spark.read.text(path)
    is_header = F.col("value").startswith(DAY + ",")
    fields = F.regexp_extract_all("value", F.lit(r',("(?:[^"]|"")*"|[^",]*)'), F.lit(1))
    names = F.transform(fields, lambda s: F.when(s.startswith('"'), F.replace(
        F.substring(s, F.lit(2), F.length(s) - 2), F.lit('""'), F.lit('"'))).otherwise(s))
    symbols = lines.where(is_header).groupBy().agg(F.any_value("value").alias("value")).select(names.alias("names"))
    cells = lines.where(~is_header).select(F.split("value", ",", -1).alias("cells")).select(
        F.to_date(F.get("cells", F.lit(0)), "yyyy-MM-dd").alias("ts"),
        F.posexplode(F.slice("cells", 2, F.size("cells"))).alias("at", "cell"))
    return cells.select("ts", F.get(symbols.scalar(), F.col("at")).alias("symbol"),
                        F.when(F.col("cell") != "", F.col("cell")).cast("double").alias("close"))
