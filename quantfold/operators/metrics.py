"""Scoring positions: gross growth, hits, trades, curves and distributions.

All aggregates are per symbol (or per symbol and strategy) and combine
map-side; the curve and trade counters are windows over the symbol's
rows in ts order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantfold.operators.series import KEY, TIME, whole_symbol


def gross(c) -> Column:
    """Growth of one unit: exp of the summed log returns."""
    return F.exp(F.sum(c))


def hits(direction: str, position: str) -> Column:
    """Rows where the direction equals the position; a flat day is a miss."""
    return F.count(F.when(F.col(direction) == F.col(position), 1))


def changes(position: str, keys=(KEY,), order: str = TIME) -> Column:
    """1 on rows whose position differs from the previous row's (the first row counts)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return (~F.col(position).eqNullSafe(F.lag(position).over(w))).cast("int")


def running_growth(c, keys=(KEY,), order: str = TIME) -> Column:
    """exp of the running sum of ``c`` up to and including each row."""
    w = (Window.partitionBy(*keys).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.exp(F.sum(c).over(w))


def return_histogram(df: DataFrame, bins: int = 35, value: str = "returns") -> DataFrame:
    """Equal-width counts from min to max per symbol, empty bins included.

    The last bin includes the maximum; a constant series is widened to
    [value - 0.5, value + 0.5].
    """
    g = whole_symbol()
    vals = df.where(F.col(value).isNotNull())
    lo0, hi0 = F.min(value).over(g), F.max(value).over(g)
    vals = vals.select(KEY, value, lo0.alias("_lo"), hi0.alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    vals = (vals.withColumn("lo", F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")))
            .withColumn("hi", F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi"))))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.least(F.floor((F.col(value) - F.col("lo")) / width), F.lit(bins - 1))
    vals = vals.withColumn("bin", F.greatest(b, F.lit(0)).cast("int"))
    # Both aggregations keep the symbol partitioning of the window above, so
    # neither shuffles; a symbol's bin map has at most ``bins`` entries.
    counts = vals.groupBy(KEY, "bin").agg(F.count(F.lit(1)).alias("count"),
                                          F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    per_symbol = counts.groupBy(KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("_counts"),
        F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    ranges = per_symbol.select(KEY, "lo", "hi", "_counts",
                               F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / bins
    return ranges.select(
        KEY, F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * width).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("hi"))
        .otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.element_at("_counts", F.col("bin")), F.lit(0)).cast("long").alias("count"))


QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_quantiles(df: DataFrame, probs=QUANTILES, value: str = "returns",
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per symbol from a bounded-size sketch.

    ``percentile_approx`` returns values that occur in the data, with rank
    error about rows / accuracy, and combines map-side.
    """
    vals = df.where(F.col(value).isNotNull())
    q = vals.groupBy(KEY).agg(
        F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                         F.col("_q").alias("value"))
    return q.select(KEY, F.inline(pairs))
