"""Global ranking without funnelling every row through one task.

A window with no partition key sorts the whole input in a single task.
``global_rank`` sorts in ranges over the full sort key instead, so rows that
share the leading figure still spread over all tasks, numbers the rows where
they lie and adds the count of all rows in earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantfold.session import staged

WITHIN = 33  # bits of a row's number within its partition


def in_order(df: DataFrame, primary: str, descending: bool, tiebreak: list[str],
             ranges: int | None = None) -> DataFrame:
    """``df`` sorted in ranges, with ``_at``: the range above, the place in it below ``WITHIN`` bits."""
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = F.col(primary).desc_nulls_last() if descending else F.col(primary).asc_nulls_last()
    keys = [first, *[F.col(c).asc() for c in tiebreak]]
    return (df.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
            .withColumn("_at", F.monotonically_increasing_id()))


def global_rank(df: DataFrame, primary: str, descending: bool, tiebreak: list[str],
                name: str = "rank", buckets: int | None = None) -> DataFrame:
    """Adds ``name`` = 1, 2, 3, ... in the order (primary, *tiebreak).

    NULLs in ``primary`` sort last.  ``tiebreak`` columns are ascending and
    should make the order total.  The sorted rows are written once: their
    numbers must stay the same for the counts and the ranks.
    """
    placed = staged(df.sparkSession, in_order(df, primary, descending, tiebreak, buckets), "global_rank")
    placed = placed.withColumn("_range", F.shiftright("_at", WITHIN))
    counts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # One row per range: a bounded table, safe to broadcast.
    place = F.col("_at").bitwiseAND((1 << WITHIN) - 1) + 1
    return (placed.join(F.broadcast(offsets), "_range").withColumn(name, F.col("_before") + place)
            .drop("_at", "_range", "_before"))
