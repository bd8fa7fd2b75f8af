"""Connected components of a graph whose edges never fit one machine.

Alternating large-star and small-star steps: each node points its larger
neighbours, then itself, at the smallest neighbour it knows, until the edges
are stars around the smallest node of each component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a``, ``b``): the smallest node reachable.

    Roots point at themselves.  Self-loops and repeated edges are harmless;
    no edges give no rows.  Each round is a written table, so a lost
    executor costs one round at most.
    """
    spark = edges.sparkSession
    pair = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    work = staged(spark, edges.select(*pair).filter("a != b").distinct(), "components")
    seen = None
    while True:
        # A star has every node point at one root that points nowhere.
        state = tuple(work.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            break
        seen = state
        both = work.unionByName(work.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.filter("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        large = staged(spark, large, "components")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .filter("a != b").unionByName(lowest.withColumnRenamed("low", "b")).distinct())
        work = staged(spark, small, "components")
    roots = work.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return work.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
