"""Merkle manifest of a dataset: one digest that vouches for every row.

Rows are the leaves of one tree per source, and the roots of these trees are
the leaves of the last one.  A node is the digest of up to three children.
Nodes are stored by content, as records from a digest to its children, cut
into segments of some levels so that a segment fits one task.  To prove rows,
requests descend from the root: the digits of a row's rank name the child to
follow in each record, the children not followed are collected, and the
segments of that path are put in reverse to lead from the row to the root.
Requests below the same segment share the way down to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantfold.session import staged

FAN = 3
HEIGHT = 6  # levels of a segment
SPAN = FAN ** HEIGHT

STEPS = "array<struct<digit: int, others: array<string>>>"  # from a node up to the root
LEVEL = "tree bigint, segment bigint, members bigint, digest string, height int, records map<string, array<string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the columns of a row, each as its length in bytes and its text, or ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def joined(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds a row's ``place`` in its group (from 0), the group's ``members``, and ``tree``, its number.

    Tree numbers rise with the group, NULL first.  The rows are sorted as a
    whole, in ranges, so a group of any size spreads over many tasks; only
    the size of each group in each range is needed to place its rows.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    placed = staged(rows.sparkSession, rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    placed = placed.withColumn("range", F.shiftright("at", 33))
    whole = Window.partitionBy("run_group")
    before = whole.orderBy("run_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy(F.col(group).alias("run_group"), F.col("range").alias("run_range")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "run_group", "run_range", F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("members"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(runs, (F.col("range") == F.col("run_range")) & F.col(group).eqNullSafe(F.col("run_group"))
                       ).withColumn("place", F.col("at") + F.col("shift")).drop(
        "at", "range", "run_group", "run_range", "shift")


def fold_segment(nodes: pa.Table) -> pa.Table:
    """The records and the top of one segment; the last segment of a tree ends at its root."""
    members = nodes["members"][0].as_py()
    level = nodes["digest"].take(np.argsort(nodes["place"].to_numpy())).to_pylist()
    records, height = {}, 0
    while height < HEIGHT and (members > SPAN or len(level) > 1):
        runs = [level[k:k + FAN] for k in range(0, len(level), FAN)]
        level = [joined(run) for run in runs]
        records.update(zip(level, runs, strict=True))
        height += 1
    return pa.table({"tree": nodes["tree"][:1], "segment": nodes["segment"][:1], "members": [-(-members // SPAN)],
                     "digest": level, "height": pa.array([height], pa.int32()),
                     "records": pa.array([list(records.items())], pa.map_(pa.string(), pa.list_(pa.string())))})


def fold_up(nodes: DataFrame) -> list[DataFrame]:
    """Stored segments, lowest first, of trees with leaves ``tree, place, members, digest``."""
    levels = []
    while True:
        segments = nodes.withColumn("segment", F.expr(f"place div {SPAN}")).select(
            "tree", "segment", "place", "members", "digest")
        levels.append(staged(nodes.sparkSession, segments.groupBy("tree", "segment").applyInArrow(
            fold_segment, LEVEL), "manifest-nodes"))
        nodes = levels[-1].filter("members > 1").select("tree", F.col("segment").alias("place"), "members", "digest")
        if nodes.isEmpty():
            return levels


def descend(records: dict[str, list[str]], top: str, rank: int, height: int) -> tuple[str, list[dict]]:
    """The leaf of a segment at ``rank``, and the steps from it up to ``top``."""
    steps = []
    for level in range(height - 1, -1, -1):
        digit = rank // FAN ** level % FAN
        run = records[top]
        steps.append({"digit": digit, "others": run[:digit] + run[digit + 1:]})
        top = run[digit]
    return top, steps[::-1]


def leaves_below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All leaves of segments, each with its steps up to the root."""
    for batch in batches:
        for k in range(batch.num_rows):
            top = batch.slice(k, 1).to_pylist()[0]
            records = dict(top["records"])
            count = min(SPAN, top["leaves"] - top["segment"] * SPAN)
            found = [descend(records, top["digest"], rank, top["height"]) for rank in range(count)]
            yield pa.RecordBatch.from_arrays([
                pa.array([top["tree"]] * count, pa.int64()), pa.array([top["segment"] * SPAN + r for r in range(count)],
                                                                       pa.int64()),
                pa.array([digest for digest, _ in found], pa.string()), pa.array([top["subroot"]] * count, pa.string()),
                pa.array([steps + top["steps"] for _, steps in found], batch.schema.field("steps").type),
            ], ["tree", "place", "digest", "subroot", "steps"])


def lowest_segments(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Requests for all leaves, descended to the lowest segments: their records and steps up to the root.

    ``tops`` holds the steps from each tree's root upwards: ``tree, subroot, steps, size``.
    """
    asked = None
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        own = level.filter("members = 1").join(tops, "tree").select("tree", "segment", "digest", "subroot", "steps")
        asked = own if asked is None else asked.unionByName(own)
        # Equal content has one record, wherever it occurs.
        store = level.groupBy("digest").agg(F.any_value("height").alias("height"), F.any_value("records").alias("records"))
        # A level below has as many nodes as the tree has leaves, divided by SPAN and rounded up that often.
        sizes = tops.select("tree", F.ceil(F.col("size") / float(SPAN ** depth)).cast("bigint").alias("leaves"))
        found = asked.join(store, "digest").join(sizes, "tree")
        if depth:
            asked = staged(found.sparkSession, found.mapInArrow(leaves_below, (
                f"tree bigint, place bigint, digest string, subroot string, steps {STEPS}")), "manifest-steps"
            ).withColumnRenamed("place", "segment")
    return found


def prove_rows(rows: DataFrame) -> DataFrame:
    """Builds the manifest of ``rows`` and proves each row against its root.

    ``rows`` holds ``doc_id, source, leaf, claim``: ``leaf`` is the digest that
    enters the manifest, ``claim`` that of the copy to be checked.  Returns
    ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``:
    the digest of all collected siblings, the root that follows from the claim,
    and whether it is the real one.  Leaves ascend by ``doc_id`` in each source,
    NULL first; rows repeated under one id are ordered by digest and are leaves
    of their own.  A NULL source is a source.  An empty table gives no rows.
    """
    spark = rows.sparkSession
    leaves = staged(spark, rows.select("doc_id", "source", "leaf", "claim"), "manifest-leaves")
    requests = staged(spark, numbered(leaves, "source", ["doc_id", "leaf"]), "manifest-requests").drop("source")
    levels = fold_up(requests.withColumnRenamed("leaf", "digest"))

    trees = None
    for level in levels:
        ends = level.filter("members = 1").select(F.col("tree").alias("of"), "digest")
        trees = ends if trees is None else trees.unionByName(ends)
    crown = staged(spark, numbered(trees.withColumn("all", F.lit(0)), "all", ["of"]).drop("all"), "manifest-sources")
    crown_levels = fold_up(crown)
    last = crown_levels[-1].filter("members = 1").select("tree", "digest").first()
    root = last["digest"] if last else None
    size = crown.count()
    start = spark.createDataFrame([(last["tree"], root, [], size)] if last else [],
                                  f"tree bigint, subroot string, steps {STEPS}, size bigint")
    sources = lowest_segments(crown_levels, start).mapInArrow(
        leaves_below, f"tree bigint, place bigint, digest string, subroot string, steps {STEPS}")
    sizes = requests.groupBy(F.col("tree").alias("of")).agg(F.first("members").alias("size"))
    tops = staged(spark, sources.select("place", F.col("digest").alias("subroot"), "steps").join(
        crown.select("of", "place"), "place").join(sizes, "of").select(
        F.col("of").alias("tree"), "subroot", "steps", "size"), "manifest-tops")

    schema = ("doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
              "verified boolean")

    def answer(asked: pa.Table, segment: pa.Table) -> pa.Table:
        top = segment.to_pylist()[0]
        records, out = dict(top["records"]), []
        for place, claim in zip(asked["place"].to_pylist(), asked["claim"].to_pylist(), strict=True):
            leaf, steps = descend(records, top["digest"], place % SPAN, top["height"])
            others = []
            for step in steps + top["steps"]:
                beside, digit = step["others"], step["digit"]
                claim = joined([*beside[:digit], claim, *beside[digit:]])
                others += beside
            out.append((leaf, top["subroot"], root, joined(others), claim, claim == root))
        columns = [pa.array(x) for x in zip(*out, strict=True)]
        return pa.table([asked["doc_id"].combine_chunks(), *columns],
                        names=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    asked = requests.select("doc_id", "tree", F.expr(f"place div {SPAN}").alias("segment"), "place", "claim")
    found = lowest_segments(levels, tops)
    return asked.groupBy("tree", "segment").cogroup(found.groupBy("tree", "segment")).applyInArrow(answer, schema)
