"""Exact top-k search by inner product with KD-trees.

The vectors are dealt into shards, and each shard becomes a KD-tree: median
splits along the widest side, with a tight bounding box around the vectors
below every node.  No vector in a box scores higher than its best corner, so
a query opens the nodes of a tree in the order of that bound and stops where
it falls below its k-th best score.  Queries travel in blocks from tree to
tree and take that score along, so later trees have less to show.

The trees are a written table: a lost executor costs the searches at hand,
not the index.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantfold.session import staged

from .text import map_texts
from .vectors import from_bytes, matrix, to_bytes

SHARD = 8192    # vectors of a tree
LEAF = 256      # vectors below which a node is not split
BLOCK = 16384   # queries that travel together
NOTHING = -2.0 ** 62  # a score that no two vectors have


class Tree(NamedTuple):
    """Vectors in the order of the leaves; boxes by node, children of k at 2k + 1 and 2k + 2."""

    ids: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray


def leaf_cuts(count: int, leaves: int) -> np.ndarray:
    """Where each leaf starts: what halving ``count`` places again and again gives."""
    cuts = np.array([0, count])
    while len(cuts) <= leaves:
        cuts = np.sort(np.append(cuts, (cuts[:-1] + cuts[1:]) // 2))
    return cuts


def build(ids: np.ndarray, points: np.ndarray, leaf: int = LEAF) -> Tree:
    """Halve the widest side at its median until no part holds more than ``leaf`` vectors."""
    depth = max(0, math.ceil(math.log2(len(ids) / leaf)))
    order = np.arange(len(ids))
    low, high, spans = [], [], [(0, len(ids))]
    for node in range(2 ** (depth + 1) - 1):
        start, end = spans[node]
        own = points[order[start:end]]
        low.append(own.min(axis=0))
        high.append(own.max(axis=0))
        if node < 2 ** depth - 1:
            middle = (start + end) // 2
            side = int((high[-1] - low[-1]).argmax())
            order[start:end] = order[start:end][np.argpartition(own[:, side], middle - start)]
            spans += [(start, middle), (middle, end)]
    return Tree(ids[order], points[order], np.stack(low), np.stack(high))


class Best:
    """The k best scores of each query so far, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int):
        self.query_ids, self.points = ids, points
        self.scores = np.full((len(ids), k), NOTHING)
        self.ids = np.zeros((len(ids), k), np.int64)

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Candidates for the queries in ``rows``; one column of ``scores`` for each id."""
        k = self.scores.shape[1]
        row, column = np.nonzero(scores >= self.scores[rows, -1][:, None])
        others = ids[column] != self.query_ids[rows[row]]
        row, column = row[others], column[others]
        touched, place = np.unique(row, return_inverse=True)
        if not len(touched):
            return
        held = rows[touched]
        place = np.concatenate([np.repeat(np.arange(len(held)), k), place])
        found = np.concatenate([self.scores[held].ravel(), scores[row, column]])
        names = np.concatenate([self.ids[held].ravel(), ids[column]])
        order = np.lexsort((names, -found, place))
        starts = np.searchsorted(place[order], np.arange(len(held)))
        first = order[starts[:, None] + np.arange(k)]
        self.scores[held], self.ids[held] = found[first], names[first]


def search(tree: Tree, best: Best) -> None:
    """Best-first through one tree, all queries of the block at a time."""
    points = tree.points.astype(float)
    bounds = np.maximum(best.points, 0) @ tree.high.T + np.minimum(best.points, 0) @ tree.low.T
    inner = len(tree.low) // 2  # nodes from here on are leaves
    cuts = leaf_cuts(len(points), inner + 1)
    waiting = np.full(bounds.shape, NOTHING)
    waiting[:, 0] = bounds[:, 0]
    going = np.arange(len(bounds))
    while len(going):
        node = waiting[going].argmax(axis=1)
        bound = waiting[going, node]
        promising = (bound > NOTHING) & (bound >= best.scores[going, -1])
        going, node = going[promising], node[promising]
        waiting[going, node] = NOTHING
        split = node < inner
        for child in (2 * node[split] + 1, 2 * node[split] + 2):
            waiting[going[split], child] = bounds[going[split], child]
        for leaf in np.unique(node[~split]):
            rows = going[node == leaf]
            own = slice(cuts[leaf - inner], cuts[leaf - inner + 1])
            best.offer(rows, tree.ids[own], best.points[rows] @ points[own].T)


def packed(rows: DataFrame, length: int, packs: int, name: str, index: bool) -> DataFrame:
    """Deal rows evenly into packs of one table row each; with ``index``, as trees."""

    def run(batches):
        parts = [(batch["vec_id"].to_numpy(zero_copy_only=False), matrix(batch["vector"], length))
                 for batch in batches if batch.num_rows]
        if not parts:
            return
        ids, points = (np.concatenate(x) for x in zip(*parts, strict=True))
        if len(points) and np.abs(points).max(initial=0) ** 2.0 * length >= 2.0 ** 53:
            raise OverflowError("products of these vectors are beyond exact arithmetic")
        tree = build(ids, points) if index else Tree(ids, points, points[:0], points[:0])
        yield {column: [to_bytes(x)] for column, x in zip(Tree._fields, tree, strict=True)}

    table = map_texts(rows.repartition(packs), run, "ids binary, points binary, low binary, high binary")
    return staged(rows.sparkSession, table.withColumn("pack", F.spark_partition_id()), name)


def top_products(vectors: DataFrame, queries: DataFrame, length: int, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, exactly.

    ``vectors`` and ``queries`` hold ``vec_id`` and ``vector``, integers of one
    ``length``.  Returns ``query_id, rank, vec_id, score``; ties go to the
    smaller id.  Rows with the query's own id are no candidates, and rows
    without an id take no part.  A repeated row is found as often as it occurs,
    and a repeated query is answered once per row.  Fewer than ``k`` candidates
    are all returned; without vectors or queries the result is empty.
    """
    spark = vectors.sparkSession
    vectors, queries = (x.filter("vec_id IS NOT NULL").select("vec_id", "vector") for x in (vectors, queries))
    trees = max(1, math.ceil(vectors.count() / SHARD))
    blocks = max(1, math.ceil(queries.count() / BLOCK))
    # With few blocks, each is searched in several lanes of trees at once.
    lanes = min(trees, math.ceil(2 * spark.sparkContext.defaultParallelism / blocks))
    index = packed(vectors, length, trees, "vector-trees", True).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("lane", F.col("pack") % lanes)
    asked = packed(queries, length, blocks, "vector-queries", False).withColumn("block", F.col("pack")).withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))).withColumn("pack", F.lit(-1))
    meetings = index.unionByName(asked).withColumn("slot", F.col("block") * lanes + F.col("lane"))

    def answers(block: int, best: Best):
        row, place = np.nonzero(best.scores > NOTHING)
        yield {"block": np.full(len(row), block, np.int32), "asked": row, "query_id": best.query_ids[row],
               "vec_id": best.ids[row, place], "score": best.scores[row, place].astype(np.int64)}

    def run(batches):
        block = best = None
        for batch in batches:
            for k_row in range(batch.num_rows):
                ids, points, low, high = (from_bytes(batch[c][k_row].as_py()) for c in Tree._fields)
                if batch["pack"][k_row].as_py() < 0:  # a slot's queries come before its trees
                    if best is not None:
                        yield from answers(block, best)
                    block, best = batch["block"][k_row].as_py(), Best(ids.astype(np.int64), points.astype(float), k)
                elif best is not None:
                    search(Tree(ids.astype(np.int64), points, low, high), best)
        if best is not None:
            yield from answers(block, best)

    found = map_texts(meetings.repartitionById(blocks * lanes, "slot").sortWithinPartitions("slot", "pack"), run,
                      "block int, asked bigint, query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("block", "asked").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
