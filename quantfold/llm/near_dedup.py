"""Near-duplicate groups with min-max hashing and exact confirmation.

Each hash function over a text's word shingles gives two signature values,
the smallest and the largest, so half the functions fill the bands.  Texts
that share a band are candidates.  They are confirmed on their full shingle
sets, in steps that never write out all pairs of a group:

1. equal sets become one node;
2. inside each shared band, short sketches link nodes that may be similar
   (a spanning forest, not all pairs), which gives families;
3. inside each family, full sets decide.

A big band or family is compared in blocks that share a few members.  Mostly
that links all of it; only nodes which are still apart meet the other blocks,
so a family of near copies costs time in proportion to its size.

The links that remain are spanning forests too; their connected components
are those of the complete similarity graph.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantfold.session import staged

from .components import connected_components
from .text import WordHashes, as_bytes, map_texts, windows

SKETCH = 96  # one byte for each of the first signature values
SHARED = 32  # nodes that all blocks of a big group have in common, on average


def shingle_set(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit fingerprints of the distinct shingles of a lower-cased text.

    Texts shorter than a shingle have one for their whole word sequence.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(windows(hashes.of(words), min(size, len(words))))


def bands_for(similarity: float, rows: int = 5, missed: float = 1e-5) -> int:
    """Bands of ``rows`` values until a pair at the threshold slips through with ``missed``."""
    return math.ceil(math.log(missed) / math.log(1 - similarity ** rows))


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest and largest value under each hash function, side by side."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(factors), np.uint64)
    for at in range(0, len(shingles), 2048):
        hashed = shingles[None, at:at + 2048] * factors[:, None]
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    return np.stack([low, high], axis=1).ravel()


def forest(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Edges ``(first member, member)`` of the components of ``count`` nodes.

    ``linked(i, others)`` tells which of the others touch node ``i``.  Members
    found once are not asked for again.
    """
    left = np.arange(count)
    while len(left) > 1:
        first, left = int(left[0]), left[1:]
        queue = [first]
        while queue and len(left):
            near = linked(queue.pop(), left)
            found = left[near]
            left = left[~near]
            queue += found.tolist()
            yield from ((first, int(member)) for member in found)


def by_slot(batches) -> Iterator[pa.Table]:
    """The rows of each ``slot``, from batches sorted by it."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        slot = table["slot"].to_numpy()
        cuts = [0, *(np.flatnonzero(slot[1:] != slot[:-1]) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield table.slice(a, b - a)
        held = table.slice(cuts[-1])
    if held is not None and held.num_rows:
        yield held


def to_slots(rows: DataFrame, key: str, slots: Column) -> DataFrame:
    """``node`` and what it carries, once for each of the ``slots`` of its ``key``."""
    return (rows.withColumn("slot", F.explode(F.transform(slots, lambda s: F.xxhash64(key, s))))
            .drop(key, "members", "main", "mains", "rests").repartition("slot").sortWithinPartitions("slot"))


def block_of(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(1)), blocks)


def deal(rows: DataFrame, key: str, block: int) -> DataFrame:
    """Every node to one block of its ``key``, and some ``SHARED`` nodes of each key to all its blocks."""
    blocks = F.ceil(F.col("members") / block)
    shared = F.pmod(F.xxhash64("node", F.lit(2)), F.ceil(F.col("members") / SHARED)) == 0
    return to_slots(rows, key, F.when(shared, F.sequence(F.lit(0).cast("bigint"), blocks - 1))
                    .otherwise(F.array(block_of(blocks))))


def apart(crowd: DataFrame, links: DataFrame, key: str, block: int) -> DataFrame:
    """The nodes of keys that ``links`` leave in several parts.

    ``crowd`` holds ``key`` and ``node``.  ``main`` marks the largest part of a
    key; ``mains`` and ``rests`` count the blocks of that part and of all others.
    """
    known = connected_components(links.join(crowd.select(F.col("node").alias("a")).distinct(), "a", "left_semi"))
    parts = crowd.select(key, "node").join(known.select("node", F.col("root").alias("part")), "node", "left")
    parts = parts.withColumn("part", F.coalesce("part", "node"))
    largest = parts.groupBy(key, "part").agg(F.count("*").alias("n")).groupBy(key).agg(
        F.max(F.struct("n", "part")).alias("top"), F.sum("n").alias("total")).filter("total > top.n")
    return parts.join(largest, key).select(
        key, "node", (F.col("part") == F.col("top.part")).alias("main"), F.ceil(F.col("top.n") / block).alias("mains"),
        F.ceil((F.col("total") - F.col("top.n")) / block).alias("rests"))


def deal_apart(rows: DataFrame, key: str) -> DataFrame:
    """All blocks of a key's smaller parts to each other and to every block of its largest part."""
    mains, rests, first = F.col("mains"), F.col("rests"), F.lit(0).cast("bigint")
    mine = block_of(F.when(F.col("main"), mains).otherwise(rests))
    # Slots number the pairs (main block, rest block), then the pairs of two rest blocks.
    with_rests = F.transform(F.sequence(first, rests - 1), lambda r: mine * rests + r)
    with_mains = F.transform(F.sequence(first, mains - 1), lambda m: m * rests + mine)
    others = F.filter(F.sequence(first, rests - 1), lambda r: r != mine)
    among = F.transform(others, lambda r: (mains + F.least(r, mine)) * rests + F.greatest(r, mine))
    return to_slots(rows, key, F.when(F.col("main"), with_rests).otherwise(F.concat(with_mains, among)))


def links_within(rows: DataFrame, sizes: DataFrame, key: str, block: int, link) -> DataFrame:
    """Links ``a, b`` that connect what ``link`` finds connected among the nodes of each ``key``.

    ``rows`` holds ``key``, ``node`` and what ``link`` compares; ``sizes`` the
    ``members`` of each key.
    """
    spark = rows.sparkSession

    def compare(dealt: DataFrame) -> DataFrame:
        return staged(spark, map_texts(dealt, lambda batches: edges_of(by_slot(batches), link),
                                       "a binary, b binary").distinct(), "near-links")

    links = compare(deal(rows.join(sizes, key), key, block))
    big = sizes.filter(F.col("members") > block)
    if big.isEmpty():
        return links
    crowd = staged(spark, rows.select(key, "node").join(big, key), "near-crowds")
    left = staged(spark, apart(crowd, links, key, block), "near-apart")
    return links.unionByName(compare(deal_apart(rows.join(left, [key, "node"]), key)))


def edges_of(groups: Iterator[pa.Table], link) -> Iterator[dict]:
    a: list = []
    b: list = []
    for group in groups:
        if group.num_rows > 1:
            nodes = group["node"].to_pylist()
            for i, j in link(group):
                a.append(nodes[i]), b.append(nodes[j])
            if len(a) > 10_000:
                yield {"a": a, "b": b}
                a, b = [], []
    yield {"a": a, "b": b}


def mark_texts(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Per row: the set's size and digest (``node``), its band keys and sketch."""
    rows, bands = 5, bands_for(similarity)

    def run(batches):
        hashes = WordHashes()
        functions = max(SKETCH // 2, -(-rows * bands // 2))
        factors = np.random.default_rng(11).integers(0, 2**63, functions, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            hashes.trim()
            out = {"doc_id": batch["doc_id"], "n_shingles": [], "node": [], "bands": [], "sketch": []}
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), size, hashes)
                out["n_shingles"].append(len(shingles))
                if not len(shingles):
                    for name in ("node", "bands", "sketch"):
                        out[name].append(None)
                    continue
                values = signature(shingles, factors)
                keys = values[:rows * bands].reshape(bands, rows).copy()
                mixed = np.arange(bands, dtype=np.uint64)
                for k in range(rows):
                    mixed = (mixed ^ keys[:, k]) * np.uint64(0x9E3779B97F4A7C15)
                    mixed ^= mixed >> np.uint64(32)
                out["node"].append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                out["bands"].append(mixed.view(np.int64))
                # Middle bits: the outer ones of a smallest or largest value say little.
                out["sketch"].append(((values[:SKETCH] >> np.uint64(20)) & np.uint64(255)).astype(np.uint8).tobytes())
            yield out

    return map_texts(docs.select(F.col("doc_id").cast("bigint"), as_bytes("text").alias("text")), run,
                     "doc_id bigint, n_shingles bigint, node binary, bands array<bigint>, sketch binary")


def similar_sets(docs: DataFrame, marks: DataFrame, size: int, percent: int, block: int) -> DataFrame:
    """Confirmed links ``a, b`` between the nodes of ``marks``, as spanning forests."""
    spark = docs.sparkSession
    nodes = staged(spark, marks.filter("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch")), "near-nodes")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = staged(spark, banded.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1"),
                    "near-bands")
    met = banded.join(shared.select("band"), "band").join(nodes.select("node", "sketch"), "node")
    # Five standard deviations of the sketch's estimate below the threshold.
    share = percent / 100
    least = SKETCH * (share - 5 * math.sqrt(share * (1 - share) / SKETCH))

    def may_be_similar(group):
        sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
        return forest(len(sketches), lambda i, left: (sketches[left] == sketches[i]).sum(axis=1) >= least)

    maybe = links_within(met, shared, "band", 16 * block, may_be_similar)
    family = staged(spark, connected_components(maybe).withColumnRenamed("root", "family"), "near-families")
    sizes = family.groupBy("family").agg(F.count("*").alias("members"))
    # Written first, so that the join knows how few they are and leaves all other texts where they lie.
    members = staged(spark, family.join(nodes.select("node", "doc"), "node"), "near-members")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), as_bytes("text").alias("text"))
    full = staged(spark, members.join(texts, F.col("doc").eqNullSafe(F.col("doc_id"))).drop("doc", "doc_id"), "near-texts")

    hashes = WordHashes()

    def are_similar(group):
        hashes.trim()
        sets = [shingle_set(text.as_py(), size, hashes) for text in group["text"]]
        # Ids may repeat over different texts; only the text a node stands for counts.
        for k, node in enumerate(group["node"]):
            if hashlib.blake2b(sets[k].tobytes(), digest_size=16).digest() != node.as_py():
                sets[k] = np.empty(0, np.uint64)
        counts = np.array([len(s) for s in sets])
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        ends = np.cumsum(counts)
        mine = np.zeros(codes.max(initial=0) + 1, bool)

        def linked(i, left):
            own = codes[ends[i] - counts[i]:ends[i]]
            mine[own] = True
            near = np.minimum(counts[left], counts[i]) * 100 >= percent * np.maximum(counts[left], counts[i])
            near &= (counts[left] > 0) & (counts[i] > 0)
            for k in np.flatnonzero(near):
                j = left[k]
                both = np.count_nonzero(mine[codes[ends[j] - counts[j]:ends[j]]])
                near[k] = 100 * both >= percent * (counts[i] + counts[j] - both)
            mine[own] = False
            return near

        return forest(len(sets), linked)

    return links_within(full, sizes, "family", block, are_similar)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    block: int = 256) -> DataFrame:
    """One row per row of ``docs``: the group of similar texts it belongs to.

    Two texts are linked if their shingle sets share at least ``percent``
    hundredths of their union; groups are everything reachable over links.
    Returns ``doc_id, n_shingles, component_id, kept``: the smallest id of the
    group, and whether the row carries it.  Texts are compared after
    lower-casing A-Z.  Texts without words, NULL included, are linked with
    nothing and kept.  Rows repeated under one id share their group.
    """
    spark = docs.sparkSession
    marks = staged(spark, mark_texts(docs, shingle_words, percent / 100), "near-marks")
    links = similar_sets(docs, marks, shingle_words, percent, block)
    groups = staged(spark, connected_components(links), "near-groups")
    placed = (marks.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    ids = staged(spark, placed, "near-placed")
    smallest = ids.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    component = F.coalesce("smallest", "doc_id")
    return ids.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))
