"""Mixing sources to target weights with balanced sampling by the cube method.

Each source gets a target number of words.  A text is taken a whole number of
times plus, with a fractional probability, once more.  Those fractions are
settled by the cube method: probabilities move along directions that leave
the expected number of documents and of words unchanged, until they reach 0
or 1.  Blocks of a source fly independently and leave at most two texts each,
which fly again together, so no task ever holds a whole source.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantfold.session import staged

from .text import as_bytes, map_texts

EPS = 1e-9


def flight(p: np.ndarray, size: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Move probabilities to 0 or 1 with constant sums of ``p`` and ``p * size``.

    At most two stay fractional; ``land`` settles those too, on the side that
    keeps the number of words closest to what was expected.
    """
    p = p.tolist()
    size = size.astype(float).tolist()
    open_, waiting = [], iter([k for k, x in enumerate(p) if EPS < x < 1 - EPS])
    draws = iter(rng.random(len(p) + 3).tolist())
    while True:
        while len(open_) < 3 and (k := next(waiting, None)) is not None:
            open_.append(k)
        if len(open_) < 3 and not (len(open_) == 2 and size[open_[0]] == size[open_[1]]):
            break
        if len(open_) == 2:
            move = (1.0, -1.0)
        else:
            a, b, c = (size[k] for k in open_)
            move = (c - b, a - c, b - a) if a != b or b != c else (1.0, -1.0, 0.0)
        steps = []
        for sign in (1, -1):
            steps.append(min(((1 - p[k]) if sign * u > 0 else p[k]) / abs(u)
                             for k, u in zip(open_, move, strict=True) if u))
        up = next(draws) * sum(steps) < steps[1]
        for k, u in zip(open_, move, strict=True):
            p[k] += u * (steps[0] if up else -steps[1])
            if p[k] < EPS or p[k] > 1 - EPS:
                p[k] = float(round(p[k]))
        open_ = [k for k in open_ if 0 < p[k] < 1]
    if land and open_:
        expected = sum(p[k] * size[k] for k in open_)
        best = min(range(1 << len(open_)), key=lambda bits: (abs(sum(
            size[k] for j, k in enumerate(open_) if bits >> j & 1) - expected), bits))
        for j, k in enumerate(open_):
            p[k] = float(best >> j & 1)
    return np.array(p)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float,
                   most: float) -> DataFrame:
    """Per source: ``source_size``, ``n_docs`` and ``target``.

    Weights repeat over the sources in code point order, NULL last.  All
    targets add up to ``share`` times the corpus; none exceeds ``most`` times
    its source, and what that cuts off is shared again by weight.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = staged(sizes.sparkSession, (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                           (rank % len(weights) + 1).cast("int")))),
        "mixing-sources")
    most_words = F.col("source_size") * most
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, known = 0.0, None
    while level != known:  # the level rises until no further source is full
        known = level
        full = most_words <= F.col("weight") * level
        held, free = sources.agg(F.sum(F.when(full, most_words)),
                                 F.sum(F.when(~full, F.col("weight")))).first()
        if free:
            level = max(level, (total - (held or 0.0)) / free)
    return sources.withColumn(
        "target", F.least(most_words, F.col("weight") * F.lit(float(level))).cast("double"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, seed: int = 7, block: int = 4096) -> DataFrame:
    """How often the mix takes each document, so that sources meet their targets.

    Returns ``doc_id, source, size, source_size, target, copies, taken``, one
    row per row of ``docs``; ``size`` counts words and ``taken`` is
    ``copies * size``.  A NULL text has no words; rows without a source form
    a source of their own.  The draw depends on ids, sizes and ``seed`` only,
    so reruns agree on any partitioning.
    """
    spark = docs.sparkSession

    def count(batches):
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "source": batch["source"],
                   "size": [len(t.as_py().split()) for t in batch["text"]]}

    sizes = staged(spark, map_texts(
        docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"),
                    as_bytes("text").alias("text")),
        count, "doc_id bigint, source string, size bigint"), "mixing-sizes")
    targets = source_targets(sizes, weights, share, most).drop("weight").withColumnRenamed(
        "source", "of_source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
            .withColumn("whole", F.floor(ratio + EPS))
            .withColumn("p", F.greatest(F.lit(0.0), ratio - F.col("whole"))))
    columns = rows.columns
    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)

    def fly(left: DataFrame, blocks, land: bool) -> DataFrame:
        """One flight of every block; with ``land``, a block is all that is left of a source."""
        order = F.xxhash64(F.lit(seed), "doc_id", "size")
        dealt = (left.withColumn("slot", F.xxhash64("source", F.pmod(order, blocks)))
                 .withColumn("turn", order)
                 .repartition("slot").sortWithinPartitions("slot", "turn", "doc_id", "size"))

        def run(batches):
            held = None
            for batch in batches:
                table = pa.Table.from_batches([batch])
                table = table if held is None else pa.concat_tables([held, table])
                slot = table["slot"].to_numpy()
                edges = np.flatnonzero(slot[1:] != slot[:-1]) + 1
                cuts = [0, *edges.tolist()]
                yield from (settled(table.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]))
                held = table.slice(cuts[-1])
            if held is not None and held.num_rows:
                yield settled(held)

        def settled(table):
            rng = np.random.default_rng([seed, int(table["slot"][0].as_py()) & (2**63 - 1)])
            p = flight(table["p"].to_numpy(), table["size"].to_numpy(), rng, land)
            return {c: p if c == "p" else table[c].combine_chunks() for c in columns}

        return map_texts(dealt, run, schema)

    # Level by level, blocks leave two texts each at most; the last level has one block a source.
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    done, fraction = [], F.col("p").between(EPS, 1 - EPS)
    blocks = F.ceil(F.col("n_docs") / block)
    while largest > block:
        flown = staged(spark, fly(rows, blocks, False), "mixing-flight")
        done.append(flown.filter(~fraction))
        rows = flown.filter(fraction)
        largest = 2 * -(-largest // block)
        blocks = F.ceil(2 * blocks / block)
    result = fly(rows, F.lit(1), True)
    for part in done:
        result = result.unionByName(part)
    copies = F.col("whole") + F.round("p").cast("bigint")
    return result.select("doc_id", "source", "size", "source_size", "target",
                         copies.alias("copies"), (copies * F.col("size")).alias("taken"))
