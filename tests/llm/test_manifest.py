"""The manifest of a dataset against trees built row by row."""

from __future__ import annotations

import random
from hashlib import sha256

from corpus import documents, odd_texts, prose
from pyspark.sql import functions as F

from quantfold.llm import merkle


def digest(*values) -> str:
    texts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    return sha256("".join(texts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root, and for each leaf its digit and siblings on every level."""
    steps = [[] for _ in leaves]
    owners, level = [[k] for k in range(len(leaves))], list(leaves)
    while len(level) > 1:
        runs = [range(k, min(k + 3, len(level))) for k in range(0, len(level), 3)]
        for run in runs:
            for k in run:
                for leaf in owners[k]:
                    steps[leaf].append((k - run[0], [level[j] for j in run if j != k]))
        owners = [sum((owners[k] for k in run), []) for run in runs]
        level = [sha256("".join(level[k] for k in run).encode()).hexdigest() for run in runs]
    return level[0], steps


def expected(rows: list[tuple]) -> list[tuple]:
    """``doc_id, leaf, subroot, root, proof, folded root, verified`` of rows ``doc_id, source, leaf, claim``."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0], r[2])) for s in sources]
    built = [tree([r[2] for r in group]) for group in groups]
    root, above = tree([subroot for subroot, _ in built])
    out = []
    for group, (subroot, steps), upper in zip(groups, built, above, strict=True):
        for (doc, _, leaf, claim), own in zip(group, steps, strict=True):
            path = own + upper
            for digit, others in path:
                claim = sha256("".join([*others[:digit], claim, *others[digit:]]).encode()).hexdigest()
            proof = sha256("".join(x for _, others in path for x in others).encode()).hexdigest()
            out.append((doc, leaf, subroot, root, proof, claim, claim == root))
    return out


def check(df, rows):
    got = [tuple(r) for r in merkle.prove_rows(df).collect()]
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)


def test_rows_are_written_with_their_lengths(spark):
    df, rows = documents(spark, odd_texts())
    got = df.select(merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("text")).alias("leaf")).collect()
    assert [r.leaf for r in got] == [digest(doc, source, text) for doc, text, source in rows]


def test_proofs_match_trees_built_by_hand(spark):
    rng = random.Random(1)
    rows = []
    # One source spans several segments and levels of segments, others hold one to a few rows.
    for source, count in ((None, 3), ("a", 2200), ("é", 1), ("B", 731), ("c", 729), ("d", 9)):
        for doc in rng.sample(range(-5000, 10 ** 12), count):
            leaf = digest(doc, source)
            rows.append((doc, source, leaf, leaf if rng.random() < 0.5 else digest(doc, "damaged")))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id bigint, source string, leaf string, claim string")
    check(df.withColumn("tree", F.lit("other")).withColumn("place", F.lit("other")), rows)


def test_more_sources_than_a_segment_holds(spark):
    rows = [(k, prose(random.Random(k), 2), digest(k), digest(k)) for k in range(900)]
    check(spark.createDataFrame(rows, "doc_id bigint, source string, leaf string, claim string"), rows)


def test_small_and_repeated_tables(spark):
    schema = "doc_id bigint, source string, leaf string, claim string"
    one = [(7, None, digest(7), digest(8))]
    check(spark.createDataFrame(one, schema), one)
    same = [(1, "a", digest(1), digest(1))] * 5 + [(None, "a", digest(None), digest(None))]
    check(spark.createDataFrame(same, schema), same)
    assert merkle.prove_rows(spark.createDataFrame([], schema)).collect() == []
