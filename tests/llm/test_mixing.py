"""The mix meets its targets, whatever the sources look like."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from corpus import documents, odd_texts, prose

from quantfold.llm import mixing


def test_flight_keeps_documents_and_words():
    rng = np.random.default_rng(0)
    for n in (1, 2, 3, 500):
        p, size = rng.random(n), rng.integers(0, 1000, n)
        out = mixing.flight(p, size, np.random.default_rng(1), land=False)
        assert ((out > 0) & (out < 1)).sum() <= 2
        assert abs(out.sum() - p.sum()) < 1e-6 and abs((out * size).sum() - (p * size).sum()) < 1e-3
        assert set(mixing.flight(p, size, np.random.default_rng(1), land=True)) <= {0.0, 1.0}


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(1)
    rows = [(k, prose(rng, rng.randint(1, 60)), rng.choice("aaaaabcd") if k % 50 else None)
            for k in range(3000)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.mix_sources(df, block=64).collect()
    again = mixing.mix_sources(df.repartition(5), block=64).collect()
    assert sorted((r.doc_id, r.taken) for r in got) == sorted((r.doc_id, r.taken) for r in again)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    total, order = sum(sizes.values()), ["a", "b", "c", "d", None]
    weights, full, want = dict(zip(order, [3, 1, 2, 3, 1], strict=True)), set(), {}
    while True:
        rest = 1.5 * total - sum(2 * sizes[s] for s in full)
        free = sum(weights[s] for s in order if s not in full)
        want = {s: 2 * sizes[s] if s in full else rest * weights[s] / free for s in order}
        over = {s for s in order if want[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    for s in order:
        assert abs(targets[s] - want[s]) < 1e-6 * total
        assert abs(taken[s] - targets[s]) <= 60, s


def test_mix_of_odd_texts_and_of_nothing(spark):
    df, rows = documents(spark, odd_texts())
    assert mixing.mix_sources(df).count() == len(rows)
    assert mixing.mix_sources(df.limit(0)).count() == 0
