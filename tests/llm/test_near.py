"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

from corpus import documents, odd_texts, prose

from quantfold.llm import near_dedup
from quantfold.llm.components import connected_components


def groups(rows, size, percent):
    """Smallest id reachable from each id, by comparing every pair of texts."""
    sets = {}
    for doc, text, _ in rows:
        words = (text or "").encode().lower().split()
        n = min(size, len(words))
        sets[doc] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and \
                    100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {doc: (len(sets[doc]), find(doc)) for doc in sets}


def test_groups_match_all_pairs(spark):
    rng = random.Random(1)
    texts = odd_texts()
    for _ in range(12):  # families of edited copies, some beyond the threshold
        words = prose(rng, rng.randint(20, 120)).split()
        for _ in range(rng.randint(1, 25)):
            edited = list(words)
            for _ in range(rng.randint(0, len(words) // 25)):
                edited[rng.randrange(len(words))] = prose(rng, 1)
            texts.append(" ".join(edited))
    df, rows = documents(spark, texts)
    for size, percent in ((3, 85), (5, 80)):
        want = groups(rows, size, percent)
        # Blocks of eight texts deal the larger families out over several tasks.
        got = near_dedup.near_duplicates(df, size, percent, block=8).collect()
        assert len(got) == len(rows)
        for row in got:
            assert (row.n_shingles, row.component_id) == want[row.doc_id]
            assert row.kept == (row.doc_id == row.component_id)
    assert near_dedup.near_duplicates(df.limit(0)).count() == 0


def test_a_large_family_is_not_compared_block_by_block(spark):
    """Nodes of one key reach a bounded number of blocks; once linked, none is dealt again."""
    block, sent = 256, {}
    for members in (4_000, 16_000):
        rows = spark.range(members).selectExpr("1 AS family", "cast(lpad(id, 9, '0') AS binary) AS node", f"{members}L AS members")
        sent[members] = near_dedup.deal(rows, "family", block).count()
        star = rows.selectExpr("node AS a", "cast('000000000' AS binary) AS b")
        assert near_dedup.apart(rows, star, "family", block).isEmpty()
        left = near_dedup.apart(rows, star.filter("int(string(a)) >= 10"), "family", block)
        assert left.filter("NOT main").count() == 9  # nodes 1 to 9; node 0 is the star's centre
        # They fit one block, so every other node meets them once.
        dealt = near_dedup.deal_apart(left, "family")
        assert dealt.select("node").distinct().count() == members
        assert dealt.count() == members - 9 + 9 * -(-(members - 9) // block)
    assert sent[16_000] < 1.5 * 16_000 and sent[4_000] < 1.5 * 4_000


def test_components_of_long_chains(spark):
    rng = random.Random(2)
    edges = [(k, k + 1) for k in range(0, 60) if k % 20] + [(5, 5), (3, 2), (100, 7)]
    rng.shuffle(edges)
    got = {r.node: r.root for r in connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    want = {k: 1 for k in range(1, 21)} | {k: 21 for k in range(21, 41)} | {k: 41 for k in range(41, 61)}
    assert got == want | {100: 1}


def test_texts_are_looked_up_once_for_all_comparisons(spark, monkeypatch):
    plans = {}

    def links_within(rows, sizes, key, block, link, real=near_dedup.links_within):
        plans[key] = rows._jdf.queryExecution().optimizedPlan().toString()
        return real(rows, sizes, key, block, link)

    monkeypatch.setattr(near_dedup, "links_within", links_within)
    rng = random.Random(3)
    text = prose(rng, 60)
    docs = spark.createDataFrame([(i, f"{text} {i}") for i in range(4)], "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_duplicates(docs, 3, 85).collect()} == {0}
    assert "Join" in plans["band"] and "Join" not in plans["family"]
