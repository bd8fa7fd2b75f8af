"""Exact deduplication with compressed radix tries as the judge of equality.

Each task first inserts its own texts into a trie whose terminal nodes hold
the best id and the number of copies, so a text with millions of copies
leaves a task once.  What is left is dealt out by length and content hash;
the second trie of such a slot sees the full byte strings and settles the
owner, whatever the hash does.  Memory stays bounded on both sides: the
first trie spills its largest subtrees downstream when it exceeds its
budget, and the second holds one (length, hash) subtree at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import as_bytes, map_texts

PARTS = "n_bytes bigint, digest binary, text binary, owner bigint, copies bigint"


def shared_prefix(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


class OwnerTrie:
    """Patricia trie of byte strings; terminals hold ``(best id, copies)``.

    A node is ``[label, children by first byte, owner, copies]``, and is a
    terminal if it has copies.  ``pick`` is ``max`` or ``min``.
    """

    def __init__(self, pick=max):
        self.pick = pick
        self.root: list = [b"", {}, None, 0]
        self.held: dict[int, int] = {}  # bytes below each child of the root

    def add(self, text: bytes, owner: int | None, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None, 0]
                self.held[text[0]] = self.held.get(text[0], 0) + len(text) - at + 300
            elif not text.startswith(child[0], at):
                n = shared_prefix(child[0], text[at:at + len(child[0])])
                fork = [child[0][:n], {child[0][n]: child}, None, 0]
                child[0] = child[0][n:]
                child = node[1][text[at]] = fork
            node, at = child, at + len(child[0])
        known = [x for x in (node[2], owner) if x is not None]
        node[2] = self.pick(known) if known else None
        node[3] += copies

    def take(self, first: int | None = None) -> Iterator[tuple[bytes, int | None, int]]:
        """Remove and return one subtree of the root, or everything."""
        if first is None:
            top, self.root, self.held = self.root, [b"", {}, None, 0], {}
        else:
            top = self.root[1].pop(first)
            del self.held[first]
        stack = [(b"", top)]
        while stack:
            before, (label, children, owner, copies) = stack.pop()
            text = before + label
            if copies:
                yield text, owner, copies
            stack += [(text, child) for child in children.values()]

    def spill(self, budget: int) -> Iterator[tuple[bytes, int | None, int]]:
        """Give away the largest subtrees until half the budget is free."""
        if sum(self.held.values()) > budget:
            while sum(self.held.values()) > budget // 2:
                yield from self.take(max(self.held, key=self.held.get))


def _rows(found) -> Iterator[dict]:
    """Terminals as column lists, in batches of some megabytes."""
    texts, owners, copies, size = [], [], [], 0

    def batch():
        return {"n_bytes": [len(t) for t in texts], "text": texts, "owner": owners,
                "digest": [hashlib.sha256(t).digest() for t in texts], "copies": copies}

    for text, owner, n in found:
        texts.append(text), owners.append(owner), copies.append(n)
        size += len(text)
        if size > 8_000_000 or len(texts) >= 5000:
            yield batch()
            texts, owners, copies, size = [], [], [], 0
    if texts:
        yield batch()


def equal_text_owners(docs: DataFrame, keep: str = "largest",
                      task_bytes: int = 48_000_000) -> DataFrame:
    """For each distinct text: ``digest`` (SHA-256), ``owner`` and ``copies``.

    Texts are compared after lower-casing A-Z.  ``owner`` is the largest or
    smallest id among the copies; NULL ids own nothing while another id does.
    """
    pick = {"largest": max, "smallest": min}[keep]

    def within_tasks(batches):
        trie = OwnerTrie(pick)
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                trie.add(text.as_py().lower(), doc)
            yield from _rows(trie.spill(task_bytes))
        yield from _rows(trie.take())

    def across_tasks(batches):
        def settled():
            trie, slot = OwnerTrie(pick), None
            for batch in batches:
                for size, digest, text, owner, copies in zip(
                        *(batch[c] for c in ("n_bytes", "digest", "text", "owner", "copies")),
                        strict=True):
                    here = size.as_py(), digest.as_py()
                    if here != slot:
                        yield from trie.take()
                        slot = here
                    trie.add(text.as_py(), owner.as_py(), copies.as_py())
            yield from trie.take()

        for rows in _rows(settled()):
            yield {k: rows[k] for k in ("digest", "owner", "copies")}

    parts = map_texts(docs.select(F.col("doc_id").cast("bigint"), as_bytes("text").alias("text")),
                      within_tasks, PARTS)
    slots = (parts.repartition("n_bytes", "digest").sortWithinPartitions("n_bytes", "digest"))
    return map_texts(slots, across_tasks, "digest binary, owner bigint, copies bigint")


def exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """One row per row of ``docs``: which row of its equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  A NULL text
    counts as empty, and all empty texts are equal.  Rows repeated under one
    id are the same document and share its fate; a row without an id is kept
    only if no equal text has one.  An empty table gives an empty result.
    """
    owners = equal_text_owners(docs, keep)

    def digests(batches):
        for batch in batches:
            yield {"doc_id": batch["doc_id"],
                   "digest": [hashlib.sha256(t.as_py().lower()).digest() for t in batch["text"]]}

    marked = map_texts(docs.select(F.col("doc_id").cast("bigint"), as_bytes("text").alias("text")),
                       digests, "doc_id bigint, digest binary")
    return marked.join(owners, "digest").select(
        "doc_id", F.col("owner").alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("owner")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
