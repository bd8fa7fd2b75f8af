"""Quality rules as a ledger: measure once, store failure bits, decide by policy.

``rule_ledger`` evaluates every rule on every text and keeps the measurements
with one bit per failed rule.  Policies are versioned sets of rules; applying
one, or asking what each rule costs, only combines bits and never reads the
texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import WordHashes, as_bytes, map_texts, windows

SYMBOLS = [bytes([c]) for c in b"#*$%&|<>"]


class Measures(NamedTuple):
    """The figures of one text that the rules look at."""

    n_words: int
    word_chars: int      # code points in words
    n_symbols: int
    n_dup_lines: int     # lines with a word that equal an earlier one
    n_repeat_words: int  # words in five-word runs found twice or more
    n_lines: int         # lines with a word
    n_upper: int         # A-Z
    n_letters: int       # A-Z and a-z


# Each rule says when a text fails; its place in this list is its bit.
RULES: dict[str, Callable[[Measures], bool]] = {
    "too_few_words": lambda m: m.n_words < 10,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "many_symbols": lambda m: 10 * m.n_symbols > 3 * m.n_words,
    "odd_word_length": lambda m: not 2 * m.n_words <= m.word_chars <= 20 * m.n_words,
    "repeated_lines": lambda m: m.n_lines >= 4 and 10 * m.n_dup_lines > 3 * m.n_lines,
    "shouting": lambda m: m.n_letters >= 40 and 2 * m.n_upper > m.n_letters,
}

POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": tuple(RULES),
}


def measure(text: bytes, hashes: WordHashes) -> Measures:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 5:
        runs = windows(hashes.of(words), 5)
        order = np.argsort(runs, kind="stable")
        same = runs[order[1:]] == runs[order[:-1]]
        if same.any():
            starts = np.concatenate([order[1:][same], order[:-1][same]])
            inside = np.zeros(len(words), bool)
            for k in range(5):
                inside[starts + k] = True
            repeated = int(inside.sum())
    packed = np.frombuffer(b"".join(words), np.uint8)
    upper = int(((packed >= 65) & (packed <= 90)).sum())
    lower = int(((packed >= 97) & (packed <= 122)).sum())
    return Measures(len(words), int(((packed & 0xC0) != 0x80).sum()), sum(map(text.count, SYMBOLS)),
                    len(lines) - len(set(lines)), repeated, len(lines), upper, upper + lower)


def failed_bits(measures: Measures) -> int:
    return sum(1 << bit for bit, fails in enumerate(RULES.values()) if fails(measures))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements, and ``failed``: one bit per failed rule.

    A NULL text is an empty one; every input row gives one row.
    """

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            hashes.trim()
            found = [measure(t.as_py(), hashes) for t in batch["text"]]
            yield {"doc_id": batch["doc_id"], "failed": list(map(failed_bits, found)),
                   **{name: [getattr(row, name) for row in found] for name in Measures._fields}}

    return map_texts(
        docs.select(F.col("doc_id").cast("bigint"), as_bytes("text").alias("text")), run,
        "doc_id bigint, " + ", ".join(f"{m} bigint" for m in Measures._fields) + ", failed bigint")


def passing_texts(docs: DataFrame, policy: str) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text fails no rule of the policy."""

    def failed(texts: pa.Array) -> pa.Array:
        hashes = WordHashes()
        return pa.array([failed_bits(measure(t.as_py(), hashes)) for t in texts], pa.int64())

    bits = F.arrow_udf(failed, "bigint")(as_bytes("text"))
    return docs.filter(bits.bitwiseAND(F.lit(policy_mask(policy))) == 0)


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: texts it fails, and texts that only it fails.

    The second figure is what dropping the rule would let back in.
    """
    hit = F.col("failed").bitwiseAND(F.lit(policy_mask(policy)))
    names = list(RULES)
    sums = []
    for rule in POLICIES[policy]:
        bit = 1 << names.index(rule)
        sums.append(F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(hit.bitwiseAND(F.lit(bit)) != 0).alias("failed"),
            F.count_if(hit == bit).alias("failed_alone")))
    return ledger.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))
