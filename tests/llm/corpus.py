"""Small made-up corpora for the tests of the text operators."""

from __future__ import annotations

import random

SYLLABLES = "ka lo mi ne ru ta vo zi ésh ño über 你好 q1".split()


def odd_texts() -> list[str | None]:
    """Texts at the edges: none, empty, blank, repeated, odd white space, very long."""
    return [None, "", " \t\n\x0b\x0c\r ", "one", "One", "ONE", "É é", "é É", "a\xa0b", "a\u2003b c",
            "tab\tsep\x1cnot\x85here", "same line\nsame line\n\n same line", "x" * 5000,
            "word " * 3000, "🙂 emoji e\u0301 \x00 nul", "a b", "a b c"]


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def documents(spark, texts, **extra):
    """``doc_id, text, source`` rows; one row comes twice, ids start at 1."""
    rows = [(k + 1, text, ["a", "b", None][k % 3]) for k, text in enumerate(texts)]
    rows += rows[-1:]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    # Columns that operators also use inside must not disturb them.
    for name in ("size", "digest", "key", "n_words", "component"):
        df = df.selectExpr("*", f"'other' AS {name}")
    return df, rows
