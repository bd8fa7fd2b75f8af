"""Quality of texts from a linear-chain random field over their lines.

Each line is good or bad.  How it looks, how its neighbours look and what
their labels are decide together; forward and backward sums give each line's
probability to be good, and the mean weighted by line length is the score of
the text.  Only the look of the text counts, never its id, language or source.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import as_bytes, map_texts

N_LOOKS = 11
PADDED = 100_000  # lines that texts take side by side, blank ones that fill them up included
KINDS = np.zeros((5, 256), np.float32)  # upper, letter, digit, symbol, other mark
KINDS[0, 65:91] = KINDS[1, 65:91] = KINDS[1, 97:123] = KINDS[1, 128:] = 1
KINDS[2, 48:58] = 1
KINDS[3, list(b"#*$%&|<>{}[]\\^~_=+@")] = 1
KINDS[4, list(b"!\"'(),-./:;?`")] = 1


def line_looks(text: bytes) -> np.ndarray:
    """One row of figures for each line with a word; an empty text has one blank line.

    The first figure is the line's length in bytes, the others say how it looks.
    """
    rows, seen = [], set()
    for line in text.split(b"\n"):
        words = line.split()
        if not words:
            continue
        upper, letters, digits, symbols, marks = KINDS @ np.bincount(
            np.frombuffer(line, np.uint8), minlength=256).astype(np.float32)
        n = len(words)
        rows.append((len(line), np.log1p(n) / 5, upper / (letters + 1), min(2.0, symbols / n),
                     digits / len(line), min(2.0, marks / n), len(set(words)) / n,
                     sum(map(bytes.__eq__, words, words[1:])) / n, line in seen,
                     min(3.0, len(line) / n / 10), n < 3))
        seen.add(line)
    return np.array(rows or [(1,) + (0,) * (N_LOOKS - 1)], np.float32)


def features(looks: np.ndarray) -> np.ndarray:
    """A constant, the line's looks, and those of the lines before and after it."""
    own = looks[:, 1:]
    edge = np.zeros((1, own.shape[1]), np.float32)
    return np.hstack([np.ones((len(own), 1), np.float32), own,
                      np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])


class Field(NamedTuple):
    weights: np.ndarray  # of the features, for good against bad
    moves: np.ndarray    # log potential of (label, next label); 0 is bad, 1 good


def side_by_side(sizes: list[int]) -> Iterator[list[int]]:
    """Groups of texts of similar length, so that padding them to the longest stays small."""
    some: list[int] = []
    for k in sorted(range(len(sizes)), key=sizes.__getitem__):
        if some and (len(some) == 256 or (len(some) + 1) * sizes[k] > PADDED):
            yield some
            some = []
        some.append(k)
    if some:
        yield some


def marginals(field: Field, texts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Per text the probability of each line to be good, and the expected label pairs of all."""
    results: list = [None] * len(texts)
    pairs = np.zeros((2, 2))
    move = np.exp(field.moves)
    for some in side_by_side([len(text) for text in texts]):
        length = np.array([len(texts[k]) for k in some])
        score = np.zeros((length.max(), len(some), 2))
        for column, k in enumerate(some):
            score[:length[column], column, 1] = texts[k] @ field.weights
        score = np.exp(np.clip(score, -30, 30))
        score /= score.sum(axis=2, keepdims=True)
        ahead, back = np.empty_like(score), np.ones_like(score)
        ahead[0] = score[0]
        for t in range(1, len(score)):
            step = (ahead[t - 1] @ move) * score[t]
            ahead[t] = step / step.sum(axis=1, keepdims=True)
        for t in range(len(score) - 2, -1, -1):
            step = (back[t + 1] * score[t + 1]) @ move.T
            step /= step.sum(axis=1, keepdims=True)
            back[t] = np.where((t + 1 < length)[:, None], step, 1.0)
        good = ahead * back
        good /= good.sum(axis=2, keepdims=True)
        both = ahead[:-1, :, :, None] * move * (score[1:] * back[1:])[:, :, None, :]
        both /= both.sum(axis=(2, 3), keepdims=True)
        inside = np.arange(1, len(score))[:, None] < length
        pairs += (both * inside[:, :, None, None]).sum(axis=(0, 1))
        for column, k in enumerate(some):
            results[k] = good[:length[column], column, 1]
    return results, pairs


def fit_field(texts: list[np.ndarray], labels: list[int], steps: int = 120) -> Field:
    """Maximum likelihood with every line carrying its text's label, by Adam steps."""
    size = texts[0].shape[1]
    lines = np.vstack(texts)
    truth = np.concatenate([np.full(len(t), y, float) for t, y in zip(texts, labels, strict=True)])
    stays = [sum(len(t) - 1 for t, y in zip(texts, labels, strict=True) if y == label) for label in (0, 1)]
    point, mean, square = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for step in range(1, steps + 1):
        good, pairs = marginals(Field(point[:size], point[size:].reshape(2, 2)), texts)
        slope = np.concatenate([lines.T @ (truth - np.concatenate(good)),
                                (np.diag(stays) - pairs).ravel()]) / len(lines) - 1e-3 * point
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        point = point + 0.15 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Field(point[:size], point[size:].reshape(2, 2))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> Field | None:
    """Fit the field on at most ``sample`` of the ``labels`` (``doc_id, label``).

    The labels with the smallest hashes of their id are taken, so reruns
    learn the same.  Only their texts are read from ``docs``.  Labels other
    than 0 and 1 teach nothing; without any labelled text there is no field.
    """

    def run(batches):
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "label": batch["label"],
                   "looks": [line_looks(t.as_py()).tobytes() for t in batch["text"]]}

    drawn = (labels.filter("label IN (0, 1)").select(F.col("doc_id").cast("bigint"), F.col("label").cast("int"))
             .distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    texts = docs.select(F.col("doc_id").cast("bigint"), as_bytes("text").alias("text"))
    # ``sample`` bounds the broadcast side: an id and a label each.
    chosen = texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "label", "text")
    rows = sorted(map_texts(chosen, run, "doc_id bigint, label int, looks binary").collect())
    if not rows:
        return None
    texts = [features(np.frombuffer(row["looks"], np.float32).reshape(-1, N_LOOKS)) for row in rows]
    return fit_field(texts, [row["label"] for row in rows])


def score_quality(docs: DataFrame, field: Field | None) -> DataFrame:
    """``doc_id, score``: the probability that a text is good, by length-weighted lines.

    A NULL or empty text is one blank line.  Without a field all score 0.5.
    """

    def run(batches):
        for batch in batches:
            looks = [line_looks(t.as_py()) for t in batch["text"]]
            if field is None:
                scores = [0.5] * len(looks)
            else:
                good, _ = marginals(field, [features(x) for x in looks])
                scores = [float(np.clip(g @ x[:, 0] / x[:, 0].sum(), 0, 1))
                          for g, x in zip(good, looks, strict=True)]
            yield {"doc_id": batch["doc_id"], "score": scores}

    return map_texts(docs.select(F.col("doc_id").cast("bigint"), as_bytes("text").alias("text")),
                     run, "doc_id bigint, score double")
