"""Words, word fingerprints and Arrow plumbing shared by the text operators.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return; ``bytes.split`` and ``bytes.lower`` follow exactly
this ASCII rule, so texts are handled as UTF-8 bytes throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Odd 64-bit multipliers that mix a window's word fingerprints by position.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], dtype=np.uint64)


class WordHashes(dict):
    """64-bit fingerprints of words, computed once per distinct word.

    ``trim`` empties the cache when it holds more words than ``most``; a
    fingerprint depends on the word alone, so this costs time, never results.
    """

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def trim(self, most: int = 500_000) -> None:
        if len(self) > most:
            self.clear()

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit fingerprint for each run of ``size`` words (at most five)."""
    n = len(hashes) - size + 1
    mixed = hashes[:n] * MIX[0]
    for k in range(1, size):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX[k] + hashes[k:n + k]
    mixed ^= mixed >> np.uint64(29)
    mixed *= MIX[1]
    return mixed ^ (mixed >> np.uint64(32))


def as_bytes(column: str) -> Column:
    """A text column as UTF-8 bytes, NULL as the empty text."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(bytearray()))


def map_texts(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
              schema: str) -> DataFrame:
    """``mapInArrow`` for functions that yield dicts of column lists or arrays."""
    arrow = df.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema
    fields = to_arrow_schema(arrow)

    def run(batches):
        for columns in fn(batches):
            yield pa.RecordBatch.from_arrays(
                [x if isinstance(x, pa.Array) and x.type == f.type else pa.array(x, f.type)
                 for x, f in zip((columns[f.name] for f in fields), fields, strict=True)],
                schema=fields)

    return df.mapInArrow(run, arrow)
