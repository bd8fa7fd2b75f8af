"""Byte-level BPE: ranked merges over the distinct pieces of the texts.

A split pattern cuts a text into pieces; each distinct piece starts as single
bytes and is folded by merging its lowest-ranked pair until none is left.
Pieces of one length are folded together, as rows of a matrix that lose one
column with every merge.  A task encodes a piece once and reuses its ids for
every later occurrence.  Decoding concatenates the byte strings of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import map_texts

# The split pattern that belongs to the rank files, with white space spelled
# out because libraries differ on control characters.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The rank of every piece in a file of ``base64 rank`` lines.

    The vocabulary is a fixed file of some 50,000 lines, whatever the corpus.
    """
    if "://" in path:
        lines = [row.value for row in spark.read.text(path).collect()]
    else:
        with open(path, encoding="ascii") as file:
            lines = file.read().splitlines()
    return {base64.b64decode(piece): int(rank)
            for piece, rank in (line.split() for line in lines if line.strip())}


def encode_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: merge the leftmost lowest-ranked pair until none is known."""
    if piece in ranks:
        return [ranks[piece]]
    end = len(piece)
    after = list(range(1, end + 1))    # where the part that starts here ends
    before = list(range(-1, end - 1))  # where the part left of it starts
    gone = bytearray(end)
    queue = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(end - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(queue)
    while queue:
        _, left, stop = heapq.heappop(queue)
        right = after[left] if not gone[left] else end
        if right >= end or after[right] != stop:
            continue  # one of the two parts has been merged since
        gone[right] = 1
        after[left] = stop
        if stop < end:
            before[stop] = left
            if (pair := ranks.get(piece[left:after[stop]])) is not None:
                heapq.heappush(queue, (pair, left, after[stop]))
        if left > 0 and (pair := ranks.get(piece[before[left]:stop])) is not None:
            heapq.heappush(queue, (pair, before[left], stop))
    return [ranks[piece[i:after[i]]] for i in range(end) if not gone[i]]


class PairRanks:
    """Rank of what two neighbouring ids join to, ``NONE`` for no known piece."""

    NONE = np.uint32(2**32 - 1)

    def __init__(self, ranks: dict[bytes, int]):
        joined = {(ranks[piece[:cut]] << 32) + ranks[piece[cut:]]: rank
                  for piece, rank in ranks.items() for cut in range(1, len(piece))
                  if piece[:cut] in ranks and piece[cut:] in ranks}
        self.keys = np.array(sorted(joined), np.uint64)
        self.values = np.array([joined[key] for key in self.keys.tolist()], np.uint32)
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.uint32)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.uint64) << np.uint64(32)) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], self.NONE)

    def fold(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each of several pieces of one length, with its ids as 32-bit integers."""
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8).reshape(len(pieces), -1)]
        pairs = self.of(ids[:, :-1], ids[:, 1:])
        rows = np.arange(len(pieces))
        while len(rows):
            width = ids.shape[1]
            lowest = pairs.min(axis=1, initial=self.NONE)
            done = lowest == self.NONE
            packed = ids[done].astype("<u4").tobytes()
            for k, row in enumerate(rows[done].tolist()):
                yield pieces[row], packed[4 * width * k:4 * width * (k + 1)]
            ids, pairs, rows, lowest = ids[~done], pairs[~done], rows[~done], lowest[~done]
            if not len(rows):
                return
            row, at = np.arange(len(rows)), pairs.argmin(axis=1)
            ids[row, at] = lowest  # the id of a joined piece is its rank
            rest = np.ones(ids.shape, bool)
            rest[row, at + 1] = False
            ids = ids[rest].reshape(len(rows), width - 1)
            rest = np.ones(pairs.shape, bool)
            rest[row, at] = False
            pairs = pairs[rest].reshape(len(rows), width - 2)
            if width > 2:
                for near in (np.maximum(at - 1, 0), np.minimum(at, width - 3)):
                    pairs[row, near] = self.of(ids[row, near], ids[row, near + 1])


class Encoder(dict):
    """Distinct pieces and their ids as little-endian 32-bit integers."""

    LONG = 40  # bytes from which a piece is merged alone, through a queue

    def __init__(self, ranks: dict[bytes, int], pair_ranks: PairRanks):
        self.ranks = ranks
        self.pair_ranks = pair_ranks
        self.pieces = {rank: piece for piece, rank in ranks.items()}
        self.split = regex.compile(SPLIT).findall

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces not met before."""
        by_length = defaultdict(list)
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks or len(raw) >= self.LONG:
                self[piece] = np.array(encode_piece(raw, self.ranks), "<u4").tobytes()
            else:
                by_length[len(raw)].append(raw)
        for group in by_length.values():
            self.update((raw.decode(), ids) for raw, ids in self.pair_ranks.fold(group))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.split(text) for text in texts]
        self.learn(set().union(*split).difference(self))
        return [b"".join(map(self.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def blocks(texts: Iterable[str], size: int = 2_000_000) -> Iterator[list[str]]:
    """Runs of texts, each closed once it holds ``size`` characters."""
    block, held = [], 0
    for text in texts:
        block.append(text)
        held += len(text)
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def encode_texts(docs: DataFrame, rank_file: str, keep_ids: bool = True,
                 most_pieces: int = 300_000) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, if asked, ``ids``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, the
    form in which training shards store them; ``decoded_sha256`` is the digest
    of the bytes they decode to.  A NULL text is an empty one with no tokens.
    ``most_pieces`` bounds the memory for encoded pieces, not the result.
    """
    ranks = load_ranks(docs.sparkSession, rank_file)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, PairRanks(ranks)))
    names = ["n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * keep_ids

    def run(batches):
        encoder = Encoder(*shared.value)
        for batch in batches:
            rows = []
            for texts in blocks(text.as_py() for text in batch["text"]):
                rows += [(len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                          hashlib.sha256(encoder.decode(ids)).hexdigest(), ids)
                         for ids in encoder.encode(texts)]
                if len(encoder) > most_pieces:
                    encoder.clear()
            yield {"doc_id": batch["doc_id"],
                   **{name: [row[k] for row in rows] for k, name in enumerate(names)}}

    return map_texts(
        docs.select(F.col("doc_id").cast("bigint"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")),
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
             + ", ids binary" * keep_ids)
