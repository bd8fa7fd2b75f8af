"""Language model scores from a class-based bigram model.

Exchange clustering puts words into classes so that a word's class tells as
much as possible about the next one.  A word's probability is that of its
class after the previous class, times its share of the class.

The most frequent words are clustered first, one at a time.  From there, all
words move in rounds: each round counts the classes on both sides of every
word over all training texts and moves each word to the class that raises the
likelihood most, until moving adds next to nothing.  Word counts and classes
grow with the corpus, so they stay in tables: texts are stored as packs that
number their own words, packs send what stands beside their words to the
groups that decide on them, and only classes travel back.  Words are told
apart by 64-bit fingerprints, which travel once; from then on a word is its
place in its group.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.session import job_folder, staged

from .text import as_bytes, map_texts

END = b" "  # ends every text; no word holds a space
END_KEY = np.uint64(xxhash.xxh3_64_intdigest(END))
PACK = 1_000_000  # tokens
GROUP = 25_000  # words that are decided on together
SLICE = 2_000  # of them, so many have their counts at hand at once
FREQUENT = 20_000  # a frequent word of a pack makes up one in so many of its tokens
LOWEST = 1024  # so many of the lowest fingerprints tell how many words there are
SETTLED = 0.01  # rounds end when moving every word once adds less to a token's log likelihood


class Codes(dict):
    """Numbers words in the order in which they first come."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = len(self)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def packed(codes: np.ndarray) -> bytes:
    """Word numbers as little-endian integers of three bytes, or four if one needs it."""
    width = 3 if codes.max(initial=0) < 1 << 24 else 4
    return codes.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width].tobytes()


def unpacked(data: bytes, count: int) -> np.ndarray:
    codes = np.zeros((count, 4), np.uint8)
    if count:
        codes[:, :len(data) // count] = np.frombuffer(data, np.uint8).reshape(count, -1)
    return codes.view("<u4").ravel()


def narrow(numbers: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def widened(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // max(1, count) or 1}")


def as_steps(places: np.ndarray) -> bytes:
    """Rising places as the steps between them, which mostly fit a byte."""
    return narrow(np.diff(places, prepend=0))


def from_steps(data: bytes, count: int) -> np.ndarray:
    return np.cumsum(widened(data, count), dtype=np.int64)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Frees shuffle files when the job that wrote them ends, not when the driver next collects its garbage.

    Every round writes its result to a table, so no later job reads them.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def pack_texts(docs: DataFrame) -> DataFrame:
    """Packs of texts as word numbers, training texts first.

    ``keys`` are the fingerprints of a pack's words in rising order, ``n``
    their training counts; ``tokens`` are places in ``keys``.
    """

    def pack(ids, held, found, codes):
        keys = np.fromiter(map(xxhash.xxh3_64_intdigest, codes), np.uint64, len(codes))
        order = np.argsort(keys)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        texts = np.argsort(held, kind="stable")
        sizes = np.array([len(found[k]) for k in texts])
        n_train = int(sizes[:len(held) - sum(held)].sum())
        stream = rank[np.concatenate([found[k] for k in texts])]
        counts = np.bincount(stream[:n_train], minlength=len(keys))
        return {"pack": [xxhash.xxh64_intdigest(uuid.uuid4().bytes) >> 1], "keys": [keys[order].tobytes()],
                "n": [counts.astype("<u4").tobytes()], "tokens": [packed(stream)], "n_tokens": [len(stream)],
                "n_train": [n_train], "sizes": [sizes.tolist()], "doc_id": [[ids[k] for k in texts]],
                "held_out": [[held[k] for k in texts]]}

    def run(batches):
        ids, held, found, codes, size = [], [], [], Codes(), 0
        for batch in batches:
            for doc, is_held, text in zip(*(batch[c] for c in ("doc_id", "held_out", "text")), strict=True):
                ids.append(doc.as_py())
                held.append(is_held.as_py())
                found.append(codes.of(tokens(text.as_py())))
                size += len(found[-1])
                if size > PACK:
                    yield pack(ids, held, found, codes)
                    ids, held, found, codes, size = [], [], [], Codes(), 0
        if found:
            yield pack(ids, held, found, codes)

    return map_texts(docs, run, "pack bigint, keys binary, n binary, tokens binary, n_tokens bigint, n_train bigint, "
                                "sizes array<bigint>, doc_id array<bigint>, held_out array<boolean>")


def entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def likelihood(table: np.ndarray) -> float:
    """What (class, next class) counts say about the next class, up to a constant."""
    return float(entropy(table).sum() - entropy(table.sum(axis=0)).sum() - entropy(table.sum(axis=1)).sum())


def exchange(pairs: np.ndarray, classes: int, sweeps: int = 10) -> np.ndarray:
    """The class of each word from counts of (word, next word), most frequent words first.

    Word 0 keeps class 0 for itself.
    """
    count = len(pairs)
    of = np.minimum(np.arange(count), classes - 1)
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for word in range(1, count):
            after, before, self_ = pairs[word] @ member, pairs[:, word] @ member, pairs[word, word]
            old = of[word]
            after[old] -= self_
            before[old] -= self_
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= self_
            here = table.diagonal()
            gains = ((entropy(table + after) - entropy(table)).sum(axis=1)
                     + (entropy(table + before[:, None]) - entropy(table)).sum(axis=0)
                     + entropy(here + after + before + self_) + entropy(here)
                     - entropy(here + after) - entropy(here + before))
            # Tokens of each class without this word, as first and as second of a pair.
            for size, more in ((table.sum(axis=1) + before, after), (table.sum(axis=0) + after, before)):
                gains -= entropy(size + more.sum() + self_) - entropy(size)
            gains[0] = -np.inf
            new = int(gains.argmax()) if gains.max() > gains[old] + 1e-9 * max(1, abs(gains[old])) else old
            moved += new != old
            of[word] = new
            member[word] = np.eye(classes)[new]
            table[new] += after
            table[:, new] += before
            table[new, new] += self_
        if not moved:
            break
    return of


def seed_keys(packs: DataFrame, seeds: int) -> tuple[np.ndarray, int]:
    """The text end and the words used most where they are frequent, and about how many words there are."""

    def run(batches):
        for batch in batches:
            for keys, n in zip(batch["keys"], batch["n"], strict=True):
                keys, n = np.frombuffer(keys.as_py(), np.uint64), np.frombuffer(n.as_py(), "<u4")
                keys, n = keys[n > 0], n[n > 0]
                often = n * float(FREQUENT) > n.sum()
                often[:LOWEST] = True
                yield {"key": keys[often].view(np.int64), "n": n[often]}

    words = staged(packs.sparkSession, map_texts(packs.select("keys", "n"), run, "key bigint, n bigint")
                   .groupBy("key").agg(F.sum("n").alias("n")), "lm-frequent")
    end = int(END_KEY.view(np.int64))
    top = [row["key"] for row in words.filter(F.col("key") != end).orderBy(F.desc("n"), "key").limit(seeds - 1).collect()]
    # As unsigned numbers, fingerprints from 0 on come before the negative ones.
    lowest = [row["key"] for row in words.orderBy(F.col("key") < 0, "key").limit(LOWEST).select("key").collect()]
    count = len(lowest)
    if count == LOWEST:
        count = int(LOWEST * 2.0 ** 64 / (lowest[-1] % 2 ** 64))
    return np.array([end, *top], np.int64).view(np.uint64), count


def seed_classes(packs: DataFrame, seeds: np.ndarray, classes: int) -> np.ndarray:
    """Exchange clustering of the seeds by how often they stand side by side."""
    order = np.argsort(seeds)

    def run(batches):
        table = np.zeros(len(seeds) ** 2, np.int64)
        for batch in batches:
            for keys, data, size, n_train in zip(*(batch[c] for c in ("keys", "tokens", "n_tokens", "n_train")), strict=True):
                place = looked_up(np.frombuffer(keys.as_py(), np.uint64), seeds[order], order, -1)
                found = np.concatenate([[0], place[unpacked(data.as_py(), size.as_py())[:n_train.as_py()]]])
                both = (found[:-1] >= 0) & (found[1:] >= 0)
                table += np.bincount(found[:-1][both] * len(seeds) + found[1:][both], minlength=len(table))
        at = np.flatnonzero(table)
        yield {"at": at, "n": table[at]}

    pairs = np.zeros(len(seeds) ** 2)
    for row in map_texts(packs.select("keys", "tokens", "n_tokens", "n_train"), run, "at int, n bigint").groupBy("at").agg(
            F.sum("n").alias("n")).collect():
        pairs[row["at"]] = row["n"]
    return exchange(pairs.reshape(len(seeds), -1), classes)


def looked_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray, missing: int) -> np.ndarray:
    """The value of each key, from ``known`` keys in rising order."""
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], missing)


class Pack(NamedTuple):
    """A pack with what is known of its words over all packs."""

    row: dict
    place: np.ndarray   # of each word in its group
    cuts: np.ndarray    # where the words of each group start
    groups: list[int]
    of: np.ndarray      # class of each word; the number of classes for words without one
    n: np.ndarray       # training count of each word over all packs, if asked for
    tokens: np.ndarray


def packs_of(batches) -> Iterator[Pack]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch[name][k].as_py() for name in batch.schema.names}
            known = sorted(row.pop("known"), key=lambda x: x["part"])

            def joined(name, read, known=known):
                return np.concatenate([read(x[name], x["words"]) for x in known if x[name]] or [np.zeros(0, np.int64)])

            yield Pack(row, joined("place", from_steps), np.cumsum([0, *[x["words"] for x in known]]),
                       [x["part"] for x in known], joined("classes", widened).astype(np.int32),
                       joined("totals", widened).astype(np.int64),
                       unpacked(row.pop("tokens"), row["n_tokens"]))


def summed(packs: DataFrame, size: int, codes_of) -> np.ndarray:
    """How often each code is followed by each other in the training texts."""

    def run(batches):
        table = np.zeros(size * size, np.int64)
        for pack in packs_of(batches):
            code = codes_of(pack).astype(np.int32)[pack.tokens[:pack.row["n_train"]]]
            table += np.bincount(np.concatenate([[0], code[:-1]])[:len(code)] * size + code, minlength=size * size)
        at = np.flatnonzero(table)
        yield {"at": at, "n": table[at]}

    table = np.zeros(size * size)
    for row in map_texts(packs, run, "at int, n bigint").groupBy("at").agg(F.sum("n").alias("n")).collect():
        table[row["at"]] = row["n"]
    return table.reshape(size, size)


def in_groups(rows: DataFrame, decide, schema: str) -> DataFrame:
    """Apply ``decide(part, rows)`` to the rows of each group of words."""

    def run(batches):
        part, own = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    if own:
                        yield from decide(part, own)
                    part, own = row["part"], []
                own.append(row)
        if own:
            yield from decide(part, own)

    return map_texts(rows.repartition("part").sortWithinPartitions("part"), run, schema)


KNOWN = "pack bigint, part int, words int, place binary, classes binary, totals binary, sums array<bigint>"


def vocabulary(packs: DataFrame, parts: int, first: np.ndarray, first_of: np.ndarray, classes: int) -> DataFrame:
    """Tells each pack the places and training counts of its words, and the classes of the first ones.

    Rows without a pack hold a group's number of words, of words seen once and of tokens.
    """
    order = np.argsort(first)

    def send(batches):
        for batch in batches:
            for pack, keys, n in zip(batch["pack"], batch["keys"], batch["n"], strict=True):
                keys, n = np.frombuffer(keys.as_py(), np.uint64), np.frombuffer(n.as_py(), "<u4")
                part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                cuts = np.searchsorted(part, np.arange(parts + 1))
                found = np.flatnonzero(np.diff(cuts))
                yield {"part": found, "pack": [pack.as_py()] * len(found),
                       "keys": [keys[cuts[p]:cuts[p + 1]].tobytes() for p in found],
                       "n": [n[cuts[p]:cuts[p + 1]].tobytes() for p in found]}

    def decide(part, rows):
        keys = [np.frombuffer(r["keys"], np.uint64) for r in rows]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(place, np.frombuffer(b"".join(r["n"] for r in rows), "<u4"), len(distinct)).astype("<i8")
        of = looked_up(distinct, first[order], first_of[order], classes)
        yield {"pack": [None], "part": [part], "words": [None], "place": [None], "classes": [None], "totals": [None],
               "sums": [[int((n > 0).sum()), int((n == 1).sum()), int(n.sum())]]}
        at = 0
        for row, own in zip(rows, keys, strict=True):
            here = place[at:at + len(own)]
            at += len(own)
            yield {"pack": [row["pack"]], "part": [part], "words": [len(own)], "place": [as_steps(here)],
                   "classes": [narrow(of[here])], "totals": [narrow(n[here])], "sums": [None]}

    sent = map_texts(packs.select("pack", "keys", "n"), send, "part int, pack bigint, keys binary, n binary")
    return staged(packs.sparkSession, in_groups(sent, decide, KNOWN), "lm-words")


def on_turn(place: np.ndarray, of: np.ndarray, classes: int, turn: int, turns: int) -> np.ndarray:
    """Which words may move: those without a class, and of the others one in ``turns``.

    Words that moved together could undo each other's gain.
    """
    return (of >= classes) | (place % turns == turn % turns)


def neighbours(packs: DataFrame, classes: int, turn: int, turns: int) -> DataFrame:
    """For each group of words and pack: which classes stand beside each word on turn.

    Words that are rare in a pack list the class after and before each place;
    of the others only counts by class travel.
    """
    width = classes + 1
    bits = width.bit_length()
    kind = "u1" if width < 256 else "<u2"

    def run(batches):
        for pack in packs_of(batches):
            stream = pack.tokens[:pack.row["n_train"]].view(np.int32)
            near = np.concatenate([[0], pack.of[stream], [classes]], dtype=np.int32, casting="unsafe")
            before, after = near[:-2], near[2:]
            times = np.bincount(stream, minlength=len(pack.of))
            moving = on_turn(pack.place, pack.of, classes, turn, turns)
            often = moving & (times > 255)
            times = np.where(moving & ~often, times, 0)
            rare = np.flatnonzero((times > 0)[stream])
            # Sorted as one number each: the word, then the classes beside it.
            places = np.sort(stream[rare].astype(np.int64) << 2 * bits | after[rare] << bits | before[rare])
            next_to = (places >> bits & (1 << bits) - 1).astype(kind), (places & (1 << bits) - 1).astype(kind)
            starts = np.cumsum(np.append(0, times))

            words = np.flatnonzero(often)
            here = np.flatnonzero(often[stream])
            code = (np.cumsum(often, dtype=np.int32) - 1)[stream[here]] * (2 * width)
            table = np.bincount(np.concatenate([code + after[here], code + width + before[here]]),
                                minlength=len(words) * 2 * width)
            seen = np.flatnonzero(table)
            word, side = words[seen // (2 * width)], seen % (2 * width)
            ends = np.searchsorted(word, pack.cuts)
            for k, part in enumerate(pack.groups):
                own, some = slice(pack.cuts[k], pack.cuts[k + 1]), slice(ends[k], ends[k + 1])
                own_places = slice(starts[own.start], starts[own.stop])
                yield {"part": [part], "pack": [pack.row["pack"]], "words": [own.stop - own.start],
                       "place": [as_steps(pack.place[own])], "classes": [narrow(pack.of[own])],
                       "times": [times[own].astype("u1").tobytes()],
                       "after": [next_to[0][own_places].tobytes()], "before": [next_to[1][own_places].tobytes()],
                       "often": [pack.place[word[some]].astype("<u4").tobytes()], "side": [side[some].astype("<u2").tobytes()],
                       "count": [table[seen[some]].astype("<u4").tobytes()]}

    return map_texts(packs, run, "part int, pack bigint, words int, place binary, classes binary, times binary, "
                                 "after binary, before binary, often binary, side binary, count binary")


def best_classes(table: np.ndarray, counts: np.ndarray, of: np.ndarray) -> np.ndarray:
    """The class that suits each word best, from how often each class stands beside it.

    ``table`` counts (class, next class) with all words where they are;
    ``counts`` has a row per word, with the classes after it, words without a
    class, and the same before it.  What a word adds to a class is compared
    with what its own class would lose.
    """
    classes = len(table)
    beside = np.hstack([table, table.T])  # row: the word's class; column: the class on that side
    sizes = table.sum(axis=1)
    n = counts[:, classes + 1:].sum(axis=1, dtype=float)
    counts = np.delete(counts, [classes, 2 * classes + 1], axis=1)
    placed = np.flatnonzero(of < classes)
    # One more place on a side, or one less, counts nearly the same each time where a word is rare.
    now = entropy(beside)
    more = (entropy(beside + 1) - now).astype(np.float32)
    less = (now - entropy(np.maximum(beside - 1, 0))).astype(np.float32)
    scale = np.log(np.maximum(sizes, 1)) + 1
    total = counts @ more.T - 2 * n[:, None] * scale
    total[placed, of[placed]] = np.einsum("ij,ij->i", counts[placed], less[of[placed]]) - 2 * n[placed] * scale[of[placed]]
    for word in np.flatnonzero(n > max(8, table.mean() / 10)):
        total[word] = (entropy(beside + counts[word]) - now).sum(axis=1) - 2 * (entropy(sizes + n[word]) - entropy(sizes))
        if (own := of[word]) < classes:
            rest = np.maximum(beside[own] - counts[word], 0), max(sizes[own] - n[word], 0)
            total[word, own] = (now[own] - entropy(rest[0])).sum() - 2 * (entropy(sizes[own]) - entropy(rest[1]))
    total[:, 0] = -np.inf  # the end of a text is alone in its class
    new = total.argmax(axis=1)
    here = total[np.arange(len(of)), np.minimum(of, classes - 1)]
    stays = (of == 0) | (n == 0) | (of < classes) & (total.max(axis=1) <= here + np.maximum(1e-3, 1e-6 * n))
    return np.where(stays, of, new)


def moved_words(sent: DataFrame, table: np.ndarray, turn: int, turns: int) -> DataFrame:
    """Moves words to their best classes and tells each pack about its own words."""
    classes = len(table)
    width = classes + 1
    kind = "u1" if width < 256 else "<u2"

    def decide(part, rows):
        def joined(name, of_kind):
            return np.frombuffer(b"".join(r[name] for r in rows), of_kind)

        places = [from_steps(r["place"], r["words"]) for r in rows]
        place = np.concatenate(places)
        of = np.empty(int(place.max()) + 1, np.int64)
        of[place] = np.concatenate([widened(r["classes"], r["words"]) for r in rows])
        moving = on_turn(np.arange(len(of)), of, classes, turn, turns)
        row_of = (np.cumsum(moving) - 1) * (2 * width)  # where the counts of each moving word start
        moving = np.flatnonzero(moving)
        start = np.repeat(row_of[place], joined("times", "u1"))
        counts = np.bincount(np.concatenate([start + joined("after", kind), start + width + joined("before", kind)]),
                             minlength=len(moving) * 2 * width)
        np.add.at(counts, row_of[joined("often", "<u4")] + joined("side", "<u2"), joined("count", "<u4"))
        counts = counts.reshape(len(moving), 2 * width)
        new = of.copy()
        for k in range(0, len(moving), SLICE):
            some = moving[k:k + SLICE]
            new[some] = best_classes(table, counts[k:k + SLICE].astype(np.float32), of[some])
        for row, own in zip(rows, places, strict=True):
            yield {"pack": [row["pack"]], "part": [part], "words": [row["words"]], "place": [row["place"]],
                   "totals": [None], "sums": [None], "classes": [narrow(new[own])]}

    return in_groups(sent, decide, KNOWN)


def cluster(packs: DataFrame, known: DataFrame, classes: int) -> DataFrame:
    """Rounds of exchange from the first classes, while they pay.

    Where moving words together did harm, the round is taken back and fewer
    words move at once, so the likelihood never falls for long.
    """
    kept, best, gains, turns, turn = known, None, [], 2, 0
    while True:
        now = informed(packs, known)
        table = summed(now, classes + 1, lambda pack: pack.of)[:classes, :classes]
        placed = table.sum()
        fit = likelihood(table) / max(1.0, placed)
        # While words still get their first class, there is nothing to compare.
        if best and placed <= 1.001 * best[1]:
            if fit < best[0]:
                known, gains, turns = kept, [], 2 * turns
                now, table = informed(packs, known), best[2]
            else:
                gains.append(fit - best[0])
                if len(gains) >= turns and sum(gains[-turns:]) < SETTLED:
                    return known
        if known is not kept or best is None:
            kept, best = known, (fit, placed, table)
        known = staged(packs.sparkSession, moved_words(neighbours(now, classes, turn, turns), table, turn, turns), "lm-classes")
        turn += 1


def informed(packs: DataFrame, *known: DataFrame) -> DataFrame:
    """Packs with what is known of their words; the packs stay where they are."""
    fields = ["part", "words", "place", "classes", "totals"]
    rows = known[0].filter("pack IS NOT NULL").select("pack", *fields)
    for more in known[1:]:  # counts from another table
        rows = rows.drop("totals").join(more.filter("pack IS NOT NULL").select("pack", "part", "totals"), ["pack", "part"])
    return packs.join(rows.groupBy("pack").agg(F.collect_list(F.struct(*fields)).alias("known")), "pack")


def score_texts(docs: DataFrame, seeds: int = 600, classes: int | None = None) -> DataFrame:
    """Scores of all texts under a model of the rows that are not ``held_out``.

    ``docs`` holds ``doc_id, text, held_out``.  Returns ``doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score, score``: the number of tokens
    (the end of the text is one), how many occur in the training texts, the
    size of those, and base-10 log probabilities under smoothed word counts
    and under the class model.  Words are compared after lower-casing A-Z.  A
    NULL or empty text is just its end; rows without ``held_out`` count as
    training.  An unknown word counts like one of as many unseen words as
    there are words seen once.  Unless given, the number of classes grows with
    the fourth root of the number of words.
    """
    spark = docs.sparkSession
    name = f"lm_packs_{uuid.uuid4().hex}"
    # Bucketed by pack, so that only what is known of its words has to come to a pack.
    (pack_texts(docs.select(F.col("doc_id").cast("bigint"), as_bytes("text").alias("text"),
                            F.coalesce("held_out", F.lit(False)).alias("held_out")))
     .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "pack")
     .option("path", job_folder(spark, "lm-packs")).saveAsTable(name))
    try:
        with shuffles_freed(spark):
            return score_packs(spark.table(name), seeds, classes)
    finally:
        spark.sql(f"DROP TABLE {name}")


def score_packs(packs: DataFrame, seeds: int, classes: int | None) -> DataFrame:
    first, distinct = seed_keys(packs, seeds)
    classes = classes or max(4, round(2 * distinct ** 0.25))
    words = vocabulary(packs, max(1, distinct // GROUP), first, seed_classes(packs, first, classes), classes)
    sums = [row["sums"] for row in words.filter("pack IS NULL").select("sums").collect()]
    distinct, once, total = (int(x) for x in np.sum(sums or [[0, 0, 0]], axis=0))
    texts = packs.select("pack", "tokens", "n_tokens", "n_train")
    known = cluster(texts, words, classes)

    # Token codes: a class, a class again for words seen once, and one for unknown words.
    kinds = 2 * (classes + 1) + 1

    def codes_of(pack):
        of = pack.of.astype(np.int64)
        return np.where(pack.n > 1, of, np.where(pack.n == 1, of + classes + 1, kinds - 1))

    table = summed(informed(texts, known, words), kinds, codes_of)
    log_moves = transition_scores(table, classes, kinds, once)
    tokens = table.sum(axis=0)
    sizes = np.maximum(tokens[:classes + 1] + tokens[classes + 1:-1], 1)

    def score(batches):
        for pack in packs_of(batches):
            code, n = codes_of(pack), pack.n
            base = np.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))
            share = np.where(n > 0, np.log10(np.maximum(n, 1) / sizes[pack.of]), 0.0)
            lengths = np.array(pack.row["sizes"])
            starts = np.cumsum(lengths) - lengths
            found = code.astype(np.int32)[pack.tokens]
            before = np.append(0, found[:-1]).astype(np.int32)
            before[starts] = 0
            yield {"doc_id": pack.row["doc_id"], "held_out": pack.row["held_out"], "n_tokens": lengths,
                   "n_known": np.add.reduceat((found < kinds - 1).astype(np.int64), starts),
                   "train_tokens": [total] * len(lengths), "base_score": np.add.reduceat(base[pack.tokens], starts),
                   "score": np.add.reduceat(share[pack.tokens] + log_moves[before * kinds + found], starts)}

    whole = packs.select("pack", "tokens", "n_tokens", "sizes", "doc_id", "held_out")
    return staged(packs.sparkSession, map_texts(informed(whole, known, words), score, (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double")), "lm-scores")


def transition_scores(table: np.ndarray, classes: int, kinds: int, rare_words: int) -> np.ndarray:
    """Base-10 log probability of each (token code, next code), flattened.

    What follows a class, and how often that is an unknown word, is counted
    on the training texts, where words seen once stand for unknown ones: as
    many words again are taken to be unseen, and share that probability.
    """
    often, once = slice(0, classes + 1), slice(classes + 1, kinds - 1)
    rows = np.vstack([table[often] + table[once], table[once].sum(axis=0)])  # last: after an unknown word
    unknown = (rows[:, once].sum(axis=1) + 0.5) / (rows.sum(axis=1) + 1)
    to = rows[:, often] + rows[:, once] + 0.1
    to = to / to.sum(axis=1, keepdims=True) * (1 - unknown)[:, None]
    scores = np.log10(np.hstack([to, to, unknown[:, None] / max(1, rare_words)]))
    return np.vstack([scores[:-1], scores[:-1], scores[-1:]]).ravel()
