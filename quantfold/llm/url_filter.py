"""URL filtering with a cascade of Bloom filters: exact membership, no joins.

The keys that a crawl can ever ask for are known: they are the hosts and host
and path prefixes of its own urls.  Level one encodes the listed keys; level
two encodes the other keys that level one lets through by mistake; level
three the listed keys that level two catches by mistake, and so on until a
level makes no mistakes.  Asking the levels in turn then answers exactly for
every key of the crawl, as plain column expressions over a few literals.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantfold.session import staged

from .host_lists import BLOCKED_HOSTS, UNWANTED
from .text import A_TO_Z

# Host and path; the longest rule that fits a url decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
         "org/fr/": "allow"}


class Level:
    """One Bloom filter as a literal: ``size`` bits in 64-bit words, ``probes`` per key."""

    def __init__(self, keys: DataFrame, count: int, wrong: float, salt: int):
        self.salt = salt
        self.size = 64 * max(1, math.ceil(-count * math.log(wrong) / math.log(2) ** 2 / 64))
        self.probes = max(1, round(-math.log2(wrong)))
        bits = keys.select(F.explode(F.array(*self.places(F.col("key")))).alias("bit"))
        rows = (bits.groupBy(F.expr("bit div 64").alias("word"))
                .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).collect())
        words = [0] * (self.size // 64)
        for row in rows:
            words[row["word"]] = row["bits"]
        self.words = F.from_json(F.lit(str(words)), "array<bigint>")

    def places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.salt * 64 + k)), F.lit(self.size))
                for k in range(self.probes)]

    def has(self, key: Column) -> Column:
        found = F.lit(True)
        for bit in self.places(key):
            word = F.element_at(self.words, (F.floor(bit / 64) + 1).cast("int"))
            found = found & (F.getbit(word, (bit % 64).cast("int")) == 1)
        return found


class Cascade:
    """Exact membership for every key of ``universe`` (``key``, ``listed``; distinct).

    The first level's error rate follows the share of listed keys, so that all
    levels together take a few bytes per listed key, times the logarithm of
    how many other keys there are; the size does not follow the crawl.
    """

    def __init__(self, universe: DataFrame):
        self.levels: list[Level] = []
        inside, outside = universe.filter("listed"), universe.filter("NOT listed")
        n_in, n_out = inside.count(), outside.count()
        wrong = min(0.5, n_in / n_out) if n_in and n_out else 0.5
        while n_in:
            level = Level(inside, n_in, wrong, len(self.levels))
            self.levels.append(level)
            # What passes by mistake is what the next level has to encode.
            inside, outside = outside.filter(level.has(F.col("key"))), inside
            n_in, wrong = inside.count(), 0.5

    def has(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            answer = F.when(~level.has(key), F.lit(depth % 2 == 1)).otherwise(answer)
        return answer


def host_and_parents(host: Column, listed: list[str]) -> Column:
    """The host and the domains above it, without names of more labels than any listed one has.

    Those can't be listed, and a host of thousands of labels has as many.
    """
    most = max((name.count(".") + 1 for name in listed), default=1)
    labels = F.split(host, r"\.")
    first = F.greatest(F.lit(1), F.size(labels) - F.lit(most - 1))
    return F.transform(F.sequence(first, F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.lit(most)), "."))


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES, unwanted: str = UNWANTED,
                blocked_hosts: Iterable[str] = BLOCKED_HOSTS) -> DataFrame:
    """``page_id, url, host, path, rule, verdict`` for every row of ``pages``.

    A rule fits its host and all subdomains if the path starts with the
    rule's.  The longest fitting rule decides; urls without one are blocked
    if their host is listed, by name in ``blocked_hosts``, as a subdomain of one
    there, or because its name matches ``unwanted``.  A NULL url, or one without ``://``, has an empty
    host and path, fits no rule and is allowed.
    """
    part = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed = pages.select(
        "page_id", "url",
        F.translate(F.regexp_extract(url, part, 1), A_TO_Z, A_TO_Z.lower()).alias("host"),
        F.regexp_extract(url, part, 2).alias("path"))

    above = host_and_parents(F.col("host"), [rule[:rule.index("/")] for rule in rules])
    lengths = sorted({len(rule) - rule.index("/") for rule in rules}, reverse=True)
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n))
                                for n in lengths]), lambda start: start.isNotNull())
    prefixes = F.flatten(F.transform(above, lambda host: F.transform(
        starts, lambda start: F.concat(host, start))))
    asked = parsed.withColumn("prefixes", prefixes)

    # One universe for all lists: a letter in front of a key names the list it is asked of.
    keys = asked.select(F.explode(F.array_distinct(F.concat(
        F.array(F.concat(F.lit("h"), "host")),
        F.transform("prefixes", lambda k: F.concat(F.lit("b"), k)),
        F.transform("prefixes", lambda k: F.concat(F.lit("a"), k))))).alias("key")).distinct()
    listed = [verdict[0] + rule for rule, verdict in rules.items()]
    host = F.substring("key", 2, 1 << 30)
    blocked = [h.lower() for h in blocked_hosts]
    parents = host_and_parents(host, blocked)
    bad_host = F.col("key").startswith("h") & (
        host.rlike(unwanted) | F.exists(parents, lambda h: h.isin(blocked)))
    universe = staged(pages.sparkSession, keys.withColumn(
        "listed", F.col("key").isin(listed) | bad_host), "url-keys")
    cascade = Cascade(universe)

    fitting = F.filter(F.flatten(F.transform("prefixes", lambda k: F.array(
        F.concat(F.lit("b"), k), F.concat(F.lit("a"), k)))), cascade.has)
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(
        F.length(k).alias("size"), k.alias("key"))))["key"]
    return (asked.withColumn("fit", longest).select(
        "page_id", "url", "host", "path", F.substring("fit", 2, 1 << 30).alias("rule"),
        F.when(F.col("fit").isNotNull(), F.when(F.col("fit").startswith("b"), "block").otherwise("allow"))
        .when(cascade.has(F.concat(F.lit("h"), "host")), "block").otherwise("allow").alias("verdict")))
