"""License scan: ordered signature rules over the words of a text.

Texts without any word of license language are settled by one look.  For the
others every rule whose keyword occurs is matched; each match is an interval
of words, and a match inside another of higher priority gives way to it.
Everything is built-in column functions, and each text is judged in its row.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .license_rules import parsed_rules
from .text import A_TO_Z

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases whose every place counts, whatever the rules make of it.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def hints(rules: list[tuple[str, int, str, str]]) -> str:
    """A pattern for the keywords in a raw text: one without any of them can match no rule."""
    gap = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    keywords = sorted({keyword for _, _, keyword, _ in rules} | set(PHRASES))
    # Grouped by first letter, so that most words are settled by one look each.
    starts = [f"{first}(?:{'|'.join(k[1:].replace(' ', gap) for k in own)})" for first, own in groupby(keywords, itemgetter(0))]
    return r"(?i)(?<![0-9a-z\x{80}-\x{10FFFF}])(?:" + "|".join(starts) + ")"


def spans(words: Column, pattern: Column) -> Column:
    """Word intervals ``(start, stop)`` of a pattern's matches, ``stop`` exclusive."""
    # A mark in front of each match survives the cut into words and gives its start.
    whole = F.concat(F.lit(r"(?<![^ ])(?:"), pattern, F.lit(") "))
    marked = F.split(F.regexp_replace(words, whole, F.lit("\x01$0")), " ")
    starts = F.filter(F.transform(marked, lambda w, i: F.when(w.startswith("\x01"), i)),
                      lambda i: i.isNotNull())
    sizes = F.transform(F.regexp_extract_all(words, whole, F.lit(0)),
                        lambda hit: F.length(hit) - F.length(F.replace(hit, F.lit(" "), F.lit(""))))
    return F.zip_with(starts, sizes, lambda a, n: F.struct(a.alias("start"), (a + n).alias("stop")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Where each text speaks of licenses, and which ones.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score, detections``.  The base columns count all places of the
    ``PHRASES``; ``labels`` adds what the rules find and ``detections`` lists
    it with word positions.  ``score`` is the share of the words that
    detections cover.  A NULL or empty text has no words, no labels and
    score 0.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lower = F.translate("text", A_TO_Z, A_TO_Z.lower())
    known = parsed_rules()
    rules = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(priority).alias("priority"),
                               F.lit(keyword).alias("keyword"), F.lit(pattern).alias("pattern"))
                      for label, priority, keyword, pattern in known])
    base = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(phrase).alias("pattern"))
                     for phrase, label in PHRASES.items()])

    # One space after each word, none in front: "mit license foo ".
    plain = F.concat(F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" "))
    found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")).select(
        "doc_id", F.regexp_count("text", F.lit(WORD.replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60")))
        .cast("bigint").alias("n_words"),
        F.when(F.col("text").rlike(hints(known)), plain).alias("words"))

    def matches(rule: Column, *keep: str) -> Column:
        return F.transform(spans(F.col("words"), rule["pattern"]), lambda at: F.struct(
            *[rule[name].alias(name) for name in keep], at["start"].alias("start"), at["stop"].alias("stop")))

    places = F.flatten(F.transform(F.filter(base, lambda r: F.contains("words", r["pattern"])),
                                   lambda r: matches(r, "label")))
    hits = F.flatten(F.transform(F.filter(rules, lambda r: F.contains("words", r["keyword"])),
                                 lambda r: matches(r, "label", "priority")))
    scanned = found.withColumn("places", places).withColumn("hits", hits)
    # A match yields to one around it of higher priority, or of the same and longer.
    standing = F.filter("hits", lambda x: ~F.exists("hits", lambda y: (
        (y["start"] <= x["start"]) & (y["stop"] >= x["stop"])
        & ((y["priority"] > x["priority"]) | ((y["priority"] == x["priority"])
                                              & (y["stop"] - y["start"] > x["stop"] - x["start"]))))))
    scanned = scanned.withColumn("detections", F.coalesce(F.array_distinct(standing), F.array()))
    base_labels = F.coalesce(F.array_distinct(F.transform("places", lambda x: x["label"])), F.array())
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "detections", lambda x: F.sequence(x["start"], x["stop"] - 1)))))
    return scanned.select(
        "doc_id", "n_words", F.coalesce(F.size("places"), F.lit(0)).cast("bigint").alias("n_base"),
        F.array_min(F.transform("places", lambda x: x["start"])).cast("bigint").alias("first_word"),
        F.array_max(F.transform("places", lambda x: x["start"])).cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(
            base_labels, F.transform("detections", lambda x: x["label"]))), ",").alias("labels"),
        F.when(F.col("n_words") > 0, F.least(F.lit(1.0), covered / F.col("n_words")))
        .otherwise(0.0).alias("score"), "detections")
