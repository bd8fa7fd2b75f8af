"""Operators that judge or encode each text by itself, against plain Python."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import tiktoken
from corpus import documents, odd_texts, prose

from quantfold.llm import byte_bpe, exact_dedup, host_lists, license_rules, licenses, quality_rules, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_exact_duplicates_match_a_dictionary(spark):
    rng = random.Random(1)
    texts = [*odd_texts(), *[prose(rng, 30) for _ in range(20)]]
    texts += [t.upper() if t else t for t in texts] + texts[5:20]
    df, rows = documents(spark, texts)
    groups = {}
    for doc, text, _ in rows:
        groups.setdefault(lower(text), []).append(doc)
    got = exact_dedup.exact_duplicates(df.repartition(7)).collect()
    assert len(got) == len(rows)
    want = {doc: (max(groups[lower(text)]), len(groups[lower(text)]),
                  hashlib.sha256(lower(text).encode()).hexdigest()) for doc, text, _ in rows}
    for row in got:
        assert (row.keep_id, row.group_size, row.text_sha256) == want[row.doc_id]
        assert row.kept == (row.doc_id == row.keep_id)
    smallest = exact_dedup.exact_duplicates(df, keep="smallest").collect()
    assert {r.doc_id: r.keep_id for r in smallest} == {d: min(groups[lower(t)]) for d, t, _ in rows}


def test_exact_duplicates_of_rows_without_id_and_of_no_rows(spark):
    df = spark.createDataFrame([(None, "a"), (3, "A"), (None, "b")], "doc_id bigint, text string")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(df).collect()}
    assert got == {(None, 3, 2, False), (3, 3, 2, True), (None, None, 1, True)}
    assert exact_dedup.exact_duplicates(df.limit(0)).count() == 0


def test_owner_trie_spills_without_losing_texts():
    rng = random.Random(2)
    texts = [bytes(rng.choices(b"abc", k=rng.randint(0, 9))) for _ in range(3000)]
    trie, out = exact_dedup.OwnerTrie(max), Counter()
    best = {}
    for k, text in enumerate(texts):
        trie.add(text, k)
        for t, owner, copies in trie.spill(20_000):
            out[t] += copies
            best[t] = max(best.get(t, -1), owner)
    for t, owner, copies in trie.take():
        out[t] += copies
        best[t] = max(best.get(t, -1), owner)
    assert out == Counter(texts)
    assert best == {t: k for k, t in enumerate(texts)}


def test_quality_measures_match_plain_counting(spark):
    rng = random.Random(3)
    loop = prose(rng, 7)
    texts = [*odd_texts(), loop + " x " + loop, "#a $b%% <c>|&* d\nd\n e\n e", prose(rng, 300),
             "SHOUTING ALL DAY LONG " * 3, "p q r s t u " * 2]
    df, rows = documents(spark, texts)
    got = by_id(quality_rules.rule_ledger(df))
    for doc, text, _ in rows:
        words = WORD.findall(text or "")
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        inside = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = got[doc]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside)), text
        base = len(words) < 10 or 100 * len(inside) > 20 * len(words)
        assert bool(row.failed & quality_rules.policy_mask("base")) == base


def test_ablations_count_what_only_one_rule_fails(spark):
    df, _ = documents(spark, [*odd_texts(), "## " * 20, prose(random.Random(4), 100)])
    ledger = quality_rules.rule_ledger(df)
    failed = [r.failed for r in ledger.collect()]
    got = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.ablations(ledger, "v1").collect()}
    for bit, rule in enumerate(quality_rules.RULES):
        assert got[rule] == (sum(f >> bit & 1 for f in failed), sum(f == 1 << bit for f in failed))


def test_token_ids_are_those_of_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
               r"|\s+(?!\S)|\s+")
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    signs = [chr(c) for c in [*range(1, 0x180), 0x2003, 0x2028, 0x3000, 0x4f60, 0x1f642, 0x301, 0x660]]
    texts = [*odd_texts(), *["".join(rng.choices(signs, k=60)) for _ in range(300)], "<|endoftext|>",
             "it's we'll   I'D  \n\n x", "ab" * 4000]
    df, rows = documents(spark, texts)
    got = by_id(byte_bpe.encode_texts(df, path))
    for doc, text, _ in rows:
        ids = np.array(library.encode_ordinary(text or ""), "<u4").tobytes()
        assert bytes(got[doc].ids) == ids, text
        assert got[doc].ids_sha256 == hashlib.sha256(ids).hexdigest()
        assert got[doc].n_tokens == len(ids) // 4
        assert got[doc].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_license_places_match_a_word_scan(spark):
    texts = [*odd_texts(), "Released under the MIT License.", "mit-license, MIT\nLICENSE mit license",
             "GNU Lesser General Public License v2.1 or the Apache License, Version 2.0",
             "permit licenses summit license", "the mit  licenseé", "All rights reserved.",
             "Apache License apache license " * 50, "CC BY-SA 4.0", "general public license"]
    df, rows = documents(spark, texts)
    got = by_id(licenses.scan_licenses(df))
    for doc, text, _ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places, labels = [], set()
        for phrase, label in licenses.PHRASES.items():
            parts = phrase.split()
            here = [i for i in range(len(words)) if words[i:i + len(parts)] == parts]
            places += here
            labels |= {label} if here else set()
        row = got[doc]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(places), min(places, default=None), max(places, default=None)), text
        assert row.base_labels == ",".join(sorted(labels))
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1
    by_text = {text: got[doc].labels for doc, text, _ in rows}
    # The named version stands, the plain family name inside it is suppressed.
    assert by_text["GNU Lesser General Public License v2.1 or the Apache License, Version 2.0"] == \
        "apache,apache-2.0,gpl,lgpl-2.1"
    assert by_text["CC BY-SA 4.0"] == "cc-by-sa"
    assert by_text["All rights reserved."] == "all-rights-reserved"


def shortest(pattern: str) -> str:
    """A text that a license pattern matches: the last choice of each group, no optional part."""
    while group := re.search(r"\(([^()]*)\)(\??)", pattern):
        pattern = pattern.replace(group[0], "" if group[2] else group[1].split("|")[-1], 1)
    pattern = re.sub(r"\.\{[^}]*\}", "some words ", pattern)
    return re.sub(r"\[(.)[^\]]*\]", r"\1", re.sub(r"(\[[^\]]*\]|.)\?", "", pattern)).strip()


def test_every_license_rule_is_found_in_a_text_of_its_own(spark):
    rules = license_rules.parsed_rules()
    assert len(rules) > 200
    texts = [shortest(pattern) for _, _, _, pattern in rules]
    df, _ = documents(spark, texts)
    got = by_id(licenses.scan_licenses(df))
    for k, ((label, priority, keyword, pattern), text) in enumerate(zip(rules, texts, strict=True), 1):
        assert re.fullmatch(pattern, text) and keyword in text and 1 <= priority <= 9, (label, text)
        assert label in got[k].labels.split(","), (label, text, got[k].labels)
    df, _ = documents(spark, ["Tous droits réservés.", "Alle Rechte vorbehalten.", "droit d'auteur"])
    assert [by_id(licenses.scan_licenses(df))[k].labels for k in (1, 2, 3)] == ["all-rights-reserved"] * 2 + [""]


def test_url_rules_match_a_plain_search(spark):
    rules = url_filter.RULES
    urls = [None, "", "no scheme/en/", "http://", "http://NET/", "https://a.B.net/x?y=/en/", "http://net",
            "http://www.example.net/en/1", "http://example.net/EN/1", "http://notexample.net/en/1",
            "x://example.com/de/?q", "x://sub.example.com/de", "https://a.org/fr/#t", "http://org/fr/",
            "http://a.org/frx", "ftp://a://b/c", "http://www.free-bets.example.com/en/",
            "http://alphabets.example.com/", "http://spam.org/fr/", "http://a..net/"]
    rng = random.Random(6)
    urls += [f"http://{'.'.join(rng.choices(['a', 'net', 'example', 'com', 'org'], k=3))}/"
             f"{rng.choice(['en', 'de', 'fr', ''])}/{k}" for k in range(300)]
    df = spark.createDataFrame([(k, u, "other") for k, u in enumerate(urls)], "page_id int, url string, host string")
    for row in url_filter.filter_urls(df, blocked_hosts=["a.example.com"]).collect():
        url = urls[row.page_id]
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (lower(found[1]), found[2]) if found else ("", "")
        assert (row.host, row.path) == (host, path)
        fits = [r for r in rules for h, _, p in [r.partition("/")]
                if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        rule = max(fits, key=len, default=None)
        assert row.rule == rule, url
        other = "block" if re.search(url_filter.UNWANTED, host) or host == "a.example.com" else "allow"
        assert row.verdict == (rules[rule] if rule else other), url
    assert url_filter.filter_urls(df.limit(0)).count() == 0


def test_hosts_of_very_many_labels(spark):
    deep = "a." * 12_000
    hosts = [deep + "www.example.net", deep + "example.com", deep + "pornhub.com", deep + "example.org"]
    df = spark.createDataFrame([(k, f"https://{h}/de/x") for k, h in enumerate(hosts)], "page_id int, url string")
    start = time.monotonic()
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.filter_urls(df).collect()}
    assert got == {0: ("net/", "block"), 1: ("example.com/de/", "block"), 2: (None, "block"), 3: (None, "allow")}
    assert time.monotonic() - start < 30


def test_hosts_of_every_unwanted_category_are_blocked(spark):
    words = [w.replace("?", "") for ws in host_lists.WORDS.values() for w in ws.split()]
    bad = [f"{w}-7.example.org" for w in words] + [
        x for hosts in host_lists.HOSTS.values() for h in hosts.split() for x in (h, f"www.{h}")]
    good = ["essex.example.org", "notpornhub.com", "alphabets.example.com", "trackers-of-deer.example.org"]
    df = spark.createDataFrame([(k, f"https://{h}/a") for k, h in enumerate(bad + good)], "page_id int, url string")
    got = {r.host: r.verdict for r in url_filter.filter_urls(df, rules={"example.net/": "block"}).collect()}
    assert got == dict.fromkeys(bad, "block") | dict.fromkeys(good, "allow")
