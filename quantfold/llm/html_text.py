"""Main text of web pages as a maximum-scoring subsequence.

A page is read as a run of words and tags.  Words score positive, tags
negative, and one linear scan finds the contiguous region with the highest
sum: the article.  The weights come from labelled pages, those that mark
their main text up as ``article`` or ``main``: a tag costs more the more it
is used around the article rather than in it, and class names that hold no
article text mark boilerplate.  Boilerplate inside the region is left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import map_texts

# Elements whose content is never text of the page.
SILENT = "script style noscript template svg annotation head title textarea select button iframe object canvas video audio"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({SILENT.replace(' ', '|')})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^>]*>", re.S | re.I)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr input nobr "
                   # formulas
                   "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom "
                   "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
                   "munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
MAIN = frozenset(["article", "main"])

# Before any page is seen, these elements and words in class names mean boilerplate.
BOILERPLATE = frozenset(
    "nav aside footer form menu dialog header sidebar comment comments disqus replies respond ad ads advert adverts "
    "advertisement advertising sponsor sponsored banner promo promotion cookie cookies consent notice notices alert "
    "gdpr newsletter subscribe signup login share sharing social related recommended breadcrumb breadcrumbs "
    "navigation navbar topbar masthead pagination pager popup modal widget toolbar copyright skip complementary "
    "contentinfo".split())
# Names that start so say what the page has elsewhere, not what the element is: has-sidebar, no-comments.
REMARKS = frozenset("has no not with without is".split())
WRAPPER = 0.9  # an element with this share of the page's words is the page, whatever it is called
SLOTS = 4096  # class names are hashed to this many slots, so the weights stay small


class Block(NamedTuple):
    text: str
    words: int
    inside: bool  # below an article or main element
    holder: int   # the element around it


class Page(NamedTuple):
    """Tags and text blocks in order, and the elements as a tree; element 0 holds the page."""

    items: list[str | Block]
    names: list[frozenset]  # by element: its class names, and its tag if that tells its role
    parents: list[int]

    def blocks(self) -> list[Block]:
        return [x for x in self.items if isinstance(x, Block)]

    def words_below(self, inside: bool | None = None) -> list[int]:
        """Words in each element, of blocks inside or outside main elements if asked."""
        words = [0] * len(self.parents)
        for block in self.blocks():
            if inside is None or block.inside == inside:
                words[block.holder] += block.words
        for element in range(len(words) - 1, 0, -1):
            words[self.parents[element]] += words[element]
        return words

    def below(self, judge: Callable[[frozenset], bool]) -> list[bool]:
        """Whether each element, or one around it, is boilerplate by its names."""
        words = self.words_below()
        found = [False] * len(words)
        for element in range(1, len(words)):
            found[element] = found[self.parents[element]] or (
                words[element] < WRAPPER * words[0] and judge(self.names[element]))
        return found


def names_of(tag: str, attributes: str) -> frozenset:
    names = {tag} if tag in BOILERPLATE else set()
    if tag not in ("html", "body"):  # their classes describe the whole page
        for value in NAMES.findall(attributes):
            for name in value.strip("\"'").lower().split():
                parts = re.split(r"[^a-z0-9]+", name)
                if parts[0] not in REMARKS:
                    names.update(parts)
    return frozenset(names - {""})


def read_page(page: str) -> Page:
    """The tags and text blocks of a page, in order, and what is around them."""
    out = Page([], [frozenset()], [-1])
    stack: list[tuple[str, int]] = [("", 0)]
    opened: Counter = Counter()  # open elements by tag
    text: list[str] = []

    def close_block():
        words = html.unescape("".join(text)).split()
        text.clear()
        if words:
            inside = any(opened[tag] for tag in MAIN)
            out.items.append(Block(" ".join(words), len(words), inside, stack[-1][1]))

    at = 0
    for found in TOKEN.finditer(page):
        text.append(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag or tag in INLINE:
            if tag in ("br", "img"):
                text.append(" ")
            if tag:
                out.items.append(tag)
            continue
        close_block()
        out.items.append(tag)
        if found[2]:
            while opened[tag]:  # what is still open inside ends here too
                last = stack.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
        elif tag not in VOID and not found[4].endswith("/"):
            if tag in ("p", "li") and stack[-1][0] == tag:
                stack.pop()  # these end where the next one begins
                opened[tag] -= 1
            names = names_of(tag, found[4])
            # The header of an article holds its headline.
            if tag == "header" and any(opened[t] for t in MAIN):
                names -= {"header"}
            out.names.append(names)
            out.parents.append(stack[-1][1])
            stack.append((tag, len(out.names) - 1))
            opened[tag] += 1
    text.append(page[at:])
    close_block()
    return out


def declares_main(blocks: list[Block]) -> bool:
    """Whether article or main elements hold most of the words; some pages use them for comments or teasers."""
    return 2 * sum(x.words for x in blocks if x.inside) > sum(x.words for x in blocks)


def slot(kind: str, name: str) -> int:
    return xxhash.xxh32_intdigest(kind + name) % SLOTS


class Weights(NamedTuple):
    """What tags cost, and how strongly names speak for article text, by slot."""

    tags: dict[int, float]
    names: dict[int, float]


def learn_weights(pages: DataFrame) -> Weights:
    """Count tags and words in and around the main text of all labelled pages."""

    def run(batches):
        counts: Counter = Counter()
        for batch in batches:
            for html_page in batch["html"]:
                page = read_page(html_page.as_py())
                known = page.below(lambda names: not names.isdisjoint(BOILERPLATE))
                if not declares_main([x for x in page.blocks() if not known[x.holder]]):
                    continue
                for inside in (True, False):
                    words = page.words_below(inside)
                    counts[-1, inside] += words[0]
                    for element, names in enumerate(page.names):
                        for name in names:
                            counts[slot("name ", name), inside] += words[element]
                for k, item in enumerate(page.items):
                    if not isinstance(item, Block):  # a tag belongs to the block it opens
                        ahead = next((x for x in page.items[k:k + 4] if isinstance(x, Block)), None)
                        if ahead and not known[ahead.holder]:
                            counts[slot("tag ", item), ahead.inside] += 1
        yield {"slot": [s for s, _ in counts], "inside": [i for _, i in counts],
               "n": list(counts.values())}

    texts = pages.select(F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = (map_texts(texts, run, "slot int, inside boolean, n bigint")
            .groupBy("slot").agg(F.sum(F.when(F.col("inside"), F.col("n"))).alias("inside"),
                                 F.sum(F.when(~F.col("inside"), F.col("n"))).alias("outside")).collect())
    counts = {row["slot"]: (row["inside"] or 0, row["outside"] or 0) for row in rows}
    words_in, words_out = counts.pop(-1, (0, 0))
    # Tags per word around the article against tags per word in it.
    tags = {s: min(4.0, max(0.1, math.log((b + 1) / (words_out + 1) * (words_in + 1) / (a + 1)) / 2))
            for s, (a, b) in counts.items()}
    return Weights(tags, {s: math.log((a + 20) / (b + 20)) for s, (a, b) in counts.items()})


def best_region(scores: list[float]) -> range:
    """The run of places with the highest sum, if any sum is positive; the first of equal ones."""
    best = total = 0.0
    start, region = 0, range(0)
    for k, score in enumerate(scores):
        total += score
        if total <= 0:
            total, start = 0.0, k + 1
        elif total > best:
            best, region = total, range(start, k + 1)
    return region


def main_text(page: str, weights: Weights) -> str:
    """The blocks of the best region, joined by an empty line."""
    read = read_page(page)
    items = read.items
    known = read.below(lambda names: any(
        weights.names.get(slot("name ", n), 0.0) - 3.0 * (n in BOILERPLATE) < -1.5 for n in names))
    junk = {k for k, x in enumerate(items) if isinstance(x, Block) and known[x.holder]}
    free = set()  # boilerplate in the main element and its tags: left out, but no end of the article
    if declares_main([x for k, x in enumerate(items) if isinstance(x, Block) and k not in junk]):
        skipped = False
        for k in range(len(items) - 1, -1, -1):
            if isinstance(items[k], Block):
                skipped = k in junk and items[k].inside
                if not items[k].inside:
                    junk.add(k)
            if skipped:
                free.add(k)

    def score(k: int) -> float:
        if k in free:
            return 0.0
        if isinstance(items[k], Block):
            return items[k].words * (-0.3 if k in junk else 1.0)
        return -0.3 * weights.tags.get(slot("tag ", items[k]), 1.0)

    region = best_region([score(k) for k in range(len(items))])
    return "\n\n".join(items[k].text for k in region
                       if isinstance(items[k], Block) and k not in junk)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    White space inside a block becomes one space, blocks are joined by two
    newlines.  A NULL page, or one without text, gives the empty string; a
    page without markup is one block.
    """
    weights = learn_weights(pages)

    def run(batches):
        for batch in batches:
            texts = [main_text(page.as_py(), weights) for page in batch["html"]]
            yield {"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                   "n_chars": [len(text) for text in texts]}

    return map_texts(pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"),
                                  F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")),
                     run, "page_id bigint, url string, text string, n_chars bigint")
