"""Models learned from the corpus, by held-out accuracy and plain recounts."""

from __future__ import annotations

import math
import random
import time
from collections import Counter

import numpy as np
from corpus import documents, odd_texts, prose

from quantfold.llm import class_ngrams, html_text, line_crf


def quality_rows(rng, count):
    """Made-up prose, and junk of shouting or stuttering lines between clean ones."""
    rows = []
    for k in range(count):
        lines = [prose(rng, rng.randint(3, 25)) + "." for _ in range(rng.randint(1, 8))]
        if good := k % 3 > 0:
            pass
        elif k % 2:
            lines[:2] = [(prose(rng, 20).upper() + "!! ") * 3]
        else:
            lines[:2] = [" ".join([prose(rng, 1)] * 30)]
        rows.append((k, "\n".join(lines), int(good)))
    return rows


def test_quality_of_held_out_texts(spark):
    rows = quality_rows(random.Random(1), 900)
    df = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    field = line_crf.learn_quality(df, df.filter("doc_id < 600").select("doc_id", "label"), sample=500)
    got = {r.doc_id: r.score for r in line_crf.score_quality(df, field).collect()}
    right = [(got[k] >= 0.7) == bool(label) for k, _, label in rows if k >= 600]
    assert np.mean(right) > 0.95
    odd, odd_rows = documents(spark, odd_texts())
    scores = [r.score for r in line_crf.score_quality(odd, field).collect()]
    assert len(scores) == len(odd_rows) and all(0 <= s <= 1 for s in scores)


def test_quality_without_labels(spark):
    df = spark.createDataFrame([(1, "a", None)], "doc_id bigint, text string, label int")
    assert line_crf.learn_quality(df, df.select("doc_id", "label")) is None
    assert [r.score for r in line_crf.score_quality(df, None).collect()] == [0.5]


def test_a_text_of_many_lines_stands_alone():
    sizes = [3] * 600 + [50_000, 40_000, 200_000, 0]
    groups = list(line_crf.side_by_side(sizes))
    assert sorted(k for some in groups for k in some) == list(range(len(sizes)))
    assert all(len(some) == 1 or len(some) * max(sizes[k] for k in some) <= line_crf.PADDED for some in groups)
    assert len(groups) <= 6


def test_marginals_match_all_label_sequences():
    rng = np.random.default_rng(2)
    field = line_crf.Field(rng.normal(size=3), rng.normal(size=(2, 2)))
    texts = [rng.normal(size=(n, 3)) for n in (4, 1, 6)]
    found, pairs = line_crf.marginals(field, texts)
    want_pairs = np.zeros((2, 2))
    for text, good in zip(texts, found, strict=True):
        weight, hits, moves = 0.0, np.zeros(len(text)), np.zeros((2, 2))
        for code in range(1 << len(text)):
            labels = [code >> k & 1 for k in range(len(text))]
            w = math.exp(sum(y * (x @ field.weights) for x, y in zip(text, labels, strict=True))
                         + sum(field.moves[a, b] for a, b in zip(labels, labels[1:])))
            weight += w
            hits += w * np.array(labels)
            for a, b in zip(labels, labels[1:]):
                moves[a, b] += w
        assert np.allclose(good, hits / weight)
        want_pairs += moves / weight
    assert np.allclose(pairs, want_pairs)


def test_language_model_counts_and_beats_word_frequencies(spark):
    rng = random.Random(3)
    tongues = [[prose(rng, 1) + str(t) for _ in range(60)] for t in range(3)]
    texts = [*odd_texts(), *[" ".join(rng.choices(tongues[k % 3], k=80)) for k in range(300)]]
    df, rows = documents(spark, texts)
    df = df.withColumn("held_out", df.doc_id % 5 == 1)
    got = {r.doc_id: r for r in class_ngrams.score_texts(df, seeds=50, classes=6).collect()}
    tokens = [(doc, [*(text or "").encode().lower().split(), b" "]) for doc, text, _ in rows]
    counts = Counter(w for doc, words in tokens if doc % 5 != 1 for w in words)
    total = sum(counts.values())
    for doc, words in tokens:
        row = got[doc]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(words), sum(counts[w] > 0 for w in words), total)
        assert abs(row.base_score - base) < 1e-6 * max(1, -base) and row.score < 0
    held = [r for r in got.values() if r.held_out and r.n_tokens == 81]
    assert np.mean([r.score - r.base_score for r in held]) > 80 * 0.3  # of log10(3) = 0.477 a word
    assert class_ngrams.score_texts(df.limit(0)).count() == 0


def test_any_word_moves_to_the_class_that_suits_it():
    rng = np.random.default_rng(7)
    group = np.array([0, *rng.integers(1, 3, 60)])
    pairs = np.where(group[:, None] != group, 5, 1)
    of = group.copy()
    of[40:50] = 3 - of[40:50]  # in the wrong class
    of[50:] = 3                # in none yet
    member = np.eye(4)[of]
    new = class_ngrams.best_classes((member.T @ pairs @ member)[:3, :3],
                                    np.hstack([pairs @ member, pairs.T @ member]).astype(np.float32), of)
    assert (new[1:] == group[1:]).all()


def test_places_and_numbers_survive_packing():
    for numbers in ([], [0], [3, 4, 260, 70_000], [255], [256, 257]):
        numbers = np.array(numbers, np.int64)
        assert class_ngrams.from_steps(class_ngrams.as_steps(numbers), len(numbers)).tolist() == numbers.tolist()
        assert class_ngrams.widened(class_ngrams.narrow(numbers), len(numbers)).tolist() == numbers.tolist()


def test_exchange_finds_words_used_alike():
    rng = np.random.default_rng(4)
    group = np.array([0, *rng.integers(1, 3, 40)])
    pairs = np.where(group[:, None] != group, 50.0, 1.0)
    of = class_ngrams.exchange(pairs, 3)
    assert len(set(zip(group, of, strict=True))) == 3


ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>"</p>"</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice">We use cookies here</div>
<article><h1>A  title</h1><p>First &amp; <b>bold</b>\n text of the story.<p>Second &lt;p&gt; here.<br>Same block.</p>
<div class="ad">Buy it</div><ul><li>One point</li></ul></article><aside>Also read this</aside>
<div id="comments"><p>So true, thank you for the many words of this long comment!</p></div>
<form>Name <input></form><footer>&copy; 2020 Somebody</footer></body></html>"""


def test_page_text_is_the_article(spark):
    want = "A title\n\nFirst & bold text of the story.\n\nSecond <p> here. Same block.\n\nOne point"
    bare = ARTICLE.replace("article", "div")
    pages = [ARTICLE] * 5 + [bare, None, "", "no markup,\n just text", "<p>open <b", "<", "<!-- never closed",
                             "<p>" * 20000, '<a href="' * 5000]
    df = spark.createDataFrame([(k, f"u{k}", p, "other") for k, p in enumerate(pages)],
                               "page_id bigint, url string, html string, text string")
    got = {r.page_id: r for r in html_text.extract_text(df).collect()}
    assert [got[k].text for k in range(9)] == [want] * 6 + ["", "", "no markup, just text"]
    assert all(r.n_chars == len(r.text) for r in got.values()) and len(got) == len(pages)
    assert html_text.extract_text(df.limit(0)).count() == 0


def test_adverts_in_articles_and_articles_that_are_teasers_lose_no_text():
    weights = html_text.Weights({}, {})
    story = "<p>" + "The story goes on for many words. " * 12 + "</p>"
    want = " ".join(["The story goes on for many words."] * 12)
    advert = "<div class='ad'><ul>" + "<li>Buy this very fine thing today" * 8 + "</ul></div>"
    page = f"<article><h1>Six words make up this headline</h1>{advert}{story}</article>"
    assert html_text.main_text(page, weights) == "Six words make up this headline\n\n" + want
    page = f"<div>{story}</div><article class='teaser'><p>Another post</p></article>"
    assert want in html_text.main_text(page, weights)


def test_names_of_the_whole_page_are_no_boilerplate():
    weights = html_text.Weights({}, {})
    want = html_text.main_text(ARTICLE, weights)
    assert want.startswith("A title")
    for names in ("has-sidebar", "comments-open", "no-sidebar", "sidebar"):
        assert html_text.main_text(ARTICLE.replace("<body>", f"<body class='{names}'>"), weights) == want
        wrapped = ARTICLE.replace("<body>", f"<body><div class='wrap {names}'>").replace("</body>", "</div></body>")
        assert html_text.main_text(wrapped, weights) == want


def test_formulas_are_text():
    page = ("<article><p>" + "Many words explain the formula. " * 5
            + "<math><mi>e</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></math> holds.</p></article>")
    assert html_text.main_text(page, html_text.Weights({}, {})).endswith("the formula. e=mc2 holds.")


def test_region_is_the_best_of_all():
    rng = random.Random(8)
    for _ in range(300):
        scores = [float(rng.randint(-4, 4)) for _ in range(rng.randint(0, 14))]
        sums = {(i, j): sum(scores[i:j]) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)}
        best = max([0.0, *sums.values()])
        region = html_text.best_region(scores)
        assert sum(scores[k] for k in region) == best and bool(region) == (best > 0)


def test_deep_pages_take_time_in_proportion():
    def seconds(depth):
        page = "".join(f"<div class='c{k}'>word " for k in range(depth)) + "</section></div>" * depth
        start = time.process_time()
        html_text.main_text(page, html_text.Weights({}, {}))
        return time.process_time() - start

    seconds(2000)
    assert min(seconds(32000) for _ in range(2)) < 40 * min(seconds(2000) for _ in range(3))  # 16 times as deep
