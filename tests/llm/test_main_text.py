"""Main text of web pages: reading markup, the field's arithmetic, and accuracy on pages it has not seen.

All pages are made up.
"""

from __future__ import annotations

import itertools
import math
import time

import numpy as np
import pytest

from agriquote.llm import main_text as extractor


@pytest.fixture(scope="module")
def labeller():
    return extractor.default_labeller()


def texts(html):
    return [b.text for b in extractor.page_blocks(html)]


@pytest.mark.parametrize("html, blocks", [
    (None, []), ("", []), (" \n ", []), ("plain", ["plain"]), ("a &lt; b &amp c&nbsp;&#233;", ["a < b & c é"]),
    ("<p>one<p>two <b>bold</b>\n\ttext<br>more</p>three", ["one", "two bold text more", "three"]),
    ("<script>var x = '<p>no</p>';</script><style>p{}</style><title>no</title>yes<!-- <p>no -->", ["yes"]),
    ("<ul><li>a<ul><li>b</ul><li>c</ul>d", ["a", "b", "c", "d"]),
    ("<table><tr><td>a<td>b<tr><th>c</table>", ["a", "b", "c"]),
    ("1 < 2 <p title='a > b'>x</P >y", ["1 < 2", "x", "y"]),
    ("kept<p class=\"lost", ["kept"]), ("kept<script>lost", ["kept"]), ("kept<!-- lost", ["kept"]),
    ("</div></p>a<![x[b]]><?c?>d", ["ad"]),
])
def test_blocks(html, blocks):
    assert texts(html) == blocks


@pytest.mark.parametrize("piece", ["<", '<a "', "<a b='", "<div>", "<li>a", "<!--", "&", "</p>x", "<b><p>"])
def test_broken_markup_takes_time_in_proportion(piece):
    start = time.monotonic()
    extractor.page_blocks(piece * 50_000)
    assert time.monotonic() - start < 20


def score(labels, gains, start, steps):
    return (start[labels[0]] + sum(g for g, label in zip(gains, labels) if label)
            + sum(steps[a][b] for a, b in itertools.pairwise(labels)))


def test_viterbi_and_probabilities_match_all_labellings():
    rng = np.random.default_rng(3)
    for n in (1, 2, 7):
        gains, start, steps = rng.normal(0, 2, n), rng.normal(0, 1, 2), rng.normal(0, 1, (2, 2))
        every = {labels: score(labels, gains, start, steps) for labels in itertools.product((0, 1), repeat=n)}
        field = extractor.BlockLabeller({str(i): g for i, g in enumerate(gains.tolist())}, start.tolist(), steps.tolist())
        assert tuple(map(int, field.label([extractor.Block("", {str(i)}) for i in range(n)]))) == max(every, key=every.get)
        total = sum(map(math.exp, every.values()))
        each, pairs = extractor._expected(gains, start, steps)
        assert np.allclose(each[:, 1], [sum(math.exp(s) for labels, s in every.items() if labels[i]) / total for i in range(n)])
        both = sum(math.exp(s) * sum(p == (1, 1) for p in itertools.pairwise(labels)) for labels, s in every.items()) / total
        assert math.isclose(pairs[1, 1], both, abs_tol=1e-12)


def test_accuracy_on_layouts_left_out_of_training():
    """Each layout is labelled by a field that never saw it."""
    pages = [extractor.labelled_blocks(page) for page in extractor.filled_layouts(8)]
    layouts = len(extractor.filled_layouts(1))
    right = total = 0
    for part in range(4):
        field = extractor.train_labeller([p for i, p in enumerate(pages) if i % layouts % 4 != part])
        for blocks, labels in (p for i, p in enumerate(pages) if i % layouts % 4 == part):
            found = field.label([extractor.Block(b.text, b.traits & field.gains.keys()) for b in blocks])
            right, total = right + sum(a == b for a, b in zip(found, labels)), total + len(labels)
    assert right / total > 0.85


PAGE = """<!DOCTYPE html><html><head><title>Harvest</title><script>var t="</p>";</script></head><body class="home ads">
<div class="cookie-consent">We use cookies to count our readers and to show them what they like.</div>
<header><a href="/">Farm News</a></header><nav><ul><li><a href="/a">Crops</a><li><a href="/b">Weather</a></ul></nav>
<article><h1>Oats &amp; barley come in early</h1><p>The harvest began two weeks early this year, and farmers in the valley
expect good yields after a mild spring.<p>Really.<div class="ad">Buy a new tractor today and save.</div>
<p>Prices fell slightly at the start of the week, which traders had expected for some time.</p></article>
<section id="comments"><p>I have never seen such a harvest in all my years on this farm, thank you for the report.</p></section>
<aside class="sidebar"><p>Our weekly letter tells you what happens on the markets.</p></aside>
<form><label>Your mail</label></form><footer>&copy; Farm News</footer></body></html>"""


def test_an_article_without_what_surrounds_it(labeller):
    assert extractor.main_text(PAGE, labeller) == "\n\n".join([
        "Oats & barley come in early",
        "The harvest began two weeks early this year, and farmers in the valley expect good yields after a mild spring.",
        "Really.", "Prices fell slightly at the start of the week, which traders had expected for some time."])


def test_every_page_gives_a_row(spark, labeller):
    rows = [(1, "u", PAGE, "x", 9), (2, None, None, None, None), (3, "v", "", "x", 9), (4, "u", PAGE, "x", 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    out = {r.page_id: r for r in extractor.extract_main_text(pages, labeller).collect()}
    assert [(i, out[i].url, out[i].n_chars) for i in sorted(out)] == [
        (1, "u", len(out[1].text)), (2, None, 0), (3, "v", 0), (4, "u", out[1].n_chars)]
    assert out[2].text == "" and out[4].text == out[1].text
    assert extractor.extract_main_text(pages.where("false"), labeller).isEmpty()
