"""Main text of pages: parsing, the network's slopes, and whole pages in several layouts."""

import random
import re

import numpy as np
import pytest

from sentinela.llm import block_labeller as labeller
from sentinela.llm import html_text
from sentinela.llm.html_blocks import blocks
from tests.llm.corpora import sentence
from tests.llm.layouts import LAYOUTS

LAYOUT = (
    '<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head><body>'
    '<nav><ul><li><a href="/a">{0}</a></li><li><a href="/b">{1}</a></li></ul></nav><!-- <p>no</p> -->'
    '<div class="ad">{2}</div><article><h1>{3}</h1><p><b>{4}<br>{5}<p>{6} &amp; &eacute;&#33;</p></article>'
    '<aside><p>{7}</p></aside><footer>&copy; {8}</footer>'
)


def test_blocks_of_a_broken_page():
    found = blocks("<div id='Main'><p>a\n <b>b</b>&nbsp;&lt;i&gt;<p title='x>y'>c<br/>d</div> e <a href=x>link</a><!-- open <p>f")
    assert [b.text for b in found] == ["a b <i>", "c d", "e link"]
    assert found[0].path == ("div", ".main", "p") and found[2].path == () and found[2].linked == 4
    assert blocks("") == [] and [b.text for b in blocks("1 < 2 > 0")] == ["1 < 2 > 0"]


def test_elements_without_an_end_tag_hide_no_text_after_them():
    def texts(html):
        return [b.text for b in blocks(html)]

    article = "<article><p>One</p><p>Two</p></article>"
    for before in (
        '<datalist id="towns"><option value="A"><option value="B">B</datalist>',
        '<svg class="icon" viewBox="0 0 9 9"/>',
        '<svg class="icon">',
        "<select><option>A<option>B",
        "<div><option>A<option><b>B</b></div>",
        "<option>A<hr>",
        '<iframe src="a"/>',
        "<noscript>",
    ):
        assert texts(before + article) == ["One", "Two"]
        later = "<select><option>C</option></select><svg><text>C</text></svg><iframe>C</iframe><noscript>C</noscript>"
        assert texts(before + article + later) == ["One", "Two"]
    assert texts("<svg>a<svg/>b<svg>c</svg>d</svg>One<template>a<template>b</template>c</template> two") == ["One two"]
    assert texts("<span><option>A</span>One<option>B <i>b</i></option> two") == ["One two"]
    assert texts("<p>One</p><script>var a = 1; <p>no</p>") == ["One"]


def test_slopes_equal_small_differences():
    rng = np.random.default_rng(2)
    model = labeller.Labeller.new(rng)
    pages = [rng.normal(size=(n, labeller.WIDTH)).astype(np.float32) for n in (5, 2, 7)]
    labels = [rng.random(len(p)) > 0.5 for p in pages]

    def loss():
        x, real = labeller.padded(pages)
        states = np.concatenate([model.forward.run(x, real)[0], model.backward.run(x[::-1], real[::-1])[0][::-1]], 2)
        chance = 1 / (1 + np.exp(-(states @ model.out + model.base).astype(float)))
        off = [np.log(np.where(w, chance[: len(w), n], 1 - chance[: len(w), n])).sum() for n, w in enumerate(labels)]
        return -sum(off) / sum(map(len, pages))

    for weight, slope in zip(model.weights(), model.learn_step(pages, labels)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weight[at] += 0.01
        high = loss()
        weight[at] -= 0.02
        assert abs((high - loss()) / 0.02 - slope[at]) < 0.02 * abs(slope[at]) + 1e-4
        weight[at] += 0.01


def test_articles_of_whole_pages(spark):
    rng = random.Random(1)
    rows, wanted = [(900, None, None), (901, "u", ""), (902, "u", "<nav>x</nav>")], {900: "", 901: "", 902: ""}
    for n in range(60):
        parts = [sentence(rng, k) for k in (1, 2, 6, 7, 30, 20, 40, 15, 5)]
        rows.append((n, f"http://test.example/{n}", LAYOUT.format(*parts)))
        wanted[n] = f"{parts[3]}\n{parts[4]} {parts[5]}\n{parts[6]} & é!"
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = html_text.main_text(pages, html_text.learn(pages)).collect()
    assert {r.page_id: r.text for r in found} == wanted
    assert all(r.n_chars == len(r.text) for r in found) and len(found) == len(rows)


TEXTS = [sentence(random.Random(n), 10 + n % 50).capitalize() + "." for n in range(300)]
SHORT = [sentence(random.Random(n), 1 + n % 6) for n in range(300)]


@pytest.fixture(scope="module")
def model():
    rng = random.Random(3)
    pools = (SHORT, SHORT, SHORT, SHORT, TEXTS, TEXTS, TEXTS, TEXTS, SHORT)
    return labeller.train([blocks(LAYOUT.format(*map(rng.choice, pools))) for _ in range(200)])


def test_composed_layouts_are_told_apart(model):
    rng = random.Random(77)
    pages = [labeller.composed_page(rng, TEXTS, SHORT) for _ in range(200)]
    found = model.label([labeller.vectors(p) for p, _ in pages])
    wrong = sum((a != b).sum() for a, (_, b) in zip(found, pages))
    assert wrong < 0.03 * sum(len(p) for p, _ in pages)


@pytest.mark.parametrize("name", LAYOUTS)
def test_layouts_that_training_does_not_compose(model, name):
    rng, right = random.Random(name), 0
    for _ in range(100):
        # Each text carries a mark that says whether it belongs to the article.
        def text(marker):
            pool = {"{": TEXTS, "|": rng.choice([TEXTS, SHORT])}.get(marker[0][0], SHORT)
            return rng.choice(pool) + ("\x01" if marker[0][0] in "{[" else "\x02")

        page = blocks("<html><body>" + re.sub(r"[{\[(|]\d[}\])|]", text, LAYOUTS[name]))
        wanted = ["\x01" in b.text for b in page]
        plain = [re.sub("[\x01\x02]", "", b.text) for b in page]
        page = [labeller.Block(t, b.path, min(b.linked, len(t))) for t, b in zip(plain, page)]
        right += model.label([labeller.vectors(page)])[0].tolist() == wanted
    assert right >= 98, right


def test_markup_errors_lose_no_text():
    for html, text in (
        ("<!-->One", "One"),
        ("<!--->One<!-- a --!> two", "One two"),
        ("One<!-- a > b -- > c", "One"),
        ('<p class="a"">One</p>', "One"),
        ("<a href=/it's>One</a> isn't", "One isn't"),
        ('<a href=/a?b="x>One</a> "two"', 'One "two"'),
        ("<p title='x>y' class>One<p title=\"a", "One"),
        ("</ x>One</><script>a</script x> two<?php 1 ?>", "One two"),
        ("<p title = \"a > b\">One", "One"),
    ):
        assert [b.text for b in blocks(html)] == [text], html


def test_repeated_ids_other_columns_and_a_very_long_page(spark):
    schema = "page_id bigint, url string, html string, text string, n_chars string"
    long = "".join(f"<p>{t}</p>" for t in TEXTS * 60)
    rows = [(1, "a", "<article><p>One.</p></article>", "x", "y"), (1, "a", "<article><p>Two.</p></article>", "x", "y"), (None, None, f"<article>{long}</article>", None, None)]
    pages = spark.createDataFrame(rows, schema)
    found = html_text.main_text(pages, labeller.Labeller.new(np.random.default_rng(0)))
    assert found.columns == ["page_id", "url", "text", "n_chars"] and sorted(str(r.page_id) for r in found.collect()) == ["1", "1", "None"]


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert html_text.main_text(pages, html_text.learn(pages)).count() == 0
