"""Main text of made-up pages, and exact marginals against all assignments."""

from itertools import product

import numpy as np
import pytest

from clinstream.llm.html_extract import extract_main_text, fit_page_model, main_text, main_text_chances, node_features, parse_page
from clinstream.llm.labelled_pages import labelled_pages

PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{{}}</style><script>var a = "<p>no</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/b">About us</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<{0}><h1>The   title &copy; 1</h1><p><b>First &lt;b&gt; words.<br><p>Second
paragraph&nbsp;here, longer than the first one.</p><ul><li>One item<li>Another item</ul></{1}>
<section class="comments"><h3>Comments</h3><p>Great article, I liked to read it a lot!</p></section>
<aside class="sidebar"><p>Popular now</p></aside><form><p>Sign up for news</p></form><footer>&copy; 2024 Someone</footer>"""
TEXT = "The title © 1 First <b> words. Second paragraph here, longer than the first one. One item Another item"


@pytest.fixture(scope="module")
def model():
    return fit_page_model(labelled_pages())


@pytest.mark.parametrize("part", [("article", "article"), ("main", "main"), ('div class="content"', "div")])
def test_main_text(model, part):
    assert main_text(PAGE.format(*part), model) == TEXT


def test_held_out_pages(model):
    right = total = 0
    for html in labelled_pages(100, seed=99):
        page = parse_page(html)
        state = []
        for n in page.nodes:
            state.append(int(n.label) if n.label in ("0", "1") else state[n.parent] if n.parent >= 0 else 0)
        chances = main_text_chances(page.nodes, model)
        right += sum((chances[k] > 0.5) == state[k] for k, _ in page.blocks)
        total += len(page.blocks)
    assert right / total > 0.97


def test_marginals_are_exact(model):
    nodes = parse_page("<div><p>one two</p><ul><li>a<li>b</ul></div><nav><a>x</a></nav><p>y").nodes
    yes = 1 / (1 + np.exp(-node_features(nodes) @ model.weights))
    total, marginal = 0.0, np.zeros(len(nodes))
    for state in product((0, 1), repeat=len(nodes)):
        p = np.prod([y if s else 1 - y for s, y in zip(state, yes)])
        p *= np.prod([np.exp(model.agreement[state[n.parent], s]) for n, s in zip(nodes[1:], state[1:])])
        total += p
        marginal += p * np.array(state)
    assert np.allclose(marginal / total, main_text_chances(nodes, model))


def test_odd_pages(spark, model):
    pages = [None, "", "   ", "plain text", "<", "<p", "</div></p>", "<div>" * 3000 + "deep", "<article><p>" + "word " * 200_000]
    rows = spark.createDataFrame([(i, h, "old") for i, h in enumerate(pages)], "page_id int, html string, text string")
    found = {r.page_id: r.text for r in extract_main_text(rows, model).collect()}
    assert [found[i] for i in range(3)] == [""] * 3 and len(found) == len(pages)
    assert len(found[8]) == 999_999
    assert extract_main_text(rows.limit(0), model).collect() == []
