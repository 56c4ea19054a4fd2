"""The main text of web pages. All pages are made up for the tests."""

from itertools import product

import numpy as np

from salesmart.llm import main_text, page_trees
from salesmart.llm.labelled_pages import labelled_pages
from salesmart.llm.main_text import extract_main_text

BLOG = """<!doctype html><html><head><title>No text</title><script>var a = "</p><p>never";</script></head><body>
<header class="site-header"><a href="/">My site</a></header><div id="cookie-notice">We use cookies to improve this site. <a>Fine</a></div>
<main><article class="post"><h1>How to bake&nbsp;bread</h1><p>Flour &amp; water,<br>
 then <b>salt</b>. It takes <a href="/t">some time</a>.<p>Yes.<!-- <p>no</p> --><div class="sponsored">Buy our flour now, it is the best flour.</div>
<ul><li>Flour<li>Water</ul></article><section class="comments"><p>I tried this and it was great, thanks a lot.</p>
<form><label>Name</label><textarea>Write <p> here</textarea></form></section></main>
<footer>Proudly made by hand. <a href="/terms">Terms</a></footer></body></html>"""
BLOG_TEXT = "How to bake bread\nFlour & water, then salt. It takes some time.\nYes.\nFlour\nWater"


def test_main_text_of_a_blog(spark):
    pages = [None, "", "<p", BLOG, BLOG, "<nav><a href=/>Home</a></nav>"]
    table = spark.createDataFrame([(i or None, page, 5, "u") for i, page in enumerate(pages)], "page_id long, html string, text int, url string")
    found = extract_main_text(table)
    assert found.columns == ["page_id", "html", "url", "text"]
    texts = {row.page_id: row.text for row in found.collect()}
    assert texts == {None: "", 1: "", 2: "", 3: BLOG_TEXT, 4: BLOG_TEXT, 5: ""}
    assert extract_main_text(table.limit(0)).count() == 0


def test_unseen_layouts_are_told_apart():
    pages = labelled_pages(300, seed=5)
    right = total = 0
    for text, tree in zip(main_text.main_texts(pages, main_text.common_layouts()), map(page_trees.read_page, pages), strict=True):
        blocks = [(x, label) for x, label in zip(tree.texts, tree.labels, strict=True) if x]
        kept = set(text.split("\n"))
        right += sum((x in kept) == label for x, label in blocks)
        total += len(blocks)
    assert right > 0.97 * total


def test_chances_equal_a_sum_over_all_labellings():
    page = "<div class=x><p>One two.</p><ul><li>a</ul></div><p>Three</p>"
    known = main_text.forest([page_trees.read_page(page)])
    draw = np.random.default_rng(1)
    model = main_text.MainTextModel(draw.normal(size=page_trees.PLACES + main_text.SHAPES), draw.normal(size=(2, 2, 2)))
    own = np.add.reduceat(model.names[known.cues], known.starts)
    total, marked = 0.0, np.zeros(len(own))
    for labels in product([0, 1], repeat=len(own)):
        weight = own @ labels
        for node, parent in enumerate(known.parents):
            if parent >= 0:
                weight += model.bonds[int(known.leaves[node]), labels[parent], labels[node]]
        total += np.exp(weight)
        marked += np.exp(weight) * np.array(labels)
    assert np.allclose(model.chances(known)[0], marked / total)


def test_deep_and_long_pages():
    deep = "<div class=post>" * 20_000 + "<p>Text.</p>"
    assert main_text.main_texts([deep, "<p>" + "word " * 300_000 + "</p>"], main_text.common_layouts())[0] in ("", "Text.")
