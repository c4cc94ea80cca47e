import itertools
import re

import numpy as np
import pytest

from lakemend.llm.html_text import PageTree, choose_nodes, extract_main_text, page_model
from lakemend.llm.page_layouts import PageMaker

# A made-up page with unclosed elements, a script that holds a tag, and a reader comment.
PAGE = """<html><head><title>No</title><script>var a="</p><p>no";</script></head><body>
<nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav><div class="cookie-notice">We use cookies, all right.</div>
<article><h1>Tom &amp; Ann</h1><p>First <b>bold</b>\n  words&#33; They go on for a while, as an article does.<br><p>Second &lt;p&gt; text, which also is a sentence of some length.</article>
<div id="comments"><div class="comment"><p>Great read, thanks a lot for it.</p></div></div><footer>&copy; Site</footer></body></html>"""
TEXT = "Tom & Ann First bold words! They go on for a while, as an article does. Second <p> text, which also is a sentence of some length."


def test_choice_is_consistent_and_best():
    parent = [-1, 0, 0, 1, 1, 2]
    rng = np.random.default_rng(1)
    for _ in range(50):
        odds = rng.normal(0, 2, len(parent))
        allowed = [c for c in itertools.product((0, 1), repeat=6) if all(p < 0 or c[p] >= c[i] for i, p in enumerate(parent))]
        assert odds @ choose_nodes(parent, odds) == pytest.approx(max(odds @ np.array(c) for c in allowed))


def test_page(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<div>" * 3000 + "x"), (5, PAGE)]
    df = spark.createDataFrame(rows, "page_id int, html string").selectExpr("page_id", "html", "1 as text", "page_id as tag")
    got = {r.page_id: r.text for r in extract_main_text(df).collect()}
    assert got[1] == got[5] == TEXT
    assert got[2] == got[3] == ""
    assert extract_main_text(df.limit(0)).collect() == []


@pytest.mark.parametrize("options", ["<datalist id=towns><option value=a><option value=b>Bonn</datalist>", "<select><option>a<option>b</select>"])
def test_options_without_end_tags(options):
    assert page_model().extract([PAGE.replace("<article>", options + "<article>")]) == [TEXT]


@pytest.mark.parametrize(("added", "shown"), [
    ("<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>", "x=2"),
    ('<span class="advert">Buy <span>now</span>, and save</span>', ""),
    ('<span class="advert">Buy <b>now</b>', ""),
    ("<svg><svg><text>a</text></svg><text>b</text></svg>", ""),
    ("<span class='badge'>loads</span>", "loads"),
])
def test_elements_inside_a_paragraph(added, shown):
    page = PAGE.replace("as an article does.", f"as an article does.{added}").replace("<br><p>", "</p><p>")
    assert page_model().extract([page]) == [TEXT.replace("as an article does.", f"as an article does.{shown}")]


def test_comment_without_an_end():
    assert page_model().extract([PAGE.replace("</article>", "</article><!-- <p>Left out, <b>all of it</b>")]) == [TEXT]


def test_names_after_a_long_class_list():
    tree = PageTree(f'<div class="{"mt-4 flex " * 300}" id="comments">x</div>')
    assert tree.words[1][-1] == "comments"


def test_unseen_layouts():
    maker = PageMaker(77)
    pages = [maker.page() for _ in range(200)]
    wanted = sum(len(re.findall("m", re.sub(r"<[^>]*>", "", p))) for p in pages)
    found = "".join(page_model().extract(pages))
    assert found.count("m") > 0.97 * wanted
    assert found.count("x") < 0.01 * wanted
