"""Main text of small made-up pages; the random field's results against all labellings."""

from __future__ import annotations

from itertools import product

import pytest

from eventflow.llm.page_text import Chain, known_labels, main_texts, page_blocks, trained_chain

MENU = "<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>"
BODIES = ["<p>One long sentence, with a comma.</p><p>Another one follows it.</p>", "<p>Short.<p>Then the rest of it all.", "<h2>Title</h2><ul><li>First thing<li>Second thing</ul>"]
LINES = ["One long sentence, with a comma.\nAnother one follows it.", "Short.\nThen the rest of it all.", "Title\nFirst thing\nSecond thing"]
LABELLED = [
    (f"<body>{MENU}<article>{body}</article>{after}</body>", text)
    for body, text in zip(BODIES, LINES, strict=True)
    for after in ("<footer>&copy; us</footer>", "<aside><p>Buy this thing now.</p></aside>", "<div class='comments'><p>I read it all, and liked it.</p></div>", "")
]


def texts(html: str) -> list[str]:
    return [text for text, _ in page_blocks(html)]


def test_blocks_of_odd_pages():
    assert texts("") == texts(" \n ") == texts("<p></p><!-- x --><script>var a='</p>x';</script><style>p{}</style>") == []
    assert texts("no tags &amp; &lt;b&gt; &copy") == ["no tags & <b> ©"]
    assert texts("<p> a\n\tb <b>c</b>d<br>e<P>f</p>g") == ["a b cd e", "f", "g"]
    assert texts("<p title=\"a > b\" class='x>y'>in</p><p title=it's>it's") == ["in", "it's"]
    assert texts("1 < 2 <3 and a<b") == ["1 < 2 <3 and a"]  # the last is a tag that never ends
    assert texts("<p>before<!-- never closed <p>after") == ["before"]
    assert texts("<SCRIPT>x</Script ><title>t</title><p>y</p><script>never closed <p>z") == ["y"]
    assert texts("<td>a<td>b<tr><td>c</div></p>d") == ["a", "b", "c", "d"]
    assert texts("<div>" * 5000 + "deep" + "</div>" * 5000 + "x" * 300_000) == ["deep", "x" * 300_000]
    assert texts("a  b&nbsp;c") == ["a  b c"]


def test_features_come_from_open_elements():
    (_, first), (_, second), (_, third) = page_blocks('<div class="siteMenu x-y"><p>one</div><p><a href=/>two</a> or more<li id=a>three')
    assert {"in:div", "named:site", "named:menu", "named:x", "named:y", "in:p", "parent:p"} <= set(first)
    assert "in:div" not in second and "linked:1" in second and {"in:li", "named:a"} <= set(third) and "in:p" not in third


def test_best_labels_of_all():
    chain = Chain({"a": 1.5, "b": -2.0, "c": 0.3, "d": -0.4}, [[0.5, -0.7], [-0.9, 0.8]])
    for features in product("abcd", repeat=5):
        blocks = [("", [f]) for f in features]
        score = lambda labels, features=features: sum(chain.features[f] for f, y in zip(features, labels, strict=True) if y) + sum(chain.after[y][z] for y, z in zip(labels, labels[1:], strict=False))
        assert score(chain.labels(blocks)) == pytest.approx(max(map(score, product((0, 1), repeat=5))))
    assert chain.labels([]) == []


def test_training_tells_main_text_apart():
    chain = trained_chain(LABELLED)
    for html, text in LABELLED:
        blocks = page_blocks(html)
        assert chain.labels(blocks) == known_labels(blocks, text)
    assert trained_chain([]).labels(page_blocks("<p>x</p>")) == [0]


def test_pages_of_a_table(spark):
    new = f"<html>{MENU}<article><h2>New  title</h2><p>Words &amp; more\nwords.</p></article><footer>&copy; them</footer>"
    rows = [(1, new, "clash"), (1, new, None), (2, None, ""), (3, "", ""), (4, MENU, ""), (None, new, "")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string").repartition(3)
    labelled = spark.createDataFrame(LABELLED, "html string, text string")
    found = sorted((r.page_id or 0, r.text) for r in main_texts(pages, labelled).collect())
    text = "New title\nWords & more words."
    assert found == [(0, text), (1, text), (1, text), (2, ""), (3, ""), (4, "")]
    assert main_texts(pages.limit(0), labelled).count() == 0
    assert {r.text for r in main_texts(pages, labelled.limit(0)).collect()} == {""}
