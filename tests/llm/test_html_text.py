"""Main text of made-up pages, written so that every page's article is known."""

from __future__ import annotations

import random

import pytest

from driftwood.llm import html_text

SCHEMA = "page_id long, url string, html string"
WORDS = "river stone winter market paper little window morning silver garden letter often nearly follow".split()


def sentence(pick, n=14):
    return " ".join(pick.choice(WORDS) for _ in range(n)).capitalize() + "."


def article(pick):
    return [sentence(pick, 5), *[sentence(pick, pick.randint(12, 40)) for _ in range(pick.randint(2, 6))]]


def named(pick, lines):
    """A page whose elements say what they are."""
    head, *rest = lines
    return f"""<!DOCTYPE html><html><head><title>{head}</title><style>p {{}}</style><script>var a = "</p><p>";</script></head>
    <body class="has-sidebar"><header><h1>The Daily Stone</h1></header><nav><ul><li><a href="/">Home<li><a href="/b">{pick.choice(WORDS)}</a></ul></nav>
    <div class="cookie-notice"><p>We use cookies.</p></div><article class="post"><header><h1>{head}</h1></header>
    <p>{"</p><p>".join(rest)}<div class=ad><p>{sentence(pick)}</p></div>
    <form action="?id=comments"><label>Mail</label><input name=a></form><section id="comments"><p>{sentence(pick, 30)}</p></section></article>
    <aside><p>{sentence(pick)}</p></aside><footer>&copy; Stone</footer></body></html>"""


def plain(pick, lines):
    """A page whose elements have no telling names, so that only the template tells."""
    links = "".join(f"<li><a href='/{word}'>{word} {word}</a></li>" for word in pick.sample(WORDS, 5))
    head, *rest = lines
    return f"""<html><body><div class="a1"><div class="b{pick.randint(1, 99)}"><b>Stone &amp; Paper</b></div><ul class="c2">{links}</ul></div>
    <div class="d3"><h1>{head}</h1><div class="e4"><i>Read more stories every day</i></div><p>{"<p>".join(rest)}</div>
    <div class="f5"><p>All rights reserved by the paper</p><p>{pick.choice(WORDS)}</p></div></body></html>"""


@pytest.mark.parametrize("page", [named, plain])
def test_articles_of_several_sites(spark, page):
    pick = random.Random(3)
    articles = [article(pick) for _ in range(60)]
    articles[7] = articles[8] = articles[9]
    rows = [(i, f"https://{'www' if i % 3 else 'm'}.stone.example/{i}", page(pick, lines)) for i, lines in enumerate(articles)]
    found = {row.page_id: row for row in html_text.main_text(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    for i, lines in enumerate(articles):
        assert found[i].text == "\n".join(lines)
        assert found[i].n_chars == len(found[i].text)


def test_blocks_references_and_broken_markup():
    cases = {
        "": "",
        "   ": "",
        "just text": "just text",
        "a < b &amp;lt; c &#233;&nbsp;d": "a < b &lt; c é d",
        "<p>one\n  two<br>three<p><b>four": "one two three\nfour",
        "<article><p>in<div><p>deeper</article><p>out": "in\ndeeper",
        "<p>x<!-- <p>no --> y<script>no</script>z": "x yz",
        "<p>text<a title='unended>more</a> and<p>last": "textmore and\nlast",
        "<p>end <a href": "end",
        "<article>a<script>never ended": "a",
        "<table><tr><td>1<td>2<tr><td>3</table>": "1\n2\n3",
    }
    assert {html: "\n".join(html_text.main_blocks(html, set(), set(), None)) for html in cases} == cases


def test_odd_rows(spark):
    rows = [(None, None, None), (1, "no address", ""), (1, "no address", ""), (2, None, "<p>Same"), (2, None, "<p>Same"), (3, "http://a/", "<p>" * 50_000 + "x")]
    found = html_text.main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((row.page_id or 0, row.text, row.n_chars) for row in found) == [(0, "", 0), (1, "", 0), (1, "", 0), (2, "Same", 4), (2, "Same", 4), (3, "x", 1)]
    assert html_text.main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_unended_markup_takes_proportional_time():
    for part in ("<a ", "<a b='", '<a "', "<", "</", "<!--", "<script>", "<div>", "&"):
        html_text.parse(part * 100_000)
