"""Main texts of made-up pages, and of real ones against their article elements."""

from __future__ import annotations

import html
import re

import pytest

from lightmaps.llm.article import extract_articles, main_text, page_articles

LONG = "Many words stand in this paragraph, and none of them is a link at all."


@pytest.mark.parametrize("source, text", [
    (None, ""), ("", ""), ("<html></html>", ""), ("just text", "just text"), ("a < b & c &amp; d", "a < b & c & d"),
    (f"<body><nav><a href=/>Home</a></nav><div id=content><h2>T&eacute;</h2><p>{LONG}<p>x<br>y <b>bo</b>ld</div><div class='site-footer'>f</div>",
     f"Té {LONG} x y bold"),
    (f"<article><h1>H</h1><p>{LONG}</p><section class=comments><p>{LONG} {LONG}</p></section></article>", f"H {LONG}"),
    (f"<div><ul>{'<li><a href=x>A link with quite some words in it</a>' * 9}</ul></div><div><p>{LONG}</p><p>{LONG}</p></div>", f"{LONG} {LONG}"),
    (f"<script>var a = '</p><p>' + \"{LONG}\";</script><!-- {LONG} --><p>One</p>\n\t<p>two&nbsp; three</p>", "One two three"),
    ("<p title='a > b'>q</p></div></p></b><unclosed", "q <unclosed"),
])
def test_main_text(source, text):
    assert main_text(source) == text


@pytest.mark.parametrize("wrapper", [
    "form id=aspnetForm", "div class='content has-sidebar'", "div class=no-sidebar", "div class=with-comments", "div class='page sidebar-left'", "header"])
@pytest.mark.parametrize("inner", ["div", "article", "main"])
def test_marked_wrappers_of_the_page(wrapper, inner):
    page = (f"<body><nav><a href=/>Home</a></nav><{wrapper}><div class=sidebar>Side</div><{inner}><p>{LONG}</p><p>{LONG}</p></{inner}>"
            f"<div class=comments><p>{LONG}</p></div></{wrapper.split()[0]}><footer>Foot</footer></body>")
    assert main_text(page) == f"{LONG} {LONG}"


def test_long_comments_are_no_wrapper():
    thread = f"<div class=comments>{f'<div class=comment><p>{LONG}</p></div>' * 20}</div>"
    assert main_text(f"<body><div><p>{LONG}</p><p>{LONG}</p></div>{thread}</body>") == f"{LONG} {LONG}"


def paragraphs(*numbers):
    return "".join(f"<p>{n} {LONG * 5}</p>" for n in numbers)


@pytest.mark.parametrize("page, text", [
    (f"<div>{paragraphs(*range(5))}</div><div class=ad>Buy</div><div>{paragraphs(*range(5, 9))}</div>", range(9)),
    (f"<div>{paragraphs(0)}</div><p><a href=/>Buy this now</a></p><div>{paragraphs(*range(1, 6))}</div><div>(c) Us</div>", range(6)),
    (f"<main><article>{paragraphs(*range(5))}</article><ul><li><a href=/>More</a></ul><article>{paragraphs(5, 6)}</article></main>", range(7)),
    (f"<article>{paragraphs(*range(5))}</article><div>Tags</div><article>{paragraphs(5, 6)}</article>", range(7)),
    (f"<article>{paragraphs(0, 1)}<article>{paragraphs(2, 3, 4)}</article>{paragraphs(5)}</article>", range(6)),
])
def test_split_articles(page, text):
    assert main_text(f"<body><div><a href=/>Home</a></div>{page}</body>") == " ".join(f"{n} {LONG * 5}" for n in text)


def test_short_lines_between_the_parts():
    page = f"<body><div>{paragraphs(*range(5))}</div><h2>Next</h2><div>{paragraphs(5, 6)}</div></body>"
    assert f"{LONG} Next 5 " in main_text(page)


def test_deep_nesting():
    assert main_text("<div>" * 20_000 + "deep") == "deep"


def test_pages(spark, medium):
    sources = {r.page_id: r.html for r in spark.read.parquet(f"{medium}/pages.parquet").collect()}
    for r in page_articles(spark, medium).collect():
        article = re.search(r"<article>(.*?)</article>", sources[r.page_id], re.S)[1]
        assert r.text == " ".join(html.unescape(re.sub(r"</?(p|h1|br)>", " ", article).replace("<b>", "").replace("</b>", "")).split())
        assert r.n_chars == len(r.text)


def test_odd_tables(spark):
    pages = spark.createDataFrame([(1, None, None, 5), (1, None, None, 5), (2, "u", "<p>x", 6)], "page_id long, url string, html string, text long")
    assert sorted((r.page_id, r.text) for r in extract_articles(pages).collect()) == [(1, ""), (1, ""), (2, "x")]
    assert extract_articles(pages.limit(0)).count() == 0


def test_unfinished_tags_are_text_and_cost_no_time():
    cut_off = "<article><p>All of the text.</p></article><div " + " ".join(f'a{k}="{k}"' for k in range(40))
    assert main_text(cut_off + " b='").startswith("All of the text.")
    for part in ("<a b='", '<a "', "<a", "<!", '<p x="<b" ', "<a b=c "):
        main_text("<p>Text.</p>" + part * 100_000)
