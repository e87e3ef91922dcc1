"""Main text of small made-up pages."""

import time

import numpy as np
import pytest

from rfmlens.llm.html_text import extract_main_text, page_parts, suffix_array

ARTICLES = {
    "<nav><ul><li><a href='/x'>Menu</a></ul></nav><article><h1>A&amp;B</h1><p>one<b>two</b> three<br>four</article><footer>F</footer>":
        "A&B onetwo three four",
    "<article><p>x<div class='ad'>Buy<p>now</div><p>y<section id=\"comments\"><p>me too</section></p>z</article>": "x y z",
    "<main><header><h1>T</h1></header>a&nbsp;&nbsp;b \n c<script>var t='</p>';</script><!-- <p>no --><form>f</form></main>": "T a b c",
    "<article>cut <b>off": "cut off",
    "<article>1 < 2 &lt;b&gt; <span class='share'>tweet</span> é</article>": "1 < 2 <b> é",
    "<div class='sidebar'><article>teaser</article></div><article>real</article>": "real",
    "<body class='no-sidebar'><div id='page' class=\"wide has-sidebar\"><article>whole</article></div>": "whole",
    "<body class='menu'><article>a<div class='post related-posts'>more</div>b</article>": "a b",
    "<p>Hi<form id='page' class='sidebar'><div class='menu'>m</div><article>the only one<nav>n</nav></article></form>": "the only one",
    "<div>a page of its own text</div><div class='sidebar'><article>teaser</article></div>": "",
    "<article>a <svg class='i' d=\"M>1\"/> b <svg><path/><text>no</text></svg> c <svg-icon name='x'></svg-icon> d</article>": "a b c d",
    "<article>a<div class='reader-comments'>me</div><ol id=user-comments><li>too</ol><p class='page-footer'>f</p>b</article>": "a b",
    "<article class='with-comments'>a<div class='post no-footer'>b</div><a href='x'>c</article>": "a b c",
    "": "",
}


@pytest.mark.parametrize("page", ARTICLES)
def test_article_text(page):
    assert page_parts(page)[0] == ARTICLES[page]


@pytest.mark.parametrize("unit", ["<a ", "<a '\"", "<!x", "<svg ", "<div>", "<div class='a b c'>x</p>", "</div>", "<b class='", "<script "])
def test_broken_pages_take_time_in_proportion(unit):
    def seconds(n):
        began = time.perf_counter()
        page_parts("<article>" + unit * n + "</div>" * n)
        return time.perf_counter() - began

    seconds(1000)
    assert seconds(80_000) < 8 * seconds(20_000) + 0.2


def test_repeated_passages_go_where_no_article_is_marked(spark):
    notice = "we use small files to remember you please say yes"
    rows = [(i, f"https://h.example/{i}", f"<body><div>{notice}</div><p>n{i} own text</p></body>") for i in range(4)]
    rows += [(9, "https://other.example/", f"<div>{notice}</div>")]
    copied = "<article>" + "the same story again " * 5 + "</article>"
    rows += [(10, "https://h.example/a", copied), (11, "https://h.example/b", copied), (12, None, None), (12, None, None)]
    rows += [(None, "x", "<p>y" + " y" * 50_000)]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert [got[i] for i in range(4)] == [f"n{i} own text" for i in range(4)]
    assert got[9] == notice
    assert got[10] == got[11] == " ".join(["the same story again"] * 5)
    assert got[12] == "" and len(got[None]) == 100_001
    assert extract_main_text(pages).count() == len(rows)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_only_whole_blocks_on_many_pages_go(spark):
    notice = "we use small files to remember you please say yes"
    phrase = "at the end of the day it is what it is"
    some = "three of these pages tell this very same short story"
    rows = [(i, f"<div>{notice}</div><p>n{i} says {phrase} m{i}</p>" + f"<p>{some}</p>" * (i < 3)) for i in range(20)]
    rows += [(i, f"<div>{notice}</div><p>one story under two addresses that is told here</p>") for i in (30, 31)]
    rows += [(40, f"<div>{notice}</div>")]
    pages = spark.createDataFrame([(i, f"https://h.example/{i}", h) for i, h in rows], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert [got[i] for i in range(20)] == [f"n{i} says {phrase} m{i}" + f" {some}" * (i < 3) for i in range(20)]
    assert got[30] == got[31] == "one story under two addresses that is told here"
    assert got[40] == notice


def test_suffixes_are_sorted_to_the_end_of_their_page():
    pages = [[3, 1, 3, 1, 3, 1, 2], [1, 3, 1, 2], [], [2], [1] * 40, [1, 3, 1, 2]]
    ends = np.repeat(np.cumsum([len(p) for p in pages]), [len(p) for p in pages])
    tokens = np.array([t for p in pages for t in p], np.uint64)
    suffixes = [tokens[i:end].tolist() for i, end in enumerate(ends)]
    assert [suffixes[i] for i in suffix_array(tokens, ends)] == sorted(suffixes)


def test_notices_that_some_pages_mark_leave_all_articles(spark):
    notice = "sign up today and get all our stories by mail"
    story = [f"part {p} of a story that is told again with one other word" for p in "abcd"]
    rows = [(i, f"<article><p>n{i} own text</p><p>{notice}</p><p>end {i}</p></article>") for i in range(6)]
    rows += [(i, f"<article>n{i}</article><aside>{notice}</aside><aside>{story[0]}</aside>") for i in range(6, 10)]
    rows += [(10, f"<article><h1>{story[0]}</h1><p>more</p></article>")]
    rows += [(i, "<article>" + "".join(f"<p>{p}</p>" for p in story[1:]) + f"<p>version {i}</p></article>") for i in range(11, 15)]
    pages = spark.createDataFrame([(i, f"https://h.example/{i}", h) for i, h in rows], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert [got[i] for i in range(10)] == [f"n{i} own text end {i}" if i < 6 else f"n{i}" for i in range(10)]
    assert got[10] == f"{story[0]} more"
    assert [got[i] for i in range(11, 15)] == [" ".join([*story[1:], f"version {i}"]) for i in range(11, 15)]
