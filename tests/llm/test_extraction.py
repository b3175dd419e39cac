"""Test article extraction on synthetic HTML pages with known content."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import index_by_id, generate_prose
from viewtide.llm import jobs
from viewtide.llm.extraction import (
    gaussian_smooth,
    extract_page_text,
    two_means_threshold,
)

_RNG = random.Random(3)
FIRST, SECOND, THIRD, NOISE = (
    " ".join(generate_prose(_RNG, size).split()) for size in (90, 70, 60, 14)
)
LINKS = "<ul>" + '<li><a href="/x">Some page</a></li>' * 6 + "</ul>"
BODY = (
    f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><h2>Part</h2><p>{SECOND}</p><p>End.</p>"
)
ARTICLE = f"Title {FIRST} Short. Part {SECOND} End."

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article>"
    f"<aside><p>{THIRD}</p></aside><footer>{NOISE}</footer>",
    "named": f'<div id="cookieNotice"><p>{THIRD}</p></div><div class="post">{BODY}</div>'
    f'<div class="user-comments">{f"<div><p>{FIRST}</p></div>" * 9}</div>',
    "unnamed": f"<div>{LINKS}</div><div>{NOISE}</div><div>{BODY}</div><div>{NOISE}</div>",
    "outweighed": f"<div><p>{THIRD}</p></div><h2>Site</h2><div>{BODY}</div>"
    f"<div>{f'<div><b>Reader</b><p>{FIRST}</p></div>' * 4}</div>",
    "untitled": f'<div id="header">{NOISE}</div><div class="with-sidebar">{LINKS}<div>'
    f"<h2>Title</h2><div>{FIRST}<br><br>Short.<br><b>Part</b><br>{SECOND}<br>End.</div></div>",
    "tagged": f'<main><article class="post comments-open">{BODY}</article>'
    f"<div>{f'<article><p>{THIRD}</p></article>' * 5}</div></main>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>{NOISE}</table>",
    "flat": f"{LINKS}{BODY}{LINKS}<div>Imprint</div>",
    "wrapped": f'<form><div class="has-sidebar"><main>{BODY}</main><div class="sidebar">{NOISE}'
    "</div></div></form>",
    "interrupted": "<article>"
    + BODY.replace(
        "<h2>", f'<div class="ad">{NOISE}</div><form>Mail <input></form>{LINKS}<h2>'
    )
    + f'<p hidden>{NOISE}</p><section id="comments"><article>{THIRD}</article></section></article>',
    "sections": f"<div>{LINKS}</div><div><h1>Title</h1><section><p>{FIRST}<p>Short.</section>"
    f"<section><h2>Part</h2><p>{SECOND}<p>End.</section></div><div>{NOISE}</div>",
    "bylined": "<article><header><h1>Title</h1><p>By someone</p></header>"
    + BODY.removeprefix("<h1>Title</h1>"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article(layout):
    head = '<head><title>Tab</title><style>p{}</style><script>x="</p>"</script></head>'
    assert (
        extract_page_text(f"<html>{head}<body><!-- note -->{LAYOUTS[layout]}")
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>{NOISE}</footer>", ""),
        ("just\n text", "just text"),
        (
            "<p>a &amp;lt; b&nbsp;&#x1F600; un<b>bro</b>ken<br>next",
            "a &lt; b 😀 unbroken next",
        ),
        ("<p>see <a href=x>this</a> and so on</b></i></div>", "see this and so on"),
        ("<![bogus]><p>after", "after"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<p>cut &amp" + "<a " * 200_000, "cut &"),
    ],
    ids=[
        "empty",
        "furniture",
        "plain",
        "references",
        "stray",
        "section",
        "deep",
        "unfinished",
    ],
)
def test_handles_edge_case_pages(page, text):
    assert extract_page_text(page) == text


def test_long_article_is_not_truncated():
    assert extract_page_text(f"<p>{FIRST}</p>" * 5_000) == " ".join([FIRST] * 5_000)


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <div> </div> <a <nav> <h1> <![ &# x".split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = extract_page_text(" ".join(fragments))
    assert text == " ".join(text.split())


def test_smoothing_and_threshold():
    smoothed = gaussian_smooth(np.array([0, 0, 0, 100.0, 0, 0, 0]), 1.0)
    assert (
        smoothed.sum() == pytest.approx(100)
        and smoothed[2] == smoothed[4] > smoothed[1] > 0
    )
    assert two_means_threshold(np.array([9, 1, 0, 2, 8, 10.0])) == 8


def test_extracts_article_element_text_from_sample_pages(spark, sample_dir):
    actual = index_by_id(jobs.extract_articles(spark, sample_dir), "page_id")
    for page_id, page in index_by_id(
        jobs.read_corpus(spark, sample_dir, "pages"), "page_id"
    ).items():
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]+>", " ", article_html)).split())
        assert (actual[page_id]["text"], actual[page_id]["n_chars"]) == (
            expected,
            len(expected),
        )
