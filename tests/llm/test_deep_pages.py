"""Broken and deeply nested pages, and article parts whose names look like page furniture."""

import time

import pytest

from orrery.llm.html_text import Page


@pytest.mark.parametrize("tag", ["b", "div", "p", "li", "section"])
def test_deep_pages_keep_their_text(tag):
    start = time.perf_counter()
    page = f"<article><h1>Title</h1>{f'<{tag}>x ' * 100_000}<p>last</p><nav>menu <b>bold</b></nav> end</article>"
    assert Page(page).text() == "Title " + "x " * 100_000 + "last end"
    assert time.perf_counter() - start < 20


def test_ends_without_a_start_cost_nothing():
    start = time.perf_counter()
    assert Page("<div>" * 50_000 + "</span>" * 100_000 + "text").text() == "text"
    assert time.perf_counter() - start < 20


def test_deep_furniture_still_goes():
    assert Page("<article>" + "<div>" * 1000 + "<nav>" + "<div>" * 1000 + "menu" + "</div>" * 1000 + "</nav>text").text() == "text"


@pytest.mark.parametrize("part", ['<h2 id="related-work">Related work</h2>', '<h2 id="search">Related work</h2>', '<p class="share-price">Related work</p>',
                                  '<span class="notice">Related work</span>', "<math><mi>Related</mi> <mo>work</mo></math>"])
def test_articles_keep_what_their_author_wrote(part):
    assert Page(f'<nav>menu</nav><article><p>One.</p>{part}<div class="share">Share</div></article>').text() == "One. Related work"


def test_hosts_without_articles():
    assert Page('<body><div class="sidebar">side</div><div id="text"><h2>Head</h2><p>One &amp; two</p></div></body>').text() == "Head One & two"
