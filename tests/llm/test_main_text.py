"""Main text of pages that mark neither their article nor their menus; all pages are made up for the test."""

from __future__ import annotations

import time

import pytest

from pulsekit.llm import main_text as M

LONG = "The storm reached the coast on Monday night and left thousands of homes without power until the morning."
MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport and weather</a></ul>"
PAGES = [
    (f"{MENU}<h1>Storm hits coast</h1><p>{LONG}</p><p>{LONG}</p>{MENU}", ["Storm hits coast", LONG, LONG]),
    (f"{MENU}<div id=content><h2>What to pack</h2><ul><li>Water<li>A torch</ul><p>{LONG}</p></div>{MENU}<p>© Daily News</p>",
     ["What to pack", "Water", "A torch", LONG]),
    ("<p>One two.</p><p>Three.</p><p>Four five six.</p>", ["One two.", "Three.", "Four five six."]),
    (f"<article><h1>T</h1><div class='share-price'>12 pounds</div><p>{LONG}</p><div class='share-buttons'>Post</div></article>",
     ["T", "12 pounds", LONG]),
]


@pytest.mark.parametrize("page, want", PAGES)
def test_unmarked_pages(page, want):
    assert M.main_text(page, M.trained()).split("\n\n") == want


def test_words_and_links_decide_alone():
    """Accuracy over blocks when nothing is known about the elements around them."""
    tree, right, total = M.trained(), 0, 0
    for page, want in PAGES[:3]:
        found = M.blocks(page)
        sizes = [(0, 0.0), *((b[1], b[2]) for b in found), (0, 0.0)]
        for i, b in enumerate(found, 1):
            right += M.is_main(tree, (0, 0, *sizes[i], *sizes[i - 1], *sizes[i + 1])) == (b[0] in want)
            total += 1
    assert right >= 0.95 * total


def test_time_grows_with_the_page():
    start = time.perf_counter()
    assert len(M.blocks("<div>" * 50_000 + "<p>x</section></nav>" * 50_000)) == 50_000
    assert time.perf_counter() - start < 5


def test_odd_pages(spark):
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (None, "u", "<p>Text.", "x"), (3, "u", "<p>Text.", "x"), (3, "u", "<p>Text.", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in M.extracted(pages).collect()) == [
        (0, "Text.", 5), (1, "", 0), (2, "", 0), (3, "Text.", 5), (3, "Text.", 5)]
    assert M.extracted(pages.limit(0)).collect() == []
