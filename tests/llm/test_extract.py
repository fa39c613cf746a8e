"""Main texts of made-up pages whose article is known."""

from __future__ import annotations

import html
import random

from tableprof.llm import extract

INSIDE = ["post-header", "related-work", "notice-of-award", "share-price", "entry", "menu-of-the-day", "social-history", None]
OUTSIDE = ["ad", "ad-slot", "site-header", "related-posts", "cookie-notice", "sidebar", "nav menu", "comments-area", "share buttons"]


def sentence(rng):
    words = ["naïve", "&", "<b>", "river", "stone", "and", "5 > 3", "Größe", "of", "the"]
    return " ".join(rng.choices(words, k=rng.randrange(6, 40))) + "."


def page(rng):
    """A page and its article's blocks."""
    blocks, body = [], []
    for tag in ["h1", *rng.choices(["p", "p", "p", "li", "h2", "blockquote"], k=rng.randrange(4, 12))]:
        text, name = sentence(rng), rng.choice(INSIDE)
        blocks.append(text)
        written = html.escape(text).replace(" ", rng.choice([" ", "  ", "\n "]), 2)
        body.append(f'<div class="{name}"><{tag}>{written}</{tag}></div>' if name else f"<{tag}>{written}</{tag}>")
        if rng.random() < 0.2:
            body.append(f'<div class="{rng.choice(OUTSIDE)}"><p>{html.escape(sentence(rng))}</p></div>')
    body.append(f'<article class="comment-body"><p>{html.escape(sentence(rng) * 3)}</p></article>')
    around = [f'<div class="{rng.choice(OUTSIDE)}"><p>{html.escape(sentence(rng))}</p></div>' for _ in range(2)]
    return f"<html><head><title>t</title></head><body>{around[0]}<article>{''.join(body)}</article>{around[1]}<footer>f</footer>", blocks


def test_generated_pages_give_their_articles(spark):
    rng = random.Random(9)
    made = [page(rng) for _ in range(150)]
    rows = [(k, f"https://h{k % 7}.example/{k}", text, "kept") for k, (text, _) in enumerate(made)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, _path string")
    for row in extract.main_texts(pages).collect():
        assert row.text == "\n".join(made[row.page_id][1]) and row._path == "kept"


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "x", ""), (3, "x", "plain"), (3, "x", "plain"), (4, "x", "<p>" + "long text, " * 60_000)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = sorted((r.page_id, r.text[:10], len(r.text)) for r in extract.main_texts(pages).collect())
    assert found == [(1, "", 0), (2, "", 0), (3, "plain", 5), (3, "plain", 5), (4, "long text,", 659_999)]
    assert extract.main_texts(pages.limit(0)).count() == 0
