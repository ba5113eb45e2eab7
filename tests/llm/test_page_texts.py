"""Article texts of pages whose markup says little or misleads. All pages are made up for the tests."""

from __future__ import annotations

import random

import pytest

from seriesmart.llm import wrappers

TEXT = "A long paragraph of the article."


@pytest.mark.parametrize("page", [
    f'<article class="post category-social"><p>{TEXT}</p></article>',
    f'<body class="has-sidebar"><div><p>{TEXT}</p></div></body>',
    f'<body><aside class="related"><article>Teaser</article></aside><article><p>{TEXT}</p></article></body>',
    f"<article><p title=it's>{TEXT}</p></article>",
    f"<aside><ul><li>Menu<article><p>{TEXT}</p></article>",
    f"<nav><div>Home</nav><p>{TEXT}</p><div id=comments><p>Nice</p></div>"])
def test_markup_does_not_hide_the_article(page):
    assert wrappers.main_text(page) == TEXT


@pytest.mark.parametrize("count", [9, 150])
def test_unmarked_menus_are_found_by_their_host(spark, count):
    rng = random.Random(10)

    def words(size: int) -> str:
        return " ".join(rng.choices(["alpha", "beta", "gamma", "delta", "rho"], k=size)) + f" {rng.random()}."

    # Many lines are the same on all pages, and some pages have copies.
    texts = [[words(20) for _ in range(rng.randint(1, 6))] for _ in range(count)]
    texts += texts[:4]
    menu = "".join(f"<div>Service line {n}</div>" for n in range(12))
    rows = [(i, f"https://Plain.example:80/{i}", f"<html><body>{menu}<div><a href=/{i}>{words(2)}</a></div><div>"
             + "".join(f"<p>{part}</p>" for part in text) + "</div><div>All rights with us</div></body></html>", "x")
            for i, text in enumerate(texts)]
    pages = spark.createDataFrame(rows + rows[:2], "page_id long, url string, html string, host string").repartition(3)
    found = wrappers.page_texts(pages).collect()
    assert len(found) == len(rows) + 2
    for row in found:
        kept = row.text
        assert "Service line" not in kept and "All rights" not in kept
        assert kept.endswith(" ".join(texts[row.page_id]))
