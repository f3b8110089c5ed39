"""Main text of pages that leave out optional tags, and Viterbi's labels against trying every sequence."""

from itertools import pairwise, product

import pytest

from reelrank.llm import main_text

MENU = '<nav class="menu"><a href="/">Home</a> <a href="/b">About</a></nav>'
ARTICLE = "<article><h1>A title of the day</h1><p>" + "The story goes on here, with commas, and it ends. " * 8 + "</p></article>"


@pytest.fixture(scope="module")
def field():
    return main_text.train()


@pytest.mark.parametrize("page", [
    f"<html><head><title>Day</title><meta charset=utf-8><body>{MENU}{ARTICLE}<footer>© 2026</footer>",
    f"<title>Day</title>{MENU}{ARTICLE}",
    f'<html><head><style>p {{}}</style></head><body>{MENU}<svg class="logo" viewBox="0 0 1 1"/>{ARTICLE}<math/></body></html>'])
def test_article_is_kept_without_optional_tags(field, page):
    text = field.extract(page)
    assert text.startswith("A title of the day\nThe story goes on") and text.endswith("it ends.")
    assert "Home" not in text and "Day" not in text


def test_labels_are_the_best_of_all_sequences(field):
    chain = main_text.blocks(MENU + ARTICLE + "<p>Short.</p><div class=comments><p>Nice, thanks!</p></div><footer>© 2026</footer>")
    score = [field.weights[[field.index[f] for f in main_text.features(b) if f in field.index]].sum(axis=0) for b in chain]
    best = max(product((0, 1), repeat=len(chain)),
               key=lambda ls: sum(s[l] for s, l in zip(score, ls)) + sum(field.follow[a, b] for a, b in pairwise(ls)))
    assert field.label(chain) == list(best)
