"""The page classifier on pages it has not seen, the minimum cut against brute force, and odd pages.
All pages are made up for the tests."""

import itertools
import random
import time

import numpy as np
import pytest

from tarmac.llm import main_text, page_samples


def test_classifier_on_pages_it_was_not_fitted_to():
    weights, right = np.array(main_text.fitted_weights()), []
    for page, labels in page_samples.labelled_pages(200, seed=99):
        found = main_text._features(main_text._blocks(page)) @ weights > 0
        right += (found == np.array(labels)).tolist()
    assert np.mean(right) > 0.98


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(4)
    for _ in range(200):
        n = rng.randint(1, 8)
        costs = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def price(content):
            wrong = sum(abs(c) for c, side in zip(costs, content) if (c > 0) != side)
            return wrong + sum(c for a, b, c in edges if content[a] != content[b])

        best = min(map(price, itertools.product([False, True], repeat=n)))
        assert price(main_text.content_side(costs, edges)) == pytest.approx(best)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article><p>One <a href=x title=Bob's>two</a> three isn't four.</p></article>", "One two three isn't four."),
        ('<article><p class="x"">One two.</p></article>', "One two."),
        ('<article><p>One <a title="never closed>two</a> three.</p></article>', "One two three."),
        ("<article><p>Own text.</p></article><div id=discussion><p>I liked all of this very much, thank you.</p></div>", "Own text."),
        ("<div id=left-col><ul><li><a href=a>News</a><li><a href=b>Sport</a></ul></div><article><p>Own text.</p></article>", "Own text."),
        ("<html><head><title>Name</title><body><main><p>Yes.<p><a href=a>A link</a></main>", "Yes. A link"),
        ("<article><p>One</p><div class=cookieBanner>We use cookies.</div><p>two</p></article>", "One two"),
        ("<!-- never closed <p>One</p>", ""),
        ("", ""),
    ],
)
def test_odd_markup(page, text):
    assert main_text.extract(page) == text


@pytest.mark.parametrize("part", ['<p>one<a href="x>two</a>', '<a href="', "<div>one two.", "<div><b>one", "<p>one two</p>", "<i><div></i>one"])
def test_time_grows_with_the_length_only(part):
    main_text.fitted_weights()
    began = time.process_time()
    main_text.extract(part * (1_000_000 // len(part)))
    # A second or two; what grows with the square of the length takes many minutes.
    assert time.process_time() - began < 30
