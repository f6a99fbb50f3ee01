"""Made-up web pages whose text blocks are labelled, to fit the page classifier.

Pages differ in how they mark their article (by its element, by a class, or not at all), in what
stands around and inside it, and in how long and how much linked their texts are.
"""

from __future__ import annotations

import random

PAGES = 400
_WORDS = "river stone market early window letter garden council engine paper winter signal bridge colour report island".split()


def _text(rng: random.Random, least: int, most: int, end: str = "") -> str:
    return " ".join(rng.choices(_WORDS, k=rng.randint(least, most))).capitalize() + end


def _links(rng: random.Random) -> tuple[str, list[bool]]:
    n = rng.randint(2, 8)
    return "<ul>" + "".join(f'<li><a href="/{i}">{_text(rng, 1, 5)}</a></li>' for i in range(n)) + "</ul>", [False] * n


def _prose(rng: random.Random, least: int, keep: bool) -> tuple[str, list[bool]]:
    n = rng.randint(least, 4)
    return "".join(f"<p>{_text(rng, 3, 60, '.')}</p>" for _ in range(n)), [keep] * n


def _article(rng: random.Random, marked: bool) -> tuple[str, list[bool]]:
    """Heading, paragraphs and, inside marked articles, short, linked and foreign parts too."""
    parts = [(f"<h1>{_text(rng, 2, 9)}</h1>", [True])]
    for _ in range(rng.randint(2, 7)):
        kind = rng.random()
        if not marked or kind < 0.6:
            parts.append((f"<p>{_text(rng, 12, 90, '.')}</p>", [True]))
        elif kind < 0.7:
            parts.append((f"<p>{_text(rng, 1, 3)}</p>", [True]))
        elif kind < 0.8:
            parts.append((f'<p><a href="/more">{_text(rng, 1, 8)}</a></p>', [True]))
        else:
            markup, labels = rng.choice([_links(rng), _prose(rng, 1, False)])
            parts.append((f'<div class="{rng.choice(["ad", "related", "comments", "share", "newsletter"])}">{markup}</div>', labels))
    return "".join(p for p, _ in parts), [label for _, labels in parts for label in labels]


def labelled_pages(n: int = PAGES, seed: int = 11) -> list[tuple[str, list[bool]]]:
    """Pages, each with one label per text block in page order: True for the main text."""
    rng = random.Random(seed)
    pages = []
    for _ in range(n):
        frame = rng.choice(["<article>{}</article>", "<main>{}</main>", '<div class="post">{}</div>', "<div>{}</div>"])
        markup, labels = _article(rng, frame != "<div>{}</div>")
        parts = [(frame.format(markup), labels)]
        for before in (True, False):
            for _ in range(rng.randint(1, 3)):
                inner, marks = _links(rng) if rng.random() < 0.6 else _prose(rng, 1, False)
                # Only lists of links can be told apart by their looks alone.
                plain = ["<div>{}</div>", '<div id="left-col">{}</div>'] if "<a" in inner else []
                outer = rng.choice(["<nav>{}</nav>", "<footer>{}</footer>", '<div class="sidebar">{}</div>', '<form>{}</form>', '<div id="discussion">{}</div>', *plain])
                parts.insert(0 if before else len(parts), (outer.format(inner), marks))
        body = "".join(p for p, _ in parts)
        # Some layouts have one named wrapper around everything.
        pages.append((f'<body><div id="main">{body}</div></body>' if rng.random() < 0.3 else f"<body>{body}</body>", [x for _, m in parts for x in m]))
    return pages
