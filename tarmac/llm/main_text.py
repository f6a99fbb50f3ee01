"""Extract the main text of web pages by a minimum cut.

A page is cut into text blocks. A logistic classifier over each block's surroundings and wording
gives the cost of calling it content and of calling it boilerplate; these become capacities from
the source and to the sink of a small flow network. Neighbouring blocks, and blocks under the same
parent element, are joined by edges that make it costly to label them differently. The minimum cut
is the cheapest labelling of the whole page.

The classifier is fitted to the labelled pages of :mod:`tarmac.llm.page_samples`. Reading a page
takes time in proportion to its length, however deep its elements are nested.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.llm import page_samples

# A comment, a declaration or a tag. A quote counts only where a value begins, and only if it is
# closed; what the page's end cuts off is still a tag.
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)*+)(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"([^\s/>=]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++)))?+")
_CLOSED_AT_ONCE = re.compile(r"(?:^|[\s\"'])/$")
# Elements whose content is no markup, and others whose text is not shown as such.
_RAW = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+(?:>|\Z)", re.I) for name in "script style title textarea iframe noscript template".split()}
_SILENT = frozenset("svg select button".split())
_INLINE = _SILENT | frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_TABLE = frozenset("table thead tbody tfoot tr td th".split())
# Opening one of these ends an open element of the same group.
_CLOSES = {name: {"p"} for name in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()}
_CLOSES |= {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
_ASIDE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_MAIN_TAGS = frozenset("article main".split())
# What follows these in a class describes the page's layout or topic, not the element.
_ABOUT = re.compile(r"(?:(?:^|[_-])(?:has|no|with|without)|^(?:category|tag))[_-].*", re.I)
_NEW_WORD = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
_HEADER_NAMES = re.compile(r"(?:^|[_-])(?:header|masthead)(?=$|[_-])", re.I)
_TEXT_HEADER = re.compile(r"(?:^|[_-])(?:article|content|entry|post|story)[_-]+header$", re.I)
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|(?:main|side|site|sub|top)?nav\w*|menu|breadcrumbs?|header|masthead|footer|side-?bar|cookies?|consent|notice|popup|modal|newsletter|subscribe"
    r"|comments?|commentlist|discussion|respond|replies|disqus|share|sharing|social|related|recommend\w*|widget|login|search|navigation|pagination|complementary|contentinfo)(?:$|[\s_-])",
    re.I,
)
_MAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story|main|body)(?:$|[\s_-])", re.I)
# An article inside one of these is not the page's own.
_NEVER_AROUND = frozenset("nav header footer aside menu dialog".split())

# Costs of different labels for blocks next to each other and for blocks of one parent.
_NEXT_TO, _SAME_PARENT = 0.4, 0.8
_LEAST = 1e-9


@dataclass(slots=True)
class _Element:
    """An open element, with what it takes over from those around it."""

    name: str = ""
    number: int = 0
    aside: bool = False
    article: bool = False  # in an article by its tag
    main: bool = False  # in the main part by its tag or name
    linked: bool = False
    silent: bool = False
    beyond: bool = False  # in an element that is never around the page's article
    block: int = 0  # place among the open elements of the innermost that is not inline
    parent: int = 0  # number of the element around that one
    cell: int = 0  # place of the innermost table or cell


@dataclass(slots=True)
class _Block:
    within: _Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def _is_aside(names: list[str], in_main: bool) -> bool:
    """Whether an element's classes, id or role name a part beside the main text."""
    for name in names:
        if in_main or _TEXT_HEADER.search(name):
            name = _HEADER_NAMES.sub("", name)
        if _ASIDE_NAMES.search(name):
            return True
    return False


def _names(attributes: str) -> list[str]:
    """An element's classes, id and role, without those that speak of layout or topic."""
    values = (a or b or c for key, a, b, c in _ATTRIBUTE.findall(attributes) if key.lower() in ("class", "id", "role"))
    return [kept for n in " ".join(values).split() if (kept := _ABOUT.sub("", _NEW_WORD.sub("-", n)))]


def _blocks(page: str, around: frozenset[int] = frozenset()) -> list[tuple[str, _Block]]:
    """The page's text blocks in order, white space reduced to single blanks.

    ``around`` has the numbers of elements that contain the article, which makes them no asides.
    """
    stack, places = [_Element()], defaultdict(list)
    blocks, current, last, opened = [], None, 0, 0
    article_found = False

    def add(text: str) -> None:
        nonlocal current
        if text and not stack[-1].silent:
            if current is None:
                current = _Block(stack[-1])
                blocks.append(current)
            current.parts.append(text)
            current.linked += len(text) if stack[-1].linked else 0

    def close(place: int) -> None:
        while len(stack) > place:
            places[stack.pop().name].pop()

    while m := _TOKEN.search(page, last):
        add(page[last : m.start()])
        last = m.end()
        if not m[2]:
            continue
        name, top = m[2].lower(), stack[-1]
        if name in _RAW:
            if not m[1] and not _CLOSED_AT_ONCE.search(m[3]):
                end = _RAW[name].search(page, last)
                last = end.end() if end else len(page)
            current = None
            continue
        if name not in _INLINE:
            current = None
        if m[1]:
            place = places[name][-1] if places[name] else 0
            # An inline element does not end the blocks in it, nor any element the cell in it.
            if place > (top.block if name in _INLINE else 0 if name in _TABLE else top.cell):
                close(place)
            continue
        while stack[stack[-1].block].name in _CLOSES.get(name, ()):
            close(stack[-1].block)
        if name == "a" and places["a"] and places["a"][-1] > stack[-1].block:
            close(places["a"][-1])
        if name in _VOID or _CLOSED_AT_ONCE.search(m[3]):
            continue
        opened += 1
        top, names, root = stack[-1], _names(m[3]) if m[3] else [], name in ("body", "html")
        beside = (name in _ASIDE_TAGS and not (name == "header" and top.main)) or (not root and _is_aside(names, top.main))
        aside = top.aside or (beside and opened not in around)
        main = top.main or name in _MAIN_TAGS or any(map(_MAIN_NAMES.search, names))
        if not article_found and name in _MAIN_TAGS and not beside and not top.beyond:
            article_found = True
            if top.aside:
                return _blocks(page, around | {e.number for e in stack})
        # A main part known by its name comes before any article in the comments.
        article_found = article_found or (main and not aside and not root)
        inline = name in _INLINE
        places[name].append(len(stack))
        stack.append(
            _Element(
                name, opened, aside, top.article or name in _MAIN_TAGS, main, top.linked or name == "a", top.silent or name in _SILENT,
                top.beyond or name in _NEVER_AROUND, top.block if inline else len(stack), top.parent if inline else top.number,
                len(stack) if name in ("table", "td", "th") else top.cell,
            )
        )
    add(page[last:])
    return [(text, b) for b in blocks if (text := " ".join(html.unescape("".join(b.parts)).split()))]


def _features(blocks: list[tuple[str, _Block]]) -> np.ndarray:
    """What the classifier knows of each block: where it stands, how much of it is linked, how
    long it is, whether it ends like a sentence, and whether the article is elsewhere."""
    has_article = any(b.within.article and not b.within.aside for _, b in blocks)
    rows = [
        (
            1.0, b.within.aside, b.within.article, b.within.main, has_article and not b.within.article,
            min(1.0, b.linked / max(1, sum(map(len, b.parts)))), np.log1p(text.count(" ") + 1), text[-1] in ".!?:;\"'\u201d\u3002",
        )
        for text, b in blocks
    ]
    return np.array(rows, float).reshape(len(blocks), 8)


@lru_cache(maxsize=1)
def fitted_weights() -> tuple[float, ...]:
    """Log-odds of content for each feature: ridge logistic regression by Newton's method."""
    pages = page_samples.labelled_pages()
    x = np.concatenate([_features(_blocks(page)) for page, _ in pages])
    y = np.concatenate([labels for _, labels in pages]).astype(float)
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), 0.05)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
    return tuple(w.tolist())


def content_side(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut of the labelling network: True where a block stays on the content side.

    ``costs`` are log-odds of content; edges are (block, block, cost of different labels). Each
    block sends what it has from the source along shortest paths to blocks that can pass it to the
    sink. Where a search finds none, all blocks it reached are content and no later search enters
    them, so long pages without a way to the sink are searched once.
    """
    room: list[dict[int, float]] = [{} for _ in costs]
    for a, b, c in edges:
        room[a][b] = room[a].get(b, 0.0) + c
        room[b][a] = room[b].get(a, 0.0) + c
    left, content = list(costs), [False] * len(costs)
    for start in range(len(costs)):
        while left[start] > _LEAST and not content[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                a = queue.popleft()
                for b, free in room[a].items():
                    if free > _LEAST and b not in came and not content[b]:
                        came[b] = a
                        queue.append(b)
                        if left[b] < -_LEAST:
                            end = b
                            break
            if end is None:
                for b in came:
                    content[b] = True
                break
            path, b = [], end
            while b != start:
                path.append((came[b], b))
                b = came[b]
            flow = min(left[start], -left[end], *(room[a][b] for a, b in path))
            left[start] -= flow
            left[end] += flow
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
    return content


def extract(page: str, weights: tuple[float, ...] | None = None) -> str:
    """The main text of one page: its content blocks in order, joined by single blanks."""
    blocks = _blocks(page)
    costs = (_features(blocks) @ np.array(weights or fitted_weights())).tolist()
    edges, seen = [], {}
    for i, (_, b) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, _NEXT_TO))
        if b.within.parent in seen:
            edges.append((seen[b.within.parent], i, _SAME_PARENT))
        seen[b.within.parent] = i
    return " ".join(text for (text, _), keep in zip(blocks, content_side(costs, edges)) if keep)


def extractor() -> Column:
    """A column function: a page's markup to its main text; empty for a null or empty page and
    where no block is content."""
    weights = fitted_weights()

    @F.arrow_udf("string")
    def main_text(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in columns:
            yield pa.array([extract(p, weights) if p else "" for p in pages.to_pylist()], pa.string())

    return main_text
