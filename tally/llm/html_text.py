"""Main text of web pages as the best-scoring contiguous region of their markup.

A page is a sequence of words and tags. Tags score below zero and words above it, but for words in an
element that the labelled pages show to surround main text (a menu, an advert, comments), which score
nothing; one linear scan finds the region with the greatest sum. Its scoring words are the text. Extraction is row-wise, with one pass over the markup and no parse tree.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tally.llm.labelled_pages import PAGES

# Elements without text of the page, skipped up to their end tag.
_UNREAD = "script|style|noscript|template|svg|math|iframe|object|textarea|select|title|audio|video|canvas"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/])[^>]*/>"
    rf"|<({_UNREAD})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
# Names such as "has-sidebar" tell what stands in an element or beside it, not what the element is for.
_BESIDE = re.compile(r"\b(?:has|with|without|no)[-_][a-z]+")
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Tags that say how text is laid out and not what it is for.
_LAYOUT = _INLINE | frozenset(
    "html body div p section h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption center hr details summary".split()
)
# Elements that hold the page or its main text, whatever their class says of the layout.
_HOLDERS = frozenset(("html", "body", "main", "article"))
# Elements that a start tag of the same kind ends, unless one of the others opened in between.
_SIBLINGS = {"p": (), "li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table",), "th": ("table",)}

MAIN, UNKNOWN, AROUND = 1, 0, -1


def _features(tag: str, attributes: str, place: int) -> list[str]:
    """What an element is for: its tag by where it stands, and word stems of its class, id and role."""
    names = re.findall("[a-z]+", _BESIDE.sub("", " ".join(_NAMES.findall(attributes)).lower())) if "=" in attributes else []
    where = "within" if place == MAIN else "page"
    return ([] if tag in _LAYOUT else [f"{where} <{tag}>"]) + [name[:8] for name in names]


def _runs(page: str, place_of: Callable[[str, str, int], int]) -> Iterator[tuple[str, str, int]]:
    """``(text, tag, place)``: every stretch of text, the tag that ends it and the place it stands in.

    ``place_of`` gives the place of an element from its tag, attributes and the place around it.
    """
    stack: list[tuple[str, int]] = []
    at = 0
    for found in _MARKUP.finditer(page):
        tag = (found[3] or "").lower()
        yield page[at : found.start()], tag, stack[-1][1] if stack else UNKNOWN
        at = found.end()
        if not tag or tag in _VOID:
            continue
        if found[2]:
            if any(tag == name for name, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag not in _INLINE:
            ends = tag if tag in _SIBLINGS else "p"
            for depth in range(len(stack) - 1, -1, -1):
                name = stack[depth][0]
                if name == ends:
                    del stack[depth:]
                if name == ends or name in _SIBLINGS[ends] or (ends == "p" and name not in _INLINE):
                    break
        stack.append((tag, place_of(tag, found[4] or "", stack[-1][1] if stack else UNKNOWN)))
    yield page[at:], "", stack[-1][1] if stack else UNKNOWN


class Weights:
    """Scores of words and tags, learned from labelled pages.

    The summed log-odds of an element's features tell whether it starts main text or surroundings; a
    feature seen once is too little to discard an element. A word
    scores the log-odds that text in such a place is main text, or nothing where they are negative, so
    that an advert within an article does not cut it in two; a tag costs a twentieth of the least
    that a word of main text can bring.
    """

    def __init__(self, pages: Iterable[str] = PAGES):
        self.log_odds: dict[str, float] = {}
        elements = {MAIN: Counter(), AROUND: Counter()}

        def label(tag: str, attributes: str, around: int) -> int:
            marked = re.search(r'data-main="([01])"', attributes)
            if not marked:
                return around
            place = MAIN if marked[1] == "1" else AROUND
            elements[place].update(_features(tag, attributes, around))
            return place

        labelled = [[(len(text.split()), place) for text, _, place in _runs(page, label)] for page in pages]
        main, around = elements[MAIN], elements[AROUND]
        self.log_odds = {f: math.log((main[f] + 1) / (around[f] + 1)) for f in main | around}
        # Pages without a label are main text throughout.
        words = Counter()
        for page, runs in zip(pages, labelled, strict=True):
            plain = all(place == UNKNOWN for _, place in runs)
            for (n, truth), (_, _, place) in zip(runs, _runs(page, self.place), strict=True):
                words[place, plain or truth == MAIN] += n
        odds = {p: math.log((words[p, True] + 0.5) / (words[p, False] + 0.5)) for p in (MAIN, UNKNOWN, AROUND)}
        self.word = {p: max(0.0, w) for p, w in odds.items()}
        self.tag = -min(w for w in self.word.values() if w) / 20

    def place(self, tag: str, attributes: str, around: int) -> int:
        if around == AROUND:
            return AROUND
        odds = sum(self.log_odds.get(feature, 0.0) for feature in _features(tag, attributes, around))
        if odds < -1 and tag not in _HOLDERS:
            return AROUND
        return MAIN if odds > 1 else around


def main_text(page: str, weights: Weights) -> str:
    """The main text: one line per block, white space inside a block turned into single spaces.

    Where elements name the main text, text outside them counts as surroundings.
    """
    runs = list(_runs(page, weights.place))
    word = dict(weights.word)
    if any(place == MAIN and text.strip() for text, _, place in runs):
        word[UNKNOWN] = word[AROUND]
    best = total = 0.0
    first = start = end = 0
    for k, (text, _, place) in enumerate(runs):
        total += word[place] * len(text.split())
        if total > best:
            best, start, end = total, first, k + 1
        total += weights.tag
        if total <= 0:
            total, first = 0.0, k + 1
    blocks = [[]]
    for text, tag, place in runs[start:end]:
        if word[place] > 0:
            blocks[-1].append(text)
        if tag == "br":
            blocks[-1].append(" ")
        elif tag and tag not in _INLINE:
            blocks.append([])
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


@lru_cache(maxsize=1)
def default_weights() -> Weights:
    return Weights()


def extract_text(page: Column | str, weights: Weights | None = None) -> Column:
    """Main text of an HTML column; empty for null, for empty pages and for pages without main text."""
    learned = weights or default_weights()

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(page.as_py() or "", learned) for page in pages], pa.string())

    return extracted(page)
