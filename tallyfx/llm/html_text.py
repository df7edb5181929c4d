"""Main text of web pages by tree scoring.

Each block of text passes points for its length and commas to the elements around it,
fewer with every step up, and links cost points.  The container with the most points is
the article.  Beside an <article> or <main>, siblings that score or read like a part of it are
kept too.  A page without them keeps all text that does not consist of links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset(
    "head title script style noscript template iframe object svg canvas audio video nav footer aside button select textarea dialog menu".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: An opening tag ends these open elements, up to the nearest of their containers.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
#: Words in class, id or role that mark a part as no article text.
NOISE = frozenset(
    "ad ads adverts advert advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice newsletter subscribe "
    "signup sidebar comment comments disqus respond menu navbar navigation nav breadcrumb breadcrumbs pagination pager share sharing social "
    "related recommended popup modal overlay footer contentinfo complementary search login widget toolbar".split()
)
#: Noise that may be longer than the article.
REMARKS = frozenset("comment comments disqus respond".split())
#: Words that may stand beside a noise word in an id; with any other word the id names a heading or chapter.
PARTS = frozenset(
    "area article articles bar block bottom box button buttons container content div form global google gpt header inner left links list main "
    "menu news outer page panel post posts primary right secondary section site slot stories top unit wrap wrapper".split()
)
#: What follows these in a name is said of the layout around the element.
MODIFIERS = frozenset("has with without no not".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A block with so many characters outside links reads like part of an article.
SENTENCE_CHARS = 50
STEPS_UP = 4
SIBLING_SHARE = 0.2
ARTICLE_POINTS = 2.0
MOST_LINKED = 0.3


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    silent: bool = False
    noise: frozenset[str] = frozenset()
    parts: list[Element | str] = field(default_factory=list)
    points: float = 0.0
    chars: int = 0
    linked: int = 0

    def links(self) -> float:
        return self.linked / self.chars if self.chars else 0.0

    def score(self) -> float:
        return self.points * (1 - self.links()) * (ARTICLE_POINTS if self.tag in ("article", "main") else 1)


def _noise_words(names: str, is_id: bool = False) -> set[str]:
    """Words of a class, id or role that mark the element itself as no article text."""
    found: set[str] = set()
    for name in names.lower().split():
        said = [w for w in re.split(r"[^a-z]+", name) if w]
        own = said[: next((i for i, w in enumerate(said) if w in MODIFIERS), len(said))]
        if not is_id or NOISE.union(PARTS).issuperset(own):
            found |= NOISE.intersection(own)
    return found


class _Tree(HTMLParser):
    """Element tree of a page; forgives missing and stray tags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.elements = [self.root]
        self.feed(html)
        self.close()
        self._silence_noise()

    def _silence_noise(self) -> None:
        """Silence forms and elements named as noise, but none that wraps an article or all that reads like one."""
        doubtful = [e for e in self.elements if e.noise or e.tag == "form"]
        if not doubtful:
            return
        chars: dict[Element, int] = {}
        holds: set[Element] = set()
        for element in reversed(self.elements):  # parts come before what holds them
            inner = [p for p in element.parts if isinstance(p, Element) and not p.silent]
            chars[element] = sum(len("".join(p.split())) for p in element.parts if isinstance(p, str)) + sum(chars[p] for p in inner)
            if any(p in holds or p.tag in ("article", "main") and not p.noise for p in inner):
                holds.add(element)
        for element in doubtful:
            if element in holds or element.tag in ("html", "body", "article", "main"):
                continue
            element.silent = True
            most = 2 * chars[element] > chars[self.root] and self.root not in holds
            if most and REMARKS.isdisjoint(element.noise):
                element.silent = any(len(words) - linked >= SENTENCE_CHARS for _, words, linked in _blocks(self.root))

    def _close(self, tags: set[str] | frozenset[str], within: set[str] | frozenset[str]) -> None:
        node = self.at
        while node.parent is not None and node.tag not in within:
            if node.tag in tags:
                self.at = node.parent
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.at.parts.append(" ")
            return
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        elif tag in BLOCKS:
            self._close({"p"}, BLOCKS - {"p"})
        named = dict(attrs)
        self.at.parts.append(node := Element(tag, self.at, self._is_silent(tag, named), self._noise(tag, named)))
        self.elements.append(node)
        self.at = node

    def _is_silent(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in SILENT or "hidden" in attrs or attrs.get("aria-hidden") == "true":
            return True
        if tag == "header":
            node = self.at
            while node is not None and node.tag not in ("article", "main"):
                node = node.parent
            return node is None
        return False

    def _noise(self, tag: str, attrs: dict[str, str | None]) -> frozenset[str]:
        if tag in HEADINGS:
            return frozenset()
        named = _noise_words(f"{attrs.get('class') or ''} {attrs.get('role') or ''}")
        return frozenset(named | _noise_words(attrs.get("id") or "", is_id=True))

    def handle_endtag(self, tag: str) -> None:
        # An inline end tag never closes a block around it.
        self._close({tag}, frozenset({"html"}) if tag in BLOCKS or tag in SILENT else BLOCKS)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)


def _blocks(top: Element) -> Iterator[tuple[Element, str, int]]:
    """(element, text, linked characters) of each block in page order, white space made single."""
    owner, text, linked = top, [], 0
    stack: list[tuple[Element, int, bool]] = [(top, 0, False)]
    while stack:
        node, i, in_link = stack.pop()
        if i == 0 and node.tag in BLOCKS or i == len(node.parts) and node.tag in BLOCKS:
            if words := " ".join("".join(text).split()):
                yield owner, words, min(linked, len(words))
            text, linked = [], 0
            owner = node if i == 0 and node.parts else (node.parent or top)
        if i == len(node.parts):
            continue
        stack.append((node, i + 1, in_link))
        part = node.parts[i]
        if isinstance(part, str):
            text.append(part)
            linked += len(part) if in_link else 0
        elif not part.silent:
            if part.parts:
                stack.append((part, 0, in_link or part.tag == "a"))
            elif part.tag in BLOCKS:
                stack.append((part, 0, in_link))


def _score(root: Element) -> list[Element]:
    """Give every element its points and counts; returns those with points."""
    scored: dict[int, Element] = {}
    for owner, words, linked in _blocks(root):
        points = 1 + words.count(",") + min(len(words) / 100, 3)
        node = owner.parent if owner.tag in ("p", "pre", "li", "h1", "h2", "h3", "h4", "h5", "h6") and owner.parent else owner
        inner, step = owner, 1
        while inner is not None:
            inner.chars += len(words)
            inner.linked += linked
            inner = inner.parent
        while node is not None and step <= STEPS_UP:
            node.points += points / step
            scored[id(node)] = node
            node, step = node.parent, step + 1
    return list(scored.values())


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, in page order; empty for null and text-free pages."""
    root = _Tree(html or "").root
    scored = _score(root)
    if not scored:
        return ""
    best = max(scored, key=Element.score)
    node = best
    while node is not None:  # a part of an article stands for the whole of it
        if node.tag in ("article", "main"):
            best = node
        node = node.parent
    if best.tag not in ("article", "main"):
        _silence_links(root, best)
        return "\n".join(words for _, words, linked in _blocks(root) if linked <= MOST_LINKED * len(words))
    kept = [best]
    if best.parent is not None:
        kept = [e for e in best.parent.parts if isinstance(e, Element) and not e.silent and (e is best or _belongs(e, best))]
    return "\n".join(words for part in kept for _, words, _ in _blocks(part))


def _silence_links(top: Element, best: Element) -> None:
    """Silence the outermost elements below ``top`` that mostly consist of links, but none that holds ``best``."""
    around, waiting = set(), [top]
    while best is not None:
        around.add(best)
        best = best.parent
    while waiting:
        for part in waiting.pop().parts:
            if isinstance(part, Element) and not part.silent and part.tag in BLOCKS:
                part.silent = part not in around and part.links() > MOST_LINKED
                if not part.silent:
                    waiting.append(part)


def _belongs(sibling: Element, best: Element) -> bool:
    if sibling.links() > MOST_LINKED or not sibling.chars:
        return False
    if sibling.tag in ("h1", "h2"):
        return True
    return sibling.score() >= SIBLING_SHARE * best.score() or (sibling.tag == "p" and sibling.chars > 80)


def main_text_column(html: Column) -> Column:
    """``main_text`` of each page."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    return extracted(html)
