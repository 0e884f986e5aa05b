"""Cuts web pages into leaf blocks, and makes labelled pages to learn from."""

from __future__ import annotations

from html import escape
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Void elements that part the words around them.
BREAKS = frozenset(["br", "hr"])
#: Elements whose text is never shown as part of the page.
HIDDEN = frozenset("head script style template noscript textarea select iframe svg object".split())
#: An open element of these kinds ends where the next one of the same kind begins.
SELF_ENDING = frozenset("p li tr td th dt dd option".split())


class Block(NamedTuple):
    """Text between two block-level tags: the names around it, outermost first, and link text."""

    path: tuple[str, ...]
    text: str
    link_chars: int


def _name(tag: str, attrs: list[tuple[str, str | None]]) -> str:
    """The tag with the words of its class, id and role, such as ``div site footer``."""
    marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
    if not marks:
        return tag
    return " ".join([tag, *"".join(c if c.isalnum() else " " for c in marks).lower().split()])


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.hidden = self.links = self.link_chars = 0
        self.parts: list[str] = []
        self.blocks: list[Block] = []

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            path = tuple(name for tag, name in self.open if tag not in INLINE)
            self.blocks.append(Block(path, text, self.link_chars))
        self.parts, self.link_chars = [], 0

    def _drop_from(self, place: int):
        for tag, _ in self.open[place:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[place:]

    def handle_starttag(self, tag, attrs):
        if tag == "body" and self.hidden:
            self._drop_from(0)  # the head was left open
        if tag in VOID:
            if tag in BREAKS:
                self.parts.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            if tag in SELF_ENDING:
                for place in range(len(self.open) - 1, -1, -1):
                    if self.open[place][0] == tag:
                        self._drop_from(place)
                        break
                    if self.open[place][0] not in INLINE:
                        break
        self.open.append((tag, _name(tag, attrs)))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        if tag in BREAKS or tag not in VOID | INLINE:
            self.parts.append(" ")

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self._drop_from(place)
                break
            if tag in INLINE and self.open[place][0] not in INLINE:
                break

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.link_chars += len(data)


def blocks_of(html: str | None) -> list[Block]:
    """The blocks of a page in order. Inline tags leave no gap in the text, line breaks one space."""
    parser = _BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


# Names that pages give to their parts. Generated pages draw from them.
MAIN_NAMES = ["article", "main", "section", "div content", "div post", "div entry", "div article body",
              "div story", "div main text", "div page content"]
ASIDE_NAMES = {
    "menu": ["nav", "div menu", "ul nav", "div navbar", "div breadcrumb", "nav main menu",
             "div navigation", "ul breadcrumbs", "div toc", "ul menu"],
    "header": ["header", "div header", "div masthead", "div banner", "header site header", "div top bar",
               "div logo"],
    "footer": ["footer", "div footer", "div copyright", "footer site footer", "div bottom", "div legal",
               "div imprint"],
    "sidebar": ["aside", "div sidebar", "div related", "div widget", "aside recommended", "div popular",
                "div social share", "div tags", "aside related posts"],
    "notice": ["div cookie notice", "div notice", "div alert", "div consent", "div popup", "div modal",
               "div subscribe", "div newsletter", "section cookie banner", "div gdpr", "div paywall"],
    "advert": ["div ad", "div ads", "div advert", "div sponsored", "div promo", "aside ad slot",
               "div advertisement", "div promotion", "section sponsor"],
    "form": ["form", "form search", "form login", "form contact", "div search form"],
    "comments": ["div comments", "section comments", "ol comment list", "div reader comments",
                 "div respond", "div discussion", "ul comments", "div comment thread", "div disqus thread"],
}
PHRASES = {
    "menu": "home about contact news archive login",
    "header": "welcome search menu log in sign up",
    "footer": "© copyright all rights reserved privacy terms imprint contact",
    "sidebar": "related popular most read share tweet more from",
    "notice": "we use cookies accept decline subscribe to our newsletter this site",
    "advert": "advertisement sponsored buy now offer save shop",
    "form": "name email submit send search password",
    "comments": "reply comments says ago like posted by great post thanks",
}


def generated_page(rng: np.random.Generator, texts: list[str]) -> list[tuple[str, bool]]:
    """Pieces of one page's HTML, each with whether its text belongs to the article.

    Parts other than the article come in any number, before, after or inside it.
    """
    def text(longest: int) -> str:
        words = texts[rng.integers(len(texts))].split()
        start = rng.integers(max(1, len(words) - longest // 2))
        return escape(" ".join(words[start:start + rng.integers(1, longest + 1)]))

    def opened(name: str) -> tuple[str, str]:
        tag, *marks = name.split()
        mark = "-".join(marks) if rng.random() < 0.5 else " ".join(marks)
        attribute = "id" if rng.random() < 0.3 else "class"
        return (f'<{tag} {attribute}="{mark}">' if marks else f"<{tag}>"), f"</{tag}>"

    def other(kind: str) -> list[tuple[str, bool]]:
        start, end = opened(rng.choice(ASIDE_NAMES[kind]))
        long = kind in ("comments", "notice", "advert", "sidebar")
        pieces = [(start, False)]
        for _ in range(rng.integers(1, 7)):
            words = text(60 if long and rng.random() < 0.6 else 4)
            if rng.random() < 0.4:
                cues = PHRASES[kind].split()
                words = f"{' '.join(rng.choice(cues, min(3, len(cues))))} {words}"
            tag = rng.choice(["p", "li", "div", "h3"])
            link = rng.random() < (0.9 if kind == "menu" else 0.2)
            words = f'<a href="/x">{words}</a>' if link else words
            pieces.append((f"<{tag}>{words}</{tag}>", False))
        return [*pieces, (end, False)]

    def some(kinds: list[str], chance: float) -> list[tuple[str, bool]]:
        return [p for kind in kinds if rng.random() < chance for p in other(kind)]

    start, end = opened(rng.choice(MAIN_NAMES))
    inside: list[tuple[str, bool]] = [(f"<h1>{text(12)}</h1>", True)] if rng.random() < 0.8 else []
    for _ in range(rng.integers(1, 12)):
        tag = rng.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "div", "td", "pre"])
        inside.append((f"<{tag}>{text(5 if rng.random() < 0.3 else 80)}</{tag}>", True))
        if rng.random() < 0.12:
            inside += other(rng.choice(["advert", "sidebar", "notice", "form", "menu", "comments"]))
    outer, close = opened(rng.choice(["div wrapper", "div page", "div container", "main", "div"]))
    return [
        *some(["notice", "header", "menu", "advert", "form", "sidebar"], 0.5), (outer, False),
        (start, False), *inside, (end, False), *some(["comments", "sidebar", "advert"], 0.4),
        (close, False), *some(["comments", "sidebar", "form", "notice", "advert", "footer"], 0.5),
    ]
