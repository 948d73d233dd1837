"""Web pages as a row of text blocks, each with what its place and its text say about it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

#: Elements that never show text.
HIDDEN = {"head", "script", "style", "template", "noscript", "iframe", "object", "svg", "canvas", "title"}
#: Other forms of a formula, beside the one that shows.
HIDDEN |= {"annotation", "annotation-xml"}
#: Elements that may stand in a head; any other one, or text, ends it.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Elements inside a line of text; all others start a block of their own.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr br img"
    " math annotation annotation-xml maction merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot"
    " mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
INLINE_SHOWN = INLINE - HIDDEN
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next of their kind, or a block, begins.
ENDS_BEFORE_BLOCK = {"p"}
ENDS_BEFORE_ITS_KIND = {"li", "dt", "dd", "tr", "td", "th", "option"}


class BlockParser(HTMLParser):
    """Collects ``(text, features)`` of each block; missing and surplus end tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, frozenset[str]]] = []
        self.open: list[tuple[str, frozenset[str]]] = []
        self.n_open: Counter = Counter()  # by name, so that surplus end tags aren't searched for
        self.hidden = 0
        self.text: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            around = self.open[-1][1] if self.open else frozenset()
            self.blocks.append((text, around | frozenset(text_features(text, self.linked))))
        self.text, self.linked = [], 0

    def leave(self, depth: int) -> None:
        self.hidden -= sum(tag in HIDDEN for tag, _ in self.open[depth:])
        self.n_open.subtract(tag for tag, _ in self.open[depth:])
        del self.open[depth:]

    def end_head(self) -> None:
        if not self.n_open["head"]:
            return
        for depth, (tag, _) in enumerate(self.open):
            if tag == "head":
                self.leave(depth)
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.end_head()
        if tag not in INLINE:
            self.end_block()
            if any(t in ENDS_BEFORE_BLOCK for t, _ in self.open[-8:]):
                self.close_within(ENDS_BEFORE_BLOCK)
            if tag in ENDS_BEFORE_ITS_KIND:
                self.close_within({tag})
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        around = self.open[-1][1] if self.open else frozenset()
        if tag not in INLINE:
            around = around | frozenset(place_features(tag, attrs))
        self.open.append((tag, around))
        self.n_open[tag] += 1
        self.hidden += tag in HIDDEN

    def close_within(self, tags: set[str]) -> None:
        """End an open element of ``tags`` unless another block has begun inside it."""
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in tags:
                self.leave(depth)
                return
            if self.open[depth][0] not in INLINE_SHOWN:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if not self.n_open[tag]:
            return
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self.leave(depth)
                return
            if tag in INLINE_SHOWN and self.open[depth][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.end_head()
        if not self.hidden:
            self.text.append(data)
            if any(tag == "a" for tag, _ in self.open[-4:]):
                self.linked += len(data.strip())


def place_features(tag: str, attrs: list[tuple[str, str | None]]) -> Iterator[str]:
    """The element's name and the words of its class, id and role."""
    yield f"in:{tag}"
    for name, value in attrs:
        if name in ("class", "id", "role") and value:
            for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value):
                yield f"named:{word.lower()}"


def text_features(text: str, linked: int) -> Iterator[str]:
    words = text.count(" ") + 1
    yield f"words:{min(words.bit_length(), 7)}"
    yield f"linked:{min(4, 4 * linked // len(text))}"
    yield "ends:sentence" if text[-1] in ".!?:…”\"" else "ends:open"
    if text[0] == "©" or re.match(r"(?i)copyright\b", text):
        yield "starts:copyright"


def blocks(html: str) -> list[tuple[str, frozenset[str]]]:
    """All visible blocks of a page in order."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks
