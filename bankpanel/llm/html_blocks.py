"""The text blocks of a web page, each with the path of elements it stands in."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that end a block of text; all others run within one.
BREAKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("script style title template noscript textarea select svg iframe object".split())
# Elements that end an open one of the same kind, as their end tags may be left out.
_REPEATED = frozenset("p li dt dd tr td th option".split())
# A tag or comment that the end of the page cuts off.
_CUT_OFF = re.compile(r"<(?:[A-Za-z/?][^<>]*|!(?:--(?:(?!-->).)*|[^<>]*))\Z", re.DOTALL)
_MARK = re.compile(r"[a-z]+")
# Lists and tables, whose items do not end an item around them.
_LISTS = ("ul", "ol", "dl", "table")


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    """Distinct tags, and class and id words marked with a dot, from the page down to the block."""
    linked: int
    """Characters that stand in links."""


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        # Where in ``open`` the elements of each tag are.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.parts: list[str] = []
        self.linked = self.in_link = 0
        self.unseen: str | None = None

    def handle_starttag(self, tag, attrs):
        if self.unseen:
            return
        if tag in UNSEEN:
            self.unseen = tag
            return
        if tag in BREAKS:
            self.flush()
            if tag in _REPEATED:
                self.leave(tag)
            else:
                self.leave("p")
        elif tag == "br":
            self.parts.append(" ")
        if tag in EMPTY:
            return
        self.in_link += tag == "a"
        marks = [f".{m}" for name, value in attrs if name in ("class", "id", "role") and value for m in _MARK.findall(value.lower())]
        self.places[tag].append(len(self.open))
        # Elements that add nothing share the path of the one around them, however deep they are.
        around = self.open[-1][1] if self.open else ()
        new = dict.fromkeys(m for m in (tag, *marks) if m not in around)
        self.open.append((tag, (*around, *new) if new else around))

    def handle_endtag(self, tag):
        if self.unseen:
            if tag == self.unseen:
                self.unseen = None
            return
        if tag in BREAKS:
            self.flush()
        self.leave(tag)

    def handle_data(self, data):
        if not self.unseen:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)

    def leave(self, tag):
        if not self.places[tag]:
            return
        last = self.places[tag][-1]
        # A list item does not end the one that a list inside it stands in.
        if tag in _REPEATED and any(self.places[t] and self.places[t][-1] > last for t in _LISTS):
            return
        for t, _ in self.open[last:]:
            self.places[t].pop()
            self.in_link -= t == "a"
        del self.open[last:]

    def flush(self):
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(text, self.open[-1][1] if self.open else (), self.linked))
            self.parts, self.linked = [], 0


def read_blocks(html: str | None) -> list[Block]:
    """Blocks in page order, with character references decoded and white space joined.

    Scripts, styles, comments, the title and form choices are not text.  Unclosed and
    misplaced tags are tolerated; null or empty pages have no blocks.
    """
    reader = _Reader()
    reader.feed(_CUT_OFF.sub("", html or ""))
    reader.close()
    reader.flush()
    return reader.blocks
