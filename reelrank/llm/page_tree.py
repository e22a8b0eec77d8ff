"""The block elements of an HTML page, with the text of each and figures about them."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold text to read.
SILENT = set("head script style noscript template title svg math iframe object canvas select textarea button option audio video".split())
#: An element that starts inside one of these, up to the given container, ends it.
ENDS = {"li": ("li", {"ul", "ol", "menu"}), "dt": ("dt dd", {"dl"}), "dd": ("dt dd", {"dl"}), "tr": ("tr", {"table"}), "td": ("td th", {"tr", "table"}), "th": ("td th", {"tr", "table"})}
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    __slots__ = ("tag", "names", "parent", "depth", "place", "children", "letters", "linked", "marks", "main")

    def __init__(self, tag: str, attributes: dict[str, str | None], parent: int, depth: int, place: int):
        self.tag, self.parent, self.depth, self.place = tag, parent, depth, place
        named = " ".join(attributes.get(k) or "" for k in ("class", "id", "role"))
        self.names = [word.lower() for word in WORD.findall(named)]
        self.children: list[int] = []
        self.letters = self.linked = self.marks = 0
        self.main = attributes.get("data-main")


class PageTree(HTMLParser):
    """Parses a page: `elements` in page order, and `pieces` of text as (element, text).

    Inline elements belong to the block around them.  Markup may be broken: what
    is left open ends with its container, and stray end tags are ignored.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("page", {}, -1, 0, 0)]
        self.pieces: list[tuple[int, list[str]]] = []
        self.open: list[tuple[str, int]] = [("page", 0)]
        #: For each tag, the places in `open` where it stands, so that no search walks through all open elements.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.silent = self.links = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.pieces.append((-1, []))
            if self.places["p"]:
                self.handle_endtag("p")
        if tag in ENDS:
            names, limits = ENDS[tag]
            last, name = max((self._last(name), name) for name in names.split())
            if last > max(map(self._last, limits)):
                self.handle_endtag(name)
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        at = self.open[-1][1]
        if tag not in INLINE:
            self.elements.append(Element(tag, dict(attrs), at, self.elements[at].depth + 1, len(self.elements[at].children)))
            self.elements[at].children.append(len(self.elements) - 1)
            at = len(self.elements) - 1
        self._push(tag, at)
        self.links += tag == "a"

    def _last(self, tag: str) -> int:
        """Where the innermost open element of this tag stands, or -1."""
        return self.places[tag][-1] if self.places[tag] else -1

    def _push(self, tag: str, at: int) -> None:
        self.places[tag].append(len(self.open))
        self.open.append((tag, at))
        self.silent += tag in SILENT

    def handle_endtag(self, tag: str) -> None:
        if not self.places[tag]:
            return
        if tag not in INLINE:
            self.pieces.append((-1, []))
        while True:
            name, at = self.open.pop()
            self.places[name].pop()
            self.silent -= name in SILENT
            self.links -= name == "a"
            if name == tag:
                return
            if tag in INLINE and name not in INLINE:
                # An inline end tag beyond its block: the blocks stay open.
                self._push(name, at)
                return

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        at = self.open[-1][1]
        if not self.pieces or self.pieces[-1][0] != at:
            self.pieces.append((at, []))
        self.pieces[-1][1].append(data)
        size = len(data.strip())
        self.elements[at].letters += size
        self.elements[at].linked += size if self.links else 0
        self.elements[at].marks += data.count(".") + data.count(",")

    def blocks(self) -> list[tuple[int, str]]:
        """The texts of blocks in page order, with single spaces, and the element of each."""
        texts = [(at, " ".join("".join(parts).split())) for at, parts in self.pieces if at >= 0]
        return [(at, text) for at, text in texts if text]

    def features(self, scores: dict[str, float]) -> np.ndarray:
        """One row for each element; `scores` tells how far a tag or attribute word speaks for main text."""
        elements = self.elements
        sums = np.array([[e.letters, e.linked, e.marks, 1] for e in elements], float)
        for i in range(len(elements) - 1, 0, -1):
            sums[elements[i].parent] += sums[i]
        rows = np.zeros((len(elements), 15))
        for i, e in enumerate(elements):
            letters, linked, marks, inside = sums[i]
            around = elements[e.parent].children if i else [0]
            named = [scores.get(name, 0.0) for name in e.names] or [0.0]
            above = rows[e.parent] if i else np.zeros(15)
            own = scores.get("<" + e.tag, 0.0)
            rows[i] = (
                own, min(named), max(named), min(above[3], own, *named), e.depth, np.log1p(letters), linked / (letters + 1), marks / (letters + 1),
                letters / inside, len(e.children), e.place / len(around), len(around),
                letters / (sums[e.parent][0] + 1) if i else 1, letters / (sums[0][0] + 1), above[0] if i else 0,
            )
        return rows
