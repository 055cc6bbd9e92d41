"""Parse HTML pages into trees of block elements and text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

from aidmatch.llm.extraction.cues import TAG_CUES, read_attributes

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (script|style|title|textarea)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >?
      | !(?=--) .*? (?:-->|\Z)
      | [!?/] [^>]*+ >?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# HTML element categories: inline, void (no content), not rendered as text, and document-level.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base br col embed hr input link meta param track".split())
_NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object svg template video".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}


class DomForest(NamedTuple):
    """DOM nodes of a batch of pages in document order, so node ``i`` has the subtree ``i:end[i]``.

    A page's root is its own parent. Only text blocks, which are leaves, have non-empty text.
    """

    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    cues: np.ndarray
    n_chars: np.ndarray
    n_link_chars: np.ndarray
    n_tags: np.ndarray
    texts: list[str]

    @property
    def roots(self) -> np.ndarray:
        """The root node index of each page."""
        return np.flatnonzero(self.depth == 0)

    def levels(self) -> list[np.ndarray]:
        """Return the non-root node indices grouped by increasing depth."""
        by_depth = np.argsort(self.depth, kind="stable")
        return np.split(by_depth, np.cumsum(np.bincount(self.depth)))[1:-1]


class _PageParser:
    """Parses one page and appends its nodes to lists shared across pages."""

    def __init__(self, nodes: list[list[int]], texts: list[str]):
        self._nodes, self._texts = nodes, texts
        self._open = [("", len(nodes), False)]
        self._n_open: Counter[str] = Counter()
        self._in_link = False
        self._start_block()
        nodes.append([len(nodes), 0, 0, 0, 0, 0, 1])
        texts.append("")

    def read(self, html: str) -> None:
        parts = iter(_MARKUP_PATTERN.split(html))
        self._add_text(next(parts))
        for _, closing, tag, attributes, text in zip(parts, parts, parts, parts, parts):
            if tag:
                tag = tag.lower()
                if tag in _VOID_TAGS:
                    self._add_text(" ")
                elif closing:
                    self._end_tag(tag)
                elif tag not in _DOCUMENT_TAGS:
                    self._start_tag(tag, attributes)
            if text:
                self._add_text(text)
        self._end_block()
        while self._open:
            self._close()

    def _start_block(self) -> None:
        self._parts: list[str] = []
        self._cues = self._n_link_chars = self._n_tags = 0

    def _add_text(self, text: str) -> None:
        if not self._open[-1][2] and (self._parts or not text.isspace()):
            self._parts.append(unescape(text))
            if self._in_link:
                self._n_link_chars += len(text)

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            parent = self._open[-1][1]
            end = len(self._nodes) + 1
            depth = len(self._open)
            n_link_chars = min(self._n_link_chars, len(text))
            self._nodes.append(
                [parent, end, depth, self._cues, len(text), n_link_chars, self._n_tags]
            )
            self._texts.append(text)
        self._start_block()

    def _start_tag(self, tag: str, attributes: str) -> None:
        cues, hidden = read_attributes(attributes) if attributes else (0, False)
        hidden = hidden or tag in _NON_TEXT_TAGS
        if hidden and (tag == "img" or attributes.endswith("/")):
            return
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            if not self._open[-1][2]:
                self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        _, parent, parent_hidden = self._open[-1]
        if hidden or parent_hidden:
            self._open.append((tag, parent, True))
        elif tag in _INLINE_TAGS:
            self._n_tags += 1
            self._in_link |= tag == "a"
            self._cues |= 0 if self._parts else cues
            return
        else:
            self._nodes.append(
                [parent, 0, len(self._open), cues | TAG_CUES.get(tag, 0), 0, 0, 1]
            )
            self._open.append((tag, len(self._texts), False))
            self._texts.append("")
        self._n_open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._n_open.get(tag):
            while self._close() != tag:
                pass
        elif tag == "p":
            self._add_text(" ")

    def _close(self) -> str:
        tag, node, hidden = self._open[-1]
        if not hidden:
            self._end_block()
            self._nodes[node][1] = len(self._nodes)
        self._open.pop()
        self._n_open[tag] -= 1
        return tag


def parse(pages: Iterable[str | None]) -> DomForest:
    """Parse one or more pages, dropping scripts, styles, comments and hidden elements.

    In text blocks, character references are decoded and whitespace is collapsed to single spaces.
    """
    nodes, texts = [], []
    for html in pages:
        _PageParser(nodes, texts).read((html or "").removeprefix("\N{BYTE ORDER MARK}"))
    return DomForest(*np.array(nodes, dtype=np.int64).T.copy(), texts)
