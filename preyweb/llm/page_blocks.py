"""Split an HTML page into text blocks annotated with features derived from its markup."""

import re
from collections import Counter
from html import unescape
from itertools import count
from typing import NamedTuple

from preyweb.llm.markup import BLOCK_TAGS, HIDDEN_CONTENT, TAG_REST
from preyweb.llm.page_elements import NO_CONTAINER, Element, ElementCache

_MARKUP = re.compile(
    rf"(?is){HIDDEN_CONTENT}|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<rest>{TAG_REST})"
)
# `unescape` raises on references with thousands of digits. Numbers this long are not code points.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)


class Block(NamedTuple):
    """A block of decoded, whitespace-normalized text and the features of its `Element`."""

    text: str
    label: str
    scope: int
    box: int
    is_furniture: bool
    is_mostly_links: bool


def extract_blocks(html: str, cache: ElementCache | None = None) -> list[Block]:
    """Return all visible blocks in document order. Tolerates unclosed and unmatched tags."""
    html = _OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html)
    parser = _BlockParser(cache or ElementCache())
    position = 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, raw_attrs = match.groups()
        if is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), raw_attrs)
    parser.add_text(html[position:])
    parser.end_block()
    content_containers = (NO_CONTAINER, _find_content_container(parser.blocks))
    return [
        block if block.box in content_containers else block._replace(is_furniture=True)
        for block in parser.blocks
    ]


def _find_content_container(blocks: list[Block]) -> int:
    """Find the main content container: it has an `h1` and more prose than lies outside containers."""
    prose_chars = Counter()
    candidates = [NO_CONTAINER]
    for block in blocks:
        if block.is_furniture:
            continue
        if block.label.partition(".")[0] == "h1":
            candidates.append(block.box)
        elif not block.is_mostly_links:
            prose_chars[block.box] += len(block.text)
    return (
        NO_CONTAINER
        if NO_CONTAINER in candidates[1:]
        else max(candidates, key=lambda c: prose_chars[c])
    )


class _BlockParser:
    def __init__(self, cache: ElementCache) -> None:
        self.blocks: list[Block] = []
        self._known = cache
        self._open = [Element()]
        self._n_open = Counter()
        self._numbers = count(1)
        self._pieces: list[tuple[str, Element]] = []

    def add_text(self, text: str) -> None:
        self._pieces.append((unescape(text), self._open[-1]))

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if tag != "br":
                self.close("p")
            if tag == self._open[-1].tag == "li":
                self.close("li")
        if tag not in _VOID_TAGS and not (tag == "svg" and raw_attrs.endswith("/>")):
            self._open.append(
                self._known.child(self._open[-1], tag, raw_attrs, next(self._numbers))
            )
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        n_before = self._n_open[tag]
        while n_before and self._n_open[tag] == n_before:
            self._n_open[self._open.pop().tag] -= 1

    def end_block(self) -> None:
        """Flush the current block, dropping boilerplate (such as a button) embedded in other text."""
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        visible = [element for text, element in fragments if text.strip()]
        if not visible:
            return
        primary = visible[0]
        if len(fragments) > 1:
            primary = min(visible, key=_boilerplate_rank)
            fragments = [
                f
                for f in fragments
                if _boilerplate_rank(f[1]) <= _boilerplate_rank(primary)
            ]
        text = _normalize_whitespace("".join([text for text, _ in fragments]))
        link_chars = sum(
            [len(text.strip()) for text, element in fragments if element.is_link]
        )
        self.blocks.append(
            Block(
                text,
                primary.label,
                primary.scope,
                primary.box,
                primary.is_furniture,
                2 * link_chars > len(text),
            )
        )


def _normalize_whitespace(text: str) -> str:
    """Collapse whitespace. Space is the only printable whitespace, so most text skips the split."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _boilerplate_rank(element: Element) -> tuple[bool, int]:
    return element.is_furniture, element.box
