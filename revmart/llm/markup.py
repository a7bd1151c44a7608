"""Lenient parsing of a possibly malformed HTML page into text blocks and the block-level boxes containing them."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

# Elements that can contain an article, followed by the other elements that start a new text block.
CONTAINERS = frozenset("article center div form main section td".split())
_BLOCK_TAGS = CONTAINERS.union(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6
    header hgroup legend li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
)
# Void and document-structure elements, followed by elements whose content is not readable text.
_IGNORED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_SKIPPED_CONTENT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# The open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Unterminated markup matches to the end of the page, so it is scanned only once.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_ADVERT = re.compile(r"(?:^|\s)(?:ads?|advert\w*|sponsor\w*)(?![^\s_-])", re.IGNORECASE)
# Python's integer string conversion limit rejects numbers with thousands of digits.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Box:
    """A block-level element spanning the page's ``blocks[first:end]``. ``links`` counts links outside nested boxes."""

    tag: str
    attributes: dict[str, str]
    parent: Box | None
    first: int
    end: int = 0
    links: int = 0


class Block(NamedTuple):
    """A run of text with no block-level tag or line break. ``linked`` counts its characters inside links."""

    text: str
    linked: int
    box: Box


class _OpenElement(NamedTuple):
    tag: str
    box: Box
    box_place: int
    in_link: bool
    is_unread: bool


class Page:
    """A parsed page, with its ``blocks`` and ``boxes`` in document order. The first box is the body.

    Character references are decoded, and whitespace is trimmed and collapsed. Text in scripts, styles, comments,
    controls, inline ads and hidden elements is skipped. Unclosed elements are closed with their enclosing element, and
    unmatched end tags are ignored.
    """

    def __init__(self, source: str) -> None:
        self.blocks: list[Block] = []
        self.boxes = [Box("body", {}, None, 0)]
        self._open = [_OpenElement("body", self.boxes[0], 0, False, False)]
        self._places: dict[str, list[int]] = defaultdict(list, body=[0])
        self._pieces: list[str] = []
        self._linked = 0

        parts = _MARKUP.split(
            _OVERSIZED_CHAR_REFERENCE.sub("\ufffd", source.removeprefix("\ufeff"))
        )
        self._add_text(parts[0])
        for is_end_tag, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        self._close_from(0)

    def _add_text(self, text: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(text := html.unescape(text))
            self._linked += (
                len(_normalize_whitespace(text)) if self._open[-1].in_link else 0
            )

    def _start(self, tag: str, source: str) -> None:
        is_box = is_block_level(tag)
        if is_box or tag in ("br", "hr"):
            self._end_block()
        if tag in _IGNORED_TAGS or source == "/" or source.endswith((" /", '"/', "'/")):
            return
        if tag == "a":
            self._end(tag)
        while is_box and (
            (open_tag := self._open[-1].box.tag) == "p"
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close_from(self._open[-1].box_place)

        _, box, box_depth, in_link, skip_text = self._open[-1]
        attributes = (
            {
                name.lower(): "".join(values)
                for name, *values in _ATTRIBUTE.findall(source)
            }
            if source
            else {}
        )
        if is_box:
            self.boxes.append(box := Box(tag, attributes, box, len(self.blocks)))
            box_depth = len(self._open)
        is_link = tag == "a" and "href" in attributes
        box.links += is_link
        self._places[tag].append(len(self._open))
        skip_text = (
            skip_text
            or tag in _SKIPPED_CONTENT_TAGS
            or bool(attributes and _is_hidden(attributes))
        )
        skip_text |= (
            not is_box
            and "class" in attributes
            and _ADVERT.search(attributes["class"]) is not None
        )
        self._open.append(
            _OpenElement(tag, box, box_depth, in_link or is_link, skip_text)
        )

    def _end(self, tag: str) -> None:
        if is_box := is_block_level(tag):
            self._end_block()
        # An inline end tag, such as a stray one in a reader comment, never closes a block-level element.
        if (depths := self._places[tag]) and depths[-1] > (
            0 if is_box else self._open[-1].box_place
        ):
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            closed = self._open.pop()
            self._places[closed.tag].pop()
            closed.box.end = len(self.blocks)

    def _end_block(self) -> None:
        if self._pieces:
            if text := _normalize_whitespace("".join(self._pieces)):
                self.blocks.append(
                    Block(text, min(self._linked, len(text)), self._open[-1].box)
                )
            self._pieces, self._linked = [], 0


def is_block_level(tag: str) -> bool:
    """Return whether the tag starts a new block. Custom elements (hyphenated names) count as block-level."""
    return tag in _BLOCK_TAGS or "-" in tag


def _normalize_whitespace(text: str) -> str:
    """Trim and collapse whitespace. Most text can skip the split, as a plain space is the only printable whitespace."""
    text = text.strip()
    return text if "  " not in text and text.isprintable() else " ".join(text.split())


def _is_hidden(attributes: dict[str, str]) -> bool:
    is_invisible = (
        "style" in attributes and _INVISIBLE.search(attributes["style"]) is not None
    )
    return (
        is_invisible
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
