"""Extract naming hints from an HTML element's classes, ids and labels to identify its role in the page."""

from __future__ import annotations

import re

from revmart.llm.markup import Box

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tokens that identify an article. CONTENT_WORDS adds those that identify its container.
ARTICLE_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = ARTICLE_WORDS | {"content", "main"}

# Matches names or suffixes that describe a state or topic rather than a page section.
_MODIFIER_PATTERN = re.compile(
    r"(?:^(?:author|category|format|tag)|(?:^|[-_]+)(?:has|is|no|with|without))[-_].*"
    r"|^.*[-_](?:allowed|closed|disabled|enabled|free|open)$"
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Matches page or post numbers, as opposed to grid column widths.
_SERIAL = re.compile(r"(?<=[-_])\d+|\d{3,}")
_GRID_PREFIXES = ("col", "grid", "span")
_MAX_SEGMENT_LENGTH = 80


def extract_name_tokens(element: Box) -> set[str]:
    """Return lowercase tokens from an element's classes, id, microdata property, ARIA label and custom tag."""
    if not element.attributes and "-" not in element.tag:
        return set()
    names = _extract_names(element, "class", "itemprop") + (
        [element.tag] if "-" in element.tag else []
    )
    if not _has_id_from_title(element):
        names += _extract_names(element, "id")
    # Skip longer labels, which are titles rather than names.
    if (
        len(label_words := element.attributes.get("aria-label", "").split()) <= 2
        and element.tag != "article"
    ):
        names += label_words
    tokens = {token.lower() for name in names for token in _WORD.findall(name)}
    return (
        tokens - {"header"}
        if element.tag in HEADINGS or element.tag in ("th", "thead")
        else tokens
    )


def build_path_segment(element: Box) -> str:
    """Join the tag and sorted names into a length-limited segment, replacing page-specific numbers with ``#``."""
    names = _extract_names(element, "id", "class")
    normalized = {
        name if name.startswith(_GRID_PREFIXES) else _SERIAL.sub("#", name)
        for name in names
    }
    return ".".join([element.tag, *sorted(normalized)])[:_MAX_SEGMENT_LENGTH].replace(
        ">", ""
    )


def _extract_names(element: Box, *attributes: str) -> list[str]:
    raw_names = [
        name
        for attribute in attributes
        for name in element.attributes.get(attribute, "").split()
    ]
    return [
        stripped
        for name in raw_names
        if (stripped := _MODIFIER_PATTERN.sub("", name[:_MAX_SEGMENT_LENGTH]))
    ]


def _has_id_from_title(element: Box) -> bool:
    """Check whether a heading or section id is likely a slug of its title, which can contain arbitrary words."""
    id_attr = element.attributes.get("id", "")
    return (
        not id_attr.startswith("comment")
        if element.tag in HEADINGS
        else element.tag == "section" and id_attr.count("-") > 1
    )
