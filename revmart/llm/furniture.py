"""Boilerplate detection: separates a page's menus, ads, reader comments and the like from candidate article content."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field

from revmart.llm.markup import CONTAINERS, Box, Page
from revmart.llm.naming import ARTICLE_WORDS, CONTENT_WORDS, HEADINGS

# Tags, ARIA roles and name keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORD = re.compile(
    r"ads?|ad(?:box|sbygoogle|sense|slot|unit)|adv|advert\w*|aside|banners?|breadcrumbs?|comments?|commentlist"
    r"|consent|cookie\w*|copyright|discussion|disqus|footer|gdpr|header|masthead|menus?|modal|nav|navbar|navigation"
    r"|newsletter|notices?|pagination|popup|promos?|recommend\w*|related|repl(?:y|ies)|respon(?:d|ses)|share|sharing"
    r"|sidebars?|signup|social|sponsor\w*|subscribe|toolbar|topbar|trending|widgets?"
)
# Matches the heading that opens a comment section.
_COMMENTS_TITLE = re.compile(
    r"(?:\d+ |reader )?comments(?: \(\d+\))?|\d+ (?:replies|responses)|leave a reply",
    re.I,
)

_LANDMARKS = frozenset("article h1 main th".split())
# Most boxes have these tags, and can skip classification when they have no attributes.
_PLAIN_TAGS = ("li", "p")
_MENU_TAGS = CONTAINERS | {"ol", "ul"}
_MENU_LINK_SHARE = 0.7


@dataclass
class _BoxStats:
    """Statistics for a box and its descendants. Only ``prose`` and ``landmarks`` include boilerplate descendants."""

    prose: int = 0
    length: int = 0
    linked: int = 0
    links: int = 0
    landmarks: set[str] = field(default_factory=set)
    has_content: bool = False

    def add(self, child: _BoxStats, is_boilerplate: bool) -> None:
        self.prose += child.prose
        self.landmarks |= child.landmarks
        if is_boilerplate:
            self.landmarks.add("furniture")
        else:
            self.length += child.length
            self.linked += child.linked
            self.links += child.links
            self.has_content |= child.has_content


def find_boilerplate(page: Page, words_by_box: Mapping[Box, set[str]]) -> set[Box]:
    """Return the boxes of menus, headers, footers, sidebars, notices, ads, forms and comments, with their descendants.

    Boxes that only wrap the page are exempt regardless of their name, as are headings in an article's own header.
    """
    roots = _find_boilerplate_roots(page, words_by_box)
    has_single_h1 = sum(box.tag == "h1" for box in page.boxes) == 1
    outermost_roots, article_boxes = {}, set()
    for box in page.boxes:
        if box in roots or box.parent in outermost_roots:
            outermost_roots[box] = outermost_roots.get(box.parent, box)
        if (
            box.tag in ("article", "main")
            or box.parent in article_boxes
            or (has_single_h1 and words_by_box[box] & ARTICLE_WORDS)
        ):
            article_boxes.add(box)
    return {
        box
        for box, root in outermost_roots.items()
        if not (
            box.tag in HEADINGS
            and root in article_boxes
            and "header" in (root.tag, *words_by_box[root])
        )
    }


def _find_boilerplate_roots(
    page: Page, words_by_box: Mapping[Box, set[str]]
) -> set[Box]:
    """Classify boxes bottom-up and return those that are boilerplate independently of their ancestors."""
    stats_by_box = defaultdict(_BoxStats)
    roots = set()
    for text, link_chars, box in page.blocks:
        stats = stats_by_box[box]
        stats.prose += 0 if box.tag == "h1" else len(text) - link_chars
        stats.length += len(text)
        stats.linked += link_chars

    total_prose = sum(stats.prose for stats in stats_by_box.values())
    for box in reversed(page.boxes[1:]):
        stats = stats_by_box[box]
        stats.links += box.links
        if box.attributes or box.tag not in _PLAIN_TAGS:
            tag_and_role = {box.tag, box.attributes.get("role")}
            stats.landmarks |= tag_and_role & _LANDMARKS
            stats.has_content |= not CONTENT_WORDS.isdisjoint(
                tag_and_role | words_by_box[box]
            )
            if "main" not in stats.landmarks and _is_boilerplate(
                page, box, words_by_box[box], stats, total_prose
            ):
                roots.add(box)
                if box.tag == "aside" or "sidebar" in words_by_box[box]:
                    stats.landmarks.add("sidebar")
        stats_by_box[box.parent].add(stats, box in roots)
    return roots


def _is_boilerplate(
    page: Page, box: Box, words: set[str], stats: _BoxStats, total_prose: int
) -> bool:
    has_titled_article = "h1" in stats.landmarks and "article" in stats.landmarks
    if box.tag in _BOILERPLATE_TAGS or box.attributes.get("role") in _BOILERPLATE_ROLES:
        # A nav or header that contains the article is missing its end tag.
        return not (has_titled_article and box.tag in ("header", "nav"))
    matched_keywords = set(filter(_BOILERPLATE_KEYWORD.fullmatch, words))
    if box.tag == "tr" and "th" in stats.landmarks:
        matched_keywords.discard("header")
    if matched_keywords or box.tag in ("fieldset", "form"):
        return not (
            has_titled_article
            or (
                2 * stats.prose > total_prose
                and _is_content_wrapper(words, matched_keywords, stats)
            )
        )
    if (box.tag not in _MENU_TAGS and "-" not in box.tag) or "h1" in stats.landmarks:
        return False
    is_menu = (
        stats.links > 1
        and stats.linked > _MENU_LINK_SHARE * stats.length
        and "article" not in stats.landmarks
    )
    return is_menu or _starts_comment_section(page, box)


def _is_content_wrapper(
    words: set[str], matched_keywords: set[str], stats: _BoxStats
) -> bool:
    """A frame has the main heading; or content beside furniture, if it is a form or is named after its sidebar."""
    if "h1" in stats.landmarks:
        return True
    if not matched_keywords:
        return stats.has_content and "furniture" in stats.landmarks
    return (
        stats.has_content
        and "sidebar" in stats.landmarks
        and matched_keywords == {"sidebar"} != words
    )


def _starts_comment_section(page: Page, box: Box) -> bool:
    if box.first == box.end:
        return False
    text, _, text_box = page.blocks[box.first]
    return (
        text_box.tag in HEADINGS
        and text_box.parent is box
        and _COMMENTS_TITLE.fullmatch(text) is not None
    )
