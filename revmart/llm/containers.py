"""Score a page's containers as main-content candidates and assign paths that are comparable across pages."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection
from functools import cached_property
from itertools import accumulate
from zlib import crc32

from revmart.llm.furniture import find_boilerplate
from revmart.llm.markup import CONTAINERS, Box, Page
from revmart.llm.naming import (
    ARTICLE_WORDS,
    CONTENT_WORDS,
    HEADINGS,
    build_path_segment,
    extract_name_tokens,
)

_CONTENT_BONUS = 3
# Maximum segments per path, which bounds path length on deeply nested pages.
_PATH_STEPS = 6
# Non-descriptive path segments: the container may be just a paragraph or a table cell.
_GENERIC_TAGS = ("div", "td")


def outline(source: str, fixed: Collection[int] = ()) -> tuple[list[str], list[tuple]]:
    """Return a page's non-boilerplate text blocks and its container paths as (path, score, parts), best first.

    A container's score is the number of non-link characters in its own blocks plus half the scores of its child
    containers; an article counts all its descendants in full. The score is tripled inside an element that has a
    content hint in its name or holds the main heading. If the page marks its article explicitly, with ``main`` or an
    ``article`` containing the main heading, its ancestors and any unhinted containers outside it are excluded.

    A path takes the score of its best container. Its parts are the block ranges (first, count) of all its containers,
    or of only the best one if they are generic and unnamed. A main heading directly before a part is included in it.

    Args:
        fixed: CRC-32 checksums of additional paths whose containers are treated as boilerplate.
    """
    layout = _PageLayout.of(source, fixed)
    return [block.text for block in layout.blocks], layout.ranking()


def ballot(source: str, fixed: Collection[int] = ()) -> tuple[int, list[tuple]]:
    """Return a text-free ``outline``: an article fingerprint and a (path, score, length, checksum) tuple per path.

    Pages with the same first heading share a fingerprint, so copies of an article match regardless of surrounding
    content. A path's length and checksum cover the text in all its containers.
    """
    layout = _PageLayout.of(source, fixed)
    checksums = [crc32(block.text.encode()) for block in layout.blocks]
    heading_checksums = (
        checksum
        for checksum, block in zip(checksums, layout.blocks)
        if block.box.tag in HEADINGS
    )
    cumsums = [
        list(accumulate(vals, initial=0))
        for vals in ([len(block.text) for block in layout.blocks], checksums)
    ]
    spans = {
        path: list(map(layout.span, boxes)) for path, boxes in layout.paths.items()
    }
    return next(heading_checksums, sum(checksums)), [
        (
            path,
            score,
            *(
                sum(cumsum[end] - cumsum[start] for start, end in spans[path])
                for cumsum in cumsums
            ),
        )
        for path, score, _ in layout.ranking()
    ]


class _PageLayout:
    """A page's non-boilerplate ``blocks`` and the path segment of each container (``steps``)."""

    def __init__(
        self, page: Page, words: dict[Box, set[str]], dropped: set[Box]
    ) -> None:
        self.blocks = [block for block in page.blocks if block.box not in dropped]
        self.steps = {
            box: build_path_segment(box)
            for box in page.boxes
            if box not in dropped and _is_container(box)
        }
        self._kept_before = list(
            accumulate((block.box not in dropped for block in page.blocks), initial=0)
        )
        self._hints = {
            box: CONTENT_WORDS & {box.tag, box.attributes.get("role"), *words[box]}
            for box in self.steps
        }

        # Map each box to its nearest enclosing container, which may be the box itself.
        container_by_box = {}
        for box in page.boxes:
            container_by_box[box] = (
                box if box in self.steps else container_by_box[box.parent]
            )
        self._parents = {box: container_by_box.get(box.parent) for box in self.steps}
        self._own = Counter()
        self._with_paragraphs = set()
        self._with_title = set()
        for text, link_chars, box in self.blocks:
            self._own[container_by_box[box]] += len(text) - link_chars
            if box.tag == "h1":
                self._with_title.add(container_by_box[box])
            elif box.tag not in HEADINGS:
                self._with_paragraphs.add(container_by_box[box])

    @classmethod
    def of(cls, source: str, fixed: Collection[int]) -> _PageLayout:
        """Build a page's layout, excluding boilerplate and everything at or below a ``fixed`` path."""
        page = Page(source)
        words = {box: extract_name_tokens(box) for box in page.boxes}
        layout = cls(page, words, dropped := find_boilerplate(page, words))
        if not fixed:
            return layout
        static_boxes = {
            box
            for path, boxes in layout.paths.items()
            if crc32(path.encode()) in fixed
            for box in boxes
        }
        static_boxes.discard(page.boxes[0])
        for box in page.boxes:
            if box.parent in static_boxes:
                static_boxes.add(box)
        return cls(page, words, dropped | static_boxes)

    def ranking(self) -> list[tuple]:
        """Return the candidate article paths as (path, score, parts), sorted by descending score."""
        scores = self.scores()
        eligible = self.offered()
        paths = []
        for path, boxes in self.paths.items():
            if candidates := [box for box in boxes if box in eligible]:
                best = max(candidates, key=scores.__getitem__)
                parts = self.parts(
                    [best] if self.steps[best] in _GENERIC_TAGS else candidates
                )
                paths.append((path, float(scores[best]), parts))
        return sorted(paths, key=lambda entry: -entry[1])

    def scores(self) -> Counter[Box]:
        """Score each container by how likely it is to hold the article."""
        scores = self._own.copy()
        text_lengths = self._own.copy()
        articles = self._articles()
        for box, parent in reversed(self._parents.items()):
            if box in articles:
                scores[box] = text_lengths[box]
            scores[parent] += scores[box] / 2
            text_lengths[parent] += text_lengths[box]
        titled = {box for box in self._with_title if box.parent}
        for box in self._within(
            titled | {box for box, hints in self._hints.items() if hints}
        ):
            scores[box] *= _CONTENT_BONUS
        return scores

    def offered(self) -> set[Box]:
        """Return the containers eligible to hold the article, based on the page's semantic markup."""
        with_text = self._around(self._with_paragraphs)
        marked = {
            box
            for box in with_text & self._around(self._with_title)
            if box.tag == "article"
        }
        marked = marked or {
            box for box in with_text if "main" in (box.tag, box.attributes.get("role"))
        }
        if not marked:
            return set(self.steps)
        return self._within(
            marked
            | (
                {box for box, hints in self._hints.items() if hints}
                - self._around(marked)
            )
        )

    @cached_property
    def paths(self) -> dict[str, list[Box]]:
        """Containers grouped by path. Deep paths are truncated, with the leading segments replaced by their count."""
        lineage = {None: (0, ())}
        boxes_by_path = defaultdict(list)
        for box, parent in self._parents.items():
            depth, steps = lineage[parent]
            depth, steps = lineage[box] = (
                depth + 1,
                (*steps, self.steps[box])[-_PATH_STEPS:],
            )
            boxes_by_path[
                (f"{depth - _PATH_STEPS}>" if depth > _PATH_STEPS else "")
                + ">".join(steps)
            ].append(box)
        return boxes_by_path

    def span(self, box: Box) -> tuple[int, int]:
        """Return the half-open range of block indices covered by ``box``."""
        return self._kept_before[box.first], self._kept_before[box.end]

    def parts(self, boxes: list[Box]) -> list[tuple[int, int]]:
        """Return (first block, block count) for each of ``boxes``, including a main heading directly before it."""
        parts, prev_end = [], 0
        for box in boxes:
            start, end = self.span(box)
            if (
                prev_end < start < end
                and self.blocks[start - 1].box.tag == "h1" != self.blocks[start].box.tag
            ):
                start -= self.blocks[start - 1].box.parent.parent is not None
            parts.append((start, end - start))
            prev_end = end
        return parts

    def _articles(self) -> set[Box]:
        """Return the containers scored as whole articles, so that a long paragraph or table inside cannot outrank them.

        These are ``article`` elements, plus the innermost containers with both the main heading and body text that
        have either an article hint, or a content hint and paragraphs of their own.
        """
        tagged = {box for box in self.steps if box.tag == "article"}
        titled = self._around(self._with_title) & self._around(self._with_paragraphs)
        innermost = (
            titled - {self._parents[box] for box in titled} - self._around(tagged)
        )
        paragraph_parents = {
            self._parents[box]
            for box in self._with_paragraphs
            if self.steps[box] in _GENERIC_TAGS
        }
        content_boxes = {
            box
            for box in innermost & (self._with_paragraphs | paragraph_parents)
            if self._hints[box]
        }
        return (
            tagged
            | content_boxes
            | {box for box in innermost if self._hints[box] & ARTICLE_WORDS}
        )

    def _within(self, boxes: set[Box]) -> set[Box]:
        descendants = set(boxes)
        for box, parent in self._parents.items():
            if parent in descendants:
                descendants.add(box)
        return descendants

    def _around(self, boxes: set[Box]) -> set[Box]:
        ancestors = set(boxes)
        for box, parent in reversed(self._parents.items()):
            if parent and box in ancestors:
                ancestors.add(parent)
        return ancestors


def _is_container(box: Box) -> bool:
    """Return whether ``box`` is a container. A nested section without a class is treated as part of its parent."""
    if box.tag == "section":
        return "class" in box.attributes or box.parent.parent is None
    return box.tag in CONTAINERS or box.parent is None or "-" in box.tag
