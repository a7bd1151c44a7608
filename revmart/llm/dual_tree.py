"""Top-k maximum inner product search over sparse, non-negative vectors using dual-tree traversal.

Follows Curtin et al., "Tree-Independent Dual-Tree Algorithms" (2013). Each node of either tree stores the element-wise
maxima of its subtree's vectors, so the inner product of two nodes is an upper bound on every score between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from revmart.llm.hashing import mix64

FANOUT = 4

_SKETCH_AXES = 16


class SparseVectors(NamedTuple):
    """``count`` vectors in COO format, sorted by row: row indices (``owners``), columns (``terms``) and ``values``."""

    count: int
    owners: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def along(self, terms: np.ndarray) -> SparseVectors:
        """Project onto the dimensions in ``terms``, reindexing each by its position in that array."""
        index_map = np.full(
            max(self.terms.max(initial=0), terms.max(initial=0)) + 1, -1, np.int32
        )
        index_map[terms] = np.arange(len(terms))
        selected = np.flatnonzero((reindexed := index_map[self.terms]) >= 0)
        return SparseVectors(
            self.count,
            self.owners[selected],
            reindexed[selected],
            self.values[selected],
        )

    def stretch(self, start: int, count: int) -> SparseVectors:
        """Return a slice of up to ``count`` vectors beginning at index ``start``."""
        entries = slice(*self.owners.searchsorted([start, start + count]))
        count = min(count, self.count - start)
        return SparseVectors(
            count,
            self.owners[entries] - start,
            self.terms[entries],
            self.values[entries],
        )


@dataclass(frozen=True)
class ItemNode:
    """An item tree node holding its ``items``, the union of their ``terms``, and the maximum weight per term."""

    items: np.ndarray
    terms: np.ndarray
    maxima: np.ndarray
    children: tuple[ItemNode, ...] = ()
    height: int = 0

    @classmethod
    def over(cls, items: SparseVectors) -> ItemNode:
        """Build a tree with one leaf per item and return its root. ``items`` must not be empty."""
        offsets = items.owners.searchsorted(np.arange(1, items.count))
        terms = np.split(items.terms, offsets)
        weights = np.split(items.values.astype(np.int64), offsets)
        nodes = [
            cls(np.array([item]), terms[item], weights[item])
            for item in _order_by_similarity(items)
        ]
        while len(nodes) > 1:
            nodes = [
                cls._parent_of(nodes[start : start + FANOUT])
                for start in range(0, len(nodes), FANOUT)
            ]
        return nodes[0]

    def branches(self, max_terms: int) -> Iterator[tuple[np.ndarray, ItemNode]]:
        """Yield (terms, reindexed subtree) for each maximal subtree with at most ``max_terms`` terms or one item."""
        if len(self.terms) > max_terms and self.children:
            for child in self.children:
                yield from child.branches(max_terms)
        elif len(self.terms):
            terms = np.sort(self.terms)
            yield terms, self._along(terms)

    def _along(self, terms: np.ndarray) -> ItemNode:
        children = tuple(child._along(terms) for child in self.children)
        return replace(self, terms=terms.searchsorted(self.terms), children=children)

    @classmethod
    def _parent_of(cls, children: list[ItemNode]) -> ItemNode:
        terms, inverse = np.unique(
            np.concatenate([child.terms for child in children]), return_inverse=True
        )
        maxima = np.zeros(len(terms), np.int64)
        np.maximum.at(
            maxima, inverse, np.concatenate([child.maxima for child in children])
        )
        items = np.concatenate([child.items for child in children])
        return cls(items, terms, maxima, tuple(children), children[0].height + 1)


class DocumentTree:
    """A tree over a batch of documents, stored as one term-by-node matrix per level, leaves first.

    Attributes:
        documents: The document index at each leaf.
    """

    def __init__(self, documents: SparseVectors, vocabulary_size: int) -> None:
        self.documents = _order_by_similarity(documents)
        self.levels = [np.zeros((vocabulary_size, documents.count), np.int32)]
        self.levels[0][
            documents.terms, self.documents.argsort()[documents.owners]
        ] = documents.values
        while (child_level := self.levels[-1]).shape[1] > 1:
            maxima = child_level[:, ::FANOUT].copy()
            for slot in range(1, FANOUT):
                children = child_level[:, slot::FANOUT]
                parents = maxima[:, : children.shape[1]]
                np.maximum(parents, children, out=parents)
            self.levels.append(maxima)

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the children of ``nodes``."""
        child_indices = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        return child_indices[child_indices < self.levels[level - 1].shape[1]]


class TopKMatches:
    """The running top ``k`` documents for each item.

    Args:
        floors: The minimum score a document must reach, per item.

    Attributes:
        best: Per item, one row per match, best first: the score followed by the document's label.
        scored: The number of item-document pairs that survived pruning and were scored exactly.
    """

    def __init__(self, items: ItemNode, floors: np.ndarray, k: int) -> None:
        self._items = items
        self._kth_scores = floors.copy()
        self._k = k
        self.best: dict[int, np.ndarray] = {}
        self.scored = 0

    def search(self, tree: DocumentTree, labels: np.ndarray) -> None:
        """Update the matches from a batch. ``labels`` has one integer row per document; ties go to the smallest."""
        stack = [(self._items, len(tree.levels) - 1, np.zeros(1, int))]
        while stack:
            node, level, candidates = stack.pop()
            bounds = node.maxima @ tree.levels[level][np.ix_(node.terms, candidates)]
            self.scored += len(candidates) if node.height == level == 0 else 0
            # A document that ties the kth score may still win the tie-break on its label.
            is_viable = bounds >= self._kth_scores[node.items].min()
            if not len(viable := candidates[is_viable]):
                continue
            if node.height >= max(level, 1):
                stack.extend((child, level, viable) for child in node.children)
            elif level:
                stack.append((node, level - 1, tree.children(level, viable)))
            else:
                self._keep(
                    int(node.items[0]),
                    np.column_stack(
                        [bounds[is_viable], labels[tree.documents[viable]]]
                    ),
                )

    def _keep(self, item: int, matches: np.ndarray) -> None:
        matches = (
            np.concatenate([self.best[item], matches]) if item in self.best else matches
        )
        self.best[item] = matches = matches[
            np.lexsort([*matches.T[:0:-1], -matches[:, 0]])[: self._k]
        ]
        if len(matches) == self._k:
            self._kth_scores[item] = matches[-1, 0]


def _order_by_similarity(vectors: SparseVectors) -> np.ndarray:
    """Return an ordering that groups similar vectors under the same node, which keeps the upper bounds tight.

    Working top-down, each node's vectors are sorted along the highest-variance axis of a small random sketch.
    """
    hashes = mix64(vectors.terms.astype(np.uint64) + 1).view(np.int64)
    cells = vectors.owners * _SKETCH_AXES + hashes % _SKETCH_AXES
    sketches = np.bincount(
        cells, vectors.values * np.sign(hashes), vectors.count * _SKETCH_AXES
    )
    sketches = sketches.reshape(-1, _SKETCH_AXES)
    order = np.arange(vectors.count)
    size = FANOUT ** ((vectors.count.bit_length() + 1) // 2)
    while size > FANOUT:
        nodes = np.arange(vectors.count) // size
        starts = np.arange(0, vectors.count, size)
        points = sketches[order]
        centroids = np.add.reduceat(points, starts) / np.bincount(nodes)[:, None]
        axes = np.add.reduceat((points - centroids[nodes]) ** 2, starts).argmax(axis=1)
        order = order[np.lexsort([sketches[order, axes[nodes]], nodes])]
        size = size // FANOUT
    return order
