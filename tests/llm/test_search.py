import math
import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from revmart.llm.dual_tree import TopKMatches, DocumentTree, ItemNode, SparseVectors
from revmart.llm.search import Bm25, ranked_search
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TEXT_SCHEMA,
    prose,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"

_rng = random.Random(1)
_PROSE = [
    prose(_rng, _rng.randint(1, 150), _rng.choice(list(SYLLABLES))) for _ in range(400)
]
DOCS = list(
    enumerate(
        [
            *_PROSE,
            *EDGE_CASE_TEXTS,
            *[_PROSE[0]] * 200,
            prose(_rng, 200_000) + " Needle_9É",
        ],
        start=-5,
    )
)
DOCS += [(None, _PROSE[1]), (2**63 - 1, _PROSE[1]), DOCS[2]]
QUERIES = list(
    enumerate(
        [
            *(text[:200] for text in _PROSE[:20]),
            *EDGE_CASE_TEXTS,
            "needle 9É 9é",
            "absent",
            " ".join(_PROSE),
        ]
    )
)
QUERIES += [(None, "Words, WORDS"), (0, "ka"), QUERIES[3]]


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_search(docs, items, k, k1_tenths=20, b=50):
    doc_terms = [
        (doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))
    ]
    n = len(doc_terms)
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)
    idf = {
        term: math.floor(1000 * math.log((2 * n + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    total_terms = sum(terms.total() for _, terms in doc_terms)

    def score(terms, query_terms):
        length_norm = 100 - b + b * terms.total() * n // total_terms
        return sum(
            idf[t] * (10**9 * terms[t] // (1000 * terms[t] + k1_tenths * length_norm))
            for t in query_terms
            if t in terms
        )

    hits = []
    for item_id, query_terms in (
        (item_id, count_terms(text)) for item_id, text in set(items)
    ):
        top_k = sorted(
            (-score(terms, query_terms), doc_id is None, doc_id)
            for doc_id, terms in doc_terms
        )[:k]
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return hits


def to_sparse_vectors(matrix):
    return SparseVectors(len(matrix), *np.nonzero(matrix), matrix[np.nonzero(matrix)])


@pytest.mark.usefixtures("many_tasks")
def test_hits_and_tie_breaks_match_brute_force_across_partitions(frame):
    docs = frame(TEXT_SCHEMA, DOCS).repartition(18)
    items = frame(ITEM_SCHEMA, QUERIES)
    assert_rows(
        ranked_search(with_conflicting_columns(docs), with_conflicting_columns(items)),
        brute_force_search(DOCS, QUERIES, 50),
    )


def test_multiple_item_blocks_with_custom_bm25_parameters(frame):
    hits = ranked_search(
        frame(TEXT_SCHEMA, DOCS[::-1]),
        frame(ITEM_SCHEMA, QUERIES),
        3,
        Bm25(12, 75),
        block_bytes=20_000,
    )
    assert_rows(hits, brute_force_search(DOCS, QUERIES, 3, 12, 75))


def test_many_item_branches_with_small_trees_match_brute_force(frame):
    with mock.patch.multiple("revmart.llm.search", _BRANCH_TERMS=100, _TREE_CELLS=5000):
        hits = ranked_search(
            frame(TEXT_SCHEMA, DOCS).repartition(2), frame(ITEM_SCHEMA, QUERIES), 7
        )
        assert_rows(hits, brute_force_search(DOCS, QUERIES, 7))


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], ["a"]), (["a"], []), ([None, "?"], ["a"]), (["a"], [None, "?"])],
)
def test_returns_no_hits_when_either_side_has_no_terms(frame, docs, items):
    assert_rows(
        ranked_search(
            frame(TEXT_SCHEMA, list(enumerate(docs))),
            frame(ITEM_SCHEMA, list(enumerate(items))),
        ),
        [],
    )


def test_bounds_prune_most_pairs_in_clustered_corpus_without_losing_hits():
    rng = np.random.default_rng(1)

    def make_topic_vectors(count):
        topic_mask = rng.integers(16, size=(count, 1)) == np.arange(480) // 30
        return rng.integers(1, 100, (count, 480)) * (
            topic_mask & (rng.random((count, 480)) < 0.6)
        )

    items = make_topic_vectors(70)
    documents = make_topic_vectors(5001)
    matches = TopKMatches(
        ItemNode.over(to_sparse_vectors(items)), np.ones(70, int), k=5
    )
    for batch in np.array_split(np.arange(len(documents)), 5):
        matches.search(
            DocumentTree(to_sparse_vectors(documents[batch]), 480), batch[:, None]
        )
    for item, scores in enumerate(items @ documents.T):
        top_k = np.argsort(-scores, kind="stable")[:5]
        assert (
            matches.best[item].tolist()
            == np.column_stack([scores[top_k], top_k]).tolist()
        )
    assert matches.scored < 0.15 * len(items) * len(documents)


def test_length_normalization_is_exact_for_large_corpus():
    impacts = Bm25().impacts(
        np.array([3]), np.array([10**9]), documents=10**11, all_terms=10**14
    )
    assert impacts.tolist() == [3 * 10**9 // (3000 + 20 * (50 + 50 * 10**6))]
