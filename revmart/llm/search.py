"""Ranked lexical search: exact top-k retrieval of documents by BM25 score for each query item."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from revmart.llm.batches import (
    binary_array,
    offsets_from_lengths,
    map_texts,
    sanitize_text,
    utf8_bytes,
)
from revmart.llm.dual_tree import TopKMatches, DocumentTree, ItemNode, SparseVectors
from revmart.operators.frames import materialize, union_all
from revmart.operators.ranking import get_top_n_per_group

DEFAULT_TOP_K = 50
# Items are searched in blocks of this many text bytes to limit the broadcast size.
ITEM_BLOCK_BYTES = 1 << 20

_ROW_BYTES = 64
_TEXT_BYTES = 1 << 20
# Cell budget for a document tree's term-document matrix, which determines how many documents the tree holds.
_TREE_CELLS = 1 << 22
# Each item tree branch of up to this many terms gets its own document trees, which keeps those trees deep.
_BRANCH_TERMS = 1 << 13
# Every Nth partition is searched first to seed the pruning thresholds for the rest.
_SAMPLE_STRIDE = 16
_MERGE_GROUPS = 256
# Translation table that lowercases term bytes and maps all other bytes to 0.
_TERM_BYTES = bytes(
    (
        ord(chr(byte).lower())
        if chr(byte) in string.ascii_letters + string.digits
        else byte * (byte >= 0x80)
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties do not depend on summation order.

    Attributes:
        k1_tenths: Term frequency saturation parameter k1, in tenths.
        b_percent: Document length normalization parameter b, as a percentage.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def weights(self, doc_freqs: np.ndarray, documents: int) -> np.ndarray:
        """Return each term's IDF weight in thousandths, given its document frequency and the document count."""
        return np.array(
            [
                math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
                for n in doc_freqs.tolist()
            ]
        )

    def impacts(
        self,
        term_freqs: np.ndarray,
        doc_lengths: np.ndarray,
        documents: int,
        all_terms: int,
    ) -> np.ndarray:
        """Return the saturated, length-normalized term frequencies, in millionths."""
        unique_lengths, inverse = np.unique(doc_lengths, return_inverse=True)
        # Use Python integers so that this product cannot overflow on a large corpus.
        norms = [
            100 - self.b_percent + self.b_percent * n * documents // all_terms
            for n in unique_lengths.tolist()
        ]
        return (
            10**9
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * np.array(norms, np.int64)[inverse])
        )


def ranked_search(
    docs_df: DataFrame,
    items_df: DataFrame,
    k: int = DEFAULT_TOP_K,
    scorer: Bm25 = Bm25(),
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents in ``docs_df`` (doc_id, text) for each item in ``items_df`` (item_id, text).

    Terms are maximal runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each item term
    counts once. Only positive scores are hits, and ties are broken by ascending doc_id with nulls last.

    The corpus is scanned once per item block and is never shuffled. Frequencies of the block's terms are
    materialized, and each task builds trees over batches of them. An (item node, document node) pair is pruned when
    its upper bound is below the lowest kth score among those items. Only each task's top hits are shuffled.

    Texts are never truncated. Null or empty texts have no terms: such items have no hits, and such documents are
    excluded from the corpus statistics. Duplicate documents are counted and ranked separately. Identical items are
    deduplicated, but different texts with the same id are ranked separately. If either input is empty, so is the result.

    Returns:
        One row per hit: item_id, rank (1-based), doc_id and score.
    """
    if k < 1:
        raise ValueError("Ask for at least one hit per item")
    queries_df = items_df.select(
        F.col("item_id").cast("long"), sanitize_text("text").alias("text")
    ).distinct()
    empty_df = queries_df.limit(0).selectExpr(
        "item_id", "0 AS rank", "bigint(NULL) AS doc_id", "0L AS score"
    )
    return union_all(
        [
            empty_df,
            *(
                _search_block(docs_df, block, k, scorer)
                for block in _iter_item_blocks(queries_df, block_bytes)
            ),
        ]
    )


def _iter_item_blocks(items_df: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Yield blocks of items up to ``block_bytes`` in size. An oversized item gets its own block."""
    block, size = [], 0
    for item in items_df.withColumn(
        "size", F.octet_length("text") + _ROW_BYTES
    ).toLocalIterator():
        if block and size + item.size > block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += item.size
    if block:
        yield block


def _search_block(
    docs_df: DataFrame, block: list[Row], k: int, scorer: Bm25
) -> DataFrame:
    item_texts = pa.array([item.text for item in block])
    vocabulary = _tokenize(item_texts)[0].unique()
    term_counts = map_texts(
        "text",
        partial(_count_terms, vocabulary=vocabulary),
        "struct<length:long,terms:array<int>,counts:array<int>>",
        _TEXT_BYTES,
    )
    is_sampled = (F.spark_partition_id() % _SAMPLE_STRIDE == 0).alias("is_scouted")
    postings_df = docs_df.select(
        F.col("doc_id").cast("long"), term_counts.alias("counted")
    )
    postings_df = materialize(postings_df.select("doc_id", "counted.*", is_sampled))

    num_docs, total_terms = postings_df.selectExpr(
        "count_if(length > 0)", "sum(length)"
    ).first()
    freq_table = postings_df.select(F.explode("terms")).groupBy("col").count().toArrow()
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    doc_freqs[freq_table["col"].to_numpy()] = freq_table["count"].to_numpy()
    row_indices, term_ids = _flatten_terms(
        _count_terms(item_texts, vocabulary).field("terms")
    )
    tree = ItemNode.over(
        SparseVectors(
            len(block),
            row_indices,
            term_ids,
            scorer.weights(doc_freqs, num_docs)[term_ids],
        )
    )
    branches = list(tree.branches(_BRANCH_TERMS))
    impacts = partial(scorer.impacts, documents=num_docs, all_terms=total_terms)

    def find_hits(df: DataFrame, floors: np.ndarray) -> DataFrame:
        search = partial(
            _search_partition, branches=branches, floors=floors, k=k, impacts=impacts
        )
        return df.where("size(terms) > 0").mapInArrow(
            search, "item long, doc_id long, score long"
        )

    min_scores = np.ones(len(block), np.int64)
    sample_hits_df = materialize(
        _merge_top_k(find_hits(postings_df.where("is_scouted"), min_scores.copy()), k)
    )
    for item, kth_score in (
        sample_hits_df.where(F.col("position") == k).select("item", "score").collect()
    ):
        min_scores[item] = kth_score
    top_k_df = _merge_top_k(
        find_hits(postings_df.where("NOT is_scouted"), min_scores).unionByName(
            sample_hits_df.drop("position")
        ),
        k,
    )

    id_lookup = pa.table(
        {
            "item": np.arange(len(block)),
            "item_id": pa.array([item.item_id for item in block], pa.int64()),
        }
    )
    result_df = top_k_df.join(
        F.broadcast(docs_df.sparkSession.createDataFrame(id_lookup)), "item"
    )
    return result_df.selectExpr("item_id", "position AS rank", "doc_id", "score")


def _merge_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    """Merge per-task hits in two stages so that no single task receives all of an item's hits."""
    order_by = [F.desc("score"), F.asc_nulls_last("doc_id")]
    salted_df = hits_df.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
    return get_top_n_per_group(
        get_top_n_per_group(salted_df, ["item", "group"], order_by, k).drop("group"),
        ["item"],
        order_by,
        k,
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    branches: list[tuple[np.ndarray, ItemNode]],
    floors: np.ndarray,
    k: int,
    impacts: partial,
) -> Iterator[pa.RecordBatch]:
    searches = [
        (branch_terms, TopKMatches(item_node, floors, k))
        for branch_terms, item_node in branches
    ]
    for batch in batches:
        row_indices, term_ids = _flatten_terms(batch["terms"])
        values = impacts(
            batch["counts"].flatten().to_numpy().astype(np.int64),
            batch["length"].to_numpy()[row_indices],
        )
        doc_vectors = SparseVectors(len(batch), row_indices, term_ids, values)
        doc_keys = np.column_stack(
            [batch["doc_id"].is_null(), batch["doc_id"].fill_null(0)]
        )
        for branch_terms, matches in searches:
            projected = doc_vectors.along(branch_terms)
            step = max(1, _TREE_CELLS // len(branch_terms))
            for start in range(0, len(batch), step):
                matches.search(
                    DocumentTree(projected.stretch(start, step), len(branch_terms)),
                    doc_keys[start : start + step],
                )
    if top_hits := {
        item: hits for _, matches in searches for item, hits in matches.best.items()
    }:
        scores, is_null_id, doc_ids = np.concatenate(list(top_hits.values())).T
        item_indices = np.repeat(list(top_hits), list(map(len, top_hits.values())))
        yield pa.record_batch(
            {
                "item": item_indices,
                "doc_id": pa.array(doc_ids, mask=is_null_id == 1),
                "score": scores,
            }
        )


def _flatten_terms(terms: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the term lists into parallel arrays of row indices and term ids."""
    return (
        np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy()),
        terms.flatten().to_numpy(),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all terms, including duplicates, and the offsets of each text in that array."""
    data, text_offsets = utf8_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(_TERM_BYTES), np.uint8)
    is_term_byte = normalized != 0
    follows_boundary = np.concatenate([[True], ~is_term_byte])
    follows_boundary[text_offsets] = True
    term_offsets = np.flatnonzero(np.append(follows_boundary[:-1][is_term_byte], True))
    term_starts = np.flatnonzero(follows_boundary[:-1] & is_term_byte)
    return binary_array(
        normalized[is_term_byte], term_offsets
    ), term_starts.searchsorted(text_offsets)


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> pa.StructArray:
    """Return each text's length in terms, the ids of the ``vocabulary`` terms it contains, and their counts."""
    terms, text_offsets = _tokenize(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    row_indices = np.repeat(np.arange(len(texts)), np.diff(text_offsets))
    pairs, counts = np.unique(
        (row_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    list_offsets = offsets_from_lengths(np.bincount(pairs >> 32, minlength=len(texts)))
    lists = (
        pa.ListArray.from_arrays(list_offsets, values.astype(np.int32))
        for values in (pairs & 0xFFFFFFFF, counts)
    )
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(text_offsets)), *lists], ["length", "terms", "counts"]
    )
