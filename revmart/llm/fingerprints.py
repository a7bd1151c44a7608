"""Similarity digests built from a text's statistically improbable features.

The method and its size parameters follow Roussev, "Data Fingerprinting with Similarity Digests" (2010).
That method yields few or no features for short texts, so this implementation adds narrower windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmart.llm.batches import (
    binary_array,
    blocks,
    offsets_from_lengths,
    limit_arrow_batch_size,
    map_texts,
    sanitize_text,
    run_offsets,
    utf8_bytes,
)
from revmart.llm.hashing import mix64

# All features of the first width are kept. Narrower widths are only used to top a text up to MIN_FEATURES.
WINDOW_BYTES = (64, 32, 16, 8, 4)
MIN_FEATURES = 32
MAX_ENTROPY = 1000
# Lower-entropy windows are runs of repeated bytes, which also occur in unrelated texts.
INFORMATIVE_ENTROPIES = range(101, MAX_ENTROPY + 1)
MIN_VOTE_SHARE = 1 / 4
FILTER_BYTES = 256
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

_FILTER_BITS = 8 * FILTER_BYTES
_EXCLUDED_RANK = MAX_ENTROPY + 1
_FRACTION_BITS = 10


@dataclass(frozen=True)
class Fingerprinter:
    """Computes similarity digests. Digests are only comparable under the same ``ranks``, so store the two together.

    Attributes:
        ranks: Per window width, the frequency rank of each entropy from 0 to ``MAX_ENTROPY``, rarest first.
    """

    ranks: dict[int, np.ndarray]

    @classmethod
    def fit(cls, docs: DataFrame) -> Fingerprinter:
        """Rank entropy values by their frequency across all windows of every ``text``, without truncation.

        Null texts contribute no windows, and duplicate rows are counted each time. Ties rank the lower entropy first,
        so an empty DataFrame yields ranks in ascending entropy order.
        """
        limit_arrow_batch_size(docs.sparkSession)
        partial_counts = docs.select(sanitize_text("text")).mapInArrow(
            _count_entropies, "width long, entropy long, windows long"
        )
        window_counts = dict(
            partial_counts.groupBy(F.struct("width", "entropy"))
            .sum("windows")
            .collect()
        )
        ranks = {
            width: np.full(MAX_ENTROPY + 1, _EXCLUDED_RANK) for width in WINDOW_BYTES
        }
        for width in WINDOW_BYTES:
            rarest_first = sorted(
                INFORMATIVE_ENTROPIES,
                key=lambda entropy: window_counts.get((width, entropy), 0),
            )
            ranks[width][rarest_first] = range(len(rarest_first))
        return cls(ranks)

    def digest(self, text: Column | str) -> Column:
        """Return the binary digest of ``text``: a sequence of Bloom filters, about 3% of the size of a long text.

        The features are the full text, which distinguishes it from near-duplicates, and its improbable windows. Shorter
        or more repetitive texts use narrower windows. Null is treated as the empty text, which only matches itself.
        """
        return map_texts(text, self._digest_block, "binary", feeds_python=True)

    def _digest_block(self, texts: pa.Array) -> pa.Array:
        data, offsets = utf8_bytes(texts)
        text_ids = np.arange(len(texts))
        features = np.array(
            [
                xxhash.xxh64_intdigest(data[start:end])
                for start, end in pairwise(offsets)
            ],
            np.uint64,
        )
        for width in WINDOW_BYTES:
            quotas = MIN_FEATURES - np.bincount(text_ids)
            pending_ids = np.flatnonzero(quotas > 0)
            local_ids, ranks, hashes = self._elect(
                *utf8_bytes(texts.take(pending_ids)), width
            )
            selected = (
                slice(None)
                if width == WINDOW_BYTES[0]
                else _select_rarest_features(
                    local_ids, ranks, hashes, quotas[pending_ids]
                )
            )
            text_ids = np.append(text_ids, pending_ids[local_ids[selected]])
            features = np.append(features, hashes[selected])
        return _build_bloom_filters(
            features[text_ids.argsort(kind="stable")], np.bincount(text_ids)
        )

    def _elect(
        self, data: np.ndarray, offsets: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select features by popularity vote and return their text indices, ranks and hashes.

        Each run of ``width`` consecutive windows votes for its rarest window, the leftmost on ties.
        """
        if len(data) < width:
            return np.empty(0, int), np.empty(0, int), np.empty(0, np.uint64)
        packed_keys = (self.ranks[width] << 32).take(
            window_entropies(data, offsets, width)
        ) | np.arange(len(data))
        # No window fits in the last width - 1 positions of a text. Add the same padding before the first text.
        packed_keys = np.concatenate(
            [np.full(width - 1, _EXCLUDED_RANK << 32), packed_keys]
        )
        span = 1
        while span < width:
            packed_keys = np.minimum(packed_keys[:-span], packed_keys[span:])
            span *= 2
        runs = run_offsets(packed_keys)
        selected_keys = packed_keys[runs[:-1][np.diff(runs) >= MIN_VOTE_SHARE * width]]
        ranks, starts = np.divmod(
            selected_keys[selected_keys >> 32 != _EXCLUDED_RANK], 1 << 32
        )

        hashes = np.full(len(starts), width, np.uint64)
        for word in (
            data[starts[:, None] + np.arange(width)].view(f"<u{min(width, 8)}").T
        ):
            hashes = mix64(hashes ^ word)
        return offsets.searchsorted(starts, "right") - 1, ranks, hashes


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two digests, from 0 to 1. Equal digests score 1, and a null input returns null.

    Each filter is matched with the filter in the other digest that shares the most bits with it beyond chance. The
    score is the fraction of all set bits that are matched, which approximates the fraction of shared content.
    """

    @F.arrow_udf("double")
    def compare(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist())
        return pa.array(
            [_pair_similarity(*pair) if all(pair) else None for pair in pairs],
            pa.float64(),
        )

    return compare(left, right)


def window_entropies(data: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the entropy (0 to ``MAX_ENTROPY``) of the window starting at each byte, or 0 if it overruns its text."""
    # Fixed-point entropy decrease from one more occurrence of a byte, indexed by its current count in the window.
    counts = np.arange(width + 1)
    entropy_loss = counts * np.log2(np.maximum(counts, 1))
    loss_steps = np.diff(
        np.rint(entropy_loss / entropy_loss[-1] * (MAX_ENTROPY << _FRACTION_BITS))
    ).astype(np.int32)

    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    matches_before, matches_after = np.zeros((2, len(padded)), np.uint8)
    for lag in range(1, width):
        matches = (padded[lag:] == padded[:-lag]).view(np.uint8)
        matches_before[lag:] += matches
        matches_after[:-lag] += matches
    # Rolling update: the incoming byte is weighted by its earlier matches, the outgoing byte by its later ones.
    deltas = loss_steps.take(matches_before)
    deltas[width:] -= loss_steps.take(matches_after[:-width])
    entropies = MAX_ENTROPY - (
        deltas.cumsum(dtype=np.int32)[width - 1 : -1] >> _FRACTION_BITS
    )
    overrun_starts = offsets[1:, None] - np.arange(1, width)
    entropies[overrun_starts[overrun_starts >= 0]] = 0
    return entropies


def _count_entropies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    window_counts = np.zeros((len(WINDOW_BYTES), MAX_ENTROPY + 1), np.int64)
    for batch in batches:
        for texts in blocks(batch[0]):
            for width, histogram in zip(WINDOW_BYTES, window_counts):
                histogram += np.bincount(
                    window_entropies(*utf8_bytes(texts), width),
                    minlength=len(histogram),
                )
    rows, entropies = nonzero = np.nonzero(window_counts)
    yield pa.record_batch(
        {
            "width": np.take(WINDOW_BYTES, rows),
            "entropy": entropies,
            "windows": window_counts[nonzero],
        }
    )


def _select_rarest_features(
    text_ids: np.ndarray, ranks: np.ndarray, hashes: np.ndarray, quotas: np.ndarray
) -> np.ndarray:
    """Return the indices of each text's distinct features, up to its quota, ordered by rank and then hash."""
    order = np.lexsort([hashes, ranks, text_ids])
    order = (
        order[run_offsets(text_ids[order], hashes[order])[:-1]] if len(order) else order
    )
    sorted_ids = text_ids[order]
    return order[
        np.arange(len(order)) - sorted_ids.searchsorted(sorted_ids) < quotas[sorted_ids]
    ]


def _build_bloom_filters(features: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Insert each text's features, in order, into as many Bloom filters as needed."""
    filter_offsets = offsets_from_lengths(-(-counts // FEATURES_PER_FILTER))
    positions = np.arange(len(features)) - np.repeat(
        offsets_from_lengths(counts)[:-1], counts
    )
    filter_indices = (
        np.repeat(filter_offsets[:-1], counts) + positions // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        features, bit_indices = np.divmod(features, _FILTER_BITS)
        bits[filter_indices, bit_indices] = True
    return binary_array(np.packbits(bits), filter_offsets * FILTER_BYTES)


def _pair_similarity(left: bytes, right: bytes) -> float:
    if left == right:
        return 1.0
    shorter, longer = sorted((left, right), key=lambda digest: (len(digest), digest))
    shorter, longer = (
        np.frombuffer(digest, np.uint64).reshape(-1, FILTER_BYTES // 8)
        for digest in (shorter, longer)
    )
    shorter_bits, longer_bits = (
        np.bitwise_count(filters).sum(axis=1, dtype=float)
        for filters in (shorter, longer)
    )
    shorter_matched = 0.0
    longer_matched = np.zeros(len(longer))
    for bloom, set_bits in zip(shorter, shorter_bits):
        expected_overlap = set_bits * longer_bits / _FILTER_BITS
        max_overlap = np.minimum(set_bits, longer_bits)
        overlap = (
            (np.bitwise_count(bloom & longer).sum(axis=1) - expected_overlap)
            / (max_overlap - expected_overlap)
            * max_overlap
        )
        shorter_matched += overlap.max(initial=0)
        longer_matched = np.maximum(longer_matched, overlap)
    return (shorter_matched + longer_matched.sum()) / (
        shorter_bits.sum() + longer_bits.sum()
    )
