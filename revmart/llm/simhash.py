"""SimHash near-duplicate detection: group texts into connected components by fingerprint Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmart.llm.batches import offsets_from_lengths, map_texts, rebatch_by_group
from revmart.llm.components import min_per_component, union_components
from revmart.llm.selection import row_key, take
from revmart.operators.frames import materialize, union_all
from revmart.operators.skew import skew_join

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
MAX_BUCKET_SIZE = 8192

_BITS = _LANES = 64
_ALL_LANES = np.uint64(2**_LANES - 1)
_PLANES_BETWEEN_CHECKS = 8
_CHUNK_SIZE = 1 << 14


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text``. A bit is set if it is set in more than half of the shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A shingle is ``shingle_words`` words joined
    by spaces, or all words of a shorter text. Repeated shingles count each time. Shingles are hashed with XXH64
    and seed 42, matching Spark's ``xxhash64``. Null text and text without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _fingerprint(raw_text, shingle_words)
                for raw_text in texts.cast("binary").to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(text, compute_fingerprints, "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Group ``docs`` (doc_id, text) into connected components of fingerprints within Hamming distance ``radius``.

    Every row counts as a document, including duplicates and rows with a null id. Texts without words share a
    fingerprint, so they form one group. Long texts are not truncated. Empty input returns no rows.

    Returns:
        One row per document: doc_id, fingerprint and component_id, the smallest id in its group. The component_id
        is null only if every id in the group is null.
    """
    members, representatives = _members_and_representatives(
        docs, shingle_words, radius, max_bucket
    )
    grouped = skew_join(members, representatives, "node")
    return grouped.selectExpr(
        "key.doc_id", "node AS fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each of the ``near_duplicate_groups``, with all columns."""
    _, representatives = _members_and_representatives(
        docs, shingle_words, radius, max_bucket
    )
    return take(
        docs,
        row_key("text"),
        representatives.selectExpr("first AS key")
        .distinct()
        .withColumn("copies", F.lit(1)),
    )


def hamming_links(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (node, root) that connect the distinct fingerprints in ``node`` into near-duplicate components.

    The components are exactly those formed by all pairs within ``radius``, but not every pair is listed: each
    bucket emits at most one edge per member.
    """
    if not 0 <= radius < _BITS // 2 or max_bucket < 1:
        raise ValueError(
            f"The radius must be from 0 to {_BITS // 2 - 1}, and max_bucket at least 1"
        )
    bucket_cols = ["mask", "bits"]
    members = _bucket_members(fingerprints, radius, max_bucket).repartition(
        *bucket_cols
    )
    link_partition = partial(_link_buckets, radius=radius)
    return members.sortWithinPartitions(*bucket_cols, "node").mapInArrow(
        link_partition, "node long, root long"
    )


def _members_and_representatives(
    docs: DataFrame, shingle_words: int, radius: int, max_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return (key, node) per document and (node, smallest key in its group) per node. A node is a fingerprint."""
    members = materialize(
        docs.select(
            row_key("text").alias("key"), simhash("text", shingle_words).alias("node")
        )
    )
    nodes = materialize(members.groupBy("node").agg(F.min("key").alias("first")))
    links = materialize(hamming_links(nodes.select("node"), radius, max_bucket))
    return members, min_per_component(nodes, links, "first")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _CHUNK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _bucket_members(fingerprints: DataFrame, radius: int, max_bucket: int) -> DataFrame:
    """Return rows (node, mask, bits) such that any two fingerprints within ``radius`` share a (mask, bits) bucket.

    By the pigeonhole principle, such a pair matches on at least two of ``radius + 2`` bit fields. Buckets with
    more than ``max_bucket`` members are split the same way: the pair matches on at least one of ``radius + 1``
    fields of the unmasked bits. Members are distinct, so the number of unmasked bits bounds the bucket size.
    """

    @F.arrow_udf("array<long>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        masks = masks.dictionary_encode()
        return pa.array(
            [_extend_mask(mask, radius, 1) for mask in masks.dictionary.to_pylist()]
        ).take(masks.indices)

    finalized = []
    members = fingerprints.select(
        "node",
        F.explode(F.lit(_extend_mask(0, radius, 2)).cast("array<long>")).alias("mask"),
    )
    while True:
        members = members.withColumn("bits", F.col("node").bitwiseAND(F.col("mask")))
        splittable = members.where(_BITS - F.bit_count("mask") > radius)
        oversized = materialize(
            splittable.groupBy("mask", "bits")
            .count()
            .where(F.col("count") > max_bucket)
        )
        if oversized.isEmpty():
            return union_all([*finalized, members])
        finalized.append(members.join(oversized, ["mask", "bits"], "left_anti"))
        to_split = materialize(
            members.join(oversized, ["mask", "bits"], "left_semi").repartition("node")
        )
        members = to_split.select(
            "node", F.explode(refine_masks("mask")).alias("mask")
        ).distinct()


def _extend_mask(mask: int, radius: int, n_matching: int) -> list[int]:
    """Extend ``mask`` with each combination of ``n_matching`` of ``radius + n_matching`` fields of unmasked bits."""
    bits = np.int64(1) << np.arange(_BITS)
    fields = [
        int(field.sum())
        for field in np.array_split(bits[bits & mask == 0], radius + n_matching)
    ]
    return [mask + sum(selected) for selected in combinations(fields, n_matching)]


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for members, offsets in rebatch_by_group(batches, ["mask", "bits"]):
        sizes = np.diff(offsets)
        nodes = members["node"].to_numpy()[np.repeat(sizes > 1, sizes)]
        roots = np.arange(len(nodes))
        for left, right in close_pairs(nodes.view(np.uint64), sizes[sizes > 1], radius):
            roots = union_components(roots, left, right)
        yield pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def close_pairs(
    values: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs within Hamming distance ``radius``, in contiguous buckets of ``bucket_sizes``.

    Values are bit-sliced in blocks of 64: word ``planes[b, k]`` holds bit ``b`` of each value in block ``k``,
    one per lane. A probe compares one value with all later members of its bucket in one block.
    """
    bits = _unpack_bits(np.pad(values, (0, -len(values) % _LANES)))
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )

    starts = np.arange(1, len(values) + 1)
    ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    probe_offsets = offsets_from_lengths(
        np.where(starts < ends, (ends - 1) // _LANES - starts // _LANES + 1, 0)
    )
    for chunk_start in range(0, probe_offsets[-1], _CHUNK_SIZE):
        probes = np.arange(
            chunk_start, min(chunk_start + _CHUNK_SIZE, probe_offsets[-1])
        )
        query_idx = probe_offsets.searchsorted(probes, "right") - 1
        block_idx = starts[query_idx] // _LANES + probes - probe_offsets[query_idx]
        candidate_lanes = _lane_mask_from(
            starts[query_idx] - block_idx * _LANES
        ) & ~_lane_mask_from(ends[query_idx] - block_idx * _LANES)
        matched_probes, matched_lanes = _lanes_within_radius(
            planes, values[query_idx], block_idx, candidate_lanes, radius
        )
        match_idx, lane_idx = np.nonzero(_unpack_bits(matched_lanes))
        yield query_idx[matched_probes[match_idx]], block_idx[
            matched_probes[match_idx]
        ] * _LANES + lane_idx


def _lanes_within_radius(
    planes: np.ndarray,
    values: np.ndarray,
    block_idx: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of probes with any of their ``lanes`` within ``radius``, and the masks of those lanes.

    Each lane tracks its Hamming distance in a bit-sliced counter, one word per binary digit. The counter is biased
    to overflow exactly when the distance exceeds the radius, which deactivates the lane. Probes with no active
    lanes are pruned.
    """
    digits = max(1, radius.bit_length())
    bias = 2**digits - 1 - radius
    counter = np.stack(
        [lanes * np.uint64(bias >> digit & 1) for digit in range(digits)]
    )
    probes = np.arange(len(values))
    for plane in range(0, _BITS, 2):
        diff_a, diff_b = (
            planes[bit, block_idx] ^ (values >> bit & 1) * _ALL_LANES
            for bit in (plane, plane + 1)
        )
        # A carry-save adder adds two planes to the lowest digit, leaving a single carry to propagate.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | counter[0] & partial_sum
        counter[0] ^= partial_sum
        for digit in range(1, digits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        lanes = lanes & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lanes)
            probes, values, block_idx, lanes = (
                probes[active],
                values[active],
                block_idx[active],
                lanes[active],
            )
            counter = counter[:, active]
            if not len(active):
                break
    return probes, lanes


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return _ALL_LANES << first_lane.clip(0, _LANES).astype(np.uint64)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, _BITS
    )
