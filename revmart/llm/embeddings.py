"""Near-duplicate detection for embeddings: p-stable LSH generates candidates and exact cosine checks verify them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmart.llm.batches import (
    binary_array,
    limit_arrow_batch_size,
    run_offsets,
    utf8_bytes,
    rebatch_by_group,
)
from revmart.llm.components import (
    connected_components,
    min_per_component,
    union_components,
)
from revmart.llm.hashing import mix64
from revmart.llm.selection import bounded_sample
from revmart.llm.stable_hash import (
    SKETCH_BYTES,
    StableHash,
    find_similar_pairs,
    compute_sketches,
)
from revmart.operators.frames import aggregate, materialize
from revmart.operators.skew import MAX_BROADCAST_HASHES, skew_join

THRESHOLD = 0.95
RECALL = 0.995
SLICE_SIZE = 16384
# Number of distinct vectors sampled. Their distances only size the hash tables and are not used to link vectors.
TUNING_SAMPLE_SIZE = 2048
# Minimum number of near-duplicates in one bucket that is worth handling as a clique.
MIN_CLIQUE_SIZE = 16

_MIN_SLICE_SIZE = 256
# Clique detection settings: number of bands, number of tables, and additional projections per table.
_CROWD_BANDS = 3
_CROWD_TABLES = 8
_CROWD_PROJECTIONS = 16
# A tile is a pair of slices of a bucket. A member's side is a bitmask of which of the two it belongs to.
_TILE_KEY = ("band", "key", "low_slice", "high_slice")
_LOW, _HIGH = 1, 2


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    slice_size: int = SLICE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Link ``vectors`` (vec_id, embedding) whose double-precision cosine similarity is at least ``threshold``.

    Pairs below the threshold are never linked. Identical vectors are always linked and are hashed only once. Any other
    matching pair is found with probability at least ``recall``. Each LSH bucket is split into slices of ``slice_size``
    members, or fewer if shuffle partitions would otherwise be idle, and each pair of slices is searched independently.
    Tasks return counts and a spanning forest, never the individual pairs.

    The hash tables store only a compact sketch of each vector (the ``outline`` column). Vectors that collide and have
    similar sketches form candidate sets (``shortlist``). Full vectors are compared only within these sets, and only
    once for a set produced by multiple bands.

    To avoid quadratic cost on large groups of near-duplicates, the members of some buckets are first clustered around
    the bucket's representative, and each member's exact cosine similarity to its cluster centroid is computed. Those
    within half the threshold angle form a clique (``crowd``): they are all linked to each other and only need to be
    compared with vectors outside it.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked, and neither are
    vectors of different dimensions. Every row counts as a vector, including duplicate rows and rows with a null id.
    Empty input produces empty output.

    Returns:
        One row per vector: vec_id, n_links (number of other rows linked directly), component_id (the smallest id in
        its connected component, including its own) and kept (whether component_id is its own id).
    """
    limit_arrow_batch_size(vectors.sparkSession)
    rows = vectors.select("vec_id", "embedding")
    is_valid = _is_finite_nonzero(F.col("embedding"))
    distinct = aggregate(
        rows.where(is_valid),
        ["embedding"],
        copies="count(*)",
        component_id="min(vec_id)",
    )
    # Each task generates ids from its own range, and the checkpoint keeps them stable.
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))
    family = StableHash.design(
        count := nodes.count(),
        _sampled_units(nodes),
        threshold,
        recall,
        slice_size,
        seed,
    )
    per_partition = (
        count
        * family.bands
        // int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # Smaller slices mean smaller tiles but more replication. At this size a tile is roughly an average task's load.
    slice_size = min(
        slice_size,
        max(int(math.sqrt(per_partition * family.bucket_size)), _MIN_SLICE_SIZE),
    )
    hashed = nodes.select(
        "node", F.hash("embedding").alias("draw"), _lsh_hashes(family).alias("hashes")
    )
    hashed = materialize(hashed.select("node", "draw", "hashes.*"))

    cliques = _find_cliques(nodes, hashed, family, threshold, slice_size)
    members = _tile_members(
        hashed.join(cliques.select("node", "crowd"), "node", "left"), slice_size
    )
    candidates = _shortlists(members, family).join(
        nodes.select("node", "copies", "embedding"), "node"
    )
    candidates = candidates.repartition("shortlist").sortWithinPartitions(
        "shortlist", "crowd"
    )
    verify = partial(_verify_candidates, family=family, threshold=threshold)
    verified = candidates.mapInArrow(verify, "node long, root long, links long")
    links = materialize(verified.unionByName(_clique_links(cliques)))

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    labels = min_per_component(
        nodes.select("node", "component_id"), links.where("root < node"), "component_id"
    )
    node_stats = (
        nodes.select("node", "copies", _embedding_digest())
        .join(labels, "node")
        .join(degrees, "node", "left")
    )
    valid_rows = skew_join(
        rows.where(is_valid).select("vec_id", _embedding_digest()), node_stats, "digest"
    )
    valid_rows = valid_rows.selectExpr(
        "vec_id", "copies - 1 + coalesce(links, 0) AS n_links", "component_id"
    )
    invalid_rows = rows.where(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_rows.unionByName(invalid_rows).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )


def _is_finite_nonzero(embedding: Column) -> Column:
    finite = F.forall(embedding, lambda component: F.abs(component) < math.inf)
    return F.coalesce(
        finite & F.exists(embedding, lambda component: component != 0), F.lit(False)
    )


def _embedding_digest() -> Column:
    """Return a 128-bit hash of ``embedding``, used as the row-to-node join key to avoid shuffling the vector."""
    return F.array(*(F.xxhash64(F.lit(salt), "embedding") for salt in range(2))).alias(
        "digest"
    )


def _sampled_units(nodes: DataFrame) -> list[np.ndarray]:
    sample = bounded_sample(
        nodes.select("embedding"), "embedding", TUNING_SAMPLE_SIZE
    ).toArrow()
    return [
        unit_vecs
        for _, unit_vecs in _unit_vectors_by_dimension(
            sample["embedding"].combine_chunks()
        )
    ]


def _lsh_hashes(family: StableHash) -> Column:
    """Return a struct column with the sketch of ``embedding`` (``outline``) and its LSH ``keys``, one per band."""

    @F.arrow_udf("struct<outline:binary,keys:array<long>>")
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        sketches = np.empty((len(embeddings), SKETCH_BYTES), np.int8)
        keys = np.empty((len(embeddings), family.bands), np.int64)
        offsets = np.arange(len(embeddings) + 1)
        for rows, unit_vecs in _unit_vectors_by_dimension(embeddings):
            sketches[rows], keys[rows] = compute_sketches(
                unit_vecs, family.seed
            ), family.band_keys(unit_vecs)
        columns = binary_array(
            sketches.ravel(), offsets * SKETCH_BYTES
        ), _to_list_array(keys)
        return pa.StructArray.from_arrays(columns, ["outline", "keys"])

    return hash_embeddings("embedding")


def _find_cliques(
    nodes: DataFrame,
    hashed: DataFrame,
    family: StableHash,
    threshold: float,
    slice_size: int,
) -> DataFrame:
    """Return all clique members as (node, copies, crowd). Bands slice a large clique differently, so its parts merge."""
    band_subset = hashed.withColumns(
        {"keys": F.slice("keys", 1, _CROWD_BANDS), "crowd": F.lit(None).cast("long")}
    )
    sliced = _slice_buckets(band_subset, slice_size).select(
        "band", "key", "slice", "draw", "node", "outline"
    )
    cluster_sketches = partial(
        _gather,
        family=replace(family, tables=_CROWD_TABLES, own=_CROWD_PROJECTIONS),
        min_size=min(MIN_CLIQUE_SIZE, slice_size // 4),
    )
    sorted_slices = sliced.repartition("band", "key", "slice").sortWithinPartitions(
        "band", "key", "slice", "draw"
    )
    clusters = connected_components(
        materialize(sorted_slices.mapInArrow(cluster_sketches, "node long, root long"))
    )
    clusters = clusters.unionByName(
        clusters.selectExpr("root AS node", "root").distinct()
    )

    @F.arrow_udf("array<double>")
    def normalize(embeddings: pa.Array) -> pa.Array:
        positions, unit_vecs = zip(*_unit_vectors_by_dimension(embeddings))
        return pa.concat_arrays(map(_to_list_array, unit_vecs)).take(
            np.concatenate(positions).argsort()
        )

    members = nodes.join(
        _broadcast_if_small(clusters.withColumnRenamed("root", "crowd")), "node"
    )
    members = materialize(
        members.select("node", "copies", "crowd", normalize("embedding").alias("unit"))
    )
    centroids = members.groupBy("crowd").agg(
        vector_to_array(Summarizer.sum(array_to_vector("unit"))).alias("centre")
    )
    cosine_of_half_angle = math.sqrt((1 + threshold) / 2) + 1e-9
    centroids = centroids.withColumn(
        "least", cosine_of_half_angle * F.sqrt(_dot("centre", "centre"))
    )
    clique_members = skew_join(members, centroids, "crowd", "inner").where(
        _dot("unit", "centre") > F.col("least")
    )
    return materialize(clique_members.select("node", "copies", "crowd"))


def _gather(
    batches: Iterator[pa.RecordBatch], family: StableHash, min_size: int
) -> Iterator[pa.RecordBatch]:
    """Cluster sketches by comparing each with only the first in its bucket, and yield large clusters as forests."""
    for members, sketches, buckets_by_table in _iter_table_buckets(
        batches, ("band", "key", "slice"), family
    ):
        roots = np.arange(len(members))
        points = sketches.astype(np.int32)
        for buckets in buckets_by_table:
            _, first_indices, inverse = np.unique(
                buckets, return_index=True, return_inverse=True
            )
            deltas = points - points[first_indices[inverse]]
            neighbours = np.flatnonzero(
                np.einsum("ij,ij->i", deltas, deltas) <= family.reach**2 / 3
            )
            roots = union_components(
                roots, neighbours, first_indices[inverse[neighbours]]
            )
        nodes = members["node"].to_numpy()
        labels = _min_component_nodes(members, roots)
        yield pa.record_batch({"node": nodes, "root": labels}).filter(
            (_sizes(roots) >= min_size) & (labels < nodes)
        )


def _clique_links(cliques: DataFrame) -> DataFrame:
    totals = aggregate(cliques, ["crowd"], root="min(node)", rows="sum(copies)")
    return skew_join(cliques, totals, "crowd", "inner").selectExpr(
        "node", "root", "rows - copies AS links"
    )


def _slice_buckets(hashed: DataFrame, slice_size: int) -> DataFrame:
    """Explode to one row per vector and band, and assign each row a ``slice`` of its bucket.

    The largest clique in an oversized bucket gets dedicated ``crowd_slices``, numbered after the regular ``slices``.
    """
    members = hashed.selectExpr(
        "* EXCEPT (keys)", "posexplode_outer(keys) AS (band, key)"
    )
    buckets = aggregate(
        aggregate(members, ["band", "key", "crowd"], size="count(*)"),
        ["band", "key"],
        size="sum(size)",
        main="max(struct(size, crowd)) FILTER (WHERE crowd IS NOT NULL)",
    )
    skewed = buckets.where(f"size > {slice_size}").selectExpr(
        "band",
        "key",
        f"IF(2 * main.size > {slice_size}, main, NULL) AS apart",
        f"int(ceil(apart.size / {slice_size})) AS crowd_slices",
        f"int(ceil((size - coalesce(apart.size, 0)) / {slice_size})) AS slices",
    )
    sized = members.join(_broadcast_if_small(skewed), ["band", "key"], "left").fillna(
        {"slices": 1, "crowd_slices": 0}
    )
    salt = "IF(crowd = apart.crowd, slices + pmod(hash(draw, band), crowd_slices), pmod(hash(draw, band), slices))"
    return sized.selectExpr("* EXCEPT (apart)", f"{salt} AS slice")


def _tile_members(hashed: DataFrame, slice_size: int) -> DataFrame:
    """Replicate each sketch once per slice it must be compared with, skipping pairs of dedicated clique slices."""
    other_slices = "explode(sequence(0, slices - 1 + IF(slice < slices, crowd_slices, 0))) AS other"
    return (
        _slice_buckets(hashed, slice_size)
        .where("slices > 0")
        .selectExpr("*", other_slices)
        .selectExpr(
            *("node", "crowd", "outline", "band", "key"),
            f"IF(slice <= other, {_LOW}, 0) + IF(slice >= other, {_HIGH}, 0) AS side",
            "least(slice, other) AS low_slice",
            "greatest(slice, other) AS high_slice",
        )
    )


def _shortlists(members: DataFrame, family: StableHash) -> DataFrame:
    """Return the candidate sets (shortlist, node, crowd, side): connected components of similar sketches in a tile.

    Each set is identified by a hash of its members and their sides. ``bands`` lists the bands that produced it.
    """
    tiled = members.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "crowd")
    screen = partial(_screen_tiles, family=family)
    candidates = tiled.mapInArrow(
        screen, "node long, crowd long, side int, band int, shortlist long"
    )
    return aggregate(
        candidates, ["shortlist", "node", "crowd", "side"], bands="collect_set(band)"
    )


def _screen_tiles(
    batches: Iterator[pa.RecordBatch], family: StableHash
) -> Iterator[pa.RecordBatch]:
    for members, sketches, buckets_by_table in _iter_table_buckets(
        batches, _TILE_KEY, family
    ):
        roots = np.arange(len(members))
        points = sketches.astype(np.float32)
        sides = members["side"].to_numpy()
        clique_ids = _clique_labels(members)
        thresholds = (points * points).sum(axis=1) / 2 - family.reach**2 / 4
        for buckets in buckets_by_table:
            order = buckets.argsort(kind="stable")
            for left, right in find_similar_pairs(
                points[order], thresholds[order], buckets[order], clique_ids[order]
            ):
                roots = union_components(
                    roots, *_cross_slice_pairs(sides, order[left], order[right])
                )
        set_ids = np.zeros(len(members), np.uint64)
        nodes = members["node"].to_numpy().astype(np.uint64)
        np.add.at(set_ids, roots, mix64(mix64(nodes) + sides.astype(np.uint64)))
        candidates = members.select(["node", "crowd", "side", "band"])
        yield candidates.append_column(
            "shortlist", pa.array(set_ids[roots].view(np.int64))
        ).filter(_sizes(roots) > 1)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], family: StableHash, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify each candidate set by exact cosine similarity, yielding each linked node's root and linked row count."""
    for candidates, _ in rebatch_by_group(batches, ["shortlist"]):
        for rows, unit_vecs in _unit_vectors_by_dimension(candidates["embedding"]):
            batch = candidates.drop_columns("embedding").take(rows)
            set_ids, copies, sides = (
                batch[name].to_numpy() for name in ("shortlist", "copies", "side")
            )
            keys = family.band_keys(unit_vecs)
            sketches = compute_sketches(unit_vecs, family.seed)
            band_mask = np.zeros((len(rows), family.bands + 1), bool)
            band_mask[
                batch["bands"].value_parent_indices().to_numpy(),
                batch["bands"].flatten().to_numpy(),
            ] = True

            roots = np.arange(len(rows))
            links = np.zeros(len(rows), np.int64)
            for pairs in find_similar_pairs(
                unit_vecs,
                np.full(len(rows), threshold / 2),
                set_ids,
                _clique_labels(batch),
            ):
                left, right = _cross_slice_pairs(sides, *pairs)
                # Assign each pair to the first band it collides in, so it is counted only once.
                is_first_band = band_mask[
                    left, family.first_bands(keys, sketches, left, right)
                ]
                left = left[is_first_band]
                right = right[is_first_band]
                np.add.at(links, left, copies[right])
                np.add.at(links, right, copies[left])
                roots = union_components(roots, left, right)
            forest = {
                "node": batch["node"],
                "root": _min_component_nodes(batch, roots),
                "links": links,
            }
            yield pa.record_batch(forest).filter(links > 0)


def _iter_table_buckets(
    batches: Iterator[pa.RecordBatch], keys: tuple[str, ...], family: StableHash
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Iterator[np.ndarray]]]:
    """Yield single-band batches of complete groups, with their sketches and their bucket ids in each hash table."""
    for groups, offsets in rebatch_by_group(batches, keys):
        group_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for start, end in pairwise(run_offsets(groups["band"].to_numpy())):
            members = groups[start:end]
            sketches = (
                utf8_bytes(members["outline"])[0]
                .view(np.int8)
                .reshape(-1, SKETCH_BYTES)
            )
            table_keys = family.table_keys(sketches, members["band"][0].as_py())
            yield members, sketches, (
                group_ids[start:end] << 32 | bucket_keys for bucket_keys in table_keys.T
            )


def _broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the row count is small enough. Assumes narrow rows."""
    materialized = materialize(rows)
    return (
        F.broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_HASHES
        else materialized
    )


def _dot(left: str, right: str) -> Column:
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, product) -> total + product)"
    )


def _clique_labels(members: pa.RecordBatch) -> np.ndarray:
    """Return each member's clique id, or a unique negative label if it is not in a clique."""
    clique_ids = members["crowd"].fill_null(-1).to_numpy()
    return np.where(clique_ids < 0, ~np.arange(len(clique_ids)), clique_ids)


def _cross_slice_pairs(
    sides: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter to the pairs with one member in each of the tile's two slices."""
    is_cross_slice = sides[left] | sides[right] == _LOW | _HIGH
    return left[is_cross_slice], right[is_cross_slice]


def _sizes(roots: np.ndarray) -> np.ndarray:
    return np.bincount(roots)[roots]


def _min_component_nodes(members: pa.RecordBatch, roots: np.ndarray) -> np.ndarray:
    nodes = members["node"].to_numpy()
    np.minimum.at(min_nodes := nodes.copy(), roots, nodes)
    return min_nodes[roots]


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )


def _unit_vectors_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group embeddings by dimension, yielding each group's row indices and its matrix of unit vectors."""
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, _l2_normalize(
            embeddings.take(rows).flatten().to_numpy().reshape(-1, dim)
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first scaling by a power of two so that squaring neither overflows nor underflows."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(float), -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
