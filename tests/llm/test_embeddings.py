import math
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from revmart.llm import embeddings
from revmart.llm.embeddings import (
    TUNING_SAMPLE_SIZE,
    RECALL,
    SLICE_SIZE,
    near_duplicate_vectors,
)
from revmart.llm.stable_hash import (
    FALSE_CANDIDATES_PER_VECTOR,
    StableHash,
    find_similar_pairs,
    compute_sketches,
)
from tests.comparison import assert_rows
from tests.llm.corpus import brute_force_connected_components, with_conflicting_columns
from tests.stops import SimulatedCrash

SCHEMA = "vec_id long, embedding array<double>"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = units(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors):
    adjacency = (units(vectors) @ units(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = brute_force_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root_id, vec_id == root_id)
        for vec_id, root_id in components.items()
    ]


def make_correlated_vectors(rng, count, mean_cosine):
    noise = units(rng.normal(size=(count, 64)))
    return units(
        math.sqrt(mean_cosine) * units(np.ones(64)) + math.sqrt(1 - mean_cosine) * noise
    )


def design_hash(count, sample, recall=RECALL):
    return StableHash.design(
        count, [sample[:TUNING_SAMPLE_SIZE]], 0.95, recall, SLICE_SIZE
    )


@pytest.mark.parametrize(
    ("count", "mean_cosine"),
    [(100, 0), (10**6, 0), (10**9, 0), (10**4, 0.7), (10**7, 0.7)],
)
def test_lsh_meets_recall_and_false_positive_targets_at_any_scale(count, mean_cosine):
    rng = np.random.default_rng(1)
    ids = np.arange(3000)
    base, unrelated = (
        make_correlated_vectors(rng, len(ids), mean_cosine) for _ in range(2)
    )
    lsh = design_hash(count, base, 0.99)
    vectors = np.vstack([base, rotate_to_cosine(rng, base, 0.95), unrelated])
    keys = lsh.band_keys(vectors)
    sketches = compute_sketches(vectors, lsh.seed)
    near_hits, far_hits = (
        lsh.first_bands(keys, sketches, ids, ids + offset) < lsh.bands
        for offset in (3000, 6000)
    )
    within_radius = (
        np.linalg.norm(sketches[ids].astype(int) - sketches[ids + 3000], axis=1)
        <= lsh.reach
    )
    assert (near_hits & within_radius).mean() >= 0.975
    assert far_hits.sum() <= 2 + 1.5 * len(ids) * FALSE_CANDIDATES_PER_VECTOR / count


def test_comparisons_scale_linearly_for_correlated_vectors():
    def mean_candidates_per_vector(count):
        vectors = make_correlated_vectors(np.random.default_rng(8), count, 0.7)
        lsh = design_hash(count, vectors)
        num_candidates = 0
        sketches = compute_sketches(vectors, lsh.seed)
        for band, band_keys in enumerate(lsh.band_keys(vectors).T):
            for table_keys in lsh.table_keys(sketches, band).T:
                _, bucket_sizes = np.unique(band_keys ^ table_keys, return_counts=True)
                num_candidates += bucket_sizes @ (bucket_sizes - 1)
        return num_candidates / count

    assert mean_candidates_per_vector(160_000) < 1.3 * min(
        mean_candidates_per_vector(10_000), FALSE_CANDIDATES_PER_VECTOR
    )


def test_similar_pairs_match_brute_force_for_skewed_buckets():
    rng = np.random.default_rng(9)
    buckets, group_ids = np.transpose(
        sorted(zip(rng.zipf(1.3, 1999), rng.zipf(1.5, 1999)))
    )
    points = rng.normal(size=(1999, 5))
    thresholds = rng.random(1999)
    is_candidate = (buckets[:, None] == buckets) & (group_ids[:, None] != group_ids)
    expected = np.argwhere(
        np.triu(is_candidate & (points @ points.T >= thresholds[:, None] + thresholds))
    )
    actual = np.hstack(
        list(find_similar_pairs(points, thresholds, buckets, group_ids))
    ).T
    assert sorted(actual.tolist()) == expected.tolist()


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "slice_size", [SLICE_SIZE, 16], ids=["whole buckets", "sliced buckets"]
)
def test_duplicates_clusters_and_chains_match_brute_force(frame, slice_size):
    rng = np.random.default_rng(2)
    base = units(rng.normal(size=(100, 24)))
    cluster = np.vstack(
        [
            rotate_to_cosine(rng, np.repeat(base[:1], 45, axis=0), cosine)
            for cosine in (0.97, 0.99)
        ]
    )
    chain = [
        math.cos(step / 5) * base[1] + math.sin(step / 5) * base[2] for step in range(8)
    ]
    vectors = np.vstack([base, cluster, chain, [cluster[0]] * 40, 3 * base[3:9]])
    vectors = rng.permutation(
        np.vstack([vectors, rotate_to_cosine(rng, base[10:40], 0.95 - 1e-9)])
    )
    df = with_conflicting_columns(frame(SCHEMA, list(enumerate(vectors.tolist()))))
    assert_rows(
        near_duplicate_vectors(df, recall=1 - 1e-7, slice_size=slice_size),
        brute_force_duplicates(vectors),
    )


def test_large_cluster_is_counted_without_cross_slice_comparisons(frame):
    rng = np.random.default_rng(4)
    base = units(rng.normal(size=(6000, 64)))
    vectors = np.vstack(
        [base, rotate_to_cosine(rng, np.repeat(base[:1], 2999, axis=0), 0.997)]
    ).tolist()
    with mock.patch.object(
        embeddings, "_tile_members", wraps=embeddings._tile_members
    ) as tile_spy:
        result_df = near_duplicate_vectors(
            frame(SCHEMA, list(enumerate(vectors))), slice_size=256
        )
    assert_rows(
        result_df.groupBy("n_links", "kept").count(),
        [(0, True, 5999), (2999, True, 1), (2999, False, 2999)],
    )
    hashed_df, _ = tile_spy.call_args.args
    assert_rows(
        hashed_df.where("crowd IS NOT NULL").groupBy("crowd").count().select("count"),
        [(3000,)],
    )
    tiles = embeddings._tile_members(*tile_spy.call_args.args).groupBy(
        "band", "key", "low_slice", "high_slice"
    )
    assert (
        tiles.agg(F.count("crowd")).agg(F.max("count(crowd)")).first()[0] < 1.25 * 256
    )


def test_small_near_duplicate_groups_are_clustered_without_being_sampled(frame):
    rng = np.random.default_rng(10)
    base = make_correlated_vectors(rng, 20_000, 0.7)
    groups = rotate_to_cosine(rng, np.repeat(base[:20], 59, axis=0), 0.993)
    with (
        mock.patch.object(
            embeddings, "_sampled_units", return_value=[base[-TUNING_SAMPLE_SIZE:]]
        ),
        mock.patch.object(
            embeddings, "_shortlists", wraps=embeddings._shortlists
        ) as shortlists_spy,
    ):
        result_df = near_duplicate_vectors(
            frame(SCHEMA, list(enumerate(np.vstack([base, groups]).tolist())))
        )
    assert_rows(
        result_df.groupBy("n_links", "kept").count(),
        [(0, True, 19_980), (59, True, 20), (59, False, 20 * 59)],
    )
    members_df, _ = shortlists_spy.call_args.args
    assert (
        members_df.where("crowd IS NOT NULL").select("node").distinct().count()
        >= 0.97 * 20 * 60
    )


def test_recall_just_above_the_threshold(frame):
    rng = np.random.default_rng(3)
    base = units(rng.normal(size=(1000, 64)))
    vectors = np.vstack([base, rotate_to_cosine(rng, base, 0.9501)]).tolist()
    result_df = near_duplicate_vectors(
        frame("vec_id long, embedding array<float>", list(enumerate(vectors)))
    )
    assert (
        980
        <= result_df.where(
            "NOT kept AND n_links = 1 AND component_id = vec_id - 1000"
        ).count()
    )


@pytest.mark.parametrize("spanned", [2, 12], ids=["in a plane", "in twelve dimensions"])
def test_low_rank_embeddings_match_brute_force(frame, spanned):
    rng = np.random.default_rng(5)
    base = units(rng.normal(size=(200, spanned)))
    low_dim_vectors = np.vstack([base, rotate_to_cosine(rng, base, 0.95 + 1e-9)])
    vectors = low_dim_vectors @ np.linalg.qr(rng.normal(size=(64, spanned))).Q.T
    result_df = near_duplicate_vectors(
        frame(SCHEMA, list(enumerate(vectors.tolist()))), recall=1 - 1e-7
    )
    assert_rows(result_df, brute_force_duplicates(vectors))


def test_only_vectors_with_a_near_neighbour_are_shortlisted_once_each(frame):
    rng = np.random.default_rng(6)
    base = units(rng.normal(size=(3000, 128)))
    vectors = np.vstack([base, rotate_to_cosine(rng, base[:100], 0.99)]).tolist()
    with mock.patch.object(
        embeddings, "_shortlists", wraps=embeddings._shortlists
    ) as shortlists_spy:
        result_df = near_duplicate_vectors(frame(SCHEMA, list(enumerate(vectors))))
    assert_rows(result_df.groupBy("n_links").count(), [(0, 2900), (1, 200)])
    assert 200 <= embeddings._shortlists(*shortlists_spy.call_args.args).count() <= 210


def test_tuning_sample_is_drawn_from_deduplicated_vectors(frame):
    distinct_vectors = np.random.default_rng(7).normal(size=(50, 4)).tolist()
    rows = list(
        enumerate([*distinct_vectors, *[distinct_vectors[0]] * 20_000, None, [0.0] * 4])
    )
    with (
        mock.patch.object(
            StableHash, "design", side_effect=SimulatedCrash
        ) as design_mock,
        pytest.raises(SimulatedCrash),
    ):
        near_duplicate_vectors(frame(SCHEMA, rows))
    count, (sample,), *_ = design_mock.call_args.args
    assert len(np.unique(sample, axis=0)) == len(sample) == count == 50


def test_finds_duplicates_for_dimensions_missing_from_the_sample(frame):
    rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 0.1]),
        (2, [1.0] * 40),
        (3, [1.0] * 39 + [1.5]),
        (4, [1.0] * 25 + [-1.0] * 15),
    ]
    with mock.patch.object(embeddings, "_sampled_units", return_value=[]):
        result_df = near_duplicate_vectors(frame(SCHEMA, rows))
    assert_rows(
        result_df,
        [
            (0, 1, 0, True),
            (1, 1, 0, False),
            (2, 1, 2, True),
            (3, 1, 2, False),
            (4, 0, 4, True),
        ],
    )


def test_invalid_vectors_have_no_links_and_null_or_duplicate_ids_stay_separate_rows(
    frame,
):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (21, [1e-300, 0.0]),
        (None, [1.0, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    expected = [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
        (22, 0, 22, True),
    ]
    result_df = near_duplicate_vectors(frame(SCHEMA, [*enumerate(invalid), *rows]))
    assert_rows(
        result_df,
        [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid))] + expected,
    )


def test_empty_input_returns_no_rows(frame):
    assert_rows(near_duplicate_vectors(frame(SCHEMA, [])), [])
