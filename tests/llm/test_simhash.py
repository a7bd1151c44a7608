import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from revmart.llm.simhash import (
    close_pairs,
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
    simhash,
)
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    prose,
    brute_force_connected_components,
    with_conflicting_columns,
)


def signed(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def simhash_by_hand(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def make_clustered_values(rng, num_clusters, cluster_size):
    values = set()
    for _ in range(num_clusters):
        centre, noise_bits = rng.getrandbits(64), rng.sample(range(64), 20)
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(noise_bits, rng.randrange(7)))
            for _ in range(cluster_size)
        }
    return sorted(values)


def test_fingerprints_match_reference_simhash(evaluate):
    texts = [
        *EDGE_CASE_TEXTS,
        "a tie of shingles",
        "AGAIN and again and again",
        prose(random.Random(1), 20_000, "bb"),
    ]
    assert evaluate(simhash("text"), texts) == list(map(simhash_by_hand, texts))
    assert evaluate(simhash("text") == F.xxhash64("text"), ["just one shingle"]) == [
        True
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_comparison_matches_brute_force_per_bucket(radius):
    rng = random.Random(radius)
    sizes = np.array([2, 63, 64, 65, 3, 1500, 2])
    values = rng.choices(make_clustered_values(rng, 3, 400), k=sizes.sum())
    buckets = np.repeat(range(len(sizes)), sizes).tolist()
    actual = [
        pair
        for batch in close_pairs(np.array(values, np.uint64), sizes, radius)
        for pair in zip(*batch)
    ]
    candidate_pairs = [
        (a, b)
        for a, b in combinations(range(len(values)), 2)
        if buckets[a] == buckets[b]
    ]
    assert actual == [
        (a, b)
        for a, b in candidate_pairs
        if hamming_distance(values[a], values[b]) <= radius
    ]


@pytest.mark.parametrize(
    "max_bucket", [10_000, 12], ids=["whole buckets", "divided buckets"]
)
def test_hamming_links_preserve_connected_components(frame, max_bucket):
    nodes = list(map(signed, make_clustered_values(random.Random(7), 5, 120)))
    links = hamming_links(
        frame("node long", [(node,) for node in nodes]), 3, max_bucket
    ).collect()
    assert all(
        root < node and hamming_distance(node, root) <= 12 for node, root in links
    )
    similar_pairs = [
        pair for pair in combinations(nodes, 2) if hamming_distance(*pair) <= 3
    ]
    assert brute_force_connected_components(
        nodes, links
    ) == brute_force_connected_components(nodes, similar_pairs)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    originals = [prose(rng, 400) for _ in range(12)]
    near_duplicates = [
        text[offset:] for text in originals[:4] for offset in range(0, 200, 10)
    ]
    return [*originals, *near_duplicates, *[originals[5]] * 50, *EDGE_CASE_TEXTS]


@pytest.mark.usefixtures("many_tasks")
def test_groups_match_brute_force(frame, texts):
    fingerprints = list(map(simhash_by_hand, texts))
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    expected = brute_force_connected_components(range(len(texts)), similar_pairs)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[root]) > 3
        for doc_id, root in expected.items()
    )
    groups = near_duplicate_groups(
        with_conflicting_columns(frame(TEXT_SCHEMA, list(enumerate(texts))))
    )
    assert_rows(
        groups,
        [(doc_id, fingerprints[doc_id], root) for doc_id, root in expected.items()],
    )


def test_deduplication_keeps_one_row_per_group_with_duplicate_or_null_ids(frame, texts):
    expected = [(5, texts[0]), (5, texts[1]), (None, texts[2]), (8, None)]
    docs = with_conflicting_columns(
        frame(
            TEXT_SCHEMA,
            [*expected * 2, (6, texts[0].upper()), (None, texts[1]), (9, " ")],
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(frame):
    assert_rows(near_duplicate_groups(frame(TEXT_SCHEMA, [])), [])
