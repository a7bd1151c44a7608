import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revmart.llm.batches import blocks, map_texts, rebatch_by_group
from revmart.llm.components import connected_components, min_per_component
from revmart.llm.ordering import with_prefix_sums, with_ring_neighbour
from revmart.llm.selection import bounded_sample
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    brute_force_connected_components,
    with_conflicting_columns,
)
from tests.query_plans import final_plan


def test_blocks_limit_size_without_splitting_texts():
    texts = pa.array(["skipped", "ab", "", "cd", "e", "a long one", "", "é"])[1:]
    assert [block.to_pylist() for block in blocks(texts, 4)] == [
        ["ab", "", "cd"],
        ["e"],
        ["a long one"],
        ["", "é"],
    ]


def test_rebatch_merges_groups_spanning_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1], [1, 2, 3], [3, 4])
    ]
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in rebatch_by_group(batches, ["key"])
        for start, end in pairwise(offsets)
    ]
    assert groups == [[1, 1, 1, 1], [2], [3, 3], [4]]


def test_map_texts_converts_invalid_utf8_to_replacement_characters(spark):
    invalid_df = spark.range(1).selectExpr("string(X'61FF62') AS text")
    assert_rows(
        invalid_df.select(map_texts("text", lambda texts: texts, "string")), [("a�b",)]
    )


@pytest.mark.usefixtures("many_tasks")
def test_prefix_sums_span_range_partitions_and_reset_per_group(frame):
    groups = {"large": range(300), "small": range(3), None: range(40)}
    df = frame(
        "name string, amount int",
        [(name, amount) for name in groups for amount in groups[name]],
    )
    expected = [
        (name, *pair)
        for name, amounts in groups.items()
        for pair in zip(amounts, accumulate(amounts, initial=0))
    ]
    actual = with_prefix_sums(
        df.repartition(5), ["amount"], ["name"], before=F.col("amount")
    )
    assert_rows(actual, expected)


@pytest.mark.parametrize("count", [0, 1, 2, 400])
def test_ring_neighbour_is_next_lower_id_with_wraparound(frame, count):
    ids = sorted(
        random.Random(count).sample(range(-(2**61), 2**61), count), reverse=True
    )
    ring = with_ring_neighbour(
        with_conflicting_columns(
            frame(TEXT_SCHEMA, [(doc_id, "same") for doc_id in ids])
        ),
        "text",
    )
    assert_rows(
        ring.select("doc_id", "following.doc_id"), list(zip(ids, ids[1:] + ids[:1]))
    )


def test_ring_includes_each_row_once_with_duplicate_and_null_ids(frame):
    rows = [(i % 40 or None, f"text {i % 100}") for i in range(300)]
    assert_rows(
        with_ring_neighbour(frame(TEXT_SCHEMA, rows), "text").select("following.*"),
        rows,
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        collect_rows(bounded_sample(spark.range(0, 5000, 1, num_partitions), "id", 100))
        for num_partitions in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 100
    assert bounded_sample(spark.range(50), "id", 100).count() == 50


@pytest.mark.usefixtures("many_tasks")
def test_connected_components_on_path_star_and_random_graphs(frame):
    rng = random.Random(5)
    nodes = rng.sample(range(-(2**61), 2**61), 700)
    edges = [*pairwise(nodes[:200]), *((nodes[200], leaf) for leaf in nodes[201:400])]
    edges += [tuple(rng.sample(nodes[400:], 2)) for _ in range(180)] + edges[:10]
    actual = connected_components(
        frame("node long, root long", [(max(edge), min(edge)) for edge in edges])
    )
    assert_rows(
        actual,
        [
            (node, root)
            for node, root in brute_force_connected_components(nodes, edges).items()
            if node != root
        ],
    )


def test_min_per_component_uses_skew_join_for_large_component(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    nodes = spark.range(0, 60_000, 1, 8).selectExpr("id AS node", "-id AS value")
    edges = nodes.where("node % 3 = 0 AND node > 0").selectExpr("node", "0L AS root")
    labelled = min_per_component(nodes, edges, "value")
    assert (
        np.count_nonzero([row.value == -59_997 for row in labelled.collect()]) == 20_000
    )
    assert "skew=true" in final_plan(labelled)
