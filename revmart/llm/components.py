"""Connected components of a distributed graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.llm.batches import rebatch_by_group
from revmart.operators.frames import materialize
from revmart.operators.skew import skew_join


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest in which every index points to the smallest index in its component."""
    while True:
        left, right = roots[left], roots[right]
        disjoint = left != right
        if not disjoint.any():
            return roots
        left, right = (
            np.maximum(left, right)[disjoint],
            np.minimum(left, right)[disjoint],
        )
        np.minimum.at(roots, left, right)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its root, the smallest node in its component, given (node, root) edges with ``root < node``.

    Root nodes get no row of their own. Iterations alternate the two steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond", and converge in O(log^2 n) rounds. First, every edge is redirected
    to its root's smallest neighbour, using a skew join to handle high-degree roots. Then each node's roots
    are merged, along with the other edges in the same batch. Every iteration is checkpointed.
    """
    while True:
        min_parents = edges.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("higher")
        )
        redirected = skew_join(edges, min_parents, "root").select(
            "node",
            F.coalesce("higher", "root").alias("root"),
            F.isnotnull("higher").alias("changed"),
        )
        sorted_edges = redirected.repartition("node").sortWithinPartitions("node")
        contracted = materialize(
            sorted_edges.mapInArrow(
                _contract_edges, "node long, root long, changed boolean"
            )
        )
        edges = contracted.drop("changed")
        if contracted.where("changed").isEmpty():
            return edges


def min_per_component(nodes: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Replace ``value_col`` with its minimum over each node's component. ``nodes`` has one row per ``node``."""
    labeled_nodes = nodes.join(connected_components(edges), "node", "left")
    labeled_nodes = labeled_nodes.withColumn("root", F.coalesce("root", "node"))
    component_mins = labeled_nodes.groupBy("root").agg(
        F.min(value_col).alias(value_col)
    )
    return skew_join(labeled_nodes.drop(value_col), component_mins, "root").drop("root")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges, offsets in rebatch_by_group(batches, ["node"]):
        old_roots = edges["root"].to_numpy()
        nodes, endpoints = np.unique(
            np.stack([edges["node"].to_numpy(), old_roots]), return_inverse=True
        )
        roots = nodes[
            union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        ]
        has_multiple_roots = (
            old_roots != np.repeat(old_roots[offsets[:-1]], np.diff(offsets))
        ).any()
        changed = np.full(
            len(nodes), has_multiple_roots or edges["changed"].true_count > 0
        )
        yield pa.record_batch(
            {"node": nodes, "root": roots, "changed": changed}
        ).filter(nodes != roots)
