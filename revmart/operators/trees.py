"""Ancestor traversal for parent-child hierarchies of any depth, handling cycles and missing parents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.operators.frames import materialize
from revmart.operators.history import History
from revmart.operators.skew import skew_join

# Why a traversal ends: the last node is a root, its parent does not exist, or its parent was already visited.
TOP = "top"
LOST = "lost"
CYCLE = "cycle"


def resolve_ancestors(
    nodes: DataFrame, node: str, parent: str, top_label: str = f"'{TOP}'"
) -> DataFrame:
    """Build each node's ancestor path by following ``parent`` until a root, missing parent or cycle is reached.

    Args:
        nodes: One row per non-null ``node``.
        top_label: A non-null SQL expression over ``nodes``. Its value at a root node is the ``ending``
            of all paths that stop there.

    Returns:
        One row per ``node`` with ``path`` (the node and then its distinct ancestors, nearest first), ``ending``
        and ``next_node``, which is the missing parent when the ending is ``LOST``.
    """
    chains = nodes.selectExpr(
        f"{node} AS node",
        f"array({node}) AS path",
        f"{parent} AS next_node",
        f"CASE WHEN {parent} IS NULL THEN {top_label} END AS ending",
    )
    return _complete_chains(chains, dated=False).withColumnRenamed("node", node)


def resolve_ancestor_history(versions: History, parent: str, tiebreak: str) -> History:
    """Return each node's point-in-time ``path`` to the root, as date ranges over which the path is constant.

    A node exists on the days when one of its ``versions`` is valid. The cost scales with the number of
    hierarchy changes, not with the number of days.
    """
    (node,) = versions.keys
    chains = versions.resolved(tiebreak, parent).rows.selectExpr(
        f"{node} AS node",
        "range_start AS first_day",
        "range_end AS last_day",
        f"IF(is_held, array({node}), array()) AS path",
        f"{parent} AS next_node",
        f"CASE WHEN NOT is_held THEN '{LOST}' WHEN {parent} IS NULL THEN '{TOP}' END AS ending",
    )
    existing = (
        _complete_chains(chains, dated=True)
        .where("size(path) > 0")
        .withColumnRenamed("node", node)
    )
    return History.of(existing, [node], "first_day", "last_day")


def _complete_chains(chains: DataFrame, dated: bool) -> DataFrame:
    """Complete all chains by pointer jumping. Each pass doubles their length, so depth d takes O(log d) passes."""
    chains = materialize(chains)
    while not (unfinished := chains.where("ending IS NULL")).isEmpty():
        finished = chains.where("ending IS NOT NULL")
        chains = materialize(
            finished.unionByName(_extend_chains(unfinished, chains, dated))
        )
    return chains


def _extend_chains(unfinished: DataFrame, chains: DataFrame, dated: bool) -> DataFrame:
    """Append the next node's chain to each unfinished chain, splitting periods where the appended chain changes."""
    ancestors = chains.selectExpr(
        "node AS next_node",
        *(f"{column} AS above_{column}" for column in chains.columns),
    )
    if dated:
        joined = _join_overlapping_periods(unfinished, ancestors)
        period_exprs = [
            "greatest(first_day, above_first_day) AS first_day",
            "least(last_day, above_last_day) AS last_day",
        ]
    else:
        # Pointer jumping skews the join key, as most chains converge on a few ancestors.
        joined = skew_join(unfinished, ancestors, "next_node")
        period_exprs = []
    # Each node has one parent, so every node after a repeat is also a repeat: array_union truncates at the cycle.
    return joined.selectExpr(
        "node",
        *period_exprs,
        "coalesce(array_union(path, above_path), path) AS path",
        "IF(above_node IS NULL, next_node, above_next_node) AS next_node",
        f"""CASE WHEN above_node IS NULL THEN '{LOST}'
                 WHEN arrays_overlap(path, above_path) THEN '{CYCLE}'
                 ELSE above_ending END AS ending""",
    )


def _join_overlapping_periods(unfinished: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Left join each unfinished chain to the chains of its next node whose periods overlap its own.

    The matches are the chain valid on its first day and all that start later in its period. Both are point-in-time
    joins, which avoids comparing every pair of periods when a node and its parent both change often.
    """
    ancestor_history = History.of(
        ancestors, ["next_node"], "above_first_day", "above_last_day"
    )
    descendant_history = History.of(
        unfinished, ["next_node"], "date_add(first_day, 1)", "last_day"
    )
    valid_at_start = ancestor_history.attach(
        unfinished, "first_day", *ancestors.drop("next_node").columns
    )
    starting_later = descendant_history.attach(
        ancestors, "above_first_day", *unfinished.drop("next_node").columns, how="inner"
    )
    return valid_at_start.unionByName(starting_later)
