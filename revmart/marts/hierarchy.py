"""The closure table of the current account hierarchy and its recurring revenue rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revmart.functions.money import BILLED_SCALE, BILLED_USD_SCALE, cast_to_total, total
from revmart.operators.frames import aggregate
from revmart.operators.skew import skew_join
from revmart.operators.trees import resolve_ancestors

# Placeholder ancestor for accounts whose parent is missing.
UNKNOWN = "UNKNOWN"

# The two types of account without a parent. Only the manually maintained orphan list distinguishes them.
ROOT = "root"
ORPHAN = "orphan"

ROLLED_UP_AMOUNTS = {"mrr_amount": BILLED_SCALE, "mrr_amount_usd": BILLED_USD_SCALE}


def account_chains(current_accounts: DataFrame, orphans: DataFrame) -> DataFrame:
    """Return each active account's ``path`` through its active ancestors, with the termination reason in ``ending``."""
    nodes = current_accounts.join(get_listed_orphans(orphans), "account_id", "left")
    return resolve_ancestors(
        nodes,
        "account_id",
        "parent_account_id",
        top_label=f"IF(is_listed, '{ORPHAN}', '{ROOT}')",
    )


def build_closure_table(chains: DataFrame, orphans: DataFrame) -> DataFrame:
    """Return one row per account-ancestor pair, including a self-reference at depth 0.

    Each listed orphan, active or not, also has ``UNKNOWN`` as an ancestor at depth 1; its descendants do not.
    An account's rows all come from its own path, so no grouping by ancestor is needed.
    """
    unknown_path = f"concat('{UNKNOWN}/', account_id)"
    # If UNKNOWN ties with a real parent at depth 1, the full path uses the smaller ID.
    unknown_is_deepest = (
        f"is_listed AND size(path) <= 2 AND coalesce('{UNKNOWN}' < get(path, 1), true)"
    )
    ancestors = f"IF(is_listed, array_append(path, '{UNKNOWN}'), path)"
    is_in_path = "place < size(path)"
    return (
        chains.join(get_listed_orphans(orphans), "account_id", "full")
        .selectExpr(
            "account_id", "coalesce(path, array()) AS path", "ending", "is_listed"
        )
        .selectExpr("*", f"posexplode({ancestors}) AS (place, ancestor_id)")
        .selectExpr(
            "account_id",
            "ancestor_id",
            f"IF({is_in_path}, place, 1) AS depth",
            f"{is_in_path} AND place = 0 AS is_self",
            f"ancestor_id = '{UNKNOWN}' OR (place = size(path) - 1 AND ending = '{ROOT}') AS is_root",
            f"IF({is_in_path}, {_format_path_from_root('slice(path, 1, place + 1)')}, {unknown_path}) AS path_string",
            f"IF({unknown_is_deepest}, {unknown_path}, {_format_path_from_root('path')}) AS full_path_string",
        )
    )


def build_revenue_rollup(subscriptions: DataFrame, closure_df: DataFrame) -> DataFrame:
    """Roll up recurring revenue by ancestor and billing date, including the ancestor and all its descendants.

    Charges are pre-aggregated per account before they fan out to its ancestors. This shrinks the join and turns
    the distinct count of subsidiaries into a plain count, which allows partial aggregation before the shuffle
    regardless of tree size. Accounts outside the hierarchy are excluded. ARR is exactly twelve times MRR, so only
    MRR is shuffled.

    ``ancestor_depth`` is the depth of the ancestor's self-reference, so it is always 0. ``ancestor_level`` is
    its distance from the top of its tree. Both are null for ``UNKNOWN``.
    """
    account_revenue = aggregate(
        subscriptions,
        ["account_id", "billing_month"],
        **{amount_col: f"sum({amount_col})" for amount_col in ROLLED_UP_AMOUNTS},
    )
    levels = aggregate(
        closure_df.where(f"ancestor_id != '{UNKNOWN}'"),
        ["account_id AS ancestor_id"],
        ancestor_level="max(depth)",
    )
    ancestors = skew_join(closure_df, levels, "ancestor_id")
    subtree_totals = aggregate(
        account_revenue.join(ancestors, "account_id"),
        ["ancestor_id", "billing_month"],
        **{
            f"{amount_col}_with_subs": total(amount_col, scale)
            for amount_col, scale in ROLLED_UP_AMOUNTS.items()
        },
        subsidiary_count="count(*)",
        ancestor_depth=f"IF(ancestor_id = '{UNKNOWN}', NULL, 0)",
        is_root_ancestor="bool_or(is_root)",
        ancestor_level="max(ancestor_level)",
    )
    return subtree_totals.selectExpr(
        "ancestor_id",
        "billing_month",
        "mrr_amount_with_subs",
        "mrr_amount_usd_with_subs",
        f"{_annualize('mrr_amount_with_subs', BILLED_SCALE)} AS arr_amount_with_subs",
        f"{_annualize('mrr_amount_usd_with_subs', BILLED_USD_SCALE)} AS arr_amount_usd_with_subs",
        "subsidiary_count",
        "ancestor_depth",
        "is_root_ancestor",
        "ancestor_level",
    )


def has_overlapping_roots(closure_df: DataFrame) -> bool:
    """Whether an account lies under two roots, as a listed orphan does whose parents lead to a real one."""
    root_counts = aggregate(
        closure_df.where("is_root"), ["account_id"], roots="count(*)"
    )
    return not root_counts.where("roots > 1").isEmpty()


def get_listed_orphans(orphans: DataFrame) -> DataFrame:
    """Return each distinct ``account_id`` in the manually maintained orphan list, flagged with ``is_listed``."""
    return (
        orphans.where("account_id IS NOT NULL")
        .selectExpr("account_id", "true AS is_listed")
        .distinct()
    )


def _annualize(monthly_col: str, scale: int) -> str:
    """Multiply a monthly amount by 12, reserving three digits of precision so that the result keeps its ``scale``."""
    return cast_to_total(f"CAST({monthly_col} AS decimal(35, {scale})) * 12BD", scale)


def _format_path_from_root(path_expr: str) -> str:
    return f"array_join(reverse({path_expr}), '/')"
