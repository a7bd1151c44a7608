"""Revenue by corporate group, and audits of the underlying account hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmart.functions.money import BILLED_USD_SCALE, subtract, total, sum_or_zero
from revmart.marts.hierarchy import ROOT, UNKNOWN
from revmart.marts.star import StarSchema
from revmart.operators.frames import aggregate, union_all
from revmart.operators.skew import skew_join
from revmart.operators.trees import LOST, resolve_ancestor_history
from revmart.reports.revenue import union_revenue_events, aggregate_revenue


def hierarchy_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active account's topmost ancestor and the reason its parent chain terminates there.

    The status is ``root``, ``orphan``, ``cycle``, ``closed_parent`` or ``unknown_parent``.
    """
    star = StarSchema(spark, data_dir)
    chains_df = star.account_chains.selectExpr(
        "account_id",
        "element_at(path, -1) AS top_id",
        "size(path) - 1 AS hops",
        "ending",
        "next_node",
    )
    known_accounts_df = (
        star["dim_accounts"]
        .selectExpr("account_id AS next_node", "true AS was_known")
        .distinct()
    )
    broken_chains_df = skew_join(
        chains_df.where(f"ending = '{LOST}'"), known_accounts_df, "next_node"
    )
    return union_all(
        [
            chains_df.where(f"ending != '{LOST}'").selectExpr("*", "ending AS status"),
            broken_chains_df.selectExpr(
                "*", "IF(was_known, 'closed_parent', 'unknown_parent') AS status"
            ),
        ]
    ).selectExpr("account_id", "top_id", "hops", "status")


def hierarchy_root_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare MRR summed over root ancestors with the flat company total and the sum over all ancestors.

    The gap is revenue that does not roll up to a root because the account is closed or its parent chain is broken.
    An account appears in the rollup once per ancestor, so weighting its charges by its ancestor and root counts
    gives the rollup totals without building the rollup.
    """
    star = StarSchema(spark, data_dir)
    weights_df = aggregate(
        star["dim_account_hierarchy"],
        ["account_id"],
        ancestors="count(*)",
        roots="count_if(is_root)",
    )
    # Cast the operands to a lower decimal precision so that the multiplication does not lose scale.
    mrr_by_weight_df = aggregate(
        _aggregate_mrr_by_account(star).join(weights_df, "account_id", "left"),
        [
            "billing_month",
            "CAST(ancestors AS decimal(7)) AS ancestors",
            "CAST(roots AS decimal(7)) AS roots",
        ],
        usd=f"CAST(sum(usd) AS decimal(30, {BILLED_USD_SCALE}))",
    )
    totals_df = aggregate(
        mrr_by_weight_df,
        ["billing_month"],
        flat_mrr_usd=sum_or_zero("usd", BILLED_USD_SCALE),
        root_mrr_usd=sum_or_zero("usd * roots", BILLED_USD_SCALE),
        all_ancestors_mrr_usd=sum_or_zero("usd * ancestors", BILLED_USD_SCALE),
    )
    gap_expr = subtract("flat_mrr_usd", "root_mrr_usd", scale=BILLED_USD_SCALE)
    return totals_df.selectExpr("*", f"{gap_expr} AS gap_usd")


def hierarchy_reconciled_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up MRR over the current hierarchy so that the roots sum to the company total on every billing date.

    ``UNKNOWN`` is the synthetic root of every chain that does not reach a true root. Charges from closed or
    unknown accounts are also attributed to it.
    """
    star = StarSchema(spark, data_dir)
    ancestors_expr = f"IF(ending = '{ROOT}', path, array_append(coalesce(path, array()), '{UNKNOWN}'))"
    ancestor_mrr_df = (
        _aggregate_mrr_by_account(star)
        .join(star.account_chains, "account_id", "left")
        .selectExpr(
            "account_id", "billing_month", "usd", f"{ancestors_expr} AS ancestors"
        )
        .selectExpr(
            "*",
            "element_at(ancestors, -1) AS top_id",
            "explode(ancestors) AS ancestor_id",
        )
    )
    return aggregate(
        ancestor_mrr_df,
        ["ancestor_id", "billing_month"],
        mrr_amount_usd_with_subs=total("usd", BILLED_USD_SCALE),
        subsidiary_count="count(account_id)",
        is_root_ancestor="bool_or(ancestor_id = top_id)",
    )


def hierarchy_group_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue for all three revenue lines per corporate group, identified by its root account.

    Revenue without a true root is attributed to ``UNKNOWN``, so the groups sum to the company total.
    """
    star = StarSchema(spark, data_dir)
    account_revenue_df = aggregate_revenue(
        union_revenue_events(star), ["account_id", "year(day) AS year"]
    )
    rooted_chains_df = star.account_chains.where(f"ending = '{ROOT}'")
    account_roots_df = rooted_chains_df.selectExpr(
        "account_id", "element_at(path, -1) AS root_id"
    )
    return aggregate_revenue(
        account_revenue_df.join(account_roots_df, "account_id", "left"),
        [f"coalesce(root_id, '{UNKNOWN}') AS group_id", "year"],
        account_count="count(account_id)",
    )


def hierarchy_as_reported_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up MRR over the hierarchy as of each billing date.

    Unlike the rollup over the current hierarchy, it is not restated when accounts close or are reparented.
    """
    star = StarSchema(spark, data_dir)
    path_history = resolve_ancestor_history(
        star.account_history, "parent_account_id", tiebreak="account_key"
    )
    ancestor_mrr_df = path_history.attach(
        _aggregate_mrr_by_account(star), "billing_month", "path", how="inner"
    ).selectExpr("billing_month", "usd", "posexplode(path) AS (depth, ancestor_id)")
    return aggregate(
        ancestor_mrr_df,
        ["ancestor_id", "billing_month"],
        mrr_amount_usd_with_subs=total("usd", BILLED_USD_SCALE),
        subsidiary_count="count(*)",
        max_depth="max(depth)",
    )


def _aggregate_mrr_by_account(star: StarSchema) -> DataFrame:
    return aggregate(
        star.charges, ["account_id", "billing_month"], usd="sum(mrr_amount_usd)"
    )
