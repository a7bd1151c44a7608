"""Common semantic model queries. Each metric query requires a role and applies its row-level security.

Calendar columns are null for dates outside the calendar, and those rows form a separate group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from revmart.functions.money import safe_divide
from revmart.marts.star import StarSchema
from revmart.semantic.model import (
    ROLLUP,
    SERVICES,
    SUBSCRIPTIONS,
    USAGE,
    get_metric_names,
)
from revmart.semantic.query import Filter, browse, query_metrics

_BILLING_YEAR = {"billing_year": "dim_date_billing.year"}
_MRR_AND_COUNTS = ("total_mrr_usd", "subscription_count", "distinct_account_count")
_MRR_ARR_AND_COUNTS = (
    "total_mrr_usd",
    "total_arr_usd",
    "subscription_count",
    "distinct_account_count",
)


def metric_query(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str],
    by: Sequence[str] | Mapping[str, str] = (),
    where: Mapping[str, Filter] | None = None,
    *,
    role: str,
    allow_double_counting: bool = False,
) -> DataFrame:
    """Run an ad hoc query by metric and dimension names; see ``query_metrics``."""
    star = StarSchema(spark, data_dir)
    return query_metrics(
        star, metrics, by, where, role=role, allow_double_counting=allow_double_counting
    )


def segment_migration(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    """Return USD MRR per billing year, by the account's segment at billing time and its current segment."""
    group_by = {
        **_BILLING_YEAR,
        "segment": "segment",
        "segment_current": "segment_current",
    }
    return query_metrics(
        StarSchema(spark, data_dir), _MRR_AND_COUNTS, group_by, role=role
    )


def subscription_metrics(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    """Return the eight subscription metrics per billing month."""
    group_by = {"year_month": "dim_date_billing.year_month"}
    return query_metrics(
        StarSchema(spark, data_dir),
        get_metric_names(SUBSCRIPTIONS),
        group_by,
        role=role,
    )


def services_metrics(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    """Return services revenue and milestone counts per completion quarter and project."""
    group_by = ["year", "quarter", "project_name"]
    return query_metrics(
        StarSchema(spark, data_dir), get_metric_names(SERVICES), group_by, role=role
    )


def usage_metrics(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    """Return monthly units and usage revenue, grouped by the weekend and API key reassignment flags."""
    group_by = ["year_month", "is_weekend", "is_reassigned"]
    return query_metrics(
        StarSchema(spark, data_dir), get_metric_names(USAGE), group_by, role=role
    )


def rollup_metrics(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    """Return subtree revenue per ancestor and year, with the peak monthly count of billed subsidiaries."""
    group_by = {
        "ancestor_id": "ancestor_id",
        **_BILLING_YEAR,
        "segment_current": "segment_current",
        "industry_current": "industry_current",
        "is_root_ancestor": "is_root_ancestor",
    }
    return query_metrics(
        StarSchema(spark, data_dir), get_metric_names(ROLLUP), group_by, role=role
    )


def metrics_as_reported(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    """Return yearly recurring revenue by account segment and industry as of the billing date."""
    group_by = {**_BILLING_YEAR, "segment": "segment", "industry": "industry"}
    return query_metrics(
        StarSchema(spark, data_dir), _MRR_ARR_AND_COUNTS, group_by, role=role
    )


def metrics_current_view(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    """Return yearly recurring revenue restated by current attributes. Closed accounts are grouped under null."""
    group_by = {
        **_BILLING_YEAR,
        "segment_current": "segment_current",
        "industry_current": "industry_current",
    }
    return query_metrics(
        StarSchema(spark, data_dir), _MRR_ARR_AND_COUNTS, group_by, role=role
    )


def metrics_by_date_role(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    """Return recurring revenue by signing quarter and billing quarter."""
    group_by = {
        "created_year": "dim_date_created.year",
        "created_quarter": "dim_date_created.quarter",
        **_BILLING_YEAR,
        "billing_quarter": "dim_date_billing.quarter",
    }
    return query_metrics(
        StarSchema(spark, data_dir), _MRR_AND_COUNTS, group_by, role=role
    )


def drill_across(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    """Return subscription, usage and services metrics in one row per segment and industry."""
    metrics = [
        "total_mrr_usd",
        "subscription_count",
        "total_units_consumed",
        "total_usage_revenue_usd",
        "total_services_revenue_usd",
        "milestone_count",
    ]
    return query_metrics(
        StarSchema(spark, data_dir), metrics, ["segment", "industry"], role=role
    )


def active_mrr_ratio(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    """Return the share of MRR from currently active accounts per billing date and segment, as a ratio of sums."""
    metrics = ["total_mrr", "active_mrr", "total_mrr_usd", "active_mrr_usd"]
    totals_df = query_metrics(
        StarSchema(spark, data_dir), metrics, ["billing_month", "segment"], role=role
    )
    return totals_df.selectExpr(
        "* EXCEPT (total_mrr_usd, active_mrr_usd)",
        f"{safe_divide('active_mrr', 'total_mrr')} AS active_ratio",
        f"{safe_divide('active_mrr_usd', 'total_mrr_usd')} AS active_ratio_usd",
    )


def dimension_browse(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = (
        "segment",
        "industry",
        "contract_currency",
        "is_current",
    ),
) -> DataFrame:
    """Return the distinct combinations of account attributes, for populating report filters."""
    return browse(StarSchema(spark, data_dir), dimensions)


def browse_limit(
    spark: SparkSession, data_dir: str, dimension: str = "account_name", limit: int = 5
) -> DataFrame:
    """Return a deterministic preview of a large dimension: its first ``limit`` values in sort order."""
    return browse(StarSchema(spark, data_dir), [dimension], limit=limit)
