"""Scheduled reports, each run under the role of its fixed audience.

Other callers should use the underlying functions, which require an explicit role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmart.plans import secured_views, semantic_model
from revmart.reports import access, metrics

FINANCE = "GLOBAL_ROLE"
AMERICAS = "AMERICAS_ROLE"
EMEA = "EMEA_ROLE"


def company_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide USD MRR per year, by historical and current account segment."""
    return metrics.segment_migration(spark, data_dir, FINANCE)


def company_subscription_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide subscription metrics per billing month."""
    return metrics.subscription_metrics(spark, data_dir, FINANCE)


def company_services_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide services revenue per quarter and project."""
    return metrics.services_metrics(spark, data_dir, FINANCE)


def company_usage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide usage per month."""
    return metrics.usage_metrics(spark, data_dir, FINANCE)


def company_rollup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide revenue rolled up the account hierarchy, per ancestor and year."""
    return metrics.rollup_metrics(spark, data_dir, FINANCE)


def company_metrics_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide recurring revenue by attributes as of the billing date."""
    return metrics.metrics_as_reported(spark, data_dir, FINANCE)


def company_metrics_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide recurring revenue by current attributes."""
    return metrics.metrics_current_view(spark, data_dir, FINANCE)


def company_metrics_by_date_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide recurring revenue by signing and billing quarter."""
    return metrics.metrics_by_date_role(spark, data_dir, FINANCE)


def company_drill_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a company-wide drill-across of the three revenue lines."""
    return metrics.drill_across(spark, data_dir, FINANCE)


def company_active_mrr_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company-wide share of MRR from active accounts."""
    return metrics.active_mrr_ratio(spark, data_dir, FINANCE)


def americas_large_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics from all three facts for large Americas accounts, by industry and contract currency."""
    metric_names = [
        "total_arr_usd",
        "distinct_account_count",
        "total_units_consumed",
        "milestone_count",
    ]
    filters = {"segment": ["Enterprise", "Mid-Market"]}
    return metrics.metric_query(
        spark,
        data_dir,
        metric_names,
        ["industry", "contract_currency"],
        filters,
        role=AMERICAS,
    )


def emea_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage rows for accounts currently owned by EMEA."""
    return access.rls_region_filter(spark, data_dir, EMEA)


def emea_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rollup for accounts currently owned by EMEA, excluding subsidiaries in other regions."""
    return access.rls_strict_rollup(spark, data_dir, EMEA)


def access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish secured views for a global, a regional and an unmapped role, and report what each can access."""
    return secured_views.secured_views_publish(
        spark, data_dir, FINANCE, [EMEA, "NOROLE"]
    )


def model_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the semantic model for finance and the regions, and report unmatched rows and fan-out in its joins."""
    return semantic_model.semantic_model_publish(
        spark, data_dir, FINANCE, [AMERICAS, EMEA]
    )
