"""The semantic model: metrics, dimensions and the relationships between fact and dimension tables."""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum

from revmart.functions.money import (
    BILLED_SCALE,
    BILLED_USD_SCALE,
    METERED_SCALE,
    METERED_USD_SCALE,
    UNITS_SCALE,
    total,
)
from revmart.marts.dimensions import DATE_ROLES, RESTATED_ATTRIBUTES

SUBSCRIPTIONS = "fact_subscriptions"
USAGE = "fact_usage_daily"
SERVICES = "fact_services_milestones"
ROLLUP = "fact_hierarchy_rollup"
ACCOUNTS = "dim_accounts"
CURRENT_ACCOUNTS = "dim_accounts_current"


class Additivity(StrEnum):
    """Whether a metric's values can be summed across result rows."""

    ADDITIVE = "additive"  # summable across any dimension
    SEMI_ADDITIVE = "semi-additive"  # not summable across time or any other dimension that an account can span
    NON_ADDITIVE = (
        "non-additive"  # not summable across ancestors, whose subtrees overlap
    )


@dataclass(frozen=True)
class Metric:
    """A measure on one fact table, computed in two stages so that rows are pre-aggregated before any large join.

    Attributes:
        partial: The SQL aggregate that pre-aggregates fact rows; None if the ``grain`` columns are sufficient.
        final: The SQL aggregate that merges partial results, with ``{}`` as the placeholder for their column.
        grain: Fact columns that the pre-aggregation must group by.
        is_published: Whether the published model lists the metric. Report-specific metrics are unlisted but queryable.
    """

    fact: str
    partial: str | None
    final: str
    additivity: Additivity = Additivity.ADDITIVE
    grain: tuple[str, ...] = ()
    is_published: bool = True

    @property
    def definition(self) -> str:
        """The metric as a single SQL aggregate over its fact table."""
        return self.partial or self.final


@dataclass(frozen=True)
class Dimension:
    """A column to group or filter by."""

    table: str
    column: str

    def __str__(self) -> str:
        return f"{self.table}.{self.column}"


@dataclass(frozen=True)
class Relationship:
    """A foreign key from a fact table to a dimension table."""

    fact_name: str
    fact_column: str
    dimension_name: str
    dimension_column: str


def _sum_metric(
    fact: str,
    amount_expr: str,
    scale: int,
    additivity: Additivity = Additivity.ADDITIVE,
) -> Metric:
    return Metric(fact, f"sum({amount_expr})", total("{}", scale), additivity)


def _row_count_metric(fact: str) -> Metric:
    return Metric(fact, "count(*)", "coalesce(sum({}), 0)")


# Monetary metrics without "_usd" sum amounts in mixed currencies; slice them by currency.
METRICS: dict[str, Metric] = {
    "total_mrr": _sum_metric(SUBSCRIPTIONS, "mrr_amount", BILLED_SCALE),
    "total_arr": _sum_metric(SUBSCRIPTIONS, "arr_amount", BILLED_SCALE),
    "total_mrr_usd": _sum_metric(SUBSCRIPTIONS, "mrr_amount_usd", BILLED_USD_SCALE),
    "total_arr_usd": _sum_metric(SUBSCRIPTIONS, "arr_amount_usd", BILLED_USD_SCALE),
    "active_mrr": _sum_metric(
        SUBSCRIPTIONS, "IF(is_active_account, mrr_amount, 0)", BILLED_SCALE
    ),
    "active_mrr_usd": _sum_metric(
        SUBSCRIPTIONS, "IF(is_active_account, mrr_amount_usd, 0)", BILLED_USD_SCALE
    ),
    "subscription_count": _row_count_metric(SUBSCRIPTIONS),
    "distinct_account_count": Metric(
        SUBSCRIPTIONS,
        None,
        "count(DISTINCT account_id)",
        Additivity.SEMI_ADDITIVE,
        grain=("account_id",),
    ),
    "total_services_revenue": _sum_metric(SERVICES, "revenue_amount", BILLED_SCALE),
    "total_services_revenue_usd": _sum_metric(
        SERVICES, "revenue_amount_usd", BILLED_USD_SCALE
    ),
    "milestone_count": _row_count_metric(SERVICES),
    "total_units_consumed": _sum_metric(USAGE, "units_consumed", UNITS_SCALE),
    "total_usage_revenue": _sum_metric(USAGE, "daily_amount", METERED_SCALE),
    "total_usage_revenue_usd": _sum_metric(
        USAGE, "daily_amount_usd", METERED_USD_SCALE
    ),
    "total_mrr_with_subs": _sum_metric(
        ROLLUP, "mrr_amount_with_subs", BILLED_SCALE, Additivity.NON_ADDITIVE
    ),
    "total_mrr_usd_with_subs": _sum_metric(
        ROLLUP, "mrr_amount_usd_with_subs", BILLED_USD_SCALE, Additivity.NON_ADDITIVE
    ),
    "total_arr_with_subs": _sum_metric(
        ROLLUP, "arr_amount_with_subs", BILLED_SCALE, Additivity.NON_ADDITIVE
    ),
    "total_arr_usd_with_subs": _sum_metric(
        ROLLUP, "arr_amount_usd_with_subs", BILLED_USD_SCALE, Additivity.NON_ADDITIVE
    ),
    "peak_subsidiary_count": Metric(
        ROLLUP,
        "max(subsidiary_count)",
        "max({})",
        Additivity.SEMI_ADDITIVE,
        is_published=False,
    ),
}

_CALENDAR_COLUMNS = (
    "date_day",
    "year",
    "quarter",
    "month",
    "month_name",
    "year_month",
    "is_weekend",
)
_SLICEABLE_COLUMNS = {
    SUBSCRIPTIONS: ("billing_month", "created_date"),
    SERVICES: ("milestone_id", "completed_date", "project_name", "milestone_name"),
    USAGE: ("usage_id", "api_key_id", "usage_date", "is_reassigned"),
    ROLLUP: ("ancestor_id", "billing_month", "ancestor_depth", "is_root_ancestor"),
    ACCOUNTS: (
        "account_id",
        "account_name",
        "segment",
        "industry",
        "contract_currency",
        "parent_account_id",
        "valid_from",
        "valid_to_effective",
        "is_current",
        "is_backdated",
    ),
    CURRENT_ACCOUNTS: tuple(
        f"{attribute}_current" for attribute in RESTATED_ATTRIBUTES
    ),
    **dict.fromkeys(DATE_ROLES, _CALENDAR_COLUMNS),
}
DIMENSIONS = tuple(
    Dimension(table, column)
    for table, columns in _SLICEABLE_COLUMNS.items()
    for column in columns
)

# Fact table -> {dimension table: foreign key column}. All relationships are many-to-one.
RELATIONSHIPS: dict[str, dict[str, str]] = {
    SUBSCRIPTIONS: {
        ACCOUNTS: "account_key",
        CURRENT_ACCOUNTS: "account_id",
        "dim_date_billing": "billing_month",
        "dim_date_created": "created_date",
    },
    SERVICES: {ACCOUNTS: "account_key", "dim_date_milestone": "completed_date"},
    USAGE: {ACCOUNTS: "account_key", "dim_date_usage": "usage_date"},
    ROLLUP: {CURRENT_ACCOUNTS: "ancestor_id", "dim_date_billing": "billing_month"},
}
PRIMARY_KEYS = {
    ACCOUNTS: "account_key",
    CURRENT_ACCOUNTS: "account_id",
} | dict.fromkeys(DATE_ROLES, "date_day")


def get_relationships() -> list[Relationship]:
    """Return ``RELATIONSHIPS`` as a flat list, including the primary key that each one references."""
    return [
        Relationship(fact, column, table, PRIMARY_KEYS[table])
        for fact, foreign_keys in RELATIONSHIPS.items()
        for table, column in foreign_keys.items()
    ]


def get_metric_names(fact: str) -> list[str]:
    """Return the names of all metrics defined on ``fact``."""
    return [name for name, metric in METRICS.items() if metric.fact == fact]


def supports_dimension(fact: str, dimension: Dimension) -> bool:
    """Return whether ``fact`` can be sliced by ``dimension``."""
    return dimension.table == fact or dimension.table in RELATIONSHIPS[fact]
