"""The three revenue fact tables, built from the staging views."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.functions.dates import BEFORE_MIN_DATE
from revmart.functions.money import BILLED_USD_SCALE, METERED_USD_SCALE
from revmart.operators.currency import with_usd_rate
from revmart.operators.frames import union_all
from revmart.operators.history import History
from revmart.operators.skew import skew_join
from revmart.settings import Settings

# Adds ``usd_rate`` to a DataFrame, given the name of its date column.
RateLookup = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class RevenueLine:
    """A revenue line and the definition of its fact table.

    Attributes:
        source: Name of the raw source table.
        day: Date column used for revenue recognition and currency conversion.
        amounts: Amount columns in the transaction currency. Each has a USD counterpart with a ``_usd`` suffix.
        usd_scale: Decimal scale of the USD columns.
    """

    name: str
    source: str
    fact: str
    day: str
    amounts: tuple[str, ...]
    usd_scale: int
    columns: tuple[str, ...]

    @property
    def revenue(self) -> str:
        """Name of the revenue column in the transaction currency."""
        return self.amounts[0]

    @property
    def revenue_usd(self) -> str:
        """Name of the revenue column in USD."""
        return f"{self.revenue}_usd"

    def in_usd(self, df: DataFrame, rate_lookup: RateLookup) -> DataFrame:
        """Add the unrounded USD amount columns to ``df``."""
        usd_exprs = (
            f"{amount_col} * usd_rate AS {amount_col}_usd"
            for amount_col in self.amounts
        )
        return rate_lookup(df, self.day).selectExpr("* EXCEPT (usd_rate)", *usd_exprs)


SUBSCRIPTION_LINE = RevenueLine(
    name="subscription",
    source="raw_subscriptions",
    fact="fact_subscriptions",
    day="billing_month",
    amounts=("mrr_amount", "arr_amount"),
    usd_scale=BILLED_USD_SCALE,
    columns=(
        "subscription_id",
        "account_id",
        "account_key",
        "product_id",
        "billing_month",
        "mrr_amount",
        "arr_amount",
        "mrr_amount_usd",
        "arr_amount_usd",
        "currency",
        "billing_type",
        "status",
        "created_at",
        "created_date",
        "is_active_account",
    ),
)
USAGE_LINE = RevenueLine(
    name="usage",
    source="raw_usage_daily",
    fact="fact_usage_daily",
    day="usage_date",
    amounts=("daily_amount",),
    usd_scale=METERED_USD_SCALE,
    columns=(
        "usage_id",
        "api_key_id",
        "account_id",
        "account_key",
        "usage_date",
        "units_consumed",
        "unit_rate",
        "daily_amount",
        "daily_amount_usd",
        "currency",
        "is_reassigned",
        "created_at",
    ),
)
SERVICES_LINE = RevenueLine(
    name="services",
    source="raw_services_milestones",
    fact="fact_services_milestones",
    day="completed_date",
    amounts=("revenue_amount",),
    usd_scale=BILLED_USD_SCALE,
    columns=(
        "milestone_id",
        "account_id",
        "account_key",
        "project_name",
        "milestone_name",
        "completed_date",
        "revenue_amount",
        "revenue_amount_usd",
        "currency",
        "created_at",
    ),
)
REVENUE_LINES = (SUBSCRIPTION_LINE, USAGE_LINE, SERVICES_LINE)


def build_spot_rate_lookup(filled_rates: DataFrame, settings: Settings) -> RateLookup:
    """Return a lookup that broadcasts the forward-filled spot rates to avoid shuffling the rows being converted.

    The rates are safe to broadcast: the settings limit them to one row per foreign currency and business day.
    """
    return lambda df, date_col: with_usd_rate(
        df, F.broadcast(filled_rates), date_col, settings.missing_rate
    )


def account_timelines(versions: History, open_versions: DataFrame) -> History:
    """Return the account versions with an ``is_live`` flag for currently active accounts.

    Gaps in an active account's history are filled with ranges that have a null ``account_key``, so a single
    lookup returns both the account version and the account status for a charge.
    """
    active_ids = open_versions.selectExpr("account_id")
    flagged_df = skew_join(
        versions.rows,
        active_ids.distinct().selectExpr("*", "true AS is_live"),
        "account_id",
    )
    gaps_df = versions.gaps(active_ids).rows.selectExpr("*", "true AS is_live")
    return replace(
        versions,
        rows=union_all([flagged_df.select(*gaps_df.columns, "account_key"), gaps_df]),
    )


def build_versioned_charges(
    subscriptions: DataFrame, versions: History, rate_lookup: RateLookup, *columns: str
) -> DataFrame:
    """Enrich monthly recurring charges with ARR, USD amounts, and the account version's key and ``columns``.

    All charges are kept, including duplicates. A charge has null version columns if no version is valid on its
    billing date, and fans out to one row per version if several are.
    """
    charges = subscriptions.selectExpr(
        "*",
        "mrr_amount * 12 AS arr_amount",
        "created_at AS created_date",
        f"coalesce({SUBSCRIPTION_LINE.day}, {BEFORE_MIN_DATE}) AS lookup_day",
    )
    return SUBSCRIPTION_LINE.in_usd(
        versions.attach(charges, "lookup_day", "account_key", *columns), rate_lookup
    )


def subscription_fact(
    subscriptions: DataFrame, timelines: History, rate_lookup: RateLookup
) -> DataFrame:
    """Return the versioned charges with ``is_active_account``, the current status regardless of billing month."""
    charges = build_versioned_charges(subscriptions, timelines, rate_lookup, "is_live")
    return charges.withColumn("is_active_account", F.isnotnull("is_live")).selectExpr(
        *SUBSCRIPTION_LINE.columns
    )


def deduplicate_deliveries(df: DataFrame, *columns: str) -> DataFrame:
    """Drop exact duplicates. If ``columns`` are given, only they are selected, and they must include the row ID.

    Redelivered rows are exact duplicates, so a hash aggregation over whole rows removes them. This avoids a sort
    and lets each task deduplicate locally before the shuffle. Rows with the same ID but different values are
    all kept, so that the uniqueness test can report them.
    """
    return (df.selectExpr(*columns) if columns else df).distinct()


def price_usage(usage: DataFrame, rate_lookup: RateLookup) -> DataFrame:
    """Add each usage record's amount in the transaction currency and in USD."""
    return USAGE_LINE.in_usd(
        usage.selectExpr("*", "units_consumed * unit_rate AS daily_amount"), rate_lookup
    )


def build_unversioned_usage_fact(
    usage: DataFrame, assignments: History, rate_lookup: RateLookup
) -> DataFrame:
    """Deduplicate and price usage records, left-joining each to every API key assignment valid on its date."""
    enriched_df = assignments.attach(
        deduplicate_deliveries(usage), USAGE_LINE.day, "is_reassigned"
    )
    return price_usage(enriched_df, rate_lookup)


def build_unversioned_services_fact(
    milestones: DataFrame, rate_lookup: RateLookup
) -> DataFrame:
    """Deduplicate milestones and convert their revenue to USD at the rate on the completion date."""
    return SERVICES_LINE.in_usd(deduplicate_deliveries(milestones), rate_lookup)


def with_account_version(
    line: RevenueLine, df: DataFrame, latest_versions: History
) -> DataFrame:
    """As-of join the usage or services fact to the latest account version starting on or before each row's date.

    The version's end date is ignored, so that revenue after an account has churned keeps its last known attributes.
    """
    return latest_versions.attach(df, line.day, "account_key").selectExpr(*line.columns)
