"""Account, ownership, API key, product, date and exchange rate dimensions, built from the staging views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmart.functions.dates import coalesce_end_date
from revmart.functions.literals import text_list, text_literal
from revmart.operators.currency import REPORTING_CURRENCY
from revmart.operators.ranking import get_latest_per_key, with_max_before
from revmart.operators.series import date_spine, forward_fill
from revmart.settings import Settings
from revmart.sources.warehouse import View

# Role-playing date dimensions, so that one query can slice by several date columns.
DATE_ROLES = (
    "dim_date_billing",
    "dim_date_created",
    "dim_date_milestone",
    "dim_date_usage",
)

# Attributes available both as of the fact date and, with a "_current" suffix, at their current value.
RESTATED_ATTRIBUTES = ("segment", "industry", "contract_currency")

# Sort columns that order an account's versions from oldest to latest.
VERSION_ORDER = ("valid_from", "account_key")

MART_VIEWS = {
    "dim_accounts_current": View(
        "dim_accounts",
        (
            "account_key",
            "account_id",
            "account_name",
            "parent_account_id",
            *(
                f"{attribute} AS {attribute}_current"
                for attribute in RESTATED_ATTRIBUTES
            ),
            "valid_from",
            "valid_to_effective",
            "is_current",
            "is_backdated",
            "loaded_at",
        ),
        condition="is_current",
    ),
    **{role: View("dim_date") for role in DATE_ROLES},
}


def build_account_versions(accounts: DataFrame) -> DataFrame:
    """Build the SCD Type 2 account dimension. A version is backdated if it was loaded after its source update date."""
    versions = _with_effective_end(accounts, "valid_to")
    return versions.selectExpr("*", "loaded_at > source_updated_at AS is_backdated")


def get_current_versions(open_versions: DataFrame) -> DataFrame:
    """Deduplicate to the latest open version of each active account, so that joins never fan out."""
    return get_latest_per_key(
        open_versions.where("account_id IS NOT NULL"), ["account_id"], VERSION_ORDER
    )


def with_max_over_earlier_versions(
    versions: DataFrame, value: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the maximum ``value`` over the account's earlier versions, or null for its first version.

    Account keys are unique, so bucketing them by range keeps window partitions small even when one account has
    many versions on the same day.
    """
    bucketed_df = versions.selectExpr("*", "shiftright(account_key, 16) AS _key_block")
    order_cols = ["valid_from", "_key_block", "account_key"]
    return with_max_before(
        bucketed_df, ["account_id"], order_cols, value, output_col
    ).drop("_key_block")


def build_ownership_history(ownership: DataFrame) -> DataFrame:
    """Build the effective-dated history of each account's owner and region."""
    return _with_effective_end(ownership, "valid_to")


def build_key_assignments(api_keys: DataFrame) -> DataFrame:
    """Build the effective-dated history of API key assignments to accounts."""
    return _with_effective_end(api_keys, "revoked_at")


def build_product_holdings(account_products: DataFrame) -> DataFrame:
    """Build the effective-dated bridge table between accounts and products.

    A holding can span several account versions, so it has no ``account_key``; queries match both on the event date.
    """
    holdings = account_products.selectExpr(
        "bridge_id",
        "account_id",
        "product_id",
        "start_date AS effective_from",
        "end_date AS effective_to",
        "end_date IS NULL AS is_active",
        "discount_pct",
        "is_bundled",
    )
    return _with_effective_end(holdings, "effective_to")


def build_calendar(spark: SparkSession, settings: Settings) -> DataFrame:
    """Build the date dimension, one row per day, with ISO weeks, Sunday as day 0 and three-letter names."""
    return date_spine(spark, settings.calendar_start, settings.calendar_end).selectExpr(
        "date_day",
        "year(date_day) AS year",
        "quarter(date_day) AS quarter",
        "date_format(date_day, 'QQQ') AS quarter_name",
        "date_format(date_day, 'yyyy-QQQ') AS year_quarter",
        "month(date_day) AS month",
        "date_format(date_day, 'MMM') AS month_name",
        "date_format(date_day, 'MMM') AS month_short",
        "date_format(date_day, 'yyyy-MM') AS year_month",
        "weekofyear(date_day) AS week_of_year",
        "dayofweek(date_day) - 1 AS day_of_week",
        "date_format(date_day, 'EEE') AS day_name",
        "day(date_day) AS day_of_month",
        "weekday(date_day) >= 5 AS is_weekend",
        "weekday(date_day) < 5 AS is_weekday",
        "trunc(date_day, 'month') AS first_day_of_month",
        "last_day(date_day) AS last_day_of_month",
        "trunc(date_day, 'quarter') AS first_day_of_quarter",
        "trunc(date_day, 'year') AS first_day_of_year",
    )


def get_usd_rates(fx_rates: DataFrame, rate_type: str) -> DataFrame:
    """Return the ``SPOT`` or ``CONTRACT`` rates to USD as received, including gaps and corrections."""
    usd_rates = fx_rates.where(
        f"rate_type = {text_literal(rate_type)} AND to_currency = '{REPORTING_CURRENCY}'"
    )
    return usd_rates.selectExpr(
        "from_currency AS currency", "rate_date", "rate", "rate_id"
    )


def forward_fill_spot_rates(fx_rates: DataFrame, settings: Settings) -> DataFrame:
    """Return the latest spot rate for each foreign currency and business day, forward-filling missing days.

    The result has at most ``len(foreign_currencies)`` rows per business day, regardless of the input.
    """
    spot_rates = get_usd_rates(fx_rates, "SPOT").where(
        f"currency IN ({text_list(settings.foreign_currencies)})"
    )
    return forward_fill(
        spot_rates,
        ["currency"],
        "rate_date",
        "rate",
        tiebreak="rate_id",
        first=settings.business_start,
        last=settings.business_end,
    )


def _with_effective_end(df: DataFrame, end_col: str) -> DataFrame:
    """Insert a non-null ``<end_col>_effective`` column after ``end_col``."""
    columns = list(df.columns)
    columns.insert(
        columns.index(end_col) + 1,
        f"{coalesce_end_date(end_col)} AS {end_col}_effective",
    )
    return df.selectExpr(*columns)
