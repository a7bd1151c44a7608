"""Data quality expectations for the staging tables and marts."""

from __future__ import annotations

from revmart.quality.checks import Check, build_checks

# Accepted values for the categorical columns.
SEGMENTS = ("SMB", "Mid-Market", "Enterprise")
CURRENCIES = ("USD", "GBP", "EUR")
FOREIGN_CURRENCIES = ("GBP", "EUR")
PRODUCT_TYPES = ("CORE", "ADD_ON", "MARKETPLACE")
OWNER_TYPES = ("REP", "REGIONAL_MANAGER", "GLOBAL")
REGIONS = ("North America", "EMEA", "APAC", "LATAM")
RATE_TYPES = ("SPOT", "CONTRACT")
BILLING_TYPES = ("MONTHLY", "ANNUAL")

# Grain of each raw table: the columns that should uniquely identify a row.
RAW_GRAINS = {
    "raw_accounts": ("account_id", "valid_from"),
    "raw_account_ownership": ("account_id", "valid_from"),
    "raw_api_keys": ("api_key_id", "assigned_at"),
    "raw_account_products": ("account_id", "product_id", "start_date"),
    "raw_fx_rates": ("rate_date", "from_currency", "to_currency", "rate_type"),
    "raw_subscriptions": ("account_id", "product_id", "billing_month"),
    "raw_usage_daily": ("api_key_id", "usage_date"),
}

# Maps each referenced (table, column) to the foreign keys that reference it.
FOREIGN_KEYS = {
    ("raw_accounts", "account_id"): (
        ("raw_accounts", "parent_account_id"),
        ("raw_account_ownership", "account_id"),
        ("raw_api_keys", "account_id"),
        ("raw_account_products", "account_id"),
        ("raw_subscriptions", "account_id"),
        ("raw_usage_daily", "account_id"),
        ("raw_services_milestones", "account_id"),
    ),
    ("raw_products", "product_id"): (
        ("raw_account_products", "product_id"),
        ("raw_subscriptions", "product_id"),
    ),
    ("raw_api_keys", "api_key_id"): (("raw_usage_daily", "api_key_id"),),
}

# Keyed by raw table name and run after type casting. Account product and usage grains are checked in the marts.
STAGING_CHECKS: dict[str, tuple[Check, ...]] = {
    "raw_accounts": build_checks(
        row_id="account_key",
        grain=RAW_GRAINS["raw_accounts"],
        required=("segment", "contract_currency", "is_current"),
        segment=SEGMENTS,
        contract_currency=CURRENCIES,
    ),
    "raw_products": build_checks(
        row_id="product_id",
        required=("product_type", "base_mrr_usd"),
        product_type=PRODUCT_TYPES,
    ),
    "raw_account_ownership": build_checks(
        row_id="ownership_id",
        grain=RAW_GRAINS["raw_account_ownership"],
        required=("owner_type", "region"),
        owner_type=OWNER_TYPES,
        region=REGIONS,
    ),
    "raw_api_keys": build_checks(
        grain=RAW_GRAINS["raw_api_keys"], required=("account_id",)
    ),
    "raw_account_products": build_checks(
        row_id="bridge_id", required=("account_id", "product_id")
    ),
    "raw_fx_rates": build_checks(
        row_id="rate_id",
        grain=RAW_GRAINS["raw_fx_rates"],
        required=("rate",),
        from_currency=FOREIGN_CURRENCIES,
        to_currency=("USD",),
        rate_type=RATE_TYPES,
    ),
    "raw_subscriptions": build_checks(
        row_id="subscription_id",
        grain=RAW_GRAINS["raw_subscriptions"],
        required=("mrr_amount", "currency"),
        currency=CURRENCIES,
        billing_type=BILLING_TYPES,
    ),
    "raw_usage_daily": build_checks(
        row_id="usage_id",
        required=(
            "api_key_id",
            "account_id",
            "usage_date",
            "units_consumed",
            "currency",
        ),
        currency=CURRENCIES,
    ),
    "raw_services_milestones": build_checks(
        row_id="milestone_id",
        required=("account_id", "completed_date", "revenue_amount", "currency"),
        currency=CURRENCIES,
    ),
}

DIMENSION_CHECKS: dict[str, tuple[Check, ...]] = {
    "dim_accounts": build_checks(
        row_id="account_key",
        grain=("account_id", "valid_from"),
        required=(
            "segment",
            "contract_currency",
            "valid_to_effective",
            "is_current",
            "is_backdated",
        ),
        segment=SEGMENTS,
        contract_currency=CURRENCIES,
    ),
    "dim_account_hierarchy": build_checks(
        grain=("account_id", "ancestor_id"),
        required=("depth", "is_self", "is_root", "path_string", "full_path_string"),
    ),
    "dim_account_ownership": build_checks(
        row_id="ownership_id",
        grain=("account_id", "valid_from"),
        required=("owner_name", "region", "valid_to_effective", "is_current"),
    ),
    "dim_api_keys": build_checks(
        grain=("api_key_id", "assigned_at"),
        required=("account_id", "revoked_at_effective", "is_reassigned"),
    ),
    "dim_products": STAGING_CHECKS["raw_products"],
    "bridge_account_products": build_checks(
        row_id="bridge_id",
        grain=("account_id", "product_id", "effective_from"),
        required=("effective_to_effective", "is_active"),
    ),
    "dim_date": build_checks(
        row_id="date_day", required=("year", "quarter", "month", "is_weekend")
    ),
    "dim_fx_rates": build_checks(
        grain=("currency", "rate_date"), required=("rate",), currency=FOREIGN_CURRENCIES
    ),
    "dim_fx_rates_filled": build_checks(
        grain=("currency", "rate_date"),
        required=("rate", "is_gap_filled"),
        currency=FOREIGN_CURRENCIES,
    ),
}

FACT_CHECKS: dict[str, tuple[Check, ...]] = {
    "fact_subscriptions": build_checks(
        row_id="subscription_id",
        grain=("account_id", "product_id", "billing_month"),
        required=(
            "account_key",
            "mrr_amount",
            "arr_amount",
            "mrr_amount_usd",
            "arr_amount_usd",
            "currency",
            "created_date",
            "is_active_account",
        ),
        currency=CURRENCIES,
    ),
    "fact_usage_daily": build_checks(
        row_id="usage_id",
        grain=("api_key_id", "usage_date"),
        required=(
            "account_id",
            "account_key",
            "units_consumed",
            "daily_amount",
            "daily_amount_usd",
            "currency",
        ),
        currency=CURRENCIES,
    ),
    "fact_services_milestones": build_checks(
        row_id="milestone_id",
        required=(
            "account_id",
            "account_key",
            "completed_date",
            "revenue_amount",
            "revenue_amount_usd",
            "currency",
        ),
        currency=CURRENCIES,
    ),
    "fact_hierarchy_rollup": build_checks(
        grain=("ancestor_id", "billing_month"),
        required=(
            "mrr_amount_with_subs",
            "mrr_amount_usd_with_subs",
            "arr_amount_with_subs",
            "arr_amount_usd_with_subs",
            "subsidiary_count",
            "is_root_ancestor",
        ),
    ),
}
