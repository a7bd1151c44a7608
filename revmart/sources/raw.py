"""Input table schemas and per-column type conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmart.functions.parsing import (
    BOOLEAN,
    DATE,
    INTEGER,
    TEXT,
    TRIMMED,
    TRIMMED_OR_NULL,
    Conversion,
    decimal,
)

# The nine billing system exports, with their columns in file order. All columns arrive as strings.
RAW_TABLES: dict[str, dict[str, Conversion]] = {
    "raw_accounts": {
        "account_key": INTEGER,
        "account_id": TEXT,
        "account_name": TRIMMED,
        "segment": TEXT,
        "industry": TEXT,
        "parent_account_id": TRIMMED_OR_NULL,
        "contract_currency": TEXT,
        "valid_from": DATE,
        "valid_to": DATE,
        "is_current": TEXT,
        "_source_updated_at": DATE,
        "_loaded_at": DATE,
    },
    "raw_products": {
        "product_id": TEXT,
        "product_name": TRIMMED,
        "product_type": TEXT,
        "base_mrr_usd": decimal(38, 0),
        "is_active": TEXT,
        "created_at": DATE,
    },
    "raw_account_ownership": {
        "ownership_id": TEXT,
        "account_id": TEXT,
        "owner_name": TRIMMED,
        "owner_type": TEXT,
        "region": TEXT,
        "valid_from": DATE,
        "valid_to": DATE,
        "is_current": TEXT,
    },
    "raw_api_keys": {
        "api_key_id": TEXT,
        "api_key_hash": TEXT,
        "account_id": TEXT,
        "assigned_at": DATE,
        "revoked_at": DATE,
        "is_active": TEXT,
        "_reassigned": BOOLEAN,
    },
    "raw_account_products": {
        "bridge_id": TEXT,
        "account_id": TEXT,
        "product_id": TEXT,
        "start_date": DATE,
        "end_date": DATE,
        "discount_pct": decimal(5, 2),
        "is_bundled": BOOLEAN,
        "created_at": DATE,
    },
    "raw_fx_rates": {
        "rate_id": TEXT,
        "rate_date": DATE,
        "from_currency": TEXT,
        "to_currency": TEXT,
        "rate_type": TEXT,
        "rate": decimal(10, 6),
        "created_at": DATE,
    },
    "raw_subscriptions": {
        "subscription_id": TEXT,
        "account_id": TEXT,
        "product_id": TEXT,
        "billing_month": DATE,
        "mrr_amount": decimal(12, 2),
        "currency": TEXT,
        "billing_type": TEXT,
        "status": TEXT,
        "created_at": DATE,
    },
    "raw_usage_daily": {
        "usage_id": TEXT,
        "api_key_id": TEXT,
        "account_id": TEXT,
        "usage_date": DATE,
        "units_consumed": decimal(12, 4),
        "unit_rate": decimal(10, 5),
        "currency": TEXT,
        "created_at": DATE,
    },
    "raw_services_milestones": {
        "milestone_id": TEXT,
        "account_id": TEXT,
        "project_name": TRIMMED,
        "milestone_name": TRIMMED,
        "completed_date": DATE,
        "revenue_amount": decimal(12, 2),
        "currency": TEXT,
        "created_at": DATE,
    },
}

# Maps each revenue export to the column holding the date on which the revenue was earned.
REVENUE_DATE_COLUMNS = {
    "raw_subscriptions": "billing_month",
    "raw_usage_daily": "usage_date",
    "raw_services_milestones": "completed_date",
}

ROLE_MAP = "role_region_map"

# Manually maintained seed tables: accounts with a missing parent, and the regions each role may access.
SEED_TABLES = {
    "orphan_accounts": "account_id string",
    ROLE_MAP: "role_name string, region string",
}

INPUT_SCHEMAS = {
    **{
        name: ", ".join(f"{column} string" for column in columns)
        for name, columns in RAW_TABLES.items()
    },
    **SEED_TABLES,
    "csv_lines": "line_id bigint, file_name string, line_no int, line string",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))
