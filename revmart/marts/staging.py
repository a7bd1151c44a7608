"""Staging views that cast each raw table's string columns to their types, without filtering or merging rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revmart.sources.raw import RAW_TABLES
from revmart.sources.warehouse import View

_RENAMED_COLUMNS = {"_reassigned": "is_reassigned"}
_UNUSED_COLUMNS = {("raw_products", "is_active")}

# These flags can be stale in the source systems, so each is recomputed as a null check on its end date column.
_OPEN_FLAGS = {
    ("raw_accounts", "is_current"): "valid_to",
    ("raw_account_ownership", "is_current"): "valid_to",
    ("raw_api_keys", "is_active"): "revoked_at",
}


def staging_name(raw_table: str) -> str:
    """Return the staging view name for ``raw_table``, e.g. ``stg_accounts`` for ``raw_accounts``."""
    return "stg_" + raw_table.removeprefix("raw_")


def cast_expression(raw_table: str, column: str) -> str:
    """Return the SQL expression for the typed value of a raw column."""
    conversions = RAW_TABLES[raw_table]
    if end_col := _OPEN_FLAGS.get((raw_table, column)):
        return f"isnull({conversions[end_col].of(end_col)})"
    return conversions[column].of(column)


def _build_staging_view(raw_table: str) -> View:
    columns = tuple(
        f"{cast_expression(raw_table, column)} AS {_RENAMED_COLUMNS.get(column, column.lstrip('_'))}"
        for column in RAW_TABLES[raw_table]
        if (raw_table, column) not in _UNUSED_COLUMNS
    )
    return View(raw_table, columns)


STAGING_VIEWS = {
    staging_name(raw_table): _build_staging_view(raw_table) for raw_table in RAW_TABLES
}


def stage(raw_table: str, df: DataFrame) -> DataFrame:
    """Apply the staging view to a batch or streaming DataFrame that has the columns of ``raw_table``."""
    return STAGING_VIEWS[staging_name(raw_table)].over(df)
