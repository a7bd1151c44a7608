"""Data quality violations in the raw tables, listed for remediation. An empty result means the check passed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmart.marts.staging import staging_name, cast_expression
from revmart.marts.star import StarSchema
from revmart.operators.frames import aggregate, union_all
from revmart.quality.checks import Check, CheckType, find_violations
from revmart.quality.expectations import FOREIGN_KEYS, RAW_GRAINS, STAGING_CHECKS
from revmart.session import run_concurrently
from revmart.sources.raw import RAW_TABLES


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per required value that is null or fails to cast, including the raw string."""
    star = StarSchema(spark, data_dir)
    return union_all(
        _find_missing_values(
            table, star[table], [check.column_names for check in checks]
        )
        for table, checks in _get_staging_checks(CheckType.NOT_NULL).items()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate IDs in each table."""
    return _find_staging_violations(
        spark, data_dir, _get_staging_checks(CheckType.UNIQUE)
    ).selectExpr(
        "table_name",
        "column_names AS column_name",
        "offender[0] AS id_value",
        "row_count",
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments, currencies, regions and types that are not accepted values."""
    return _find_staging_violations(
        spark, data_dir, _get_staging_checks(CheckType.ACCEPTED_VALUES)
    ).selectExpr(
        "table_name",
        "column_names AS column_name",
        "offender[0] AS bad_value",
        "row_count",
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return composite keys that violate a table's grain. Unparseable dates become null and group together."""
    checks = {
        table: [Check(CheckType.UNIQUE_COMBINATION, grain)]
        for table, grain in RAW_GRAINS.items()
    }
    max_key_columns = max(map(len, RAW_GRAINS.values()))
    key_exprs = (
        f"get(offender, {index}) AS key_{index + 1}" for index in range(max_key_columns)
    )
    return _find_staging_violations(spark, data_dir, checks).selectExpr(
        "table_name", *key_exprs, "row_count"
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account, product and API key IDs missing from the referenced table, with their row counts."""
    star = StarSchema(spark, data_dir)
    return union_all(
        aggregate(
            star[staging_name(table)].where(f"{column} IS NOT NULL"),
            [
                f"'{table}' AS table_name",
                f"'{column}' AS column_name",
                f"{column} AS missing_id",
            ],
            row_count="count(*)",
        ).join(
            star[referenced_table],
            F.expr(f"missing_id = {referenced_column}"),
            "left_anti",
        )
        for (referenced_table, referenced_column), foreign_keys in FOREIGN_KEYS.items()
        for table, column in foreign_keys
    )


def _get_staging_checks(check_type: CheckType) -> dict[str, list[Check]]:
    checks_by_table = {
        table: [check for check in checks if check.kind is check_type]
        for table, checks in STAGING_CHECKS.items()
    }
    return {table: checks for table, checks in checks_by_table.items() if checks}


def _find_staging_violations(
    spark: SparkSession, data_dir: str, checks: Mapping[str, Sequence[Check]]
) -> DataFrame:
    star = StarSchema(spark, data_dir)
    row_counts = run_concurrently(spark, lambda table: star[table].count(), checks)
    return union_all(
        find_violations(
            table, star[staging_name(table)], checks[table], size=row_counts[table]
        )
        for table in checks
    )


def _find_missing_values(
    table: str, raw_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    id_column = next(iter(RAW_TABLES[table]))
    stack_args = ", ".join(
        f"'{column}', {column}, isnull({cast_expression(table, column)})"
        for column in columns
    )
    return (
        raw_df.selectExpr(
            id_column,
            f"stack({len(columns)}, {stack_args}) AS (column_name, raw_value, is_missing)",
        )
        .where("is_missing")
        .selectExpr(
            f"'{table}' AS table_name",
            "column_name",
            f"{id_column} AS row_id",
            "raw_value",
        )
    )
