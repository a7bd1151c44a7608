"""A synthetic dataset with few accounts and API keys but many meter readings and charges."""

from pathlib import Path

from pyspark.sql import SparkSession

ROWS, ACCOUNTS = 30_000, 20


def write_exports(spark: SparkSession, output_dir: Path) -> str:
    """Write ``ROWS`` readings and ``ROWS`` charges in EUR, spanning the first five months of 2023."""
    account_expr = f"string(id % {ACCOUNTS})"
    date_expr = "string(date_add(DATE'2023-01-01', int(id % 149)))"
    start_date, id_expr = "'2022-01-01'", "string(id)"

    def write_table(table, num_rows, **columns):
        select_exprs = (f"{expr} AS {column}" for column, expr in columns.items())
        spark.range(0, num_rows, 1, 2).selectExpr(*select_exprs).write.parquet(
            str(output_dir / f"{table}.parquet")
        )

    revenue_cols = {"account_id": account_expr, "currency": "'EUR'"}
    usage_cols = {
        "api_key_id": account_expr,
        "units_consumed": "'3'",
        "unit_rate": "'1'",
    }
    write_table(
        "raw_accounts",
        ACCOUNTS,
        account_key=id_expr,
        account_id=id_expr,
        valid_from=start_date,
    )
    write_table(
        "raw_api_keys",
        ACCOUNTS,
        api_key_id=id_expr,
        account_id=id_expr,
        assigned_at=start_date,
    )
    write_table("raw_fx_rates", 1, rate_id=id_expr)
    write_table(
        "raw_services_milestones",
        1,
        milestone_id=id_expr,
        completed_date=date_expr,
        **revenue_cols,
    )
    write_table(
        "raw_subscriptions",
        ROWS,
        subscription_id=id_expr,
        billing_month=date_expr,
        mrr_amount="'3'",
        **revenue_cols,
    )
    write_table(
        "raw_usage_daily",
        ROWS,
        usage_id=id_expr,
        usage_date=date_expr,
        **usage_cols,
        **revenue_cols,
    )
    return str(output_dir)
