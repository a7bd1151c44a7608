"""Approximate aggregates using mergeable, bounded-size sketches where an exact result would need every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmart.functions.dates import month_start
from revmart.marts.facts import deduplicate_deliveries
from revmart.marts.star import StarSchema
from revmart.operators.frames import aggregate
from revmart.session import resolve_output_folder
from revmart.sources.table import Table

# HyperLogLog sketches with 2^14 registers take at most 16 KiB and have a standard error of 0.8%.
SKETCH_LOG_SIZE = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5000


def approx_distinct_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write HLL sketches of billed accounts per month and segment, then estimate every period's count from them."""
    sketch_table = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/monthly_account_sketches"
    )
    sketch_table.replace(monthly_account_sketches(StarSchema(spark, data_dir)))
    return estimate_accounts_per_period(sketch_table.read())


def monthly_account_sketches(star: StarSchema) -> DataFrame:
    """Build an HLL sketch of billed ``accounts`` per month and segment. Unlike counts, sketches are mergeable."""
    subscriptions_df = star["fact_subscriptions"].where(
        "account_id IS NOT NULL AND billing_month IS NOT NULL"
    )
    return aggregate(
        star.with_segment(subscriptions_df),
        [f"{month_start('billing_month')} AS month", "segment"],
        accounts=_hll_sketch_expr("account_id"),
    )


def estimate_accounts_per_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct billed accounts per segment by month, quarter and year, using only monthly sketches."""
    return aggregate(
        sketches_df.selectExpr(
            "*", "explode(array('month', 'quarter', 'year')) AS grain"
        ),
        ["grain", "trunc(month, grain) AS period_start", "segment"],
        approx_accounts=_hll_union_estimate_expr("accounts"),
    )


def approx_rolling_active_keys(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """For each date with usage, estimate the active API keys and accounts over the trailing ``days`` days.

    Usage is scanned once to build daily sketches. Only the sketches are replicated across the rolling windows.
    """
    usage_df = StarSchema(spark, data_dir)["stg_usage_daily"].where(
        "usage_date IS NOT NULL"
    )
    daily_df = aggregate(
        usage_df,
        ["usage_date"],
        keys=_hll_sketch_expr("api_key_id"),
        accounts=_hll_sketch_expr("account_id"),
    )
    rolling_df = aggregate(
        daily_df.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age"),
        ["date_add(usage_date, age) AS usage_date"],
        approx_keys=_hll_union_estimate_expr("keys"),
        approx_accounts=_hll_union_estimate_expr("accounts"),
        has_usage="bool_or(age = 0)",
    )
    return rolling_df.where("has_usage").drop("has_usage")


def approx_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles of daily units per API key, by month and segment."""
    star = StarSchema(spark, data_dir)
    usage_df = star["stg_usage_daily"].where(
        "usage_date IS NOT NULL AND units_consumed IS NOT NULL"
    )
    deduplicated_df = deduplicate_deliveries(
        usage_df, "usage_id", "account_id", "usage_date", "units_consumed"
    )
    return aggregate(
        star.account_history.as_of("account_key", "segment").attach(
            deduplicated_df, "usage_date", "segment"
        ),
        [f"{month_start('usage_date')} AS month", "segment"],
        usage_rows="count(*)",
        units=f"percentile_approx(units_consumed, array(0.5, 0.95, 0.99), {PERCENTILE_ACCURACY})",
    ).selectExpr(
        "* EXCEPT (units)", "units[0] AS p50", "units[1] AS p95", "units[2] AS p99"
    )


def _hll_sketch_expr(column: str) -> str:
    # Hash the values first because HLL sketches ignore empty strings, which are valid IDs.
    return f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_LOG_SIZE})"


def _hll_union_estimate_expr(sketch_column: str) -> str:
    return f"hll_sketch_estimate(hll_union_agg({sketch_column}))"
