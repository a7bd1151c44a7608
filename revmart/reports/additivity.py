"""Reports on account counts and run rates, which are not additive over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmart.functions.dates import month_start
from revmart.functions.literals import date_literal
from revmart.functions.money import (
    BILLED_USD_SCALE,
    coalesce_zero,
    safe_divide,
    total,
    sum_or_zero,
)
from revmart.marts.star import StarSchema
from revmart.operators.frames import aggregate, create_literal_df, union_all


def semi_additive_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing and peak monthly values of billed accounts and MRR per quarter and segment.

    A quarter's closing month is its last month with billing in any segment.
    """
    star = StarSchema(spark, data_dir)
    account_mrr_df = aggregate(
        star.charges.where("billing_month IS NOT NULL"),
        ["account_id", "account_key", f"{month_start('billing_month')} AS month"],
        mrr_usd="sum(mrr_amount_usd)",
    )
    monthly_df = aggregate(
        star.with_segment(account_mrr_df),
        ["trunc(month, 'quarter') AS quarter_start", "month", "segment"],
        accounts="count(DISTINCT account_id)",
        mrr_usd=sum_or_zero("mrr_usd", BILLED_USD_SCALE),
    )
    return aggregate(
        monthly_df.selectExpr(
            "*", "max(month) OVER (PARTITION BY quarter_start) AS closing_month"
        ),
        ["quarter_start", "segment", "closing_month"],
        closing_accounts="coalesce(max(accounts) FILTER (WHERE month = closing_month), 0)",
        closing_mrr_usd=coalesce_zero(
            "max(mrr_usd) FILTER (WHERE month = closing_month)", BILLED_USD_SCALE
        ),
        peak_accounts="max(accounts)",
        peak_mrr_usd="max(mrr_usd)",
    )


def naive_vs_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much summing account counts by month, product or segment overstates the yearly distinct count."""
    star = StarSchema(spark, data_dir)
    charges_df = star.charges.where(
        "account_id IS NOT NULL AND billing_month IS NOT NULL"
    )
    # Encode billed months as a bitmask so that a full year of charges is joined as a single row.
    yearly_df = aggregate(
        charges_df,
        [
            "year(billing_month) AS billing_year",
            "account_id",
            "account_key",
            "product_id",
        ],
        month_bits="bit_or(shiftleft(1, month(billing_month)))",
    )
    memberships_expr = """concat(
        transform(
            filter(sequence(1, 12), month -> bit_get(month_bits, month) = 1),
            month -> struct('month' AS fine_grain, string(month) AS member)),
        array(
            struct('product' AS fine_grain, product_id AS member),
            struct('segment' AS fine_grain, segment AS member),
            struct('year' AS fine_grain, '' AS member)))"""
    memberships_df = star.with_segment(yearly_df).selectExpr(
        "billing_year", "account_id", f"inline({memberships_expr})"
    )
    account_counts_df = aggregate(
        memberships_df,
        ["billing_year", "fine_grain", "member"],
        accounts="count(DISTINCT account_id)",
    )
    naive_totals_df = aggregate(
        account_counts_df,
        ["billing_year", "fine_grain"],
        group_count="count(*)",
        naive_accounts="sum(accounts)",
    )
    yearly_count_expr = "max(IF(fine_grain = 'year', naive_accounts, NULL)) OVER (PARTITION BY billing_year)"
    return (
        naive_totals_df.selectExpr("*", f"{yearly_count_expr} AS correct_accounts")
        .where("fine_grain != 'year'")
        .selectExpr(
            "*",
            f"{safe_divide('naive_accounts', 'correct_accounts')} AS overcount_ratio",
        )
    )


def mrr_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an MRR cube by year, segment and product, recomputing distinct account counts at each level.

    The ``all_*`` flags distinguish subtotal rows from rows whose grouping value is null.
    """
    star = StarSchema(spark, data_dir)
    start_date = date_literal(star.settings.calendar_start)
    end_date = date_literal(star.settings.calendar_end)
    billing_year_expr = f"IF(billing_month BETWEEN {start_date} AND {end_date}, year(billing_month), NULL)"
    account_mrr_df = aggregate(
        star.charges,
        [
            f"{billing_year_expr} AS billing_year",
            "product_id",
            "account_id",
            "account_key",
        ],
        mrr_usd="sum(mrr_amount_usd)",
        charges="count(*)",
    )
    # A placeholder row with zero charges guarantees a grand total even when the input is empty.
    placeholder_df = create_literal_df(spark, [{"charges": 0}], "charges bigint")
    subtotals_df = (
        union_all([star.with_segment(account_mrr_df), placeholder_df])
        .cube("billing_year", "segment", "product_id")
        .agg(
            F.expr("grouping(billing_year) = 1 AS all_years"),
            F.expr("grouping(segment) = 1 AS all_segments"),
            F.expr("grouping(product_id) = 1 AS all_products"),
            F.expr(f"{total('mrr_usd', BILLED_USD_SCALE)} AS total_mrr_usd"),
            F.expr("sum(charges) AS subscription_count"),
            F.expr("count(DISTINCT account_id) AS distinct_account_count"),
        )
        .where(
            "subscription_count > 0 OR (all_years AND all_segments AND all_products)"
        )
    )
    return subtotals_df.selectExpr(
        "all_years",
        "all_segments",
        "all_products",
        "* EXCEPT (all_years, all_segments, all_products)",
    )
