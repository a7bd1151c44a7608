"""Reports on how exchange rates affect reported USD amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmart.functions.money import (
    BILLED_USD_SCALE,
    METERED_SCALE,
    METERED_USD_SCALE,
    subtract,
    total,
    sum_or_zero,
)
from revmart.marts.dimensions import get_usd_rates
from revmart.marts.facts import REVENUE_LINES
from revmart.marts.star import StarSchema
from revmart.operators.currency import REPORTING_CURRENCY, with_usd_rate
from revmart.operators.frames import aggregate, union_all
from revmart.operators.ranking import get_latest_per_key


def fx_contract_vs_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recurring revenue converted at the spot rate and at the contract rate locked on the signing date.

    Contract rates are never forward-filled. Charges without one use a rate of 1 and are counted in
    ``rows_without_contract_rate``.
    """
    star = StarSchema(spark, data_dir)
    staged_rates_df = get_usd_rates(star["stg_fx_rates"], "CONTRACT").where(
        "rate IS NOT NULL"
    )
    contract_rates_df = get_latest_per_key(
        staged_rates_df, ["currency", "rate_date"], ["rate_id"]
    )
    mrr_by_signing_date_df = aggregate(
        star.charges,
        ["billing_month", "currency", "created_date"],
        charges="count(*)",
        mrr="sum(mrr_amount)",
        mrr_usd="sum(mrr_amount_usd)",
    )
    converted_df = aggregate(
        with_usd_rate(mrr_by_signing_date_df, contract_rates_df, "created_date"),
        ["billing_month", "currency"],
        row_count="sum(charges)",
        rows_without_contract_rate="sum(IF(rate_id IS NULL, charges, 0))",
        spot_usd=sum_or_zero("mrr_usd", BILLED_USD_SCALE),
        contract_usd=sum_or_zero("mrr * usd_rate", BILLED_USD_SCALE),
    )
    difference_expr = subtract("spot_usd", "contract_usd", scale=BILLED_USD_SCALE)
    return converted_df.selectExpr("*", f"{difference_expr} AS difference_usd")


def fx_rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down revenue by exchange rate source: already in USD, published, forward-filled or missing."""
    star = StarSchema(spark, data_dir)
    daily_revenue_df = union_all(
        aggregate(
            star.fact(line.fact, versioned=False),
            [f"'{line.name}' AS revenue_line", "currency", f"{line.day} AS day"],
            row_count="count(*)",
            amount=total(line.revenue, METERED_SCALE),
            amount_usd=total(line.revenue_usd, METERED_USD_SCALE),
        )
        for line in REVENUE_LINES
    )
    rate_source_expr = f"""CASE WHEN currency = '{REPORTING_CURRENCY}' THEN 'usd'
                           WHEN is_gap_filled THEN 'filled'
                           WHEN NOT is_gap_filled THEN 'published'
                           ELSE 'missing' END"""
    return aggregate(
        star.with_spot_rate(daily_revenue_df, "day"),
        ["revenue_line", "currency", f"{rate_source_expr} AS rate_source"],
        row_count="sum(row_count)",
        amount=total("amount", METERED_SCALE),
        amount_usd=total("amount_usd", METERED_USD_SCALE),
    )
