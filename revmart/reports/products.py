"""Revenue attributed to the products each account held as of the event date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmart.functions.dates import month_start
from revmart.functions.money import (
    BILLED_USD_SCALE,
    METERED_USD_SCALE,
    safe_divide,
    total,
    sum_or_zero,
)
from revmart.marts.star import StarSchema
from revmart.operators.frames import aggregate
from revmart.operators.history import History


def bridge_at_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly usage revenue by the account's products and segment as of the usage date.

    Usage is attributed in full to every product held, so amounts are not additive across products. Usage from an
    account with no products is grouped under a null product.
    """
    star = StarSchema(spark, data_dir)
    daily_usage_df = aggregate(
        star["fact_usage_daily"],
        ["account_id", "account_key", "usage_date"],
        usage_rows="count(*)",
        usage_usd="sum(daily_amount_usd)",
    )
    bridge_df = star["bridge_account_products"].where("product_id IS NOT NULL")
    product_history = History.of(
        bridge_df, ["account_id"], "effective_from", "effective_to"
    ).merged("product_id")
    monthly_usage_df = aggregate(
        product_history.attach(
            star.with_segment(daily_usage_df), "usage_date", "product_id"
        ),
        ["product_id", "segment", f"{month_start('usage_date')} AS usage_month"],
        usage_rows="sum(usage_rows)",
        account_count="count(DISTINCT account_id)",
        usage_usd=total("usage_usd", METERED_USD_SCALE),
    )
    return monthly_usage_df.join(star["dim_products"], "product_id", "left").selectExpr(
        "product_id",
        "segment",
        "usage_month",
        "product_name",
        "product_type",
        "usage_rows",
        "account_count",
        "usage_usd",
    )


def bundle_discount_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split recurring revenue into list value and discount, by product and bundle flag.

    A charge is net of the discount on the bridge row effective on its billing date; if rows overlap, the latest is used.
    It counts as unpriced, with no discount, if no bridge row matches or the discount is null or at least 100%.
    """
    star = StarSchema(spark, data_dir)
    product_history = History.of(
        star["bridge_account_products"],
        ["account_id", "product_id"],
        "effective_from",
        "effective_to",
    )
    discount_history = product_history.resolved(
        "bridge_id", "discount_pct", "is_bundled"
    )
    # Pre-aggregate exact sums per discount to limit floating-point arithmetic to a few terms per product.
    mrr_by_discount_df = aggregate(
        discount_history.attach(
            star.charges, "billing_month", "discount_pct", "is_bundled"
        ),
        [
            "product_id",
            "is_bundled",
            "IF(discount_pct < 1, discount_pct, NULL) AS discount",
        ],
        charges="count(*)",
        net_usd="sum(mrr_amount_usd)",
    )
    return aggregate(
        mrr_by_discount_df,
        ["product_id", "is_bundled"],
        row_count="sum(charges)",
        unpriced_rows="sum(IF(discount IS NULL, charges, 0))",
        net_usd=sum_or_zero("net_usd", BILLED_USD_SCALE),
        discount_usd=f"coalesce(sum(double(net_usd) * {safe_divide('discount', '1 - discount')}), 0D)",
    ).selectExpr("*", "double(net_usd) + discount_usd AS list_usd")
