"""Revenue reports: all three revenue lines at a conformed grain, and attribution to regions and owners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmart.functions.dates import month_start
from revmart.functions.money import (
    BILLED_USD_SCALE,
    METERED_USD_SCALE,
    add,
    safe_divide,
    total,
    sum_or_zero,
)
from revmart.marts.facts import REVENUE_LINES
from revmart.marts.star import StarSchema
from revmart.operators.frames import aggregate, materialize, union_all
from revmart.operators.history import History
from revmart.operators.ranking import get_top_n_per_group
from revmart.semantic.security import RowPolicy


def union_revenue_events(star: StarSchema) -> DataFrame:
    """Union the three fact tables into ``account_id``, ``day`` and one USD column per revenue line."""
    return union_all(
        star.fact(line.fact, versioned=False).selectExpr(
            "account_id", f"{line.day} AS day", f"{line.revenue_usd} AS {line.name}_usd"
        )
        for line in REVENUE_LINES
    )


def aggregate_revenue(
    df: DataFrame, group_by: Sequence[str], **measures: str
) -> DataFrame:
    """Sum each revenue line per group, and add the three sums into ``total_usd`` without rounding."""
    sums = {
        f"{line.name}_usd": sum_or_zero(f"{line.name}_usd", line.usd_scale)
        for line in REVENUE_LINES
    }
    return aggregate(
        df,
        group_by,
        **sums,
        total_usd=add(*sums.values(), scale=METERED_USD_SCALE),
        **measures,
    )


def monthly_revenue_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate subscription, daily usage and milestone revenue to their conformed grain of account and month."""
    events = union_revenue_events(StarSchema(spark, data_dir))
    return aggregate_revenue(events, ["account_id", f"{month_start('day')} AS month"])


def daily_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for every calendar day, zero-filled so that charts and averages have no gaps."""
    star = StarSchema(spark, data_dir)
    calendar = star["dim_date"]
    daily_revenue = aggregate_revenue(union_revenue_events(star), ["day AS date_day"])
    return aggregate_revenue(
        calendar.join(daily_revenue, "date_day", "left"), calendar.columns
    )


def top_accounts_by_region(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top accounts by total revenue per region and year, with their share of regional revenue.

    An account's full history is attributed to every region that currently owns it.
    """
    star = StarSchema(spark, data_dir)
    yearly_revenue = aggregate_revenue(
        union_revenue_events(star), ["account_id", "year(day) AS year"]
    )
    regional_revenue = materialize(
        yearly_revenue.where("year IS NOT NULL")
        .join(RowPolicy(star).account_regions(), "account_id")
        .selectExpr("region", "year", "account_id", "total_usd")
    )
    region_totals = aggregate(
        regional_revenue, ["region", "year"], region_usd="sum(total_usd)"
    )
    top_n = get_top_n_per_group(
        regional_revenue,
        ["region", "year"],
        [F.desc("total_usd"), F.asc("account_id")],
        count,
    )
    return top_n.join(region_totals, ["region", "year"]).selectExpr(
        "region",
        "year",
        "position",
        "account_id",
        "total_usd",
        f"{safe_divide('total_usd', 'region_usd')} AS region_share",
    )


def revenue_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute yearly recurring revenue to the account's owner and region as of each billing date.

    Where ownership overlaps, every owner is credited in full and the credits are counted as shared.
    Charges without an owner are credited to a null region and owner.
    """
    star = StarSchema(spark, data_dir)
    charge_totals = aggregate(
        star.charges,
        ["account_id", "billing_month"],
        charges="count(*)",
        mrr_usd="sum(mrr_amount_usd)",
    )
    ownership = History.of(
        star["dim_account_ownership"], ["account_id"], "valid_from", "valid_to"
    )
    owner_credits = aggregate(
        ownership.attach(charge_totals, "billing_month", "region", "owner_name"),
        ["account_id", "billing_month", "region", "owner_name"],
        claims="count(*)",
        credits="sum(charges)",
        mrr_usd="sum(mrr_usd)",
    ).selectExpr(
        "*",
        "sum(claims) OVER (PARTITION BY account_id, billing_month) > 1 AS is_shared",
    )
    return aggregate(
        owner_credits,
        ["year(billing_month) AS billing_year", "region", "owner_name"],
        credit_count="sum(credits)",
        shared_credits="sum(IF(is_shared, credits, 0))",
        account_count="count(DISTINCT account_id)",
        total_mrr_usd=total("mrr_usd", BILLED_USD_SCALE),
    )
