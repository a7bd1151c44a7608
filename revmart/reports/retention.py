"""Revenue and account retention reports: NRR, churn, MRR movements and cohorts.

All of these reports first aggregate charges to one row per account and month. A window partitioned by account
therefore holds one row per month, regardless of how many charges the account has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmart.functions.dates import month_number, month_start
from revmart.functions.money import BILLED_USD_SCALE, safe_divide, subtract, sum_or_zero
from revmart.marts.star import StarSchema
from revmart.operators.frames import aggregate, materialize, union_all

_ACCOUNT_MONTH_WINDOW = "PARTITION BY account_id ORDER BY month_no"


def nrr_as_reported(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Compute net revenue retention over ``months``, by account segment as of the base month."""
    star = StarSchema(spark, data_dir)
    account_mrr = _with_retained_mrr(get_monthly_account_mrr(star), months)
    segmented_mrr = star.account_history.as_of("account_key", "segment").attach(
        account_mrr, "month", "segment"
    )
    return _compute_net_revenue_retention(segmented_mrr, "segment", months)


def nrr_current_view(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Compute net revenue retention over ``months``, by current account segment."""
    star = StarSchema(spark, data_dir)
    account_mrr = _with_retained_mrr(get_monthly_account_mrr(star), months)
    segmented_mrr = account_mrr.join(
        star.current_accounts("segment_current"), "account_id", "left"
    )
    return _compute_net_revenue_retention(segmented_mrr, "segment_current", months)


def churn_rate(spark: SparkSession, data_dir: str, months: int = 1) -> DataFrame:
    """Compute, for each month, the share of accounts billed ``months`` earlier that are not billed in that month."""
    charges = _get_dated_charges(StarSchema(spark, data_dir)["stg_subscriptions"])
    account_months = _with_month_number(
        charges.selectExpr("account_id", "month").distinct()
    )
    per_base_month = aggregate(
        account_months.selectExpr(
            "month",
            f"count(*) OVER ({_month_offset_window(months)}) = 0 AS has_churned",
        ),
        ["month AS base_month"],
        base_accounts="count(*)",
        churned_accounts="count_if(has_churned)",
    )
    return _filter_observable_periods(per_base_month, months).selectExpr(
        "*", f"{safe_divide('churned_accounts', 'base_accounts')} AS churn_rate"
    )


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's change in USD MRR into new, returning, expansion, contraction and churn.

    Movements are signed, so the opening balance plus the five movements equals the closing balance.
    """
    change_expr = subtract(
        "mrr_usd",
        f"lag(mrr_usd) OVER ({_ACCOUNT_MONTH_WINDOW})",
        scale=BILLED_USD_SCALE,
    )
    account_changes = get_monthly_account_mrr(StarSchema(spark, data_dir)).selectExpr(
        "month",
        "mrr_usd",
        f"{change_expr} AS change_usd",
        f"month_no - lag(month_no) OVER ({_ACCOUNT_MONTH_WINDOW}) AS months_since_last",
        f"lead(month_no) OVER ({_ACCOUNT_MONTH_WINDOW}) - month_no AS months_to_next",
    )
    monthly_totals = materialize(
        aggregate(
            account_changes,
            ["month"],
            new_usd="sum(mrr_usd) FILTER (WHERE months_since_last IS NULL)",
            returning_usd="sum(mrr_usd) FILTER (WHERE months_since_last > 1)",
            expansion_usd="sum(change_usd) FILTER (WHERE months_since_last = 1 AND change_usd > 0)",
            contraction_usd="sum(change_usd) FILTER (WHERE months_since_last = 1 AND change_usd < 0)",
            leaving_usd="sum(mrr_usd) FILTER (WHERE months_to_next IS DISTINCT FROM 1)",
            closing_usd="sum(mrr_usd)",
        )
    )
    carried_forward = monthly_totals.selectExpr(
        "add_months(month, 1) AS month",
        "closing_usd AS opening_usd",
        "-leaving_usd AS churn_usd",
    ).where(F.col("month") <= monthly_totals.agg(F.max("month")).scalar())
    movements = [
        "opening",
        "new",
        "returning",
        "expansion",
        "contraction",
        "churn",
        "closing",
    ]
    return aggregate(
        union_all([monthly_totals, carried_forward]),
        ["month"],
        **{
            f"{name}_usd": sum_or_zero(f"{name}_usd", BILLED_USD_SCALE)
            for name in movements
        },
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly account and USD MRR retention for cohorts defined by first billed month."""
    account_mrr = get_monthly_account_mrr(StarSchema(spark, data_dir)).selectExpr(
        "*", "min(month) OVER (PARTITION BY account_id) AS cohort_month"
    )
    cohort_months = aggregate(
        account_mrr,
        ["cohort_month", f"month_no - {month_number('cohort_month')} AS months_since"],
        billed_accounts="count(*)",
        mrr_usd=sum_or_zero("mrr_usd", BILLED_USD_SCALE),
    )
    cohort_window = "OVER (PARTITION BY cohort_month ORDER BY months_since)"
    cohort_size = f"first(billed_accounts) {cohort_window}"
    cohort_mrr = f"first(mrr_usd) {cohort_window}"
    return cohort_months.selectExpr(
        "cohort_month",
        "months_since",
        f"{cohort_size} AS cohort_size",
        "billed_accounts",
        "mrr_usd",
        f"{safe_divide('billed_accounts', cohort_size)} AS account_retention",
        f"{safe_divide('mrr_usd', cohort_mrr)} AS mrr_retention",
    )


def get_monthly_account_mrr(star: StarSchema) -> DataFrame:
    """Return one row per account and billed calendar ``month``, with its ``mrr_usd``."""
    charges = _get_dated_charges(star.charges)
    return _with_month_number(
        aggregate(
            charges, ["account_id", "month"], mrr_usd="coalesce(sum(mrr_amount_usd), 0)"
        )
    )


def _get_dated_charges(charges: DataFrame) -> DataFrame:
    dated_charges = charges.where(
        "account_id IS NOT NULL AND billing_month IS NOT NULL"
    )
    return dated_charges.selectExpr("*", f"{month_start('billing_month')} AS month")


def _with_month_number(months: DataFrame) -> DataFrame:
    return months.selectExpr("*", f"{month_number('month')} AS month_no")


def _month_offset_window(months: int) -> str:
    """Build a window spec for the account's row exactly ``months`` later; the frame is empty if it was not billed."""
    return f"{_ACCOUNT_MONTH_WINDOW} RANGE BETWEEN {months} FOLLOWING AND {months} FOLLOWING"


def _with_retained_mrr(account_mrr: DataFrame, months: int) -> DataFrame:
    return account_mrr.selectExpr(
        "*", f"max(mrr_usd) OVER ({_month_offset_window(months)}) AS retained_mrr_usd"
    )


def _compute_net_revenue_retention(
    account_mrr: DataFrame, segment_column: str, months: int
) -> DataFrame:
    per_base_month = aggregate(
        account_mrr,
        ["month AS base_month", segment_column],
        base_accounts="count(*)",
        base_mrr_usd=sum_or_zero("mrr_usd", BILLED_USD_SCALE),
        retained_mrr_usd=sum_or_zero("retained_mrr_usd", BILLED_USD_SCALE),
    )
    return _filter_observable_periods(per_base_month, months).selectExpr(
        "*", f"{safe_divide('retained_mrr_usd', 'base_mrr_usd')} AS nrr"
    )


def _filter_observable_periods(per_base_month: DataFrame, months: int) -> DataFrame:
    """Shift each base month forward by ``months`` and drop rows past the last billed month.

    Past the last billed month, every account would appear to have churned.
    """
    totals = materialize(per_base_month)
    shifted_totals = totals.selectExpr(
        f"add_months(base_month, {months}) AS month", "* EXCEPT (base_month)"
    )
    return shifted_totals.where(
        F.col("month") <= totals.agg(F.max("base_month")).scalar()
    )
