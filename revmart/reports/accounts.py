"""Account history reports: point-in-time snapshots, latest versions and late-arriving changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revmart.functions.literals import date_literal
from revmart.functions.money import BILLED_USD_SCALE, sum_or_zero
from revmart.marts.dimensions import with_max_over_earlier_versions
from revmart.marts.star import StarSchema
from revmart.operators.frames import aggregate


def scd2_snapshot(
    spark: SparkSession, data_dir: str, days: Sequence[date] = ()
) -> DataFrame:
    """Return the account versions valid on each of ``days``, defaulting to the last day of each business year."""
    star = StarSchema(spark, data_dir)
    years = range(
        star.settings.business_start.year, star.settings.business_end.year + 1
    )
    snapshot_dates = sorted(set(days)) or [date(year, 12, 31) for year in years]
    return (
        star["dim_accounts"]
        .selectExpr(
            f"explode(array({', '.join(map(date_literal, snapshot_dates))})) AS snapshot_date",
            "account_key",
            "account_id",
            "account_name",
            "segment",
            "industry",
            "parent_account_id",
            "contract_currency",
            "valid_from",
            "valid_to_effective",
        )
        .where("snapshot_date BETWEEN valid_from AND valid_to_effective")
    )


def account_last_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of every account, active or closed, with a summary of its segment changes."""
    accounts_df = StarSchema(spark, data_dir)["dim_accounts"].where(
        "account_id IS NOT NULL"
    )
    # Structs compare field by field, so the max over earlier versions is the immediately preceding version.
    versions_df = accounts_df.selectExpr(
        "*", "struct(valid_from, account_key, segment, valid_to) AS version"
    )
    return aggregate(
        with_max_over_earlier_versions(versions_df, "version", "previous"),
        ["account_id"],
        account_key="max(version).account_key",
        segment="max(version).segment",
        valid_from="max(version).valid_from",
        valid_to="max(version).valid_to",
        first_segment="min(version).segment",
        version_count="count(*)",
        segment_changes="count_if(previous IS NOT NULL AND previous.segment IS DISTINCT FROM version.segment)",
    )


def backdated_version_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving account versions and the MRR billed under each before it was loaded."""
    star = StarSchema(spark, data_dir)
    backdated_df = star["dim_accounts"].where("is_backdated")
    charge_totals_df = aggregate(
        star.charges,
        ["account_key", "billing_month"],
        charges="count(*)",
        mrr_usd="sum(mrr_amount_usd)",
    )
    return aggregate(
        backdated_df.join(charge_totals_df, "account_key", "left"),
        [
            "account_key",
            "account_id",
            "segment",
            "datediff(loaded_at, source_updated_at) AS days_late",
        ],
        affected_rows="sum(IF(billing_month < loaded_at, charges, 0))",
        affected_mrr_usd=sum_or_zero(
            "IF(billing_month < loaded_at, mrr_usd, NULL)", BILLED_USD_SCALE
        ),
    )
