"""Usage attribution reports: usage outside an account's validity periods, and usage on reassigned API keys."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from revmart.functions.dates import MIN_DATE, OPEN_END_DATE
from revmart.functions.money import UNITS_SCALE, coalesce_zero, total
from revmart.marts.facts import deduplicate_deliveries
from revmart.marts.star import StarSchema
from revmart.operators.frames import aggregate, materialize, union_all
from revmart.operators.skew import skew_join


def usage_outside_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage with no valid account version on the usage date, by account and reason.

    The reason is ``no_version``, ``before_start``, ``in_gap``, or ``after_end`` for API keys still in use
    after their account ended.
    """
    star = StarSchema(spark, data_dir)
    history = star.account_history
    dated_usage = star["stg_usage_daily"].where(
        "account_id IS NOT NULL AND usage_date IS NOT NULL"
    )
    # Unmatched rows are rare, so run the anti join first and deduplicate only its output.
    unmatched_usage = deduplicate_deliveries(
        history.attach(dated_usage, "usage_date", how="left_anti"),
        "usage_id",
        "api_key_id",
        "account_id",
        "usage_date",
        "units_consumed",
    )
    version_starts = aggregate(
        history.rows, ["account_id"], first="min(range_start)", last="max(range_start)"
    )
    phases = version_starts.selectExpr(
        "account_id",
        f"""stack(3,
            'before_start', {MIN_DATE}, date_sub(first, 1),
            'in_gap', first, date_sub(last, 1),
            'after_end', last, {OPEN_END_DATE}) AS (phase, range_start, range_end)""",
    )
    return aggregate(
        replace(history, rows=phases, is_disjoint=True).attach(
            unmatched_usage, "usage_date", "phase"
        ),
        ["account_id", "coalesce(phase, 'no_version') AS reason"],
        usage_rows="count(*)",
        key_count="count(DISTINCT api_key_id)",
        first_date="min(usage_date)",
        last_date="max(usage_date)",
        units=total("units_consumed", UNITS_SCALE),
    )


def reassigned_key_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three usage attribution methods for each account that held a reassigned API key.

    ``held_units`` were consumed while the account held the key, ``stamped_units`` were metered with its account ID,
    and ``key_units`` is the key's total, which a join that ignores dates would attribute to every holder.
    """
    star = StarSchema(spark, data_dir)
    join_keys = ["api_key_id", "account_id"]
    key_accounts = (
        star["dim_api_keys"]
        .selectExpr(*join_keys)
        .where("account_id IS NOT NULL")
        .distinct()
    )
    reassigned_keys = aggregate(key_accounts, ["api_key_id"], holders="count(*)").where(
        "holders > 1"
    )
    usage = deduplicate_deliveries(
        skew_join(star["stg_usage_daily"], reassigned_keys, "api_key_id", "left_semi"),
        "usage_id",
        *join_keys,
        "usage_date",
        "units_consumed",
    )
    daily_usage = materialize(
        aggregate(usage, [*join_keys, "usage_date"], units="sum(units_consumed)")
    )

    assignment_periods = star.key_history.merged("account_id")
    daily_key_usage = aggregate(
        daily_usage, ["api_key_id", "usage_date"], units="sum(units)"
    )
    attributed_usage = assignment_periods.attach(
        daily_key_usage, "usage_date", "account_id", how="inner"
    )
    key_totals = aggregate(
        union_all([reassigned_keys, daily_usage]),
        ["api_key_id"],
        key_units="sum(units)",
    )
    unit_columns = ["held_units", "stamped_units", "key_units"]
    return (
        skew_join(key_accounts, key_totals, "api_key_id", "inner")
        .join(
            aggregate(daily_usage, join_keys, stamped_units="sum(units)"),
            join_keys,
            "left",
        )
        .join(
            aggregate(attributed_usage, join_keys, held_units="sum(units)"),
            join_keys,
            "left",
        )
        .selectExpr(
            *join_keys,
            *(
                f"{coalesce_zero(column, UNITS_SCALE)} AS {column}"
                for column in unit_columns
            ),
        )
    )
