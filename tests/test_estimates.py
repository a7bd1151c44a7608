"""Compare approximate aggregations with exact results computed from the source rows."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from revmart.marts.star import StarSchema
from revmart.reports import estimates
from revmart.sources.table import Table
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module", params=["messy", "sample"])
def star(request, spark, messy_dir, sample_data):
    return StarSchema(
        spark, messy_dir if request.param == "messy" else str(sample_data / "sf0.01")
    )


def is_within_tolerance(estimate: int, values: set) -> bool:
    exact = len(values - {None})
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_accounts_per_period_are_estimated_from_stored_monthly_sketches(
    spark, star, tmp_path
):
    billed_accounts = defaultdict(set)
    charges = star.with_segment(star["fact_subscriptions"]).select(
        "account_id", "billing_month", "segment"
    )
    for account_id, billing_month, segment in charges.dropna(
        subset=["account_id", "billing_month"]
    ).collect():
        for grain, months in [("month", 1), ("quarter", 3), ("year", 12)]:
            period_start = billing_month.replace(
                month=(billing_month.month - 1) // months * months + 1, day=1
            )
            billed_accounts[grain, period_start, segment].add(account_id)

    result = estimates.approx_distinct_accounts(spark, star.inputs.root, str(tmp_path))
    approx_counts = {row[:3]: row.approx_accounts for row in result.collect()}
    assert approx_counts.keys() == billed_accounts.keys()
    assert all(
        is_within_tolerance(approx_counts[group], accounts)
        for group, accounts in billed_accounts.items()
    )
    sketches = Table(spark, str(tmp_path / "monthly_account_sketches")).read()
    assert_same_rows(estimates.estimate_accounts_per_period(sketches), result)


def test_active_keys_and_accounts_are_estimated_over_rolling_30_day_window(spark, star):
    keys = defaultdict(set)
    accounts = defaultdict(set)
    for usage in star["stg_usage_daily"].where("usage_date IS NOT NULL").collect():
        keys[usage.usage_date].add(usage.api_key_id)
        accounts[usage.usage_date].add(usage.account_id)

    rows = estimates.approx_rolling_active_keys(spark, star.inputs.root).collect()
    assert sorted(row.usage_date for row in rows) == sorted(keys)
    for row in rows:
        window = [row.usage_date - timedelta(days_back) for days_back in range(30)]
        assert is_within_tolerance(
            row.approx_keys, set().union(*(keys[day] for day in window))
        )
        assert is_within_tolerance(
            row.approx_accounts, set().union(*(accounts[day] for day in window))
        )


def test_estimates_are_accurate_at_high_cardinality(spark, tmp_path):
    spark.range(600_000).selectExpr(
        "string(id % 250000) AS api_key_id",
        "string(NULL) AS account_id",
        "string(date_add(DATE'2024-01-01', int(id / 200000) * 29)) AS usage_date",
    ).write.parquet(str(tmp_path / "raw_usage_daily.parquet"))
    rows = (
        estimates.approx_rolling_active_keys(spark, str(tmp_path))
        .orderBy("usage_date")
        .collect()
    )
    assert [row.approx_keys for row in rows] == pytest.approx(
        [200_000, 250_000, 250_000], rel=0.03
    )
    assert {row.approx_accounts for row in rows} == {0}


def test_approx_percentiles_are_within_rank_tolerance(spark, star):
    units = defaultdict(list)
    usage_df = star.with_segment(star["fact_usage_daily"].dropDuplicates(["usage_id"]))
    for usage in usage_df.dropna(subset=["usage_date", "units_consumed"]).collect():
        units[usage.usage_date.replace(day=1), usage.segment].append(
            usage.units_consumed
        )

    rows = estimates.approx_usage_percentiles(spark, star.inputs.root).collect()
    assert {row[:2]: row.usage_rows for row in rows} == {
        group: len(values) for group, values in units.items()
    }
    for row in rows:
        sorted_units = sorted(units[row[:2]])
        tolerance = 0.002 * row.usage_rows + 1
        for quantile, estimate in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            rank = quantile * row.usage_rows
            assert (
                estimate
                in sorted_units[
                    max(math.ceil(rank - tolerance), 1)
                    - 1 : math.floor(rank + tolerance)
                ]
            )
