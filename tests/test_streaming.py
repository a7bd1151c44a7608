"""Each stream is interrupted mid-batch and resumed, and its output must match the equivalent batch computation.

Input rows arrive in random order, so late-arriving rows and duplicates across batches are common.
"""

from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from revmart.marts.facts import price_usage
from revmart.operators.frames import aggregate
from revmart.semantic.query import query_metrics
from revmart.streaming.accounts import AccountStateStream
from revmart.streaming.runner import read_deliveries
from revmart.streaming.subscriptions import MrrStream
from revmart.streaming.usage import (
    AttributionStream,
    UsageBillingStream,
    UsageFactStream,
)
from tests.comparison import assert_rows, assert_same_rows, collect_rows
from tests.data.files import write_rows
from tests.stops import stopping_before

NUM_BATCHES = 3


@pytest.fixture
def run_with_stop(spark, messy, tmp_path):
    """Stream a table through a job, crash just before its second batch commits ``fail_at``, then resume."""

    def run(job_factory, table_name, fail_at):
        rows = [row.asDict() for row in messy[table_name].collect()]
        for batch_id in range(NUM_BATCHES):
            write_rows(
                tmp_path / "inbox" / f"{batch_id}.parquet",
                table_name,
                rows[batch_id::NUM_BATCHES],
            )
        stream_df = read_deliveries(
            spark, table_name, str(tmp_path / "inbox"), files_per_batch=1
        )
        with stopping_before(fail_at, write_no=2), pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            job_factory(str(tmp_path / "job")).catch_up(stream_df)
        resumed_job = job_factory(str(tmp_path / "job"))
        resumed_job.catch_up(stream_df)
        return resumed_job

    return run


def test_streaming_usage_fact_matches_batch(messy, run_with_stop):
    job = run_with_stop(
        lambda path: UsageFactStream(messy, path), "raw_usage_daily", "fact_usage_daily"
    )
    job.apply_batch(messy["stg_usage_daily"], NUM_BATCHES - 1)
    assert_same_rows(job.fact.read(), messy["fact_usage_daily"])


def test_usage_is_billed_exactly_once(messy, run_with_stop):
    job = run_with_stop(
        lambda path: UsageBillingStream(messy, path), "raw_usage_daily", "billed_ids"
    )
    expected_df = aggregate(
        price_usage(
            messy["stg_usage_daily"].dropDuplicates(["usage_id"]), messy.with_spot_rate
        ),
        ["account_id", "trunc(usage_date, 'month')", "currency"],
        usage_rows="count(*)",
        late_rows="count_if(trunc(created_at, 'month') > trunc(usage_date, 'month'))",
        units="sum(units_consumed)",
        amount="sum(daily_amount)",
        amount_usd="sum(daily_amount_usd)",
    )
    assert collect_rows(job.bills.read()) == collect_rows(expected_df)


def test_accounts_are_counted_once_across_batches(messy, run_with_stop):
    job = run_with_stop(
        lambda path: MrrStream(messy, path), "raw_subscriptions", "members"
    )
    metrics = ["total_mrr_usd", "subscription_count", "distinct_account_count"]
    expected_df = query_metrics(
        messy, metrics, ["billing_month", "segment"], role="SYSADMIN"
    )
    assert_same_rows(job.totals.read(), expected_df)


def test_every_usage_record_is_cleared_or_quarantined_with_reason(messy, run_with_stop):
    job = run_with_stop(
        lambda path: AttributionStream(messy, path), "raw_usage_daily", "quarantine"
    )
    assignments_by_key = defaultdict(list)
    for assignment in messy["dim_api_keys"].collect():
        assignments_by_key[assignment.api_key_id].append(assignment)

    def classify_usage(record):
        if None in (record.api_key_id, record.account_id, record.usage_date):
            return "incomplete"
        if record.api_key_id not in assignments_by_key:
            return "unknown_key"
        owner_ids = [
            assignment.account_id
            for assignment in assignments_by_key[record.api_key_id]
            if assignment.assigned_at
            and assignment.assigned_at
            <= record.usage_date
            <= assignment.revoked_at_effective
        ]
        return (
            "cleared"
            if record.account_id in owner_ids
            else "other_holder" if owner_ids else "not_assigned"
        )

    expected = {
        (record.usage_id, classify_usage(record))
        for record in messy["stg_usage_daily"].collect()
    }
    assert len({reason for _, reason in expected}) == 5
    cleared_df = job.cleared.read().selectExpr("usage_id", "'cleared'")
    assert_rows(
        job.quarantine.read().select("usage_id", "reason").union(cleared_df),
        list(expected),
    )


def test_backdated_version_does_not_overwrite_newer_version(
    spark, messy, run_with_stop
):
    job = run_with_stop(
        lambda path: AccountStateStream(spark, path), "raw_accounts", "state"
    )
    sorted_df = (
        messy["stg_accounts"]
        .where("account_id IS NOT NULL")
        .orderBy("valid_from", "account_key")
    )
    latest = {
        row.account_id: (row.account_key, row.segment, row.is_current)
        for row in sorted_df.collect()
    }
    assert_rows(
        job.state.read().select("account_key", "segment", "is_live"),
        list(latest.values()),
    )
