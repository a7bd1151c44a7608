"""Test the shuffle volume of jobs that write fact tables."""

import pytest

from revmart.incremental.month_close import rebuild_months, rebuild_rollup_months
from revmart.incremental.restatement import restate
from revmart.marts.build import build_marts, store_mart
from revmart.marts.facts import REVENUE_LINES, USAGE_LINE
from revmart.marts.star import StarSchema
from revmart.quality.assertions import check_usage_attribution
from revmart.semantic.model import ROLLUP
from revmart.sources.raw import INPUT_SCHEMAS
from revmart.sources.warehouse import MARTS
from revmart.streaming.usage import UsageFactStream
from tests.comparison import collect_rows
from tests.data.busy_company import ROWS, write_exports
from tests.shuffles import count_shuffled_rows


@pytest.fixture
def folder(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.revmart.namespace": "busy",
        }
    )
    return write_exports(spark, tmp_path)


@pytest.mark.parametrize("fact", ["fact_subscriptions", "fact_usage_daily"])
def test_build_marts_shuffles_each_row_once(spark, folder, fact):
    assert (
        ROWS
        <= count_shuffled_rows(
            spark, lambda: build_marts(spark, folder, folder, [fact])
        )
        < 1.1 * ROWS
    )
    assert (
        StarSchema(spark, folder)[fact]
        .where("account_key = bigint(account_id)")
        .count()
        == ROWS
    )


def test_rebuild_months_shuffles_each_row_once(spark, folder):
    star = build_marts(spark, folder, folder, [USAGE_LINE.fact]).reopened()
    assert (
        ROWS
        <= count_shuffled_rows(
            spark, lambda: rebuild_months(star, USAGE_LINE, range(202301, 202306), 2)
        )
        < 1.1 * ROWS
    )
    assert star.reopened()[USAGE_LINE.fact].count() == ROWS


def test_micro_batch_shuffles_each_row_once(spark, folder):
    star = StarSchema(spark, folder)
    stream = UsageFactStream(star, f"{folder}/stream")
    assert (
        ROWS
        <= count_shuffled_rows(
            spark, lambda: stream.apply_batch(star["stg_usage_daily"], 0)
        )
        < 1.1 * ROWS
    )
    stream.apply_batch(star["stg_usage_daily"], 1)
    assert stream.fact.read().count() == ROWS


def test_restatement_does_not_shuffle_fact_rows(spark, frame, folder):
    star = build_marts(spark, folder, folder, [line.fact for line in REVENUE_LINES])
    late_rate_df = frame(
        INPUT_SCHEMAS["raw_fx_rates"],
        [("late", "2023-01-01", "EUR", "USD", "SPOT", "2", "2024-01-01")],
    )
    assert count_shuffled_rows(spark, lambda: restate(star, late_rate_df)) < ROWS / 5
    assert collect_rows(star.reopened()[USAGE_LINE.fact], "daily_amount_usd") == {
        (6,): ROWS
    }


def test_attribution_check_does_not_shuffle_usage_of_single_owner_keys(spark, folder):
    assert (
        count_shuffled_rows(
            spark, lambda: check_usage_attribution(spark, folder).collect()
        )
        < ROWS / 10
    )


def test_writing_rollup_adds_no_extra_shuffle(spark, frame, folder):
    frame(INPUT_SCHEMAS["orphan_accounts"], [("3",)]).write.parquet(
        f"{folder}/orphan_accounts.parquet"
    )
    star = build_marts(
        spark, folder, folder, ["fact_subscriptions", "dim_account_hierarchy"]
    )
    derived_df = star.derive(ROLLUP)
    baseline_shuffled_rows = count_shuffled_rows(spark, derived_df.collect)
    assert (
        count_shuffled_rows(spark, lambda: store_mart(star, ROLLUP))
        == baseline_shuffled_rows
    )
    assert (
        count_shuffled_rows(
            spark, lambda: rebuild_rollup_months(star, range(202301, 202306))
        )
        == baseline_shuffled_rows
    )
    rollup_table = star.warehouse.table(MARTS, ROLLUP)
    assert collect_rows(rollup_table.read()) == collect_rows(derived_df)
    assert (
        collect_rows(rollup_table.read([202302]))
        == collect_rows(derived_df.where("month(billing_month) = 2"))
        != {}
    )
