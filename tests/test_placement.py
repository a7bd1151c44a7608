"""Test that facts built with a single shuffle match those built with one join per history table."""

from unittest import mock

import pytest

from revmart.marts.facts import REVENUE_LINES, USAGE_LINE
from revmart.marts.staging import staging_name
from revmart.operators import placement
from revmart.operators.history import History
from revmart.operators.placement import EventPartitioner
from tests.comparison import collect_rows


@pytest.mark.parametrize("line", REVENUE_LINES, ids=lambda line: line.name)
def test_fact_to_store_matches_derived_fact(messy, line):
    fact_df = messy.fact_to_store(line, messy[staging_name(line.source)])
    assert fact_df.columns == [*line.columns, "month_key"]
    assert collect_rows(fact_df.drop("month_key")) == collect_rows(messy[line.fact])


def test_fallback_for_too_many_ranges_matches_derived_fact(messy):
    with mock.patch.object(EventPartitioner, "suits", return_value=False):
        assert collect_rows(
            messy.fact_to_store(USAGE_LINE, messy["stg_usage_daily"])
        ) == collect_rows(messy[USAGE_LINE.fact])


@pytest.mark.parametrize("surplus", [0, 1])
def test_partitioner_supports_up_to_max_ranges_per_key(spark, surplus):
    ranges_df = spark.range(placement.MAX_RANGES_PER_KEY + surplus).selectExpr(
        "'a' AS owner", "current_date() AS since"
    )
    assert EventPartitioner.suits(History.of(ranges_df, ["owner"], "since")) == (
        not surplus
    )


def test_hot_key_is_split_across_partitions_and_joins_to_its_ranges(spark):
    events_df = spark.range(8000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS owner", "DATE'2024-01-05' AS day"
    )
    ranges_df = spark.range(8000).selectExpr(
        "id AS owner", "DATE'2024-01-01' AS since", "-id AS label"
    )
    with mock.patch.object(placement, "ROWS_PER_TASK", 500):
        partitioner = EventPartitioner.of(events_df, ["owner"], "day")
    joined_df = partitioner.localized(History.of(ranges_df, ["owner"], "since")).attach(
        partitioner.place(events_df), "day", "label"
    )
    assert collect_rows(joined_df.selectExpr("label = -owner")) == {(True,): 8000}
    assert (
        max(
            collect_rows(
                joined_df.selectExpr("spark_partition_id()", "label + owner")
            ).values()
        )
        < 700
    )
