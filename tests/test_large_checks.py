"""Test data quality checks on tables large enough to require repartitioning."""

import re
from unittest import mock

import pytest

from revmart.quality import checks, listings
from revmart.quality.checks import build_checks, find_violations
from tests.comparison import collect_rows
from tests.query_plans import final_plan


def test_repartitioning_does_not_change_violations(spark):
    df = spark.range(0, 900, 1, 6).selectExpr(
        "nullif(id % 800, 7) AS id",
        "IF(id % 150 = 0, NULL, id div 2) AS day",
        "IF(id % 99 = 0, 'b', 'a') AS code",
    )
    table_checks = build_checks(row_id="id", grain=["day", "code"], code=["a"])
    repartitioned_df = find_violations(
        "things", df, table_checks, size=50 * checks.ROWS_PER_TASK
    )
    assert collect_rows(
        repartitioned_df.selectExpr("to_json(struct(*))")
    ) == collect_rows(
        find_violations("things", df, table_checks).selectExpr("to_json(struct(*))")
    )
    assert (
        int(re.search(r"(\d+)\), REPARTITION_BY_NUM", final_plan(repartitioned_df))[1])
        >= 100
    )


@pytest.mark.parametrize(
    "listing", [listings.check_unique_combination, listings.check_unique]
)
def test_uniqueness_listing_repartitions_large_tables(spark, messy_dir, listing):
    with mock.patch.object(checks, "ROWS_PER_TASK", 200):
        repartitioned_df = listing(spark, messy_dir)
    assert "REPARTITION_BY_NUM" in final_plan(repartitioned_df)
    assert (
        collect_rows(repartitioned_df) == collect_rows(listing(spark, messy_dir)) != {}
    )
