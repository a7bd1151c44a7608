"""Test that loads and data quality checks shuffle few rows without changing their results."""

import pytest
from revmart.quality.checks import build_checks, find_violations
from revmart.sources.raw import read_input
from revmart.sources.warehouse import Warehouse
from tests.comparison import collect_rows
from tests.data.busy_company import write_exports
from tests.shuffles import count_shuffled_rows


def test_revenue_loads_into_month_partitions_without_shuffle(
    spark, configure, tmp_path
):
    configure({"spark.revmart.namespace": "unshuffled"})
    usage_df = read_input(spark, write_exports(spark, tmp_path), "raw_usage_daily")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert (
        count_shuffled_rows(
            spark, lambda: warehouse.store_input("raw_usage_daily", usage_df)
        )
        == 0
    )
    assert collect_rows(warehouse.read_input("raw_usage_daily")) == collect_rows(
        usage_df
    )
    february_df = usage_df.where("usage_date LIKE '2023-02-%'")
    assert (
        collect_rows(warehouse.read_months("raw_usage_daily", [202302]))
        == collect_rows(february_df)
        != {}
    )


@pytest.fixture
def readings(spark):
    """Return one row per key and day around the Unix epoch, plus duplicates and rows with a null key or day."""
    daily_df = spark.range(0, 20_000, 1, 2).selectExpr(
        "string(id % 100) AS key", "date_add(DATE'1969-10-01', int(id div 100)) AS day"
    )
    edge_cases_df = spark.sql(
        """VALUES ('7', DATE'1969-12-31'), ('8', DATE'1970-01-01'), ('8', DATE'1970-01-01'),
        ('9', NULL), ('9', NULL), ('10', NULL), (NULL, NULL), (NULL, NULL),
        (NULL, DATE'1970-03-05'), (NULL, DATE'1970-03-05'), (NULL, DATE'1970-03-06')"""
    )
    return daily_df.union(edge_cases_df)


def find_duplicate_days(df, daily):
    violations_df = find_violations(
        "readings", df, build_checks(grain=["key", "day"]), keep_rows=True, daily=daily
    )
    return collect_rows(
        violations_df.selectExpr(
            "check_name", "to_json(offender)", "row_count", "failures"
        )
    )


def test_daily_grain_check_does_not_shuffle_every_unique_row(spark, readings):
    assert (
        count_shuffled_rows(spark, lambda: find_duplicate_days(readings, daily=True))
        < 2000
    )
