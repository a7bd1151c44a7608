"""Incremental loads, month closes and restatements must match a full rebuild, even when retried after a crash."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from revmart.cli import main
from revmart.incremental.loads import LOADABLE_TABLES, apply_load
from revmart.incremental.month_close import close_months, month_summary
from revmart.incremental.restatement import restate
from revmart.marts.build import build_marts
from revmart.marts.star import MART_TABLES, StarSchema
from revmart.session import run_concurrently
from revmart.sources.table import NULL_DATE_PARTITION
from revmart.sources.warehouse import MARTS, RAW
from tests.comparison import assert_rows, assert_same_rows
from tests.data import messy_company, small_company
from tests.data.files import make_records, write_csv_exports, write_tables
from tests.stops import SimulatedCrash, stopping_before

JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
MAR = date(2024, 3, 1)


@pytest.fixture
def build(spark, configure, tmp_path):
    """Build a warehouse from the ``small_company`` dataset, with optional table overrides."""
    configure({"spark.revmart.namespace": "upkeep"})

    def build_warehouse(**overrides):
        warehouse_dir = write_tables(
            tmp_path / "warehouse", small_company.TABLES | overrides
        )
        return build_marts(spark, warehouse_dir, warehouse_dir)

    return build_warehouse


def exclude_rows(table, column, value):
    return [row for row in small_company.TABLES[table] if row[column] != value]


def get_partition_folders(star):
    partitions = {
        mart: star.warehouse.table(MARTS, mart).partitions for mart in MART_TABLES
    }
    return {
        (mart, month): folders
        for mart, months in partitions.items()
        for month, folders in months.items()
    }


def find_rewritten_partitions(star, folders_before):
    return {
        key
        for key, folders in get_partition_folders(star).items()
        if folders != folders_before.get(key)
    }


def assert_catalog_equals(expected):
    def assert_mart_equals(mart):
        assert_same_rows(
            expected.spark.table(f"upkeep_marts.{mart}").drop("month_key"),
            expected[mart],
        )

    run_concurrently(expected.spark, assert_mart_equals, MART_TABLES)


@contextmanager
def only_readable(star, months):
    """Temporarily corrupt raw and mart partitions outside ``months`` so that any job scanning them fails."""
    files = Path(star.warehouse.root).glob("*/*/*/month_key=*/*.parquet")
    backups = {
        file: file.read_bytes()
        for file in files
        if int(file.parent.name.split("=")[1]) not in months
    }
    assert {file.parents[3].name for file in backups} == {RAW, MARTS}
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in backups.items():
        file.write_bytes(content)


def test_read_months_matches_between_export_and_loaded_table(
    spark, configure, messy, tmp_path
):
    configure({"spark.revmart.namespace": "upkeep"})
    inputs = StarSchema(spark, str(tmp_path)).inputs
    table_name = "raw_usage_daily"
    inputs.store(RAW, table_name, messy[table_name])
    assert len(inputs.input_table(table_name).partitions) > 12
    assert (
        inputs.months_from(table_name, 202406)
        == messy.inputs.months_from(table_name, 202406)
        != set()
    )
    for months in ([], [202301, 202411], [NULL_DATE_PARTITION, 202406]):
        assert_same_rows(
            inputs.read_months(table_name, months),
            messy.inputs.read_months(table_name, months),
        )


def test_retried_load_of_all_tables_matches_full_rebuild(spark, build, messy, tmp_path):
    tables = {name: messy_company.tables(seed=1)[name] for name in LOADABLE_TABLES}
    star = build(
        **{
            name: [row for i, row in enumerate(rows) if i % 9]
            for name, rows in tables.items()
        }
    )
    incoming = StarSchema(
        spark,
        write_tables(
            tmp_path / "load", {name: rows[::9] for name, rows in tables.items()}
        ),
    )
    load = {name: incoming[name] for name in tables}
    with stopping_before("fact_hierarchy_rollup"), pytest.raises(SimulatedCrash):
        apply_load(star, load, load_no=5)
    apply_load(star, load, load_no=5)
    assert_catalog_equals(messy)
    with pytest.raises(ValueError, match="already been applied"):
        apply_load(star, load, load_no=4)


def test_invalid_or_conflicting_load_is_rejected_without_side_effects(build, small):
    star = build(raw_accounts=exclude_rows("raw_accounts", "account_key", "3"))
    version_df = small["raw_accounts"].where("account_key = 3")
    folders_before = get_partition_folders(star)
    for invalid_df in (
        version_df.replace("3", "three", "account_key"),
        version_df.drop("segment"),
    ):
        with pytest.raises(PySparkException):
            apply_load(
                star,
                {
                    "raw_accounts": invalid_df,
                    "raw_subscriptions": small["raw_subscriptions"],
                },
                load_no=1,
            )
    assert not any(
        map(star.inputs.find_input, LOADABLE_TABLES)
    ) and not find_rewritten_partitions(star, folders_before)

    with stopping_before("fact_subscriptions"), pytest.raises(SimulatedCrash):
        apply_load(star, {"raw_accounts": version_df}, load_no=1)
    for load_no, expected_error in (
        (2, "Load 1 was stopped"),
        (1, "Load 1 had other rows"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            apply_load(
                star,
                {"raw_accounts": version_df.replace("3", "33", "account_key")},
                load_no,
            )
    apply_load(star, {"raw_accounts": version_df}, load_no=1)
    assert_catalog_equals(small)


def test_late_account_version_updates_historical_rows_and_reports_changes(build, small):
    star = build(raw_accounts=exclude_rows("raw_accounts", "account_key", "3"))
    folders_before = get_partition_folders(star)
    load = {"raw_accounts": small["raw_accounts"].where("account_key = 3")}
    changes_df = apply_load(star, load, load_no=1).where(
        "rows_removed + rows_added > 0"
    )
    assert_rows(
        changes_df.selectExpr(
            "* EXCEPT (usd_before, usd_after)", "int(usd_after - usd_before)"
        ),
        [
            ("fact_subscriptions", JAN, 6, 6, 1, 1, 0),
            ("fact_subscriptions", FEB, 5, 5, 1, 1, 0),
            ("fact_usage_daily", FEB, 1, 1, 1, 1, 0),
            ("fact_hierarchy_rollup", JAN, 5, 6, 1, 2, 100),
            ("fact_hierarchy_rollup", FEB, 5, 6, 1, 2, 104),
        ],
    )
    assert_catalog_equals(small)
    monthly = {
        (fact, month)
        for fact in ("fact_subscriptions", "fact_hierarchy_rollup")
        for month in (202401, 202402)
    }
    other_partitions = {
        ("dim_accounts", 0),
        ("dim_account_hierarchy", 0),
        ("fact_usage_daily", 202402),
    }
    assert find_rewritten_partitions(star, folders_before) == monthly | other_partitions


def test_single_table_loads_update_affected_rows(build, small, tmp_path):
    late_filters = {
        "raw_api_keys": ("account_id", "C"),
        "raw_fx_rates": ("rate_id", "r3"),
        "orphan_accounts": ("account_id", "O"),
    }
    initial_tables = {
        table: exclude_rows(table, *row_filter)
        for table, row_filter in late_filters.items()
    }
    star = build(**initial_tables)
    for load_no, table in enumerate(late_filters):
        incoming = {
            table: [
                row
                for row in small_company.TABLES[table]
                if row not in initial_tables[table]
            ]
        }
        csv_dir = write_csv_exports(tmp_path / table, incoming)
        assert (
            main(["load", csv_dir, star.warehouse.root, "--number", str(load_no)]) == 0
        )
    assert_catalog_equals(small)


def test_month_close_overwrites_only_target_and_later_months(build, small):
    stale_rows = make_records(
        "subscription_id account_id billing_month mrr_amount",
        ("w", "R", "2024-03-01", "30"),
    )
    star = build(
        raw_subscriptions=exclude_rows(
            "raw_subscriptions", "subscription_id", "R-2024-02-01"
        )
        + stale_rows
    )
    folders_before = get_partition_folders(star)
    star.inputs.store(RAW, "raw_subscriptions", small["raw_subscriptions"])

    with stopping_before("fact_subscriptions"), pytest.raises(SimulatedCrash):
        close_months(star, FEB, load_no=2)
    assert_rows(
        month_summary(star.warehouse),
        [(JAN, 1, 6, 212), (FEB, 1, 4, 86), (MAR, 1, 1, 30)],
    )
    with stopping_before("fact_hierarchy_rollup"), pytest.raises(SimulatedCrash):
        close_months(star, date(2024, 2, 20), load_no=2)
    assert (
        main(["close", star.warehouse.root, "--since", "2024-02-20", "--number", "2"])
        == 0
    )
    assert_rows(month_summary(star.warehouse), [(JAN, 1, 6, 212), (FEB, 2, 5, 196)])
    assert_catalog_equals(small)
    assert find_rewritten_partitions(star, folders_before) == {
        ("fact_subscriptions", 202402),
        ("fact_hierarchy_rollup", 202402),
    }


def test_late_fx_rate_restates_affected_dates(build, small):
    star = build(raw_fx_rates=exclude_rows("raw_fx_rates", "rate_id", "r2"))
    folders_before = get_partition_folders(star)
    report_df = restate(star, small["raw_fx_rates"])
    assert_rows(
        report_df.selectExpr(
            "revenue_line", "currency", "month", "restated_rows", "double(usd_change)"
        ),
        [
            ("subscription", "GBP", FEB, 1, 2.0),
            ("usage", "GBP", FEB, 1, 0.05),
            ("services", "GBP", JAN, 1, 50.0),
        ],
    )
    assert ("fact_services_milestones", 202312) not in find_rewritten_partitions(
        star, folders_before
    )
    assert restate(star, small["raw_fx_rates"]).isEmpty()


def test_interrupted_restatement_completes_on_next_run(build, small, tmp_path):
    star = build(raw_fx_rates=exclude_rows("raw_fx_rates", "rate_id", "r2"))
    with stopping_before("fact_usage_daily"), pytest.raises(SimulatedCrash):
        restate(star, small["raw_fx_rates"])
    empty_rates_dir = write_csv_exports(tmp_path / "csv", {"raw_fx_rates": []})
    assert main(["restate", empty_rates_dir, star.warehouse.root]) == 0
    assert_catalog_equals(small)
