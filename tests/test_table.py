from datetime import date
from unittest import mock

import pytest
from pyspark.errors import PySparkException

from revmart.incremental.merge import MergedTable, filter_new_rows, sum_combiner
from revmart.sources.table import (
    MAX_FOLDERS,
    Table,
    partition_by_hash,
    partition_by_month,
)
from revmart.sources.warehouse import MARTS, Warehouse
from tests.comparison import assert_rows
from tests.query_plans import final_plan
from tests.stops import SimulatedCrash

SCHEMA = "id int, day date"
JAN = (1, date(2024, 1, 5))
FEB = (2, date(2024, 2, 5))
UNDATED = (3, None)


@pytest.fixture
def table(spark, frame, tmp_path):
    monthly_table = Table(spark, str(tmp_path / "a table"), partition_by_month("day"))
    monthly_table.replace(frame(SCHEMA, [JAN, FEB, UNDATED]))
    return monthly_table


def reopened(table):
    return Table(table.spark, table.folder.path)


def test_reads_full_table_or_selected_partitions(table):
    assert set(table.partitions) == {202401, 202402, 0}
    assert_rows(reopened(table).read(), [JAN, FEB, UNDATED])
    assert_rows(table.read([0, 202402, 202403]), [FEB, UNDATED])


def test_partition_overwrite_preserves_files_in_other_partitions(table, frame):
    january_files = table.read([202401]).inputFiles()
    new_row = (4, date(2024, 2, 6))
    reopened(table).replace_partitions(frame(SCHEMA, [new_row]), [202402, 0])
    assert_rows(reopened(table).read(), [JAN, new_row])
    assert reopened(table).read([202401]).inputFiles() == january_files


def test_failed_write_preserves_previous_version(table, spark):
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "int(IF(id < 7, id, raise_error('stopped'))) AS id"
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(failing_df.selectExpr("id", "current_date() AS day"))
    assert_rows(reopened(table).read(), [JAN, FEB, UNDATED])


def test_reader_keeps_snapshot_after_empty_overwrite(table, frame):
    snapshot_df = table.read()
    table.replace(frame(SCHEMA, []))
    assert table.read().dtypes == snapshot_df.dtypes
    assert (table.read().count(), snapshot_df.count()) == (0, 3)
    assert len(table.superseded_folders()) == 1


def test_compaction_preserves_rows_and_batch_id(table, frame):
    table.append(frame(SCHEMA, [JAN]), batch=5)
    table.compact()
    assert {len(subfolders) for subfolders in table.partitions.values()} == {1}
    assert reopened(table).last_batch == 5
    assert_rows(table.read(), [JAN, JAN, FEB, UNDATED])


def test_small_appends_stay_within_folder_limit_without_rewriting_base_files(
    spark, tmp_path
):
    def make_batch(num_rows):
        return spark.range(0, num_rows, 1, 1).selectExpr("id", "1L AS amount")

    totals = MergedTable(
        spark, str(tmp_path), sum_combiner(["id"]), partition_by_hash("id", 2)
    )
    totals.append(make_batch(100_000), batch=0)
    base_files = set(totals.read().inputFiles())
    for batch_id in [*range(1, 21), 20]:
        totals.append(make_batch(batch_id), batch_id)
        assert max(map(len, totals.partitions.values())) <= MAX_FOLDERS
    assert base_files < set(totals.read().inputFiles())
    assert_rows(totals.read().where("amount > 1"), [(i, 21 - i) for i in range(20)])
    totals.compact()
    assert (
        "Exchange" not in final_plan(totals.read()) and totals.read().count() == 100_000
    )


@pytest.mark.parametrize("max_broadcast", [100, 1], ids=["small batch", "large batch"])
def test_existing_key_lookup_prunes_partitions_by_batch_dates(
    table, frame, max_broadcast
):
    new_rows = [(4, JAN[1]), (5, None), (6, date(2025, 1, 1))]
    with mock.patch("revmart.incremental.merge.MAX_BROADCAST_HASHES", max_broadcast):
        result_df = filter_new_rows(
            frame(SCHEMA, [JAN, UNDATED, *new_rows]), ["id"], table, day="day"
        )
    assert ("LeftSemi" in final_plan(result_df)) == (max_broadcast > 1)
    assert_rows(result_df, new_rows)
    assert not set(result_df.inputFiles()) & set(table.read([202402]).inputFiles())


@pytest.mark.parametrize("partitioning", [None, partition_by_month("day")])
def test_catalog_updates_atomically_and_reflects_appends(
    spark, frame, configure, tmp_path, partitioning
):
    configure({"spark.revmart.namespace": "switching"})
    warehouse = Warehouse(spark, str(tmp_path))
    reader_session = spark.newSession()
    warehouse.store(MARTS, "days", frame(SCHEMA, [JAN]), partitioning)
    with mock.patch.object(
        Warehouse, "publish_query", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        warehouse.store(MARTS, "days", frame(SCHEMA, [FEB]), partitioning)
    assert_rows(reader_session.table("switching_marts.days").drop("month_key"), [JAN])

    days_table = warehouse.table(MARTS, "days")
    days_table.append(frame(SCHEMA, [FEB, UNDATED]))
    warehouse.register(MARTS, "days", days_table)
    assert_rows(
        reader_session.table("switching_marts.days").drop("month_key"),
        [FEB, FEB, UNDATED],
    )
    assert (
        spark.sql("SHOW TABLES IN switching_versions").where("NOT isTemporary").count()
        == 2
    )


def test_stale_writer_fails_on_commit_conflict(table, frame):
    reopened(table).append(frame(SCHEMA, [JAN]))
    with pytest.raises(FileExistsError):
        table.append(frame(SCHEMA, [FEB]))
    assert_rows(reopened(table).read(), [JAN, JAN, FEB, UNDATED])


def test_append_rejects_schema_mismatch(table, frame):
    with pytest.raises(ValueError, match="holds"):
        table.append(frame("id string, day date", []))


def test_read_before_first_write_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been stored"):
        Table(spark, str(tmp_path)).read()
