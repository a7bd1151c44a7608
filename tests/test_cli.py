from datetime import date
from unittest import mock

import pytest

from revmart.cli import main
from revmart.session import get_shared_folder
from revmart.settings import Settings
from revmart.sources.table import Table
from tests.comparison import assert_rows
from tests.data import small_company
from tests.data.files import write_rows, write_tables


def test_list_describes_jobs_metrics_and_dimensions(capsys):
    assert main(["list"]) == 0
    output = capsys.readouterr().out
    assert all(
        word in output
        for word in ("churn_rate", "semi-additive", "dim_date_usage.is_weekend")
    )


def test_where_filter_accepts_boolean_value(small_dir, capsys):
    args = [
        "total_mrr_usd_with_subs",
        "--role",
        "SYSADMIN",
        "--where",
        "is_root_ancestor",
        "true",
    ]
    assert main(["metrics", small_dir, *args]) == 0
    assert "354.00000000" in capsys.readouterr().out


def test_allow_double_counting_sums_overlapping_subtrees(small_dir, capsys):
    args = [
        "total_mrr_usd_with_subs",
        "--role",
        "SYSADMIN",
        "--where",
        "ancestor_id",
        "R",
        "C",
    ]
    assert main(["metrics", small_dir, *args, "--allow-double-counting"]) == 0
    assert "414.00000000" in capsys.readouterr().out


def test_run_writes_to_output_dir(small_dir, tmp_path, capsys):
    assert main(["run", "dim_products", small_dir, "--output-dir", str(tmp_path)]) == 0
    assert "CORE" in capsys.readouterr().out
    assert (tmp_path / "marts" / "dim_products").is_dir()


def test_report_with_row_access_policy_requires_role(small_dir, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "services_metrics", small_dir])
    assert main(["run", "services_metrics", small_dir, "--role", "EMEA_ROLE"]) == 0
    captured = capsys.readouterr()
    assert (
        "needs --role" in captured.err
        and "Launch" in captured.out
        and "Audit" not in captured.out
    )


def test_stream_processes_each_file_exactly_once(spark, tmp_path):
    warehouse = write_tables(tmp_path / "warehouse", small_company.TABLES)
    input_dir = tmp_path / "inbox"
    charges = small_company.TABLES["raw_subscriptions"]
    for batch_id in range(2):
        write_rows(
            input_dir / f"{batch_id}.parquet", "raw_subscriptions", charges[batch_id::2]
        )
        assert main(["stream", "mrr_by_month", str(input_dir), warehouse]) == 0
    totals = Table(spark, f"{warehouse}/streams/mrr_by_month/totals").read()
    assert_rows(
        totals.selectExpr("sum(total_mrr_usd)", "sum(subscription_count)"), [(408, 11)]
    )


def test_unknown_metric_is_usage_error(small_dir, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["metrics", small_dir, "profit", "--role", "SYSADMIN"])
    assert "Unknown metrics" in capsys.readouterr().err


@pytest.mark.parametrize(("expected_filled_rates", "status"), [("0", 0), ("3", 1)])
def test_exit_status_reflects_data_test_results(
    configure, tmp_path, expected_filled_rates, status
):
    configure({"spark.revmart.expected_filled_rates": expected_filled_rates})
    assert main(["test", write_tables(tmp_path, {})]) == status


def test_settings_are_read_from_spark_conf(spark, configure):
    configure(
        {
            "spark.revmart.business_end": "2025-06-30",
            "spark.revmart.foreign_currencies": "CHF, CAD",
        }
    )
    assert Settings.of(spark) == Settings(
        business_end=date(2025, 6, 30), foreign_currencies=("CHF", "CAD")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
