"""Test model accuracy on a holdout month and check that future data does not leak into training."""

from datetime import date, timedelta

import pytest

from revmart.forecasting import churn, usage
from tests.data import messy_company
from tests.data.files import make_records, write_tables


def write_snapshot_as_of(cutoff: str, output_dir) -> str:
    """Write a snapshot of the messy company dataset as of ``cutoff`` and return its path."""
    tables = messy_company.tables(seed=1)
    date_columns = {
        "raw_subscriptions": "billing_month",
        "raw_usage_daily": "usage_date",
        "raw_api_keys": "assigned_at",
    }
    for table, column in date_columns.items():
        tables[table] = [row for row in tables[table] if (row[column] or "") <= cutoff]
    for row in tables["raw_api_keys"]:
        row |= {"is_active": None, "_reassigned": None}
        if (row["revoked_at"] or "") > cutoff:
            row["revoked_at"] = None
    return write_tables(output_dir, tables)


def test_churn_scores_meet_auc_and_calibration_thresholds(spark, sample_data):
    rows = churn.churn_risk_model(spark, str(sample_data / "sf0.1")).collect()
    churned, retained = (
        [row.churn_score for row in rows if row.churned is label]
        for label in (True, False)
    )
    auc = sum((a > b) + (a == b) / 2 for a in churned for b in retained) / (
        len(churned) * len(retained)
    )
    assert auc >= 0.65
    assert sum(churned + retained) / len(rows) == pytest.approx(
        len(churned) / len(rows), abs=0.03
    )


def test_usage_forecast_outperforms_naive_baseline(spark, sample_data):
    errors_df = usage.usage_forecast(spark, str(sample_data / "sf0.1")).selectExpr(
        "sum(abs(predicted_units - actual_units))",
        "double(sum(abs(previous_units - actual_units)))",
    )
    model_error, naive_error = errors_df.first()
    assert model_error <= 0.85 * naive_error


@pytest.mark.parametrize("job", [churn.churn_risk_model, usage.usage_forecast])
def test_insufficient_training_history_raises(spark, small_dir, job):
    with pytest.raises(ValueError, match="Training needs .* history"):
        job(spark, small_dir, cutoff=date(2024, 1, 31))


def test_outlier_does_not_distort_forecast_for_steady_keys(spark, tmp_path):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(335)]
    readings = [(f"steady{i}", str(day), "10") for i in range(40) for day in days]
    readings += [("faulty", "2024-03-31", "10"), ("faulty", "2024-04-30", "99999999")]
    tables = {
        "raw_usage_daily": make_records(
            "usage_id account_id api_key_id usage_date units_consumed",
            *((f"{key} {day}", key, key, day, units) for key, day, units in readings),
        ),
        "raw_api_keys": make_records(
            "account_id api_key_id assigned_at",
            *{(key, key, "2024-01-01") for key, _, _ in readings},
        ),
    }
    forecasts = usage.usage_forecast(spark, write_tables(tmp_path, tables)).collect()
    assert [row.predicted_units for row in forecasts] == pytest.approx(
        [310] * 40, rel=0.05
    )


def test_churn_scores_have_no_leakage_and_match_reloaded_model(spark, messy, tmp_path):
    def get_billed_accounts(month):
        charges_df = messy["stg_subscriptions"].where(
            f"trunc(billing_month, 'month') = '{month}'"
        )
        return {row.account_id for row in charges_df.collect()} - {None}

    rows = churn.churn_risk_model(spark, messy.inputs.root, str(tmp_path)).collect()
    assert sorted(row.account_id for row in rows) == sorted(
        get_billed_accounts("2024-06-01")
    )
    assert {row.account_id for row in rows if row.churned} == get_billed_accounts(
        "2024-06-01"
    ) - get_billed_accounts("2024-12-01")
    scores = {row.account_id: row.churn_score for row in rows}
    assert scores and all(0 <= score <= 1 for score in scores.values())

    snapshot_scores_df = churn.churn_risk_model(
        spark, write_snapshot_as_of("2024-06-30", tmp_path / "past")
    ).drop("churned")
    reloaded_scores_df = churn.score_with_stored_model(
        messy, str(tmp_path / "churn_model"), date(2024, 6, 30)
    )
    for result_df in (snapshot_scores_df, reloaded_scores_df):
        assert dict(result_df.collect()) == pytest.approx(scores, abs=1e-9)


def test_usage_forecasts_have_no_leakage_and_match_reloaded_model(
    spark, messy, tmp_path
):
    usage_df = messy["stg_usage_daily"].distinct().where("account_id IS NOT NULL")
    november_by_account = usage_df.where(
        "trunc(usage_date, 'month') = '2024-11-01'"
    ).groupBy("account_id")

    rows = usage.usage_forecast(spark, messy.inputs.root, str(tmp_path)).collect()
    expected = [
        (account_id, units or 0)
        for account_id, units in november_by_account.sum("units_consumed").collect()
    ]
    assert sorted((row.account_id, row.previous_units) for row in rows) == sorted(
        expected
    )
    forecasts = {row.account_id: row.predicted_units for row in rows}
    assert all(0 <= units < float("inf") for units in forecasts.values())

    snapshot_forecast_df = usage.usage_forecast(
        spark, write_snapshot_as_of("2024-11-30", tmp_path / "past")
    )
    reloaded_forecast_df = usage.forecast_with_stored_model(
        messy, str(tmp_path / "usage_model"), date(2024, 11, 30)
    )
    for result_df in (snapshot_forecast_df, reloaded_forecast_df):
        assert dict(
            result_df.select("account_id", "predicted_units").collect()
        ) == pytest.approx(forecasts)
