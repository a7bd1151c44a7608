"""Forecast each account's metered usage for the next month.

Forecasts are made per account and API key because keys are assigned and revoked over time: a key assigned
mid-month will be active for all of the next month, while a revoked key will have almost no usage.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from revmart.forecasting.models import load_model, month_window_spec, save_model
from revmart.functions.dates import month_number
from revmart.functions.literals import date_literal
from revmart.functions.money import UNITS_SCALE, sum_or_zero
from revmart.marts.facts import deduplicate_deliveries
from revmart.marts.star import StarSchema
from revmart.operators.frames import aggregate, materialize
from revmart.operators.history import History
from revmart.session import resolve_output_folder

# A reading above this multiple of the mean of the month's other readings is treated as a one-off spike.
SPIKE_FACTOR = 10
# Lookback windows, in months, for an API key's daily run rate.
RUN_RATE_MONTHS = (1, 3, 12)
# Average a new key's run rate over at least this many days so that one early reading cannot dominate it.
MIN_RUN_RATE_DAYS = 7
# Cap training labels at this multiple of the key's run-rate projection.
MAX_GROWTH = 3

FEATURES = (
    *(f"units_at_pace_{months}" for months in RUN_RATE_MONTHS),
    "units_while_unassigned",
)

_SERIES_KEY = ("account_id", "api_key_id")


def usage_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 11, 30),
) -> DataFrame:
    """Train and save a model as of the month-end date ``cutoff``, and forecast the next month.

    For each account with usage in the cutoff month, return the forecast and the actual units for both months.
    Data after ``cutoff`` is excluded from the model's inputs. The model is saved to ``<output_dir>/usage_model``.
    """
    star = StarSchema(spark, data_dir)
    monthly_df = materialize(monthly_usage(star["stg_usage_daily"]))
    features = materialize(key_features(monthly_df, star["dim_api_keys"], cutoff))
    model = train(features)
    save_model(spark, model, f"{resolve_output_folder(spark, output_dir)}/usage_model")

    cutoff_month = month_number(date_literal(cutoff))
    actuals_df = aggregate(
        monthly_df.where(f"month_no - {cutoff_month} IN (0, 1)"),
        ["account_id"],
        previous_units=sum_or_zero(
            f"IF(month_no = {cutoff_month}, units, NULL)", UNITS_SCALE
        ),
        actual_units=sum_or_zero(
            f"IF(month_no > {cutoff_month}, units, NULL)", UNITS_SCALE
        ),
    )
    return (
        forecast(model, features)
        .join(actuals_df, "account_id")
        .selectExpr("account_id", "previous_units", "predicted_units", "actual_units")
    )


def forecast_with_stored_model(
    star: StarSchema, model_dir: str, cutoff: date
) -> DataFrame:
    """Forecast the month after ``cutoff`` with a saved model, without retraining."""
    features = key_features(
        monthly_usage(star["stg_usage_daily"]), star["dim_api_keys"], cutoff
    )
    return forecast(load_model(star.spark, model_dir), features)


def monthly_usage(usage_df: DataFrame) -> DataFrame:
    """Deduplicate staged readings and aggregate them by account, API key and month."""
    valid_df = usage_df.where("account_id IS NOT NULL AND usage_date IS NOT NULL")
    return aggregate(
        deduplicate_deliveries(
            valid_df, "usage_id", *_SERIES_KEY, "usage_date", "units_consumed"
        ),
        [*_SERIES_KEY, "last_day(usage_date) AS month_end"],
        units="sum(units_consumed)",
        readings="count(units_consumed)",
        largest="max(units_consumed)",
        first_used="min(usage_date)",
        last_used="max(usage_date)",
    ).selectExpr("*", f"{month_number('month_end')} AS month_no")


def key_features(
    monthly_df: DataFrame, assignments_df: DataFrame, cutoff: date
) -> DataFrame:
    """Compute ``FEATURES`` for each account and API key at each month end up to ``cutoff``.

    ``label`` is the next month's spike-adjusted units, and is null for the cutoff month.
    """
    if (cutoff + timedelta(days=1)).day != 1:
        raise ValueError(f"The cutoff must be the last day of a month, not {cutoff}")
    cutoff_sql = date_literal(cutoff)
    # An assignment remains active after a date if it had started and had not been revoked by that date.
    known_assignments_df = assignments_df.where(
        f"assigned_at <= {cutoff_sql}"
    ).selectExpr(
        *_SERIES_KEY,
        "assigned_at",
        f"IF(revoked_at <= {cutoff_sql}, date_sub(revoked_at, 1), NULL) AS ongoing_to",
    )
    active_periods = History.of(
        known_assignments_df, _SERIES_KEY, "assigned_at", "ongoing_to"
    ).merged()

    mean_without_max = "try_divide(double(units - largest), readings - 1)"
    adjusted_units = f"IF(largest > {SPIKE_FACTOR} * {mean_without_max}, {mean_without_max} * readings, double(units))"
    history_df = monthly_df.where(f"month_end <= {cutoff_sql}").selectExpr(
        "*", f"greatest({adjusted_units}, 0D) AS steady"
    )
    run_rates_df = active_periods.attach(
        history_df, "month_end", "true AS goes_on"
    ).selectExpr(
        "*",
        *(f"{_projected_units(months)} AS pace_{months}" for months in RUN_RATE_MONTHS),
    )
    recently_used = f"datediff(month_end, last_used) < {MIN_RUN_RATE_DAYS}"
    return run_rates_df.selectExpr(
        "account_id",
        f"IF(month_end < {cutoff_sql}, coalesce(sum(steady) {_over_clause(1, 1)}, 0D), NULL) AS label",
        f"1 + greatest({', '.join(f'pace_{months}' for months in RUN_RATE_MONTHS)}) AS size",
        *(
            f"IF(goes_on, pace_{months}, 0D) AS units_at_pace_{months}"
            for months in RUN_RATE_MONTHS
        ),
        f"IF(goes_on IS NULL AND {recently_used}, steady, 0D) AS units_while_unassigned",
    )


def train(features: DataFrame) -> PipelineModel:
    """Fit a linear regression on short- and long-term run rates in a single pass over the labelled months.

    Errors are scaled by each API key's usage volume and labels are capped, so that neither high-volume keys nor
    a faulty meter can dominate the fit.

    Raises:
        ValueError: There is no usage history before the cutoff month.
    """
    training_df = features.where("label IS NOT NULL").selectExpr(
        *FEATURES,
        f"least(label, {MAX_GROWTH} * size) AS label",
        "1 / (size * size) AS weight",
    )
    if training_df.isEmpty():
        raise ValueError(
            "Training needs usage history from at least one month before that of the cutoff"
        )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LinearRegression(
            weightCol="weight", fitIntercept=False, regParam=1e-3, solver="normal"
        ),
    ]
    return Pipeline(stages=stages).fit(training_df)


def forecast(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return ``predicted_units`` for each account with usage in the cutoff month."""
    key_predictions_df = model.transform(features.where("label IS NULL"))
    return aggregate(
        key_predictions_df,
        ["account_id"],
        predicted_units="sum(greatest(prediction, 0D))",
    )


def _over_clause(start_offset: int, end_offset: int) -> str:
    return f"OVER {month_window_spec(', '.join(_SERIES_KEY), start_offset, end_offset)}"


def _projected_units(months: int) -> str:
    """Build SQL that projects next month's units from the key's daily run rate over the last ``months`` months."""
    first_usage_date = f"min(first_used) OVER (PARTITION BY {', '.join(_SERIES_KEY)} ORDER BY month_no)"
    period_start = (
        f"greatest(add_months(date_add(month_end, 1), -{months}), {first_usage_date})"
    )
    period_days = (
        f"greatest(datediff(month_end, {period_start}) + 1, {MIN_RUN_RATE_DAYS})"
    )
    return f"sum(steady) {_over_clause(1 - months, 0)} / {period_days} * day(last_day(date_add(month_end, 1)))"
