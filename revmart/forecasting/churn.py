"""Churn prediction: identify billed accounts that will no longer be billed six months later."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from revmart.forecasting.models import load_model, month_window_spec, save_model
from revmart.functions.dates import month_number
from revmart.functions.literals import date_literal
from revmart.marts.star import StarSchema
from revmart.operators.frames import aggregate, materialize
from revmart.session import resolve_output_folder

HORIZON_MONTHS = 6
# Shrinkage prior: a usage shift based on this many readings gets half weight; more readings raise the weight.
PRIOR_READINGS = 20


def _over_clause(start_offset: int, end_offset: int = 0) -> str:
    return f"OVER {month_window_spec('account_id', start_offset, end_offset)}"


# Point-in-time features per account and billed month, using only that month and earlier ones. Nulls become 0.
FEATURES = {
    **{
        f"past_due_{months}_months": f"sum(past_due) {_over_clause(1 - months)}"
        for months in (3, 6, 9)
    },
    "billed_annually": "annual",
    "log_products": "ln(charges)",
    "log_largest_charge": f"log1p(greatest(max(largest_charge) {_over_clause(-2)}, 0))",
    "usage_shift": f"weighted_shift / (evidence + {PRIOR_READINGS})",
    "usage_shift_3_months": f"sum(weighted_shift) {_over_clause(-2)} / (sum(evidence) {_over_clause(-2)} + {PRIOR_READINGS})",
    "usage_evidence": f"sum(evidence) {_over_clause(-2)} / (sum(evidence) {_over_clause(-2)} + {PRIOR_READINGS})",
}


def churn_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 6, 30),
) -> DataFrame:
    """Train and save a model as of ``cutoff``, and return scores and actual churn for that month's accounts.

    Data after ``cutoff`` is excluded from the model's inputs. The model is saved to ``<output_dir>/churn_model``.
    """
    star = StarSchema(spark, data_dir)
    subscriptions_df = star["stg_subscriptions"]
    features = materialize(
        account_features(subscriptions_df, star["stg_usage_daily"], cutoff)
    )
    model = train(features)
    save_model(spark, model, f"{resolve_output_folder(spark, output_dir)}/churn_model")

    outcome_month = f"{month_number(date_literal(cutoff))} + {HORIZON_MONTHS}"
    retained_df = subscriptions_df.where(
        f"{month_number('billing_month')} = {outcome_month}"
    )
    return (
        score(model, features)
        .join(
            retained_df.selectExpr("account_id", "true AS stayed").distinct(),
            "account_id",
            "left",
        )
        .selectExpr("account_id", "churn_score", "stayed IS NULL AS churned")
    )


def score_with_stored_model(
    star: StarSchema, model_dir: str, cutoff: date
) -> DataFrame:
    """Score the accounts billed in the month of ``cutoff`` with a saved model, without retraining."""
    features = account_features(
        star["stg_subscriptions"], star["stg_usage_daily"], cutoff
    )
    return score(load_model(star.spark, model_dir), features)


def account_features(
    subscriptions_df: DataFrame, usage_df: DataFrame, cutoff: date
) -> DataFrame:
    """Compute ``FEATURES`` from staging data for each account and billed month up to ``cutoff``.

    ``label`` indicates whether the account had churned ``HORIZON_MONTHS`` later, and is null if the outcome was
    unknown at the cutoff. ``is_latest`` flags the cutoff month.
    """
    cutoff_sql = date_literal(cutoff)
    billing_df = aggregate(
        subscriptions_df.where(
            f"account_id IS NOT NULL AND billing_month <= {cutoff_sql}"
        ),
        ["account_id", f"{month_number('billing_month')} AS month_no"],
        charges="count(*)",
        largest_charge="double(max(mrr_amount))",
        past_due="avg(int(status <=> 'PAST_DUE'))",
        annual="avg(int(billing_type <=> 'ANNUAL'))",
    )
    deviations_df = _usage_deviations(
        usage_df.where(f"account_id IS NOT NULL AND usage_date <= {cutoff_sql}")
    )
    outcome_known = f"month_no + {HORIZON_MONTHS} <= {month_number(cutoff_sql)}"
    has_churned = f"count(charges) {_over_clause(HORIZON_MONTHS, HORIZON_MONTHS)} = 0"
    features = billing_df.join(
        deviations_df, ["account_id", "month_no"], "left"
    ).selectExpr(
        "account_id",
        f"month_no = {month_number(cutoff_sql)} AS is_latest",
        f"IF({outcome_known}, double({has_churned}), NULL) AS label",
        *(
            f"coalesce(double({expression}), 0D) AS {name}"
            for name, expression in FEATURES.items()
        ),
    )
    return features.where("is_latest OR label IS NOT NULL")


def train(features: DataFrame) -> PipelineModel:
    """Fit a logistic regression on all labelled account-months.

    Raises:
        ValueError: There are no labelled rows.
    """
    training_df = features.where("label IS NOT NULL")
    if training_df.isEmpty():
        raise ValueError(
            f"Training needs billing history from {HORIZON_MONTHS} months or more before the cutoff"
        )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(training_df)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return the churn probability, ``churn_score``, for each account billed in the cutoff month."""
    scored_df = model.transform(features.where("is_latest"))
    return scored_df.select(
        "account_id", vector_to_array("probability")[1].alias("churn_score")
    )


def _usage_deviations(usage_df: DataFrame) -> DataFrame:
    """Aggregate each API key's deviation from its trailing-year usage baseline by account and month.

    Each key has its own baseline, so adding or revoking keys does not register as a shift. Usage is compared as
    mean log units, which is robust to spikes and duplicate readings.
    """
    monthly_df = aggregate(
        usage_df.where("units_consumed > 0"),
        ["account_id", "api_key_id", f"{month_number('usage_date')} AS month_no"],
        readings="count(*)",
        log_units="sum(ln(units_consumed))",
    )
    baseline_window = f"OVER {month_window_spec('account_id, api_key_id', -12, -2)}"
    deviations_df = monthly_df.selectExpr(
        "*",
        f"log_units / readings - sum(log_units) {baseline_window} / sum(readings) {baseline_window} AS shift",
        f"1 / (1 / readings + 1 / sum(readings) {baseline_window}) AS evidence",
    )
    return aggregate(
        deviations_df,
        ["account_id", "month_no"],
        weighted_shift="sum(shift * evidence)",
        evidence="sum(evidence)",
    )
