"""Verify that every job with an exact result matches its SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import revmart
from revmart import standing_reports
from revmart.jobs import available_jobs
from revmart.marts.staging import STAGING_VIEWS
from revmart.sql_definitions import sql_definition
from tests.comparison import assert_matches_sql
from tests.query_plans import final_plan

JOBS = {
    name: getattr(standing_reports, f"company_{name}", job)
    for name, job in available_jobs().items()
} | {
    "metric_query": standing_reports.americas_large_accounts,
    "rls_region_filter": standing_reports.emea_usage,
    "rls_strict_rollup": standing_reports.emea_rollup,
    "secured_views_publish": standing_reports.access_review,
    "semantic_model_publish": standing_reports.model_review,
}
JOBS_WITH_SQL = sorted(
    JOBS.keys() & {file.stem for file in Path(revmart.__file__).parent.rglob("*.sql")}
)

# Physical operators that compare all pairs of rows or serialize every row from the JVM to Python.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize("name", STAGING_VIEWS)
def test_staging_view(messy, messy_dir, name):
    assert_matches_sql(messy[name], messy_dir, sql_definition(name))


@pytest.fixture(scope="module")
def comparisons(request, spark, messy_dir):
    """Compare the selected jobs with their SQL concurrently, since query planning dominates on small datasets."""

    def compare_with_sql(name):
        session = spark.newSession()
        session.conf.set("spark.revmart.namespace", name)
        result_df = JOBS[name](session, messy_dir)
        return result_df, assert_matches_sql(result_df, messy_dir, sql_definition(name))

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_job
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare_with_sql, name) for name in selected_jobs}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job(comparisons, name):
    result_df, matched_row_count = comparisons[name].result()
    assert matched_row_count > 0
    plan = final_plan(result_df)
    assert "Physical Plan" in plan
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
