"""Shared fixtures for the corpus tests."""

import pytest

from tests.llm.corpus import TEXT_SCHEMA, with_conflicting_columns


@pytest.fixture(scope="session")
def evaluate(frame):
    """Return a function that evaluates a column expression on a list of texts, in a DataFrame with extra columns."""

    def evaluate_column(column, texts):
        df = with_conflicting_columns(frame(TEXT_SCHEMA, list(enumerate(texts))))
        return [
            value
            for _, value in sorted(df.coalesce(2).select("doc_id", column).collect())
        ]

    return evaluate_column


@pytest.fixture
def many_tasks(configure):
    """Force multiple partitions and small Arrow batches, so small inputs are processed like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
