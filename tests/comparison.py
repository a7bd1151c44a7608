"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows of ``df``, or the given SQL expressions over them, as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    )


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    assert collect_rows(df) == Counter(expected)


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert collect_rows(actual) == collect_rows(expected)


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB against the input tables in ``data_dir`` and return the column types and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        result = connection.execute(sql)
        dtypes = [(column[0], str(column[1]).lower()) for column in result.description]
        return [
            (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in dtypes
        ], result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that the schema and rows match DuckDB's, with a tolerance for doubles. Return the row count."""
    dtypes, expected = run_sql(data_dir, sql)
    assert df.dtypes == dtypes
    actual = [tuple(row) for row in df.collect()]
    double_indices = [
        index for index, (_, dtype) in enumerate(dtypes) if dtype == "double"
    ]

    def drop_doubles(row: tuple) -> tuple:
        return tuple(
            value for index, value in enumerate(row) if index not in double_indices
        )

    actual_counts = Counter(map(drop_doubles, actual))
    expected_counts = Counter(map(drop_doubles, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (extra[:3], missing[:3]) == (
        [],
        [],
    ), f"{len(extra)} surplus and {len(missing)} missing rows"
    expected_by_key = {drop_doubles(row): row for row in expected}
    for row, index in product(actual, double_indices):
        assert _is_close(row[index], expected_by_key[drop_doubles(row)][index]), (
            row,
            expected_by_key[drop_doubles(row)],
        )
    return len(actual)


def _is_close(actual: float | None, expected: float | None) -> bool:
    if actual is None or expected is None:
        return actual is expected
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
