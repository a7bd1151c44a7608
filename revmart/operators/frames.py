"""General-purpose DataFrame helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from revmart.functions.literals import text_literal
from revmart.session import get_shared_folder


def aggregate(rows: DataFrame, by: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by the SQL expressions in ``by`` and compute one named SQL aggregate per keyword argument."""
    grouped = rows.groupBy(*map(F.expr, by))
    return grouped.agg(
        *(F.expr(f"{measure} AS {name}") for name, measure in measures.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on grouping keys using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    ).drop(*right_aliases.values())


def text_profile(rows: DataFrame) -> DataFrame:
    """Return each string column's 1-based ``position`` and its row, null and character counts in a single scan."""
    stats_exprs = ", ".join(
        f"""struct({text_literal(name)} AS column_name,
                   {index + 1} AS position,
                   count(*) AS row_count,
                   count(*) - count(c{index}) AS null_count,
                   coalesce(sum(length(c{index})), 0) AS char_count)"""
        for index, name in enumerate(rows.columns)
    )
    renamed_df = rows.toDF(*(f"c{index}" for index in range(len(rows.columns))))
    return aggregate(renamed_df, [], columns=f"array({stats_exprs})").selectExpr(
        "inline(columns)"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared checkpoint directory, so they are computed once and survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this needs no Python workers."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsed = F.from_json(F.lit(json.dumps(list(rows))), ArrayType(row_type))
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
