"""Ranking and running aggregates that avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmart.operators.frames import aggregate, join_groups
from revmart.operators.skew import find_skewed_keys

MAX_WINDOW_ROWS = 100_000


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregations: str
) -> DataFrame:
    """Return the last row per key by ``order_by``, with nulls sorting first. The whole row is kept, nulls included.

    This uses an aggregation instead of a ranking window, so each task reduces a key to one row before the
    shuffle. ``aggregations`` are SQL aggregates over all of the key's rows, which replace the selected row's
    columns of the same names.
    """
    other_columns = [
        column
        for column in df.columns
        if column not in {*keys, *order_by, *aggregations}
    ]
    latest = aggregate(
        df,
        keys,
        _winner=f"max(struct({', '.join([*order_by, *other_columns])}))",
        **aggregations,
    )
    return latest.selectExpr(*keys, "_winner.*", *aggregations).selectExpr(*df.columns)


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``position``.

    Spark pushes the limit below the shuffle, so each task sends at most ``n`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(f"position <= {n}")


def get_first_n_rows(df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending order of all columns, numbered from 1 in ``position``."""
    first_rows = aggregate(
        df.orderBy(*df.columns).limit(n), [], rows="sort_array(collect_list(struct(*)))"
    )
    return first_rows.selectExpr("posexplode(rows)").selectExpr(
        "pos + 1 AS position", "col.*"
    )


def with_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``output_col``, the running maximum of ``value_col`` over the key's preceding rows by ``order_by``.

    The result is null for a key's first row. Non-skewed keys use a single window. A key with more than
    ``max_window_rows`` rows is also partitioned by every ``order_by`` column except the last, so those columns
    should split it into chunks of bounded size.
    """
    skewed_keys = find_skewed_keys(df, keys, max_window_rows)
    running_max = _max_of_preceding(value_col, keys, order_by)
    if skewed_keys is None:
        return df.withColumn(output_col, running_max)
    labelled = skewed_keys.label(df, "_is_heavy", "true")
    non_skewed = labelled.where("_is_heavy IS NULL").withColumn(output_col, running_max)
    skewed = _with_max_before_chunked(
        labelled.where("_is_heavy"), keys, order_by, value_col, output_col
    )
    return non_skewed.unionByName(skewed).drop("_is_heavy")


def _max_of_preceding(
    value_col: str, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max(value_col).over(window)


def _with_max_before_chunked(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the running maximum within each chunk, then combine it with the maximum of all preceding chunks."""
    *chunk_order, last_order_col = order_by
    chunk_keys = [*keys, *chunk_order]
    with_local_max = df.withColumn(
        output_col, _max_of_preceding(value_col, chunk_keys, [last_order_col])
    )
    if not chunk_order:
        return with_local_max
    chunk_maxima = aggregate(df, chunk_keys, **{value_col: f"max({value_col})"})
    preceding_maxima = _with_max_before_chunked(
        chunk_maxima, keys, chunk_order, value_col, output_col
    )
    joined = join_groups(
        with_local_max,
        preceding_maxima.selectExpr(*chunk_keys, f"{output_col} AS _carried"),
        chunk_keys,
    )
    return joined.withColumn(output_col, F.greatest(output_col, "_carried")).drop(
        "_carried"
    )
