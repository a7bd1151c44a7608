"""Date spines and gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revmart.functions.literals import date_literal
from revmart.operators.history import History


def date_spine(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Return one row per ``date_day`` from ``first`` to ``last``, inclusive."""
    offsets = spark.range((last - first).days + 1, numPartitions=1)
    return offsets.selectExpr(
        f"date_add({date_literal(first)}, CAST(id AS int)) AS date_day"
    )


def forward_fill(
    observations: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    *,
    tiebreak: str,
    first: date,
    last: date,
) -> DataFrame:
    """Return one row per key and day, forward-filling ``value_col`` until the next observation.

    A key's series runs from its first non-null observation on or after ``first`` to ``last``. Among observations
    on the same day, the one with the greatest ``tiebreak`` is kept. ``is_gap_filled`` marks days without one.
    Each observation is exploded into the days it covers, which avoids a cross join of keys and days.
    """
    valid_observations = observations.where(
        f"{value_col} IS NOT NULL AND {date_col} >= {date_literal(first)} AND {date_col} <= {date_literal(last)}"
    )
    ranges = (
        History.of(valid_observations, keys, date_col).as_of(tiebreak, value_col).rows
    )
    covered_dates = f"sequence(range_start, least(range_end, {date_literal(last)}))"
    daily_rows = ranges.selectExpr(
        *keys, value_col, f"posexplode({covered_dates}) AS (age, {date_col})"
    )
    return daily_rows.selectExpr(date_col, *keys, value_col, "age > 0 AS is_gap_filled")
