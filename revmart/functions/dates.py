"""Date conventions shared across the warehouse."""

from __future__ import annotations

from datetime import date

from revmart.functions.literals import date_literal

MIN_DATE = date_literal(date.min)
# Sentinel for null dates in joins. It is earlier than any parsed date, so it cannot collide with a real value.
BEFORE_MIN_DATE = f"date_sub({MIN_DATE}, 1)"
OPEN_END_DATE = date_literal(date.max)


def coalesce_end_date(end_date: str) -> str:
    """Return the end date of a range, defaulting to 9999-12-31 for open-ended ranges."""
    return f"coalesce({end_date}, {OPEN_END_DATE})"


def month_start(date_expr: str) -> str:
    """Truncate ``date_expr`` to the first day of its month."""
    return f"trunc({date_expr}, 'month')"


def month_number(date_expr: str) -> str:
    """Convert ``date_expr`` to a sequential month index for month arithmetic."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"
