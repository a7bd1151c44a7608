"""Exact decimal arithmetic on totals.

Amounts are never rounded after parsing. Spark reduces the scale of a result whose precision would exceed
38 digits, so totals are cast to a lower precision before they are added together.
"""

from __future__ import annotations

# Decimal scale for each kind of amount.
BILLED_SCALE = 2  # subscriptions and services, in their original currency
BILLED_USD_SCALE = 8  # billed amount * exchange rate
UNITS_SCALE = 4  # metered units
METERED_SCALE = 9  # units * unit price
METERED_USD_SCALE = 15  # metered amount * exchange rate

_MAX_DIGITS = 38


def cast_to_total(amount: str, scale: int) -> str:
    """Cast ``amount`` to ``decimal(38, scale)``, the type used for all reported totals."""
    return f"CAST({amount} AS decimal({_MAX_DIGITS}, {scale}))"


def total(amount: str, scale: int) -> str:
    """Sum ``amount`` over a group, returning null if there are no non-null values."""
    return cast_to_total(f"sum({amount})", scale)


def coalesce_zero(amount: str, scale: int) -> str:
    """Cast ``amount`` to the decimal type for totals, replacing null with 0."""
    return cast_to_total(f"coalesce({amount}, 0)", scale)


def sum_or_zero(amount: str, scale: int) -> str:
    """Sum ``amount`` over a group, returning 0 if there are no non-null values."""
    return coalesce_zero(f"sum({amount})", scale)


def add(*amounts: str, scale: int) -> str:
    """Add totals, preserving ``scale`` decimal places."""
    return _combine(amounts, " + ", scale)


def subtract(amount: str, deduction: str, *, scale: int) -> str:
    """Subtract ``deduction`` from ``amount``, preserving ``scale`` decimal places."""
    return _combine((amount, deduction), " - ", scale)


def multiply_exact(amount: str, count: str, scale: int) -> str:
    """Multiply a total by ``count``, handling its integer and fractional parts separately to preserve ``scale``."""
    integer_part = f"floor({amount})"
    fractional_part = f"CAST(pmod({amount}, 1) AS decimal({scale}, {scale}))"
    return add(
        f"{integer_part} * ({count})", f"{fractional_part} * ({count})", scale=scale
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is null or 0."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"


def _combine(amounts: tuple[str, ...], operator: str, scale: int) -> str:
    precision = _MAX_DIGITS - (len(amounts) - 1)
    operands = (
        f"CAST({amount} AS decimal({precision}, {scale}))" for amount in amounts
    )
    return cast_to_total(operator.join(operands), scale)
