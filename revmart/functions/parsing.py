"""Parse raw strings into typed values.

Spark's built-in casts are too permissive (``2024-1-5``, ``2024-01-05 junk``, a tab-padded number), and whether
they raise depends on the session's ANSI mode. These conversions behave the same in every session.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_DIGITS = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)"

# Accepted boolean strings (case-insensitive).
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


@dataclass(frozen=True)
class Conversion:
    """A parsing rule for a string column.

    Attributes:
        of: Builds the SQL expression that converts the named column.
        lenient: Malformed values become null.
        strict: Malformed values fail any job that uses the column.
    """

    of: Callable[[str], str]
    lenient: bool = False
    strict: bool = False


def _cast_if_matching(column: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN {column} RLIKE r'{pattern}' THEN try_cast({column} AS {sql_type}) END"


def _raise_if_not_null(column: str, expected: str) -> str:
    message = f"concat('{column} is not {expected}: ', {column})"
    return f"CASE WHEN {column} IS NOT NULL THEN raise_error({message}) END"


def _parse_integer(column: str) -> str:
    return f"coalesce(try_cast({column} AS bigint), {_raise_if_not_null(column, 'an integer')})"


def _parse_boolean(column: str) -> str:
    return (
        f"CASE WHEN {column} RLIKE r'(?i)^(?:{'|'.join(TRUE_WORDS)})\\z' THEN true"
        f" WHEN {column} RLIKE r'(?i)^(?:{'|'.join(FALSE_WORDS)})\\z' THEN false"
        f" ELSE {_raise_if_not_null(column, 'a boolean')} END"
    )


def decimal(precision: int, scale: int) -> Conversion:
    """Build a decimal conversion that rounds half away from zero and returns null on overflow or malformed input."""
    sql_type = f"decimal({precision}, {scale})"

    def convert(column: str) -> str:
        # A double cast cheaply detects extreme magnitudes, so the decimal cast never has to expand their exponents.
        decimal_value = f"try_cast({column} AS {sql_type})"
        magnitude = f"abs(try_cast({column} AS double))"
        return (
            rf"CASE WHEN {column} RLIKE r'{_DIGITS} *\z' THEN {decimal_value}"
            rf" WHEN {column} RLIKE r'{_DIGITS}[eE][+-]?\d++ *\z'"
            f" THEN CASE WHEN {magnitude} = 0 THEN CAST(0 AS {sql_type}) WHEN {magnitude} < 1e39 THEN {decimal_value} END END"
        )

    return Conversion(convert, lenient=True)


TEXT = Conversion(lambda column: column)
TRIMMED = Conversion(lambda column: f"trim({column})")
TRIMMED_OR_NULL = Conversion(lambda column: f"nullif(trim({column}), '')")
DATE = Conversion(
    lambda column: _cast_if_matching(column, _ISO_DATE, "date"), lenient=True
)
INTEGER = Conversion(_parse_integer, strict=True)
BOOLEAN = Conversion(_parse_boolean, strict=True)
