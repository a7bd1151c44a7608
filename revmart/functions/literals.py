"""Format Python values as SQL literals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date


def text_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def text_list(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated SQL string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(text_literal(value) for value in values)


def date_literal(day: date) -> str:
    """Format ``day`` as a SQL date literal."""
    return f"DATE'{day.isoformat()}'"
