"""Business parameters of the warehouse."""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.revmart."


@dataclass(frozen=True)
class Settings:
    """Defaults for every job. Override one with ``--conf spark.revmart.<field>=<value>``.

    Attributes:
        calendar_start, calendar_end: First and last day of the date dimension.
        business_start, business_end: First and last day for which FX rates are forward-filled and billing is due.
        foreign_currencies: Currencies whose spot rates to USD are forward-filled and applied.
        missing_rate: Fallback when a foreign amount has no FX rate: ``one``, ``null`` or ``error``.
        expected_filled_rates: Number of forward-filled rates that the data tests accept.
        bypass_roles: Roles exempt from row-level security.
        namespace: Prefix of the catalog databases, as in ``revmart_marts``.
    """

    calendar_start: date = date(2021, 1, 1)
    calendar_end: date = date(2025, 12, 31)
    business_start: date = date(2022, 1, 1)
    business_end: date = date(2024, 12, 31)
    foreign_currencies: tuple[str, ...] = ("GBP", "EUR")
    missing_rate: str = "one"
    expected_filled_rates: int = 3
    bypass_roles: tuple[str, ...] = ("GLOBAL_ROLE", "SYSADMIN", "ACCOUNTADMIN")
    namespace: str = "revmart"

    @classmethod
    def of(cls, spark: SparkSession) -> Settings:
        """Return the defaults with the session's overrides applied. Dates are ISO, and lists are comma-separated."""
        parsers = {date: date.fromisoformat, tuple: _split_list, int: int, str: str}
        overrides = {}
        for field in fields(cls):
            raw_value = spark.conf.get(CONF_PREFIX + field.name, None)
            if raw_value is not None:
                overrides[field.name] = parsers[type(field.default)](raw_value)
        return cls(**overrides)


def _split_list(text: str) -> tuple[str, ...]:
    return tuple(item.strip() for item in text.split(",") if item.strip())
