"""Exchange rate lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORTING_CURRENCY = "USD"

# The fallback SQL expression for a missing foreign exchange rate, by policy name.
MISSING_RATE_POLICIES = {
    "one": "1",
    "null": "NULL",
    "error": "raise_error(format_string('No exchange rate for %s on %s', currency, string({day})))",
}


def with_usd_rate(
    df: DataFrame, rates: DataFrame, date_col: str, on_missing: str = "one"
) -> DataFrame:
    """Add ``usd_rate`` by joining on ``currency`` and ``date_col``. The row count is preserved.

    Args:
        rates: At most one ``rate`` per ``currency`` and ``rate_date``. Any other columns are added to the result.
        on_missing: A key of ``MISSING_RATE_POLICIES``. Amounts in USD need no rate under any policy.
    """
    if on_missing not in MISSING_RATE_POLICIES:
        raise ValueError(
            f"on_missing must be one of {sorted(MISSING_RATE_POLICIES)}, not {on_missing!r}"
        )
    missing_rate = MISSING_RATE_POLICIES[on_missing].format(day=date_col)
    fallback = f"CAST(IF(currency = '{REPORTING_CURRENCY}', 1, {missing_rate}) AS decimal(1, 0))"
    lookup_df = rates.withColumnRenamed("currency", "rate_currency")
    joined_df = df.join(
        lookup_df,
        F.expr(f"currency = rate_currency AND {date_col} = rate_date"),
        "left",
    )
    usd_rate = f"coalesce(rate, {fallback})"
    return joined_df.selectExpr(
        "* EXCEPT (rate_currency, rate_date, rate)", f"{usd_rate} AS usd_rate"
    )
