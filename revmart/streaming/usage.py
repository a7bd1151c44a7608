"""Streaming jobs for metered usage: the usage fact table, monthly bills and attribution alerts.

Each job processes a ``usage_id`` once, no matter how late a duplicate arrives. Redelivered records are exact
copies with the same date, so deduplication only needs to scan the stored ids for the dates in the batch.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from revmart.functions.dates import month_start
from revmart.functions.money import METERED_SCALE, METERED_USD_SCALE, UNITS_SCALE, total
from revmart.incremental.merge import MergedTable, filter_new_rows, sum_combiner
from revmart.marts.facts import USAGE_LINE, price_usage, deduplicate_deliveries
from revmart.marts.star import StarSchema
from revmart.operators.frames import aggregate, materialize
from revmart.operators.history import History
from revmart.operators.skew import skew_join
from revmart.sources.table import Table, partition_by_month
from revmart.streaming.runner import StreamJob

_BY_USAGE_MONTH = partition_by_month("usage_date")


class UsageFactStream(StreamJob):
    """Appends new readings to ``fact``, producing the same result as a batch build of the usage fact table."""

    source = "raw_usage_daily"

    def __init__(self, star: StarSchema, path: str) -> None:
        super().__init__(path)
        self._star = star.with_fixed("latest_versions", "key_history")
        self.fact = Table(star.spark, f"{self.path}/fact_usage_daily", _BY_USAGE_MONTH)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.fact.append(
            self._star.fact_to_store(
                USAGE_LINE, _filter_new_readings(batch, self.fact), among=batch
            )
        )


class UsageBillingStream(StreamJob):
    """Aggregates usage into ``bills`` by account, month and currency. Late readings update their usage month."""

    source = "raw_usage_daily"

    def __init__(self, star: StarSchema, path: str) -> None:
        super().__init__(path)
        self._star = star
        bill_combiner = sum_combiner(["account_id", "month", "currency"])
        self.bills = MergedTable(
            star.spark, f"{self.path}/bills", bill_combiner, partition_by_month("month")
        )
        self.billed_ids = Table(star.spark, f"{self.path}/billed_ids", _BY_USAGE_MONTH)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_readings = materialize(
            deduplicate_deliveries(_filter_new_readings(batch, self.billed_ids))
        )
        increments = aggregate(
            price_usage(new_readings, self._star.with_spot_rate),
            ["account_id", f"{month_start('usage_date')} AS month", "currency"],
            usage_rows="count(*)",
            late_rows="count_if(created_at > last_day(usage_date))",
            units=total("units_consumed", UNITS_SCALE),
            amount=total("daily_amount", METERED_SCALE),
            amount_usd=total("daily_amount_usd", METERED_USD_SCALE),
        )
        # Write the ids last, so a replay after a failure between the two writes still treats them as new.
        self.bills.append(increments, batch_id)
        self.billed_ids.append(new_readings.selectExpr("usage_id", "usage_date"))


class AttributionStream(StreamJob):
    """Routes new readings to ``cleared`` or ``quarantine``.

    A reading is cleared if its API key was assigned to its account on the usage date. Otherwise its ``reason`` is
    the first match among ``incomplete``, ``unknown_key``, ``not_assigned`` and ``other_holder``.
    """

    source = "raw_usage_daily"

    def __init__(self, star: StarSchema, path: str) -> None:
        super().__init__(path)
        self.cleared = Table(star.spark, f"{self.path}/cleared", _BY_USAGE_MONTH)
        self.quarantine = Table(star.spark, f"{self.path}/quarantine", _BY_USAGE_MONTH)
        self._star = star

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_readings = deduplicate_deliveries(
            _filter_new_readings(batch, self.cleared, self.quarantine)
        )
        checked = materialize(
            self._tenures.attach(new_readings, "usage_date", "true AS is_cleared")
        )
        self.cleared.append(checked.where("is_cleared").drop("is_cleared"))
        self.quarantine.append(
            self._with_reason(checked.where("is_cleared IS NULL").drop("is_cleared"))
        )

    @cached_property
    def _tenures(self) -> History:
        """Assignment periods per API key and account, merged so that a reading matches at most once."""
        assignments = History.of(
            self._star["dim_api_keys"],
            ["api_key_id", "account_id"],
            "assigned_at",
            "revoked_at",
        )
        return assignments.merged().materialized()

    @cached_property
    def _assigned_periods(self) -> History:
        """Periods during which each API key was assigned to any account."""
        return self._star.key_history.merged().materialized()

    def _with_reason(self, quarantined: DataFrame) -> DataFrame:
        known_keys = (
            self._star["dim_api_keys"]
            .selectExpr("api_key_id", "true AS is_known")
            .distinct()
        )
        flagged = self._assigned_periods.attach(
            quarantined, "usage_date", "true AS is_assigned"
        )
        return skew_join(flagged, known_keys, "api_key_id").selectExpr(
            *quarantined.columns,
            """CASE WHEN api_key_id IS NULL OR account_id IS NULL OR usage_date IS NULL THEN 'incomplete'
                    WHEN is_known IS NULL THEN 'unknown_key'
                    WHEN is_assigned IS NULL THEN 'not_assigned'
                    ELSE 'other_holder' END AS reason""",
        )


def _filter_new_readings(readings: DataFrame, *tables: Table) -> DataFrame:
    return filter_new_rows(readings, ["usage_id"], *tables, day="usage_date")
