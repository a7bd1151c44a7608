"""A usage table that upserts corrections to keep one reading per API key and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmart.incremental.merge import MergedTable, filter_new_rows
from revmart.marts.facts import deduplicate_deliveries
from revmart.operators.ranking import get_latest_per_key
from revmart.sources.table import Table, partition_by_month

_KEY = ("api_key_id", "usage_date")
_HAS_KEY = "api_key_id IS NOT NULL AND usage_date IS NOT NULL"


class CorrectedUsage:
    """Stores the latest reading per API key and day by ``created_at``, breaking ties by the highest ``usage_id``.

    Attributes:
        readings: The latest readings, with the first and last load that contained each API key and day.
        quarantine: Readings with a null API key or date.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.readings = MergedTable(
            spark,
            f"{path}/readings",
            _get_latest_readings,
            partition_by_month("usage_date"),
        )
        self.quarantine = Table(spark, f"{path}/quarantine")

    def merge(self, usage: DataFrame, load_no: int) -> None:
        """Upsert a load of staged usage. Replaying a completed or interrupted load is idempotent."""
        invalid_df = deduplicate_deliveries(usage.where(f"NOT ({_HAS_KEY})"))
        self.quarantine.append(
            filter_new_rows(invalid_df, ["usage_id"], self.quarantine)
        )
        updates_df = usage.where(_HAS_KEY).selectExpr(
            *_KEY,
            f"* EXCEPT ({', '.join(_KEY)})",
            f"{load_no} AS first_load",
            f"{load_no} AS last_load",
        )
        self.readings.append(updates_df)

    def after_load(self, load_no: int) -> DataFrame:
        """Return the stored readings with the latest load's ``action`` for each: kept, inserted or updated."""
        return self.readings.read().selectExpr(
            "* EXCEPT (first_load, last_load)",
            f"""CASE WHEN last_load < {load_no} THEN 'kept'
                     WHEN first_load < {load_no} THEN 'updated'
                     ELSE 'inserted' END AS action""",
        )


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    return get_latest_per_key(
        readings,
        _KEY,
        ["created_at", "usage_id"],
        first_load="min(first_load)",
        last_load="max(last_load)",
    )
