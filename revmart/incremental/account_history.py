"""SCD Type 2 account history, maintained from change events that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmart.incremental.merge import MergedTable
from revmart.operators.ranking import get_latest_per_key
from revmart.sources.table import DEFAULT_BUCKETS, partition_by_hash

# A change to any of these attributes creates a new version.
TRACKED_ATTRIBUTES = ("segment", "industry", "parent_account_id", "contract_currency")

_EVENT_KEY = ("account_id", "valid_from")
_ACCOUNT_WINDOW = "PARTITION BY account_id ORDER BY valid_from"


class AccountHistory:
    """Account versions with contiguous, non-overlapping validity ranges.

    No-op events are also stored, because a late-arriving event can precede one and turn it into a real change.

    Attributes:
        events: Events deduplicated by account and day, each with the version it starts, if any.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self.events = MergedTable(
            spark,
            f"{path}/events",
            _deduplicate_events,
            partition_by_hash("account_id", buckets),
        )

    def versions(self) -> DataFrame:
        """Return all account versions, each ending the day before the account's next version starts."""
        changes_df = self.events.read().where("opens_version")
        return changes_df.selectExpr(
            *_EVENT_KEY,
            "valid_to",
            "valid_to IS NULL AS is_current",
            *TRACKED_ATTRIBUTES,
        )

    def merge(self, events: DataFrame) -> None:
        """Merge a batch of events, closing, splitting or replacing versions of the affected accounts.

        Each event has ``account_id``, ``valid_from``, the tracked attributes and ``account_key``. The highest
        ``account_key`` breaks ties within a day. Only the histories of accounts in the batch are written. The
        merge is idempotent, so a completed or interrupted batch can be replayed safely.
        """
        events_df = events.where(
            "account_id IS NOT NULL AND valid_from IS NOT NULL"
        ).selectExpr("account_id", "valid_from", "account_key", *TRACKED_ATTRIBUTES)
        if self.events.exists:
            existing_df = self.events.read_unmerged(
                self.events.partitions_of(events_df)
            ).select(*events_df.columns)
            events_df = events_df.unionByName(
                existing_df.join(
                    events_df.select("account_id").distinct(), "account_id", "left_semi"
                )
            )
        load_no = (self.events.last_batch or 0) + 1
        history_df = _with_versions(
            get_latest_per_key(events_df, _EVENT_KEY, ["account_key"])
        )
        self.events.append(history_df.selectExpr("*", f"{load_no} AS load_no"), load_no)


def _deduplicate_events(events: DataFrame) -> DataFrame:
    return get_latest_per_key(events, _EVENT_KEY, ["load_no"])


def _with_versions(events: DataFrame) -> DataFrame:
    """Add the ``opens_version`` flag and ``valid_to`` date. Requires at most one event per account and day."""
    attributes = f"struct({', '.join(TRACKED_ATTRIBUTES)})"
    flagged_df = events.selectExpr(
        "*",
        f"lag({attributes}) OVER ({_ACCOUNT_WINDOW}) IS DISTINCT FROM {attributes} AS opens_version",
    )
    next_valid_from = f"lead(IF(opens_version, valid_from, NULL)) IGNORE NULLS OVER ({_ACCOUNT_WINDOW})"
    return flagged_df.selectExpr("*", f"date_sub({next_valid_from}, 1) AS valid_to")
