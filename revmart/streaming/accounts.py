"""Streaming job that tracks the latest version of each account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmart.incremental.merge import MergedTable
from revmart.marts.dimensions import VERSION_ORDER
from revmart.operators.ranking import get_latest_per_key
from revmart.sources.table import DEFAULT_BUCKETS, partition_by_hash
from revmart.streaming.runner import StreamJob


class AccountStateStream(StreamJob):
    """Maintains ``state``, the latest version of every account, including churned accounts.

    Versions are ordered by effective date rather than arrival time, so a backdated one never replaces a newer one.
    """

    source = "raw_accounts"

    def __init__(
        self, spark: SparkSession, path: str, num_buckets: int = DEFAULT_BUCKETS
    ) -> None:
        super().__init__(path)
        self.state = MergedTable(
            spark,
            f"{self.path}/state",
            _get_latest_versions,
            partition_by_hash("account_id", num_buckets),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        versions = batch_df.where("account_id IS NOT NULL").selectExpr(
            "account_id",
            "account_key",
            "account_name",
            "segment",
            "industry",
            "parent_account_id",
            "contract_currency",
            "valid_from",
            "valid_to",
            "is_current AS is_live",
        )
        self.state.append(versions, batch_id)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return get_latest_per_key(versions, ["account_id"], VERSION_ORDER)
