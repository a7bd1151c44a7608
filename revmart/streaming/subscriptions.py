"""Streaming MRR aggregation over subscription charges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revmart.functions.money import BILLED_USD_SCALE, total
from revmart.incremental.merge import MergedTable, filter_new_rows, sum_combiner
from revmart.marts.star import StarSchema
from revmart.operators.frames import aggregate, materialize, union_all
from revmart.sources.table import Table, partition_by_month
from revmart.streaming.runner import StreamJob

_GROUP_KEYS = ("billing_month", "segment")
_MEMBER_KEYS = (*_GROUP_KEYS, "account_id")


class MrrStream(StreamJob):
    """Maintains ``totals``: USD MRR, charge count and exact distinct account count per billing date and segment.

    ``members`` stores one row per account already counted in each group. This makes the distinct count
    additive: each batch counts only the accounts not yet recorded there.
    """

    source = "raw_subscriptions"

    def __init__(self, star: StarSchema, path: str) -> None:
        super().__init__(path)
        self._star = star.with_fixed("account_timelines")
        self.totals = MergedTable(
            star.spark, f"{self.path}/totals", sum_combiner(_GROUP_KEYS)
        )
        self.members = Table(
            star.spark, f"{self.path}/members", partition_by_month("billing_month")
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        charges_df = self._star.with_segment(self._star.subscription_fact(batch_df))
        mrr_df = materialize(
            aggregate(
                charges_df,
                _MEMBER_KEYS,
                mrr_usd="sum(mrr_amount_usd)",
                charges="count(*)",
            )
        )
        accounts_df = mrr_df.where("account_id IS NOT NULL").selectExpr(*_MEMBER_KEYS)
        new_members_df = filter_new_rows(
            accounts_df, _MEMBER_KEYS, self.members, day="billing_month"
        )
        increments_df = aggregate(
            union_all([mrr_df.drop("account_id"), new_members_df]),
            _GROUP_KEYS,
            total_mrr_usd=total("mrr_usd", BILLED_USD_SCALE),
            subscription_count="sum(charges)",
            distinct_account_count="count(account_id)",
        )
        # Write members last, so a replay after a failure between the two writes still treats them as new.
        self.totals.append(increments_df, batch_id)
        self.members.append(new_members_df)
