"""Incremental merges whose cost scales with the batch size rather than the table size."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmart.functions.literals import date_literal
from revmart.operators.frames import aggregate, join_groups
from revmart.operators.skew import MAX_BROADCAST_HASHES
from revmart.sources.table import Partitioning, Table


class MergedTable(Table):
    """A merge-on-read table with one row per key. Changes are appended, then merged on read and during compaction.

    Args:
        combine: Reduces rows to one per key. Pre-aggregating subsets must not change its result, and the key
            must determine a row's partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        partitioning: Partitioning | None = None,
    ) -> None:
        super().__init__(spark, path, partitioning)
        self._combine = combine

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Merge ``df`` in and commit the ``batch`` number atomically. A replay of the last batch is skipped."""
        if batch is None or batch != self.last_batch:
            super().append(self._combine(df), batch)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return one row per key. Partitions with a single subfolder are read without a shuffle."""
        requested = self.partitions.keys() if partitions is None else set(partitions)
        fragmented = {
            partition
            for partition, subfolders in self.partitions.items()
            if len(subfolders) > 1
        } & requested
        compacted_df = self.read_unmerged(requested - fragmented)
        return (
            compacted_df.unionByName(self._combine(self.read_unmerged(fragmented)))
            if fragmented
            else compacted_df
        )

    def read_unmerged(self, partitions: Collection[int]) -> DataFrame:
        """Return the rows as appended, so that callers can filter by key before merging."""
        return super().read(partitions)

    def _compacted(self, df: DataFrame) -> DataFrame:
        return self._combine(df)


def sum_combiner(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a combiner that groups by ``keys`` and sums every other column."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sums = {
            name: f"CAST(sum({name}) AS {dtype})"
            for name, dtype in df.dtypes
            if name not in keys
        }
        return aggregate(df, keys, **sums)

    return sum_by_key


def filter_new_rows(
    df: DataFrame, keys: Sequence[str], *tables: Table, day: str | None = None
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` are not in any of the ``tables``.

    Stored keys are pre-filtered by a broadcast semi join on the batch's key hashes, which avoids shuffling all of
    them. The pre-filter is skipped if the batch has more than ``MAX_BROADCAST_HASHES`` rows.

    Args:
        day: The date column the tables are partitioned by. Rows with equal keys must have the same date.
            If given, the lookup is pruned to the dates in the batch.
    """
    if not (existing_tables := [table for table in tables if table.exists]):
        return df
    group_keys = (
        [f"{day} AS day", f"{existing_tables[0].partitioning.expression} AS partition"]
        if day
        else []
    )
    day_counts = aggregate(df, group_keys, size="count(*)").collect()
    key_hashes = df.select(F.xxhash64(*keys).alias("_key_hash"))
    for table in existing_tables:
        stored_df = table.read({row.partition for row in day_counts} if day else None)
        if day:
            dates = ", ".join(
                ["NULL", *(date_literal(row.day) for row in day_counts if row.day)]
            )
            stored_df = stored_df.where(f"{day} IN ({dates}) OR {day} IS NULL")
        if sum(row.size for row in day_counts) <= MAX_BROADCAST_HASHES:
            stored_df = stored_df.join(
                F.broadcast(key_hashes),
                F.xxhash64(*keys) == F.col("_key_hash"),
                "left_semi",
            )
        df = join_groups(df, stored_df.selectExpr(*keys), keys, "left_anti")
    return df
