"""Detect and handle skewed keys, which have too many rows for one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from revmart.operators.frames import aggregate, materialize

# Row limit for broadcasting a table of key hashes and a few numeric columns. Larger tables use a shuffle join.
MAX_BROADCAST_HASHES = 1_000_000
# Up to this many skewed keys are inlined in the query plan as literals, which avoids a lookup table and a join.
MAX_LISTED_KEYS = 64
# Target number of rows per task for operations that hold their rows in memory.
ROWS_PER_TASK = 1_000_000


def skew_join(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup`` so that a skewed ``join_key`` value can be split across many tasks.

    Adaptive query execution splits a skewed join partition, but only if both sides come straight from a shuffle
    and the next step does not rely on their partitioning. A lookup that was just grouped by the key breaks
    the first condition, and a downstream join or aggregation on the key breaks the second. Joining on the
    key's hash as well gives the join a partitioning of its own, which meets both. A small lookup is still
    broadcast.
    """
    condition = (
        f"{join_key} = _lookup_key AND xxhash64({join_key}) = xxhash64(_lookup_key)"
    )
    return df.join(
        lookup.withColumnRenamed(join_key, "_lookup_key"), F.expr(condition), how
    ).drop("_lookup_key")


@dataclass(frozen=True)
class SkewedKeys:
    """Statistics for a table's skewed keys, with no limit on their number.

    Attributes:
        key_hash: The SQL expression that hashes the key columns.
        sizes: The row count (``size``) and the sum of the caller's weight expression (``weight``) per
            ``_key_hash``. Collected to a list if there are at most ``MAX_LISTED_KEYS``.
        count: The number of skewed keys.
    """

    key_hash: str
    sizes: DataFrame | list[Row]
    count: int

    def largest(self) -> int:
        """Return the row count of the largest key."""
        if isinstance(self.sizes, list):
            return max(row.size for row in self.sizes)
        return self.sizes.selectExpr("max(size)").first()[0]

    def label(self, df: DataFrame, output_col: str, sql_template: str) -> DataFrame:
        """Add ``output_col``, set to the value of ``sql_template`` for skewed keys and null otherwise.

        The template may use the ``{size}`` and ``{weight}`` placeholders.
        """
        if isinstance(self.sizes, list):
            entries = ", ".join(
                f"{row['_key_hash']}L, {sql_template.format(**row.asDict())}"
                for row in self.sizes
            )
            return df.selectExpr(
                "*", f"try_element_at(map({entries}), {self.key_hash}) AS {output_col}"
            )
        labels = self.sizes.selectExpr(
            "_key_hash",
            f"{sql_template.format(size='size', weight='weight')} AS {output_col}",
        )
        if self.count <= MAX_BROADCAST_HASHES:
            labels = F.broadcast(labels)
        hashed = df.selectExpr("*", f"{self.key_hash} AS _key_hash")
        return skew_join(hashed, labels, "_key_hash").drop("_key_hash")


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], threshold: int, weight: str = "1"
) -> SkewedKeys | None:
    """Return all keys with more than ``threshold`` rows, or None if there are none.

    Keys whose hashes collide are counted together. This does not affect correctness, because callers only use
    the result to choose between equivalent execution strategies.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    key_stats = aggregate(
        df, [f"{key_hash} AS _key_hash"], size="count(*)", weight=f"sum({weight})"
    )
    skewed = key_stats.where(f"size > {threshold}")
    if (
        len(collected := skewed.orderBy("_key_hash").take(MAX_LISTED_KEYS + 1))
        <= MAX_LISTED_KEYS
    ):
        return SkewedKeys(key_hash, collected, len(collected)) if collected else None
    materialized = materialize(skewed)
    return SkewedKeys(key_hash, materialized, materialized.count())
