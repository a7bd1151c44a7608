"""Distributed prefix sums and neighbour lookups over ordered data too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmart.operators.frames import materialize

_RANGES_PER_PARTITION = 32
_MIN_ID = -(2**63)


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    /,
    **amounts: Column,
) -> DataFrame:
    """Add one column per keyword argument with its exclusive prefix sum within each ``group_by`` group.

    Rows are range-partitioned into roughly equal sizes, regardless of group skew. Each partition computes local
    sums and adds an offset derived from the totals of the preceding partitions. The partitioning is materialized
    because its boundaries are sampled and could otherwise change on a task retry.
    """
    ranged_df = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    ranged_df = materialize(ranged_df).withColumn(
        "_part", F.struct("_range", *group_by)
    )

    def sum_preceding(amount: Column, window) -> Column:
        return F.coalesce(
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    offset_window = Window.partitionBy(
        *(f"_part.{column}" for column in group_by)
    ).orderBy("_part._range")
    local_window = Window.partitionBy("_part").orderBy(*order_by)
    totals_df = ranged_df.groupBy("_part").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets_df = totals_df.withColumns(
        {name: sum_preceding(F.col(name), offset_window) for name in amounts}
    )
    prefix_sums = {
        name: F.col(name) + sum_preceding(amount, local_window)
        for name, amount in amounts.items()
    }
    return (
        ranged_df.join(offsets_df, "_part")
        .withColumns(prefix_sums)
        .drop("_range", "_part")
    )


def with_ring_neighbour(docs_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``doc_id``, ``columns`` and a ``following`` struct with those fields for the next lower id.

    The order wraps around, so the highest id follows the lowest. Null ids sort last, and duplicate ids are ordered
    by a hash of their columns. Sampled ids split the ring into about ``_RANGES_PER_PARTITION`` ranges per shuffle
    partition, and each range gets a copy of the next range's first row. This needs one shuffle and no join.
    """
    record = F.struct("doc_id", *columns).alias("own")
    keyed_df = docs_df.select(
        record,
        F.coalesce("doc_id", F.lit(_MIN_ID)).alias("place"),
        F.xxhash64(record).alias("tie"),
    )
    bounds = _range_upper_bounds(keyed_df.select("place"))

    @F.arrow_udf("array<long>")
    def assign_ranges(sort_keys: pa.Array) -> pa.Array:
        range_ids = np.searchsorted(bounds, sort_keys.to_numpy())
        boundary_mask = bounds[range_ids] == sort_keys.to_numpy()
        return pa.array(
            [
                [i, (i + 1) % len(bounds)][: 1 + is_boundary]
                for i, is_boundary in zip(range_ids, boundary_mask)
            ]
        )

    ranged_df = keyed_df.select(
        "*", F.posexplode_outer(assign_ranges("place")).alias("borrowed", "arc")
    )
    next_record = F.lead("own").over(
        Window.partitionBy("arc").orderBy("borrowed", F.desc("place"), "tie")
    )
    return (
        ranged_df.withColumn("following", next_record)
        .where("borrowed = 0")
        .select("own.*", "following")
    )


def _range_upper_bounds(keys_df: DataFrame) -> np.ndarray:
    """Return the maximum id of each range, in ascending order."""
    row_count, max_id = keys_df.agg(F.count("*"), F.max("place")).first()
    num_ranges = _RANGES_PER_PARTITION * int(
        keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_sampled = (
        F.pmod(
            F.xxhash64("place"),
            F.lit(max(_RANGES_PER_PARTITION, row_count // num_ranges)),
        )
        == 0
    )
    bounds_df = keys_df.where(is_sampled | (F.col("place") == max_id)).distinct()
    return np.sort(bounds_df.toArrow()["place"].to_numpy())
