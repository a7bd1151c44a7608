"""Partition events with a single shuffle that is reused for deduplication, all lookups and writes by month."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.functions.dates import BEFORE_MIN_DATE
from revmart.operators.frames import aggregate, materialize
from revmart.operators.history import History
from revmart.operators.skew import ROWS_PER_TASK, skew_join

# Each cell is compared with every range of its key, which is only efficient up to this many ranges per key.
MAX_RANGES_PER_KEY = 1024


@dataclass(frozen=True)
class EventPartitioner:
    """Partitions events by quarter and key hash, and co-partitions history ranges with them.

    A cell is the group of events with the same ``keys`` in one quarter. A history is joined to the much smaller
    table of cells, and each range is replicated to the partitions of the cells it overlaps. The events
    themselves are shuffled only once.

    Attributes:
        cells: One row per cell with its keys, ``_quarter``, and the ``_first_day`` and ``_last_day`` of its events.
        lanes: The number of partitions per quarter. It scales with the event count to keep partition size bounded.
        tasks: The total number of partitions.
        large_cells: The hashes of cells too large for one task. They are salted across their quarter's partitions.
    """

    keys: tuple[str, ...]
    day: str
    cells: DataFrame
    lanes: int
    tasks: int
    large_cells: tuple[int, ...]

    @classmethod
    def of(cls, events: DataFrame, keys: Sequence[str], day: str) -> EventPartitioner:
        """Build a partitioner for ``events`` from one scan of their ``keys`` and date column ``day``."""
        event_date = f"coalesce({day}, {BEFORE_MIN_DATE})"
        aggregations = {
            "_size": "count(*)",
            "_first_day": f"min({event_date})",
            "_last_day": f"max({event_date})",
        }
        cells = materialize(
            aggregate(events, [*keys, f"{_quarter(day)} AS _quarter"], **aggregations)
        )
        large_cells_expr = f"collect_list({_cell_hash(keys)}) FILTER (WHERE _size > {ROWS_PER_TASK // 2})"
        quarters = aggregate(
            cells, ["_quarter"], size="sum(_size)", large=large_cells_expr
        ).collect()
        num_quarters = max(len(quarters), 1)
        max_rows = max((quarter.size for quarter in quarters), default=0)
        partitions_per_quarter = ceil(
            max(
                max_rows / ROWS_PER_TASK,
                events.sparkSession.sparkContext.defaultParallelism / num_quarters,
            )
        )
        large_cells = tuple(
            cell_hash for quarter in quarters for cell_hash in quarter.large
        )
        return cls(
            tuple(keys),
            day,
            cells,
            partitions_per_quarter,
            partitions_per_quarter * num_quarters,
            large_cells,
        )

    @staticmethod
    def suits(history: History) -> bool:
        """Return whether every key has few enough ranges to skip the time bucketing in :meth:`History.attach`."""
        skewed_keys = history.crowded_keys()
        return skewed_keys is None or skewed_keys.largest() <= MAX_RANGES_PER_KEY

    def place(self, events: DataFrame) -> DataFrame:
        """Repartition the events given to :meth:`of`, or a subset, and add ``_task``. Duplicates are co-located."""
        subpartition = f"IF({self._is_large}, xxhash64({', '.join(events.columns)}), {_cell_hash(self.keys)})"
        with_quarter = events.selectExpr("*", f"{_quarter(self.day)} AS _quarter")
        return self._to_tasks(with_quarter, subpartition, *events.columns)

    def localized(self, history: History) -> History:
        """Wrap ``history`` for co-partitioned joins to the output of :meth:`place`. Its key must be in ``keys``."""
        return _CopartitionedHistory(
            history.rows,
            history.keys,
            history.crowded_keys,
            history.is_disjoint,
            placement=self,
        )

    def attach(
        self,
        history: History,
        events: DataFrame,
        day: str,
        *columns: str,
        how: str = "left",
    ) -> DataFrame:
        """Join like :meth:`History.attach`, without reshuffling ``events`` already partitioned by :meth:`place`."""
        (join_key,), keys = history.keys, ", ".join(self.keys)
        ranges = history.rows.selectExpr(
            join_key,
            "range_start AS _range_start",
            "range_end AS _range_end",
            f"struct({', '.join(columns)}) AS _values",
        )
        subpartitions = f"IF({self._is_large}, sequence(0L, {self.lanes - 1}L), array({_cell_hash(self.keys)}))"
        overlapping = (
            skew_join(self.cells, ranges, join_key, "inner")
            .where("_range_start <= _last_day AND _range_end >= _first_day")
            .selectExpr(
                "*",
                f"struct({keys}, _quarter) AS _cell",
                f"explode({subpartitions}) AS _lane",
            )
        )
        temp_columns = "_cell", "_range_start", "_range_end"
        copartitioned = self._to_tasks(
            overlapping, "_lane", "_values.*", *temp_columns
        ).withColumnRenamed("_task", "_range_task")
        # Struct equality is null-safe per field, so an event with one null key can still be looked up by the other.
        conditions = [
            "_task = _range_task",
            f"struct({keys}, {_quarter(self.day)} AS _quarter) = _cell",
            f"{day} >= _range_start AND {day} <= _range_end",
        ]
        joined = events.join(
            copartitioned.hint("shuffle_hash"), F.expr(" AND ".join(conditions)), how
        )
        return joined.drop("_range_task", *temp_columns)

    @property
    def _is_large(self) -> str:
        hash_literals = ", ".join(f"{cell_hash}L" for cell_hash in self.large_cells)
        return (
            f"{_cell_hash(self.keys)} IN ({hash_literals})"
            if hash_literals
            else "false"
        )

    def _to_tasks(self, rows: DataFrame, subpartition: str, *columns: str) -> DataFrame:
        partition_id = f"pmod(bigint(_quarter) * {self.lanes} + pmod({subpartition}, {self.lanes}), {self.tasks})"
        # Make the join key non-nullable, or Spark evaluates it a second time for an inferred not-null filter.
        return rows.selectExpr(
            *columns, f"coalesce(int({partition_id}), 0) AS _task"
        ).repartitionById(self.tasks, "_task")


@dataclass(frozen=True, kw_only=True)
class _CopartitionedHistory(History):
    placement: EventPartitioner

    def attach(
        self, events: DataFrame, day: str, *columns: str, how: str = "left"
    ) -> DataFrame:
        return self.placement.attach(self, events, day, *columns, how=how)


def _quarter(day: str) -> str:
    return f"coalesce(year({day}) * 4 + quarter({day}), 0)"


def _cell_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)}, _quarter)"
