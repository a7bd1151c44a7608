"""Per-key validity ranges and point-in-time joins against them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.functions.dates import (
    BEFORE_MIN_DATE,
    MIN_DATE,
    OPEN_END_DATE,
    coalesce_end_date,
)
from revmart.operators.frames import aggregate, materialize, union_all
from revmart.operators.ranking import get_latest_per_key
from revmart.operators.skew import SkewedKeys, find_skewed_keys

# A key with more ranges than this is skewed: comparing each of its events with every range is too expensive.
DENSE_RANGE_THRESHOLD = 32
# Skewed keys also join on a time bucket. Buckets wrap around each cycle, which caps replication of open-ended ranges.
CYCLE_DAYS = 2048
_MAX_SLOTS = 256
_COPIES_PER_RANGE = 2


@dataclass(frozen=True)
class History:
    """Rows that are each valid for one key from ``range_start`` to ``range_end``, inclusive.

    Create one with :meth:`of`, transform the ranges to handle any overlaps or gaps, and join them to events
    with :meth:`attach`. Every window in this class runs over one row per key and day, so its partition size
    is bounded by the number of days, regardless of how many rows a key has.

    Attributes:
        rows: The ranges, with their keys and any other columns.
        keys: The columns that identify the entity a range belongs to.
        crowded_keys: Returns the skewed keys, weighted by the days their ranges cover. The result is cached
            and shared with derived histories, so the keys are counted at most once.
        is_disjoint: Whether the ranges of a key are known not to overlap.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    crowded_keys: Callable[[], SkewedKeys | None]
    is_disjoint: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], start: str, end: str | None = None
    ) -> History:
        """Build a history from ``df``. A null end is open-ended; rows with a null key or start are dropped."""
        ranges = df.selectExpr(
            "*",
            f"{start} AS range_start",
            f"{coalesce_end_date(end) if end else OPEN_END_DATE} AS range_end",
        ).where(" AND ".join(f"{column} IS NOT NULL" for column in (*keys, start)))
        duration_days = (
            f"least(greatest(datediff(range_end, range_start), 1), {CYCLE_DAYS})"
        )
        return cls(
            ranges,
            tuple(keys),
            cache(
                lambda: find_skewed_keys(
                    ranges, keys, DENSE_RANGE_THRESHOLD, duration_days
                )
            ),
        )

    def attach(
        self, events: DataFrame, day: str, *columns: str, how: str = "left"
    ) -> DataFrame:
        """Join each event to every range of its key that contains the event's ``day``.

        The join uses the keys plus a time bucket. Non-skewed keys have a single bucket. Events of a skewed
        key are spread across buckets and compared only with nearby ranges. Events with a null key are spread
        too, as they would otherwise all land in one task. No downstream step can reuse a partitioning that
        includes the bucket, so adaptive query execution is free to split any key with a large share of the events.

        Args:
            events: Rows that have this history's key columns.
            day: The events' date column.
            columns: SQL expressions over the ranges, added to the events.
            how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        """
        start_bucket = _time_bucket_expr("range_start")
        end_bucket = _time_bucket_expr("range_end")
        buckets = f"sequence({start_bucket}, greatest({start_bucket}, least({end_bucket}, {start_bucket} + _slots - 1)))"
        temp_columns = {f"_range_{key}": key for key in self.keys} | {
            "_range_start": "range_start",
            "_range_end": "range_end",
            "_range_slots": "_slots",
            "_range_period": f"explode_outer({buckets})",
        }
        temp_exprs = (f"{expr} AS {name}" for name, expr in temp_columns.items())
        ranges = self.with_slots(self.rows).selectExpr(*columns, *temp_exprs)
        conditions = [
            *(f"{key} = _range_{key}" for key in self.keys),
            f"pmod({_time_bucket_expr(day)}, _slots) = pmod(_range_period, _range_slots)",
            f"{day} >= _range_start AND {day} <= _range_end",
        ]
        return (
            self.with_slots(events)
            .join(ranges, F.expr(" AND ".join(conditions)), how)
            .drop("_slots", *temp_columns)
        )

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add ``_slots``, the number of time buckets for each row's key.

        A skewed key gets as many buckets as possible while keeping range replication low. Keys with long,
        overlapping ranges get few buckets, which is enough: most of an event's candidate ranges match anyway.
        """
        has_null_key = " OR ".join(f"{key} IS NULL" for key in self.keys)
        default_buckets = F.expr(f"IF({has_null_key}, {_MAX_SLOTS}, 1)")
        if (skewed_keys := self.crowded_keys()) is None:
            return df.withColumn("_slots", default_buckets)
        capped_buckets = f"least({_COPIES_PER_RANGE * CYCLE_DAYS}L * {{size}} div {{weight}}, {_MAX_SLOTS})"
        labelled = skewed_keys.label(
            df, "_slots", str(_MAX_SLOTS) if self.is_disjoint else capped_buckets
        )
        return labelled.withColumn("_slots", F.coalesce("_slots", default_buckets))

    def as_of(self, tiebreak: str, *columns: str) -> History:
        """Make each row valid until the key's next row starts, ignoring its original end date.

        Among rows with the same start date, the one with the greatest ``tiebreak`` is kept. Attaching the
        result is a backward as-of join that never fans out or ranks the events.
        """
        starts = self.rows.selectExpr(*self.keys, "range_start", tiebreak, *columns)
        return self._until_next_start(
            get_latest_per_key(starts, [*self.keys, "range_start"], [tiebreak])
        )

    def resolved(self, tiebreak: str, *columns: str) -> History:
        """Resolve overlaps and fill gaps so that disjoint ranges cover each key's full timeline.

        Overlaps are resolved by latest start, then by greatest ``tiebreak``. In gaps, ``is_held`` is false
        and ``columns`` are null. A new range begins only where these values change.
        """
        day_after_end = (
            f"IF(range_end < {OPEN_END_DATE}, date_add(range_end, 1), range_start)"
        )
        boundaries = self.rows.selectExpr(
            *self.keys,
            f"explode(array({MIN_DATE}, range_start, {day_after_end})) AS range_start",
        ).distinct()
        candidates = self
        if self.crowded_keys():
            # Only one row per key and range can be selected, so deduplicate first to shrink the join for skewed keys.
            range_keys = [*self.keys, "range_start", "range_end"]
            deduped = get_latest_per_key(
                self.rows.selectExpr(*range_keys, tiebreak, *columns),
                range_keys,
                [tiebreak],
            )
            candidates = replace(self, rows=deduped)
        matches = candidates.attach(
            boundaries, "range_start", "range_start AS _since", tiebreak, *columns
        )
        latest = get_latest_per_key(
            matches, [*self.keys, "range_start"], ["_since", tiebreak]
        )

        state = f"struct({', '.join(['_since IS NOT NULL AS is_held', *columns])})"
        changes = (
            latest.selectExpr(*self.keys, "range_start", f"{state} AS _state")
            .selectExpr(
                "*",
                f"lag(_state) OVER ({_chronological_window(self.keys)}) AS _previous",
            )
            .where("_state IS DISTINCT FROM _previous")
        )
        return self._until_next_start(
            changes.selectExpr(*self.keys, "range_start", "_state.*")
        )

    def merged(self, *extra_keys: str) -> History:
        """Merge overlapping ranges per key and ``extra_keys``, so a date falls in at most one range per group."""
        group_keys = [*self.keys, *extra_keys]
        valid_ranges = self.rows.where("range_start <= range_end")
        longest_per_start = aggregate(
            valid_ranges, [*group_keys, "range_start"], range_end="max(range_end)"
        )
        window = _chronological_window(group_keys)
        prev_max_end = f"max(range_end) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        islands = longest_per_start.selectExpr(
            "*", f"IF(range_start <= {prev_max_end}, 0, 1) AS _opens_run"
        ).selectExpr("*", f"sum(_opens_run) OVER ({window}) AS _run")
        merged = aggregate(
            islands,
            [*group_keys, "_run"],
            range_start="min(range_start)",
            range_end="max(range_end)",
        )
        return replace(self, rows=merged.drop("_run"), is_disjoint=not extra_keys)

    def gaps(self, keys_df: DataFrame) -> History:
        """Return the periods not covered by any range, from ``BEFORE_MIN_DATE`` on, for each key in ``keys_df``."""
        # Add an empty sentinel range for each requested key, which sorts before its real ranges.
        sentinels = keys_df.selectExpr(
            *self.keys, f"{BEFORE_MIN_DATE} AS range_start", "true AS _is_wanted"
        )
        longest_per_start = aggregate(
            union_all(
                [self.rows.where("range_start <= range_end"), sentinels.dropna()]
            ),
            [*self.keys, "range_start"],
            range_end="max(range_end)",
            _is_wanted="bool_or(_is_wanted)",
        )
        over_clause = f"OVER ({_chronological_window(self.keys)})"
        candidate_gaps = longest_per_start.selectExpr(
            *self.keys,
            f"coalesce(date_add(max(range_end) {over_clause}, 1), range_start) AS range_start",
            f"{coalesce_end_date(f'date_sub(lead(range_start) {over_clause}, 1)')} AS range_end",
            f"bool_or(_is_wanted) {over_clause} AS _is_wanted",
        )
        gap_ranges = candidate_gaps.where(
            "_is_wanted AND range_start <= range_end"
        ).drop("_is_wanted")
        return replace(self, rows=gap_ranges, is_disjoint=True)

    def materialized(self) -> History:
        """Return this history with its ranges materialized for reuse across lookups."""
        return replace(self, rows=materialize(self.rows))

    def overlaps(self, row_id: str, inclusive: bool = False) -> DataFrame:
        """Return each pair of a key's overlapping ranges once, as structs ``a`` and ``b`` in ``row_id`` order.

        Two ranges overlap when one contains the start of the other, so a point-in-time join on start dates
        avoids a full self-join per key. Ranges that share only a boundary day overlap if ``inclusive`` is set.
        """
        range_struct = f"struct({row_id}, range_start, range_end)"
        starts = self.rows.selectExpr(
            *self.keys, "range_start", f"{range_struct} AS later"
        )
        comparison_op = "<=" if inclusive else "<"
        return (
            self.attach(
                starts, "range_start", f"{range_struct} AS earlier", how="inner"
            )
            .where(
                f"earlier.range_start < later.range_start OR earlier.{row_id} < later.{row_id}"
            )
            .where(f"later.range_start {comparison_op} earlier.range_end")
            .where(f"earlier.range_start {comparison_op} later.range_end")
            .selectExpr(
                *self.keys,
                "least(earlier, later) AS a",
                "greatest(earlier, later) AS b",
            )
        )

    def _until_next_start(self, starts: DataFrame) -> History:
        next_start = f"lead(range_start) OVER ({_chronological_window(self.keys)})"
        range_end = coalesce_end_date(f"date_sub({next_start}, 1)")
        return replace(
            self,
            rows=starts.selectExpr("*", f"{range_end} AS range_end"),
            is_disjoint=True,
        )


def _time_bucket_expr(day: str) -> str:
    return f"(unix_date({day}) div ({CYCLE_DAYS} div _slots))"


def _chronological_window(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY range_start"
