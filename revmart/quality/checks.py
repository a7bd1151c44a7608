"""Declarative checks on the columns of a table, all evaluated in one pass over it."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import StrEnum
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from revmart.functions.literals import text_list
from revmart.operators.bitmaps import bit_of, flag_possible_members
from revmart.operators.frames import aggregate, create_literal_df, union_all
from revmart.operators.skew import ROWS_PER_TASK

CHECK_COLUMNS = ("table_name", "check_name", "column_names")


class CheckType(StrEnum):
    """The constraint a check tests, which determines what counts as one failure."""

    NOT_NULL = "not_null"  # a row with a null
    UNIQUE = "unique"  # a non-null value that occurs more than once
    ACCEPTED_VALUES = "accepted_values"  # a distinct non-null value outside the list
    UNIQUE_COMBINATION = (
        "unique_combination"  # a duplicated combination, using null-safe equality
    )


@dataclass(frozen=True)
class Check:
    """A data quality constraint on one or more ``columns``."""

    kind: CheckType
    columns: tuple[str, ...]
    accepted: tuple[str, ...] = ()

    @property
    def column_names(self) -> str:
        """The comma-separated column names shown in reports."""
        return ",".join(self.columns)

    @property
    def suspects(self) -> str:
        """The SQL predicate that selects rows that may violate this check."""
        column = self.columns[0]
        return {
            CheckType.NOT_NULL: f"{column} IS NULL",
            CheckType.UNIQUE: f"{column} IS NOT NULL",
            CheckType.ACCEPTED_VALUES: f"{column} NOT IN ({text_list(self.accepted)})",
            CheckType.UNIQUE_COMBINATION: "true",
        }[self.kind]

    @property
    def tolerated_rows(self) -> int:
        """The maximum number of candidate rows that can have the same values without failing the check."""
        return 1 if self.kind in (CheckType.UNIQUE, CheckType.UNIQUE_COMBINATION) else 0


def build_checks(
    *,
    row_id: str | None = None,
    grain: Sequence[str] = (),
    required: Sequence[str] = (),
    **accepted_values: Sequence[str],
) -> tuple[Check, ...]:
    """Build the checks for one table.

    Args:
        row_id: A column that must be unique and non-null.
        grain: Columns that must be unique in combination and individually non-null.
        required: Additional columns that must be non-null.
        accepted_values: The accepted values per column. Null passes unless the column is also required.
    """
    id_columns = [row_id] if row_id else []
    return (
        *(
            Check(CheckType.NOT_NULL, (column,))
            for column in (*id_columns, *grain, *required)
        ),
        *(Check(CheckType.UNIQUE, (column,)) for column in id_columns),
        *(
            Check(CheckType.ACCEPTED_VALUES, (column,), tuple(values))
            for column, values in accepted_values.items()
        ),
        *([Check(CheckType.UNIQUE_COMBINATION, tuple(grain))] if grain else []),
    )


def find_violations(
    table: str,
    rows: DataFrame,
    checks: Sequence[Check],
    keep_rows: bool = False,
    size: int = 0,
    daily: bool = False,
) -> DataFrame:
    """Find all violations of ``checks`` in ``rows``, using one scan and one shuffle of the candidate rows.

    Each row is tagged with the checks that it could fail, and rows are then counted per check and value. Rows
    that pass the not-null and accepted-values checks are not shuffled for those checks.

    Args:
        size: The approximate number of ``rows``. Scales the partition count for uniqueness checks so that rows
            per task stay constant, regardless of table and file size.
        daily: Whether the unique combinations end with a date column and each key has rows on many days. An extra
            scan then finds the spans that may contain duplicate days, and only their rows are candidates.

    Returns:
        The ``CHECK_COLUMNS``; ``offender``, the checked values as an array of strings; ``row_count``, the number
        of rows with those values; and the resulting number of ``failures``. With ``keep_rows``, ``offender``
        contains the whole row as JSON for not-null checks.
    """
    flagged = rows
    predicates = {check_id: check.suspects for check_id, check in enumerate(checks, 1)}
    for check_id, check in enumerate(checks, 1):
        if daily and check.kind is CheckType.UNIQUE_COMBINATION:
            predicates[check_id] = f"_may_repeat_{check_id}"
            span_hash, candidate_spans = _find_spans_with_duplicates(
                rows, check.columns
            )
            flagged = flag_possible_members(
                flagged, span_hash, candidate_spans, predicates[check_id]
            )
    tags = ", ".join(
        f"IF({predicate}, {check_id}, NULL)"
        for check_id, predicate in predicates.items()
    )
    tagged = flagged.selectExpr("*", f"explode(array({tags})) AS _check").where(
        "_check IS NOT NULL"
    )

    row_json = (
        f"to_json(struct({', '.join(rows.columns)}), map('ignoreNullFields', 'false'))"
    )
    checked_values = f"array({row_json if keep_rows else 'string(NULL)'})"
    for check_id, check in enumerate(checks, 1):
        if check.kind is not CheckType.NOT_NULL:
            values = ", ".join(f"string({column})" for column in check.columns)
            checked_values = (
                f"IF(_check = {check_id}, array({values}), {checked_values})"
            )

    max_allowed = f"element_at(array({', '.join(str(check.tolerated_rows) for check in checks)}), _check)"
    num_partitions = ceil(
        size * sum(check.tolerated_rows for check in checks) / ROWS_PER_TASK
    )
    return (
        _count_violation_candidates(
            tagged.selectExpr("_check", f"{checked_values} AS offender"),
            max_allowed,
            num_partitions,
        )
        .where(f"row_count > {max_allowed}")
        .selectExpr(
            f"'{table}' AS table_name",
            f"elt(_check, {text_list(check.kind for check in checks)}) AS check_name",
            f"elt(_check, {text_list(check.column_names for check in checks)}) AS column_names",
            "offender",
            "row_count",
        )
        .selectExpr(
            "*", f"IF(check_name = '{CheckType.NOT_NULL}', row_count, 1) AS failures"
        )
    )


def build_scorecard(
    spark: SparkSession, declared: Iterable[tuple[str, str, str]], offenders: DataFrame
) -> DataFrame:
    """Return one row per ``declared`` check, including passing ones, with its total ``failures`` in ``offenders``."""
    check_records = [dict(zip(CHECK_COLUMNS, check, strict=True)) for check in declared]
    all_checks = create_literal_df(
        spark, check_records, ", ".join(f"{column} string" for column in CHECK_COLUMNS)
    )
    counts = aggregate(
        union_all([all_checks, offenders]),
        CHECK_COLUMNS,
        failures="coalesce(sum(failures), 0)",
    )
    return counts.selectExpr("*", "failures = 0 AS passed")


def _find_spans_with_duplicates(
    rows: DataFrame, grain: Sequence[str]
) -> tuple[str, DataFrame]:
    """Return the SQL that hashes a row's key and 64-day span, and the hashes with more rows than distinct days."""
    *keys, date_col = grain
    epoch_day = f"unix_date({date_col})"
    span_hash = f"xxhash64({', '.join([*keys, f'shiftright({epoch_day}, 6)'])})"
    spans = aggregate(
        rows,
        [f"{span_hash} AS span"],
        size="count(*)",
        days=f"bit_count(bit_or({bit_of(epoch_day)}))",
    )
    return span_hash, spans.where("size > coalesce(days, 0)").select("span")


def _count_violation_candidates(
    candidates: DataFrame, max_allowed: str, num_partitions: int
) -> DataFrame:
    """Return the ``row_count`` per check and value. Groups with at most ``max_allowed`` rows may be omitted.

    Partial aggregation of mostly unique values saves nothing and makes each scan task hold all its values in memory,
    so they are repartitioned first when ``num_partitions`` exceeds one. Nulls and unaccepted values can repeat without
    bound, so they are salted with the input partition ID to avoid skew, and their counts are summed afterwards.
    """
    group_keys = candidates.columns
    if num_partitions <= 1:
        return aggregate(candidates, group_keys, row_count="count(*)")
    needs_salt = f"{max_allowed} = 0 OR exists(offender, value -> value IS NULL)"
    salted = candidates.selectExpr(
        "*", f"IF({needs_salt}, spark_partition_id(), NULL) AS _part"
    )
    repartitioned = salted.repartition(
        max(num_partitions, candidates.sparkSession.sparkContext.defaultParallelism),
        *salted.columns,
    )
    counts = aggregate(repartitioned, salted.columns, row_count="count(*)")
    return aggregate(
        counts.where(f"_part IS NOT NULL OR row_count > {max_allowed}"),
        group_keys,
        row_count="sum(row_count)",
    )
