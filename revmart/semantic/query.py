"""Query the semantic model by metrics, dimensions, filters and role."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmart.marts.dimensions import DATE_ROLES
from revmart.marts.hierarchy import has_overlapping_roots
from revmart.marts.star import MART_PARTITIONING, StarSchema
from revmart.operators.frames import aggregate, union_all
from revmart.operators.ranking import get_first_n_rows
from revmart.semantic.model import (
    ACCOUNTS,
    CURRENT_ACCOUNTS,
    DIMENSIONS,
    METRICS,
    PRIMARY_KEYS,
    RELATIONSHIPS,
    ROLLUP,
    Additivity,
    Dimension,
    supports_dimension,
)
from revmart.semantic.security import SECURED_COLUMNS, RowPolicy
from revmart.sources.table import partition_by_month

# A filter is one accepted value, a list or set of them, or a function that builds a condition from the column.
Filter = Any | Collection[Any] | Callable[[Column], Column]

_ANCESTOR = Dimension(ROLLUP, "ancestor_id")
_IS_ROOT = Dimension(ROLLUP, "is_root_ancestor")


class InvalidRequest(ValueError):
    """Raised when the model does not support a request or the result would be misleading."""


@dataclass(frozen=True)
class _ResolvedRequest:
    """A request's resolved group-by dimensions, keyed by result column, and its filters."""

    groups: dict[str, Dimension]
    filters: list[tuple[Dimension, Filter]]

    def used_from(self, table: str) -> list[Dimension]:
        dimensions = [
            *self.groups.values(),
            *(dimension for dimension, _ in self.filters),
        ]
        return [
            dimension
            for dimension in dict.fromkeys(dimensions)
            if dimension.table == table
        ]

    def restrict(self, df: DataFrame, tables: Collection[str]) -> DataFrame:
        for dimension, filter_spec in self.filters:
            if dimension.table in tables:
                df = df.where(
                    _build_filter_condition(F.col(_alias(dimension)), filter_spec)
                )
        return df


def query_metrics(
    star: StarSchema,
    metrics: Sequence[str],
    by: Sequence[str] | Mapping[str, str] = (),
    where: Mapping[str, Filter] | None = None,
    *,
    role: str,
    allow_double_counting: bool = False,
) -> DataFrame:
    """Compute ``metrics`` over the fact rows visible to ``role``.

    Each fact is aggregated separately before the results are combined, which avoids fan-out between facts of
    different grain. If a fact has no rows in a group, its metrics are null. Every metric column records
    its ``additivity`` in its metadata.

    Args:
        by: Dimensions, or a mapping from result column to dimension. A dimension is named ``table.column``,
            or just ``column`` if that is unambiguous for the requested facts.
        where: One filter per dimension, combined with AND.
        allow_double_counting: Sum subtree metrics even across ancestors whose subtrees overlap. If false, a
            total over root ancestors is allowed only if no account in the hierarchy is under multiple roots.

    Raises:
        InvalidRequest: A name is unknown or ambiguous, a fact does not support a dimension, or subtree metrics
            would double count subsidiaries.
    """
    unknown_metrics = [name for name in metrics if name not in METRICS]
    if unknown_metrics or not metrics:
        raise InvalidRequest(
            f"Unknown metrics {unknown_metrics}; name at least one of {sorted(METRICS)}"
        )
    facts = list(dict.fromkeys(METRICS[name].fact for name in metrics))
    request = _ResolvedRequest(
        groups={
            column: resolve_dimension(name, facts)
            for column, name in _result_columns(by).items()
        },
        filters=[
            (resolve_dimension(name, facts), filter_spec)
            for name, filter_spec in (where or {}).items()
        ],
    )
    if len({*metrics, *request.groups}) < len(metrics) + len(request.groups):
        raise InvalidRequest(
            f"Result columns repeat among {[*request.groups, *metrics]}"
        )
    if not allow_double_counting:
        _reject_overlapping_subtrees(star, metrics, request)

    fact_aggregates = [
        _aggregate_fact(
            star,
            fact,
            [name for name in metrics if METRICS[name].fact == fact],
            request,
            role,
        )
        for fact in facts
    ]
    result = union_all(fact_aggregates)
    if len(facts) > 1:
        result = aggregate(
            result, list(request.groups), **{name: f"max({name})" for name in metrics}
        )
    metric_columns = (
        F.col(name).alias(name, metadata={"additivity": METRICS[name].additivity})
        for name in metrics
    )
    return result.select(*request.groups, *metric_columns)


def browse(
    star: StarSchema,
    dimensions: Sequence[str] | Mapping[str, str],
    *,
    role: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the distinct values of ``dimensions`` from a single table, without metrics.

    Args:
        role: Required for dimensions on a fact table. Dimension tables are unrestricted.
        limit: Preview only the first ``limit`` rows without nulls, in ascending order, numbered in ``position``.
    """
    columns = {
        column: resolve_dimension(name)
        for column, name in _result_columns(dimensions).items()
    }
    tables = {dimension.table for dimension in columns.values()}
    if len(tables) != 1:
        raise InvalidRequest(
            f"Browse the dimensions of exactly one table, not of {sorted(tables)}"
        )
    (table,) = tables
    df = (
        RowPolicy(star).secured(table, role)
        if table in SECURED_COLUMNS
        else star[table]
    )
    values = df.selectExpr(
        *(f"{dimension.column} AS {name}" for name, dimension in columns.items())
    )
    return (
        values.distinct()
        if limit is None
        else get_first_n_rows(values.dropna().distinct(), limit)
    )


def resolve_dimension(name: str, facts: Sequence[str] = ()) -> Dimension:
    """Resolve ``name`` to a unique dimension supported by all ``facts``."""
    candidates = [
        dimension
        for dimension in DIMENSIONS
        if name in (str(dimension), dimension.column)
    ]
    if not candidates:
        raise InvalidRequest(f"Unknown dimension {name!r}")
    supported = [
        dimension
        for dimension in candidates
        if all(supports_dimension(fact, dimension) for fact in facts)
    ]
    if not supported:
        raise InvalidRequest(
            f"Dimension {name!r} cannot be reached from each of {list(facts)}"
        )
    if len(supported) > 1:
        raise InvalidRequest(
            f"Dimension {name!r} is ambiguous: {', '.join(map(str, supported))}"
        )
    return supported[0]


def _aggregate_fact(
    star: StarSchema,
    fact: str,
    metrics: list[str],
    request: _ResolvedRequest,
    role: str,
) -> DataFrame:
    """Compute the metrics of one fact, joining only the tables that the request references.

    Date dimensions are small and are joined directly to the fact rows. Account tables and the row policy grow with
    the data, so they are joined after pre-aggregating by account, which removes the skew from large accounts.
    """
    join_keys = {
        table: key
        for table, key in RELATIONSHIPS[fact].items()
        if request.used_from(table)
    }
    date_tables = [table for table in join_keys if table in DATE_ROLES]
    account_tables = [table for table in join_keys if table not in DATE_ROLES]
    policy = RowPolicy(star)
    versioned = ACCOUNTS in join_keys
    secure_before_agg = policy.applies_to_readings(fact, role)
    secure_after_agg = policy.restricts(role) and not secure_before_agg

    partial_aggs = {
        name: METRICS[name].partial for name in metrics if METRICS[name].partial
    }
    with_status = any("is_active_account" in expr for expr in partial_aggs.values())
    df = (
        policy.secured(fact, role, versioned)
        if secure_before_agg
        else star.fact(fact, versioned, with_status)
    )
    df = df.selectExpr("*", *_alias_expressions(request.used_from(fact)))
    for table in date_tables:
        df = _with_calendar(
            df,
            fact,
            _select_dimension_columns(star, table, join_keys[table], request),
            join_keys[table],
        )
    df = request.restrict(df, [fact, *date_tables])

    grain = [
        *(
            _alias(dimension)
            for dimension in request.groups.values()
            if dimension.table not in account_tables
        ),
        *(join_keys[table] for table in account_tables),
        *(column for name in metrics for column in METRICS[name].grain),
        *([SECURED_COLUMNS[fact]] if secure_after_agg else []),
    ]
    agg_df = aggregate(df, list(dict.fromkeys(grain)), _rows="count(*)", **partial_aggs)

    if secure_after_agg:
        agg_df = policy.apply(agg_df, role, SECURED_COLUMNS[fact])
    for table in account_tables:
        agg_df = agg_df.join(
            _select_dimension_columns(star, table, join_keys[table], request),
            join_keys[table],
            "left",
        )
    return aggregate(
        request.restrict(agg_df, account_tables),
        [
            f"{_alias(dimension)} AS {column}"
            for column, dimension in request.groups.items()
        ],
        **{name: METRICS[name].final.format(name) for name in metrics},
    )


def _with_calendar(
    df: DataFrame, fact: str, calendar: DataFrame, date_column: str
) -> DataFrame:
    """Broadcast join a date dimension on ``date_column``. It has only one row per day of the configured range.

    If the fact is partitioned by the month of that column, the partition column is added to the join keys.
    A filter on the date dimension then lets Spark prune the partitions of all other months.
    """
    join_keys = [date_column]
    partitioning = MART_PARTITIONING[fact]
    if (
        partitioning == partition_by_month(date_column)
        and partitioning.column in df.columns
    ):
        calendar = calendar.selectExpr(
            "*", f"{partitioning.expression} AS {partitioning.column}"
        )
        join_keys.append(partitioning.column)
    return df.join(F.broadcast(calendar), join_keys, "left")


def _select_dimension_columns(
    star: StarSchema, table: str, foreign_key: str, request: _ResolvedRequest
) -> DataFrame:
    """Select the requested columns of a dimension table, aliasing its primary key to ``foreign_key``."""
    dimensions = request.used_from(table)
    if table == CURRENT_ACCOUNTS:
        df = star.current_accounts(*(dimension.column for dimension in dimensions))
    else:
        df = star[table]
    return df.selectExpr(
        f"{PRIMARY_KEYS[table]} AS {foreign_key}", *_alias_expressions(dimensions)
    )


def _reject_overlapping_subtrees(
    star: StarSchema, metrics: Sequence[str], request: _ResolvedRequest
) -> None:
    subtree_metrics = [
        name for name in metrics if METRICS[name].additivity is Additivity.NON_ADDITIVE
    ]
    if not subtree_metrics or _ANCESTOR in request.groups.values():
        return
    value_filters = [
        (dim, _normalize_filter_values(values))
        for dim, values in request.filters
        if not callable(values)
    ]
    if any(dim == _ANCESTOR and len(values) == 1 for dim, values in value_filters):
        return
    if (_IS_ROOT, [True]) not in value_filters:
        raise InvalidRequest(
            f"{subtree_metrics} would count subsidiaries once per ancestor. Group by ancestor_id, filter to one"
            " ancestor or to is_root_ancestor, or pass allow_double_counting=True."
        )
    if has_overlapping_roots(star["dim_account_hierarchy"]):
        raise InvalidRequest(
            f"{subtree_metrics} would count listed orphans with a live parent under two roots. Correct those that"
            " check_unknown_ancestor lists, group by ancestor_id, or pass allow_double_counting=True."
        )


def _result_columns(dimensions: Sequence[str] | Mapping[str, str]) -> Mapping[str, str]:
    if isinstance(dimensions, Mapping):
        if not all(column.isidentifier() for column in dimensions):
            raise InvalidRequest(
                f"Result columns must be plain names: {list(dimensions)}"
            )
        return dimensions
    return {name.replace(".", "_"): name for name in dimensions}


def _normalize_filter_values(filter_spec: Filter) -> list:
    return (
        list(filter_spec)
        if isinstance(filter_spec, list | tuple | set | frozenset)
        else [filter_spec]
    )


def _build_filter_condition(column: Column, filter_spec: Filter) -> Column:
    if callable(filter_spec):
        return filter_spec(column)
    values = _normalize_filter_values(filter_spec)
    condition = column.isin([value for value in values if value is not None])
    return condition | column.isNull() if None in values else condition


def _alias(dimension: Dimension) -> str:
    return f"{dimension.table}__{dimension.column}"


def _alias_expressions(dimensions: Sequence[Dimension]) -> list[str]:
    return [f"{dimension.column} AS {_alias(dimension)}" for dimension in dimensions]
