"""Audit the semantic model's joins for revenue that matches no dimension row or fans out across several."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.functions.money import (
    METERED_USD_SCALE,
    coalesce_zero,
    multiply_exact,
    total,
)
from revmart.marts.star import FACT_REVENUE_USD, StarSchema
from revmart.operators.frames import aggregate, create_literal_df, union_all
from revmart.semantic.model import Relationship

_FOREIGN_KEY = ["fact_name", "fact_column"]
_PRIMARY_KEY = ["dimension_name", "dimension_column"]


def audit_relationships(
    star: StarSchema, relationships: Sequence[Relationship]
) -> DataFrame:
    """Report how a plain join on each relationship affects the unfiltered fact's row count and USD revenue.

    An inner join drops ``unmatched`` rows, including those with a null key. Any join duplicates ``ambiguous`` rows,
    inflating revenue by ``overcount_usd``. The audit avoids joining individual fact rows: each fact table is scanned
    once and aggregated by each foreign key, then the totals are joined to the dimension's row count per key value.
    """
    fact_names = dict.fromkeys(rel.fact_name for rel in relationships)
    dimension_keys = dict.fromkeys(
        (rel.dimension_name, rel.dimension_column) for rel in relationships
    )
    fact_totals_df = union_all(
        _aggregate_by_foreign_key(star, fact_name, relationships)
        for fact_name in fact_names
    )
    key_counts_df = union_all(
        _count_by_primary_key(star, *dimension_key) for dimension_key in dimension_keys
    )

    join_stats_df = aggregate(
        fact_totals_df.join(key_counts_df, [*_PRIMARY_KEY, "value"], "left"),
        _FOREIGN_KEY,
        fact_rows="sum(row_count)",
        unmatched_rows="sum(row_count) FILTER (WHERE matches IS NULL)",
        ambiguous_rows="sum(row_count) FILTER (WHERE matches > 1)",
        unmatched_usd="sum(usd) FILTER (WHERE matches IS NULL)",
        overcount_usd=f"sum({multiply_exact('usd', 'matches - 1', METERED_USD_SCALE)}) FILTER (WHERE matches > 1)",
    )
    duplicate_flags_df = aggregate(
        key_counts_df, _PRIMARY_KEY, has_repeats="bool_or(matches > 1)"
    )
    schema = ", ".join(f"{column} string" for column in (*_FOREIGN_KEY, *_PRIMARY_KEY))
    relationships_df = create_literal_df(star.spark, map(asdict, relationships), schema)
    return (
        relationships_df.join(join_stats_df, _FOREIGN_KEY, "left")
        .join(duplicate_flags_df, _PRIMARY_KEY, "left")
        .selectExpr(
            *_FOREIGN_KEY,
            "dimension_name",
            *(
                f"coalesce({column}, 0) AS {column}"
                for column in ("fact_rows", "unmatched_rows", "ambiguous_rows")
            ),
            *(
                f"{coalesce_zero(column, METERED_USD_SCALE)} AS {column}"
                for column in ("unmatched_usd", "overcount_usd")
            ),
            "has_repeats IS NOT TRUE AS key_is_unique",
        )
    )


def _aggregate_by_foreign_key(
    star: StarSchema, fact_name: str, relationships: Sequence[Relationship]
) -> DataFrame:
    """Return the row count and USD revenue for each value of each foreign key in a fact table.

    Keys are cast to string only after grouping. Keys of the same type are equal if and only if their strings are.
    """
    fact_relationships = [rel for rel in relationships if rel.fact_name == fact_name]
    foreign_keys = [rel.fact_column for rel in fact_relationships]

    def build_when_clause(rel: Relationship) -> str:
        struct_fields = ", ".join(
            f"'{name}' AS {field}" for field, name in asdict(rel).items()
        )
        return f"WHEN grouping({rel.fact_column}) = 0 THEN struct({struct_fields}, string({rel.fact_column}) AS value)"

    agg_exprs = (
        f"CASE {' '.join(map(build_when_clause, fact_relationships))} END AS link",
        "count(*) AS row_count",
        f"{total(FACT_REVENUE_USD[fact_name], METERED_USD_SCALE)} AS usd",
    )
    totals_df = (
        star[fact_name]
        .groupingSets([[key] for key in foreign_keys], *foreign_keys)
        .agg(*map(F.expr, agg_exprs))
    )
    return totals_df.select("link.*", "row_count", "usd")


def _count_by_primary_key(star: StarSchema, dimension_name: str, key: str) -> DataFrame:
    key_counts_df = aggregate(
        star[dimension_name].where(f"{key} IS NOT NULL"), [key], matches="count(*)"
    )
    return key_counts_df.selectExpr(
        f"'{dimension_name}' AS dimension_name",
        f"'{key}' AS dimension_column",
        f"string({key}) AS value",
        "matches",
    )
