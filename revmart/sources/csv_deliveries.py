"""Validate and load many small CSV files, each with its own header.

The files arrive as a table with one row per line. Lines are parsed in their input partitions, in any order, so the
work is evenly distributed even if one file contains most of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from revmart.functions.literals import text_list
from revmart.operators.frames import aggregate, materialize
from revmart.operators.skew import skew_join
from revmart.session import resolve_output_folder
from revmart.sources.csv_files import null_if_token
from revmart.sources.csv_records import fields_of
from revmart.sources.raw import RAW_TABLES, read_input
from revmart.sources.table import Table

HEADER_LINE = 1
MILESTONE_COLUMNS = tuple(RAW_TABLES["raw_services_milestones"])


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file, reporting whether it can be loaded and its first malformed line."""
    return validate_files(read_input(spark, data_dir, "csv_lines")).drop("header")


def csv_delivery_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered milestone files, all-or-nothing per file, and return all loaded records.

    Records are appended to the ``delivered_milestones`` table, skipping files that are already loaded. The
    ``rejected_files`` table lists the files that failed validation, and why.
    """
    output_root = resolve_output_folder(spark, output_dir)
    lines = read_input(spark, data_dir, "csv_lines")
    target_table = Table(spark, f"{output_root}/delivered_milestones")
    validation_results = materialize(validate_files(lines))
    pending_files = validation_results.where("accepted")
    if target_table.exists:
        pending_files = pending_files.join(
            target_table.read().select("file_name").distinct(), "file_name", "left_anti"
        )
    Table(spark, f"{output_root}/rejected_files").replace(
        validation_results.where("NOT accepted").drop("accepted")
    )
    target_table.append(read_records(lines, pending_files, MILESTONE_COLUMNS))
    return target_table.read()


def validate_files(lines: DataFrame) -> DataFrame:
    """Return one validation result per file, including its raw ``header`` line.

    A data line is malformed if its quoting is invalid or its field count differs from the header's. Without
    a well-formed header, every data line counts as malformed. Field values are not validated.
    """
    field_count_expr = f"array_size({fields_of('line')})"
    headers = aggregate(
        lines.where(f"line_no = {HEADER_LINE}"),
        ["file_name"],
        line="min_by(line, line_id)",
    )
    line_stats = aggregate(
        lines.where(f"line_no != {HEADER_LINE}"),
        ["file_name", f"{field_count_expr} AS fields"],
        lines="count(*)",
        first_line="min(line_no)",
    )
    header_stats = headers.selectExpr(
        "file_name", "line AS header", f"{field_count_expr} AS field_count"
    )
    is_malformed = "(fields = field_count) IS NOT TRUE"
    return aggregate(
        header_stats.join(line_stats, "file_name", "full"),
        ["file_name", "header", "field_count"],
        data_lines="coalesce(sum(lines), 0)",
        bad_lines=f"coalesce(sum(lines) FILTER (WHERE {is_malformed}), 0)",
        first_bad_line=f"min(first_line) FILTER (WHERE {is_malformed})",
    ).selectExpr("*", "field_count IS NOT NULL AND bad_lines = 0 AS accepted")


def read_records(
    lines: DataFrame, accepted_files: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Parse the data lines of ``accepted_files`` into string ``columns``, using each file's own header.

    Header matching ignores case and surrounding spaces. Missing columns are null, and the first occurrence
    of a duplicate header name is used.
    """
    header_names_expr = f"transform({fields_of('line')}, name -> lower(trim(name)))"
    column_positions = (
        accepted_files.selectExpr("file_name", "header AS line")
        .selectExpr("file_name", f"{header_names_expr} AS names")
        .selectExpr(
            "file_name",
            f"transform(array({text_list(columns)}), name -> int(array_position(names, name)) - 1) AS places",
        )
    )
    data_lines = skew_join(
        lines.where(f"line_no != {HEADER_LINE}"), column_positions, "file_name", "inner"
    )
    parsed_lines = data_lines.selectExpr(
        "file_name", "line_no", "places", f"{fields_of('line')} AS fields"
    )
    column_exprs = (
        f"{null_if_token(f'get(fields, places[{i}])')} AS {column}"
        for i, column in enumerate(columns)
    )
    return parsed_lines.selectExpr("file_name", "line_no", *column_exprs)
