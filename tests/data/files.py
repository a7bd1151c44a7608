"""Helpers for writing test tables as input files. Columns missing from a row are written as null."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from revmart.sources.raw import INPUT_SCHEMAS

Tables = dict[str, list[dict]]

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}


def arrow_schema(table: str) -> pa.Schema:
    columns = (column.split() for column in INPUT_SCHEMAS[table].split(","))
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table)), path)


def write_tables(output_dir: Path, tables: Tables) -> str:
    """Write all input tables as Parquet. Any missing from ``tables`` are written empty."""
    for table in INPUT_SCHEMAS:
        write_rows(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


def write_csv_exports(output_dir: Path, tables: Tables) -> str:
    """Write the given tables with the standard library CSV writer."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        with open(
            output_dir / f"{table}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(
                file, arrow_schema(table).names, lineterminator="\n"
            )
            writer.writeheader()
            writer.writerows(rows)
    return str(output_dir)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert row tuples to dictionaries keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]
