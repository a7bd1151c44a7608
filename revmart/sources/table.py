"""Versioned Parquet tables with atomic commits.

A table's folder also holds its earlier versions. Read it through ``Table`` or by its name in the catalog, never
with ``spark.read.parquet``.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from revmart.operators.frames import create_literal_df
from revmart.session import run_concurrently
from revmart.sources.versions import VersionedFolder

# Sufficient for several gigabytes of data; use about one bucket per gigabyte of expected table size.
DEFAULT_BUCKETS = 8

# An append triggers compaction of any partition with more than this many folders.
MAX_FOLDERS = 8

# The monthly partition for rows with a null date.
NULL_DATE_PARTITION = 0

_SINGLE_PARTITION = 0
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class Partitioning:
    """A partition spec that maps each row to an integer partition ID using a low-cardinality SQL ``expression``."""

    column: str
    expression: str

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add the partition column to ``rows``."""
        return rows.selectExpr("*", f"{self.expression} AS {self.column}")


def partition_by_month(date_expr: str) -> Partitioning:
    """Partition by calendar month, with IDs such as 202411. Null dates go to ``NULL_DATE_PARTITION``."""
    return Partitioning(
        "month_key",
        f"coalesce(year({date_expr}) * 100 + month({date_expr}), {NULL_DATE_PARTITION})",
    )


def month_key(day: date) -> int:
    """Return the ID of the monthly partition containing ``day``."""
    return day.year * 100 + day.month


def partition_by_hash(key: str, num_buckets: int) -> Partitioning:
    """Hash-partition by ``key`` into a fixed number of buckets."""
    return Partitioning("bucket", f"pmod(xxhash64({key}), {num_buckets})")


class Table:
    """A stored table that supports partition-level overwrites.

    Writes take an optional ``batch`` ID, which is committed atomically with the data. A restarted job can
    check ``last_batch`` to find where to resume.

    Rows are shuffled by partition unless they already have the partition column. In that case they are treated
    as already clustered, and each task writes a file for every partition it has rows for.

    Args:
        partitioning: The partition spec for a new or fully overwritten table. Partial writes keep the stored spec.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self._requested_partitioning = partitioning

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version."""
        return self.folder.is_published

    @property
    def schema(self) -> StructType:
        """The stored schema, excluding the partition column."""
        return StructType.fromJson(self.folder.manifest["schema"])

    @property
    def partitioning(self) -> Partitioning | None:
        """The stored partition spec, or the requested one if the table does not exist yet."""
        if not self.exists:
            return self._requested_partitioning
        stored_spec = self.folder.manifest["partitioning"]
        return Partitioning(**stored_spec) if stored_spec else None

    @property
    def partitions(self) -> dict[int, list[str]]:
        """The data subfolders of each partition, keyed by partition ID."""
        stored_partitions = self.folder.manifest["partitions"] if self.exists else {}
        return {
            int(part_id): list(subfolders)
            for part_id, subfolders in stored_partitions.items()
        }

    @property
    def last_batch(self) -> int | None:
        """The most recently committed batch ID, if any."""
        return self.folder.manifest["batch"] if self.exists else None

    @property
    def batches(self) -> dict[int, int | None]:
        """The batch ID of the last write to each partition, or None if that write had no ID."""
        stored_batches = self.folder.manifest.get("batches", {}) if self.exists else {}
        return {
            part_id: stored_batches.get(str(part_id)) for part_id in self.partitions
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to ``partitions``. Files in other partitions are not listed."""
        selected_folders = [
            subfolder
            for part_id, subfolders in self.partitions.items()
            if partitions is None or part_id in partitions
            for subfolder in subfolders
        ]
        return self._scan(selected_folders, self.schema)

    def read_numbered(self) -> DataFrame:
        """Read the table with its partition column, enabling partition pruning in filters and joins."""
        subfolders = [
            subfolder
            for subfolders in self.partitions.values()
            for subfolder in subfolders
        ]
        schema = self.schema.add(self.partitioning.column, "integer")
        return self._scan(subfolders, schema, basePath=self.folder.path)

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Collect the distinct partition IDs of ``rows``: at most one per month or bucket."""
        if self.partitioning is None:
            return {_SINGLE_PARTITION}
        return {
            row[0]
            for row in rows.selectExpr(self.partitioning.expression)
            .distinct()
            .collect()
        }

    def replace(self, rows: DataFrame, batch: int | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, self._requested_partitioning or self.partitioning, {}, batch)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[int], batch: int | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, leaving the files of other partitions unchanged."""
        retained = {
            part_id: folders
            for part_id, folders in self.partitions.items()
            if part_id not in partitions
        }
        self._write(rows, self.partitioning, retained, batch)

    def rewrite_partitions(
        self, transform: Callable[[DataFrame], DataFrame], partitions: Collection[int]
    ) -> None:
        """Rewrite each of ``partitions`` with ``transform``, which must preserve the schema and each row's partition.

        Each partition is rewritten from its own files, avoiding a shuffle or sort. All are committed atomically.
        """
        subfolder = self.folder.new_subfolder()
        spec = self.partitioning
        schema = self.schema
        retained = {
            part_id: folders
            for part_id, folders in self.partitions.items()
            if part_id not in partitions
        }
        written = {
            p: f"{subfolder}/{spec.column}={p}"
            for p in self.partitions
            if p not in retained
        }

        def rewrite_partition(part_id: int) -> None:
            transformed_df = transform(self.read([part_id]))
            self._require_stored(transformed_df.schema)
            transformed_df.write.parquet(
                self._path(written[part_id]), compression=_COMPRESSION
            )

        if written:
            run_concurrently(self.spark, rewrite_partition, written)
            self._publish(schema, spec, retained, written, None)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append ``rows`` to the table.

        When a partition exceeds ``MAX_FOLDERS``, its newest folders are compacted. An older folder is included
        only if it is at most twice their combined size, so small appends do not keep rewriting a large table.
        """
        self._write(rows, self.partitioning, self.partitions, batch)
        fragmented = {
            part_id: folders
            for part_id, folders in self.partitions.items()
            if len(folders) > MAX_FOLDERS
        }
        self._gather(
            {
                part_id: self._large_folders(folders)
                for part_id, folders in fragmented.items()
            }
        )

    def compact(self) -> None:
        """Compact each partition that spans multiple folders into a single folder."""
        self._gather(
            {
                part_id: []
                for part_id, subfolders in self.partitions.items()
                if len(subfolders) > 1
            }
        )

    def superseded_folders(self) -> list[str]:
        """Return older data folders not referenced by the current version, for a retention policy to expire."""
        referenced = {
            name.split("/")[0]
            for subfolders in self.partitions.values()
            for name in subfolders
        }
        return [
            self._path(name)
            for name in self.folder.earlier_subfolders()
            if name not in referenced
        ]

    def _large_folders(self, subfolders: list[str]) -> list[str]:
        sizes = [self.folder.size(name) for name in subfolders]
        num_retained = len(subfolders) - 2
        while num_retained and sizes[num_retained - 1] <= 2 * sum(sizes[num_retained:]):
            num_retained -= 1
        return subfolders[:num_retained]

    def _gather(self, retained: dict[int, list[str]]) -> None:
        """Compact each partition in ``retained``, skipping the leading folders listed for it."""
        partitions = self.partitions
        if to_compact := [
            name
            for part_id, skip in retained.items()
            for name in partitions[part_id][len(skip) :]
        ]:
            compacted_df = self._compacted(self._scan(to_compact, self.schema))
            self._write(compacted_df, self.partitioning, partitions | retained, None)

    def _compacted(self, rows: DataFrame) -> DataFrame:
        return rows

    def _path(self, subfolder: str) -> str:
        return f"{self.folder.path}/{subfolder}"

    def _scan(
        self, subfolders: Collection[str], schema: StructType, **options: str
    ) -> DataFrame:
        if not subfolders:
            return create_literal_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*map(self._path, subfolders))
        )

    def _write(
        self,
        rows: DataFrame,
        partitioning: Partitioning | None,
        retained: dict[int, list[str]],
        batch: int | None,
    ) -> None:
        schema = (
            rows.drop(partitioning.column) if partitioning else rows
        ).schema.toNullable()
        if retained:
            self._require_stored(schema)
        self._publish(
            schema, partitioning, retained, self._write_files(rows, partitioning), batch
        )

    def _require_stored(self, schema: StructType) -> None:
        if schema.simpleString() != self.schema.simpleString():
            raise ValueError(
                f"{self.folder.path} holds {self.schema.simpleString()}, not {schema.simpleString()}"
            )

    def _publish(
        self,
        schema: StructType,
        partitioning: Partitioning | None,
        retained: dict[int, list[str]],
        written: dict[int, str],
        batch: int | None,
    ) -> None:
        partitions = retained | {
            part_id: [*retained.get(part_id, []), folder]
            for part_id, folder in written.items()
        }
        batches = self.batches | dict.fromkeys(written, batch)
        self.folder.publish(
            {
                "schema": schema.jsonValue(),
                "partitioning": asdict(partitioning) if partitioning else None,
                "partitions": partitions,
                "batch": self.last_batch if batch is None else batch,
                "batches": {str(part_id): batches[part_id] for part_id in partitions},
            }
        )

    def _write_files(
        self, rows: DataFrame, partitioning: Partitioning | None
    ) -> dict[int, str]:
        subfolder = self.folder.new_subfolder()
        path = self._path(subfolder)
        if partitioning is None:
            rows.write.parquet(path, compression=_COMPRESSION)
            return {_SINGLE_PARTITION: subfolder}
        if partitioning.column not in rows.columns:
            # Rebalancing coalesces small partitions to avoid small files and splits skewed ones across tasks.
            rows = partitioning.numbered(rows).hint("rebalance", partitioning.column)
        rows.write.partitionBy(partitioning.column).parquet(
            path, compression=_COMPRESSION
        )
        prefix = f"{partitioning.column}="
        partition_folders = (
            name for name in self.folder.names(subfolder) if name.startswith(prefix)
        )
        return {
            int(name.removeprefix(prefix)): f"{subfolder}/{name}"
            for name in partition_folders
        }
