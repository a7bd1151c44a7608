"""Storage layout and Spark catalog registration for the warehouse layers."""

from __future__ import annotations

import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmart.functions.literals import text_literal
from revmart.functions.parsing import DATE
from revmart.session import get_scratch_id
from revmart.settings import Settings
from revmart.sources.files import Folder
from revmart.sources.raw import (
    REVENUE_DATE_COLUMNS,
    INPUT_SCHEMAS,
    ROLE_MAP,
    input_path,
    read_input,
)
from revmart.sources.table import (
    NULL_DATE_PARTITION,
    Partitioning,
    Table,
    partition_by_month,
)
from revmart.sources.versions import MANIFESTS, WRITE_ID, parse_write_id

RAW = "raw"
STAGING = "staging"
MARTS = "marts"
AUDIT = "audit"
POLICY = "policy"
SEMANTIC = "semantic"
VERSIONS = "versions"

# Revenue inputs use the same monthly partitions as their fact tables, so a month can be rebuilt from its own files.
INPUT_PARTITIONING = {
    name: partition_by_month(DATE.of(date_col))
    for name, date_col in REVENUE_DATE_COLUMNS.items()
}


@dataclass(frozen=True)
class View:
    """A projection and optional filter on one table, shared by DataFrame code and catalog views."""

    source: str
    columns: tuple[str, ...] = ("*",)
    condition: str | None = None

    def over(self, df: DataFrame) -> DataFrame:
        """Apply the view to a batch or streaming DataFrame."""
        return (df.where(self.condition) if self.condition else df).selectExpr(
            *self.columns
        )

    def sql(self, database: str) -> str:
        """Return the view's SQL query against its source table in ``database``."""
        query = f"SELECT {', '.join(self.columns)} FROM {database}.{self.source}"
        return f"{query} WHERE {self.condition}" if self.condition else query


class Warehouse:
    """A folder with one subfolder per layer, mirrored in the catalog as one database per layer.

    Each table version is registered as an external table in the ``VERSIONS`` database, so the catalog never owns
    the files. The table's public name is a view of the latest version. The view is swapped atomically once a version
    is complete, and every session sees the change on its next query. ``POLICY`` views do not need this swap.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._folder = Folder(spark, root)

    @cached_property
    def settings(self) -> Settings:
        """The session's business parameters."""
        return Settings.of(self.spark)

    def database(self, layer: str) -> str:
        """Return the database name for ``layer``. Scratch runs get separate names to protect an existing warehouse."""
        run_id = get_scratch_id(self.root)
        return (
            f"{self.settings.namespace}_scratch_{run_id}_{layer}"
            if run_id
            else f"{self.settings.namespace}_{layer}"
        )

    def table(
        self, layer: str, name: str, partitioning: Partitioning | None = None
    ) -> Table:
        """Return a handle to the table ``name``, which need not exist yet."""
        return Table(self.spark, f"{self.root}/{layer}/{name}", partitioning)

    def find(self, layer: str, name: str) -> Table | None:
        """Return the table ``name``, or None if it has no committed version."""
        if not self._folder.has(f"{layer}/{name}"):
            return None
        table = self.table(layer, name)
        return table if table.exists else None

    def find_input(self, name: str) -> Table | None:
        """Return the latest version of the input table ``name``, or None if it has never been loaded."""
        return self.find(_input_layer(name), name)

    def has_input(self, name: str) -> bool:
        """Return whether :meth:`read_input` would find the table."""
        return self.find_input(name) is not None or self._folder.has(
            input_path(".", name)
        )

    def read_input(self, name: str) -> DataFrame:
        """Read a loaded input table, falling back to ``<name>.parquet`` in the warehouse root."""
        table = self.find_input(name)
        return table.read() if table else read_input(self.spark, self.root, name)

    def read_months(self, name: str, months: Collection[int]) -> DataFrame:
        """Read the given ``months`` of a revenue input, using partition pruning if it has been loaded."""
        if partitioned_table := self._in_layout(name):
            return partitioned_table.read(months)
        df = self._earned_from(name, min(months, default=NULL_DATE_PARTITION))
        return df.where(F.expr(INPUT_PARTITIONING[name].expression).isin(list(months)))

    def months_from(self, name: str, start_month: int) -> set[int]:
        """Return the months from ``start_month`` onward in which a revenue input has rows."""
        if partitioned_table := self._in_layout(name):
            months = partitioned_table.partitions
        else:
            month_keys_df = self._earned_from(name, start_month).selectExpr(
                INPUT_PARTITIONING[name].expression
            )
            months = [month for (month,) in month_keys_df.distinct().collect()]
        return {month for month in months if month >= start_month}

    def store_input(self, name: str, df: DataFrame) -> Table:
        """Overwrite an input table without a shuffle: each task writes its own revenue rows to monthly partitions."""
        if name == ROLE_MAP:
            return self.store_role_map(lambda: df)
        spec = INPUT_PARTITIONING.get(name)
        return self.store(RAW, name, spec.numbered(df) if spec else df, spec)

    def store_role_map(self, build_role_map: Callable[[], DataFrame]) -> Table:
        """Overwrite the role map with ``build_role_map()``, using the current timestamp as the batch ID.

        The result must have ``role_name`` and ``region`` columns. On a commit conflict, the map is rebuilt and the
        write is retried, so an update derived from the current map never loses a concurrent change.
        """
        while True:
            table = self.table(POLICY, ROLE_MAP)
            df = build_role_map().selectExpr(
                "string(role_name) AS role_name", "string(region) AS region"
            )
            try:
                table.replace(df, time.time_ns())
            except FileExistsError:
                continue
            self.register_input(ROLE_MAP)
            return table

    def store(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partitioning: Partitioning | None = None,
    ) -> Table:
        """Overwrite a table and register the new version in the catalog."""
        table = self.table(layer, name, partitioning)
        table.replace(df)
        self.register(layer, name, table)
        return table

    def store_partitions(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partitions: Collection[int],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite ``partitions`` of a table with ``df`` and register the result in the catalog."""
        table = self.table(layer, name)
        if partitions:
            table.replace_partitions(df, partitions, batch_id)
        self.register(layer, name, table)

    def register(self, layer: str, name: str, table: Table) -> None:
        """Register the latest version of ``table`` in the catalog.

        A concurrent job, such as a load running during a publish, may commit and register a newer version. The
        version is therefore rechecked after each view swap, so the catalog is never left on a stale one.
        """
        self._enter(layer, name, table)
        while (
            latest := Table(self.spark, table.folder.path)
        ).folder.version > table.folder.version:
            self._enter(layer, name, table := latest)

    def register_input(self, name: str) -> None:
        """Register an input in the catalog, whether it is a loaded table or a plain Parquet export."""
        table = self.find_input(name)
        if table and name == ROLE_MAP:
            self.publish_policy(name, table, table.schema.names)
        elif table:
            self.register(RAW, name, table)
        else:
            location = text_literal(input_path(self._folder.uri(), name))
            self._switch(
                _input_layer(name),
                name,
                f"({INPUT_SCHEMAS[name]}) USING parquet LOCATION {location}",
            )

    def input_table(self, name: str) -> Table:
        """Return an input as a ``Table``, first loading it if it is a plain export or has the wrong partitioning."""
        return self._in_layout(name) or self.store_input(name, self.read_input(name))

    def extend_input(
        self, name: str, df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Append ``df`` to an input table."""
        table = self.input_table(name)
        table.append(df.select(*table.schema.names), batch_id)
        self.register_input(name)

    def publish_policy(self, name: str, table: Table, columns: Sequence[str]) -> None:
        """Register ``columns`` of an unpartitioned table as a ``POLICY`` view that always reads the latest version.

        Changes take effect on commit, even if the writing job then fails or uses another catalog. The view queries
        paths directly because Spark caches file listings for tables. It lists the manifests before the data, so the
        selected version is always complete, and it scans no other version.
        """
        root = table.folder.uri().replace("`", "``")
        query = f"""
            WITH latest AS (
                SELECT max_by(value, _metadata.file_name) AS manifest FROM text.`{root}/{MANIFESTS}`
                WHERE endswith(_metadata.file_name, '.json')
            )
            SELECT {', '.join(columns)} FROM parquet.`{root}`
            WHERE contains((SELECT manifest FROM latest), {WRITE_ID})"""
        self.publish_query(POLICY, name, query)

    def publish_view(
        self, layer: str, name: str, view: View, source_layer: str
    ) -> None:
        """Register ``view`` in the catalog. No data is read or copied."""
        self.publish_query(layer, name, view.sql(self.database(source_layer)))

    def publish_query(self, layer: str, name: str, query: str) -> None:
        """Register ``query`` as the view ``name``. An existing view is altered, since replacing would drop it first."""
        qualified_name = f"{self._ensure_database(layer)}.{name}"
        command = (
            "ALTER" if self.spark.catalog.tableExists(qualified_name) else "CREATE"
        )
        self.spark.sql(f"{command} VIEW {qualified_name} AS {query}")

    def _in_layout(self, name: str) -> Table | None:
        table = self.find_input(name)
        return (
            table
            if table and table.partitioning == INPUT_PARTITIONING.get(name)
            else None
        )

    def _earned_from(self, name: str, start_month: int) -> DataFrame:
        """Read a superset of the rows from ``start_month`` on. ISO dates sort as strings, enabling data skipping."""
        df, (year, month) = self.read_input(name), divmod(start_month, 100)
        return (
            df
            if start_month == NULL_DATE_PARTITION
            else df.where(f"{REVENUE_DATE_COLUMNS[name]} >= '{year:04d}-{month:02d}'")
        )

    def _enter(self, layer: str, name: str, table: Table) -> None:
        root = table.folder.uri()
        spec = table.partitioning
        part_cols = f"{WRITE_ID} string" + (f", {spec.column} int" if spec else "")
        partition_clauses = []
        for part_id, subfolders in table.partitions.items():
            partition_suffix = f", {spec.column} = {part_id}" if spec else ""
            for subfolder in subfolders:
                values = f"{WRITE_ID} = '{parse_write_id(subfolder)}'{partition_suffix}"
                partition_clauses.append(
                    f"PARTITION ({values}) LOCATION {text_literal(f'{root}/{subfolder}')}"
                )
        table_ddl = f"({table.schema.toDDL()}) USING parquet PARTITIONED BY ({part_cols}) LOCATION {text_literal(root)}"
        self._switch(
            layer, name, table_ddl, f"* EXCEPT ({WRITE_ID})", partition_clauses
        )

    def _switch(
        self,
        layer: str,
        name: str,
        table_ddl: str,
        columns: str = "*",
        partition_clauses: Sequence[str] = (),
    ) -> None:
        database = self._ensure_database(VERSIONS)
        prefix = f"{layer}_{name}__"
        old_tables = sorted(
            row.tableName
            for row in self.spark.sql(
                f"SHOW TABLES IN {database} '{prefix}*'"
            ).collect()
        )
        new_table = f"{database}.{prefix}{time.time_ns()}"
        self.spark.sql(f"CREATE TABLE {new_table} {table_ddl}")
        if partition_clauses:
            self.spark.sql(f"ALTER TABLE {new_table} ADD {' '.join(partition_clauses)}")
        self.publish_query(layer, name, f"SELECT {columns} FROM {new_table}")
        # Keep the previous version for queries still being planned. Dropping external tables deletes no files.
        for stale_table in old_tables[:-1]:
            self.spark.sql(f"DROP TABLE IF EXISTS {database}.{stale_table}")

    def _ensure_database(self, layer: str) -> str:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)}")
        return self.database(layer)


def _input_layer(name: str) -> str:
    """Return the layer that stores an input. The role map has no raw copy, which prevents stale reads."""
    return POLICY if name == ROLE_MAP else RAW
