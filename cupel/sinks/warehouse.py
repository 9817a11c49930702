"""File-based catalog tables that never expose a partial overwrite to readers.

Overwriting a Parquet table deletes its files before the new ones exist, so every table here alternates
between two directories, ``<table>.a`` and ``<table>.b``. New rows are staged in the inactive one, and the
catalog entry is pointed at it once the write has finished. A failed write is never visible, a table can be
rebuilt from itself, and running queries keep their files until the next overwrite.

The catalog switches one table at a time. A table that is partitioned or changes its schema is briefly
missing from the catalog between a drop and a rename.
"""

import copy
import json
import logging
import time
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.errors import SchemaChangeError, UnsupportedStorageError
from cupel.filesystem import list_folder, read_text_file, write_text_file
from cupel.sinks.scratch import Scratch

log = logging.getLogger(__name__)

# Built-in Spark formats that support every column type. Formats with a transaction log manage their own directories.
FILE_FORMATS = ("parquet", "orc", "json")
SESSION_CATALOG = "spark_catalog"

_PUBLISH_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning and bucketing specification."""

    partition_by: str | None = None
    bucket_by: list[str] = field(default_factory=list)
    buckets: int = 0


DEFAULT_LAYOUT = TableLayout()


@dataclass(frozen=True)
class Written:
    """Metadata for a write to a table's directory. The row count is observed during the write."""

    table: str
    folder: str
    schema: StructType
    layout: TableLayout
    row_count: int


class Warehouse:
    """Manages a job's tables in a catalog schema, which is created at ``location`` if it does not exist.

    Jobs refer to tables by logical name, such as ``silver``. ``table_names`` maps a logical name to a
    physical one, which may be ``schema.table`` to keep each layer in its own schema. Formats and catalogs
    that do not store plain files are rejected before anything is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        *,
        catalog: str = SESSION_CATALOG,
        location: str | None = None,
        table_format: str = "parquet",
        table_names: Mapping[str, str] | None = None,
    ):
        if catalog != SESSION_CATALOG:
            raise UnsupportedStorageError(
                f"tables can be kept only in the catalog {SESSION_CATALOG}, not in {catalog}"
            )
        self.spark = spark
        self.catalog = catalog
        self.schema = schema
        self.table_format = _normalize_file_format(table_format)
        self._is_trial = False
        self._table_names = dict(table_names or {})
        namespace = _quote_identifier(catalog, schema)
        schema_exists = spark.catalog.databaseExists(namespace)
        if not schema_exists:
            location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace} {location_clause}")
        self.location = spark.catalog.getDatabase(namespace).locationUri
        if not schema_exists:
            self._register_stored_tables()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty temporary warehouse for a trial run.

        Its schema is dropped from the catalog when a ``with`` block exits. Its files remain until the
        application exits, so that DataFrames read from it can still be evaluated.
        """
        warehouse = cls(
            spark, f"trial_{uuid.uuid4().hex}", location=Scratch(spark).folder
        )
        warehouse._is_trial = True
        return warehouse

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if self._is_trial:
            # Dropping a schema also deletes its directory, so repoint it first to preserve the files.
            namespace = _quote_identifier(self.catalog, self.schema)
            self.spark.sql(
                f"ALTER SCHEMA {namespace} SET LOCATION {_quote_literal(self.side_folder('schema', 'dropped'))}"
            )
            self.spark.sql(f"DROP SCHEMA {namespace} CASCADE")

    def with_table_names(self, **table_names: str) -> Self:
        """Return a copy of this warehouse with the given table name overrides."""
        warehouse = copy.copy(self)
        warehouse._table_names = self._table_names | table_names
        return warehouse

    def with_format(self, table_format: str) -> Self:
        """Return a copy of this warehouse that writes tables in the given file format."""
        warehouse = copy.copy(self)
        warehouse.table_format = _normalize_file_format(table_format)
        return warehouse

    def name_of(self, table: str) -> str:
        """Resolve a logical table name to its physical name."""
        return self._table_names.get(table, table)

    def qualified(self, table: str) -> str:
        """Return the table's quoted ``catalog.schema.name``."""
        return _quote_identifier(self.catalog, *self._schema_and_name(table))

    def side_folder(self, kind: str, name: str) -> str:
        """Return the directory for a non-table artifact, such as a model or a streaming checkpoint."""
        return f"{self.location}/{kind}.d/{name}"

    @contextmanager
    def as_current(self) -> Iterator[None]:
        """Resolve unqualified table names against this schema within the ``with`` block."""
        catalog = self.spark.catalog
        previous_catalog = catalog.currentCatalog()
        previous_schema = catalog.currentDatabase()
        catalog.setCurrentCatalog(self.catalog)
        catalog.setCurrentDatabase(_quote_identifier(self.schema))
        try:
            yield
        finally:
            catalog.setCurrentCatalog(previous_catalog)
            catalog.setCurrentDatabase(previous_schema)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def read_files(self, table: str) -> DataFrame:
        """Read the table's current files directly, avoiding later partition lookups in the catalog."""
        metadata = self._description(table)
        return self.spark.read.load(
            metadata["location"], metadata["provider"], self.read(table).schema
        )

    def layout_of(self, table: str) -> TableLayout:
        """Return the table's layout, or the default layout if the table does not exist."""
        return (
            _parse_layout(self._description(table))
            if self.exists(table)
            else DEFAULT_LAYOUT
        )

    def format_of(self, table: str) -> str:
        """Return the table's file format as reported by the catalog."""
        return self._description(table)["provider"].lower()

    def row_counts(self, tables: Sequence[str]) -> dict[str, int | None]:
        """Return each table's row count, or None if it is missing, using one job that reads no columns."""
        counts = {table: 0 if self.exists(table) else None for table in tables}
        table_dfs = [
            self.read(table).select(F.lit(table).alias("table"))
            for table in tables
            if counts[table] == 0
        ]
        if table_dfs:
            counts.update(
                reduce(DataFrame.union, table_dfs).groupBy("table").count().collect()
            )
        return counts

    def replace(
        self,
        table: str,
        rows: DataFrame,
        *,
        layout: TableLayout = DEFAULT_LAYOUT,
        keep_schema: bool = False,
    ) -> Written:
        """Overwrite the table, allowing schema changes unless ``keep_schema`` is set."""
        return self.publish(
            self.stage(table, rows, layout=layout, keep_schema=keep_schema)
        )

    def store(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.replace(table, rows)
        return self.read(table)

    def stage(
        self,
        table: str,
        rows: DataFrame,
        *,
        layout: TableLayout = DEFAULT_LAYOUT,
        keep_schema: bool = False,
    ) -> Written:
        """Write rows to the table's inactive directory. Readers do not see them until :meth:`publish`."""
        table_exists = self.exists(table)
        if table_exists and keep_schema:
            rows = _align_to_stored_schema(table, rows, self.read(table))
        is_a_active = table_exists and self._description(table)["location"].endswith(
            ".a"
        )
        staging_dir = (
            f"{self.location}/{self.name_of(table)}.{'b' if is_a_active else 'a'}"
        )
        if layout.buckets:
            # Use one task per bucket. This adds no shuffle if the rows are already partitioned that way.
            rows = rows.repartition(layout.buckets, *layout.bucket_by)
        observation = Observation()
        self._write(
            rows.observe(observation, F.count("*").alias("rows")), staging_dir, layout
        )
        return Written(table, staging_dir, rows.schema, layout, observation.get["rows"])

    def read_staged(self, staged: Written) -> DataFrame:
        """Read the staged rows that :meth:`publish` would make visible."""
        return self.spark.read.load(staged.folder, self.table_format, staged.schema)

    def publish(self, staged: Written) -> Written:
        """Point the table's catalog entry at its staged files."""
        marker = {
            "at": time.time(),
            "format": self.table_format,
            "schema": staged.schema.jsonValue(),
            "layout": asdict(staged.layout),
        }
        write_text_file(
            self.spark, f"{staged.folder}/{_PUBLISH_MARKER}", json.dumps(marker)
        )
        self.register(staged.table, staged.folder, staged.schema, staged.layout)
        log.info(
            "%s: %d rows, %s",
            self.qualified(staged.table),
            staged.row_count,
            staged.schema.simpleString(),
        )
        return staged

    def clear_earlier_copy(self, table: str) -> None:
        """Purge the table's previous version by overwriting the inactive directory with no rows."""
        self.stage(table, self.read(table).filter(F.lit(False)))

    def register(
        self,
        table: str,
        path: str,
        schema: StructType,
        layout: TableLayout = DEFAULT_LAYOUT,
    ) -> None:
        """Register the files at ``path`` as an external table, without copying them."""
        if not self.exists(table):
            self._create(table, path, schema, layout)
        elif not layout.partition_by and self._is_declared_as(table, schema, layout):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} SET LOCATION {_quote_literal(path)}"
            )
        else:
            temp_table = f"{self.name_of(table)}_{uuid.uuid4().hex}"
            self._create(temp_table, path, schema, layout)
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")
            target_name = _quote_identifier(*self._schema_and_name(table))
            self.spark.sql(
                f"ALTER TABLE {self.qualified(temp_table)} RENAME TO {target_name}"
            )

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to the table, creating it if it does not exist."""
        if self.exists(table):
            self._insert(
                table,
                _align_to_stored_schema(table, rows, self.read(table)),
                overwrite=False,
            )
        else:
            self.replace(table, rows)

    def replace_partitions(
        self, table: str, rows: DataFrame, partition_col: str, values: Collection
    ) -> None:
        """Overwrite the partitions present in ``rows``, creating the table if it does not exist.

        Partitions listed in ``values`` are truncated if ``rows`` has no data for them. Spark commits the
        new files only after all tasks have succeeded, so ``rows`` may read from the table itself.
        """
        if not self.exists(table):
            self.replace(table, rows, layout=TableLayout(partition_col))
            return
        if self.layout_of(table).partition_by != partition_col:
            raise SchemaChangeError(
                f"table {table} is not partitioned by {partition_col}"
            )
        rows = _align_to_stored_schema(table, rows, self.read(table))
        observation = Observation()
        self._insert(
            table,
            rows.observe(observation, F.collect_set(partition_col).alias("values")),
            overwrite=True,
        )
        for value in set(values) - set(observation.get["values"]):
            empty_query = (
                f"SELECT {', '.join(['NULL'] * (len(rows.columns) - 1))} WHERE false"
            )
            partition_spec = (
                f"{_quote_identifier(partition_col)} = {_quote_literal(str(value))}"
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.qualified(table)} PARTITION ({partition_spec}) {empty_query}"
            )

    def _write(self, rows: DataFrame, path: str, layout: TableLayout) -> None:
        writer = rows.write.format(self.table_format).mode("overwrite")
        writer = writer.options(path=path, partitionOverwriteMode="static")
        if layout.partition_by:
            writer = writer.partitionBy(layout.partition_by)
        if not layout.buckets:
            writer.save()
            return
        # Bucketed writes require saveAsTable. The staging table is external, so dropping it keeps the files.
        staging_table = self.qualified(f"staging_{uuid.uuid4().hex}")
        writer.bucketBy(layout.buckets, *layout.bucket_by).saveAsTable(staging_table)
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _insert(self, table: str, rows: DataFrame, overwrite: bool) -> None:
        """Insert rows and refresh both sessions, since a micro-batch has its own session and file listing cache."""
        qualified_name = self.qualified(table)
        rows.sparkSession.catalog.refreshTable(qualified_name)
        rows.write.insertInto(qualified_name, overwrite)
        self.spark.catalog.refreshTable(qualified_name)

    def _create(
        self, table: str, path: str, schema: StructType, layout: TableLayout
    ) -> None:
        schema_name, _ = self._schema_and_name(table)
        if schema_name != self.schema:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.catalog, schema_name)}"
            )
        clauses = [
            f"USING {self.table_format} OPTIONS (partitionOverwriteMode 'dynamic') LOCATION {_quote_literal(path)}"
        ]
        if layout.partition_by:
            clauses.append(f"PARTITIONED BY ({_quote_identifier(layout.partition_by)})")
        if layout.buckets:
            bucket_columns = ", ".join(map(_quote_identifier, layout.bucket_by))
            clauses.append(
                f"CLUSTERED BY ({bucket_columns}) INTO {layout.buckets} BUCKETS"
            )
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({schema.toNullable().toDDL()}) {' '.join(clauses)}"
        )
        if layout.partition_by:
            self.spark.catalog.recoverPartitions(self.qualified(table))

    def _schema_and_name(self, table: str) -> tuple[str, str]:
        schema, _, name = self.name_of(table).rpartition(".")
        return schema or self.schema, name

    def _is_declared_as(
        self, table: str, schema: StructType, layout: TableLayout
    ) -> bool:
        metadata = self._description(table)
        return (
            metadata["provider"] == self.table_format
            and _parse_layout(metadata) == layout
            and self.read(table).dtypes
            == [(column.name, column.dataType.simpleString()) for column in schema]
        )

    def _description(self, table: str) -> dict:
        [(metadata_json,)] = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(table)} AS JSON"
        ).collect()
        return json.loads(metadata_json)

    def _register_stored_tables(self) -> None:
        """Re-register tables published by an earlier process, as the catalog does not persist without a metastore."""
        markers = {
            folder: json.loads(marker_json)
            for folder in list_folder(self.spark, self.location)
            if (
                marker_json := read_text_file(
                    self.spark, f"{self.location}/{folder}/{_PUBLISH_MARKER}"
                )
            )
        }
        oldest_first = sorted(markers, key=lambda folder: markers[folder]["at"])
        for table, folder in {
            folder.rpartition(".")[0]: folder for folder in oldest_first
        }.items():
            marker = markers[folder]
            self.with_format(marker["format"]).register(
                table,
                f"{self.location}/{folder}",
                StructType.fromJson(marker["schema"]),
                TableLayout(**marker["layout"]),
            )


def _normalize_file_format(name: str) -> str:
    if name.lower() not in FILE_FORMATS:
        raise UnsupportedStorageError(
            f"the table format {name} is not available; use one of {', '.join(FILE_FORMATS)}"
        )
    return name.lower()


def _parse_layout(metadata: dict) -> TableLayout:
    partition_by = next(iter(metadata.get("partition_columns", [])), None)
    return TableLayout(
        partition_by, metadata.get("bucket_columns", []), metadata.get("num_buckets", 0)
    )


def _align_to_stored_schema(
    table: str, rows: DataFrame, stored_df: DataFrame
) -> DataFrame:
    added = set(rows.dtypes) - set(stored_df.dtypes)
    missing = set(stored_df.dtypes) - set(rows.dtypes)
    if added or missing:
        raise SchemaChangeError(
            f"the write to {table} would add {sorted(added)} and lose {sorted(missing)}"
        )
    return rows.select(stored_df.columns)


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
