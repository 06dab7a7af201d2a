"""Hive-partitioned Parquet tables with declared schemas, grouped into namespaces.

Tables are path-based, so any process can access them with or without a metastore. If a namespace is registered in the
catalog, every write updates the table's catalog entry. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import dataclasses
import posixpath
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farelake.functions.columns import quoted, union_all
from farelake.session import writing_unsorted
from farelake.sources import catalog, files
from farelake.sources.literals import create_empty_df
from farelake.sources.partitions import (
    Partition,
    build_partition_filter,
    format_partition_path,
    parse_partition_path,
    collect_partitions,
)
from farelake.sources.schemas import Schema, to_ddl

# Distributes and sorts rows for writing, given the partition columns and the clustering columns.
Layout = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]

# Above this many partitions, listing their parent directories is faster than looking each one up.
_MAX_FOLDER_LOOKUPS = 32
# Internal column holding the micro-batch ID of streamed rows. It is not part of any declared schema.
_BATCH = "_batch"
_COMPLETE = "complete"
_PENDING_MARKER = "_PENDING"
_APPLIED_MARKER = "_APPLIED"


class TableNotFoundError(FileNotFoundError):
    """An input table does not exist. Treating it as empty would let a mistyped path wipe out the job's output."""


class IncompleteTableError(RuntimeError):
    """A full overwrite has started but not finished, so the table may contain partial data."""


class SchemaMismatchError(ValueError):
    """The schema of the DataFrame being written does not match the table's schema."""


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and file layout. Without a layout, rows are written with no repartitioning or sorting.

    ``may_widen`` enables schema evolution: the table retains any additional source columns.
    """

    name: str
    schema: Schema
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    layout: Layout | None = None
    max_rows_per_file: int | None = None
    may_widen: bool = False


@dataclass(frozen=True)
class Table:
    """A Parquet table defined by a storage path and a spec."""

    spark: SparkSession
    path: str
    spec: TableSpec

    def with_spec(self, **changes) -> Table:
        """Return a table at the same path with the given spec fields overridden."""
        return Table(self.spark, self.path, dataclasses.replace(self.spec, **changes))

    def widened(self, partitions: Collection[Partition] | None = None) -> Table:
        """Return the table with undeclared columns merged in from all files, or from those in ``partitions``."""
        declared_columns = {name.lower() for name in self.spec.schema}
        stored_fields = sorted(self.stored_schema(partitions).items())
        extra_fields = {
            name: dtype
            for name, dtype in stored_fields
            if name.lower() not in declared_columns
        }
        return self.with_spec(schema={**self.spec.schema, **extra_fields})

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty or partially written."""
        return (
            files.exists(self.spark, self.path)
            or self._stopped_rewrite() is not None
            or not self._is_complete()
        )

    def create(self) -> Table:
        """Create the table directory if it does not exist, and return the table."""
        files.make_dirs(self.spark, self.path)
        return self

    def has_files(self) -> bool:
        """Return whether the table directory contains anything other than markers and hidden files."""
        return bool(files.glob(self.spark, self.path, "[^_.]*"))

    def stored_schema(self, partitions: Collection[Partition] | None = None) -> Schema:
        """Return the merged Parquet schema of the table or the given partitions; empty if there are no files."""
        directories = self.folders_holding(partitions) if self.has_files() else []
        if not directories:
            return {}
        return dict(
            self.spark.read.options(mergeSchema=True, basePath=self.path)
            .parquet(*directories)
            .dtypes
        )

    def folders_holding(self, partitions: Collection[Partition] | None) -> list[str]:
        """Return the directories to scan for the given partitions, using their parents when that is cheaper."""
        if partitions is None or () in partitions:
            return [self.path]
        if len(partitions) > _MAX_FOLDER_LOOKUPS:
            return self.folders_holding({partition[:-1] for partition in partitions})
        relative_paths = sorted(
            {
                format_partition_path(self.spec.partition_by, partition)
                for partition in partitions
            }
        )
        return (
            files.glob(self.spark, self.path, "{" + ",".join(relative_paths) + "}")
            if relative_paths
            else []
        )

    def partitions(self) -> list[Partition]:
        """List the table's partitions from its directory structure."""
        directories = files.glob(
            self.spark,
            self.path,
            "/".join(f"{column}=*" for column in self.spec.partition_by),
        )
        return [
            parse_partition_path(self.spec.partition_by, directory)
            for directory in directories
        ]

    def in_partitions(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate matching rows in any of the given partitions."""
        return build_partition_filter(self.spec.partition_by, partitions)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, pruning the scan to ``partitions`` if given. Missing partitions are ignored."""
        self._require_complete()
        if not self.exists():
            raise TableNotFoundError(f"There is no table at {self.path}.")
        staging = self._stopped_rewrite()
        if staging is None:
            return self._scan(partitions)
        if not self.spec.partition_by:
            return staging._scan(partitions)
        return (
            self._scan(partitions)
            .filter(~self.in_partitions(staging.partitions()))
            .union(staging._scan(partitions))
        )

    def read_without_batch(
        self, batch_id: int, partitions: Collection[Partition]
    ) -> DataFrame:
        """Read the given partitions, excluding rows from earlier ``append_batch`` attempts for this batch."""
        rows = self.with_spec(schema={**self.spec.schema, _BATCH: "bigint"}).read(
            partitions
        )
        return rows.filter(~col(_BATCH).eqNullSafe(batch_id)).selectExpr(
            *map(quoted, self.spec.schema)
        )

    def append(self, rows: DataFrame) -> None:
        """Append the rows to the table."""
        self._prepare_change()
        self._write(rows, "append")
        self.update_catalog(rows)

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, giving exactly-once semantics across retries.

        The first attempt is a plain append. A retry rewrites the affected partitions, replacing rows with the same
        batch ID. The ID is stored in a column rather than in file names, so the table can be compacted at any time.
        """
        batch_df = rows.withColumn(_BATCH, lit(batch_id).cast("bigint"))
        attempt_marker = f"{self.path}/_batches/{batch_id}"
        if not files.exists(self.spark, attempt_marker):
            files.touch(self.spark, attempt_marker)
            self.append(batch_df)
            return
        # A killed append leaves pending output from its completed tasks. An empty append commits it to the table.
        self.append(batch_df.limit(0))
        partitions = collect_partitions(rows, self.spec.partition_by)
        table = self.widened(partitions)
        rows = union_all([table.read_without_batch(batch_id, partitions), batch_df])
        table.with_spec(schema=dict(rows.dtypes)).rewrite_partitions(rows)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table, including its schema.

        Spark deletes the old files first, so until the overwrite succeeds the table is unregistered from the catalog
        and reading or modifying it raises ``IncompleteTableError``.
        """
        files.write_text(self.spark, self._beside("_states"), "being replaced")
        for name in self._catalog_names():
            catalog.unregister_table(self.spark, name)
        self._write(rows, "overwrite", partitionOverwriteMode="static")
        if stale_staging := self._stopped_rewrite():
            files.touch(self.spark, f"{stale_staging.path}/{_APPLIED_MARKER}")
        files.write_text(self.spark, self._beside("_states"), _COMPLETE)
        self.update_catalog(rows)

    def replace_keeping_schema(self, rows: DataFrame) -> None:
        """Overwrite the whole table, or raise ``SchemaMismatchError`` if column names, order or types differ."""
        expected = list((self.stored_schema() or self.spec.schema).items())
        if rows.dtypes != expected:
            raise SchemaMismatchError(
                f"{self.path} has the columns {expected}, not {rows.dtypes}."
            )
        self.replace(rows)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[Partition] = ()
    ) -> None:
        """Dynamically overwrite the partitions present in ``rows``.

        Any partition in ``partitions`` that receives no rows is dropped. Spark commits the new files only after all
        are written, and the call is idempotent. ``rows`` must not be derived from this table unless the caller can
        rebuild a partition left incomplete by an interrupted write; use ``rewrite_partitions`` instead.
        """
        self._prepare_change()
        old_files = self._files_in(partitions)
        self._overwrite_partitions(rows)
        stale_partitions = {
            partition
            for path, partition in self._files_in(partitions).items()
            if path in old_files
        }
        for partition in stale_partitions:
            self.drop_partition(partition)
        self.update_catalog(rows)

    def rewrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite partitions with rows derived from those same partitions.

        Such a write cannot be safely retried if it is interrupted during the commit, so the rows are first staged
        next to the table. Until the commit completes, readers use the staged data and the next write
        finishes the commit.
        """
        self._prepare_change()
        staging_dir = files.ScratchDirectory(self.spark, self._beside("_rewrites"))
        staging = self._copy_at(staging_dir.path)
        staging._write(rows, "error")
        files.touch(self.spark, f"{staging.path}/{_PENDING_MARKER}")
        self._overwrite_partitions(staging._scan(None))
        staging_dir.remove(_PENDING_MARKER)
        self.update_catalog(rows)

    def finish_stopped_rewrite(self) -> None:
        """Recover an interrupted rewrite, if any, by writing its staged data to the table unchanged."""
        if staging := self._stopped_rewrite():
            self.with_spec(layout=None)._overwrite_partitions(
                staging.widened()._scan(None)
            )
            files.touch(self.spark, f"{staging.path}/{_APPLIED_MARKER}")
            self.update_catalog(self._scan(None))

    def drop_partition(self, partition: Sequence[int | str | None]) -> None:
        """Drop a partition with an empty static overwrite, since a dynamic overwrite skips partitions with no rows."""
        parent, partition_dir = posixpath.split(
            f"{self.path}/{format_partition_path(self.spec.partition_by, partition)}"
        )
        column, value = partition_dir.split("=")
        data_schema = {
            name: dtype
            for name, dtype in self.spec.schema.items()
            if name not in self.spec.partition_by
        }
        self.spark.sql(
            f"INSERT OVERWRITE {{siblings}} PARTITION ({column} = '{value}') SELECT * FROM {{nothing}}",
            siblings=self.spark.read.schema(
                to_ddl({**data_schema, column: "string"})
            ).parquet(parent),
            nothing=create_empty_df(self.spark, data_schema),
        )

    def update_catalog(self, written_df: DataFrame | None = None) -> None:
        """Sync the table's catalog entries, if any. Passing ``written_df`` avoids reading the schema from files."""
        for name in self._catalog_names():
            if not (self.exists() and self._is_complete()):
                continue
            schema = dict(create_empty_df(self.spark, self.spec.schema).dtypes)
            if self.spec.may_widen and written_df:
                schema |= {
                    **catalog.get_table_schema(self.spark, name),
                    **dict(written_df.dtypes),
                }
            elif self.spec.may_widen:
                schema |= self.widened().spec.schema
            schema.pop(_BATCH, None)
            catalog.register_table(
                self.spark, name, self.path, schema, self.spec.partition_by
            )

    def _scan(self, partitions: Collection[Partition] | None) -> DataFrame:
        directories = self.folders_holding(partitions)
        if not directories:
            return create_empty_df(self.spark, self.spec.schema)
        rows = (
            self.spark.read.schema(to_ddl(self.spec.schema))
            .option("basePath", self.path)
            .parquet(*directories)
        )
        if partitions is not None:
            rows = rows.filter(self.in_partitions(partitions))
        return rows.selectExpr(*map(quoted, self.spec.schema))

    def _files_in(self, partitions: Collection[Partition]) -> dict[str, Partition]:
        requested = set(partitions)
        input_files = self._scan(requested).inputFiles() if requested else ()
        partition_by_file = {
            path: parse_partition_path(self.spec.partition_by, path)
            for path in input_files
        }
        return {
            path: partition
            for path, partition in partition_by_file.items()
            if partition in requested
        }

    def _write(self, rows: DataFrame, mode: str, **options: str | int) -> None:
        if self.spec.layout:
            rows = self.spec.layout(rows, self.spec.partition_by, self.spec.cluster_by)
        if self.spec.max_rows_per_file:
            options["maxRecordsPerFile"] = self.spec.max_rows_per_file
        skip_sort = self.spec.partition_by and not self.spec.layout
        with writing_unsorted(rows.sparkSession) if skip_sort else nullcontext():
            rows.write.mode(mode).options(**options).partitionBy(
                *self.spec.partition_by
            ).parquet(self.path)

    def _overwrite_partitions(self, rows: DataFrame) -> None:
        self._write(rows, "overwrite", partitionOverwriteMode="dynamic")

    def _prepare_change(self) -> None:
        self._require_complete()
        self.finish_stopped_rewrite()

    def _is_complete(self) -> bool:
        return (
            files.read_text(self.spark, self._beside("_states"), default=_COMPLETE)
            == _COMPLETE
        )

    def _require_complete(self) -> None:
        if not self._is_complete():
            raise IncompleteTableError(
                f"Replacing {self.path} has not succeeded; run the job that builds it again."
            )

    def _catalog_names(self) -> list[str]:
        parent, name = posixpath.split(self.path.rstrip("/"))
        return [
            f"{database}.{name}"
            for database in catalog.find_databases(self.spark, parent)
        ]

    def _beside(self, metadata_dir: str) -> str:
        """Return a metadata path outside the table directory, so that it survives an overwrite."""
        parent, name = posixpath.split(self.path.rstrip("/"))
        return posixpath.join(parent, metadata_dir, name)

    def _stopped_rewrite(self) -> Table | None:
        for marker in files.glob(
            self.spark, self._beside("_rewrites"), f"*/{_PENDING_MARKER}"
        ):
            staging_path = marker.removesuffix(f"/{_PENDING_MARKER}")
            if not files.exists(self.spark, f"{staging_path}/{_APPLIED_MARKER}"):
                return self._copy_at(staging_path)
        return None

    def _copy_at(self, staging_path: str) -> Table:
        return Table(
            self.spark, staging_path, dataclasses.replace(self.spec, layout=None)
        )


@dataclass(frozen=True)
class Namespace:
    """A directory of tables, such as one layer of the lakehouse."""

    spark: SparkSession
    path: str

    def table(self, spec: TableSpec, name: str | None = None) -> Table:
        """Return the table for ``spec``. ``name`` defaults to the spec's name."""
        return Table(self.spark, f"{self.path}/{name or spec.name}", spec)

    def read(self, specs: Mapping[str, TableSpec]) -> dict[str, DataFrame]:
        """Read several tables into DataFrames, using the same keys as ``specs``."""
        return {name: self.table(spec).read() for name, spec in specs.items()}

    def register(self, database: str, specs: Iterable[TableSpec]) -> None:
        """Register the existing tables in ``specs`` as ``database.name``. Other tables are registered when written."""
        catalog.create_database(self.spark, self.path, database)
        for spec in specs:
            self.table(spec).update_catalog()

    @contextmanager
    def temporary_database(self, specs: Iterable[TableSpec]) -> Iterator[str]:
        """Register the tables in a temporary database, yield its name, and unregister it on exit."""
        database = f"trial_{uuid.uuid4().hex}"
        try:
            self.register(database, specs)
            yield database
        finally:
            catalog.unregister_database(self.spark, database)
