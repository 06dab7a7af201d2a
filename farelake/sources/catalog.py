"""Register table directories in the Spark catalog so SQL and ``spark.table`` can resolve them by name.

Each database's location is a dedicated empty directory under its tables' base directory. Dropping the database
therefore deletes no table data, and writers can use these directories to discover a table's registered names.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

from farelake.sources import files
from farelake.sources.schemas import Schema, to_ddl

_DATABASES = "_databases"


class NameConflictError(ValueError):
    """Raised when a catalog name is already in use by an unrelated database or table."""


def create_database(spark: SparkSession, base_dir: str, database: str) -> None:
    """Create a database for the tables in ``base_dir`` if it does not already exist."""
    params = {"name": database, "path": f"{base_dir}/{_DATABASES}/{database}"}
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path", params)
    if database not in find_databases(spark, base_dir):
        raise NameConflictError(
            f"The database {database} does not belong to {base_dir}."
        )


def find_databases(spark: SparkSession, base_dir: str) -> list[str]:
    """Return the databases registered for ``base_dir`` in this session's catalog."""
    locations = {
        posixpath.basename(path): path
        for path in files.glob(spark, base_dir, f"{_DATABASES}/*")
    }
    return [
        name
        for name, path in locations.items()
        if spark.catalog.databaseExists(name)
        and unquote(spark.catalog.getDatabase(name).locationUri) == unquote(path)
    ]


def get_table_schema(spark: SparkSession, name: str) -> Schema:
    """Return a catalog table's schema, or an empty schema if the table does not exist."""
    return dict(spark.table(name).dtypes) if spark.catalog.tableExists(name) else {}


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: Schema,
    partition_by: Sequence[str],
) -> None:
    """Create an external table at ``path``, or sync an existing table's schema, partitions and file listing."""
    if get_table_schema(spark, name) != schema:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        unregister_table(spark, name)
        statement = f"CREATE TABLE IDENTIFIER(:name) ({to_ddl(schema)}) USING parquet {partition_clause} LOCATION :path"
        spark.sql(statement, {"name": name, "path": path})
    if partition_by:
        spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": name})
    spark.catalog.refreshTable(name)


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog. Other table types are rejected to avoid deleting managed data."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise NameConflictError(f"{name} was not registered by this library.")
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})


def unregister_database(spark: SparkSession, database: str) -> None:
    """Drop a database and its tables from the catalog. External table files are preserved."""
    spark.sql("DROP DATABASE IF EXISTS IDENTIFIER(:name) CASCADE", {"name": database})
