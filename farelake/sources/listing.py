"""List a table's data files as a DataFrame."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, input_file_name, lit, replace, url_decode

from farelake.sources.literals import create_empty_df
from farelake.sources.partitions import Partition
from farelake.sources.schemas import to_ddl
from farelake.sources.tables import Table

_BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


def list_data_files(
    table: Table, partitions: Collection[Partition] | None = None
) -> DataFrame:
    """Return each data file's path, size, modification time and partition values, optionally filtered by partition."""
    schema = {
        **_BINARY_FILE_SCHEMA,
        **{column: table.spec.schema[column] for column in table.spec.partition_by},
    }
    dirs = table.folders_holding(partitions) if table.has_files() else []
    if not dirs:
        return create_empty_df(table.spark, schema).drop("content")
    files_df = table.spark.read.load(
        dirs, "binaryFile", to_ddl(schema), basePath=table.path
    ).drop("content")
    return (
        files_df
        if partitions is None
        else files_df.filter(table.in_partitions(partitions))
    )


def compute_file_statistics(table: Table, *aggregates: Column) -> DataFrame:
    """Return ``list_data_files`` with per-file aggregate columns. Aggregates are null for files with no rows."""
    # input_file_name() returns a URI. Escape literal plus signs so url_decode does not turn them into spaces.
    decoded_path = _normalize_path(url_decode(replace("path", lit("+"), lit("%2B"))))
    stats_df = (
        table.read()
        .groupBy(input_file_name().alias("path"))
        .agg(*aggregates)
        .withColumn("path", decoded_path)
    )
    return (
        list_data_files(table)
        .withColumn("path", _normalize_path(col("path")))
        .join(stats_df, "path", "left")
    )


def _normalize_path(path: Column) -> Column:
    """Normalize ``scheme:///x`` to ``scheme:/x``, since Spark uses both forms for paths without a host."""
    return replace(path, lit(":///"), lit(":/"))
