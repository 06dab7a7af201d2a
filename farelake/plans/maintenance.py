"""Compact and cluster a table's files without changing its data. An interrupted job leaves the table complete."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if

from farelake.functions.columns import sum_columns, union_all
from farelake.operators import layout
from farelake.session import checkpoint
from farelake.sources.listing import list_data_files
from farelake.sources.partitions import Partition
from farelake.sources.tables import Table

TARGET_FILE_BYTES = 128 * 1024**2


def cluster_table(
    table: Table,
    cluster_by: Sequence[str],
    target_file_bytes: int = TARGET_FILE_BYTES,
    partitions: Collection[Partition] | None = None,
) -> None:
    """Z-order each partition of a table so that lookups on any of the clustering columns can skip files.

    The rewrite needs space for a second copy of the data it covers, so process large tables a few ``partitions`` at a
    time. Other partitions are neither listed nor read.
    """
    table = _prepare_for_rewrite(table, partitions)
    if unknown_columns := set(cluster_by) - set(table.spec.schema):
        raise ValueError(
            f"{table.path} has no column {', '.join(sorted(unknown_columns))}."
        )
    _rewrite_partitions(
        table, cluster_by, _get_partition_sizes(table, target_file_bytes, partitions)
    )


def compact_table(
    table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small files, and return each partition's row count and its file counts before and after.

    A partition is compacted only if it would fit in fewer files, and either has multiple files below half the target
    size or fits in one file. The new files are Z-ordered by the table's clustering columns, if any. A streaming write
    to the table can resume afterwards.
    """
    table, partition_columns = _prepare_for_rewrite(table), table.spec.partition_by
    before_df = checkpoint(_get_partition_sizes(table, target_file_bytes))
    fragmented_df = before_df.filter(
        "files_before > files_needed AND (small_files > 1 OR files_needed = 1)"
    )
    _rewrite_partitions(table, table.spec.cluster_by, fragmented_df)

    metrics_df = union_all(
        [
            table.read().groupBy(*partition_columns).agg(F.count("*").alias("records")),
            before_df.select(*partition_columns, "files_before"),
            list_data_files(table)
            .groupBy(*partition_columns)
            .agg(F.count("*").alias("files_after")),
        ]
    )
    return metrics_df.groupBy(*partition_columns).agg(
        *sum_columns("records", "files_before", "files_after")
    )


def _prepare_for_rewrite(
    table: Table, partitions: Collection[Partition] | None = None
) -> Table:
    """Complete any interrupted rewrite, and return the table with the given partitions' file schemas merged in."""
    table.finish_stopped_rewrite()
    return table.widened(partitions)


def _get_partition_sizes(
    table: Table,
    target_file_bytes: int,
    partitions: Collection[Partition] | None = None,
) -> DataFrame:
    aggregations = (
        F.count("*").alias("files_before"),
        count_if(2 * col("length") < target_file_bytes).alias("small_files"),
        ceil(F.sum("length") / target_file_bytes).alias("files_needed"),
    )
    return (
        list_data_files(table, partitions)
        .groupBy(*table.spec.partition_by)
        .agg(*aggregations)
        .filter("files_before > 0")
    )


def _rewrite_partitions(
    table: Table, cluster_by: Sequence[str], sizes_df: DataFrame
) -> None:
    partition_rows = sizes_df.select(*table.spec.partition_by, "files_needed").collect()
    if file_counts := {tuple(partition): count for *partition, count in partition_rows}:
        z_order_layout = partial(layout.z_ordered, file_counts=file_counts)
        clustered_table = table.with_spec(
            cluster_by=tuple(cluster_by), layout=z_order_layout, max_rows_per_file=None
        )
        clustered_table.rewrite_partitions(table.read(file_counts))
