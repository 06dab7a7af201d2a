"""Repartition and sort rows so that partitioned writes produce few, well-sized files that support data skipping."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from farelake.functions import z_order
from farelake.functions.columns import quoted
from farelake.operators.joins import broadcast_if_small, materialize_for_join
from farelake.sources.literals import create_literal_df
from farelake.sources.partitions import Partition

# About 100 MB of silver trips.
ROWS_PER_FILE = 2_000_000
# Maximum number of rows sampled per partition to use as rank boundaries.
_MAX_RANK_BOUNDARIES = 1000


def one_file_per_partition(
    rows: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str]
) -> DataFrame:
    """Repartition and sort for one file per partition. Intended for aggregates, whose grain bounds partition size."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(parallelism, *partition_by).sortWithinPartitions(
        *partition_by, *cluster_by
    )


def repartition_by_day(rows: DataFrame) -> DataFrame:
    """Repartition by ``trip_date`` so that each day can be aggregated further and written as one file by one task."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions, "trip_date")


def sorted_in_place(
    rows: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str]
) -> DataFrame:
    """Sort without shuffling. Each table partition should already be in a single task."""
    return rows.sortWithinPartitions(*partition_by, *cluster_by)


def rebalanced(
    rows: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str]
) -> DataFrame:
    """Rebalance and sort partitions of any size. AQE coalesces small partitions and splits large ones."""
    return rows.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *cluster_by
    )


def count_cells(
    rows: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str]
) -> DataFrame:
    """Count the ``records`` in each *cell*: a distinct combination of partition and clustering column values."""
    return rows.groupBy(*dict.fromkeys([*partition_by, *cluster_by])).agg(
        F.count("*").alias("records")
    )


def files_per_partition(
    cells: DataFrame, partition_by: Sequence[str], rows_per_file: int
) -> dict[Partition, int]:
    """Return the number of files each partition needs to stay within roughly ``rows_per_file`` rows per file."""
    sizes = cells.groupBy(*partition_by).agg(F.sum("records")).collect()
    return {
        tuple(partition): math.ceil(records / rows_per_file)
        for *partition, records in sizes
    }


def z_ordered(
    rows: DataFrame,
    partition_by: Sequence[str],
    cluster_by: Sequence[str],
    file_counts: Mapping[Partition, int],
) -> DataFrame:
    """Apply ``repartition_by_z_order`` to columns of any type and cardinality.

    Each full value is first mapped to its rank within a sample of its partition, which bounds the number of cells.
    If ``cluster_by`` is empty, rows are distributed evenly across files.
    """
    rank_columns = {f"_rank_{i}": column for i, column in enumerate(cluster_by)}
    ranked = (
        _with_coarse_ranks(rows, partition_by, rank_columns) if rank_columns else rows
    )
    cells = count_cells(ranked, partition_by, list(rank_columns))
    return repartition_by_z_order(
        ranked, partition_by, list(rank_columns), file_counts, cells
    ).select(*map(quoted, rows.columns))


def repartition_by_z_order(
    rows: DataFrame,
    partition_by: Sequence[str],
    cluster_by: Sequence[str],
    file_counts: Mapping[Partition, int],
    cells: DataFrame,
) -> DataFrame:
    """Split each partition into equal-sized, Z-ordered files that cover a narrow range of every clustering column.

    File boundaries come from ``cells``, the output of ``count_cells``. Each partition must have few cells, as when
    clustering by day and zone. The rows themselves are read and shuffled once, into one task per file.

    Rows are salted within each cell by their input position, so even identical rows can span many files. ``rows``
    must be read from files with no upstream shuffle, so that positions are deterministic across task retries.
    """
    cell_key = _null_safe_key([*partition_by, *cluster_by]).alias("_cell")
    cell_ranges = _assign_z_order_ranges(
        cells, partition_by, cluster_by, file_counts
    ).select(cell_key, "_z", "_from", "_length", "_last")
    salt = pmod(xxhash64(monotonically_increasing_id()), lit(2**30)) / 2**30
    task_id = least(floor(col("_from") + col("_within") * col("_length")), "_last")
    return (
        rows.select("*", cell_key, salt.alias("_within"))
        .join(materialize_for_join(cell_ranges), "_cell")
        .withColumn("_task", task_id.cast("int"))
        .select(*map(quoted, rows.columns), "_z", "_task")
        .repartitionById(max(sum(file_counts.values()), 1), "_task")
        .sortWithinPartitions(*partition_by, "_z", *cluster_by)
        .drop("_z", "_task")
    )


def _assign_z_order_ranges(
    cells: DataFrame,
    partition_by: Sequence[str],
    cluster_by: Sequence[str],
    file_counts: Mapping[Partition, int],
) -> DataFrame:
    """Assign each cell a Z-value ``_z`` and a fractional range of task IDs, where task n covers [n, n + 1).

    Values are bucketed by the fraction of the partition's rows with a greater value. This gives columns equal weight
    regardless of cardinality (e.g. thirty dates versus all zones) and keeps outliers from distorting the buckets.
    """
    task_offsets = accumulate(file_counts.values(), initial=0)
    task_ranges = create_literal_df(
        cells.sparkSession,
        [
            (*partition, count, offset)
            for (partition, count), offset in zip(file_counts.items(), task_offsets)
        ],
        {**dict(cells.select(*partition_by).dtypes), "_files": "int", "_first": "int"},
    ).select(_null_safe_key(partition_by).alias("_partition"), "_files", "_first")
    window = Window.partitionBy("_partition")
    records = col("records")
    total = col("_total")
    bucket_count = 2 ** z_order.bits_per_column(len(cluster_by))
    buckets = {
        f"_bucket_{i}": floor(
            bucket_count * (total - F.sum(records).over(window.orderBy(column))) / total
        )
        for i, column in enumerate(cluster_by)
    }
    preceding_records = F.sum(records).over(window.orderBy("_z", *cluster_by)) - records
    return (
        cells.withColumn("_partition", _null_safe_key(partition_by))
        .join(broadcast_if_small(task_ranges), "_partition", "left")
        .withColumn("_total", F.sum(records).over(window))
        .withColumns(buckets)
        .withColumn("_z", z_order.interleave_bits(list(buckets)))
        .withColumns(
            {
                "_from": col("_first") + col("_files") * preceding_records / total,
                "_length": col("_files") * records / total,
                "_last": col("_first") + col("_files") - 1,
            }
        )
    )


def _with_coarse_ranks(
    rows: DataFrame, partition_by: Sequence[str], rank_columns: Mapping[str, str]
) -> DataFrame:
    keyed = rows.withColumn("_partition", _null_safe_key(partition_by))
    boundaries = (
        keyed.select(
            "_partition",
            *rank_columns.values(),
            xxhash64(monotonically_increasing_id()).alias("_lot"),
        )
        .withColumn(
            "_draw", row_number().over(Window.partitionBy("_partition").orderBy("_lot"))
        )
        .filter(col("_draw") <= _MAX_RANK_BOUNDARIES)
        .groupBy("_partition")
        .agg(
            *(
                sort_array(collect_list(column)).alias(name)
                for name, column in rank_columns.items()
            )
        )
    )
    bucket_count = 2 ** z_order.bits_per_column(len(rank_columns))
    return keyed.join(materialize_for_join(boundaries), "_partition").withColumns(
        {
            name: floor(
                bucket_count
                * z_order.search_sorted(col(column), col(name), _MAX_RANK_BOUNDARIES)
                / (size(name) + 1)
            )
            for name, column in rank_columns.items()
        }
    )


def _null_safe_key(columns: Sequence[str]) -> Column:
    """Build a struct to use as a null-safe join key. The constant field provides a key for unpartitioned tables."""
    return struct(*dict.fromkeys(columns), lit(0))
