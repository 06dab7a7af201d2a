"""Helpers for representing Hive-style partitions as value tuples, paths and filter predicates."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from farelake.functions.calendar import Month

# Integer values for a table's partition columns, or for a prefix of those columns.
Partition = tuple[int | None, ...]

# Spark's placeholder for null values in partition directory names.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def collect_partitions(df: DataFrame, columns: Sequence[str]) -> list[Partition]:
    """Collect the distinct partitions that writing ``df`` would affect."""
    return [tuple(row) for row in df.select(*columns).distinct().collect()]


def collect_months(df: DataFrame) -> list[Month]:
    """Collect the distinct year/month partitions in ``df``, in ascending order."""
    return sorted(
        Month(*partition) for partition in collect_partitions(df, Month._fields)
    )


def collect_days(df: DataFrame) -> list[date]:
    """Collect the distinct ``trip_date`` values (daily partitions) in ``df``, in ascending order."""
    return sorted(row.trip_date for row in df.select("trip_date").distinct().collect())


def format_partition_path(columns: Sequence[str], partition: Partition) -> str:
    """Return the partition's directory path relative to the table root."""
    return "/".join(
        f"{column}={_NULL_PARTITION_VALUE if value is None else value}"
        for column, value in zip(columns, partition)
    )


def parse_partition_path(columns: Sequence[str], path: str) -> Partition:
    """Parse partition values from a directory or file path."""
    values = dict(re.findall(r"/(\w+)=([^/]+)", path))
    return tuple(
        None if values[column] == _NULL_PARTITION_VALUE else int(values[column])
        for column in columns
    )


def find_rewritten_months(
    files_before: Collection[str], files_after: Collection[str]
) -> list[Month]:
    """Return the year/month partitions that differ between two listings. Relies on every write using new file names."""
    return sorted(
        {
            Month(*parse_partition_path(Month._fields, path))
            for path in set(files_before) ^ set(files_after)
        }
    )


def build_partition_filter(
    columns: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Build a null-safe predicate matching rows in the given partitions, which must all have the same depth.

    A single ``IN`` check on the partition path keeps the expression flat even for thousands of partitions.
    """
    if not partitions:
        return lit(False)
    depth = len(next(iter(partitions)))
    segments_sql = "".join(
        f", '{column}=' || coalesce(string({column}), '{_NULL_PARTITION_VALUE}')"
        for column in columns[:depth]
    )
    paths_sql = ", ".join(
        f"'{format_partition_path(columns, partition)}'" for partition in partitions
    )
    return expr(f"concat_ws('/'{segments_sql}) IN ({paths_sql})")
