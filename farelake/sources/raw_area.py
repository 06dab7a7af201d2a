"""Raw landing zone: monthly trip files stored as published, partitioned as ``year=YYYY/month=MM``."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from farelake.functions.calendar import Month
from farelake.functions.columns import quoted, union_all
from farelake.sources import files, schemas
from farelake.sources.literals import create_empty_df
from farelake.sources.partitions import format_partition_path
from farelake.sources.tables import Table, TableSpec

PUBLISHED_FILE_NAME = "trips_{month}.parquet"
_LANDED_MARKER = "_LANDED"


def month_folder(month: Month) -> str:
    """Return a month's partition path relative to the raw area root."""
    return format_partition_path(schemas.MONTH, _as_partition(month))


def _as_partition(month: Month) -> tuple[int, str]:
    return month.year, f"{month.month:02d}"


@dataclass(frozen=True)
class RawArea:
    """Raw trip storage, partitioned by the source file's year and month rather than by pickup time."""

    spark: SparkSession
    path: str

    def read(self, months: Collection[Month] | None = None) -> DataFrame:
        """Read raw trips with the declared schema. If ``months`` is given, only those partitions are listed."""
        if months is None:
            return self._tree.read()
        return self._scan(self._folders(months), schemas.RAW_TRIPS)

    def read_all_columns(self, months: Collection[Month] | None = None) -> DataFrame:
        """Like ``read``, but merge in undeclared columns. These are null for rows from files that lack them."""
        if months is None:
            return self._tree.widened().read()
        return self._scan(
            self._folders(months),
            self._tree.widened(list(map(_as_partition, months))).spec.schema,
        )

    def write_months(self, df: DataFrame) -> None:
        """Overwrite the month partitions present in ``df``.

        Source files are already grouped by month, so the write needs no shuffle and keeps the read parallelism.
        """
        padded_month = expr("if(month BETWEEN 0 AND 9, '0', '') || month")
        self._tree.replace_partitions(df.withColumn("month", padded_month))

    def withdraw_months(self, months: Iterable[Month]) -> None:
        """Drop the given month partitions so they are no longer considered landed."""
        for month in months:
            if self._folders([month]):
                self._tree.drop_partition(_as_partition(month))

    def mark_landed(self, months: Iterable[Month]) -> None:
        """Write a completion marker for each month, skipping months with no partition directory."""
        for month_dir in (f"{self.path}/{month_folder(month)}" for month in months):
            if files.exists(self.spark, month_dir):
                files.touch(self.spark, f"{month_dir}/{_LANDED_MARKER}")

    def landed_months(self) -> set[Month]:
        """Return the months that have a completion marker."""
        markers = files.glob(self.spark, self.path, f"year=*/month=*/{_LANDED_MARKER}")
        return {
            Month(*map(int, re.findall(r"=(\d+)/", marker)[-2:])) for marker in markers
        }

    def _folders(self, months: Collection[Month]) -> list[str]:
        return (
            files.glob(
                self.spark, self.path, "{" + ",".join(map(month_folder, months)) + "}"
            )
            if months
            else []
        )

    def _scan(self, dirs: list[str], schema: schemas.Schema) -> DataFrame:
        if not dirs:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schemas.to_ddl(schema))
            .option("basePath", self.path)
            .parquet(*dirs)
        )

    @property
    def _tree(self) -> Table:
        return Table(
            self.spark,
            self.path,
            TableSpec("raw_trips", schemas.RAW_TRIPS, schemas.MONTH),
        )


def read_published_files(
    spark: SparkSession,
    source_dir: str,
    months: Iterable[Month],
    file_name_template: str = PUBLISHED_FILE_NAME,
) -> DataFrame:
    """Read the given months' published files from ``source_dir``, adding each file's year and month as columns.

    Each file is read with its own schema to handle schema drift (changed integer widths and new columns). Declared
    columns are cast to their expected types and extra columns are preserved. Months with no file are skipped.
    """
    cast_exprs = {
        name.lower(): col(name).cast(dtype).alias(name)
        for name, dtype in schemas.TRIP_FILE.items()
    }
    dfs = [create_empty_df(spark, schemas.RAW_TRIPS)]
    for month in dict.fromkeys(months):
        path = f"{source_dir}/{file_name_template.format(month=month)}"
        if files.exists(spark, path):
            df = spark.read.parquet(path)
            typed_df = df.select(
                *(cast_exprs.get(name.lower(), quoted(name)) for name in df.columns)
            )
            dfs.append(
                typed_df.withColumns(
                    {"year": lit(month.year), "month": lit(month.month)}
                )
            )
    return union_all(dfs)
