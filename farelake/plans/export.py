"""Export the marts as plain Parquet folders for loading into a warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from farelake.functions.columns import or_zero, union_all
from farelake.functions.decimals import exact_sum
from farelake.plans.lakehouse import EXPORTS, MARTS
from farelake.session import run_concurrently
from farelake.sources.listing import compute_file_statistics
from farelake.sources.literals import create_literal_df
from farelake.sources.tables import Namespace, Table, TableSpec

STAGE_LISTING = TableSpec(
    "stage_listing",
    {
        "folder": "string",
        "path": "string",
        "length": "bigint",
        "modified_at": "timestamp",
        "records": "bigint",
    },
)


def export_marts(gold: Namespace, export: Namespace) -> None:
    """Overwrite one unpartitioned folder per mart under the export root."""

    def export_mart(name: str) -> None:
        export.table(EXPORTS[name]).replace(gold.table(MARTS[name]).read())

    run_concurrently(export.spark, [partial(export_mart, name) for name in MARTS])


def describe_export(export: Namespace) -> DataFrame:
    """Return the row count, column count, total revenue and date range of each export folder."""

    def describe_table(table: Table) -> DataFrame:
        return table.read().select(
            lit(table.spec.name).alias("table_name"),
            count("*").alias("records"),
            lit(len(table.stored_schema())).alias("column_count"),
            exact_sum("total_revenue").alias("total_revenue"),
            F.min("trip_date").alias("first_date"),
            F.max("trip_date").alias("last_date"),
        )

    return union_all(
        run_concurrently(
            export.spark,
            [partial(describe_table, export.table(spec)) for spec in EXPORTS.values()],
        )
    )


def list_stage(export: Namespace, destination: Namespace) -> Table:
    """Write a listing of the exported data files, with each file's size, modification time and row count."""

    def list_folder(name: str) -> DataFrame:
        return compute_file_statistics(
            export.table(EXPORTS[name]), count("*").alias("records")
        ).select(
            lit(name).alias("folder"),
            "path",
            "length",
            col("modificationTime").alias("modified_at"),
            or_zero("records").alias("records"),
        )

    listing_table = destination.table(STAGE_LISTING)
    listing_table.replace(union_all(map(list_folder, EXPORTS)))
    return listing_table


def summarize_listing(listing_df: DataFrame) -> DataFrame:
    """Return the row, file and byte counts per export folder, with zeros for empty folders."""
    folders_df = create_literal_df(
        listing_df.sparkSession, [(name,) for name in EXPORTS], {"folder": "string"}
    )
    return (
        union_all([listing_df, folders_df])
        .groupBy("folder")
        .agg(
            or_zero(F.sum("records")).alias("records"),
            count("path").alias("files"),
            or_zero(F.sum("length")).alias("size_bytes"),
        )
    )
