"""Measure the benefit of clustering: the files and bytes a lookup scans after min/max file skipping."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from farelake.functions.columns import explode_rows, or_zero, union_all
from farelake.operators import marts
from farelake.operators.layout import ROWS_PER_FILE
from farelake.plans import silver
from farelake.plans.lakehouse import MARTS, Lakehouse
from farelake.session import checkpoint, new_work_folder, run_concurrently
from farelake.sources.listing import compute_file_statistics
from farelake.sources.tables import Namespace, Table

_SCAN_METRICS = ("files", "size_bytes", "files_read", "bytes_read")


def compare_layouts(lake: Lakehouse, unclustered: Namespace) -> DataFrame:
    """Compare lookup costs of the silver trips and marts (``_after``) with their unclustered copies (``_before``)."""

    def compare_table(table_name: str) -> DataFrame:
        clustered_table = lake.table(table_name)
        before_df, after_df = (
            lookup_costs(table, clustered_table.spec.cluster_by).toDF(
                "lookup_by", *(f"{metric}_{suffix}" for metric in _SCAN_METRICS)
            )
            for suffix, table in (
                ("before", unclustered.table(clustered_table.spec)),
                ("after", clustered_table),
            )
        )
        bytes_saved_pct = 100 * (
            1 - try_divide("bytes_read_after", "bytes_read_before")
        )
        comparison_df = before_df.join(after_df, "lookup_by").withColumn(
            "bytes_saved_pct", bytes_saved_pct
        )
        return checkpoint(
            comparison_df.select(lit(table_name).alias("table_name"), "*")
        )

    table_names = ["silver.trips", *(f"gold.{mart}" for mart in MARTS)]
    return union_all(
        run_concurrently(
            lake.spark, [partial(compare_table, name) for name in table_names]
        )
    )


def write_unclustered_copies(
    lake: Lakehouse, bronze_trips: DataFrame, rows_per_file: int = ROWS_PER_FILE
) -> Namespace:
    """Write the four tables to a new work directory with the same partitioning but no clustering."""
    unclustered = Namespace(lake.spark, new_work_folder(lake.spark))
    mart_dfs = marts.build_from_trips(
        lake.table("silver.trips").read(), silver.read_zones(lake.silver), MARTS
    )
    table_dfs = {
        "silver.trips": silver.to_silver_rows(
            bronze_trips, silver.get_active_rules(lake.silver)
        ),
        **{f"gold.{name}": df for name, df in mart_dfs.items()},
    }

    def write_copy(table_name: str) -> None:
        target_table = unclustered.table(lake.table(table_name).spec)
        target_table.with_spec(layout=None, max_rows_per_file=rows_per_file).replace(
            table_dfs[table_name]
        )

    run_concurrently(lake.spark, [partial(write_copy, name) for name in table_dfs])
    return unclustered


def lookup_costs(table: Table, columns: Sequence[str]) -> DataFrame:
    """Estimate the average files and bytes scanned by a point lookup on each column and on all columns combined.

    The average is weighted by value frequency; multi-column lookups assume the columns are independent. A file must
    be scanned if the lookup values fall within its min/max ranges.
    """
    min_max_exprs = [
        agg_fn(column).alias(f"{agg_fn.__name__}_{column}")
        for column in columns
        for agg_fn in (F.min, F.max)
    ]
    file_stats_df = compute_file_statistics(table, *min_max_exprs)
    scan_probs = {}
    for column in columns:
        cdf_df = _cumulative_distribution(table.read(), column)
        lower_df = cdf_df.select("value", "below").toDF(
            f"min_{column}", f"below_{column}"
        )
        upper_df = cdf_df.select("value", "up_to").toDF(
            f"max_{column}", f"up_to_{column}"
        )
        file_stats_df = file_stats_df.join(lower_df, f"min_{column}", "left").join(
            upper_df, f"max_{column}", "left"
        )
        scan_probs[column] = or_zero(col(f"up_to_{column}") - col(f"below_{column}"))
    scan_probs[",".join(columns)] = math.prod(scan_probs.values())
    lookups = explode_rows(
        *({"lookup_by": lit(key), "share": prob} for key, prob in scan_probs.items())
    )
    return (
        file_stats_df.select("length", lookups)
        .groupBy("lookup_by")
        .agg(
            count("*"),
            F.sum("length"),
            F.sum("share"),
            F.sum(col("share") * col("length")),
        )
        .toDF("lookup_by", *_SCAN_METRICS)
    )


def _cumulative_distribution(rows: DataFrame, column: str) -> DataFrame:
    """Return the exclusive (``below``) and inclusive (``up_to``) cumulative row fraction for each ``value``.

    The unpartitioned window holds only one row per day or zone.
    """
    running_count = F.sum("count").over(Window.orderBy("value"))
    total_count = F.sum("count").over(Window.partitionBy())
    counts_df = rows.groupBy(col(column).alias("value")).count().dropna()
    return counts_df.withColumns(
        {
            "below": (running_count - col("count")) / total_count,
            "up_to": running_count / total_count,
        }
    )
