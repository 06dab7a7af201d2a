"""Reconciliation of trip counts and revenue across layers to detect data loss."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, year

from farelake.functions.columns import all_of, or_zero, union_all
from farelake.functions.decimals import exact_sum
from farelake.reports.table_contents import mart_totals
from farelake.sources.schemas import MONTH


def reconcile_layers(
    raw: DataFrame,
    rejected: DataFrame,
    trips: DataFrame,
    marts: Mapping[str, DataFrame],
) -> DataFrame:
    """Compare trip counts and revenue across layers per pickup month; ``balanced`` is true if they reconcile."""
    marts = {name.removeprefix("daily_"): df for name, df in marts.items()}
    pickup_month = (
        year("pickup_datetime").alias("year"),
        month("pickup_datetime").alias("month"),
    )
    row_count = count("*")
    trip_count = F.sum("trip_count")
    revenue = exact_sum("total_revenue")
    layers = [
        raw.groupBy(*pickup_month).agg(row_count.alias("bronze_records")),
        rejected.groupBy(*pickup_month).agg(row_count.alias("rejected_records")),
        trips.groupBy(*MONTH).agg(
            row_count.alias("silver_records"),
            exact_sum("total_amount").alias("silver_revenue"),
        ),
    ]
    checks = [col("bronze_records") == col("rejected_records") + col("silver_records")]
    for name, mart in marts.items():
        layers.append(
            mart.groupBy(*MONTH).agg(
                trip_count.alias(f"{name}_trips"), revenue.alias(f"{name}_revenue")
            )
        )
        checks.append(col(f"{name}_trips") == col("silver_records"))
        checks.append(col(f"{name}_revenue") == col("silver_revenue"))

    count_cols = [
        "bronze_records",
        "rejected_records",
        "silver_records",
        *(f"{name}_trips" for name in marts),
    ]
    revenue_cols = [f"{name}_revenue" for name in ("silver", *marts)]
    return (
        union_all(layers)
        .groupBy(*MONTH)
        .agg(
            *(
                or_zero(F.max(metric)).alias(metric)
                for metric in count_cols + revenue_cols
            )
        )
        .withColumn("balanced", all_of(checks))
    )


def reconcile_serving(
    exported: Mapping[str, DataFrame], served: Mapping[str, DataFrame]
) -> DataFrame:
    """Return exported row, trip and revenue totals per table, with the amounts skipped by the serving load."""
    served_totals = mart_totals(served).toDF(
        "table_name", "served_records", "served_trips", "served_revenue"
    )
    exported_totals = mart_totals(exported)
    skipped_cols = [
        (col(metric) - col(f"served_{metric}")).cast(dtype).alias(f"skipped_{metric}")
        for metric, dtype in exported_totals.drop("table_name").dtypes
    ]
    return exported_totals.join(served_totals, "table_name").select(
        *exported_totals.columns, *skipped_cols
    )
