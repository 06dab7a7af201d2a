"""Summary metrics for stored tables, used to sanity-check job output."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    to_date,
)

from farelake.functions.calendar import Month, in_months
from farelake.functions.columns import or_zero, sum_where, union_all
from farelake.functions.decimals import exact_sum
from farelake.sources.partitions import Partition, build_partition_filter
from farelake.sources.schemas import MONTH


def summarize_file_months(raw: DataFrame) -> DataFrame:
    """Return the row count, earliest and latest pickup, and total reported trip time per file month."""
    return raw.groupBy(*MONTH).agg(
        count("*").alias("records"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
        F.sum("trip_time").alias("total_trip_time"),
    )


def fee_coverage(raw: DataFrame, fee_col: str) -> DataFrame:
    """Count a fee's non-null values and sum its finite values per file month. A missing column is treated as null."""
    fee = col(fee_col) if fee_col in raw.columns else lit(None).cast("double")
    return raw.groupBy(*MONTH).agg(
        count("*").alias("records"),
        count(fee).alias("fee_records"),
        sum_where(fee, F.abs(fee) < float("inf")).alias("fee_total"),
    )


def count_rows_per_month(df: DataFrame, count_col: str = "records") -> DataFrame:
    """Return the row count per year and month as ``count_col``."""
    return df.groupBy(*MONTH).agg(count("*").alias(count_col))


def count_monthly_rows_with_total(trips: DataFrame) -> DataFrame:
    """Return monthly row counts in chronological order, followed by a grand total row with null year and month."""
    monthly_counts = count_rows_per_month(trips)
    total = monthly_counts.agg(or_zero(F.sum("records")).alias("records"))
    return union_all([monthly_counts, total]).orderBy(asc_nulls_last("year"), "month")


def summarize_refresh(
    counts_before: DataFrame, trips: DataFrame, refreshed_months: Collection[Month]
) -> DataFrame:
    """Return each pickup month's refresh flag, row counts before and after the refresh, and current revenue.

    ``counts_before`` is the output of ``count_rows_per_month`` from before the refresh.
    """
    totals_after = trip_totals(trips, MONTH)
    return counts_before.join(totals_after, list(MONTH), "full").select(
        *MONTH,
        in_months(refreshed_months).alias("touched"),
        or_zero("records").alias("records_before"),
        or_zero("trips").alias("records_after"),
        col("total_revenue").alias("revenue_after"),
    )


def monthly_serving_totals(daily_borough: DataFrame) -> DataFrame:
    """Aggregate ``trips`` and ``revenue`` by year and month from the borough mart or its serving table."""
    group_cols = (col(column).cast("int").alias(column) for column in MONTH)
    totals = F.sum("trip_count").alias("trips"), exact_sum("total_revenue").alias(
        "revenue"
    )
    return daily_borough.groupBy(*group_cols).agg(*totals)


def join_monthly_metrics(
    *monthly_dfs: DataFrame, may_be_null: Collection[str] = ()
) -> DataFrame:
    """Merge metrics into one row per month found in any input. Fill nulls with 0, except in ``may_be_null`` columns."""
    combined_df = union_all(monthly_dfs)
    metric_cols = [name for name in combined_df.columns if name not in MONTH]
    monthly_metrics = combined_df.groupBy(*MONTH).agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )
    return monthly_metrics.fillna(
        0, [name for name in metric_cols if name not in may_be_null]
    )


def summarize_rewrite(
    before: DataFrame,
    after: DataFrame,
    partition_by: Sequence[str],
    rewritten_partitions: Collection[Partition],
) -> DataFrame:
    """Return each mart partition's rewrite flag, before/after row counts, new or changed row count and trip total."""
    snapshots = union_all(
        [
            before.withColumn("is_after", lit(False)),
            after.withColumn("is_after", lit(True)),
        ]
    )
    in_before = bool_or(~col("is_after")).alias("was_there")
    in_after = bool_or("is_after").alias("is_there")
    return (
        snapshots.groupBy(*after.columns)
        .agg(in_before, in_after)
        .groupBy(
            *partition_by,
            build_partition_filter(partition_by, rewritten_partitions).alias(
                "rewritten"
            ),
        )
        .agg(
            count_if("was_there").alias("records_before"),
            count_if("is_there").alias("records_after"),
            count_if(~col("was_there")).alias("changed_records"),
            sum_where("trip_count", col("is_there")).alias("trips"),
        )
    )


def trip_totals(trips: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate trip count and revenue by ``group_cols``."""
    return trips.groupBy(*group_cols).agg(
        count("*").alias("trips"), exact_sum("total_amount").alias("total_revenue")
    )


def daily_activity(trips: DataFrame) -> DataFrame:
    """Return the trip count, distinct pickup zone count and revenue per day."""
    return trips.groupBy("trip_date").agg(
        count("*").alias("trips"),
        count_distinct("PULocationID").alias("pickup_zones"),
        exact_sum("total_amount").alias("total_revenue"),
    )


def daily_validation(trips: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return silver and quarantine row counts and valid-trip revenue per pickup date, including null dates."""
    valid_df = trips.select("trip_date", lit(True).alias("is_valid"), "total_amount")
    invalid_df = rejected.select(
        to_date("pickup_datetime").alias("trip_date"), lit(False).alias("is_valid")
    )
    return (
        union_all([valid_df, invalid_df])
        .groupBy("trip_date")
        .agg(
            count_if("is_valid").alias("valid_records"),
            count_if(~col("is_valid")).alias("rejected_records"),
            exact_sum("total_amount").alias("total_revenue"),
        )
    )


def mart_totals(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, trip and revenue totals per mart, keyed by ``table_name``. Empty marts report zeros."""
    totals = (
        count("*").alias("records"),
        or_zero(F.sum("trip_count")).alias("trips"),
        or_zero(exact_sum("total_revenue")).alias("revenue"),
    )
    return union_all(
        df.select(lit(name).alias("table_name"), *totals) for name, df in marts.items()
    )
