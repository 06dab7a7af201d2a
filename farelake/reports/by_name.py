"""Reports that resolve their tables by name through the Spark catalog and require only database names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farelake.functions.columns import explode_rows, or_zero, union_all
from farelake.reports import insights
from farelake.sources.literals import create_literal_df, create_empty_df
from farelake.sources.schemas import MONTH

# Grouping columns used across the seven reports.
GROUP_SCHEMA = {
    **dict.fromkeys(MONTH, "bigint"),
    **dict.fromkeys(("day_of_week", "pickup_borough", "is_airport_trip"), "string"),
}

# Loaded records are only type-checked, so their sums and ratios need higher precision than those of validated trips.
_RATIO_DIGITS = 28
_COUNT_TYPE = "decimal(19,0)"


def build_serving_reports(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Build the seven business reports from a database's serving tables, each with its own schema and sort order."""
    borough_df, zone_df, service_df = (
        _with_wide_counts(spark.table(f"{database}.daily_{name}"))
        for name in ("borough", "zone", "service")
    )
    return {
        "driver_earnings": insights.driver_earnings(borough_df, digits=_RATIO_DIGITS),
        "market_growth": insights.market_growth(borough_df, _RATIO_DIGITS),
        "underserved_areas": insights.underserved_areas(borough_df),
        "airport_revenue": insights.airport_revenue(zone_df, _RATIO_DIGITS),
        "shared_matching": insights.shared_matching(service_df, _RATIO_DIGITS),
        "peak_day": insights.peak_day(borough_df, _RATIO_DIGITS),
        "wav_gap": insights.wav_gap(service_df, _RATIO_DIGITS),
    }


def unpivot_reports(spark: SparkSession, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the reports into a long-format dashboard table with one ``value`` per ``report``, group and ``measure``."""

    def unpivot_report(name: str, df: DataFrame) -> DataFrame:
        group_cols = [column for column in df.columns if column in GROUP_SCHEMA]
        measure_cols = [column for column in df.columns if column not in GROUP_SCHEMA]
        rows = [
            {"measure": lit(column), "value": col(column).try_cast("decimal(32,6)")}
            for column in measure_cols
        ]
        return df.select(lit(name).alias("report"), *group_cols, explode_rows(*rows))

    return union_all(
        [
            create_empty_df(spark, {"report": "string", **GROUP_SCHEMA}),
            *map(unpivot_report, reports, reports.values()),
        ]
    )


def count_catalog_rows(
    spark: SparkSession, tables: Mapping[tuple[str, str], str]
) -> DataFrame:
    """Count ``records`` per year and month in each catalog table, labeled by its ``layer`` and ``table_name`` key.

    A table that is empty or has no year and month columns yields a single row with null year and month.
    """

    def count_by_month(label: tuple[str, str], name: str) -> DataFrame:
        df = spark.table(name)
        monthly_counts = df.groupBy(
            *(column for column in MONTH if column in df.columns)
        ).count()
        return monthly_counts.withColumns(
            {"layer": lit(label[0]), "table_name": lit(label[1])}
        )

    labels = create_literal_df(
        spark, tables, {"layer": "string", "table_name": "string"}
    )
    counts = union_all(
        [
            create_empty_df(spark, dict.fromkeys(MONTH, "int")),
            *map(count_by_month, tables, tables.values()),
        ]
    )
    record_count = or_zero("count").alias("records")
    return labels.join(counts, labels.columns, "left").select(
        *labels.columns, *MONTH, record_count
    )


def _with_wide_counts(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: col(name).cast(_COUNT_TYPE)
            for name in df.columns
            if name.endswith("_count")
        }
    )
