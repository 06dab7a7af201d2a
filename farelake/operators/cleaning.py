"""Cast raw trips to the silver schema and derive calendar fields, totals and speed."""

from __future__ import annotations

import operator
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, day, hour, month, to_date, when, year

from farelake.functions.calendar import day_name, is_weekend
from farelake.functions.columns import or_zero
from farelake.functions.decimals import to_decimal
from farelake.sources.schemas import (
    CODE_COLUMNS,
    FARE_COLUMNS,
    FLAG_COLUMNS,
    MONEY_COLUMNS,
    MONTH,
    ROUTE,
    TIME_COLUMNS,
)


def clean(raw: DataFrame) -> DataFrame:
    """Convert raw trips to the silver schema without filtering out invalid rows."""
    return to_silver(with_pickup_date(raw))


def with_pickup_date(raw: DataFrame) -> DataFrame:
    """Add ``trip_date`` and replace the source file's year and month with the pickup year and month."""
    pickup = "pickup_datetime"
    return raw.withColumns(
        {"trip_date": to_date(pickup), "year": year(pickup), "month": month(pickup)}
    )


def to_silver(trips: DataFrame) -> DataFrame:
    """Project the output of ``with_pickup_date`` to the silver schema, preserving row order.

    Null distances and monetary amounts default to 0, and flags are true only for 'Y'. Totals are summed from the
    unrounded charges and rounded once. NaN, infinite and overflowing values become null instead of failing the job.
    Timestamps remain in local wall-clock time.
    """
    return trips.select(*_silver_columns())


@cache
def _silver_columns() -> tuple[Column | str, ...]:
    """Build the silver column expressions. Cached because this takes hundreds of JVM calls."""
    fare = reduce(operator.add, map(or_zero, FARE_COLUMNS))
    seconds = col("trip_time")
    return (
        *CODE_COLUMNS,
        *TIME_COLUMNS,
        *ROUTE,
        to_decimal(or_zero("trip_miles")).alias("trip_miles"),
        seconds.alias("trip_time_seconds"),
        *(to_decimal(or_zero(column)).alias(column) for column in MONEY_COLUMNS),
        *(col(column).eqNullSafe("Y").alias(column) for column in FLAG_COLUMNS),
        "trip_date",
        hour("pickup_datetime").alias("pickup_hour"),
        day_name("trip_date").alias("day_of_week"),
        is_weekend("trip_date").alias("is_weekend"),
        to_decimal(seconds / 60).alias("trip_duration_minutes"),
        to_decimal(fare).alias("total_fare"),
        to_decimal(fare + or_zero("tips")).alias("total_amount"),
        to_decimal(when(seconds > 0, col("trip_miles") / (seconds / 3600))).alias(
            "avg_speed_mph"
        ),
        (or_zero("airport_fee") > 0).alias("is_airport_trip"),
        *MONTH,
        day("trip_date").alias("day"),
    )
