"""Build the three daily marts.

Rounded averages are not additive, so the marts are built from *totals*: partial aggregates of counts and exact sums
that can be merged in any order and any number of stages. A totals row can represent a single trip or a whole day on
one route. This lets one scan of the trips feed all three marts, and lets a stream keep them exact as late data arrives.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    day,
    equal_null,
    isnotnull,
    isnull,
    lit,
    month,
    struct,
    try_sum,
    when,
    year,
)

from farelake.functions.calendar import day_name, is_weekend
from farelake.functions.columns import alias_columns
from farelake.functions.decimals import from_hundredths, rounded_mean, to_hundredths
from farelake.operators.layout import repartition_by_day
from farelake.operators.zones import with_zone_names
from farelake.session import checkpoint
from farelake.sources import schemas

BOROUGH_KEY = ("trip_date", "pickup_borough", "dropoff_borough")
ZONE_KEY = ("trip_date", *schemas.ROUTE, "is_airport_trip")
SERVICE_KEY = ("trip_date", "shared_request_flag", "wav_request_flag")
TOTALS_KEY = tuple(dict.fromkeys(ZONE_KEY + SERVICE_KEY))

# Map each count, sum and average column in the marts to its source trip column.
_COUNTS = {
    "shared_matched_count": "shared_match_flag",
    "wav_matched_count": "wav_match_flag",
}
_SUMS = {
    "total_revenue": "total_amount",
    "total_fare": "total_fare",
    "total_tips": "tips",
    "total_driver_pay": "driver_pay",
    "total_distance": "trip_miles",
}
_AVERAGES = {
    "avg_trip_distance": "trip_miles",
    "avg_trip_duration": "trip_duration_minutes",
    "avg_fare_per_trip": "total_amount",
}

# Additive measures used to derive the sums and averages, keyed by source trip column.
_HUNDREDTHS_COLUMNS = {
    column: f"{column}_hundredths" for column in (*_SUMS.values(), *_AVERAGES.values())
}
_NON_NULL_COUNT_COLUMNS = {column: f"{column}_count" for column in _AVERAGES.values()}
_TOTALS = (
    "trip_count",
    *_COUNTS,
    *_HUNDREDTHS_COLUMNS.values(),
    *_NON_NULL_COUNT_COLUMNS.values(),
)
TOTALS_SCHEMA = {
    **{key: schemas.SILVER_TRIPS[key] for key in TOTALS_KEY},
    **dict.fromkeys(_TOTALS, "bigint"),
}


def as_totals(trips: DataFrame) -> DataFrame:
    """Convert each valid trip to a totals row."""
    return trips.select(*TOTALS_KEY, *_trip_measure_columns())


def aggregate_totals(totals: DataFrame, key: Sequence[str] = TOTALS_KEY) -> DataFrame:
    """Sum the totals by ``key``, which defaults to the coarsest grain that supports all three marts."""
    return totals.groupBy(*key).agg(
        *(try_sum(measure).alias(measure) for measure in _TOTALS)
    )


def daily_borough(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, revenue, pay and distance by day and borough pair. Unknown zones map to a null borough."""
    return _select_mart_columns(
        aggregate_totals(with_zone_names(totals, zones), BOROUGH_KEY),
        schemas.DAILY_BOROUGH,
    )


def daily_zone(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and pay by day, route and airport flag.

    Zone names are joined afterwards to keep string columns out of the aggregation.
    """
    return _select_mart_columns(
        with_zone_names(aggregate_totals(totals, ZONE_KEY), zones), schemas.DAILY_ZONE
    )


def daily_service(totals: DataFrame) -> DataFrame:
    """Aggregate trips and matches by day and by the shared-ride and wheelchair-accessible vehicle request flags."""
    return _select_mart_columns(
        aggregate_totals(totals, SERVICE_KEY), schemas.DAILY_SERVICE
    )


def build_from_trips(
    trips: DataFrame,
    zones: DataFrame,
    table_names: Collection[str],
    routes_by_day: bool = False,
) -> dict[str, DataFrame]:
    """Build the requested marts from trips. Multiple marts share one scan, so they reflect the same snapshot."""
    totals = as_totals(trips)
    if len(table_names) > 1:
        totals = checkpoint(aggregate_totals(totals))
    elif routes_by_day and "daily_zone" in table_names:
        totals = aggregate_totals(totals, ZONE_KEY)
    return build_from_totals(totals, zones, table_names, routes_by_day)


def build_from_totals(
    totals: DataFrame,
    zones: DataFrame,
    table_names: Collection[str],
    routes_by_day: bool = False,
) -> dict[str, DataFrame]:
    """Build the requested marts from totals, keyed by table name.

    If ``routes_by_day`` is set, ``daily_zone`` is repartitioned by day so it can be written without another shuffle.
    """
    builders = {
        "daily_borough": partial(daily_borough, zones=zones),
        "daily_zone": lambda df: daily_zone(
            repartition_by_day(df) if routes_by_day else df, zones
        ),
        "daily_service": daily_service,
    }
    return {name: builders[name](totals) for name in table_names}


def diff_daily_zone(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two ``daily_zone`` snapshots and return the changed keys as inserts, updates and deletes."""
    non_key_values = struct(
        *(column for column in schemas.DAILY_ZONE if column not in ZONE_KEY)
    )
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        old.select(*ZONE_KEY, non_key_values.alias("old"))
        .join(
            new.select(*ZONE_KEY, non_key_values.alias("new")), list(ZONE_KEY), "full"
        )
        .filter(~equal_null("old", "new"))
        .select(
            *ZONE_KEY,
            change_type.alias("change_type"),
            col("old.trip_count").alias("old_trip_count"),
            col("new.trip_count").alias("new_trip_count"),
            col("old.total_revenue").alias("old_revenue"),
            col("new.total_revenue").alias("new_revenue"),
        )
    )


def _select_mart_columns(totals: DataFrame, schema: schemas.Schema) -> DataFrame:
    return totals.select(*map(_derive_mart_column, schema))


@cache
def _trip_measure_columns() -> list[Column]:
    """Return the additive measure expressions for a single trip."""
    return alias_columns(
        {
            "trip_count": lit(1).cast("bigint"),
            **{measure: col(flag).cast("bigint") for measure, flag in _COUNTS.items()},
            **{
                measure: to_hundredths(column)
                for column, measure in _HUNDREDTHS_COLUMNS.items()
            },
            **{
                measure: isnotnull(column).cast("bigint")
                for column, measure in _NON_NULL_COUNT_COLUMNS.items()
            },
        }
    )


@cache
def _derive_mart_column(name: str) -> Column:
    """Return the expression that derives a mart column from a totals row."""
    if name in _SUMS:
        return from_hundredths(_HUNDREDTHS_COLUMNS[_SUMS[name]], precision=12).alias(
            name
        )
    if name in _AVERAGES:
        return rounded_mean(
            col(_HUNDREDTHS_COLUMNS[_AVERAGES[name]]),
            col(_NON_NULL_COUNT_COLUMNS[_AVERAGES[name]]),
        ).alias(name)
    date_functions = {
        "day_of_week": day_name,
        "is_weekend": is_weekend,
        "year": year,
        "month": month,
        "day": day,
    }
    return (
        date_functions[name]("trip_date").alias(name)
        if name in date_functions
        else col(name)
    )
