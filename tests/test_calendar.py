"""Test month helpers and wall-clock arithmetic in a session time zone with daylight saving time (DST)."""

from datetime import date, datetime

import pytest

from farelake.functions.calendar import Month, hour_start, in_months, duration_seconds
from tests.support import to_multiset, create_dataframe, make_trip


def test_month_arithmetic():
    assert Month.parse("2024-12").plus(1) == Month(2025, 1)
    assert Month(2024, 1).plus(-1) == Month(2023, 12)
    assert [str(month) for month in Month(2024, 11).through(Month(2025, 1))] == [
        "2024-11",
        "2024-12",
        "2025-01",
    ]
    assert Month(2024, 2).last_day == date(2024, 2, 29)


@pytest.mark.parametrize("text", ["2024-13", "2024", "May"])
def test_month_parse_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        Month.parse(text)


def test_in_months_filters_by_partition_or_pickup_time(spark):
    raw_df = create_dataframe(
        spark,
        [
            make_trip("2023-12-31 23:00", year=2024, month=1),
            make_trip("2024-02-01 00:00"),
        ],
    )
    assert to_multiset(
        raw_df.filter(in_months([Month(2024, 1), Month(2023, 2)])), "month"
    ) == {1: 1}
    assert to_multiset(
        raw_df.filter(in_months([Month(2024, 1), Month(2024, 2)], "pickup_datetime")),
        "month",
    ) == {2: 1}
    assert raw_df.filter(in_months([])).isEmpty()


def test_wall_clock_arithmetic_ignores_dst_gap(spark):
    trips_df = create_dataframe(spark, [make_trip("2024-03-10 02:02:00.9", minutes=60)])
    result_df = trips_df.select(
        hour_start("pickup_datetime"),
        duration_seconds("request_datetime", "dropoff_datetime"),
    )
    assert tuple(result_df.first()) == (datetime(2024, 3, 10, 2), 65 * 60)
