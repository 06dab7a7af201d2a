"""Test cleaning and validation of individual trips."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from farelake.operators import cleaning, validation
from tests.odd_rows import INF, NAN
from tests.support import create_dataframe, make_trip

PICKUP_TIME = datetime(2024, 1, 10, 8)


@pytest.mark.parametrize(
    ("changes", "wanted"),
    [
        ({"tips": 1.005}, {"tips": Decimal("1.01")}),
        (
            {"tolls": 0.004, "bcf": 0.004},
            {"tolls": Decimal("0.00"), "total_fare": Decimal("10.01")},
        ),
        (
            {"tips": 2.0},
            {"total_fare": Decimal("10.00"), "total_amount": Decimal("12.00")},
        ),
        (
            {"tips": NAN},
            {"tips": None, "total_fare": Decimal("10.00"), "total_amount": None},
        ),
        ({"driver_pay": 1e12, "tolls": INF}, {"driver_pay": None, "tolls": None}),
        ({"trip_miles": None}, {"trip_miles": Decimal("0.00"), "avg_speed_mph": None}),
        (
            {"trip_time": 0},
            {"trip_duration_minutes": Decimal("0.00"), "avg_speed_mph": None},
        ),
        (
            {"trip_time": 100},
            {
                "trip_duration_minutes": Decimal("1.67"),
                "avg_speed_mph": Decimal("72.00"),
            },
        ),
        (
            {"airport_fee": 0.001},
            {"airport_fee": Decimal("0.00"), "is_airport_trip": True},
        ),
        (
            {"wav_request_flag": "Y", "wav_match_flag": "y"},
            {"wav_request_flag": True, "wav_match_flag": False},
        ),
        (
            {"year": 2030, "month": 6},
            {"year": 2024, "month": 1, "day": 10, "trip_date": date(2024, 1, 10)},
        ),
        (
            {"pickup_datetime": datetime(2024, 3, 10, 2, 30)},
            {"pickup_hour": 2, "day_of_week": "Sunday"},
        ),
        (
            {"pickup_datetime": None},
            {"day_of_week": "Unknown", "is_weekend": False, "year": None},
        ),
    ],
)
def test_cleaned_values(spark, changes, wanted):
    cleaned_row = (
        cleaning.clean(create_dataframe(spark, [make_trip(**changes)]))
        .select(*wanted)
        .first()
    )
    assert cleaned_row.asDict() == wanted


@pytest.mark.parametrize(
    ("changes", "failed_rules"),
    [
        ({"trip_miles": 500.004, "base_passenger_fare": -0.004}, None),
        ({"trip_miles": None, "base_passenger_fare": None, "PULocationID": 999}, None),
        ({"request_datetime": PICKUP_TIME}, None),
        ({"trip_miles": 500.005}, "miles_range"),
        ({"trip_miles": NAN, "base_passenger_fare": -0.005}, "miles_range,fare_range"),
        ({"dropoff_datetime": PICKUP_TIME}, "dropoff_after_pickup"),
        ({"request_datetime": None}, "pickup_after_request"),
        (
            {"pickup_datetime": None},
            "pickup_present,dropoff_after_pickup,pickup_after_request",
        ),
        (
            {"hvfhs_license_num": "HV0003 ", "DOLocationID": None},
            "dropoff_zone_present,license_known",
        ),
    ],
)
def test_trip_is_either_valid_or_rejected(spark, changes, failed_rules):
    raw_df = create_dataframe(spark, [make_trip(**changes)])
    validation_results = [None] * len(validation.filter_valid_raw(raw_df).collect())
    validation_results += [
        row.failed_rules for row in validation.rejected_trips(raw_df).collect()
    ]
    assert validation_results == [failed_rules]
