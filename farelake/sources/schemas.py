"""Explicit schemas, as mappings of column name to SQL type, so that no job relies on schema inference."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to DDL for Spark's readers. Varchar maps to string, as lengths are validated at load time."""
    return ", ".join(
        f"`{name}` {'string' if dtype.startswith('varchar') else dtype}"
        for name, dtype in schema.items()
    )


# Fare components, in summation order.
FARE_COLUMNS = (
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
)
MONEY_COLUMNS = (*FARE_COLUMNS, "tips", "driver_pay")
CODE_COLUMNS = ("hvfhs_license_num", "dispatching_base_num", "originating_base_num")
TIME_COLUMNS = (
    "request_datetime",
    "on_scene_datetime",
    "pickup_datetime",
    "dropoff_datetime",
)
FLAG_COLUMNS = (
    "shared_request_flag",
    "shared_match_flag",
    "access_a_ride_flag",
    "wav_request_flag",
    "wav_match_flag",
)
ROUTE = ("PULocationID", "DOLocationID")
MONTH = ("year", "month")
DAY = (*MONTH, "day")
PICKUP_MONTH = ("pickup_year", "pickup_month")

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(12,2)"

_COMMON_TRIP_FIELDS = {
    **dict.fromkeys(CODE_COLUMNS, "string"),
    **dict.fromkeys(TIME_COLUMNS, "timestamp_ntz"),
    **dict.fromkeys(ROUTE, "int"),
}

TRIP_FILE = {
    **_COMMON_TRIP_FIELDS,
    "trip_miles": "double",
    "trip_time": "int",
    **dict.fromkeys(MONEY_COLUMNS, "double"),
    **dict.fromkeys(FLAG_COLUMNS, "string"),
}
RAW_TRIPS = {**TRIP_FILE, **dict.fromkeys(MONTH, "int")}
DELIVERIES = {**RAW_TRIPS, "district_fee": "double", "delivered_at": "timestamp_ntz"}
REJECTED_TRIPS = {**RAW_TRIPS, "failed_rules": "string"}
DISTINCT_TRIPS = {
    **TRIP_FILE,
    "fingerprint": "bigint",
    **dict.fromkeys(PICKUP_MONTH, "int"),
}

SILVER_TRIPS = {
    **_COMMON_TRIP_FIELDS,
    "trip_miles": AMOUNT_TYPE,
    "trip_time_seconds": "int",
    **dict.fromkeys(MONEY_COLUMNS, AMOUNT_TYPE),
    **dict.fromkeys(FLAG_COLUMNS, "boolean"),
    "trip_date": "date",
    "pickup_hour": "int",
    "day_of_week": "string",
    "is_weekend": "boolean",
    **dict.fromkeys(
        ("trip_duration_minutes", "total_fare", "total_amount", "avg_speed_mph"),
        AMOUNT_TYPE,
    ),
    "is_airport_trip": "boolean",
    **dict.fromkeys(DAY, "int"),
    "processing_timestamp": "timestamp",
}
# Row counts per pickup date for each load of a monthly file. Rejected rows have a null trip_date.
TRIP_LOADS = {
    **dict.fromkeys(MONTH, "int"),
    "trip_date": "date",
    "records": "bigint",
    "valid_records": "bigint",
    "processing_timestamp": "timestamp",
}

ZONE_LIST = {
    "LocationID": "int",
    "Borough": "string",
    "Zone": "string",
    "service_zone": "string",
}
ZONES = {
    "LocationID": "int",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}
ZONE_FILE_LINES = {"line_no": "bigint", "line": "string"}
LICENSEES = {"hvfhs_license_num": "string", "company": "string"}
STAGED_RECORDS = {
    "record_id": "bigint",
    "folder": "string",
    "file_name": "string",
    "payload": "string",
}
LOAD_REJECTS = {
    "record_id": "bigint",
    **dict.fromkeys(
        ("folder", "file_name", "reason", "failed_columns", "payload"), "string"
    ),
}

_CALENDAR_FIELDS = {
    "trip_date": "date",
    "day_of_week": "string",
    "is_weekend": "boolean",
}
_AVERAGE_FIELDS = dict.fromkeys(
    ("avg_trip_distance", "avg_trip_duration", "avg_fare_per_trip"), AMOUNT_TYPE
)

DAILY_BOROUGH = {
    **_CALENDAR_FIELDS,
    "pickup_borough": "string",
    "dropoff_borough": "string",
    "trip_count": "bigint",
    **dict.fromkeys(
        (
            "total_revenue",
            "total_fare",
            "total_tips",
            "total_driver_pay",
            "total_distance",
        ),
        TOTAL_TYPE,
    ),
    **_AVERAGE_FIELDS,
    **dict.fromkeys(MONTH, "int"),
}
DAILY_ZONE = {
    "trip_date": "date",
    **dict.fromkeys(ROUTE, "int"),
    "is_airport_trip": "boolean",
    "trip_count": "bigint",
    "total_revenue": TOTAL_TYPE,
    **_AVERAGE_FIELDS,
    "total_driver_pay": TOTAL_TYPE,
    **{
        f"{prefix}_{name}": "string"
        for prefix in ("pickup", "dropoff")
        for name in ("zone", "borough", "service_zone")
    },
    **dict.fromkeys(DAY, "int"),
}
DAILY_SERVICE = {
    **_CALENDAR_FIELDS,
    "shared_request_flag": "boolean",
    "wav_request_flag": "boolean",
    "trip_count": "bigint",
    "total_revenue": TOTAL_TYPE,
    "avg_fare_per_trip": AMOUNT_TYPE,
    "shared_matched_count": "bigint",
    "wav_matched_count": "bigint",
    "avg_trip_distance": AMOUNT_TYPE,
    "avg_trip_duration": AMOUNT_TYPE,
    **dict.fromkeys(MONTH, "int"),
}
HOURLY_DEMAND = {
    "hour_start": "timestamp_ntz",
    "PULocationID": "int",
    **dict.fromkeys(("trips", "shared_requests", "wav_requests"), "bigint"),
    "total_revenue": "decimal(22,2)",
    **dict.fromkeys(MONTH, "int"),
}
ROUTE_SKETCHES = {
    "hvfhs_license_num": "string",
    **dict.fromkeys(MONTH, "int"),
    "trips": "bigint",
    "sketch": "binary",
}


def _to_serving_schema(mart_schema: Schema, **max_lengths: int) -> Schema:
    """Convert a mart schema for the warehouse: lowercase names, bigint integers, string flags and varchar limits."""
    warehouse_types = {"int": "bigint", "boolean": "string"}
    return {
        name.lower(): (
            f"varchar({max_lengths[name]})"
            if name in max_lengths
            else warehouse_types.get(dtype, dtype)
        )
        for name, dtype in mart_schema.items()
    }


# Keyword arguments set each serving column's maximum length in characters.
SERVING_BOROUGH = _to_serving_schema(DAILY_BOROUGH)
SERVING_ZONE = _to_serving_schema(
    DAILY_ZONE,
    is_airport_trip=10,
    pickup_zone=100,
    pickup_borough=50,
    pickup_service_zone=50,
    dropoff_zone=100,
    dropoff_borough=50,
    dropoff_service_zone=50,
)
SERVING_SERVICE = _to_serving_schema(
    DAILY_SERVICE,
    day_of_week=20,
    is_weekend=10,
    shared_request_flag=10,
    wav_request_flag=10,
)
