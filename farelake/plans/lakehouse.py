"""Table definitions and storage locations for each lakehouse layer."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from farelake.operators.layout import ROWS_PER_FILE, one_file_per_partition, rebalanced
from farelake.sources import schemas
from farelake.sources.raw_area import RawArea
from farelake.sources.schemas import DAY, MONTH, PICKUP_MONTH
from farelake.sources.tables import Namespace, Table, TableSpec

BRONZE_TRIPS = TableSpec("trips", schemas.RAW_TRIPS, MONTH, may_widen=True)
BRONZE_ZONES = TableSpec("zones", schemas.ZONE_LIST)
DISTINCT_TRIPS = TableSpec(
    "distinct_trips",
    schemas.DISTINCT_TRIPS,
    PICKUP_MONTH,
    ("pickup_datetime",),
    rebalanced,
)

# No layout is set because the silver job clusters the trips before adding the derived columns.
SILVER_TRIPS = TableSpec(
    "trips",
    schemas.SILVER_TRIPS,
    MONTH,
    ("trip_date", "PULocationID"),
    max_rows_per_file=2 * ROWS_PER_FILE,
)
SILVER_ZONES = TableSpec("zones", schemas.ZONES)
ZONE_DIMENSION = TableSpec("zone_dimension", schemas.ZONES)
REJECTED_TRIPS = TableSpec(
    "rejected_trips", schemas.REJECTED_TRIPS, MONTH, layout=rebalanced
)
TRIP_LOADS = TableSpec("trip_loads", schemas.TRIP_LOADS)

DAILY_BOROUGH = TableSpec(
    "daily_borough",
    schemas.DAILY_BOROUGH,
    MONTH,
    ("trip_date", "pickup_borough"),
    one_file_per_partition,
)
DAILY_ZONE = TableSpec(
    "daily_zone",
    schemas.DAILY_ZONE,
    DAY,
    ("trip_date", "PULocationID"),
    one_file_per_partition,
)
DAILY_SERVICE = TableSpec(
    "daily_service",
    schemas.DAILY_SERVICE,
    MONTH,
    ("trip_date", "shared_request_flag"),
    one_file_per_partition,
)
MARTS = {spec.name: spec for spec in (DAILY_BOROUGH, DAILY_ZONE, DAILY_SERVICE)}
ROUTE_SKETCHES = TableSpec(
    "route_sketches", schemas.ROUTE_SKETCHES, MONTH, layout=one_file_per_partition
)
HOURLY_DEMAND = TableSpec(
    "hourly_demand",
    schemas.HOURLY_DEMAND,
    MONTH,
    ("hour_start", "PULocationID"),
    one_file_per_partition,
)

# Exports are unpartitioned so that the year, month and day columns are stored in the data files.
EXPORTS = {name: TableSpec(name, spec.schema) for name, spec in MARTS.items()}

SERVING_TABLES = {
    "daily_borough": TableSpec("daily_borough", schemas.SERVING_BOROUGH),
    "daily_zone": TableSpec("daily_zone", schemas.SERVING_ZONE),
    "daily_service": TableSpec("daily_service", schemas.SERVING_SERVICE),
}
LOAD_REJECTS = TableSpec("load_rejects", schemas.LOAD_REJECTS)
# The partition key is derived from trip_date, since a record's year and month may be null or inconsistent with it.
LATEST_DAILY_ZONE = TableSpec(
    "latest_daily_zone",
    {**schemas.SERVING_ZONE, "record_id": "bigint", "trip_month": "int"},
    ("trip_month",),
    ("trip_date", "pulocationid"),
    rebalanced,
)

LAYER_TABLES = {
    "bronze": (BRONZE_TRIPS, BRONZE_ZONES, DISTINCT_TRIPS),
    "silver": (SILVER_TRIPS, SILVER_ZONES, ZONE_DIMENSION, REJECTED_TRIPS, TRIP_LOADS),
    "gold": (*MARTS.values(), ROUTE_SKETCHES, HOURLY_DEMAND),
    "serving": (*SERVING_TABLES.values(), LOAD_REJECTS, LATEST_DAILY_ZONE),
}
TABLES = {
    f"{layer}.{spec.name}": spec
    for layer, specs in LAYER_TABLES.items()
    for spec in specs
}


@dataclass(frozen=True)
class Lakehouse:
    """Storage locations for one deployment: two inputs, four table namespaces, the export and the run state."""

    spark: SparkSession
    raw: RawArea
    zone_list: str
    bronze: Namespace
    silver: Namespace
    gold: Namespace
    export: Namespace
    serving: Namespace
    runs: str

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root_path: str,
        raw: str | None = None,
        zone_list: str | None = None,
        export: str | None = None,
    ) -> Lakehouse:
        """Create a lakehouse with its tables under ``root_path``. The other locations default to paths under it."""
        return cls(
            spark,
            raw=RawArea(spark, raw or f"{root_path}/raw/trips"),
            zone_list=zone_list or f"{root_path}/raw/zones.csv",
            export=Namespace(spark, export or f"{root_path}/export"),
            runs=f"{root_path}/runs",
            **{
                layer: Namespace(spark, f"{root_path}/{layer}")
                for layer in LAYER_TABLES
            },
        )

    def table(self, name: str) -> Table:
        """One of the ``TABLES`` by its full name, such as ``silver.trips``."""
        return getattr(self, name.split(".")[0]).table(TABLES[name])

    def register(self, prefix: str = "") -> None:
        """Expose the tables to SQL as ``bronze.trips``, ``gold.daily_zone`` and so on.

        Jobs keep the names up to date from then on. A session with a catalog of its own calls this again, which
        rewrites no data. Deployments that share a catalog need different prefixes for their database names.
        """
        for layer, specs in LAYER_TABLES.items():
            getattr(self, layer).register(f"{prefix}{layer}", specs)
