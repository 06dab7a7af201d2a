"""Input data sources for the registered queries.

A *dataset* is a directory with one Parquet table per input. Every query accepts one as ``(spark, data_dir)``. Reports
and models also accept a lakehouse directory, in which case they read the materialized layers instead of deriving them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.calendar import Month
from farelake.operators import marts, validation, zones
from farelake.plans.lakehouse import Lakehouse
from farelake.plans.silver import read_zones, get_active_rules
from farelake.session import new_work_folder
from farelake.sources import schemas

# Default reporting period for the queries.
FIRST_MONTH = Month(2024, 1)
LAST_MONTH = Month(2026, 4)


@dataclass(frozen=True)
class Dataset:
    """Input tables and the layers lazily derived from them.

    A report on a derived layer runs as a single query over the raw trips, so unused columns are pruned.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def raw(self) -> DataFrame:
        """The monthly trip files as first published, with their file year and month."""
        return self._read("trips_raw", schemas.RAW_TRIPS)

    @cached_property
    def deliveries(self) -> DataFrame:
        """The late-arriving monthly files, with their delivery timestamps."""
        return self._read("trip_deliveries", schemas.DELIVERIES)

    @cached_property
    def stage(self) -> DataFrame:
        """The JSON records staged for loading into the serving tables."""
        return self._read("staged_records", schemas.STAGED_RECORDS)

    @cached_property
    def zone_list(self) -> DataFrame:
        """The current zone lookup table."""
        return self._read("zone_lookup", schemas.ZONE_LIST)

    @cached_property
    def zone_file_lines(self) -> DataFrame:
        """The lines of an updated zone lookup CSV file, with line numbers."""
        return self._read("zone_file_lines", schemas.ZONE_FILE_LINES)

    @cached_property
    def licensees(self) -> DataFrame:
        """The license-to-company lookup table."""
        return self._read("licensees", schemas.LICENSEES)

    @cached_property
    def rules(self) -> validation.Rules:
        """The trip validation rules."""
        return validation.DEFAULT_RULES

    @cached_property
    def trips(self) -> DataFrame:
        """The cleaned, valid trips."""
        return validation.get_valid_trips(self.raw, self.rules)

    @cached_property
    def zones(self) -> DataFrame:
        """The zone dimension, with one row per zone id."""
        return zones.build_dimension(self.zone_list)

    def marts(self, *names: str) -> list[DataFrame]:
        """Return the named daily marts, all built from the same snapshot of the trips."""
        return list(marts.build_from_trips(self.trips, self.zones, names).values())

    def mart(self, name: str) -> DataFrame:
        """Return the named daily mart."""
        return self.marts(name)[0]

    def new_lakehouse(self) -> Lakehouse:
        """Create an empty lakehouse in a new directory on shared storage, using this dataset's zone lookup table."""
        return Lakehouse.at(
            self.spark, new_work_folder(self.spark), zone_list=self._path("zone_lookup")
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: schemas.Schema) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(self._path(table))


class StoredLayers(Dataset):
    """A dataset backed by the materialized layers of a lakehouse."""

    @cached_property
    def lake(self) -> Lakehouse:
        """The lakehouse rooted at ``folder``."""
        return Lakehouse.at(self.spark, self.folder)

    @cached_property
    def raw(self) -> DataFrame:
        """The bronze trips."""
        return self.lake.table("bronze.trips").read()

    @cached_property
    def zone_list(self) -> DataFrame:
        """The bronze zones."""
        return self.lake.table("bronze.zones").read()

    @cached_property
    def rules(self) -> validation.Rules:
        """The silver layer's active validation rules."""
        return get_active_rules(self.lake.silver)

    @cached_property
    def trips(self) -> DataFrame:
        """The silver trips."""
        return self.lake.table("silver.trips").read()

    @cached_property
    def zones(self) -> DataFrame:
        """The silver zones, one row per id."""
        return read_zones(self.lake.silver)

    def marts(self, *names: str) -> list[DataFrame]:
        """Read the named gold tables."""
        return [self.lake.table(f"gold.{name}").read() for name in names]


def open_layers(spark: SparkSession, data_dir: str) -> Dataset:
    """Return ``StoredLayers`` if the directory contains a lakehouse, otherwise a ``Dataset``."""
    layers = StoredLayers(spark, data_dir)
    return (
        layers
        if layers.lake.table("bronze.trips").exists()
        else Dataset(spark, data_dir)
    )
