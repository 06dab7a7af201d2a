"""The bronze layer: trips and zones exactly as received, for audit and reprocessing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from farelake.functions.calendar import Month
from farelake.operators.editions import get_latest_deliveries
from farelake.plans.lakehouse import BRONZE_TRIPS, BRONZE_ZONES
from farelake.sources.partitions import collect_months
from farelake.sources.raw_area import RawArea
from farelake.sources.tables import Namespace, Table

log = logging.getLogger(__name__)


def load_trips(
    raw: RawArea, bronze: Namespace, table_name: str = BRONZE_TRIPS.name
) -> Table:
    """Overwrite the bronze trips table and its schema with all data in the raw area.

    The new schema has the declared columns plus any extra columns found in the source files.
    """
    raw_df = raw.read_all_columns()
    table = bronze.table(BRONZE_TRIPS, table_name).with_spec(schema=dict(raw_df.dtypes))
    observation = Observation()
    table.replace(raw_df.observe(observation, count("*").alias("records")))
    log.info(
        "Loaded %d trips with %d columns into %s.",
        observation.get["records"],
        len(raw_df.columns),
        table.path,
    )
    if added_columns := [
        column for column in raw_df.columns if column not in BRONZE_TRIPS.schema
    ]:
        log.warning("Columns added to %s: %s.", table.path, ", ".join(added_columns))
    return table


def load_zones(zone_list: DataFrame, bronze: Namespace) -> Table:
    """Overwrite the bronze zones table. A zone list whose columns do not match the table's is rejected."""
    table = bronze.table(BRONZE_ZONES)
    table.replace_keeping_schema(zone_list)
    log.info("Loaded %d zones into %s.", table.read().count(), table.path)
    return table


def replace_months(deliveries: DataFrame, trips_table: Table) -> list[Month]:
    """Overwrite each delivered month of a bronze table with its latest delivery, and return those months.

    Only the affected partitions are written, and an interrupted run is safe to retry. Overwritten rows are lost;
    use ``history.apply_deliveries`` to retain them.
    """
    trips_table.replace_partitions(get_latest_deliveries(deliveries))
    return collect_months(deliveries)
