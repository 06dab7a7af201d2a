"""Apply reissued monthly files to bronze while retaining the full version history.

Once a month receives a delivery, each of its versions is stored as a partition of the history table, so the version
current at any point in time can be determined from partition paths alone. Months that were never reissued are stored
only in bronze.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from farelake.functions.calendar import Month
from farelake.functions.columns import union_all
from farelake.plans.lakehouse import BRONZE_TRIPS
from farelake.sources import files, schemas
from farelake.sources.literals import create_literal_df
from farelake.sources.partitions import Partition, collect_partitions
from farelake.sources.tables import Namespace, Table, TableSpec

# The edition column identifies a version: its delivery time in epoch microseconds, or null for the initial load.
_VERSION_KEY = (*schemas.MONTH, "edition")
_METADATA_SCHEMA = {
    "delivered_at": "timestamp_ntz",
    "edition": "bigint",
    "part": "bigint",
}
TRIP_VERSIONS = TableSpec(
    "trip_editions",
    {**schemas.RAW_TRIPS, **_METADATA_SCHEMA},
    (*_VERSION_KEY, "part"),
    may_widen=True,
)
_EPOCH = datetime(1970, 1, 1)

# A month's state in bronze: a version, no data, or unknown because a restore has not finished.
_VersionState = int | str | None
_NOTHING, _UNKNOWN = "nothing", "unknown"


def apply_deliveries(
    deliveries: DataFrame, bronze: Namespace, part: int = 0
) -> list[Month]:
    """Record the deliveries in the history table, update the bronze trips, and return the rewritten months.

    Deliveries may arrive out of order: one that is already superseded is recorded but not applied to the trips table.
    A delivery may be split into batches, each with its own ``part`` number. Calls are idempotent, even if interrupted.
    """
    trips_table = bronze.table(BRONZE_TRIPS)
    history_table = bronze.table(TRIP_VERSIONS)
    incoming_df = _with_history_columns(deliveries, part)
    incoming_versions = set(collect_partitions(incoming_df, _VERSION_KEY))

    if unversioned_months := {
        version[:2] for version in incoming_versions
    } - _get_versioned_months(history_table):
        initial_df = _as_initial_version(
            trips_table.widened(unversioned_months).read(unversioned_months)
        )
        history_table.replace_partitions(_with_history_columns(initial_df, part=0))
    history_table.replace_partitions(incoming_df)

    latest_versions = incoming_versions & _get_versions_as_of(
        history_table, datetime.max
    )
    if latest_versions:
        trips_table.replace_partitions(
            _read_version_rows(history_table, latest_versions)
        )
        _update_version_state(history_table, _versions_by_month(latest_versions))
    return sorted(_versions_by_month(latest_versions))


def read_as_of(bronze: Namespace, moment: datetime = datetime.max) -> DataFrame:
    """Read the bronze trips as of a wall-clock delivery time, with each row's ``delivered_at``."""
    trips_table = bronze.table(BRONZE_TRIPS)
    history_table = bronze.table(TRIP_VERSIONS)
    unversioned_months = set(trips_table.partitions()) - _get_versioned_months(
        history_table
    )
    dfs = [
        _as_initial_version(
            trips_table.widened(unversioned_months).read(unversioned_months)
        )
    ]
    if versions := _get_versions_as_of(history_table, moment):
        dfs.append(
            history_table.widened(versions).read(versions).drop("edition", "part")
        )
    return union_all(dfs)


@contextmanager
def restoring(bronze: Namespace, moment: datetime) -> Iterator[list[Month]]:
    """Restore bronze to an earlier or later point in time, and yield the affected months.

    Months are marked as restored only after the ``with`` block completes, so retrying an interrupted restore yields
    them again. The history table retains all versions, so a restore is reversible.
    """
    history_table = bronze.table(TRIP_VERSIONS)
    target_state = _versions_by_month(_get_versions_as_of(history_table, moment))
    months = sorted(
        month
        for month, state in _read_version_state(history_table).items()
        if state != target_state.get(month, _NOTHING)
    )
    if months:
        _update_version_state(history_table, dict.fromkeys(months, _UNKNOWN))
        versions = {
            (*month, target_state[month]) for month in months if month in target_state
        }
        bronze.table(BRONZE_TRIPS).replace_partitions(
            _read_version_rows(history_table, versions), months
        )
    yield months
    if months:
        _update_version_state(
            history_table,
            {month: target_state.get(month, _NOTHING) for month in months},
        )


def get_current_versions(bronze: Namespace) -> DataFrame:
    """Return the current version's ``delivered_at`` for each replaced or added ``year`` and ``month``."""
    entries = _read_version_state(bronze.table(TRIP_VERSIONS)).items()
    rows = [
        (*month, _EPOCH + timedelta(microseconds=version))
        for month, version in entries
        if isinstance(version, int)
    ]
    return create_literal_df(
        bronze.spark,
        rows,
        {"year": "int", "month": "int", "delivered_at": "timestamp_ntz"},
    )


def _read_version_state(history_table: Table) -> dict[Month, _VersionState]:
    saved_state = json.loads(
        files.read_text(
            history_table.spark, f"{history_table.path}/_held", default="[]"
        )
    )
    return _versions_by_month(
        [*_get_versions_as_of(history_table, datetime.max), *saved_state]
    )


def _update_version_state(
    history_table: Table, changes: Mapping[Month, _VersionState]
) -> None:
    entries = [
        (*month, version)
        for month, version in {**_read_version_state(history_table), **changes}.items()
    ]
    files.write_text(
        history_table.spark, f"{history_table.path}/_held", json.dumps(entries)
    )


def _versions_by_month(versions: Iterable[Sequence]) -> dict[Month, _VersionState]:
    return {Month(year, month): version for year, month, version in versions}


def _read_version_rows(history_table: Table, versions: set[Partition]) -> DataFrame:
    """Read the given versions with all of their source columns, dropping the history metadata."""
    return history_table.widened(versions).read(versions).drop(*_METADATA_SCHEMA)


def _as_initial_version(trips: DataFrame) -> DataFrame:
    return trips.withColumn("delivered_at", lit(None).cast("timestamp_ntz"))


def _with_history_columns(rows: DataFrame, part: int) -> DataFrame:
    seconds = (col("delivered_at") - lit(str(_EPOCH)).cast("timestamp_ntz")).cast(
        "decimal(24,6)"
    )
    return rows.withColumns(
        {
            "edition": (seconds * 1_000_000).cast("bigint"),
            "part": lit(part).cast("bigint"),
        }
    )


def _get_versioned_months(history_table: Table) -> set[Partition]:
    return {partition[:2] for partition in history_table.partitions()}


def _get_versions_as_of(history_table: Table, moment: datetime) -> set[Partition]:
    """Return the latest version of each month as of ``moment``."""
    cutoff = (moment - _EPOCH) // timedelta(microseconds=1)
    versions = {partition[:3] for partition in history_table.partitions()}
    initial = [version for version in versions if version[2] is None]
    delivered = sorted(
        version
        for version in versions
        if version[2] is not None and version[2] <= cutoff
    )
    return set({version[:2]: version for version in initial + delivered}.values())
