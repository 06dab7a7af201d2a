"""The gold layer: full and incremental builds of the three daily marts and the route sketches."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, explode

from farelake.functions.calendar import Month, in_months, distinct_months
from farelake.operators import marts
from farelake.operators.layout import ROWS_PER_FILE, sorted_in_place
from farelake.operators.zones import find_renamed_zones
from farelake.plans.lakehouse import DAILY_ZONE, MARTS, ROUTE_SKETCHES, SILVER_TRIPS
from farelake.plans.silver import read_zones
from farelake.reports.estimates import build_monthly_route_sketches
from farelake.session import checkpoint, run_concurrently
from farelake.sources.partitions import Partition, collect_days
from farelake.sources.schemas import ROUTE
from farelake.sources.tables import Namespace, Table


def build_marts(
    silver: Namespace, gold: Namespace, names: Collection[str] = tuple(MARTS)
) -> None:
    """Rebuild the named marts from the silver trips and zones."""
    store_marts(silver.table(SILVER_TRIPS).read(), read_zones(silver), gold, names)


def store_marts(
    trips: DataFrame,
    zones: DataFrame,
    gold: Namespace,
    names: Collection[str] = tuple(MARTS),
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Overwrite the named marts and their schemas, writing compacted, clustered files."""
    mart_dfs = marts.build_from_trips(trips, zones, names, routes_by_day=True)
    tables = {
        name: _get_prepartitioned_table(gold, name).with_spec(
            max_rows_per_file=rows_per_file
        )
        for name in names
    }
    run_concurrently(
        gold.spark, [partial(tables[name].replace, mart_dfs[name]) for name in names]
    )


def rename_zones(
    silver: Namespace, gold: Namespace, zones: DataFrame
) -> dict[str, set[Partition]]:
    """Update the marts from silver's zone names to those in ``zones``, and return the rewritten partitions per mart.

    The affected days are derived from three columns of the silver trips, which an interrupted run cannot have changed.
    """
    trips_table = silver.table(SILVER_TRIPS)
    zone_days_df = (
        trips_table.read()
        .select("trip_date", explode(array(*ROUTE)).alias("LocationID"))
        .distinct()
    )
    affected_by_day = zone_days_df.join(
        find_renamed_zones(read_zones(silver), zones), "LocationID"
    ).groupBy("trip_date")
    has_new_borough = dict(affected_by_day.agg(bool_or("has_new_borough")).collect())
    days = {
        "daily_zone": list(has_new_borough),
        "daily_borough": list(filter(has_new_borough.get, has_new_borough)),
    }
    if stale_marts := [name for name in days if days[name]]:
        mart_dfs = marts.build_from_trips(
            trips_table.read(distinct_months(has_new_borough)), zones, stale_marts
        )
        run_concurrently(
            gold.spark,
            [
                partial(_replace_days, gold.table(MARTS[n]), mart_dfs[n], days[n])
                for n in stale_marts
            ],
        )
    return {
        name: _partitions_for_days(gold.table(MARTS[name]), days[name]) for name in days
    }


def refresh_marts(silver: Namespace, gold: Namespace, days: Collection[date]) -> None:
    """Recompute the mart partitions containing the given days from silver."""
    trips = silver.table(SILVER_TRIPS).read(distinct_months(days))
    store_days(
        checkpoint(marts.aggregate_totals(marts.as_totals(trips))),
        read_zones(silver),
        gold,
        days,
    )


def store_days(
    totals_df: DataFrame, zones: DataFrame, gold: Namespace, days: Collection[date]
) -> None:
    """Overwrite the mart partitions containing the given days. ``totals_df`` must cover those days' entire months."""
    mart_dfs = marts.build_from_totals(totals_df, zones, MARTS, routes_by_day=True)
    tables = {name: _get_prepartitioned_table(gold, name) for name in MARTS}
    run_concurrently(
        gold.spark,
        [partial(_replace_days, tables[name], mart_dfs[name], days) for name in MARTS],
    )


def merge_daily_zone(
    trips: DataFrame, zones: DataFrame, gold: Namespace, days: Collection[date]
) -> DataFrame:
    """Merge the given days' trip aggregates into ``daily_zone``, and return the inserted, updated and deleted keys.

    Only changed days are rewritten. They are rebuilt from the trips rather than from the mart, so retrying an
    interrupted merge produces the same mart.
    """
    mart = gold.table(DAILY_ZONE)
    partitions = _partitions_for_days(mart, days)
    new_df = checkpoint(
        marts.daily_zone(
            marts.as_totals(trips.filter(mart.in_partitions(partitions))), zones
        )
    )
    changes_df = checkpoint(marts.diff_daily_zone(mart.read(partitions), new_df))
    _replace_days(mart, new_df, collect_days(changes_df))
    return changes_df


def store_route_sketches(
    trips: DataFrame, gold: Namespace, months: Collection[Month] | None = None
) -> Table:
    """Overwrite the route sketches for the given months, or all, so multi-month queries need not scan the trips."""
    table = gold.table(ROUTE_SKETCHES)
    if months is None:
        table.replace(build_monthly_route_sketches(trips))
    else:
        table.replace_partitions(
            build_monthly_route_sketches(trips.filter(in_months(months))), months
        )
    return table


def _get_prepartitioned_table(gold: Namespace, name: str) -> Table:
    """Return a mart's table, configured to write a DataFrame built with ``routes_by_day``."""
    table = gold.table(MARTS[name])
    return table.with_spec(layout=sorted_in_place) if name == DAILY_ZONE.name else table


def _partitions_for_days(mart: Table, days: Collection[date]) -> set[Partition]:
    return {
        tuple(getattr(day, column) for column in mart.spec.partition_by) for day in days
    }


def _replace_days(mart: Table, rows: DataFrame, days: Collection[date]) -> None:
    partitions = _partitions_for_days(mart, days)
    mart.replace_partitions(rows.filter(mart.in_partitions(partitions)), partitions)
