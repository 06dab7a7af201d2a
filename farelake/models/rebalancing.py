"""Hourly rebalancing of empty vehicles from surplus zones to deficit zones."""

from __future__ import annotations

import math
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    exp,
    explode,
    expr,
    hour,
    lit,
    ln,
    pmod,
    sequence,
    to_date,
)

from farelake.functions.calendar import hour_start
from farelake.functions.columns import explode_rows, sum_columns
from farelake.operators import graphs
from farelake.operators.joins import broadcast_if_small
from farelake.session import checkpoint
from farelake.sources.schemas import ROUTE

# Pickle this module by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOVES_SCHEMA = "hour_start timestamp_ntz, from_zone int, to_zone int, vehicles long, drive_seconds long, leaves_borough boolean"
# Target number of balance rows per batch, so more hours increase the task count rather than the task size.
_BALANCES_PER_BATCH = 250_000
# Sentinel for a null zone. It is outside the 32-bit range of zone IDs and sorts first, like null.
_NO_ZONE = -(2**32)
# Sentinel cost that exceeds any real path cost.
_UNREACHABLE_COST = 2**61


def rebalancing_plan(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per move, with the number of ``vehicles`` to send between two zones for a given date and hour.

    A zone's supply is its dropoffs in the previous hour, and its demand is its pickups. Surplus is matched to deficit
    greedily, shortest drive time first, until either runs out. ``drive_seconds`` is the shortest-path time over
    observed routes. Moves with no path have a null drive time and are allocated last, starting with those within the
    same borough.

    Each hour is planned independently and considers at most a quarter of all zone pairs, regardless of trip volume.
    Only balances and drive times are shuffled; zone pairs are materialized inside the task, one hour at a time.
    """
    spark = trips.sparkSession
    edges = checkpoint(typical_drive_times(trips).toDF("source", "target", "weight"))
    drive_times = (
        graphs.shortest_paths(edges)
        .drop("hops")
        .toDF("from_zone", "to_zone", "drive_seconds")
    )
    balances = checkpoint(
        hourly_balances(trips)
        .filter("hour_start IS NOT NULL")
        .join(
            broadcast_if_small(zones.selectExpr("LocationID AS zone", "borough")),
            "zone",
            "left",
        )
    )
    num_batches = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(balances.count() / _BALANCES_PER_BATCH),
    )
    balances = balances.withColumn(
        "batch", pmod(F.hash("hour_start"), lit(num_batches))
    )
    drive_times = drive_times.withColumn(
        "batch", explode(sequence(lit(0), lit(num_batches - 1)))
    )
    grouped_balances, grouped_times = (
        df.repartitionById(num_batches, "batch").groupBy("batch")
        for df in (balances, drive_times)
    )
    return (
        grouped_balances.cogroup(grouped_times)
        .applyInArrow(_plan_hours, _MOVES_SCHEMA)
        .select(
            to_date("hour_start").alias("trip_date"),
            hour("hour_start").alias("hour_of_day"),
            "*",
        )
        .drop("hour_start")
    )


def typical_drive_times(trips: DataFrame) -> DataFrame:
    """Return the geometric mean trip time per inter-zone route, which limits the influence of very long trips."""
    return (
        trips.filter("trip_time_seconds > 0 AND PULocationID <> DOLocationID")
        .groupBy(*ROUTE)
        .agg(F.round(exp(avg(ln("trip_time_seconds")))).cast("int"))
        .toDF("from_zone", "to_zone", "drive_seconds")
    )


def hourly_balances(trips: DataFrame) -> DataFrame:
    """Return the nonzero balances per zone and hour: the previous hour's dropoffs minus the current hour's pickups."""
    next_hour = hour_start("dropoff_datetime") + expr("INTERVAL 1 HOUR")
    events = explode_rows(
        {"hour_start": next_hour, "zone": "DOLocationID", "balance": lit(1)},
        {
            "hour_start": hour_start("pickup_datetime"),
            "zone": "PULocationID",
            "balance": lit(-1),
        },
    )
    return (
        trips.select(events)
        .groupBy("hour_start", "zone")
        .agg(*sum_columns("balance"))
        .filter("balance <> 0")
    )


def _plan_hours(balances: pa.Table, drive_times: pa.Table) -> pa.Table:
    """Compute the rebalancing moves for a batch of complete hours."""
    balances = balances.sort_by(
        [("hour_start", "ascending"), ("zone", "ascending")], null_placement="at_start"
    )
    balance = balances["balance"].to_numpy()
    borough = (
        balances["borough"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    zone_columns = (balances["zone"], drive_times["from_zone"], drive_times["to_zone"])
    zone_ids = [
        column.cast(pa.int64()).fill_null(_NO_ZONE).to_numpy()
        for column in zone_columns
    ]
    unique_ids = np.unique(np.concatenate(zone_ids))
    zone, origin, destination = map(unique_ids.searchsorted, zone_ids)
    # Append a sentinel route key that matches no pair, so searchsorted always returns a valid index.
    route_keys, order = np.unique(
        np.append(origin * len(unique_ids) + destination, len(unique_ids) ** 2),
        return_index=True,
    )
    route_seconds = np.append(
        drive_times["drive_seconds"].to_numpy(), _UNREACHABLE_COST
    )[order]

    moves = [np.empty((5, 0), np.int64)]
    hour_offsets = np.unique(balances["hour_start"].to_numpy(), return_index=True)[1]
    for start, end in pairwise([*hour_offsets, len(balance)]):
        surplus_idx, deficit_idx = (
            start + np.flatnonzero(sign * balance[start:end] > 0) for sign in (1, -1)
        )
        pair_keys = zone[surplus_idx, None] * len(unique_ids) + zone[deficit_idx]
        route_idx = route_keys.searchsorted(pair_keys)
        seconds = np.where(
            route_keys[route_idx] == pair_keys,
            route_seconds[route_idx],
            _UNREACHABLE_COST,
        )
        leaves_borough = (borough[surplus_idx, None] != borough[deficit_idx]) | (
            borough[deficit_idx] < 0
        )
        allocation = _allocate_greedily(
            2 * seconds + leaves_borough, balance[surplus_idx], -balance[deficit_idx]
        )
        move_idx = allocation.nonzero()
        moves.append(
            np.stack(
                [
                    surplus_idx[move_idx[0]],
                    deficit_idx[move_idx[1]],
                    allocation[move_idx],
                    seconds[move_idx],
                    leaves_borough[move_idx],
                ]
            )
        )
    source, target, vehicles, seconds, leaves_borough = np.hstack(moves)
    return pa.table(
        {
            "hour_start": balances["hour_start"].take(source),
            "from_zone": balances["zone"].take(source),
            "to_zone": balances["zone"].take(target),
            "vehicles": vehicles,
            "drive_seconds": pa.array(seconds, mask=seconds == _UNREACHABLE_COST),
            "leaves_borough": leaves_borough.astype(bool),
        }
    )


def _allocate_greedily(
    costs: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Allocate supply (rows) to demand (columns) in ascending order of cost, breaking ties by lowest index.

    A pair with the lowest remaining cost in both its row and its column cannot lose vehicles to an earlier move, so
    all such pairs are allocated in the same iteration.
    """
    allocation = np.zeros_like(costs)
    supply = supply.copy()
    demand = demand.copy()
    while supply.any() and demand.any():
        rows = np.flatnonzero(supply)
        columns = np.flatnonzero(demand)
        remaining_costs = costs[rows][:, columns]
        best_column = remaining_costs.argmin(axis=1)
        is_mutual_best = remaining_costs.argmin(axis=0)[best_column] == np.arange(
            len(rows)
        )
        source = rows[is_mutual_best]
        target = columns[best_column[is_mutual_best]]
        allocation[source, target] = vehicles = np.minimum(
            supply[source], demand[target]
        )
        supply[source] -= vehicles
        demand[target] -= vehicles
    return allocation
