"""Tests that compare models with brute-force results and evaluate them on held-out trips."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from farelake.datasets import LAST_MONTH, Dataset
from farelake.models import (
    demand_clusters,
    demand_forecast,
    fare_rates,
    queries,
    rebalancing,
    shared_match,
    trip_duration,
)
from farelake.operators import cleaning, graphs
from farelake.sources import schemas
from tests.support import (
    to_multiset,
    run_reference_sql,
    create_dataframe,
    get_physical_plan,
    to_records,
    create_silver_dataframe,
    make_trip,
)


def load_valid_trips(data_dir):
    return run_reference_sql("silver_trips", data_dir).to_pandas()


def root_mean_square(values):
    return math.sqrt(np.mean(np.square(values)))


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_fare_rates_match_least_squares(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    groups = (
        load_valid_trips(data_dir)
        .query("trip_time_seconds > 0")
        .groupby(["hvfhs_license_num", "year"])
    )
    fits = queries.fare_rate_fit(spark, data_dir).collect()
    assert len(fits) == 2 * groups.ngroups
    for fit in fits:
        group = groups.get_group((fit.hvfhs_license_num, fit.year)).dropna(
            subset=fit.target
        )
        features = group.assign(one=1)[
            ["one", "trip_miles", "trip_duration_minutes"]
        ].to_numpy(float)
        targets = group[fit.target].to_numpy(float)
        rates, _, rank, _ = np.linalg.lstsq(features, targets)
        assert fit.trips == len(group)
        if len(group) >= 30 and rank == 3:
            assert fit[4:] == pytest.approx(
                (*rates, root_mean_square(features @ rates - targets)),
                rel=1e-7,
                abs=1e-9,
            )
        else:
            assert fit[4:] == (None,) * 4


def test_fare_rates_are_null_for_collinear_features(spark):
    trips_df = create_silver_dataframe(
        spark, [make_trip(minutes=3 * i + 1, trip_miles=i / 10) for i in range(40)]
    )
    assert to_multiset(fare_rates.fit_rates(trips_df), "trips", "per_mile", "rmse") == {
        (40, None, None): 2
    }


@pytest.mark.parametrize("dataset", ["small", "medium"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    backtest_df, errors = demand_forecast.backtest(
        Dataset(spark, data_dir).trips, LAST_MONTH
    )
    results = backtest_df.toPandas()
    trips = load_valid_trips(data_dir)
    daily_counts = Counter(zip(trips.PULocationID, trips.trip_date))
    last_week = {
        day.weekday(): day
        for day in (date(2026, 3, 25) + timedelta(days) for days in range(7))
    }

    assert len(results) == 30 * len(
        {zone for zone, day in daily_counts if day < LAST_MONTH.first_day}
    )
    for zone, day, actual, naive, forecast in results.itertuples(index=False):
        assert (actual, naive) == (
            daily_counts[zone, day],
            daily_counts[zone, last_week[day.weekday()]],
        )
        assert 0 <= forecast < math.inf
    assert results.forecast_trips.sum() == pytest.approx(
        results.actual_trips.sum(), rel=0.25
    )
    assert errors.forecast_error == pytest.approx(
        root_mean_square(results.forecast_trips - results.actual_trips)
    )
    assert errors.forecast_error < 0.9 * root_mean_square(
        results.naive_trips - results.actual_trips
    )


def test_forecast_ignores_future_data_and_duplicate_spikes(spark):
    history = [
        make_trip(f"{date(2026, 3, 31) - timedelta(days)} 08:00")
        for days in range(60)
        for _ in range(2)
    ]
    noise = [make_trip("2026-03-30 09:00")] * 100 + [
        make_trip("2026-04-02 09:00", PULocationID=7)
    ] * 100
    daily_df = demand_forecast.daily_pickups(
        create_silver_dataframe(spark, history + noise)
    )
    assert to_multiset(
        demand_forecast.forecast(daily_df, LAST_MONTH),
        "PULocationID",
        "round(forecast_trips, 9)",
    ) == {(1, 2): 30}


def test_forecast_uses_history_regardless_of_age(spark):
    daily_df = spark.range(600).selectExpr(
        "1 PULocationID", "DATE '2025-09-15' - int(id) trip_date", "100L trips"
    )
    outliers_df = spark.sql(
        "VALUES (1, DATE '2026-03-20', 1L), (1, DATE '0001-01-01', 1L)"
    )
    assert to_multiset(
        demand_forecast.forecast(daily_df.union(outliers_df), LAST_MONTH),
        "round(forecast_trips)",
    ) == {100: 30}


def test_duration_model_beats_median_baseline(spark, small):
    predictions_df, errors = trip_duration.backtest(
        Dataset(spark, small).trips, queries.TEST_FROM
    )
    results = predictions_df.toPandas()
    trips_with_duration = load_valid_trips(small).query("trip_time_seconds > 0")
    median = trips_with_duration.query("year < 2026").trip_time_seconds.median()
    assert sorted(results.trip_time_seconds) == sorted(
        trips_with_duration.query("year >= 2026").trip_time_seconds
    )
    assert errors.model_error == pytest.approx(
        (results.predicted_seconds - results.trip_time_seconds).abs().mean()
    )
    assert errors.median_error == pytest.approx(
        (results.trip_time_seconds - median).abs().mean(), rel=0.01
    )
    assert errors.model_error < 0.6 * errors.median_error


def test_duration_model_has_no_target_leakage(spark, odd):
    holdout_trips = [
        make_trip("2026-02-01 08:00", minutes, PULocationID=777, trip_miles=0.0)
        for minutes in (1, 500)
    ]
    trips_df = Dataset(spark, odd).trips.union(
        create_silver_dataframe(spark, holdout_trips)
    )
    results = trip_duration.backtest(trips_df, queries.TEST_FROM)[0].toPandas()
    assert (
        np.isfinite(results.predicted_seconds).all()
        and (results.predicted_seconds > 0).all()
    )
    assert (
        results.groupby(list(trip_duration.INPUTS)).predicted_seconds.nunique() == 1
    ).all()
    assert (results.PULocationID == 777).sum() == 2


def test_match_model_auc_on_holdout_requests(spark, medium):
    predictions_df, reported_auc = shared_match.backtest(
        Dataset(spark, medium).trips, queries.TEST_FROM
    )
    results = predictions_df.toPandas()
    matched, unmatched = (
        results.match_probability[results.shared_match_flag == flag].to_numpy()
        for flag in (True, False)
    )
    auc = (np.sign(matched[:, None] - unmatched).mean() + 1) / 2
    assert len(results) == len(
        load_valid_trips(medium).query("shared_request_flag and year >= 2026")
    )
    assert results.match_probability.between(0, 1).all()
    assert auc > 0.6 and reported_auc == pytest.approx(auc, abs=0.001)


def test_match_probability_uses_default_without_training_data(spark):
    trips_df = create_silver_dataframe(
        spark, [make_trip("2026-02-01 08:00", shared_request_flag="Y")] * 2
    )
    predictions_df, auc = shared_match.backtest(trips_df, queries.TEST_FROM)
    assert (to_multiset(predictions_df, "match_probability"), auc) == ({0.5: 2}, None)


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_zones_are_assigned_to_nearest_centroid(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    trips = load_valid_trips(data_dir)
    counts = pd.crosstab(trips.PULocationID, trips.pickup_hour)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    zones = (
        queries.zone_demand_clusters(spark, data_dir)
        .toPandas()
        .set_index("PULocationID")
        .sort_index()
    )
    centroids = profiles.groupby(zones.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert (list(zones.trips), list(zones.peak_hour)) == (
        list(counts.sum(axis=1)),
        list(counts.idxmax(axis=1)),
    )
    assert [
        members.min() for members in zones.groupby("cluster_id").groups.values()
    ] == list(centroids.index)
    assert len(centroids) == 4
    assert zones.distance.to_numpy() == pytest.approx(distances.min(axis=1), abs=1e-9)


def test_clustering_handles_fewer_profiles_than_clusters(spark):
    rows = [
        make_trip(f"2024-01-10 {hour}:00", PULocationID=zone)
        for zone, hour in [(1, 10), (2, 11), (3, 10), (3, 10)]
    ]
    clusters_df = demand_clusters.cluster_zones(create_silver_dataframe(spark, rows))
    assert set(to_multiset(clusters_df, "PULocationID", "cluster_id", "distance")) == {
        (1, 1, 0),
        (2, 2, 0),
        (3, 1, 0),
    }


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_rebalancing_exhausts_surplus_or_deficit_without_overshooting(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    balances = Counter()
    for row in to_records(run_reference_sql("silver_trips", data_dir)):
        available_at = row["dropoff_datetime"] + timedelta(hours=1)
        balances[available_at.date(), available_at.hour, row["DOLocationID"]] += 1
        balances[row["trip_date"], row["pickup_hour"], row["PULocationID"]] -= 1

    remaining = balances.copy()
    for move in queries.fleet_rebalancing_plan(spark, data_dir).collect():
        source, target = (
            (move.trip_date, move.hour_of_day, zone)
            for zone in (move.from_zone, move.to_zone)
        )
        remaining[source] -= move.vehicles
        remaining[target] += move.vehicles
        assert move.vehicles > 0 and remaining[source] >= 0 >= remaining[target]
    surplus_hours, deficit_hours = (
        {key[:2] for key in imbalances} for imbalances in (+remaining, -remaining)
    )
    assert not surplus_hours & deficit_hours


def test_rebalancing_picks_fastest_moves_including_multi_hop_paths(spark):
    def make_route_trip(pickup, minutes, from_zone, to_zone):
        return make_trip(pickup, minutes, PULocationID=from_zone, DOLocationID=to_zone)

    short_trips = [
        make_route_trip("2024-01-01", 3, 1, 4),
        make_route_trip("2024-01-02", 1, 2, 7),
        make_route_trip("2024-01-03", 3, 7, 3),
    ]
    arrivals = [make_route_trip("2024-01-10 08:00", 30, 9, zone) for zone in (1, 2)]
    departures = [make_route_trip("2024-01-10 09:00", 30, zone, 9) for zone in (3, 4)]
    trips_df = create_silver_dataframe(spark, short_trips + arrivals + departures)
    moves_df = rebalancing.rebalancing_plan(
        trips_df, create_dataframe(spark, [], schemas.ZONES)
    )
    assert to_multiset(moves_df, "from_zone", "to_zone", "drive_seconds") == {
        (1, 4, 180): 1,
        (2, 3, 240): 1,
    }


def test_rebalancing_matches_brute_force_without_collecting_zone_pairs(spark):
    rng = np.random.default_rng(7)
    zone_ids = [None, -3, *range(1, 30)]
    rows = [
        make_trip(
            f"2024-01-10 0{hour}:10",
            int(minutes),
            PULocationID=zone_ids[source],
            DOLocationID=zone_ids[target],
        )
        for hour, minutes, source, target in rng.integers(
            [0, 1, 0, 0], [5, 3, 20, len(zone_ids)], (200, 4)
        )
    ]
    boroughs = {zone: ("North", "South", None)[zone % 3] for zone in range(25)}
    trips_df = cleaning.clean(
        create_dataframe(spark, [*rows, make_trip(dropoff_datetime=None)])
    )
    paths_df = graphs.shortest_paths(
        rebalancing.typical_drive_times(trips_df).toDF("source", "target", "weight")
    )
    drive_times = {(path.origin, path.node): path.cost for path in paths_df.collect()}
    remaining = {
        (hour, zone): balance
        for hour, zone, balance in rebalancing.hourly_balances(trips_df)
        .sort("zone")
        .collect()
    }
    candidates = [
        (
            drive_times.get((source, target)),
            not boroughs.get(source) or boroughs[source] != boroughs.get(target),
            hour,
            source,
            target,
        )
        for hour, source in remaining
        for target_hour, target in remaining
        if hour == target_hour
    ]
    expected = Counter()
    for drive_seconds, leaves_borough, hour, source, target in sorted(
        candidates, key=lambda move: (move[0] or math.inf, move[1])
    ):
        if (vehicles := min(remaining[hour, source], -remaining[hour, target])) > 0:
            remaining[hour, source] -= vehicles
            remaining[hour, target] += vehicles
            expected[
                hour.date(),
                hour.hour,
                source,
                target,
                vehicles,
                drive_seconds,
                leaves_borough,
            ] += 1

    moves_df = rebalancing.rebalancing_plan(
        trips_df, create_dataframe(spark, list(boroughs.items()), schemas.ZONES)
    )
    assert to_multiset(moves_df) == expected
    assert "collect_list" not in get_physical_plan(
        moves_df
    ) and "Join" not in get_physical_plan(moves_df)
