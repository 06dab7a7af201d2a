"""Test the seven serving reports against a reference implementation using exact arithmetic in Python."""

import math
from collections import defaultdict
from fractions import Fraction

import pytest

from farelake.plans import queries
from farelake.plans.lakehouse import SERVING_TABLES
from farelake.reports.by_name import GROUP_SCHEMA
from tests.support import run_reference_sql, to_records


def total(values):
    non_null_values = [Fraction(value) for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


def compute_rounded_ratio(numerator, denominator, factor=1, places=2):
    """Return factor * numerator / denominator, rounded half away from zero, or None if undefined."""
    if numerator is None or not denominator:
        return None
    scaled = factor * 10**places * Fraction(numerator) / denominator
    return Fraction(
        math.floor(abs(scaled) + Fraction(1, 2)) * (1 if scaled > 0 else -1), 10**places
    )


def mean(values):
    return compute_rounded_ratio(
        total(values), sum(value is not None for value in values), places=6
    )


def report(rows, key, **measures):
    """Group rows by the key columns and compute each measure, given as an (aggregate function, column) pair."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[column] if column in key else None for column in GROUP_SCHEMA)
        ].append(row)
    return {
        group: {
            name: aggregate([row[column] for row in group_rows])
            for name, (aggregate, column) in measures.items()
        }
        for group, group_rows in groups.items()
    }


def brute_force_reports(boroughs, routes, services):
    trips = (total, "trip_count")
    revenue = (total, "total_revenue")
    fare = (mean, "avg_fare_per_trip")
    earnings = (total, "total_driver_pay")
    driver_pay = report(
        boroughs,
        ["day_of_week", "pickup_borough"],
        driver_earnings=earnings,
        total_trips=trips,
    )
    for row in driver_pay.values():
        row["earnings_per_trip"] = compute_rounded_ratio(
            row["driver_earnings"], row["total_trips"]
        )

    def earnings_desc_sort_key(group):
        per_trip = driver_pay[group]["earnings_per_trip"]
        return (
            per_trip is None,
            -(per_trip or 0),
            [(name is not None, name) for name in group],
        )

    growth = report(
        boroughs, ["year", "month"], total_trips=trips, total_revenue=revenue
    )
    previous = None
    for group in sorted(
        growth, key=lambda group: [(value is None, value) for value in group]
    ):
        current = growth[group]["total_trips"]
        change = None if None in (current, previous) else current - previous
        growth[group] |= {
            "prev_month_trips": previous,
            "growth_pct": compute_rounded_ratio(change, previous, 100),
        }
        previous = current

    common_measures = {"total_trips": trips, "total_revenue": revenue, "avg_fare": fare}
    duration = (mean, "avg_trip_duration")
    distance = (mean, "avg_trip_distance")
    reports = {
        "driver_earnings": {
            group: driver_pay[group]
            for group in sorted(driver_pay, key=earnings_desc_sort_key)[:10]
        },
        "market_growth": growth,
        "underserved_areas": report(
            boroughs,
            ["pickup_borough"],
            total_demand=trips,
            avg_duration_mins=duration,
            total_revenue=revenue,
        ),
        "airport_revenue": report(
            routes, ["is_airport_trip"], **common_measures, avg_distance_miles=distance
        ),
        "peak_day": report(boroughs, ["day_of_week"], **common_measures),
    }
    for name, share_column in [
        ("airport_revenue", "revenue_pct"),
        ("peak_day", "revenue_share_pct"),
    ]:
        grand_total = total(row["total_revenue"] for row in reports[name].values())
        for row in reports[name].values():
            row[share_column] = compute_rounded_ratio(
                row["total_revenue"], grand_total, 100
            )
    for name, service in [("shared_matching", "shared"), ("wav_gap", "wav")]:
        zero_counts = {"trip_count": 0, f"{service}_matched_count": 0}
        requested = [
            row if row[f"{service}_request_flag"] == "true" else row | zero_counts
            for row in services
        ]
        counts = {
            f"{service}_requests": trips,
            f"{service}_matched": (total, f"{service}_matched_count"),
        }
        reports[name] = report(requested, ["year", "month"], **counts)
        for row in reports[name].values():
            row["match_rate_pct"] = compute_rounded_ratio(
                row[f"{service}_matched"], row[f"{service}_requests"], 100
            )
    return reports


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_all_measures_match_brute_force_results(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    reports = brute_force_reports(
        *(
            to_records(run_reference_sql(f"load_{name}", data_dir))
            for name in SERVING_TABLES
        )
    )
    expected = {
        (name, *group, measure): value
        for name, groups in reports.items()
        for group, row in groups.items()
        for measure, value in row.items()
    }
    rows = queries.serving_insights(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert {
        row[:-1]: None if row.value is None else Fraction(row.value) for row in rows
    } == expected
