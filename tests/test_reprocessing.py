"""Zone renames, rule changes, restores and schema evolution produce the same layers as a full run."""

from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from farelake.operators.validation import Rules, rejected_trips, get_valid_trips
from farelake.plans import gold, history, medallion, queries, silver
from farelake.sources import schemas
from farelake.sources.partitions import find_rewritten_months
from tests.support import (
    ZONE_CSV,
    to_multiset,
    get_parquet_mtimes,
    run_reference_sql,
    create_dataframe,
    to_records,
    stages_run,
    stopped_after,
    make_trip,
)


def per_month(rows, column=None):
    """Return the row count per (year, month), or the sum of `column` if given."""
    totals = Counter()
    for row in to_records(rows):
        totals[row["year"], row["month"]] += (row[column] or 0) if column else 1
    return totals


def read_filtered_deliveries(data_dir, condition):
    return pq.read_table(f"{data_dir}/trip_deliveries.parquet").filter(condition)


def compute_expected_rename_outcomes(data_dir, mart, partition_columns, zone_columns):
    merged_zones = run_reference_sql("zone_upsert", data_dir).drop_columns("action")
    previous_zones = {
        zone["LocationID"]: zone
        for zone in to_records(run_reference_sql("zone_dimension", data_dir))
    }
    renamed_ids = {
        zone["LocationID"]
        for zone in to_records(merged_zones)
        if any(
            zone[column] != previous_zones.get(zone["LocationID"], {}).get(column)
            for column in zone_columns
        )
    }
    partitions = defaultdict(lambda: ([], [], []))
    reference_queries = [
        ("silver_trips", {}),
        (f"gold_{mart}", {}),
        (f"gold_{mart}", {"zone_lookup": merged_zones}),
    ]
    for index, (query_name, overrides) in enumerate(reference_queries):
        for row in to_records(run_reference_sql(query_name, data_dir, **overrides)):
            partitions[
                tuple(
                    row[column] if column in partition_columns else None
                    for column in schemas.DAY
                )
            ][index].append(row)
    for partition, (trips, before, after) in partitions.items():
        is_rewritten = any(
            row[column] in renamed_ids for row in trips for column in schemas.ROUTE
        )
        yield mart, *partition, is_rewritten, len(before), len(after), sum(
            row not in before for row in after
        ), len(trips)


def test_rename_report_matches_brute_force(spark, tiny):
    expected = [
        *compute_expected_rename_outcomes(
            tiny, "daily_zone", schemas.DAY, ["borough", "zone", "service_zone"]
        ),
        *compute_expected_rename_outcomes(
            tiny, "daily_borough", schemas.MONTH, ["borough"]
        ),
    ]
    assert to_multiset(queries.zone_rename_refresh(spark, tiny)) == Counter(expected)
    assert {row[4] for row in expected} == {True, False}


def test_retry_of_interrupted_rename_rewrites_only_affected_partitions(
    spark, lake, tmp_path
):
    lake.raw.write_months(
        create_dataframe(
            spark, [make_trip(), make_trip("2024-01-11 08:00", DOLocationID=1)]
        )
    )
    medallion.run(lake)
    mtimes_before = get_parquet_mtimes(lake.gold.path) | get_parquet_mtimes(
        lake.silver.path
    )
    (tmp_path / "newer.csv").write_text(ZONE_CSV.replace("Beta", "Gamma"))
    with stopped_after(gold, "rename_zones"):
        medallion.rename_zones(lake, f"{tmp_path}/newer.csv")
    rewritten_partitions = medallion.rename_zones(lake, f"{tmp_path}/newer.csv")
    assert rewritten_partitions == {
        "daily_zone": {(2024, 1, 10)},
        "daily_borough": set(),
    }
    assert [
        "day=10" in path
        for path, _ in mtimes_before.items() - get_parquet_mtimes(tmp_path).items()
    ] == [True]
    assert to_multiset(lake.table("serving.daily_zone").read(), "dropoff_zone") == {
        "Gamma": 1,
        "Alpha": 1,
    }
    assert not any(medallion.rename_zones(lake, f"{tmp_path}/newer.csv").values())


def test_zone_lookup_changes_propagate_to_gold_after_upsert(spark, lake, tmp_path):
    lake.raw.write_months(create_dataframe(spark, [make_trip(DOLocationID=3)]))
    silver.build_zone_dimension(
        create_dataframe(spark, [(1, "North", "Alpha", "Core")], schemas.ZONE_LIST),
        lake.silver,
    )
    silver.upsert_zones(
        create_dataframe(spark, [(3, "Retired", "Delta", "Outer")], schemas.ZONE_LIST),
        lake.silver,
    )
    (tmp_path / "zones.csv").write_text(ZONE_CSV.replace("North", "Renamed"))
    medallion.run(lake, layers=("bronze", "silver", "gold"))
    boroughs = to_multiset(
        lake.table("gold.daily_borough").read(), "pickup_borough", "dropoff_borough"
    )
    assert boroughs == {("Renamed", "Retired"): 1}


def test_interrupted_rule_change_completes_on_retry_and_applies_to_later_loads(
    spark, lake
):
    variants = [
        {"trip_miles": 100.004},
        {"trip_miles": 100.005},
        {"request_datetime": None},
    ]
    lake.raw.write_months(
        create_dataframe(spark, [make_trip(**overrides) for overrides in variants])
    )
    medallion.run(lake)
    bronze_mtimes = get_parquet_mtimes(lake.bronze.path)
    rules = Rules(max_miles=100, switched_off=("pickup_after_request",))
    with stopped_after(silver, "refresh_trips"):
        medallion.change_rules(lake, rules)
    assert to_multiset(medallion.change_rules(lake, rules)) == {(2024, 1, 1, 1): 1}
    assert get_parquet_mtimes(lake.bronze.path) == bronze_mtimes

    medallion.refresh_month(
        lake,
        create_dataframe(
            spark,
            [make_trip("2024-02-01 08:00", **overrides) for overrides in variants],
        ),
        2024,
        2,
    )
    assert to_multiset(
        lake.table("serving.daily_borough").read(), "trip_count", "total_distance"
    ) == {(2, 102): 2}
    rejected = to_multiset(
        lake.table("silver.rejected_trips").read(), "trip_miles", "failed_rules"
    )
    assert rejected == {(100.005, "miles_range"): 2}


@pytest.mark.parametrize("rule", ["pickup_present", "no_such_rule"])
def test_required_or_unknown_rules_cannot_be_disabled(rule):
    with pytest.raises(ValueError, match=rule):
        Rules(switched_off=(rule,))


def test_restore_report_matches_brute_force(spark, odd):
    as_of = datetime(2026, 7, 5)
    prior_deliveries = read_filtered_deliveries(odd, pc.field("delivered_at") <= as_of)
    snapshots = [
        run_reference_sql("bronze_replace_months", odd),
        run_reference_sql(
            "bronze_replace_months", odd, trip_deliveries=prior_deliveries
        ),
    ]
    metrics = [
        *map(per_month, snapshots),
        *(
            per_month(run_reference_sql("silver_trips", odd, trips_raw=snapshot))
            for snapshot in snapshots
        ),
        *(
            per_month(
                run_reference_sql("gold_daily_borough", odd, trips_raw=snapshot),
                "total_revenue",
            )
            for snapshot in snapshots
        ),
    ]
    last_delivered_at = {
        (row["year"], row["month"]): row["delivered_at"]
        for row in to_records(prior_deliveries.sort_by("delivered_at"))
    }
    expected = {
        (
            *month,
            last_delivered_at.get(month),
            *(metric[month] for metric in metrics),
        ): 1
        for month in set().union(*metrics)
    }
    assert to_multiset(queries.medallion_restore(spark, odd, as_of)) == expected


def test_retry_of_interrupted_restore_completes_and_is_idempotent(
    spark, lake, tmp_path
):
    lake.raw.write_months(create_dataframe(spark, [make_trip(tips=1.0)]))
    medallion.run(lake)
    later_deliveries = [
        make_trip(pickup, tips=2.0, delivered_at=datetime(2024, 6, 1))
        for pickup in ("2024-01-10", "2024-02-01")
    ]
    medallion.apply_deliveries(
        lake, create_dataframe(spark, later_deliveries, schemas.DELIVERIES)
    )
    with stopped_after(silver, "refresh_trips"):
        medallion.restore(lake, datetime(2024, 5, 1))
    medallion.restore(lake, datetime(2024, 5, 1))
    assert to_multiset(
        lake.table("serving.daily_borough").read(), "month", "total_tips"
    ) == {(1, 1): 1}
    for name in ("bronze.trips", "silver.trips", "gold.daily_service"):
        assert lake.table(name).partitions() == [(2024, 1)]
    assert to_multiset(lake.raw.read(), "tips") == {1.0: 1}

    mtimes_before = get_parquet_mtimes(tmp_path)
    medallion.restore(lake, datetime(2024, 5, 1))
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_restore_scans_file_once_when_only_its_out_of_month_trips_are_needed(
    spark, lake
):
    null_trip = {**dict.fromkeys(schemas.TRIP_FILE), "year": 2024, "month": 3}
    out_of_month_trips = [
        make_trip(month=3),
        make_trip(month=3, PULocationID=None),
        null_trip,
    ] * 2
    march_trips = [
        make_trip("2024-03-10", trip_time=seconds) for seconds in range(1000)
    ]
    bronze_trips = lake.table("bronze.trips")
    bronze_trips.replace(
        create_dataframe(
            spark,
            [
                make_trip(),
                make_trip("2024-02-10"),
                make_trip(month=2),
                *out_of_month_trips,
                *march_trips,
            ],
        )
    )
    later_deliveries = [
        make_trip(pickup, tips=2.0, delivered_at=datetime(2024, 6, 1))
        for pickup in ("2024-02-11", "2024-04-01")
    ]
    history.apply_deliveries(
        create_dataframe(spark, later_deliveries, schemas.DELIVERIES), lake.bronze
    )
    silver_trips = silver.build_trips(bronze_trips.read(), lake.silver)
    silver.build_zones(create_dataframe(spark, [], schemas.ZONE_LIST), lake.silver)
    files_before = silver_trips.read().inputFiles()

    with stages_run(spark) as stages:
        medallion.restore(lake, datetime(2024, 5, 1))
    assert sum(stage.inputRecords() for stage in stages) // len(march_trips) == 1
    assert_silver_is_fresh(lake, Rules())
    assert find_rewritten_months(files_before, silver_trips.read().inputFiles()) == [
        (2024, 1),
        (2024, 2),
        (2024, 4),
    ]


def test_new_columns_report_matches_brute_force(spark, odd):
    expected = Counter()
    for run_type, condition in [
        ("full", pc.field("month") != 5),
        ("refresh", pc.field("month") > 0),
    ]:
        tables = {"trip_deliveries": read_filtered_deliveries(odd, condition)}
        coverage = (
            row.values()
            for row in to_records(
                run_reference_sql("bronze_schema_evolution", odd, **tables)
            )
        )
        fees = {(year, month): metrics for year, month, *metrics in coverage}
        mart = run_reference_sql(
            "gold_daily_borough",
            odd,
            trips_raw=run_reference_sql("bronze_replace_months", odd, **tables),
        )
        trip_counts = per_month(mart, "trip_count")
        revenue = per_month(mart, "total_revenue")
        for month in {*fees, *trip_counts}:
            expected[
                run_type,
                *month,
                *fees.get(month, (0, 0, None)),
                trip_counts[month],
                revenue[month],
            ] = 1
    assert to_multiset(queries.medallion_new_columns(spark, odd)) == expected


def test_monthly_refresh_evolves_bronze_schema_and_catalog_table(spark, lake):
    lake.raw.write_months(create_dataframe(spark, [make_trip()]))
    medallion.run(lake, layers=("bronze", "silver", "gold"))
    with lake.bronze.temporary_database(medallion.LAYER_OUTPUTS["bronze"]) as database:
        evolved_df = create_dataframe(
            spark,
            [make_trip("2024-02-01 08:00", night_fee=2.5)],
            {**schemas.RAW_TRIPS, "night_fee": "double"},
        )
        medallion.refresh_month(lake, evolved_df, 2024, 2)
        assert to_multiset(spark.table(f"{database}.trips"), "month", "night_fee") == {
            (1, None): 1,
            (2, 2.5): 1,
        }
    assert "night_fee" not in lake.table("silver.trips").stored_schema()


def assert_silver_is_fresh(lake, rules):
    expected_df = get_valid_trips(lake.table("bronze.trips").read(), rules)
    assert to_multiset(
        lake.table("silver.trips").read(), *expected_df.columns
    ) == to_multiset(expected_df)


def test_rule_change_does_not_shuffle_unaffected_trips(spark, lake):
    unaffected_trips = [make_trip(trip_time=seconds) for seconds in range(1000)] * 2
    lake.raw.write_months(
        create_dataframe(
            spark,
            [
                *unaffected_trips,
                make_trip(trip_miles=200.0),
                make_trip(request_datetime=None),
            ],
        )
    )
    medallion.run(lake, layers=("bronze", "silver", "gold"))
    rules = Rules(max_miles=100, switched_off=("pickup_after_request",))
    with stages_run(spark) as stages:
        medallion.change_rules(lake, rules)
    assert (
        0
        < sum(stage.shuffleWriteRecords() for stage in stages)
        < len(unaffected_trips) / 10
    )
    assert_silver_is_fresh(lake, rules)


def test_rule_change_reads_bronze_twice(spark, lake):
    rows = [
        *(make_trip(trip_time=seconds) for seconds in range(1000)),
        make_trip(trip_miles=200.0),
        make_trip(request_datetime=None),
    ]
    lake.raw.write_months(create_dataframe(spark, rows))
    medallion.run(lake, layers=("bronze", "silver"))
    with stages_run(spark) as stages:
        medallion.change_rules(
            lake, Rules(max_miles=100, switched_off=("pickup_after_request",))
        )
    # Silver is read three times: to verify it, to copy it, and to build the marts.
    assert sum(stage.inputRecords() for stage in stages) // len(rows) <= 2 + 3


def test_rule_change_accounts_for_duplicate_null_and_unaffected_trips(spark, lake):
    null_trip = {**dict.fromkeys(schemas.TRIP_FILE), "year": 2024, "month": 1}
    late_trip = make_trip(request_datetime=None, month=3)
    distinct_trips = [
        make_trip(),
        make_trip(trip_miles=200.0),
        null_trip,
        make_trip("2024-02-10"),
        late_trip,
        make_trip("2024-03-10", request_datetime=None),
    ]
    raw_df = create_dataframe(spark, distinct_trips * 2)
    lake.raw.write_months(raw_df)
    medallion.run(lake, layers=("bronze", "silver"))
    load_log = lake.table("silver.trip_loads")
    log_columns = ("month", "month(trip_date)", "records", "valid_records")
    first_load = to_multiset(load_log.read(), *log_columns)

    rules = Rules(max_miles=100, switched_off=("pickup_after_request",))
    changes_df = medallion.change_rules(lake, rules)
    assert to_multiset(changes_df) == Counter(
        [(2024, 1, 2, 2), (2024, 2, 0, 0), (2024, 3, 2, 0), (None, None, 0, 0)]
    )
    assert_silver_is_fresh(lake, rules)
    assert to_multiset(lake.table("silver.rejected_trips").read()) == to_multiset(
        rejected_trips(raw_df, rules)
    )
    second_load = to_multiset(load_log.read(), *log_columns) - first_load
    assert second_load == Counter(
        [(1, 1, 2, 2), (1, None, 4, 0), (3, 1, 2, 2), (3, 3, 2, 2)]
    )


def test_rule_change_rebuilds_months_that_cannot_be_reused_from_silver(spark, lake):
    variants = [{}, {"trip_miles": 200.0}, {"request_datetime": None}]
    rows = [
        make_trip(f"2024-0{month}-10 08:00", **overrides)
        for month in (1, 2, 3)
        for overrides in variants
    ]
    lake.raw.write_months(
        create_dataframe(
            spark,
            [
                *rows,
                make_trip(trip_miles=float("nan")),
                make_trip("2024-04-10", trip_miles=200.0),
            ],
        )
    )
    silver.record_rules(lake.silver, [Rules(switched_off=("miles_range",))])
    medallion.run(lake, layers=("bronze", "silver"))
    for path in get_parquet_mtimes(
        f"{lake.table('silver.trips').path}/year=2024/month=2"
    ):
        Path(path).unlink()
    rules = Rules(max_miles=100, switched_off=("pickup_after_request",))
    medallion.change_rules(lake, rules)
    assert_silver_is_fresh(lake, rules)


def test_daily_zone_shuffles_once_after_aggregation_and_writes_one_file_per_day(
    spark, lake
):
    routes = [
        make_trip(f"2024-01-1{day} 08:00", PULocationID=zone)
        for day in range(3)
        for zone in range(500)
    ]
    with stages_run(spark) as stages:
        gold.store_marts(
            get_valid_trips(create_dataframe(spark, routes)),
            create_dataframe(spark, [], schemas.ZONES),
            lake.gold,
        )
    assert sum(stage.shuffleWriteRecords() >= len(routes) for stage in stages) == 2
    zones_per_file = [
        pq.read_table(path)["PULocationID"]
        for path in get_parquet_mtimes(lake.table("gold.daily_zone").path)
    ]
    assert [zones.to_pylist() for zones in zones_per_file] == [list(range(500))] * 3
