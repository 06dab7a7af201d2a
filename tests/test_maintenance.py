"""Compaction and clustering change the file layout without changing the data."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from farelake.datasets import Dataset
from farelake.operators import layout
from farelake.plans import file_skipping, maintenance, queries, silver
from farelake.sources import files
from farelake.sources.listing import compute_file_statistics
from farelake.sources.tables import Table, TableSpec
from tests.support import (
    assert_tables_equal,
    to_multiset,
    get_parquet_mtimes,
    run_reference_sql,
    to_records,
    stopped_after,
)

SPEC = TableSpec(
    "points",
    {"id": "bigint", "day": "date", "zone": "int", "name": "string", "month": "int"},
    ("month",),
)


def generate_points(spark, num_rows, tasks):
    """Generate uniformly distributed rows, including some null and outlier zone IDs."""
    return spark.range(num_rows, numPartitions=tasks).selectExpr(
        "id",
        "date_add(DATE '2024-01-01', pmod(hash(id), 31)) AS day",
        "CASE id % 500 WHEN 0 THEN 2000000000 WHEN 1 THEN NULL ELSE pmod(hash(id, 1), 263) END AS zone",
        "'A zone with a long common prefix ' || char(65 + pmod(hash(id, 2), 26)) AS name",
        "1 AS month",
    )


def get_table_size_bytes(table):
    return compute_file_statistics(table, count("*")).agg(F.sum("length")).first()[0]


@pytest.fixture
def table(spark, lake):
    points_table = lake.silver.table(SPEC)
    points_table.replace(generate_points(spark, 32_000, tasks=16))
    points_table.append(generate_points(spark, 10, tasks=1).withColumn("month", lit(2)))
    return points_table


def test_compaction_skips_already_compact_partitions(table):
    expected = table.read().toArrow()
    february_mtimes = get_parquet_mtimes(f"{table.path}/month=2")
    assert set(to_multiset(maintenance.compact_table(table))) == {
        (1, 32_000, 16, 1),
        (2, 10, 1, 1),
    }
    assert_tables_equal(table.read(), expected)
    assert get_parquet_mtimes(f"{table.path}/month=2") == february_mtimes


def test_compaction_respects_target_file_size(table):
    target_bytes = int(get_table_size_bytes(table) / 2.5)
    assert (1, 32_000, 16, 3) in to_multiset(
        maintenance.compact_table(table, target_bytes)
    )
    compacted_mtimes = get_parquet_mtimes(table.path)
    maintenance.compact_table(table, target_bytes)
    assert get_parquet_mtimes(table.path) == compacted_mtimes


def test_compaction_retry_recovers_partially_swapped_partition(spark, table):
    table.append(generate_points(spark, 10, tasks=2).withColumn("month", lit(2)))
    with stopped_after(files, "touch"):
        maintenance.compact_table(table)
    for path in get_parquet_mtimes(f"{table.path}/month=2"):
        Path(path).unlink()
    assert set(
        to_multiset(maintenance.compact_table(table), "month", "records", "files_after")
    ) == {(1, 32_000, 1), (2, 20, 1)}


def test_compaction_preserves_clustering(table):
    table = table.with_spec(cluster_by=("day", "zone"))
    maintenance.cluster_table(table, ("day", "zone"), get_table_size_bytes(table) // 64)
    maintenance.compact_table(table, get_table_size_bytes(table) // 8)
    [cost] = to_records(
        file_skipping.lookup_costs(table, ("day", "zone")).where(
            "lookup_by = 'day,zone'"
        )
    )
    assert cost["files"] == 9 and cost["files_read"] < 3


def test_compaction_preserves_columns_present_in_only_some_files(spark, table):
    table.append(generate_points(spark, 1, tasks=1).withColumn("new_fee", lit(1.5)))
    with stopped_after(Table, "_overwrite_partitions"):
        maintenance.compact_table(table)
    maintenance.compact_table(table)
    assert to_multiset(table.widened().read(), "new_fee") == {None: 32_010, 1.5: 1}


@pytest.mark.parametrize("columns", [("day", "zone"), ("name", "id")])
def test_clustering_enables_file_skipping_on_either_column(table, columns):
    expected = table.read().toArrow()
    maintenance.cluster_table(
        table, columns, target_file_bytes=get_table_size_bytes(table) // 16
    )
    assert_tables_equal(table.read(), expected)
    costs = to_records(file_skipping.lookup_costs(table, columns))
    assert len(costs) == 3
    assert all(
        16 <= cost["files"] <= 19 and 1 <= cost["files_read"] < 0.5 * cost["files"]
        for cost in costs
    ), costs


def test_clustering_reads_only_selected_partitions(table):
    for path in get_parquet_mtimes(f"{table.path}/month=2"):
        # Corrupt the file so that any attempt to read it fails.
        Path(path).write_text("not Parquet")
    maintenance.cluster_table(table, ("day", "zone"), partitions=[(1,)])
    assert list(to_multiset(table.read([(1,)]), "input_file_name()").values()) == [
        32_000
    ]


def test_unpartitioned_table_can_be_clustered_and_compacted(spark, lake):
    table = lake.serving.table(SPEC).with_spec(partition_by=())
    table.replace(generate_points(spark, 4000, tasks=4))
    expected = table.read().toArrow()
    maintenance.cluster_table(
        table, ("day", "zone"), target_file_bytes=get_table_size_bytes(table) // 3
    )
    assert to_multiset(
        maintenance.compact_table(table), "records", "files_before > 1", "files_after"
    ) == {(4000, True, 1): 1}
    assert_tables_equal(table.read(), expected)


def test_clustering_by_unknown_column_fails_without_modifying_files(table):
    mtimes_before = get_parquet_mtimes(f"{table.path}/..")
    with pytest.raises(ValueError, match="zoen"):
        maintenance.cluster_table(table, ("day", "zoen"))
    assert get_parquet_mtimes(f"{table.path}/..") == mtimes_before


@pytest.mark.parametrize("cluster_by", [["day", "zone"], []])
def test_z_ordering_distributes_skewed_rows_evenly(spark, cluster_by):
    duplicates_df = spark.range(100_000, numPartitions=1).selectExpr(
        "0L", "DATE '2024-01-05'", "117", "'Hot'", "1"
    )
    z_ordered_df = layout.z_ordered(
        generate_points(spark, 20_000, tasks=4).union(duplicates_df),
        ["month"],
        cluster_by,
        {(1,): 8},
    )
    assert list(
        to_multiset(z_ordered_df, "spark_partition_id()").values()
    ) == pytest.approx([15_000] * 8, rel=0.05)


def test_silver_build_writes_clustered_files(spark, lake, small):
    table = silver.build_trips(
        Dataset(spark, small).raw.where("year = 2026"), lake.silver, rows_per_file=64
    )
    raw_trips = pq.read_table(
        f"{small}/trips_raw.parquet", filters=[("year", "=", 2026)]
    )
    assert_tables_equal(
        table.read().drop("processing_timestamp"),
        run_reference_sql("silver_trips", small, trips_raw=raw_trips),
    )
    march_table = Table(spark, f"{table.path}/year=2026/month=3", table.spec).with_spec(
        partition_by=()
    )
    costs = to_records(file_skipping.lookup_costs(march_table, table.spec.cluster_by))
    assert all(
        cost["files"] >= 10 and cost["files_read"] < 0.5 * cost["files"]
        for cost in costs
    ), costs


def brute_force_lookup_costs(table_path, columns):
    """Return total and average per-lookup files and bytes, checking every value against each file's min/max."""
    data_by_file = {
        path: pq.ParquetFile(path).read(columns).to_pandas()
        for path in get_parquet_mtimes(table_path)
    }
    values = {
        column: [
            value for pdf in data_by_file.values() for value in pdf[column].dropna()
        ]
        for column in columns
    }

    def get_read_probability(pdf, column):
        file_values = sorted(pdf[column].dropna())
        return (
            sum(file_values[0] <= value <= file_values[-1] for value in values[column])
            / len(values[column])
            if file_values
            else 0
        )

    read_probabilities = [
        math.prod(get_read_probability(pdf, column) for column in columns)
        for pdf in data_by_file.values()
    ]
    sizes = [Path(path).stat().st_size for path in data_by_file]
    return (
        len(sizes),
        sum(sizes),
        sum(read_probabilities),
        math.sumprod(read_probabilities, sizes),
    )


def test_file_skipping_report_matches_brute_force(
    spark, odd, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(Dataset, "new_lakehouse", lambda _: lake)
    monkeypatch.setattr(
        file_skipping, "new_work_folder", lambda _: f"{tmp_path}/copies"
    )
    report = queries.file_skipping_report(spark, odd, rows_per_file=16).collect()
    assert len(report) == 12
    for table_name, lookup_by, *costs, _ in report:
        table = lake.table(table_name)
        columns = lookup_by.split(",")
        baseline_costs = brute_force_lookup_costs(
            f"{tmp_path}/copies/{table.spec.name}", columns
        )
        assert costs == pytest.approx(
            baseline_costs + brute_force_lookup_costs(table.path, columns)
        )
