"""Test table storage: partition overwrites, failure recovery and safeguards against data loss."""

from pathlib import Path

import pytest

from farelake.sources import files
from farelake.sources.catalog import NameConflictError
from farelake.sources.tables import (
    IncompleteTableError,
    TableNotFoundError,
    SchemaMismatchError,
    Table,
    TableSpec,
)
from tests.support import (
    to_multiset,
    get_parquet_mtimes,
    create_dataframe,
    stopped_after,
)

SPEC = TableSpec(
    "numbers", {"value": "int", "year": "int", "month": "int"}, ("year", "month")
)


@pytest.fixture
def table(spark, lake):
    numbers_table = lake.bronze.table(SPEC)
    numbers_table.replace(
        create_dataframe(
            spark, [(1, 2024, 1), (2, 2024, 2), (3, 2025, None)], SPEC.schema
        )
    )
    return numbers_table


def test_read_distinguishes_missing_table_from_empty_table(lake):
    with pytest.raises(TableNotFoundError):
        lake.bronze.table(SPEC).read()
    assert lake.bronze.table(SPEC).create().read().isEmpty()


def test_reads_only_requested_partitions(table):
    assert to_multiset(table.read([(2024, 2), (2025, None), (2030, 1)]), "value") == {
        2: 1,
        3: 1,
    }
    assert to_multiset(table.read([(2024,)]), "value") == {1: 1, 2: 1}
    assert to_multiset(
        table.read([(2024, month) for month in range(2, 100)]), "value"
    ) == {2: 1}
    assert ["month=2" in path for path in table.read([(2024, 2)]).inputFiles()] == [
        True
    ]


def test_replace_partitions_preserves_other_partitions(spark, table):
    mtimes_before = get_parquet_mtimes(f"{table.path}/year=2025")
    table.replace_partitions(
        create_dataframe(spark, [(4, 2024, 1), (5, 2026, 1)], SPEC.schema)
    )
    assert to_multiset(table.read(), "value") == {2: 1, 3: 1, 4: 1, 5: 1}
    assert get_parquet_mtimes(f"{table.path}/year=2025") == mtimes_before


def test_replace_partitions_drops_target_partitions_without_new_rows(spark, table):
    table.replace_partitions(
        create_dataframe(spark, [(4, 2024, 1)], SPEC.schema),
        [(2024, 1), (2024, 2), (2025, None), (2030, 1)],
    )
    assert to_multiset(table.read(), "value") == {4: 1}
    assert table.partitions() == [(2024, 1)]


def test_completed_rewrite_removes_staging_copy(table):
    table.rewrite_partitions(
        table.read([(2024, 1)]).selectExpr("10 * value AS value", "year", "month")
    )
    assert to_multiset(table.read(), "value") == {10: 1, 2: 1, 3: 1}
    assert (
        get_parquet_mtimes(Path(table.path).parent).keys()
        == get_parquet_mtimes(table.path).keys()
    )


def test_rewrite_interrupted_during_partition_swap_loses_no_data(spark, table):
    with stopped_after(files, "touch"):
        table.rewrite_partitions(table.read([(2024,)]))
    # Simulate the worst-case failure: a partition's old files are deleted but its new files are not yet in place.
    for path in get_parquet_mtimes(f"{table.path}/year=2024/month=1"):
        Path(path).unlink()
    assert to_multiset(table.read(), "value") == {1: 1, 2: 1, 3: 1}

    table.append(create_dataframe(spark, [(4, 2024, 1)], SPEC.schema))
    assert (
        to_multiset(table.read(), "value")
        == to_multiset(spark.read.parquet(table.path), "value")
        == {1: 1, 2: 1, 3: 1, 4: 1}
    )


def test_unpartitioned_table_reads_staging_copy_when_directory_is_missing(spark, lake):
    table = lake.bronze.table(SPEC).with_spec(partition_by=())
    with stopped_after(files, "touch"):
        table.rewrite_partitions(create_dataframe(spark, [(1, 2024, 1)], SPEC.schema))
    assert not Path(table.path).exists()
    assert to_multiset(table.read(), "value") == {1: 1}


def test_replace_supersedes_interrupted_rewrite(spark, table):
    with stopped_after(Table, "_overwrite_partitions"):
        table.rewrite_partitions(table.read())
    table.replace(create_dataframe(spark, [(9, 2024, 1)], SPEC.schema))
    assert to_multiset(table.read(), "value") == {9: 1}


def test_replace_keeping_schema_rejects_schema_mismatch(spark, table):
    with pytest.raises(SchemaMismatchError):
        table.replace_keeping_schema(
            create_dataframe(spark, [(9, 2024, 1)], {**SPEC.schema, "value": "bigint"})
        )
    assert table.read().count() == 3


def test_failed_replace_marks_table_incomplete(spark, lake, table):
    with lake.bronze.temporary_database([SPEC]) as database:
        with pytest.raises(Exception, match="fails in a task"):
            table.replace(
                spark.sql(
                    "SELECT int(raise_error('fails in a task')) value, 1 year, 1 month FROM range(2)"
                )
            )
        assert not spark.catalog.tableExists(f"{database}.numbers")
        df = create_dataframe(spark, [(9, 2024, 1)], SPEC.schema)
        for operation in (
            table.read,
            lambda: table.append(df),
            lambda: table.replace_partitions(df),
        ):
            with pytest.raises(IncompleteTableError):
                operation()
        table.replace(df)
        assert (
            to_multiset(table.read(), "value")
            == to_multiset(spark.table(f"{database}.numbers"), "value")
            == {9: 1}
        )


def test_append_batch_is_idempotent_after_partial_commit(spark, table):
    batch_df = create_dataframe(spark, [(7, 2024, 1), (8, 2026, 1)], SPEC.schema)
    table.append_batch(batch_df, 0)
    # Simulate a crash during job commit: one task's file is in the table while another's is still in _temporary.
    pending_task_dir = Path(
        f"{table.path}/_temporary/0/task_202401010000000000_0000_m_000000"
    )
    pending_task_dir.mkdir(parents=True)
    Path(f"{table.path}/year=2026").rename(pending_task_dir / "year=2026")
    table.append_batch(batch_df, 0)
    table.append_batch(batch_df.filter("value = 7"), 1)
    assert to_multiset(table.read(), "value") == {1: 1, 2: 1, 3: 1, 7: 2, 8: 1}


def test_registered_table_is_external_and_reflects_writes(spark, lake, table):
    lake.bronze.register("trial", [SPEC])
    assert spark.table("trial.numbers").count() == 3
    table.replace_partitions(
        create_dataframe(spark, [(4, 2026, 1)], SPEC.schema), [(2024, 1)]
    )
    table.append_batch(create_dataframe(spark, [(5, 2024, 2)], SPEC.schema), 0)
    assert to_multiset(spark.table("trial.numbers")) == to_multiset(table.read())
    with pytest.raises(NameConflictError):
        lake.silver.register("trial", [SPEC])
    spark.sql("DROP DATABASE trial CASCADE")
    assert to_multiset(table.read(), "value") == {2: 1, 3: 1, 4: 1, 5: 1}
