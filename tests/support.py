"""Test helpers for building small inputs, simulating job crashes, and comparing results with the reference SQL."""

import io
import itertools
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake import definitions
from farelake.operators.validation import get_valid_trips
from farelake.sources import schemas

TABLE_SCHEMAS = {
    "trips_raw": schemas.RAW_TRIPS,
    "trip_deliveries": schemas.DELIVERIES,
    "staged_records": schemas.STAGED_RECORDS,
    "zone_lookup": schemas.ZONE_LIST,
    "zone_file_lines": schemas.ZONE_FILE_LINES,
    "licensees": schemas.LICENSEES,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
ZONE_CSV = """\
"LocationID","Borough","Zone","service_zone"
1,"North","Alpha","Core"
2,"South","Beta","Outer"
"""


def make_trip(pickup="2024-01-10 08:00", minutes=10, **overrides):
    """Build a valid raw trip in its pickup month's partition, then apply any column overrides."""
    pickup_time = datetime.fromisoformat(pickup)
    return {
        **dict.fromkeys(schemas.MONEY_COLUMNS, 0.0),
        **dict.fromkeys(schemas.FLAG_COLUMNS, "N"),
        "hvfhs_license_num": "HV0003",
        "dispatching_base_num": "B1",
        "originating_base_num": "B1",
        "request_datetime": pickup_time - timedelta(minutes=5),
        "on_scene_datetime": pickup_time - timedelta(minutes=1),
        "pickup_datetime": pickup_time,
        "dropoff_datetime": pickup_time + timedelta(minutes=minutes),
        "PULocationID": 1,
        "DOLocationID": 2,
        "trip_miles": 2.0,
        "trip_time": 60 * minutes,
        "base_passenger_fare": 10.0,
        "driver_pay": 7.0,
        "year": pickup_time.year,
        "month": pickup_time.month,
        **overrides,
    }


def create_arrow_table(rows, schema):
    """Create an Arrow table from dicts, or from tuples in schema column order."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
        ),
    )


def create_dataframe(spark, rows, schema=schemas.RAW_TRIPS):
    return spark.createDataFrame(
        create_arrow_table(rows, schema), schemas.to_ddl(schema)
    )


def create_silver_dataframe(spark, rows):
    return get_valid_trips(create_dataframe(spark, rows))


def write_parquet_file(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)


def write_dataset(folder, **tables):
    """Write each table to the folder as Parquet and return the folder path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def run_reference_sql(name, data_dir, **table_overrides):
    """Run the named reference SQL on a dataset in DuckDB, optionally overriding its inputs with Arrow tables."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            if table_name in table_overrides:
                connection.register(table_name, table_overrides[table_name])
            else:
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
                )
        return connection.sql(definitions.sql(name)).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    columns = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert (
        columns[0] == columns[1]
    ), f"columns differ: {[pair for pair in zip(*columns) if pair[0] != pair[1]]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sort_keys = [
        (name, "ascending")
        for name, data_type in sorted(
            columns[0], key=lambda column: column[1] == pa.float64()
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index, pair in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _is_close(
                    *pair
                ), f"{name} is not {pair[1]!r} in {actual.slice(index, 1).to_pylist()}"


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def to_records(table):
    """Return the rows of a DataFrame or Arrow table as a list of dicts."""
    return (table if isinstance(table, pa.Table) else table.toArrow()).to_pylist()


def get_physical_plan(df, mode="formatted"):
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the stage metrics of the jobs run inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield stages
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        # In a long-running session, Spark evicts skipped stages from the status store first.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stages.append(jvm_context.statusStore().lastStageAttempt(stage_id))


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the job's process."""


@contextmanager
def stopped_after(owner, name, calls=1):
    """Patch a function to raise SimulatedCrash once ``calls`` calls complete, and assert that the block fails."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def call_then_crash(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) >= calls:
            raise SimulatedCrash("stopped by the test")
        return result

    with mock.patch.object(owner, name, call_then_crash), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def to_multiset(df, *columns):
    """Collect a DataFrame, or selected columns, into a Counter of row tuples (scalars for a single column)."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def get_parquet_mtimes(folder):
    """Return the modification time of each Parquet file under a folder, for detecting rewrites."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*.parquet")
        if path.is_file()
    }
