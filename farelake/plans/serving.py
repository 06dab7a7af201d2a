"""The serving layer: tables with a declared schema, loaded from a stage that may contain invalid records."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_distinct

from farelake.functions.columns import union_all
from farelake.operators import typed_load
from farelake.plans.lakehouse import EXPORTS, LOAD_REJECTS, SERVING_TABLES
from farelake.session import run_concurrently
from farelake.sources.literals import create_literal_df
from farelake.sources.tables import Namespace, Table

log = logging.getLogger(__name__)

# Field names are matched to columns case-sensitively for these tables, and case-insensitively for all others.
_CASE_SENSITIVE_TABLES = {"daily_borough"}


class IncompleteLoadError(RuntimeError):
    """Raised when the loaded and rejected counts do not add up to the staged count."""


def convert_staged(stage: DataFrame, table_name: str) -> DataFrame:
    """Parse and validate the staged JSON records in a table's folder against that table's schema."""
    records = stage.filter(col("folder") == table_name)
    return typed_load.convert_json(
        records,
        SERVING_TABLES[table_name].schema,
        match_case=table_name in _CASE_SENSITIVE_TABLES,
    )


def load_table(stage: DataFrame, serving: Namespace, table_name: str) -> int:
    """Create or replace one serving table from its stage folder, and return the number of rejected records."""
    return _write_accepted(
        convert_staged(stage, table_name), serving.table(SERVING_TABLES[table_name])
    )


def load_stage(stage: DataFrame, serving: Namespace) -> DataFrame:
    """Load all three serving tables, and reconcile the staged, loaded and rejected counts of each."""

    def load_and_verify(table_name: str) -> tuple:
        rejected_count = load_table(stage, serving, table_name)
        loaded_count = serving.table(SERVING_TABLES[table_name]).read().count()
        staged_count, file_count = (
            stage.filter(col("folder") == table_name)
            .agg(count("*"), count_distinct("file_name"))
            .first()
        )
        if staged_count != loaded_count + rejected_count:
            raise IncompleteLoadError(
                f"{table_name}: {staged_count} records staged, but {loaded_count} loaded and {rejected_count} rejected."
            )
        return (
            table_name.upper(),
            staged_count,
            file_count,
            loaded_count,
            rejected_count,
        )

    results = run_concurrently(
        serving.spark,
        [partial(load_and_verify, table_name) for table_name in SERVING_TABLES],
    )
    count_schema = dict.fromkeys(("staged", "files", "records", "rejected"), "bigint")
    return create_literal_df(
        serving.spark, results, {"table_name": "string", **count_schema}
    )


def quarantine_rejects(stage: DataFrame, serving: Namespace) -> Table:
    """Overwrite the load rejects table with the rejected staged records, their reasons and their invalid columns."""
    table = serving.table(LOAD_REJECTS)
    converted = union_all(
        convert_staged(stage, table_name).select(*LOAD_REJECTS.schema)
        for table_name in SERVING_TABLES
    )
    table.replace(typed_load.filter_rejected(converted))
    return table


def load_export(export: Namespace, serving: Namespace) -> None:
    """Create or replace the three serving tables from the Parquet export, skipping rows that violate the schema."""

    def load(table_name: str) -> None:
        exported = export.table(EXPORTS[table_name]).read()
        table = serving.table(SERVING_TABLES[table_name])
        _write_accepted(
            typed_load.convert_columns(
                exported, table.spec.schema, table_name in _CASE_SENSITIVE_TABLES
            ),
            table,
        )

    run_concurrently(
        serving.spark, [partial(load, table_name) for table_name in SERVING_TABLES]
    )


def _write_accepted(converted: DataFrame, table: Table) -> int:
    observation = Observation()
    observed = converted.observe(observation, count("reason").alias("rejected"))
    table.replace(typed_load.filter_accepted(observed).select(*table.spec.schema))
    rejected_count = observation.get["rejected"]
    log.log(
        logging.WARNING if rejected_count else logging.INFO,
        "Loaded %s, skipping %d bad records.",
        table.path,
        rejected_count,
    )
    return rejected_count
