"""Literal DataFrames for parameters and job results. Unlike ``createDataFrame``, these do not start Python workers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from farelake.sources.schemas import Schema, to_ddl


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from rows of Python values given in schema column order."""
    rows_json = json.dumps(
        [dict(zip(schema, row, strict=True)) for row in rows], default=str
    )
    return spark.sql(
        f"SELECT inline(from_json(:rows, 'array<struct<{to_ddl(schema)}>>'))",
        {"rows": rows_json},
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_literal_df(spark, [], schema)
