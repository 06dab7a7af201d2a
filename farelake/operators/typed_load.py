"""Convert staged records to a declared schema, flagging invalid records instead of failing the load.

``convert_json`` and ``convert_columns`` return every record, with the schema's columns and two more: ``reason`` is
null for a valid record, and ``failed_columns`` lists the columns that failed conversion.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    map_keys,
    map_values,
    struct,
    transform,
    when,
)

from farelake.functions import json_text
from farelake.functions.columns import alias_columns, quoted
from farelake.sources.schemas import Schema

_PADDED_NUMBER_PATTERN = rf"\A *{json_text.NUMBER} *\z"
_PADDED_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_LOSSLESS_CASTS = {("int", "bigint"), ("boolean", "string")}


def convert_json(df: DataFrame, schema: Schema, match_case: bool) -> DataFrame:
    """Convert the JSON object in each record's ``payload`` to the schema, preserving the input columns.

    Columns are matched to top-level fields by name, case-insensitively unless ``match_case`` is set. Missing
    fields and JSON nulls become null, and extra fields are ignored.
    """
    parsed_df = _with_non_inlined_columns(
        df, {"_fields": json_text.parse_json_object(col("payload"))}
    )
    names = (
        map_keys("_fields")
        if match_case
        else transform(map_keys("_fields"), lambda name: lower(name))
    )
    fields_df = _with_non_inlined_columns(
        parsed_df, {"_names": names, "_texts": map_values("_fields")}
    )
    values_df = _with_non_inlined_columns(
        fields_df,
        {f"_{name}": get("_texts", _array_index("_names", name)) for name in schema},
    )
    sources = {name: (f"_{name}", "string") for name in schema}
    return _convert_to_schema(
        values_df, schema, sources, isnotnull("_fields"), df.columns
    )


def convert_columns(df: DataFrame, schema: Schema, match_case: bool) -> DataFrame:
    """Convert already typed columns, such as those of a Parquet export, using the same rules as ``convert_json``."""
    input_columns = {
        name if match_case else name.lower(): (quoted(name), dtype)
        for name, dtype in df.dtypes
    }
    sources = {name: input_columns.get(name, ("_absent", "void")) for name in schema}
    return _convert_to_schema(
        df.withColumn("_absent", lit(None)), schema, sources, lit(True), ()
    )


def filter_accepted(converted_df: DataFrame) -> DataFrame:
    """Return the records that were converted successfully."""
    return converted_df.filter("reason IS NULL")


def filter_rejected(converted_df: DataFrame) -> DataFrame:
    """Return the records that failed conversion and cannot be loaded."""
    return converted_df.filter("reason IS NOT NULL")


def _convert_to_schema(
    df: DataFrame,
    schema: Schema,
    sources: Mapping[str, tuple[str, str]],
    is_parsed: Column,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Cast to the schema and flag failures. ``sources`` maps each target column to its source column and type."""
    typed_df = _with_non_inlined_columns(
        df,
        {
            f"_typed_{name}": _cast_or_null(*sources[name], dtype)
            for name, dtype in schema.items()
        },
    )
    failures = [
        when(isnotnull(sources[name][0]) & isnull(f"_typed_{name}"), name)
        for name in sorted(schema)
    ]
    checked_df = _with_non_inlined_columns(
        typed_df, {"_faults": concat_ws(",", *failures)}
    )
    has_failures = col("_faults") != ""
    return checked_df.select(
        *passthrough_columns,
        *(f"_typed_{name}" for name in schema),
        when(~is_parsed, "bad_payload").when(has_failures, "bad_value"),
        when(has_failures, col("_faults")),
    ).toDF(*passthrough_columns, *schema, "reason", "failed_columns")


@cache
def _cast_or_null(source: str, source_type: str, target_type: str) -> Column:
    """Cast the source column to the target type, returning null for values that are malformed or do not fit."""
    if source_type == target_type or (source_type, target_type) in _LOSSLESS_CASTS:
        return col(source).cast(target_type)
    text = col(source).cast("string")
    if target_type == "string":
        return text
    if varchar_match := re.fullmatch(r"varchar\((\d+)\)", target_type):
        return when(length(text) <= int(varchar_match[1]), text)
    if target_type == "date":
        return when(text.rlike(_PADDED_DATE_PATTERN), text.try_cast("date"))
    # Casting to decimal rounds, unlike casting to bigint, but it rejects a zero with an extreme exponent.
    normalized = when(text.try_cast("double") == 0, "0").otherwise(text)
    rounded = normalized.try_cast(
        "decimal(19,0)" if target_type == "bigint" else target_type
    )
    return when(text.rlike(_PADDED_NUMBER_PATTERN), rounded.try_cast(target_type))


def _array_index(array: str, value: str) -> Column:
    return (array_position(array, value) - 1).cast("int")


def _with_non_inlined_columns(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns through a single-row generator so the optimizer cannot inline them into downstream expressions."""
    return df.select("*", inline(F.array(struct(*alias_columns(columns)))))
