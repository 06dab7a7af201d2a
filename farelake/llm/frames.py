"""Shared Spark helpers for the corpus operators.

A *corpus* is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators read only those two columns, so
other columns may have any name. Null text is always treated as an empty string.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    translate,
    xxhash64,
)

from farelake.session import new_work_folder

SLICE_BYTES = 2 * 1024**2


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_id_and_text(corpus: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and the full, sanitized ``text``."""
    return corpus.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text("text").alias("text")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build a composite key that tolerates null or duplicate ids. Rows with the same id and text share a key."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write to the shared folder as Parquet and read it back. Unlike a checkpoint, this is compressed and columnar."""
    path = new_work_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slice_by_size(sizes: pa.Array, target_size: int = SLICE_BYTES) -> list[slice]:
    """Group rows into slices of about ``target_size``. Rows are never split; empty input gives one empty slice."""
    slice_ids = np.cumsum(sizes.to_numpy(), dtype=np.int64) // target_size
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return [slice(*pair) for pair in pairwise([0, *boundaries.tolist(), len(sizes)])]


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split the array into slices of about ``target_bytes`` to bound the memory used by vectorized code."""
    return (
        texts[rows] for rows in slice_by_size(pc.binary_length(texts), target_bytes)
    )


def batch_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``target_bytes`` in their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(pc.binary_length(batch["text"]), target_bytes)
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns one value per full text, processing one slice of rows at a time."""

    @arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(text_slice) for text_slice in text_slices(texts)])

    return apply_in_slices(sanitize_text(text))
