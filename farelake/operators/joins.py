"""Size-aware broadcast join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length

from farelake.functions.columns import or_zero, quoted
from farelake.session import checkpoint

MAX_ESTIMATED_BYTES = 10 * 1024**2
MAX_MEASURED_BYTES = 64 * 1024**2

_WORD_BYTES = 8
_VARIABLE_WIDTH = ("string", "binary", "array", "map", "struct")


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """Add a broadcast hint to one side of a join if it is known to be small; otherwise fall back to a shuffle join.

    Spark's size estimate is sufficient for lookup tables. An aggregate of trips is estimated to be as large as its
    input, and adaptive query execution (AQE) only sees the actual size after also shuffling the other side, so such
    inputs are checkpointed and measured first. If the join does shuffle, AQE splits its skewed partitions.
    """
    return (
        broadcast(side)
        if _estimated_bytes(side) <= MAX_ESTIMATED_BYTES
        else materialize_for_join(side)
    )


def materialize_for_join(side: DataFrame) -> DataFrame:
    """Checkpoint ``side`` to shared storage, measure it in the same pass, and add a broadcast hint if it is small."""
    observation = Observation()
    checkpointed = checkpoint(
        side.observe(observation, or_zero(F.sum(_row_bytes(side))).alias("bytes"))
    )
    return (
        broadcast(checkpointed)
        if observation.get["bytes"] <= MAX_MEASURED_BYTES
        else checkpointed
    )


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``. The Python API does not expose it."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _row_bytes(rows: DataFrame) -> Column:
    """Estimate the size of each row in bytes. Nested values are measured by their string representation."""
    string_cols = [
        col(quoted(name)).cast("string")
        for name, dtype in rows.dtypes
        if dtype.startswith(_VARIABLE_WIDTH)
    ]
    return sum(
        (or_zero(octet_length(column)) for column in string_cols),
        lit(_WORD_BYTES * (1 + len(rows.columns))),
    )
