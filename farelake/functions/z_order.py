"""Expressions for computing a row's Z-order value over multiple columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, get, lit, when

# Total bits shared across all columns, giving at most 65,536 distinct Z-order values.
CURVE_BITS = 16


def bits_per_column(num_columns: int) -> int:
    """Return the number of bucket bits per column for a Z-order over ``num_columns`` columns."""
    if num_columns > CURVE_BITS // 2:
        raise ValueError(f"A Z-order takes at most {CURVE_BITS // 2} columns.")
    return CURVE_BITS // max(num_columns, 1)


def search_sorted(value: Column, sorted_array: Column, max_size: int) -> Column:
    """Count the elements less than ``value`` by binary search, comparing full values; return 0 for null."""

    def advance_rank(rank: Column, step: Column) -> Column:
        return when(get(sorted_array, rank + step - 1) < value, rank + step).otherwise(
            rank
        )

    return aggregate(
        lit([2**bit for bit in reversed(range(max_size.bit_length()))]),
        lit(0),
        advance_rank,
    )


def interleave_bits(bucket_cols: Sequence[str]) -> Column:
    """Interleave the bits of the bucket columns into a Z-order value, with the first column most significant."""
    terms = (
        f"shiftleft({bucket_col} & {2**bit}, {bit * (len(bucket_cols) - 1) + offset})"
        for offset, bucket_col in enumerate(reversed(bucket_cols))
        for bit in range(bits_per_column(len(bucket_cols)))
    )
    return expr(" + ".join(["0", *terms]))
