"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard's name alone determines its permutation of the slots in a prime-sized lookup table. Shards claim their next
free slot in round-robin order, so their slot counts differ by at most one, and adding or removing a shard reassigns
very few other slots. Assigning a row takes one hash and one lookup in the broadcast table.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from farelake.functions.columns import quoted

TABLE_SIZE = 65_537
# The table is broadcast, so its size is capped. The size is a parameter and never depends on the data.
MAX_TABLE_SIZE = 2**21


def shard_names(num_shards: int) -> list[str]:
    """Generate ``num_shards`` shard names. Existing names stay the same when the count grows."""
    return [f"shard-{index:05d}" for index in range(num_shards)]


def build_slot_table(shards: Sequence[str], table_size: int = TABLE_SIZE) -> list[str]:
    """Return the shard assigned to each slot. The result is independent of the order of ``shards``."""
    if not _is_prime(table_size) or table_size > MAX_TABLE_SIZE:
        raise ValueError(
            f"The table size must be a prime of at most {MAX_TABLE_SIZE}, not {table_size}."
        )
    if not 0 < len(set(shards)) == len(shards) <= table_size:
        raise ValueError(
            f"Give between 1 and {table_size} shards, each with its own name."
        )
    shard_by_slot: dict[int, str] = {}
    round_robin = cycle(
        [(shard, _slot_permutation(shard, table_size)) for shard in sorted(shards)]
    )
    for shard, permutation in islice(round_robin, table_size):
        shard_by_slot[
            next(slot for slot in permutation if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(table_size)]


def lookup_table(
    spark: SparkSession, shards: Sequence[str], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Build the lookup table as a DataFrame with ``slot`` and ``shard`` columns."""
    shard_by_slot = from_json(
        lit(json.dumps(build_slot_table(shards, table_size))), "array<string>"
    )
    return spark.range(1, numPartitions=1).select(
        posexplode(shard_by_slot).alias("slot", "shard")
    )


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key_cols: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle, replacing any existing columns with those names.

    The assignment depends only on the key values and their types; text and all other columns pass through unread. Null
    keys are treated as ordinary values, so rows with equal keys, including duplicate rows, go to the same shard. Empty
    input produces an empty result.
    """
    slot = pmod(xxhash64(*map(quoted, key_cols)), lit(table_size)).cast("int")
    passthrough_cols = [
        col(quoted(name))
        for name in df.columns
        if name.lower() not in ("slot", "shard")
    ]
    lookup_df = broadcast(lookup_table(df.sparkSession, shards, table_size))
    return (
        df.select(*passthrough_cols, slot.alias("slot"))
        .join(lookup_df, "slot")
        .select(*passthrough_cols, "slot", "shard")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    A shard that is too large for one task, for example because of a hot key, is split across multiple tasks and files.
    """
    sharded.drop("slot").hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir
    )


def _slot_permutation(shard: str, table_size: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. The size is prime, so any step visits each slot once."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % table_size
    step = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return ((offset + i * step) % table_size for i in range(table_size))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
