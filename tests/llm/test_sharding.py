"""Test that shard assignment is balanced, depends only on the key, and moves few keys when resharding."""

from collections import Counter

import pytest
import xxhash

from farelake.llm import queries, sharding
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_edge_case_corpus
from tests.support import to_multiset, get_physical_plan


@pytest.mark.parametrize(
    ("count", "table_size"), [(1, 2), (7, 7), (10, 101), (64, sharding.TABLE_SIZE)]
)
def test_slot_counts_per_shard_differ_by_at_most_one(count, table_size):
    names = sharding.shard_names(count)
    slot_table = sharding.build_slot_table(names, table_size)
    assert len(slot_table) == table_size and set(slot_table) == set(names)
    assert set(Counter(slot_table).values()) <= {
        table_size // count,
        table_size // count + 1,
    }
    assert sharding.build_slot_table(names[::-1], table_size) == slot_table


def test_adding_shard_reassigns_few_slots():
    before, after = (
        sharding.build_slot_table(sharding.shard_names(count)) for count in (64, 65)
    )
    assert sum(old != new for old, new in zip(before, after)) / len(before) < 2 / 65


@pytest.mark.parametrize(
    ("shards", "table_size"), [(["a"], 100), ([], 7), (["a", "a"], 7), (list("abc"), 2)]
)
def test_rejects_invalid_slot_table_arguments(shards, table_size):
    with pytest.raises(ValueError):
        sharding.build_slot_table(shards, table_size)


def test_shard_assignment_matches_reference_hash_lookup(spark, small):
    slot_table = sharding.build_slot_table(sharding.shard_names(queries.SHARDS))
    sharded_df = queries.document_shards(spark, small)
    rows = sharded_df.collect()
    assert len(rows) == 1000
    for row in rows:
        digest = xxhash.xxh64_digest(row.doc_id.to_bytes(8, "little"), seed=42)
        assert (
            row.shard
            == slot_table[int.from_bytes(digest, signed=True) % len(slot_table)]
        )
    assert "BroadcastHashJoin" in get_physical_plan(
        sharded_df
    ) and "hashpartitioning" not in get_physical_plan(sharded_df)


def test_writes_all_edge_case_rows_and_colocates_equal_keys(spark, tmp_path):
    sharding.write_shards(
        sharding.assign_shards(
            create_edge_case_corpus(spark), ["a", "b", "c"], table_size=11
        ),
        f"{tmp_path}/out",
    )
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert to_multiset(output_df, "doc_id", "text") == Counter(EDGE_CASE_DOCUMENTS)
    assert len(to_multiset(output_df, "doc_id", "shard")) == len(
        to_multiset(output_df, "doc_id")
    )
    assert set(to_multiset(output_df, "shard")) <= {"a", "b", "c"}
