"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from farelake.llm import components, pivots, queries, simhash
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_edge_case_corpus,
    generate_text,
    read_table_rows,
)
from tests.support import to_multiset, get_physical_plan

NEAR_DUPLICATES = [
    (20 + i, generate_text("original", 3000) + f" note {i}") for i in range(4)
]


def compute_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints, max_distance):
    """Map each fingerprint to its connected component, linking pairs within Hamming distance ``max_distance``."""
    groups = {value: frozenset([value]) for value in fingerprints}
    for left in groups:
        for right in groups:
            if (
                (left ^ right) % 2**64
            ).bit_count() <= max_distance and right not in groups[left]:
                groups.update(
                    dict.fromkeys(merged := groups[left] | groups[right], merged)
                )
    return groups


def brute_force_simhash_groups(documents):
    rows = [(doc_id, compute_fingerprint(text)) for doc_id, text in documents]
    groups = find_connected_components([fingerprint for _, fingerprint in rows], 2)
    component_ids = {}
    for doc_id, fingerprint in sorted(
        (row for row in rows if row[0] is not None), reverse=True
    ):
        component_ids[groups[fingerprint]] = doc_id
    return Counter(
        (doc_id, f"{fingerprint:016x}", component_ids.get(groups[fingerprint]))
        for doc_id, fingerprint in rows
    )


def test_query_matches_brute_force(spark, small):
    assert to_multiset(
        queries.simhash_groups(spark, small)
    ) == brute_force_simhash_groups(read_table_rows(small, "documents"))


def test_edge_case_rows_match_brute_force(spark):
    extra_rows = [*NEAR_DUPLICATES, (None, NEAR_DUPLICATES[0][1])]
    groups_df = simhash.near_duplicate_groups(
        create_edge_case_corpus(spark, *extra_rows)
    )
    assert to_multiset(
        groups_df, "doc_id", "lpad(lower(hex(fingerprint)), 16, '0')", "component_id"
    ) == brute_force_simhash_groups(EDGE_CASE_DOCUMENTS + extra_rows)


def test_deduplication_keeps_one_row_per_group_and_shuffles_corpus_once(spark):
    corpus_df = create_edge_case_corpus(
        spark, (None, NEAR_DUPLICATES[0][1]), *NEAR_DUPLICATES
    )
    deduplicated_df = simhash.drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    shuffle_column_counts = map(
        int,
        re.findall(r"\) Exchange\nInput \[(\d+)\]", get_physical_plan(deduplicated_df)),
    )
    assert sum(count >= len(corpus_df.columns) for count in shuffle_column_counts) == 1
    assert to_multiset(deduplicated_df, "doc_id", "text") == {
        row: 1
        for row in [*EDGE_CASE_DOCUMENTS, NEAR_DUPLICATES[0]]
        if row[0] not in (2, 3)
    }


def assert_groups_match_brute_force(spark, fingerprints, max_distance, part_rows):
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    roots_df = components.connected_components(
        pivots.find_spanning_edges(fingerprints_df, max_distance, part_rows=part_rows)
    )
    expected = {
        (value, min(group)): 1
        for value, group in find_connected_components(
            fingerprints, max_distance
        ).items()
        if value != min(group)
    }
    assert to_multiset(roots_df) == expected


@pytest.mark.parametrize(("max_distance", "part_rows"), [(2, 16), (4, 1024)])
def test_preserves_connectivity_of_chains_and_dense_cluster(
    spark, max_distance, part_rows
):
    rng = random.Random(max_distance)
    value = 0
    unsigned_values = set()
    for _ in range(300):
        value ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_distance + 1))
        )
        unsigned_values |= {value, rng.getrandbits(64) & 0xF00F_0000_000F}
    assert_groups_match_brute_force(
        spark,
        np.array(list(unsigned_values), np.uint64).view(np.int64).tolist(),
        max_distance,
        part_rows,
    )


def test_splits_skewed_bucket_and_preserves_connectivity(spark):
    """The fingerprints differ in only two of the five bands. Tiling alone would replicate each one 125 times."""
    rng = random.Random(0)
    free_bits = [bit for bit in range(64) if bit % 5 < 2]
    fingerprints = set()
    for _ in range(500):
        value = sum(rng.getrandbits(1) << bit for bit in free_bits)
        fingerprints |= {
            value,
            value ^ sum(1 << bit for bit in rng.sample(free_bits, rng.randint(1, 3))),
        }
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": list(fingerprints)})
    )
    assert pivots.assign_tiles(
        fingerprints_df, max_distance=2, bands_per_cell=3, part_rows=8
    ).count() < 25 * len(fingerprints)
    assert_groups_match_brute_force(
        spark, list(fingerprints), max_distance=2, part_rows=8
    )


def test_pivot_filter_prunes_distant_pairs_and_keeps_close_pairs():
    pivot_set = pivots.Pivots.draw(max_distance=2, bands_per_cell=3)
    rng = random.Random(0)
    distances = [0, *[2] * 100, *[6] * 100]
    fingerprints = np.array(
        [
            sum(1 << bit for bit in rng.sample(range(64), distance))
            for distance in distances
        ],
        np.uint64,
    )
    _, candidates = pivot_set.survivors(
        pivot_set.table(fingerprints), np.zeros(200, int), np.arange(1, 201)
    )
    assert candidates.tolist() == list(range(1, 101))


def test_long_ordered_path_forms_single_component(spark):
    roots_df = components.connected_components(
        spark.range(60).selectExpr("id", "id + 1 AS next")
    )
    assert to_multiset(roots_df) == {(node, 0): 1 for node in range(1, 61)}
