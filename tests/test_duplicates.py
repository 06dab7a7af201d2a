"""Test that deduplication compares row values and uses the hash only to find candidate duplicates."""

import pytest
from pyspark.sql.functions import lit

from farelake.operators import duplicates
from tests.odd_rows import NAN
from tests.support import to_multiset, create_dataframe

SCHEMA = {"first": "double", "second": "double"}
EXISTING_ROWS = [(1.0, None), (NAN, 2.0), (0.0, 0.0), (9.0, 9.0)]
INCOMING_ROWS = [
    (1.0, None),
    (None, 1.0),
    (-NAN, 2.0),
    (-0.0, 0.0),
    (3.0, 3.0),
    (3.0, 3.0),
    (4.0, 4.0),
]


@pytest.mark.parametrize(
    "fingerprinted",
    [
        lambda df: duplicates.with_fingerprint(df, SCHEMA),
        lambda df: df.withColumn("fingerprint", lit(0)),
    ],
    ids=["real hash", "every hash collides"],
)
def test_deduplicate_incremental_returns_distinct_new_rows(spark, fingerprinted):
    incoming_df, existing_df = (
        fingerprinted(create_dataframe(spark, rows, SCHEMA))
        for rows in (INCOMING_ROWS, EXISTING_ROWS)
    )
    assert to_multiset(
        duplicates.deduplicate_incremental(incoming_df, existing_df), *SCHEMA
    ) == {(None, 1.0): 1, (3.0, 3.0): 1, (4.0, 4.0): 1}
