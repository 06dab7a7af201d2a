"""Detect and remove duplicate rows without shuffling the unique ones.

Duplicates are rare, so a first pass shuffles only row hashes to find candidates. Only the candidates are compared in
full, which also rules out hash collisions. Both steps aggregate map-side, so each task shuffles a heavily duplicated
row only once. Comparisons are null-safe, and NaN equals NaN.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, count, lit, xxhash64

from farelake.operators.joins import broadcast_if_small, materialize_for_join
from farelake.session import checkpoint


def with_fingerprint(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add a ``fingerprint`` column containing a hash of ``columns``."""
    return df.withColumn("fingerprint", xxhash64(*columns))


def find_duplicate_candidates(df: DataFrame) -> DataFrame:
    """Return the rows whose fingerprint occurs more than once."""
    duplicate_keys = (
        df.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    )
    return df.join(broadcast_if_small(duplicate_keys), "fingerprint", "left_semi")


def count_by_fingerprint(df: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count ``copies`` per fingerprint and checkpoint the result. ``extra_keys`` must be equal across duplicates."""
    return checkpoint(
        df.groupBy("fingerprint", *extra_keys).agg(count("*").alias("copies"))
    )


def deduplicate_incremental(
    incoming: DataFrame, existing: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Return the distinct ``incoming`` rows that are not in ``existing``. Both inputs need full-row fingerprints.

    Existing rows are pre-filtered by the incoming fingerprints, so the shuffle size scales with the incoming batch.
    Pass a precomputed ``count_by_fingerprint(incoming)`` as ``counts`` to avoid an extra scan.
    """
    columns = incoming.columns
    counts = count_by_fingerprint(incoming) if counts is None else counts
    existing = checkpoint(
        existing.join(
            materialize_for_join(counts.select("fingerprint")),
            "fingerprint",
            "left_semi",
        )
    )
    combined = incoming.withColumn("is_new", lit(True)).union(
        existing.select(*columns, lit(False))
    )
    duplicate_keys = counts.filter("copies > 1").select("fingerprint")
    candidate_fingerprints = materialize_for_join(
        duplicate_keys.union(existing.select("fingerprint")).distinct()
    )
    deduplicated = (
        combined.join(candidate_fingerprints, "fingerprint", "left_semi")
        .groupBy(*columns)
        .agg(bool_and("is_new").alias("is_new"))
    )
    unique_rows = incoming.join(candidate_fingerprints, "fingerprint", "left_anti")
    return unique_rows.select(*columns).union(
        deduplicated.filter("is_new").select(*columns)
    )
