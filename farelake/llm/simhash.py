"""Group and remove near-duplicate documents using SimHash fingerprints (Charikar, 2002).

Texts are read once to compute fingerprints, which are deduplicated before comparison. ``pivots`` finds edges between
the distinct fingerprints, and ``components`` groups them into connected components.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from farelake.llm.components import connected_components
from farelake.llm.frames import (
    document_key,
    apply_text_udf,
    materialize_as_parquet,
    unique_column_name,
)
from farelake.llm.pivots import find_spanning_edges
from farelake.llm.words import (
    TokenizedTexts,
    to_list_array,
    sizes_to_offsets,
    hash_strings,
    sizes_to_segment_ids,
    concat_ranges,
)
from farelake.operators.joins import materialize_for_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a full text's SimHash as a signed long, setting each bit found in over half of its XXH64 shingle hashes.

    Text is split on ASCII whitespace and only A to Z are lowercased. Shingles are space-joined and weighted by
    frequency. A text with fewer than ``shingle_words`` words forms one shingle. Null or wordless text returns 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "long"
    )


def near_duplicate_groups(
    corpus: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of the corpus.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. Texts without words share a group. Duplicate rows and null ids are kept;
    ``component_id`` is null only if every id in the group is null. Other columns are ignored, and an empty corpus
    produces an empty result.
    """
    documents, fingerprints = _group_by_fingerprint(corpus, shingle_words, max_distance)
    groups = fingerprints.groupBy("group").agg(
        F.min("first.key.doc_id").alias("component_id"), F.sum("rows").alias("size")
    )
    duplicates = fingerprints.join(
        materialize_for_join(groups.filter(col("size") > 1)), "group"
    )
    return documents.join(
        materialize_for_join(duplicates.select("fingerprint", "component_id")),
        "fingerprint",
        "left",
    ).select(
        "key.doc_id",
        "fingerprint",
        coalesce("component_id", "key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    corpus: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate the corpus to exactly one row per ``near_duplicate_groups`` group, preserving all columns.

    Keeps the row with the smallest id, with nulls last. Ties between rows with equal id and text are broken arbitrarily.
    """
    _, fingerprints = _group_by_fingerprint(corpus, shingle_words, max_distance)
    key_col = unique_column_name(corpus, "key")
    canonical_keys = fingerprints.groupBy("group").agg(
        F.min("first")["key"].alias(key_col)
    )
    # Match the join key types exactly so the join can reuse the deduplication shuffle.
    keyed_corpus = corpus.withColumn(
        key_col, document_key().cast(canonical_keys.schema[key_col].dataType)
    )
    return (
        keyed_corpus.dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )


def _group_by_fingerprint(
    corpus: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``key`` and ``fingerprint`` per row, and ``group``, ``rows`` and ``first`` document per fingerprint."""
    documents = materialize_as_parquet(
        corpus.select(
            document_key().alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    first_doc = F.min(struct(col("key.doc_id").isNull().alias("lacks_id"), "key"))
    fingerprints = materialize_as_parquet(
        documents.groupBy("fingerprint").agg(
            count("*").alias("rows"), first_doc.alias("first")
        )
    )
    roots = connected_components(
        find_spanning_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    grouped = fingerprints.join(materialize_for_join(roots), "fingerprint", "left")
    return documents, grouped.withColumn("group", coalesce("root", "fingerprint"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts.between_spaces(pc.ascii_lower(texts))
    widths = np.minimum(words.sizes, shingle_words)
    shingle_counts = np.where(widths > 0, words.sizes - widths + 1, 0)
    widths = widths.repeat(shingle_counts)
    tokens = words.vocabulary.take(
        words.codes[
            concat_ranges(concat_ranges(words.bounds[:-1], shingle_counts), widths)
        ]
    )
    hashes = hash_strings(
        pc.binary_join(
            to_list_array(tokens, sizes_to_offsets(widths)), pa.scalar(" ", tokens.type)
        )
    )
    # Build one histogram per hash byte to count all eight of its bits at once.
    histogram_offsets = sizes_to_segment_ids(shingle_counts) * 256
    majority_bits = np.empty((len(texts), 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histograms = np.bincount(
            histogram_offsets + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority_bits[:, byte_index] = np.packbits(
            2 * (histograms @ _BITS_OF_BYTE) > shingle_counts[:, None], axis=1
        )[:, 0]
    return pa.array(majority_bits.view(np.int64)[:, 0])
