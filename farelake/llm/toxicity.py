"""Score and filter out toxic documents with a small recurrent network.

The model is trained on a bounded sample of the labelled documents. It has a fixed size, so it is shipped to every
task, where it scores all overlapping windows of each text. Scoring requires no shuffle.
"""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, cume_dist, octet_length, xxhash64

from farelake.llm.frames import select_id_and_text, apply_text_udf
from farelake.llm.window_classifier import WindowClassifier
from farelake.llm.window_training import train

THRESHOLD = 0.5
SAMPLE_ROWS = 4500
SAMPLE_BYTES = 24 * 1024**2


def train_toxicity(
    corpus: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> WindowClassifier:
    """Train a classifier on a ``training_sample``. If either class is missing, the model never predicts toxic."""
    sample = (
        training_sample(corpus, labels, sample_rows, sample_bytes)
        .toArrow()
        .sort_by("doc_id")
    )
    clean_texts, toxic_texts = (
        sample.filter(pc.field("toxic") == label)["text"].combine_chunks()
        for label in (False, True)
    )
    return train(clean_texts, toxic_texts)


def training_sample(
    corpus: DataFrame, labels: DataFrame, sample_rows: int, sample_bytes: int
) -> DataFrame:
    """Sample full texts with their ``toxic`` labels, limited to ``sample_rows`` rows and ``sample_bytes`` bytes.

    Toxic documents take up at most a third of ``sample_rows``. Documents are sampled by id hash before any text is
    read. ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are ignored, and a
    document with conflicting labels is treated as toxic. Texts larger than a tenth of ``sample_bytes`` are excluded.
    """
    sample_order = [xxhash64("doc_id"), "doc_id"]
    doc_labels = (
        labels.select("doc_id", (col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(corpus.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    toxic_sample = (
        doc_labels.filter("toxic").orderBy(*sample_order).limit(sample_rows // 3)
    )
    clean_sample = (
        doc_labels.filter(~col("toxic"))
        .orderBy(*sample_order)
        .limit(sample_rows - sample_rows // 3)
    )
    # Interleave the classes by percentile so that truncating at the byte limit preserves the class ratio.
    class_percentile = cume_dist().over(
        Window.partitionBy("toxic").orderBy(*sample_order)
    )
    return (
        select_id_and_text(corpus)
        .join(broadcast(toxic_sample.union(clean_sample)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .filter(octet_length("text") <= sample_bytes // 10)
        .withColumn("progress", class_percentile)
        .withColumn(
            "bytes_so_far",
            F.sum(octet_length("text")).over(Window.orderBy("progress", "toxic")),
        )
        .filter(col("bytes_so_far") <= sample_bytes)
        .select("doc_id", "toxic", "text")
    )


def toxicity_score(text: Column | str, model: WindowClassifier) -> Column:
    """Return the maximum window score over the full text, from 0 to 1. Null or wordless text scores 0."""
    return apply_text_udf(model.scores, text, "double")


def drop_toxic(
    corpus: DataFrame, model: WindowClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows whose ``toxicity_score`` is at or above the threshold.

    The filter depends only on the text, regardless of its length. Null ids, duplicate rows and all other columns are
    preserved, and an empty corpus produces an empty result.
    """
    return corpus.filter(toxicity_score("text", model) < threshold)
