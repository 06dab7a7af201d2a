"""Queries that run each corpus operator on a full table with its production parameters.

The data directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from farelake.functions.columns import or_zero
from farelake.llm import (
    decontamination,
    language_model,
    license_templates,
    licenses,
    main_text,
    pieces,
    sharding,
    simhash,
    top_k,
    toxicity,
    urls,
)
from farelake.llm.frames import sanitize_text
from farelake.llm.window_classifier import WindowClassifier
from farelake.session import checkpoint
from farelake.sources.literals import create_literal_df

# Site allowlist and blocklist rules, as (host, path, verdict).
SITE_RULES = (
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
)
SHARDS = 64
VECTOR_SCALE = 1024
QUERY_ID_STEP = 100
# (number of folds, held-out fold) for each model. Documents are assigned to folds by the CRC-32 of their id.
TOXICITY_FOLD = (5, 0)
LANGUAGE_MODEL_FOLD = (7, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_model(spark: SparkSession, data_dir: str) -> WindowClassifier:
    """Train the toxicity classifier on a dataset, holding out one fifth of the labels for testing."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out(*TOXICITY_FOLD)
    )
    return toxicity.train_toxicity(
        read_table(spark, data_dir, "documents"), train_labels
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and maximum match metrics."""
    documents = read_table(spark, data_dir, "documents")
    matches = decontamination.find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    )
    metric_cols = ["matched_words", "verbatim_words", "coverage", "changed_slots"]
    max_metrics = (F.max(name).alias(name) for name in metric_cols)
    match_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), *max_metrics
    )
    return (
        documents.select("doc_id")
        .join(match_stats, "doc_id", "left")
        .withColumn("contaminated", col("n_items").isNotNull())
        .select(
            "doc_id",
            "contaminated",
            *(or_zero(name).alias(name) for name in ["n_items", *metric_cols]),
        )
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return pieces.encode_corpus(
        documents, pieces.PieceModel.load(), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint as 16 hex digits and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. URLs matched by a site rule provide training labels for the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rule_matches = checkpoint(
        urls.match_site_rules(
            pages, create_literal_df(spark, SITE_RULES, urls.SITE_RULES_SCHEMA)
        )
    )
    return urls.classify_urls(pages, rule_matches, urls.mine_rules(rule_matches)).drop(
        "url"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by integer inner product for each vector whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return top_k.top_k_search(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 64 shards and return its slot, shard and text size in bytes."""
    sharded = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), sharding.shard_names(SHARDS)
    )
    return sharded.select(
        "doc_id",
        "slot",
        "shard",
        octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class and whether its label was held out from training."""
    score = toxicity.toxicity_score("text", toxicity_model(spark, data_dir))
    return (
        read_table(spark, data_dir, "documents")
        .select(
            "doc_id",
            _is_held_out(*TOXICITY_FOLD).alias("held_out"),
            score.alias("score"),
        )
        .withColumn("predicted", (col("score") >= toxicity.THRESHOLD).cast("int"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus and under its base model."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(*LANGUAGE_MODEL_FOLD)
    model = language_model.train_language_model(documents.filter(~held_out))
    return language_model.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license ``labels`` and best ``score``. Base columns cover only exact name matches."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    name_matches = F.filter(
        "matches",
        lambda match: (match["template"] < len(license_templates.NAME_TEMPLATES))
        & match["exact"],
    )
    return scanned.withColumn("names", name_matches).select(
        "doc_id",
        "n_words",
        size("names").cast("long").alias("n_base"),
        array_min("names.start").alias("first_word"),
        array_max("names.start").alias("last_word"),
        _format_labels("names.label").alias("base_labels"),
        _format_labels("matches.label").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


QUERIES = (
    benchmark_contamination,
    piece_round_trip,
    simhash_groups,
    url_verdicts,
    nearest_vectors,
    document_shards,
    toxicity_scores,
    page_texts,
    language_model_scores,
    document_licenses,
)


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the held-out fold, or false for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(held_out_fold)


def _format_labels(labels_col: str) -> Column:
    return array_join(sort_array(array_distinct(labels_col)), ",")
