"""Finding license statements through a positional index of rare words, with built-in functions only.

A first pass over the corpus gives every license word its inverse document frequency (IDF). Each template is indexed
under its rarest words, with their offsets. The second pass looks up those words of a document; each posting votes for
the place where its template would start. Where enough votes meet, the passage is compared with the whole template and
must hold its key phrases. That pass works inside each row, so neither texts nor words are shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from farelake.llm.frames import ascii_lower, sanitize_text
from farelake.llm.license_templates import TEMPLATES, Template

# In lower-cased text: digits, a to z, and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_SCORE = 0.6
# Key phrases may stand this many words outside the passage, since words put into a notice push its ends outward.
PHRASE_SLACK = 3

# How much more of a template's weight is indexed than a match may lack, so that a lone word is rarely a candidate.
_INDEX_WEIGHT_MARGIN = 0.2
_POSTINGS_TYPE = "map<string, array<struct<template: int, offset: int, quorum: int>>>"
_TEMPLATES_TYPE = "array<struct<label: string, words: array<string>, weights: array<double>, phrases: array<string>>>"


def scan_licenses(
    corpus: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """One row per row of the corpus: ``doc_id``, ``n_words`` and the ``matches`` in the order of the text.

    A match has the ``template``'s number and ``label``, the word at which it would ``start`` (from 0, and negative if
    the text begins inside it), whether it is ``exact``, and a ``score``: the share of the template's IDF that stands
    at the right places. The index loses no match that reaches ``min_score``.

    A null or empty text has no words and no matches. Null ids and repeated rows are kept, and each counts toward the
    IDF. Other columns are ignored, and an empty corpus gives no rows.
    """
    if (
        not 0 < min_score <= 1
        or not templates
        or not all(_tokenize_string(template.text) for template in templates)
    ):
        raise ValueError(
            "Give a score above 0 and up to 1, and templates that have words."
        )
    described = _build_weighted_templates(templates, compute_idf(corpus, templates))
    postings = _build_inverted_index(described, min_score)
    words, votes = col("words"), col("votes")
    catalog = _typed_literal(described, _TEMPLATES_TYPE)
    compared = transform(
        _filter_votes_by_quorum(votes),
        lambda vote: _score_candidate(words, vote, get(catalog, vote["template"])),
    )
    matches = F.filter(
        compared, lambda match: match["has_phrases"] & (match["score"] >= min_score)
    )
    return (
        corpus.select("doc_id", _tokenize_text_column().alias("words"))
        .withColumn("votes", _votes(words, postings))
        .select(
            "doc_id",
            F.size(words).cast("long").alias("n_words"),
            transform(matches, lambda match: match.dropFields("has_phrases")).alias(
                "matches"
            ),
        )
    )


def compute_idf(corpus: DataFrame, templates: Sequence[Template]) -> dict[str, float]:
    """The IDF, over all documents, of every word of the templates. It is always positive."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize_string(template.text)}
    )
    present = array_distinct(
        F.filter(_tokenize_text_column(), lambda word: word.isin(vocabulary))
    )
    # The empty string is no word. It is added to every document so that the same pass counts the documents.
    counts = dict(
        corpus.select(explode(array_append(present, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log((counts.get("", 0) + 1) / (counts.get(word, 0) + 0.5))
        for word in vocabulary
    }


def _tokenize_text_column() -> Column:
    return regexp_extract_all(ascii_lower(sanitize_text("text")), lit(WORD), 0)


def _tokenize_string(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


def _build_weighted_templates(
    templates: Sequence[Template], rarity: Mapping[str, float]
) -> list[dict]:
    """The templates as words, with weights that add up to 1."""
    described = []
    for label, text, key_phrases in templates:
        words = _tokenize_string(text)
        total = sum(rarity[word] for word in words)
        phrases = [f" {' '.join(_tokenize_string(phrase))} " for phrase in key_phrases]
        weights = [rarity[word] / total for word in words]
        described.append(
            {"label": label, "words": words, "weights": weights, "phrases": phrases}
        )
    return described


def _build_inverted_index(
    templates: list[dict], min_score: float
) -> dict[str, list[dict]]:
    """Where each rare word stands in the templates.

    A match lacks at most ``1 - min_score`` of its template's weight. More than that is indexed, so every match holds
    some of the indexed words; ``quorum`` is the fewest that will do.
    """
    postings = defaultdict(list)
    dispensable = 1 - min_score
    for number, template in enumerate(templates):
        weights = template["weights"]
        offsets = sorted(range(len(weights)), key=lambda offset: -weights[offset])
        shares = list(accumulate(weights[offset] for offset in offsets))
        indexed = 1 + sum(
            share <= dispensable + _INDEX_WEIGHT_MARGIN for share in shares[:-1]
        )
        quorum = 1 + sum(
            round(shares[indexed - 1] - share - dispensable, 9) > 0 for share in shares
        )
        for offset in offsets[:indexed]:
            postings[template["words"][offset]].append(
                {"template": number, "offset": offset, "quorum": quorum}
            )
    return postings


def _votes(words: Column, postings: dict[str, list[dict]]) -> Column:
    """For each posting of each rare word, its template and where that would start; sorted, so equal votes adjoin."""
    index = _typed_literal(postings, _POSTINGS_TYPE)
    places = array_compact(
        transform(words, lambda word, place: when(word.isin(list(postings)), place))
    )

    def votes_at(place: Column) -> Column:
        return transform(
            index[get(words, place)],
            lambda posting: struct(
                (place - posting["offset"]).alias("start"),
                posting["template"].alias("template"),
                posting["quorum"].alias("quorum"),
            ),
        )

    return sort_array(flatten(transform(places, votes_at)))


def _filter_votes_by_quorum(votes: Column) -> Column:
    """The first vote of every run of equal votes that reaches its quorum."""
    return F.filter(
        votes,
        lambda vote, at: ~vote.eqNullSafe(get(votes, at - 1))
        & (vote == get(votes, at + vote["quorum"] - 1)),
    )


def _score_candidate(words: Column, vote: Column, template: Column) -> Column:
    start = vote["start"]
    size = F.size(template["words"])
    lacking = transform(
        template["words"],
        lambda word, at: when(word == get(words, start + at), 0.0).otherwise(
            get(template["weights"], at)
        ),
    )
    first = greatest(start - PHRASE_SLACK, lit(0))
    passage = concat_ws(
        " ",
        lit(""),
        F.slice(words, first + 1, start + size + PHRASE_SLACK - first),
        lit(""),
    )
    return aggregate(
        lacking,
        lit(0.0),
        lambda total, weight: total + weight,
        lambda total: struct(
            vote["template"].alias("template"),
            template["label"].alias("label"),
            start.cast("long").alias("start"),
            (total == 0).alias("exact"),
            (1 - total).alias("score"),
            forall(template["phrases"], lambda phrase: passage.contains(phrase)).alias(
                "has_phrases"
            ),
        ),
    )


def _typed_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)
