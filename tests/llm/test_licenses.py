"""Test that the rare-word index finds the same matches as comparing every template at every position."""

import random
import re
from collections import Counter

from farelake.llm import licenses, queries
from farelake.llm.license_templates import TEMPLATES
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    run_reference_sql,
    create_dataframe,
    create_edge_case_corpus,
    generate_text,
    write_corpus_dataset,
)
from tests.support import (
    assert_tables_equal,
    to_multiset,
    get_physical_plan,
    to_records,
)

# Synthetic license statements mapped to their expected labels.
LICENSE_STATEMENTS = {
    "Released under the MIT\nLicense. mit mit-license": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "Lizenz mit Gewähr, no license; MIT  LICENSES; general public": "",
    "under the GNU General Public Licence, version 3": "gpl-3.0",
    "under the GNU General Public License, version 4": "gpl",
    "Lesser General Public License": "gpl,lgpl",
    "Licensed under CC BY-NC 4.0. All rights reserved.": "all-rights-reserved,cc-by-nc",
    "Redistribution and use in source and binary forms, with or without changes, are permitted provided that the "
    "following conditions hold": "bsd",
    "Redistribution and use in source and binary forms, with or without modification, are forbidden provided that the "
    "following conditions are met": "",
    "émit license, mit\u00a0license, MİT LICENSE": "",
}


def tokenize(text):
    return re.findall(licenses.WORD, (text or "").encode().lower().decode())


def brute_force_license_matches(text, idf):
    words = tokenize(text)
    for template_index, template in enumerate(TEMPLATES):
        template_words = tokenize(template.text)
        for start in range(-len(template_words), len(words)):
            matched_words = [
                word
                for pos, word in enumerate(template_words, start)
                if 0 <= pos < len(words) and words[pos] == word
            ]
            score = sum(map(idf.get, matched_words)) / sum(map(idf.get, template_words))
            passage = words[
                max(start - licenses.PHRASE_SLACK, 0) : start
                + len(template_words)
                + licenses.PHRASE_SLACK
            ]
            phrases = (" ".join(tokenize(phrase)) for phrase in template.key_phrases)
            if score >= licenses.MIN_SCORE and all(
                f" {phrase} " in f" {' '.join(passage)} " for phrase in phrases
            ):
                yield template_index, start, round(score, 9)


def test_scan_matches_brute_force_on_corrupted_notices(spark):
    rng = random.Random(1)
    # Build documents from the template texts, randomly replacing or dropping words.
    texts = [
        " ".join(
            rng.choices([word, "other", ""], [20, 3, 1])[0]
            for template in rng.choices(TEMPLATES, k=3)
            for word in template.text.split()
        )
        for _ in range(100)
    ]
    corpus_df = create_dataframe(spark, list(enumerate(texts)))
    idf = licenses.compute_idf(corpus_df, TEMPLATES)
    actual = [
        (row["doc_id"], match["template"], match["start"], round(match["score"], 9))
        for row in to_records(licenses.scan_licenses(corpus_df))
        for match in row["matches"]
    ]
    expected = [
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in brute_force_license_matches(text, idf)
    ]
    assert sorted(actual) == expected
    assert sum(score < 1 for *_, score in actual) > 20


def test_assigns_expected_labels_to_license_statements(spark, tmp_path):
    texts = [
        *LICENSE_STATEMENTS,
        None,
        "",
        generate_text("long", 20_000) + " MIT license" * 2000,
    ]
    data_dir = write_corpus_dataset(tmp_path, documents=list(enumerate(texts)))
    actual = queries.document_licenses(spark, data_dir).toArrow()
    expected = run_reference_sql("license_name_places", data_dir)
    assert actual.sort_by("doc_id")["labels"].to_pylist() == [
        *LICENSE_STATEMENTS.values(),
        "",
        "",
        "mit",
    ]
    assert all(
        (0.6 <= row["score"] <= 1) if row["labels"] else row["score"] == 0
        for row in to_records(actual)
    )
    assert_tables_equal(actual.select(expected.column_names), expected)


def test_license_names_match_reference_sql_without_shuffle(spark, small):
    actual_df = queries.document_licenses(spark, small)
    expected = run_reference_sql("license_name_places", small)
    assert_tables_equal(actual_df.select(expected.column_names), expected)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(actual_df))


def test_common_words_have_lower_idf(spark):
    idf = licenses.compute_idf(
        create_dataframe(spark, [(1, "mit mit license"), (2, "MIT"), (3, None)]),
        TEMPLATES,
    )
    assert 0 < idf["mit"] < idf["license"] < idf["apache"]


def test_handles_edge_case_rows(spark):
    actual = to_multiset(
        licenses.scan_licenses(create_edge_case_corpus(spark)),
        "doc_id",
        "n_words",
        "size(matches)",
    )
    assert actual == Counter(
        (doc_id, len(tokenize(text)), 0) for doc_id, text in EDGE_CASE_DOCUMENTS
    )
