"""Tests for detecting verbatim and re-parameterized benchmark items. All questions are synthetic."""

import re
from collections import Counter, defaultdict

import pytest

from farelake.llm import decontamination, queries
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    TABLE_SCHEMAS,
    create_dataframe,
    create_edge_case_corpus,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, to_records

QUESTION_TEMPLATE = (
    "{} buys {} boxes of pencils and gives {} of them to {}. Then {} walks {} {} to school while {} walks {} {}. "
    "How many boxes does {} have left?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Anna", 12, 5, "Ben", "Anna", 3, "miles", "Ben", 5, "miles", "Anna"
)
SHORT_QUESTION = "Which planet has the tallest known volcano?"
BENCHMARK_ROWS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "Yes, it is."),
    (4, None),
    (5, ""),
    (None, generate_text("item")),
]
CASES = {
    "copied": ORIGINAL_QUESTION,
    "shouted": ORIGINAL_QUESTION.upper().replace(".", " ;\n"),
    "new values": QUESTION_TEMPLATE.format(
        "Mary Ann",
        "1,250",
        "seven",
        "Raj",
        "Mary Ann",
        2.5,
        "km",
        "Raj",
        "seven",
        "km",
        "Mary Ann",
    ),
    "interrupted": ORIGINAL_QUESTION.replace("Then", "(see the picture) Then"),
    "short item": SHORT_QUESTION,
    "part of an item": " ".join(generate_text("item").split()[20:33]),
    "unrelated values": QUESTION_TEMPLATE.format(
        "Cara", 1, 2, "Dev", "Eli", 3, "km", "Fay", 4, "feet", "Gus"
    ),
    "stock phrase": " ".join(generate_text("item").split()[20:30]),
    "too short to look for": "Yes, it is.",
}


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return with_conflicting_columns(
        create_dataframe(spark, BENCHMARK_ROWS, TABLE_SCHEMAS["benchmark"])
    )


@pytest.fixture(scope="module")
def found(spark, benchmark_items):
    rows = [
        (doc_id, f"{generate_text(name)} {text} {generate_text(doc_id)}")
        for doc_id, (name, text) in enumerate(CASES.items())
    ]
    matches = to_records(
        decontamination.find_contamination(
            create_dataframe(spark, rows * 2), benchmark_items
        )
    )
    assert len({match["doc_id"] for match in matches}) == len(matches)
    return {list(CASES)[match["doc_id"]]: match for match in matches}


def test_matches_documents_to_expected_benchmark_items(found):
    expected = {
        "copied": 1,
        "shouted": 1,
        "new values": 1,
        "interrupted": 1,
        "short item": 2,
        "part of an item": None,
    }
    assert {name: match["item_id"] for name, match in found.items()} == expected


def test_match_metrics_locate_verbatim_copy_and_distinguish_variant(found):
    word_count = len(ORIGINAL_QUESTION.split())
    metrics = (
        "matched_words",
        "verbatim_words",
        "coverage",
        "changed_slots",
        "first_word",
        "last_word",
    )
    assert [found["copied"][name] for name in metrics] == [
        word_count,
        word_count,
        1,
        0,
        60,
        59 + word_count,
    ]
    assert [found["new values"][name] for name in metrics[:4]] == [word_count, 0, 1, 6]


def test_detects_variants_regardless_of_text_adjacent_to_slots(spark):
    """The item has so few slots that a single spurious conflict would cause a false negative."""
    template = "{} rests for {} and then reads for {} with {}. How much time has passed for {}?"
    variant = template.format("Sara", "3 days", "4 days", "Raj", "Sara")
    variants = [
        f"Question: {variant}",
        f"Exercises\n{variant}",
        f"{variant} Answer: a week.",
        template.format("Dr. Sara Khan", "3 days", "4 days", "Raj", "Khan"),
        template.format("Sara", "1 day", "4 days", "Raj", "Sara"),
        template.format("Sara", "4 days", "4 days", "Raj", "Sara"),
    ]
    unrelated = [
        template.format("Sara", "3 days", "4 days", "Raj", "Lena"),
        template.format("Sara", "3 days", "4 days", "Sara", "Sara"),
        template.format("Sara", "3 days", "4 weeks", "Raj", "Sara"),
    ]
    benchmark_df = create_dataframe(
        spark,
        [(1, template.format("Tom", "2 hours", "5 hours", "Mia", "Tom"))],
        TABLE_SCHEMAS["benchmark"],
    )
    matches_df = decontamination.find_contamination(
        create_dataframe(spark, enumerate(variants + unrelated)), benchmark_df
    )
    assert to_multiset(matches_df, "doc_id") == Counter(range(len(variants)))


def test_unrelated_values_match_when_slot_consistency_check_is_disabled(
    spark, benchmark_items, monkeypatch
):
    """Shrinking the prefilter until it accepts everything must not change the result."""
    monkeypatch.setattr(decontamination, "_MAX_FILTER_CELLS", 1)
    corpus_df = create_dataframe(
        spark, [(1, CASES["unrelated values"]), (2, generate_text("clean"))]
    )
    lenient_criteria = decontamination.MatchCriteria(min_consistency=0)
    assert to_multiset(
        decontamination.find_contamination(
            corpus_df, benchmark_items, lenient_criteria
        ),
        "doc_id",
    ) == {1: 1}


def test_query_matches_brute_force_ngram_search(spark, medium):
    """The generated documents contain complete and lightly edited items, but no re-parameterized ones."""

    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return zip(*(words[offset:] for offset in range(8)))

    ngram_index = defaultdict(set)
    for item_id, text in read_table_rows(medium, "benchmark"):
        for start, ngram in enumerate(extract_ngrams(text)):
            ngram_index[ngram] |= {(item_id, start + offset) for offset in range(8)}
    expected = Counter()
    for doc_id, text in read_table_rows(medium, "documents"):
        matched_positions = set().union(
            *(ngram_index[ngram] for ngram in ngram_index.keys() & extract_ngrams(text))
        )
        item_count = sum(
            word_count >= 13
            for word_count in Counter(
                item_id for item_id, _ in matched_positions
            ).values()
        )
        expected[doc_id, item_count > 0, item_count] = 1
    assert (
        to_multiset(
            queries.benchmark_contamination(spark, medium),
            "doc_id",
            "contaminated",
            "n_items",
        )
        == expected
    )


def test_drops_contaminated_rows_and_keeps_edge_case_rows(spark, benchmark_items):
    corpus_df = create_edge_case_corpus(
        spark,
        (None, ORIGINAL_QUESTION),
        (4, SHORT_QUESTION),
        (9, f"{generate_text('long', 40_000)} {ORIGINAL_QUESTION}"),
    )
    clean_df = decontamination.drop_contaminated(corpus_df, benchmark_items)
    assert clean_df.columns == corpus_df.columns
    assert to_multiset(clean_df, "doc_id", "text") == Counter(EDGE_CASE_DOCUMENTS)
