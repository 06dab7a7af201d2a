"""Test that encoding and decoding match the SentencePiece library."""

import hashlib
import os
import random
from collections import Counter
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from farelake.llm import pieces, queries
from farelake.llm.prefix_table import PrefixTable
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_edge_case_corpus,
    read_table_rows,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel.load()


@pytest.fixture(scope="module")
def assert_like_library(library, model):
    prefix_table = PrefixTable(model.scores)

    def assert_matches(texts):
        encoded = model.encode(pa.array(texts, pa.string()), prefix_table)
        expected = [library.encode(text) for text in texts]
        assert encoded.to_pylist() == expected
        assert model.decode(encoded).to_pylist() == [
            library.decode(ids) if ids else "" for ids in expected
        ]

    return assert_matches


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_query_matches_sentencepiece(spark, small, library):
    encoded = {
        doc_id: library.encode(text)
        for doc_id, text in read_table_rows(small, "documents")
    }
    assert to_multiset(queries.piece_round_trip(spark, small)) == {
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids)),
        ): 1
        for doc_id, ids in encoded.items()
    }


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text() | st.text(" ▁\n\taent.=-é漢\U0001f9ab", max_size=60), max_size=6
    )
)
def test_arbitrary_text_matches_sentencepiece(assert_like_library, texts):
    assert_like_library(texts)


def test_merge_ties_in_repeated_characters_match_sentencepiece(assert_like_library):
    assert_like_library(
        [
            affix + char * count + affix
            for char in " =-a."
            for count in range(70)
            for affix in ("", "a")
        ]
    )


def test_single_and_concatenated_pieces_match_sentencepiece(assert_like_library, model):
    rng, vocab = random.Random(0), list(model.ids)
    assert_like_library(
        vocab + ["".join(rng.choices(vocab, k=3)).replace(" ", "") for _ in range(5000)]
    )


@pytest.mark.parametrize("seed", range(10))
def test_prefix_table_matches_naive_bpe_for_random_scores(seed):
    rng = random.Random(seed)
    candidate_pieces = [
        "".join(letters)
        for size in range(2, 6)
        for letters in product("ab", repeat=size)
    ]
    scores = {piece: rng.randrange(6) for piece in rng.sample(candidate_pieces, 35)}

    def apply_merges(symbols):
        pairs = [
            (scores[pair], -pos)
            for pos, pair in enumerate(map("".join, pairwise(symbols)))
            if pair in scores
        ]
        if not pairs:
            return symbols
        pos = -max(pairs)[1]
        return apply_merges(
            [*symbols[:pos], symbols[pos] + symbols[pos + 1], *symbols[pos + 2 :]]
        )

    words = sorted("".join(rng.choices("ab", k=rng.randrange(20))) for _ in range(200))
    assert [tokens[::-1] for tokens in PrefixTable(scores).pieces_backwards(words)] == [
        apply_merges(list(w)) for w in words
    ]


def test_edge_case_rows_round_trip(spark, model):
    decoded_df = pieces.decode_corpus(
        pieces.encode_corpus(create_edge_case_corpus(spark), model), model
    )
    assert to_multiset(decoded_df) == Counter(
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in EDGE_CASE_DOCUMENTS
    )


def test_decodes_id_sequences_not_produced_by_encoder(spark, model, library):
    word_id = model.ids[" the"]
    space_id = model.byte_ids[32]
    truncated_utf8_ids = [model.byte_ids[byte] for byte in "漢".encode()[:2]]
    sequences = [
        [1, word_id, word_id, 2],
        [0, word_id],
        [space_id, word_id],
        [*truncated_utf8_ids, word_id],
        [2],
    ]
    table = pa.table(
        {
            "doc_id": range(7),
            "ids": pa.array(
                [*sequences, None, [None, -1, 10**6]], pa.list_(pa.int32())
            ),
        }
    )
    decoded = [
        row.text
        for row in sorted(
            pieces.decode_corpus(spark.createDataFrame(table), model).collect()
        )
    ]
    assert decoded == [*library.decode(sequences), "", library.decode([0, 0, 0])]


def test_invalid_utf8_is_read_as_replacement_characters(spark, model):
    # The bytes are deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert to_multiset(
        pieces.encode_corpus(invalid_df, model, with_decoded=True), "decoded"
    ) == {"a\ufffdb": 1}
