"""Tests for the BPE tokenizer, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import os
import random
import struct
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from revtide.frames import create_small_df
from revtide.llm.bpe import (
    TOKENIZER_FILE,
    ByteBpeTokenizer,
    decode_documents,
    encode_documents,
    round_trip_documents,
)
from tests.llm.corpora import (
    documents,
    generate_near_duplicate_corpus,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"' ''  \n\t\r\x1c\x85\xa0 sStrevmld1²½.é漢😀",
    "'ll",
    "'re",
    "aaaa",
    "<|endoftext|>",
    "<|endoftext",
]


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpeTokenizer.from_file()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def get_expected_token_ids(reference_tokenizer, texts):
    return [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=8,
    )
)
def test_encode_matches_reference_and_round_trips(tokenizer, library, texts):
    token_ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == get_expected_token_ids(library, texts)
    assert tokenizer.decode(token_ids).to_pylist() == [text or "" for text in texts]


def test_unicode_character_classes_match_reference(tokenizer, library):
    code_points = [
        cp
        for cp in [*range(0x33500), *range(0xE0000, 0xE0200), sys.maxunicode]
        if cp >> 11 != 0x1B
    ]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in code_points[start::500])
        for start in range(500)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == get_expected_token_ids(
        library, texts
    )


def test_encodes_very_long_words(tokenizer, library):
    texts = [
        "".join(random.Random(0).choices("etaoinshr", k=20_000)),
        "=" * 100_001,
        " " * 50_000 + "x",
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == get_expected_token_ids(
        library, texts
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decode_matches_reference(tokenizer, library, token_ids):
    decoded = tokenizer.decode(pa.array([token_ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(token_ids, skip_special_tokens=False)]


def test_encodes_and_decodes_documents(spark, tokenizer, library):
    rows = generate_near_duplicate_corpus(0)
    df = with_conflicting_columns(documents(spark, rows))
    expected = [
        (doc_id, text or "", tuple(token_ids), len(token_ids))
        for (doc_id, text), token_ids in zip(
            rows,
            get_expected_token_ids(library, [text for _, text in rows]),
            strict=True,
        )
    ]
    decoded = decode_documents(
        encode_documents(df, tokenizer).drop("text"), tokenizer
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text, tuple(row.token_ids), row.n_tokens) for row in decoded],
        expected,
    )
    round_trip_rows = [
        (
            row.doc_id,
            row.decoded_text,
            struct.unpack(f"<{row.n_tokens}I", row.packed_ids),
            row.n_tokens,
        )
        for row in round_trip_documents(df, tokenizer).collect()
    ]
    assert_same_rows(round_trip_rows, expected)


def test_handles_null_token_ids_and_empty_input(spark, tokenizer):
    encoded_df = create_small_df(
        spark, [(1, None), (2, [64, None, -1, 65])], "doc_id int, token_ids array<int>"
    )
    assert collect_sorted_rows(
        decode_documents(encoded_df, tokenizer), "doc_id", "text"
    ) == [(1, ""), (2, "ab")]
    assert encode_documents(documents(spark, []), tokenizer).collect() == []


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="no plain byte-level"):
        ByteBpeTokenizer.from_file(
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )
