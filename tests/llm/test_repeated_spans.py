"""Tests for repeated-span detection and the run-length index against brute-force substring search."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revtide.llm import repeated_spans
from revtide.llm.repeated_spans import mark_repeats, remove_repeats
from revtide.llm.run_length_index import RunLengthIndex, build_suffix_array
from revtide.llm.texts import flat_bytes
from tests.llm.corpora import (
    documents,
    generate_text,
    generate_near_duplicate_corpus,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

PASSAGES = st.lists(st.text("ab\0é", min_size=1, max_size=40), min_size=1, max_size=6)


def brute_force(rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, spans, bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )


def collect_marked_rows(df, length):
    marked_rows = mark_repeats(df, length).collect()
    return [
        (row.doc_id, tuple(map(tuple, row.repeated_spans)), bytes(row.kept_bytes))
        for row in marked_rows
    ]


@settings(database=None, deadline=None)
@given(st.text("ab\0", max_size=200))
def test_suffix_array_is_sorted(text):
    data = text.encode() + b"\xff"
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda n: data[n:]
    )


@settings(database=None, deadline=None, max_examples=300)
@given(PASSAGES, PASSAGES, st.integers(1, 30))
def test_matching_statistics_return_longest_match_lengths(
    indexed_texts, query_texts, max_length
):
    query_texts = [
        text.encode()
        for text in [*query_texts, "?".join(indexed_texts), "".join(indexed_texts) * 3]
    ]
    haystack = b"\xff".join(text.encode() for text in indexed_texts)
    index = RunLengthIndex(*flat_bytes(pa.array(indexed_texts)))
    assert index.matching_statistics(
        *flat_bytes(pa.array(query_texts)), max_length
    ).tolist() == [
        max(
            n
            for n in range(min(max_length, len(text) - start) + 1)
            if text[start : start + n] in haystack
        )
        for text in query_texts
        for start in range(len(text))
    ]


def test_duplicate_texts_add_few_index_runs():
    text = generate_text(random.Random(0), 300)
    n_runs_single, n_runs_duplicated = (
        RunLengthIndex(*flat_bytes(pa.array([text] * n_copies))).n_runs
        for n_copies in (1, 100)
    )
    assert n_runs_duplicated <= n_runs_single + 3


@pytest.mark.parametrize(("length", "vocabulary"), [(50, 2000), (50, 3), (7, 2000)])
def test_spans_match_brute_force(spark, length, vocabulary):
    rows = generate_near_duplicate_corpus(length, vocabulary=vocabulary)
    assert_same_rows(
        collect_marked_rows(with_conflicting_columns(documents(spark, rows)), length),
        brute_force(rows, length),
    )


def test_handles_boilerplate_line_and_multi_chunk_texts(spark):
    rng = random.Random(1)
    boilerplate = generate_text(rng, 20)
    long_text = generate_text(rng, 40_000, 10**6)
    texts = [
        f"{generate_text(rng, 3, 5)} {boilerplate} {generate_text(rng, 3, 5)}"
        for _ in range(1500)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                long_text,
                f"é{long_text[1000:]}",
                "x" * 49,
                "x" * 50,
                "x" * 49,
                "x" * 51,
            ]
        )
    )
    assert_same_rows(
        collect_marked_rows(documents(spark, rows), 50), brute_force(rows, 50)
    )


def test_detects_repeat_larger_than_one_index(spark):
    text = random.Random(2).randbytes(1_200_000).hex()
    marked_df = mark_repeats(documents(spark, [(1, text), (2, f"<{text}>")]))
    assert collect_sorted_rows(
        marked_df.selectExpr("doc_id", "length(kept_bytes)")
    ) == [(1, len(text)), (2, 2)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_same_rows(
        collect_marked_rows(documents(spark, rows), 50), brute_force(rows, 50)
    )


def test_removal_keeps_utf8_valid_and_drops_emptied_documents(spark):
    shared_text = "0123456789" * 5
    rows = [
        (1, f"{shared_text}é"),
        (2, f"before {shared_text}è after"),
        (3, shared_text),
        (4, ""),
        (5, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[0],
        (2, "before  after"),
        *rows[3:],
    ]


@pytest.mark.parametrize(
    ("n_words", "n_copies"),
    [(200_000, 3), (20, 20_000)],
    ids=["long text", "many copies"],
)
def test_duplicate_texts_do_not_skew_shards(spark, monkeypatch, n_words, n_copies):
    shard_bytes = []
    original_numbered_groups = repeated_spans.numbered_groups

    def record_shard_sizes(passages_df, *args):
        shard_bytes.extend(
            row[1]
            for row in passages_df.groupBy("shard")
            .agg(F.sum(F.length("text")))
            .collect()
        )
        return original_numbered_groups(passages_df, *args)

    monkeypatch.setattr(repeated_spans, "numbered_groups", record_shard_sizes)
    monkeypatch.setattr(repeated_spans, "_CORPUS_BYTES_PER_SHARD", 200_000)
    text = generate_text(random.Random(3), n_words, 10**6)
    deduplicated_df = remove_repeats(
        documents(spark, [(n, text) for n in range(n_copies)])
    )
    assert collect_sorted_rows(deduplicated_df) == [(0, text)]
    assert max(shard_bytes) < sum(shard_bytes) / 4
