"""Tests for each pipeline stage in isolation, using edge-case input that upstream stages would never produce."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from revtide.frames import create_small_df
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id int, text string, lang string, source string, n_chars bigint"


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_benign_edge_case_rows(spark, sample_folder, name, stage):
    long_text = generate_text(random.Random(0), 150_000, 10**9)
    duplicate_row = (
        4,
        "a harmless row that is stored twice, with more than fifty bytes",
        "en",
        "a",
        63,
    )
    rows = [
        (None,) * 5,
        (1, None, "en", "a", 0),
        (2, "", "", "", 0),
        (3, long_text, None, "a", len(long_text)),
    ]
    docs_df = with_conflicting_columns(
        create_small_df(spark, [*rows, duplicate_row, duplicate_row], DOCUMENTS_SCHEMA)
    )
    expected = (
        [*rows, duplicate_row]
        if name == "near_duplicates"
        else [*rows, duplicate_row, duplicate_row]
    )

    result_df = stage(spark, docs_df, sample_folder)
    if name == "tokenization":
        assert collect_sorted_rows(result_df.selectExpr("doc_id", "n_tokens > 0")) == [
            (row[0], bool(row[1])) for row in expected
        ]
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert [row[:5] for row in collect_sorted_rows(result_df)] == expected
