"""Tests for the quality and toxicity classifiers on held-out texts, and for their components."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from revtide.frames import create_small_df
from revtide.llm.examples import stratified_sample
from revtide.llm.ordinal import SparseMatrix, fit_ordinal
from revtide.llm.quality import fit_quality_model
from revtide.llm.toxicity import fit_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

EDGE_CASE_ROWS = [
    *((None, text) for text in EDGE_CASE_TEXTS),
    (5000, "same"),
    (5000, "same"),
    (5001, "w1 w2 " * 1_000_000),
]
EDGE_CASE_LABELS = [(None, 1), (0, None), (1, 7), (99_999, 1)]


def labels(spark, rows, label_col):
    return with_conflicting_columns(
        create_small_df(
            spark,
            [*rows, *rows[:3], *EDGE_CASE_LABELS],
            f"doc_id bigint, {label_col} int",
        )
    )


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    grades = np.searchsorted(
        [-1.0, 0.5, 2.0], features @ [2.0, -1.0, 0.0] + rng.logistic(size=len(features))
    )
    feature_matrix = SparseMatrix(
        np.full(len(grades), 3), np.tile(np.arange(3), len(grades)), features.ravel()
    )
    model = fit_ordinal(
        feature_matrix, 3, grades, 4, np.ones(len(grades)), penalty=0.01
    )
    np.testing.assert_allclose(
        [*model.weights, *model.thresholds], [2, -1, 0, -1, 0.5, 2], atol=0.08
    )


def test_stratified_sample_respects_limits_and_weights_sum_to_population(spark):
    rows = [(n, f"{n % 200:010}") for n in range(600)] + [(600, "too long " * 100)]
    labels_df = create_small_df(
        spark, [(n, int(n % 200 < 10)) for n in range(601)], "doc_id bigint, label int"
    )
    count_limited, repartitioned, byte_limited = (
        collect_sorted_rows(
            stratified_sample(
                documents(spark, rows, num_partitions), labels_df, 2, *limits
            ),
            "label",
            "weight",
            "text",
        )
        for num_partitions, limits in [
            (1, (40, 1000)),
            (5, (40, 1000)),
            (2, (1000, 100)),
        ]
    )
    assert count_limited == repartitioned
    assert Counter(row[:2] for row in count_limited) == {
        (0, 190 / 20): 20,
        (1, 1.1): 10,
    }
    assert Counter(row[:2] for row in byte_limited) == {(0, 190 / 5): 5, (1, 11 / 5): 5}


def test_quality_model_predicts_held_out_grades(spark):
    rng = random.Random(0)

    def make_text(grade):
        # Deliberately corrupt the text: lower grades have more words replaced with noise.
        return " ".join(
            word if rng.random() > 0.2 * (3 - grade) else "$$|"
            for word in generate_text(rng, 150).split()
        )

    df = with_conflicting_columns(
        documents(
            spark, [*((n, make_text(n % 4)) for n in range(800)), *EDGE_CASE_ROWS]
        )
    )
    model = fit_quality_model(
        df, labels(spark, [(n, n % 4) for n in range(600)], "grade"), n_grades=4
    )
    assert (np.diff(model.regression.thresholds) > 0).all()

    scored = model.score(df, min_grade=2).drop("text").collect()
    held_out = [row for row in scored if row.doc_id in range(600, 800)]
    assert sum(round(row.expected_grade) == row.doc_id % 4 for row in held_out) >= 190
    assert sum(row.selected == (row.doc_id % 4 >= 2) for row in held_out) >= 194
    assert len(scored) == 800 + len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.tail_probability <= 1 and 0 <= row.expected_grade <= 3
        for row in scored
    )


def test_quality_score_is_constant_without_training_data(spark):
    model = fit_quality_model(
        documents(spark, []), labels(spark, [], "grade"), n_grades=3
    )
    assert (
        model.score(documents(spark, EDGE_CASE_ROWS[:-1]))
        .select("expected_grade", "selected")
        .distinct()
        .count()
        == 1
    )
    assert model.score(documents(spark, [])).collect() == []


def test_toxicity_model_detects_words_and_phrases_in_held_out_texts(spark):
    rng = random.Random(0)

    def make_text(doc_id):
        words = generate_text(rng, rng.randrange(30, 200), 20_000).split()
        # Synthetic insults: single words, plus a bigram whose words are non-toxic on their own.
        phrases = {0: ["Grumblewit!", "snollygob,"], 1: ["soggy turnip"]}.get(
            doc_id % 10, ["soggy field", "ripe turnip"]
        )
        for phrase in phrases * (2 + len(words) // 40):
            words.insert(rng.randrange(len(words)), phrase)
        return " ".join(words)

    df = with_conflicting_columns(
        documents(spark, [*((n, make_text(n)) for n in range(2000)), *EDGE_CASE_ROWS])
    )
    model = fit_toxicity_model(
        df, labels(spark, [(n, int(n % 10 < 2)) for n in range(1500)], "toxic")
    )
    scored = collect_sorted_rows(model.score(df), "doc_id", "toxicity")
    assert len(scored) == 2000 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert (
        sum(
            (score >= 0.5) != (doc_id % 10 < 2)
            for doc_id, score in scored
            if doc_id in range(1500, 2000)
        )
        <= 5
    )
    assert all(score < 0.5 for doc_id, score in scored if doc_id not in range(2000))

    filtered_df = model.drop_toxic(df)
    assert filtered_df.dtypes == df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, score in scored if score < 0.5
    ]


@pytest.mark.parametrize("rows", [[], [(n, f"word{n} text") for n in range(2, 50)]])
def test_toxicity_is_zero_without_positive_examples(spark, rows):
    model = fit_toxicity_model(
        documents(spark, rows),
        labels(spark, [(doc_id, 0) for doc_id, _ in rows], "toxic"),
    )
    scored = model.score(documents(spark, EDGE_CASE_ROWS[:-1])).collect()
    assert all(
        row.toxicity == 0 and math.isfinite(row.toxicity_margin) for row in scored
    )
    assert model.drop_toxic(documents(spark, [])).collect() == []
