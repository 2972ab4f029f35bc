"""Tests for the backoff automaton against a token-by-token evaluation of the smoothing formula."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from revtide.llm.language_model import score_documents
from tests.llm.corpora import (
    documents,
    generate_text,
    generate_near_duplicate_corpus,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows

END_TOKEN = " "


def brute_force(rows, is_held_out, order, prior_weight):
    def extract_ngrams(text):
        tokens = [END_TOKEN, *split_words(text), END_TOKEN]
        return [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    train_ngrams = [
        ngram
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for ngram in extract_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    vocab_size = len({ngram[-1] for ngram in train_ngrams})

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (len(train_ngrams) + 0.1 * (vocab_size + 1))
        return (counts[ngram] + prior_weight * probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior_weight
        )

    for doc_id, text in rows:
        doc_ngrams = extract_ngrams(text)
        scores = (
            sum(math.log10(probability(ngram[-n:])) for ngram in doc_ngrams)
            for n in (1, order)
        )
        n_known = sum(ngram[-1:] in counts for ngram in doc_ngrams)
        yield doc_id, is_held_out(doc_id), len(doc_ngrams), n_known, len(
            train_ngrams
        ), *scores


@pytest.mark.parametrize(
    ("order", "vocabulary"), [(1, 2000), (2, 100), (3, 2000), (4, 6)]
)
def test_scores_match_smoothing_formula(spark, order, vocabulary):
    rows = [
        *generate_near_duplicate_corpus(order, vocabulary=vocabulary),
        (10**6, generate_text(random.Random(0), 30_000, vocabulary)),
    ]
    scored_df = score_documents(
        with_conflicting_columns(documents(spark, rows)),
        expr("doc_id % 4 = 0"),
        order,
        3.0,
    )
    expected = brute_force(
        rows, lambda doc_id: doc_id is not None and doc_id % 4 == 0, order, 3.0
    )
    assert_same_rows(scored_df.collect(), expected)


def test_seen_word_order_scores_higher_than_shuffled_order(spark):
    sentence = "the cat sat on the mat and looked at the dog"
    rows = [
        *((n, sentence) for n in range(2, 200)),
        (0, sentence),
        (1, " ".join(sorted(sentence.split()))),
    ]
    fluent, shuffled = (
        score_documents(documents(spark, rows), expr("doc_id < 2"))
        .orderBy("doc_id")
        .take(2)
    )
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert fluent.score > fluent.base_score > shuffled.score


def test_log_probability_is_zero_without_training_rows(spark):
    assert collect_sorted_rows(
        score_documents(documents(spark, [(1, "a b")]), lit(True))
    ) == [(1, True, 3, 0, 0, 0.0, 0.0)]
    assert score_documents(documents(spark, [])).isEmpty()
