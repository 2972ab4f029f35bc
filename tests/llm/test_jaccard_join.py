"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from revtide.llm import signature_tree
from revtide.llm.arrays import splitmix64
from revtide.llm.jaccard_join import drop_near_duplicates, jaccard_join
from revtide.llm.signature_tree import (
    TreeLevel,
    find_similar_pairs,
    build_token_bitmaps,
)
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    generate_near_duplicate_corpus,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force(rows, width, threshold):
    tokenized = [split_words(text) for _, text in rows]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenized
    ]
    components = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(
            str(threshold)
        ) * len(shingles[a] | shingles[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if components[a] is not components[b]:
                for member in (merged := components[a] | components[b]):
                    components[member] = merged
    component_ids = [
        min((rows[n][0] for n in members if rows[n][0] is not None), default=None)
        for members in components
    ]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingles),
            component_ids,
            degrees,
            strict=True,
        )
    )


@pytest.mark.parametrize(
    ("width", "threshold", "vocabulary", "slice_shingles"),
    [(3, 0.9, 2000, 250_000), (5, 0.8, 50, 1000), (1, 0.5, 30, 4000)],
)
def test_degrees_and_components_match_brute_force(
    spark, width, threshold, vocabulary, slice_shingles
):
    rows = generate_near_duplicate_corpus(width, vocabulary=vocabulary)
    result_df = jaccard_join(
        with_conflicting_columns(documents(spark, rows)),
        width,
        threshold,
        slice_shingles,
    )
    assert_same_rows(result_df.collect(), brute_force(rows, width, threshold))


def test_handles_large_duplicate_groups_templates_threshold_ties_and_long_texts(spark):
    rng = random.Random(1)
    base_text = generate_text(rng, 90)
    long_text = generate_text(rng, 60_000, 10**6)
    texts = [base_text] * 60 + [
        apply_random_edits(rng, base_text, rng.randrange(3)) for _ in range(120)
    ]
    # Templated texts with a unique suffix: the long template stays above the threshold, the short one falls below it.
    texts += [f"{base_text} u{n}" for n in range(30)] + [
        f"{' '.join('abcdefghijklmn')} v{n}" for n in range(10)
    ]
    texts += [" ".join("0123456789+-"), " ".join("0123456789+")]
    rows = list(enumerate(texts))
    actual = collect_sorted_rows(
        jaccard_join(
            documents(spark, [*rows, (900, long_text), (901, f"x {long_text}")]),
            3,
            0.9,
            8000,
        )
    )
    assert_same_rows(actual[:-2], brute_force(rows, 3, 0.9))
    assert [row[1:] for row in actual[-4:-2]] == [(10, 220, 1), (9, 220, 1)]
    assert [row[2:] for row in actual[-2:]] == [(900, 1), (900, 1)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, rows):
    assert collect_sorted_rows(jaccard_join(documents(spark, rows))) == [
        (doc_id, 0, doc_id, 0) for doc_id, _ in rows
    ]


def test_drop_near_duplicates_keeps_lowest_id_per_group_and_preserves_schema(spark):
    text = generate_text(random.Random(2), 200)
    rows = [
        (None, text),
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (7, "other"),
        (8, None),
        (9, None),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[2],
        *rows[4:],
    ]


def test_signature_tree_prunes_most_dissimilar_pairs(monkeypatch):
    token_sets = [np.arange(20) + 100 * (i // 4) for i in range(256)]
    sizes = np.full(len(token_sets), 20)
    leaves = TreeLevel(
        build_token_bitmaps(splitmix64(np.concatenate(token_sets)), sizes), sizes, sizes
    )
    comparisons = []
    original_common_bits = signature_tree.common_bits
    monkeypatch.setattr(
        signature_tree,
        "common_bits",
        lambda *args: comparisons.extend(args[2]) or original_common_bits(*args),
    )
    left_indices, right_indices = find_similar_pairs(leaves, leaves, Fraction(9, 10))
    assert (
        len(left_indices) == 64 * 6 and (left_indices // 4 == right_indices // 4).all()
    )
    assert len(comparisons) < 1000


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), threshold=0)
