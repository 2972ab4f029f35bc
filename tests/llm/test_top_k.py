"""Tests for the three-phase top-k search against a brute-force sort of all scores."""

from __future__ import annotations

import math
import random
from operator import mul

import pytest

from revtide.frames import create_small_df
from revtide.llm.top_k import quantise_vector, top_k
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force(queries, candidates, k):
    def drop_rows_with_nulls(rows):
        return [row for row in rows if None not in row and None not in row[1]]

    for query_id, query in drop_rows_with_nulls(queries):
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in drop_rows_with_nulls(candidates)
            if vec_id != query_id and math.hypot(*query) * math.hypot(*vector) < 2**60
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    ("components", "n_parts", "block_vectors"),
    [
        (range(-100, 100), 2, 10_000),
        (range(-1, 2), 3, 25),
        (range(2**27, 2**27 + 3), 2, 100),
        (range(-9, 9), 11, 100),
    ],
)
def test_top_k_matches_brute_force(spark, components, n_parts, block_vectors):
    rng = random.Random(n_parts)
    vectors = [rng.choices(components, k=8) for _ in range(300)]
    edge_cases = [
        None,
        [],
        [0] * 8,
        [1, None],
        [5],
        [2**40],
        [-x for x in vectors[0]],
        [1] * 9,
    ]
    rows = list(
        zip(
            rng.sample(range(-500, 500), 408),
            [*edge_cases, *vectors, *[vectors[0]] * 100],
            strict=True,
        )
    )
    rows += [rows[9], (rows[10][0], vectors[5]), (None, vectors[1])]
    queries = rows[:40] + rows[-8:]
    result_df = top_k(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, rows),
        5,
        n_parts,
        block_vectors,
    )
    assert_same_rows(result_df.collect(), brute_force(queries, rows, 5))


@pytest.mark.parametrize(
    "rows", [[], [(1, [1, 2])], [(1, [1, 2]), (2, [-3, 1]), (3, [0, -1])]]
)
def test_handles_fewer_than_k_candidates(spark, rows):
    assert_same_rows(
        top_k(make_vectors_df(spark, rows), make_vectors_df(spark, rows), 5).collect(),
        brute_force(rows, rows, 5),
    )


def test_quantise_vector_rounds_down_and_nulls_non_finite_values(spark):
    floats = [0.5, -0.001, None, float("nan"), float("-inf")]
    df = create_small_df(spark, [(floats,)], "embedding array<float>")
    assert collect_sorted_rows(df.select(quantise_vector("embedding"))) == [
        ([128, -1, None, None, None],)
    ]
