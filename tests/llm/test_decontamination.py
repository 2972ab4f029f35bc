"""Tests for winnowing-based decontamination, using brute-force n-gram matching as the reference."""

from __future__ import annotations

import random
import re

import pytest

from revtide.frames import create_small_df
from revtide.llm import tables
from revtide.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    generate_near_duplicate_corpus,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    setting,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return with_conflicting_columns(
        create_small_df(spark, items, "item_id bigint, text string")
    )


def brute_force(rows, items, ngram_size=13):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text, WORD_PATTERN)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(item_id)
    for doc_id, text in rows:
        words = split_words(text, WORD_PATTERN)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        yield doc_id, len(words), len(hit_positions), tuple(sorted(item_ids)), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def assert_matches_brute_force(spark, rows, items):
    actual = find_contamination(
        with_conflicting_columns(documents(spark, rows)), benchmark(spark, items)
    ).collect()
    assert_same_rows(
        [(*row[:3], tuple(row.item_ids), row.contaminated) for row in actual],
        brute_force(rows, items),
    )


def generate_contaminated_corpus(vocabulary, item_lengths):
    rng = random.Random(vocabulary)
    items = [
        (item_id, generate_text(rng, length, vocabulary))
        for item_id, length in enumerate(item_lengths)
    ]
    rows = generate_near_duplicate_corpus(0, 60, vocabulary)
    for doc_id in range(5000, 5200):
        leaked_text = apply_random_edits(
            rng, rng.choice(items)[1], rng.randrange(2), vocabulary
        )
        surrounding_texts = (
            generate_text(rng, rng.choice([0, 1, 9, 200]), vocabulary) for _ in "ab"
        )
        rows.append(
            (
                doc_id,
                f"\n{rng.choice([leaked_text, leaked_text.upper(), leaked_text.replace(' ', '_, ')])}.".join(
                    surrounding_texts
                ),
            )
        )
    rows.append((9000, f"{generate_text(rng, 30_000, vocabulary)} {items[-1][1]}"))
    return rows, [
        *items,
        items[0],
        (100, items[1][1]),
        (None, rows[0][1]),
        (101, None),
        (102, "?!"),
    ]


@pytest.mark.parametrize(
    ("vocabulary", "item_lengths"),
    [(10**6, [*range(1, 16), 40]), (3, [12, 13, 14, 30, 60])],
)
def test_contamination_matches_brute_force(spark, vocabulary, item_lengths):
    assert_matches_brute_force(
        spark, *generate_contaminated_corpus(vocabulary, item_lengths)
    )


@pytest.fixture
def large_table_steps(spark, monkeypatch):
    """Disable broadcast joins and yield a list that records the plan and row count of each materialized table."""
    steps, original_write = [], tables._write

    def write_and_record(df, path, **options):
        materialized_df = original_write(df, path, **options)
        steps.append((get_executed_plan(df), materialized_df.count()))
        return materialized_df

    monkeypatch.setattr(tables, "_write", write_and_record)
    monkeypatch.setattr("revtide.llm.decontamination._MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("revtide.joins._SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr("revtide.joins._PROBE_FRACTION", 1.0)
    monkeypatch.setattr("revtide.joins._ROWS_PER_SALT", 20)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield steps


def test_non_broadcast_benchmark_matches_brute_force_without_python_udfs(
    spark, large_table_steps
):
    assert_matches_brute_force(spark, *generate_contaminated_corpus(500, [13, 20, 40]))
    plans = "".join(plan for plan, _ in large_table_steps)
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plans)
    assert {"fingerprint", "passage"} <= set(
        re.findall(r"hashpartitioning\((\w+)#\w+, _salt", plans)
    )


def test_clean_document_fingerprints_are_not_materialized_or_shuffled(
    spark, large_table_steps
):
    rng = random.Random(0)
    item_text = generate_text(rng, 20, 10**6)
    rows = [
        (0, item_text),
        *((doc_id, generate_text(rng, 500, 10**6)) for doc_id in range(1, 100)),
    ]
    clean_df = drop_contaminated(
        documents(spark, rows), benchmark(spark, [(1, item_text)])
    )
    assert collect_sorted_rows(clean_df, "doc_id", "text") == rows[1:]
    assert max(n_rows for _, n_rows in large_table_steps) < 2 * len(rows)
    (winnowing_plan,) = (plan for plan, _ in large_table_steps if "posexplode(" in plan)
    assert "hashpartitioning(fingerprint" not in winnowing_plan


def test_lowercasing_and_word_delimiters_are_ascii_only(spark):
    delimiter_rows = [
        (10 + code, f"{chr(code)}été{chr(code) * 2}x")
        for code in (*range(256), 0x1F600)
    ]
    assert_matches_brute_force(
        spark, [(1, "ÉTÉ"), (2, "éTé"), (3, "été\xa0x"), *delimiter_rows], [(1, "été")]
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b")]), ([(1, "a b"), (2, None)], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)


def test_drops_documents_with_at_least_five_percent_matched_words(spark):
    item_text = " ".join("abcdefghijklm")
    df = with_conflicting_columns(
        documents(
            spark,
            [(1, item_text + " x" * 247), (2, item_text + " x" * 248), (None, None)],
        )
    )
    clean_df = drop_contaminated(df, benchmark(spark, [(1, item_text)]))
    assert clean_df.dtypes == df.dtypes
    assert collect_sorted_rows(clean_df, "doc_id") == [(None,), (2,)]
