"""Tests for the built-in queries on the sample datasets, and for the pipeline on synthetic data."""

from __future__ import annotations

import hashlib
import os
import random

import duckdb
import pytest

import corpus_pipeline
from revtide.frames import create_small_df
from revtide.llm import queries
from revtide.llm.__main__ import main
from revtide.llm.bpe import ByteBpeTokenizer, decode_documents
from revtide.llm.sql import SQL_FOLDER
from revtide.queries.sql import build_statement
from revtide.sources.tables import table_path
from tests.llm import test_repeated_spans
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows


def read_document_texts(spark, folder):
    return collect_sorted_rows(
        queries.read_corpus_table(spark, folder, "documents"), "doc_id", "text"
    )


def compute_held_out_accuracy(spark, folder, query, is_correct_expr):
    labelled_df = (
        query(spark, folder)
        .filter("held_out")
        .join(queries.read_corpus_table(spark, folder, "labels"), "doc_id")
    )
    return labelled_df.selectExpr(f"avg(int({is_correct_expr}))").first()[0]


@pytest.mark.parametrize("name", sorted(path.stem for path in SQL_FOLDER.glob("*.sql")))
def test_query_matches_reference_sql(spark, larger_folder, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(larger_folder, table)}')"
        )
    expected = connection.execute(build_statement(name, SQL_FOLDER))
    result_df = getattr(queries, name)(spark, larger_folder)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df.collect(), expected.fetchall())


def test_repeated_passages_summary_matches_brute_force(spark, sample_folder):
    expected = []
    for doc_id, spans, kept_bytes in test_repeated_spans.brute_force(
        read_document_texts(spark, sample_folder), 50
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(
        queries.repeated_passages(spark, sample_folder).collect(), expected
    )


def test_tokens_decode_to_original_text(spark, sample_folder):
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in read_document_texts(spark, sample_folder)
    ]
    assert (
        collect_sorted_rows(
            queries.token_round_trip(spark, sample_folder), "doc_id", "decoded_sha256"
        )
        == expected
    )


def test_ngram_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, larger_folder
):
    held_out_df = queries.language_model_scores(spark, larger_folder).filter("held_out")
    assert held_out_df.selectExpr("sum(score) > sum(base_score)").first()[0]


def test_cli_writes_verdict_for_every_page(spark, sample_folder, tmp_path):
    main(["url_verdicts", sample_folder, str(tmp_path / "out")])
    classified_df = spark.read.parquet(str(tmp_path / "out")).filter(
        "verdict IN ('allow', 'block')"
    )
    assert collect_sorted_rows(classified_df, "page_id") == collect_sorted_rows(
        queries.read_corpus_table(spark, sample_folder, "pages"), "page_id"
    )


def test_classifiers_meet_held_out_accuracy_threshold(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    assert (
        compute_held_out_accuracy(
            spark, folder, queries.quality_grades, "selected = (quality = 1)"
        )
        >= 0.97
    )
    assert (
        compute_held_out_accuracy(
            spark, folder, queries.toxicity_scores, "predicted = toxic"
        )
        >= 0.97
    )


def write_corpus(spark, folder, texts, toxic_ids, benchmark_items):
    rows = [
        (doc_id, text, "en", None, text and len(text) or 0) for doc_id, text in texts
    ]
    docs_df = create_small_df(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    labels = [
        (doc_id, int(doc_id in toxic_ids))
        for doc_id, _ in texts
        if doc_id in range(400)
    ]
    with_conflicting_columns(docs_df).write.parquet(table_path(folder, "documents"))
    create_small_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        table_path(folder, "labels")
    )
    create_small_df(
        spark, benchmark_items, "item_id bigint, text string"
    ).write.parquet(table_path(folder, "benchmark"))
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    texts = {doc_id: generate_text(rng, 120, 10**5) for doc_id in range(420)}
    passage = generate_text(rng, 60, 10**5)
    benchmark_text = generate_text(rng, 30, 10**5)
    toxic_ids = {*range(0, 400, 8), 401}
    for doc_id in toxic_ids:
        texts[doc_id] = f"Grumblewit {texts[doc_id]} snollygob grumblewit"
    texts |= {
        403: texts[402],
        404: f"{texts[402]} again",
        405: f"{texts[405]}<{passage}>",
        407: f"{texts[407]} {benchmark_text}",
    }
    texts |= {408: None, 409: "", None: "no id"}
    expected = {
        doc_id: text or ""
        for doc_id, text in texts.items()
        if doc_id not in {*toxic_ids, 403, 404, 407}
    }
    texts[406], expected[406] = f"{texts[406]}[{passage}]", f"{texts[406]}[]"

    result_df = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path, texts.items(), toxic_ids, [(1, benchmark_text)]),
    )
    decoded_df = decode_documents(result_df, ByteBpeTokenizer.from_file()).select(
        "doc_id", "text", "n_chars"
    )
    assert_same_rows(
        decoded_df.collect(),
        [(doc_id, text, len(text)) for doc_id, text in expected.items()],
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    corpus_pipeline.main(
        [write_corpus(spark, tmp_path, [], set(), []), str(tmp_path / "out")]
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "out")), "doc_id", "token_ids"
        )
        == []
    )
