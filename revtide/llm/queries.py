"""Queries that run the corpus operators with default settings on a folder of Parquet tables.

The folder contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``, ``toxic``), ``benchmark``
(``item_id``, ``text``), ``pages`` (``page_id``, ``url``, ``html``) and ``embeddings`` (``vec_id``, ``embedding``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from revtide.frames import create_small_df
from revtide.functions.columns import aliased_columns
from revtide.llm import bpe, warc
from revtide.llm.decontamination import find_contamination
from revtide.llm.jaccard_join import jaccard_join
from revtide.llm.language_model import score_documents
from revtide.llm.quality import fit_quality_model
from revtide.llm.repeated_spans import mark_repeats
from revtide.llm.top_k import quantise_vector, top_k
from revtide.llm.toxicity import ToxicityModel, fit_toxicity_model
from revtide.llm.url_filter import classify_urls
from revtide.sources.storage import working_folder
from revtide.sources.tables import table_path

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
LABEL_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def is_held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the held-out fold, one of ``n_folds``. Null ids are never held out."""
    return expr(f"crc32(string(doc_id)) % {n_folds} <=> 0").alias("held_out")


def url_rules(spark: SparkSession) -> DataFrame:
    return create_small_df(spark, URL_RULES, "verdict string, host string, path string")


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out fold."""
    return fit_toxicity_model(
        read_corpus_table(spark, folder, "documents"),
        _read_training_labels(spark, folder),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose three-word shingle sets have Jaccard similarity >= 0.9."""
    return jaccard_join(
        read_corpus_table(spark, folder, "documents"), shingle_words=3, threshold=0.9
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's expected grade and flag those likely to be grade 1 or higher as selected.

    Labels map to three grades: 0 for low quality, 1 for high quality but toxic, and 2 for high quality and non-toxic.
    """
    documents = read_corpus_table(spark, folder, "documents")
    grade_expr = "CASE quality WHEN 0 THEN 0 WHEN 1 THEN 2 - toxic END AS grade"
    model = fit_quality_model(
        documents,
        _read_training_labels(spark, folder).selectExpr("doc_id", grade_expr),
        n_grades=3,
    )
    scored_df = model.score(documents, min_grade=1)
    return scored_df.select(
        "doc_id",
        is_held_out(LABEL_FOLDS),
        "expected_grade",
        "tail_probability",
        "selected",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked using :data:`URL_RULES`, falling back to the host link graph."""
    return classify_urls(read_corpus_table(spark, folder, "pages"), url_rules(spark))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes that duplicate an earlier document, and hash the remaining bytes."""
    marked_df = mark_repeats(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    n_removed_expr = (
        "aggregate(repeated_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return marked_df.select(
        "doc_id",
        *aliased_columns(
            n_bytes=f"length(kept_bytes) + {n_removed_expr}",
            n_removed=n_removed_expr,
            n_spans="bigint(size(repeated_spans))",
            kept_sha256="sha2(kept_bytes, 256)",
        ),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours by quantised inner product for each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, folder, "embeddings").select(
        "vec_id", quantise_vector("embedding").alias("vector")
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def archived_pages(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC archives, read them back and return each record's metadata.

    The archives are temporary unless ``output_folder`` is given, which must be a new folder.
    """
    with working_folder(spark, "archives") as temp_folder:
        archive_folder = output_folder or f"{temp_folder}/pages"
        warc.write_archives(read_corpus_table(spark, folder, "pages"), archive_folder)
        records_df = warc.resolve_revisits(warc.read_records(spark, archive_folder))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by 13-grams from benchmark items, and flag contaminated documents."""
    contamination_df = find_contamination(
        *(read_corpus_table(spark, folder, name) for name in ("documents", "benchmark"))
    )
    item_columns = aliased_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256)",
    )
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 90% of the documents."""
    return score_documents(
        read_corpus_table(spark, folder, "documents"), is_held_out(LANGUAGE_MODEL_FOLDS)
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    tokenizer = bpe.ByteBpeTokenizer.from_file(tokenizer_file)
    encoded_df = bpe.round_trip_documents(
        read_corpus_table(spark, folder, "documents"), tokenizer
    )
    digest_columns = aliased_columns(
        ids_sha256="sha2(packed_ids, 256)", decoded_sha256="sha2(decoded_text, 256)"
    )
    return encoded_df.select("doc_id", "n_tokens", *digest_columns)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    scored_df = train_toxicity_model(spark, folder).score(
        read_corpus_table(spark, folder, "documents")
    )
    return scored_df.select(
        "doc_id",
        is_held_out(LABEL_FOLDS),
        *aliased_columns(score="toxicity", predicted="int(toxicity >= 0.5)"),
    )


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "labels").filter(~is_held_out(LABEL_FOLDS))
