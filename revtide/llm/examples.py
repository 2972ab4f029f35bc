"""Sample a bounded set of labelled texts for training a classifier."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from revtide.frames import create_small_df
from revtide.functions.columns import aliased_columns
from revtide.llm.tables import workspace
from revtide.llm.texts import sanitise_utf8


def stratified_sample(
    documents: DataFrame,
    labels: DataFrame,
    n_classes: int,
    max_texts: int,
    max_bytes: int,
) -> DataFrame:
    """Sample up to ``max_texts`` untruncated texts totalling at most ``max_bytes``, with an equal budget per class.

    ``labels`` has ``doc_id`` and ``label``, from 0 to ``n_classes - 1``; null and out-of-range labels are ignored. The
    result has ``text`` (null becomes empty), its hash ``draw``, ``label`` and ``weight``, the number of labelled texts
    that the example represents. Texts are deduplicated per label and selected in hash order, so the sample does not
    depend on ids or partitioning.
    """
    valid_labels = labels.filter(col("label").isin(*range(n_classes))).selectExpr(
        "doc_id", "int(label) AS label"
    )
    texts = documents.select("doc_id", coalesce(sanitise_utf8(), lit("")).alias("text"))
    texts = texts.withColumn("draw", xxhash64("text"))
    texts_per_class = max_texts // n_classes
    bytes_per_class = max_bytes // n_classes

    with workspace(documents.sparkSession, "examples") as materialize:
        text_sizes = texts.select(
            "doc_id", "draw", octet_length("text").alias("n_bytes")
        )
        candidates = materialize(
            text_sizes.join(valid_labels.distinct(), "doc_id").drop("doc_id").distinct()
        )
        label_counts = dict(candidates.groupBy("label").count().collect())
        sample_rows = []
        for label, n_texts in label_counts.items():
            class_rows = (
                candidates.filter(f"label = {label} AND n_bytes <= {bytes_per_class}")
                .orderBy("draw")
                .take(texts_per_class)
            )
            n_within_budget = sum(
                total <= bytes_per_class
                for total in accumulate(row.n_bytes for row in class_rows)
            )
            sample_rows += [
                (row.draw, label, n_texts / n_within_budget)
                for row in class_rows[:n_within_budget]
            ]

    sample_df = broadcast(
        create_small_df(
            documents.sparkSession, sample_rows, "draw bigint, label int, weight double"
        )
    )
    return (
        texts.join(sample_df, "draw")
        .groupBy("draw", "label", "weight")
        .agg(*aliased_columns(text="min(text)"))
    )
