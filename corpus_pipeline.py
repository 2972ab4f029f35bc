"""Clean and tokenize a corpus: filter toxicity, remove near duplicates and repeated passages, and decontaminate.

Each stage takes the session, the output of the previous stage, and the directory of the corpus tables (for
``labels`` and ``benchmark``). All stages except the last preserve the schema of ``documents``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from revtide.llm.bpe import ByteBpeTokenizer, encode_documents
from revtide.llm.decontamination import drop_contaminated
from revtide.llm.jaccard_join import drop_near_duplicates
from revtide.llm.queries import read_corpus_table, train_toxicity_model
from revtide.llm.repeated_spans import remove_repeats
from revtide.llm.tables import keep, workspace
from revtide.session import create_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability of 0.5 or higher."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 bytes or more that occur in an earlier document, and drop documents left empty."""
    return remove_repeats(docs).withColumn(
        "n_chars", expr("bigint(coalesce(length(text), n_chars))")
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its BPE ``token_ids`` and the token count, ``n_tokens``."""
    return encode_documents(docs, ByteBpeTokenizer.from_file()).drop("text")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_leaks),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with workspace(spark, "pipeline") as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(last_stage(spark, docs, sf_dir), last_name)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args(argv)
    run(create_session(), arguments.tables).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
