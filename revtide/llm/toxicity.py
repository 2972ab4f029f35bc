"""Toxicity classification with two class-conditional Kneser-Ney language models.

A text's *margin* is its per-word log-likelihood ratio between the toxic and non-toxic models. Most n-grams are too
rare or too evenly distributed to predict the class, and with two independent models their noise would outweigh the few
informative ones. Both models therefore use pooled counts ``c`` (Kneser-Ney continuation counts below the highest
order) and share the backoff count ``b``, which is the discount ``d`` times the number of distinct words after ``h``::

    P(w | h, class) = ((c(h w) - d) * bias(h w, class) + b(h) * P(w | shorter h, class)) / total(h, class)

The *class bias* is an n-gram's frequency in the class relative to its pooled frequency. An n-gram gets its own estimate
only if a likelihood-ratio test (Dunning, 1993) supports it. Otherwise it inherits the bias of its lower-order suffix.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, struct

from revtide.functions.columns import aliased_columns
from revtide.llm.arrays import (
    run_start_mask,
    extend_hashes,
    group_hashes,
    segment_ids,
    segment_sums,
    batch_slices,
)
from revtide.llm.examples import stratified_sample
from revtide.llm.ordinal import OrdinalModel, SparseMatrix, fit_ordinal
from revtide.llm.tables import Materializer, workspace
from revtide.llm.texts import (
    PORTION_BYTES,
    to_binary_array,
    flat_bytes,
    split_words,
    estimate_row_bytes,
    with_text_columns,
)

MAX_TRAINING_TEXTS = 20_000
MAX_TRAINING_BYTES = 20 * 1024 * 1024
NGRAM_ORDER = 2
DISCOUNT = 0.75
# Minimum G statistic for an n-gram to get its own class bias.
MIN_EVIDENCE = 7.0

# The null hypothesis allows odds within this factor of the baseline, so a class's topic and language mix is not significant.
_MIN_ODDS_RATIO = 3.0
# Every text is scored as if it had this many extra unknown words, which stabilises the scores of very short texts.
_NEUTRAL_PRIOR_WORDS = 5
_CALIBRATION_FOLDS = 5
_CALIBRATION_PENALTY = 1e-6
_START_TOKEN = 1


class _NgramTable(NamedTuple):
    """Toxic to non-toxic log ratios of the probabilities and backoff weights for one n-gram order."""

    ngrams: np.ndarray
    ratios: np.ndarray
    histories: np.ndarray
    backoff_ratios: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models, bounded in size by the training sample, and the calibration from margins to scores."""

    orders: Broadcast
    calibration: OrdinalModel

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``toxicity_margin`` and ``toxicity`` to ``documents``, replacing existing columns with those names.

        ``toxicity`` is the probability, from 0 to 1, that ``text`` as a whole is toxic, and depends only on that text.
        A null text, or one with no words, is scored like a text of unknown words.
        """
        ngram_tables = self.orders
        calibration = self.calibration

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            margins = _compute_margins(
                [_NgramTable(*arrays) for arrays in ngram_tables.value], texts
            )
            return {
                "toxicity_margin": margins,
                "toxicity": calibration.tail_probabilities(_to_sparse_matrix(margins))[
                    :, 0
                ],
            }

        return with_text_columns(
            documents, score_batch, "toxicity_margin double, toxicity double"
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``documents`` whose ``toxicity`` is below ``threshold``, with their columns unchanged."""
        scored = self.score(documents.select("text", struct("*").alias("row")))
        return scored.filter(col("toxicity") < threshold).select("row.*")


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = MAX_TRAINING_TEXTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    order: int = NGRAM_ORDER,
    discount: float = DISCOUNT,
    min_evidence: float = MIN_EVIDENCE,
) -> ToxicityModel:
    """Fit n-gram models of the given ``order`` to ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Training samples at most ``max_texts`` labelled texts, totalling at most ``max_bytes``. Four fifths supply the
    n-gram counts; the rest are held out to fit a logistic regression from margins to probabilities. Null or invalid
    labels and unknown ids are ignored, and duplicate texts count once per label. Without toxic examples, the model
    classifies nothing as toxic.
    """
    if order < 1 or not 0 < discount < 1:
        raise ValueError("order must be positive, and the discount between 0 and 1")
    spark = documents.sparkSession
    class_labels = labels.selectExpr("doc_id", "try_cast(toxic AS int) AS label")
    with workspace(spark, "toxicity") as materialize:
        sample = materialize(
            stratified_sample(documents, class_labels, 2, max_texts, max_bytes)
        )
        is_training = pmod("draw", lit(_CALIBRATION_FOLDS)) != 0
        ngram_tables = _smooth_kneser_ney(
            _count_ngrams(sample.filter(is_training), order, materialize),
            discount,
            min_evidence,
        )
        never_toxic = OrdinalModel(weights=np.zeros(1), thresholds=np.full(1, np.inf))
        model = ToxicityModel(
            spark.sparkContext.broadcast([*map(tuple, ngram_tables)]), never_toxic
        )
        holdout = (
            model.score(sample.filter(~is_training))
            .select("toxicity_margin", "label", "weight")
            .toArrow()
        )

    margins, classes, sample_weights = (
        column.to_numpy() for column in holdout.sort_by("toxicity_margin").columns
    )
    if not classes.any():
        return model
    return replace(
        model,
        calibration=fit_ordinal(
            _to_sparse_matrix(margins),
            1,
            classes,
            2,
            sample_weights,
            _CALIBRATION_PENALTY,
        ),
    )


def _hash_word_windows(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each text's word count and, as columns, the hashes of the ``width`` words ending at each word.

    Texts are lowercased and tokenised on whitespace and ASCII punctuation.
    """
    data, lengths = flat_bytes(pc.utf8_lower(texts))
    punctuation_to_space = bytes.maketrans(
        string.punctuation.encode(), b" " * len(string.punctuation)
    )
    words = split_words(
        to_binary_array(data.tobytes().translate(punctuation_to_space), lengths).view(
            pa.string()
        )
    )
    columns = [words.vocabulary_hashes()[words.codes]]
    is_first = run_start_mask(segment_ids(words.lengths))
    while len(columns) < width:
        columns.insert(0, np.where(is_first, _START_TOKEN, np.roll(columns[0], 1)))
    return words.lengths, columns


def _count_ngrams(
    examples: DataFrame, order: int, materialize: Materializer
) -> list[pa.Table]:
    """For each n up to ``order``, return the n-grams' words with their ``ordinary`` and ``toxic`` document counts.

    A text is counted only if it is the first in its class to contain the n-gram after some preceding word. A passage
    duplicated across many texts therefore counts once, as does a line repeated within one text.
    """
    word_columns = [f"word_{position}" for position in range(order + 1)]

    def to_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(estimate_row_bytes(batch["text"]), PORTION_BYTES):
                lengths, words = _hash_word_windows(
                    batch["text"][chunk], len(word_columns)
                )
                metadata = batch[chunk].drop_columns("text").take(segment_ids(lengths))
                columns = [
                    *metadata.columns,
                    *(hashes.view(np.int64) for hashes in words),
                ]
                yield pa.record_batch(columns, [*metadata.column_names, *word_columns])

    schema = ", ".join(
        ["draw bigint", "label int", *(f"{name} bigint" for name in word_columns)]
    )
    windows = examples.select("text", "draw", "label").mapInArrow(to_windows, schema)
    first_occurrences = materialize(
        windows.groupBy(*word_columns, "label").agg(*aliased_columns(draw="min(draw)"))
    )
    class_counts = aliased_columns(
        ordinary="int(count_if(label = 0))", toxic="int(count_if(label = 1))"
    )
    counts = []
    for n in range(1, order + 1):
        occurrences = first_occurrences.select(
            *word_columns[-n:], "label", "draw"
        ).distinct()
        counts.append(
            materialize(
                occurrences.groupBy(*word_columns[-n:]).agg(*class_counts)
            ).toArrow()
        )
    return counts


def _smooth_kneser_ney(
    counts: list[pa.Table], discount: float, min_evidence: float
) -> list[_NgramTable]:
    """Apply interpolated Kneser-Ney smoothing to both classes, from unigrams up to the highest order."""
    ngram_tables = []
    probabilities = np.float32(1 / (len(counts[0]) + 1))
    class_bias = np.ones((2, len(counts[0])), np.float32)
    for n, rows in enumerate(counts, 1):
        doc_counts = np.stack(
            [rows[name].to_numpy() for name in ("ordinary", "toxic")], dtype=np.float32
        )
        _update_class_bias(class_bias, doc_counts, min_evidence)
        if n < len(counts):
            suffixes = pc.index_in(
                _hash_words(counts[n], 1, n + 1), pa.array(_hash_words(rows, 0, n))
            ).to_numpy()
            pooled = np.bincount(suffixes).astype(np.float32)
        else:
            suffixes, pooled = [], doc_counts.sum(axis=0)

        histories = pa.array(_hash_words(rows, 0, n - 1)).dictionary_encode()
        discounted, codes = (
            pooled - discount
        ) * class_bias, histories.indices.to_numpy()
        backoff = (discount * np.bincount(codes)).astype(np.float32)
        totals = (
            np.array(
                [np.bincount(codes, class_counts) for class_counts in discounted],
                np.float32,
            )
            + backoff
        )
        probabilities = (discounted + backoff[codes] * probabilities) / totals[:, codes]
        ngram_ratios = _log_ratios(_hash_words(rows, 0, n), probabilities)
        ngram_tables.append(
            _NgramTable(
                *ngram_ratios,
                *_log_ratios(histories.dictionary.to_numpy(), backoff / totals),
            )
        )
        probabilities = probabilities[:, suffixes]
        class_bias = class_bias[:, suffixes]
    return ngram_tables


def _update_class_bias(
    class_bias: np.ndarray, doc_counts: np.ndarray, min_evidence: float
) -> None:
    """Replace inherited class biases in place with the n-grams' own estimates where the G-test is significant."""
    class_priors = (doc_counts.sum(axis=1, keepdims=True) + 1) / (doc_counts.sum() + 2)
    repeated = np.flatnonzero(doc_counts.sum(axis=0) > 1)
    doc_counts = doc_counts[:, repeated]
    expected = class_priors * class_bias[:, repeated]
    n_docs = doc_counts.sum(axis=0)
    observed = (doc_counts + expected) / (n_docs + 1)
    baseline_odds = expected[1] / expected[0]
    null_odds = np.clip(
        observed[1] / observed[0],
        baseline_odds / _MIN_ODDS_RATIO,
        baseline_odds * _MIN_ODDS_RATIO,
    )
    null_counts = np.stack([n_docs, n_docs * null_odds]) / (1 + null_odds)
    is_significant = (
        2 * (doc_counts * np.log(np.maximum(doc_counts, 1) / null_counts)).sum(axis=0)
        >= min_evidence
    )
    class_bias[:, repeated[is_significant]] = observed[:, is_significant] / class_priors


def _compute_margins(ngram_tables: list[_NgramTable], texts: pa.Array) -> np.ndarray:
    lengths, words = _hash_word_windows(texts, len(ngram_tables))
    ratios = unknown_word_ratio = float(ngram_tables[0].backoff_ratios.sum())
    for n, table in enumerate(ngram_tables, 1):
        histories = reduce(extend_hashes, words[-n:-1], np.zeros_like(words[-1]))
        if n > 1:
            ratios = ratios + _lookup_or_default(
                table.histories, table.backoff_ratios, histories, 0
            )
        ratios = _lookup_or_default(
            table.ngrams, table.ratios, extend_hashes(histories, words[-1]), ratios
        )
    return (
        segment_sums(ratios, lengths) + _NEUTRAL_PRIOR_WORDS * unknown_word_ratio
    ) / (lengths + _NEUTRAL_PRIOR_WORDS)


def _lookup_or_default(
    keys: np.ndarray,
    values: np.ndarray,
    lookup_keys: np.ndarray,
    default: np.ndarray | float,
) -> np.ndarray:
    result = np.full(len(lookup_keys), default, np.float64)
    if len(keys):
        groups = group_hashes(lookup_keys)
        positions = np.searchsorted(keys, groups.keys, "right") - 1
        matched = np.where(keys[positions] == groups.keys, values[positions], np.nan)[
            groups.codes()
        ]
        np.copyto(result, matched, where=~np.isnan(matched))
    return result


def _hash_words(rows: pa.Table, start: int, end: int) -> np.ndarray:
    words = (column.to_numpy().view(np.uint64) for column in rows.columns[start:end])
    return reduce(extend_hashes, words, np.zeros(len(rows), np.uint64))


def _log_ratios(
    keys: np.ndarray, class_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and the log ratios of their toxic to non-toxic values."""
    sort_order = np.argsort(keys)
    return keys[sort_order], np.log(class_values[1] / class_values[0])[sort_order]


def _to_sparse_matrix(margins: np.ndarray) -> SparseMatrix:
    return SparseMatrix(
        np.ones(len(margins), np.int64), np.zeros(len(margins), np.int64), margins
    )
