"""Document quality scoring with ordinal regression on hashed text features.

All grades share one weight vector, and ordered thresholds map its score to grades. Each document gets an expected
grade for ranking, and the probability of reaching a given grade for filtering.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from revtide.llm.arrays import (
    run_start_mask,
    extend_hashes,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
)
from revtide.llm.examples import stratified_sample
from revtide.llm.ordinal import OrdinalModel, SparseMatrix, fit_ordinal
from revtide.llm.texts import flat_bytes, to_list_array, split_words, with_text_columns

MAX_TRAINING_TEXTS = 18_000
MAX_TRAINING_BYTES = 24 * 1024 * 1024
FEATURE_BITS = 18
L2_PENALTY = 0.1

_REPETITION_BINS = 10
_TEXT_STAT_FEATURE_VALUE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. The number of feature bits fixes its size, so it is shipped in the task closure."""

    regression: OrdinalModel

    def score(
        self, documents: DataFrame, min_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Add three score columns to ``documents``, replacing any existing columns with the same names.

        ``expected_grade`` is the mean grade, ``tail_probability`` is the probability of ``min_grade`` or higher, and
        ``selected`` is true if that probability is at least ``min_probability``. Scores depend only on the full
        ``text``; null text is scored as an empty string.
        """
        regression = self.regression
        if not 1 <= min_grade <= len(regression.thresholds):
            raise ValueError(
                f"min_grade must be from 1 to {len(regression.thresholds)}"
            )

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            tail_probs = regression.tail_probabilities(
                extract_hashed_features(texts, len(regression.weights).bit_length() - 1)
            )
            tail_prob = tail_probs[:, min_grade - 1]
            return {
                "expected_grade": tail_probs.sum(axis=1),
                "tail_probability": tail_prob,
                "selected": tail_prob >= min_probability,
            }

        return with_text_columns(
            documents,
            score_batch,
            "expected_grade double, tail_probability double, selected boolean",
        )


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_texts: int = MAX_TRAINING_TEXTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    feature_bits: int = FEATURE_BITS,
    l2_penalty: float = L2_PENALTY,
) -> QualityModel:
    """Fit a quality model to ``ratings`` (``doc_id``, and ``grade`` from 0, the worst, to ``n_grades - 1``).

    Training uses a stratified sample of at most ``max_texts`` texts and ``max_bytes`` in total, weighted to represent
    all rated texts. Null or out-of-range grades and unknown ids are ignored; a text with several grades counts once
    per grade. Not every grade needs to appear in the ratings. With no ratings, all texts get the same score.
    """
    if n_grades < 2:
        raise ValueError("there must be at least two grades")

    def featurise(texts: pa.Array) -> dict[str, pa.Array]:
        lengths, columns, values = extract_hashed_features(texts, feature_bits)
        return {
            "columns": to_list_array(columns.astype(np.int32), lengths),
            "values": to_list_array(values, lengths),
        }

    sample_df = stratified_sample(
        documents,
        ratings.selectExpr("doc_id", "grade AS label"),
        n_grades,
        max_texts,
        max_bytes,
    )
    features_df = with_text_columns(
        sample_df, featurise, "columns array<int>, values array<float>"
    ).drop("text")
    examples = features_df.toArrow().sort_by(
        [("draw", "ascending"), ("label", "ascending")]
    )
    features = SparseMatrix(
        pc.list_value_length(examples["columns"]).to_numpy(),
        pc.list_flatten(examples["columns"]).to_numpy().astype(np.int64),
        pc.list_flatten(examples["values"]).to_numpy(),
    )
    grades = examples["label"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    return QualityModel(
        fit_ordinal(
            features, 2**feature_bits, grades, n_grades, sample_weights, l2_penalty
        )
    )


def extract_hashed_features(texts: pa.Array, feature_bits: int) -> SparseMatrix:
    """Return one sparse row per text: square roots of the relative frequencies of words, word shapes and shape bigrams.

    Two additional indicator features encode the text's length bucket and its rate of repeated word bigrams.
    """
    words = split_words(texts)
    text_ids = segment_ids(words.lengths)
    word_hashes = words.vocabulary_hashes()[words.codes]
    shape_hashes = _hash_word_shapes(words.vocabulary)[words.codes]
    is_first_word = run_start_mask(text_ids)
    word_bigrams, shape_bigrams = (
        extend_hashes(np.roll(hashes, 1) * ~is_first_word, hashes)
        for hashes in (word_hashes, shape_hashes)
    )

    def pack_keys(
        rows: np.ndarray, hashes: np.ndarray, n_bits: int = feature_bits
    ) -> np.ndarray:
        return rows << n_bits | (hashes >> np.uint64(64 - n_bits)).view(np.int64)

    bigram_keys = np.sort(pack_keys(text_ids, word_bigrams, 40))
    n_repeats = np.bincount(
        bigram_keys[~run_start_mask(bigram_keys)] >> 40, minlength=len(texts)
    )
    repetition_bin = _REPETITION_BINS * n_repeats // np.maximum(words.lengths, 1)
    length_bin = (2 * np.log2(1 + words.lengths)).astype(np.int64)
    stat_keys = np.concatenate(
        [
            pack_keys(np.arange(len(texts)), splitmix64(bins))
            for bins in (length_bin, ~repetition_bin)
        ]
    )

    term_keys = [
        pack_keys(text_ids, hashes)
        for hashes in (word_hashes, shape_hashes, shape_bigrams)
    ]
    keys = np.sort(np.concatenate([*term_keys, stat_keys]))
    run_starts = np.flatnonzero(run_start_mask(keys))
    rows = keys[run_starts] >> feature_bits
    values = np.sqrt(
        np.diff(run_starts, append=len(keys)) / np.maximum(words.lengths, 1)[rows]
    ).astype(np.float32)
    values[np.searchsorted(keys[run_starts], stat_keys)] = _TEXT_STAT_FEATURE_VALUE
    return SparseMatrix(
        np.bincount(rows, minlength=len(texts)),
        keys[run_starts] & (2**feature_bits - 1),
        values,
    )


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's shape: its normalised first and last byte, its character classes and its length bucket."""
    normalised_bytes = np.arange(256)
    class_masks = np.ones(256, np.int64)
    lowercase_bytes = string.ascii_lowercase.encode() + bytes(range(128, 256))
    for bit, char_class in enumerate(
        [lowercase_bytes, string.ascii_uppercase.encode(), string.digits.encode()], 1
    ):
        normalised_bytes[list(char_class)], class_masks[list(char_class)] = (
            char_class[0],
            1 << bit,
        )
    data, lengths = flat_bytes(vocabulary)
    offsets = lengths_to_offsets(lengths)
    first = normalised_bytes[data[offsets[:-1]]]
    last = normalised_bytes[data[offsets[1:] - 1]]
    byte_classes = class_masks[data]
    length_bin = np.log2(lengths).astype(np.int64) + 1
    return splitmix64(
        length_bin << 24
        | np.bitwise_or.reduceat(byte_classes, offsets[:-1]) << 16
        | first << 8
        | last
    )
