"""Score documents with an n-gram model trained on the corpus itself, represented as a weighted backoff automaton.

The model counts every n-gram in the training documents, so it grows with the corpus and always stays distributed. Each
block of documents fetches the counts for its own n-grams and builds the part of the automaton reachable from its
texts: histories become states, n-grams become arcs, and a failure arc links each history to the next shorter one. A
single left-to-right pass then tracks the state and sums the weights.

Smoothing uses a hierarchical Dirichlet prior (MacKay and Peto, 1995) of weight ``a``, over add-``k`` smoothing::

    P(word | history) = (count(history word) + a * P(word | shorter history)) / (count(history) + a)
    P(word) = (count(word) + k) / (training tokens + k * (distinct training tokens + 1))
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from revtide.llm.arrays import (
    HashGroups,
    extend_hashes,
    group_hashes,
    segment_sums,
    concat_ranges,
)
from revtide.llm.blocks import TextBlock, BlockTable
from revtide.llm.tables import keep, workspace
from revtide.llm.texts import lowered_words, sanitise_utf8

NGRAM_ORDER = 3
PRIOR_WEIGHT = 200.0
PSEUDOCOUNT = 0.1

_ROOT_STATE = 0
# The end-of-text token has hash 0, so it is always the first label.
_END_TOKEN = 0
_LANE_TOKENS = 128
_BYTES_PER_WORD = 6
_BYTES_PER_DISTINCT_WORD = 30
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


class BackoffAutomaton(NamedTuple):
    """Arcs sorted by ``source << 32 | label``, plus one failure arc per state. The root accepts every label."""

    arc_keys: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def traverse(self, labels: np.ndarray, memory: int) -> np.ndarray:
        """Return the weight that each label adds to the path, starting as if after an end-of-text token.

        A state depends only on the last ``memory`` labels, so the sequence is split into lanes that advance in
        lockstep. Each lane recovers its initial state by first reading the ``memory`` labels that precede it.
        """
        n_lanes = -(-len(labels) // _LANE_TOKENS)
        padded = np.pad(
            labels,
            (memory, n_lanes * _LANE_TOKENS - len(labels)),
            constant_values=_END_TOKEN,
        )
        states = np.full(n_lanes, _ROOT_STATE)
        step_weights = [
            self._advance(states, padded[step::_LANE_TOKENS][:n_lanes])
            for step in range(memory + _LANE_TOKENS)
        ]
        return np.column_stack(step_weights[memory:]).ravel()[: len(labels)]

    def _advance(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one label each, following failure arcs as needed, and return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            sources = states[pending]
            keys = sources << 32 | labels[pending]
            arcs = np.searchsorted(self.arc_keys, keys, "right") - 1
            has_arc = self.arc_keys[arcs] == keys
            weights[pending] += np.where(
                has_arc, self.arc_weights[arcs], self.failure_weights[sources]
            )
            states[pending] = np.where(
                has_arc, self.arc_targets[arcs], self.failure_targets[sources]
            )
            pending = pending[~has_arc]
        return weights


@dataclass(frozen=True)
class _Smoothing:
    prior_weight: float
    added_count: float
    train_tokens: int
    distinct_tokens: int

    def base(self, counts: np.ndarray) -> np.ndarray:
        return (counts + self.added_count) / (
            self.train_tokens + self.added_count * (self.distinct_tokens + 1)
        )


def score_documents(
    documents: DataFrame,
    held_out: Column | None = None,
    order: int = NGRAM_ORDER,
    prior_weight: float = PRIOR_WEIGHT,
    added_count: float = PSEUDOCOUNT,
) -> DataFrame:
    """Train on the rows of ``documents`` where ``held_out`` is not true, then score every row.

    Tokenisation lower-cases A-Z, splits on ASCII whitespace and appends an end-of-text token. Tokens are compared by
    64-bit hash. The result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities of the text: ``base_score`` under the unigram model and ``score``
    under the model with n-grams of up to ``order`` tokens.

    A null or empty text consists of the end-of-text token only. Duplicate rows are each counted and scored, and a null
    ``doc_id`` is passed through. With no training rows, every token has probability 1. Other columns are ignored.
    """
    if order < 1 or prior_weight <= 0 or added_count <= 0:
        raise ValueError("order, prior_weight and added_count must be positive")
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = documents.select(
        "doc_id", is_held_out.alias("held_out"), sanitise_utf8().alias("text")
    )
    with workspace(documents.sparkSession, "ngrams") as materialize:
        blocks = BlockTable.of(texts, lowered_words, materialize)
        counts = [
            blocks.totals(
                partial(_count, n),
                [np.add],
                _BYTES_PER_WORD if n > 1 else _BYTES_PER_DISTINCT_WORD,
                materialize,
            )
            for n in range(1, order + 1)
        ]
        train_tokens, distinct_tokens = (
            counts[0].agg(F.sum("total"), F.sum("n_keys")).first()
        )
        smoothing = _Smoothing(
            prior_weight, added_count, train_tokens or 0, distinct_tokens or 0
        )
        schema = StructType(
            [*texts.drop("text").schema, *StructType.fromDDL(_SCORE_SCHEMA)]
        )
        return keep(
            blocks.map(partial(_score_block, smoothing), schema, *counts), "scores"
        )


def _extract_ngrams(block: TextBlock, n: int) -> tuple[np.ndarray, HashGroups]:
    """Return n-gram end positions and the grouped n-grams. The previous text's end token acts as the start token."""
    lengths, codes, vocabulary = block.arrays
    tokens = np.insert(vocabulary[codes], np.cumsum(lengths), _END_TOKEN)
    hashes = tokens
    for _ in range(n - 1):
        hashes = extend_hashes(np.roll(hashes, 1), tokens)
    end_positions = np.flatnonzero(concat_ranges(0, lengths + 1) >= n - 2)
    return end_positions, group_hashes(hashes[end_positions])


def _count(n: int, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return all distinct n-grams in the block and their counts in its training texts."""
    is_training = np.repeat(
        ~block.rows["held_out"].to_numpy(zero_copy_only=False), block.arrays[0] + 1
    )
    end_positions, ngrams = _extract_ngrams(block, n)
    return ngrams.keys, ngrams.reduce(np.add, is_training[end_positions]).astype(
        np.int32
    )


def _score_block(
    smoothing: _Smoothing, block: TextBlock, *totals: list[np.ndarray]
) -> dict[str, object]:
    counts = [values for (values,) in totals]
    labels = _extract_ngrams(block, 1)[1].codes()
    n_tokens = block.arrays[0] + 1
    automaton = _build_automaton(block, labels, counts, smoothing)
    return {
        "doc_id": block.rows["doc_id"],
        "held_out": block.rows["held_out"],
        "n_tokens": n_tokens,
        "n_known": segment_sums(counts[0][labels] > 0, n_tokens),
        "train_tokens": np.full(len(n_tokens), smoothing.train_tokens),
        "base_score": segment_sums(
            np.log10(smoothing.base(counts[0]))[labels], n_tokens
        ),
        "score": segment_sums(
            automaton.traverse(labels, memory=len(counts) - 1), n_tokens
        ),
    }


def _build_automaton(
    block: TextBlock,
    labels: np.ndarray,
    counts: list[np.ndarray],
    smoothing: _Smoothing,
) -> BackoffAutomaton:
    """Build the automaton for the block's n-grams. Ids start after the root and are ordered by length, then hash."""
    count = np.concatenate([[smoothing.train_tokens], *counts])
    label, history, suffix = np.zeros((3, len(count)), np.int64)
    probability = np.ones(len(count))

    id_range = slice(1, 1 + len(counts[0]))
    label[id_range], probability[id_range] = np.arange(len(counts[0])), smoothing.base(
        counts[0]
    )
    id_by_position = id_range.start + labels
    for n, ngram_counts in enumerate(counts[1:], 2):
        end_positions, ngrams = _extract_ngrams(block, n)
        id_range = slice(id_range.stop, id_range.stop + len(ngram_counts))
        representative_ends = end_positions[ngrams.order[ngrams.starts]]
        label[id_range], suffix[id_range] = (
            labels[representative_ends],
            id_by_position[representative_ends],
        )
        history[id_range] = id_by_position[representative_ends - 1]
        smoothed_counts = (
            ngram_counts + smoothing.prior_weight * probability[suffix[id_range]]
        )
        probability[id_range] = smoothed_counts / (
            count[history[id_range]] + smoothing.prior_weight
        )
        id_by_position[end_positions] = id_range.start + ngrams.codes()

    # Highest-order n-grams are never histories, and the end-of-text token leads to the next text's start state.
    n_states = id_range.start
    target = np.where(np.arange(len(count)) < n_states, np.arange(len(count)), suffix)
    target[label == _END_TOKEN] = target[1 + _END_TOKEN]
    arcs = 1 + np.flatnonzero(((count > 0) | (history == _ROOT_STATE))[1:])
    keys = history[arcs] << 32 | label[arcs]
    sort_order = np.argsort(keys)
    keys, arcs = keys[sort_order], arcs[sort_order]
    failure_weights = np.log10(
        smoothing.prior_weight / (count[:n_states] + smoothing.prior_weight)
    )
    return BackoffAutomaton(
        keys,
        np.log10(probability[arcs]),
        target[arcs],
        failure_weights,
        suffix[:n_states],
    )
