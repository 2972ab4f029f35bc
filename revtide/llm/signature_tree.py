"""Signature trees for set similarity joins over a bounded number of sets within a single task."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from revtide.llm.arrays import group_hashes, segment_ids

_FAN_OUT = 4
_WORDS_PER_BATCH = 2**18


class TreeLevel(NamedTuple):
    """One tree level. Each node stores the bitwise OR of its leaves' token bitmaps and their min and max set size."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> TreeLevel:
        first_children = np.arange(0, len(self.bitmaps), _FAN_OUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, first_children),
            np.minimum.reduceat(self.smallest, first_children),
            np.maximum.reduceat(self.largest, first_children),
        )


def build_token_bitmaps(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode each set of token hashes as a row of 64-bit words, with one bit per token found in at least two sets.

    Tokens never share a bit, so the bitwise AND of two rows is exactly the intersection of their sets.
    """
    groups = group_hashes(tokens)
    token_counts = np.diff(groups.starts, append=len(tokens))
    is_shared = token_counts > 1
    n_words = np.count_nonzero(is_shared) // 64 + 1
    bit_indices = segment_ids(token_counts[is_shared])
    set_ids = segment_ids(lengths)[groups.order[np.repeat(is_shared, token_counts)]]
    bitmaps = np.zeros(len(lengths) * n_words, np.uint64)
    np.add.at(
        bitmaps,
        set_ids * n_words + (bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    return bitmaps.reshape(len(lengths), n_words)


def common_bits(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Count the bits set in both bitmaps for each pair of ``left_rows`` and ``right_rows``."""
    batch_size = _WORDS_PER_BATCH // left.shape[1] + 1
    counts = np.empty(len(left_rows), np.int64)
    for start in range(0, len(left_rows), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(
            left[left_rows[batch]] & right[right_rows[batch]]
        ).sum(axis=1)
    return counts


def find_similar_pairs(
    left: TreeLevel, right: TreeLevel, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf pairs with Jaccard similarity >= ``threshold``. If ``left is right``, each pair appears once.

    Builds a tree over each side and traverses both top-down together. A node pair is pruned, along with its
    descendants, if the upper bound on overlap given by its bitmaps and set sizes is too small to reach the threshold.
    At the leaves, the bound is exact.
    """
    levels = [(left, right)]
    while max(len(side.bitmaps) for side in levels[-1]) > _FAN_OUT:
        levels.append(tuple(side.parents() for side in levels[-1]))

    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    left_nodes = right_nodes = np.zeros(1, np.int64)
    for left_level, right_level in reversed(levels):
        left_nodes = (left_nodes[:, None] * _FAN_OUT + left_child).ravel()
        right_nodes = (right_nodes[:, None] * _FAN_OUT + right_child).ravel()
        is_valid = (left_nodes < len(left_level.bitmaps)) & (
            right_nodes < len(right_level.bitmaps)
        )
        if left is right:
            is_valid &= (
                left_nodes < right_nodes
                if left_level is left
                else left_nodes <= right_nodes
            )
        left_nodes = left_nodes[is_valid]
        right_nodes = right_nodes[is_valid]

        overlap = common_bits(
            left_level.bitmaps, right_level.bitmaps, left_nodes, right_nodes
        )
        overlap = np.minimum(
            overlap,
            np.minimum(
                left_level.largest[left_nodes], right_level.largest[right_nodes]
            ),
        )
        size_sum = np.maximum(left_level.smallest[left_nodes], overlap) + np.maximum(
            right_level.smallest[right_nodes], overlap
        )
        is_candidate = (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )
        left_nodes = left_nodes[is_candidate]
        right_nodes = right_nodes[is_candidate]
    return left_nodes, right_nodes
