"""NumPy helpers for ragged arrays, represented as a flat array of values plus segment lengths."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class HashGroups(NamedTuple):
    """A sort-based grouping: ``order`` sorts the hashes, and ``starts`` has the sorted offset of each of the ``keys``."""

    keys: np.ndarray
    order: np.ndarray
    starts: np.ndarray

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate ``values`` by key with ``ufunc``."""
        return ufunc.reduceat(values[self.order], self.starts)

    def codes(self) -> np.ndarray:
        """Return the index into ``keys`` of each element."""
        codes = np.empty(len(self.order), np.int64)
        codes[self.order] = segment_ids(np.diff(self.starts, append=len(self.order)))
        return codes


def group_hashes(hashes: np.ndarray) -> HashGroups:
    """Group unsigned 64-bit hashes, preserving input order within each group."""
    # sort is much faster than argsort, so pack the index into the low bits. The second sort fixes the order of
    # the few hashes that differ only in those bits.
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).astype(np.int64)
    order = order[np.argsort(hashes[order], kind="stable")]
    sorted_hashes = hashes[order]
    starts = np.flatnonzero(run_start_mask(sorted_hashes))
    return HashGroups(sorted_hashes[starts], order, starts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ hashes >> np.uint64(31)


def extend_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Update each sequence hash with the sequence's next element, given in ``following``."""
    return splitmix64(hashes * np.uint64(0x9E3779B97F4A7C15) + following)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any column differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return changed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one flat array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    non_empty = lengths > 0
    non_empty_sums = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty]
    )
    sums = np.zeros(len(lengths), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def batch_slices(weights: np.ndarray, capacity: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding each slice's last element, is below ``capacity``."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(weights)[:-1] // capacity)
    )
    return (
        slice(int(start), int(end)) for start, end in pairwise([*starts, len(weights)])
    )


def compress_array(values: np.ndarray) -> bytes:
    """Compress a flat array with zstd, splitting it into byte planes first so that small values compress well."""
    planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.tobytes()
    )
    header = values.dtype.char.encode() + len(planes).to_bytes(7, "little")
    return header + pa.compress(planes, "zstd", asbytes=True)


def decompress_array(compressed: bytes) -> np.ndarray:
    """Restore an array from the output of :func:`compress_array`."""
    dtype = np.dtype(chr(compressed[0]))
    planes = pa.decompress(
        memoryview(compressed)[8:], int.from_bytes(compressed[1:8], "little"), "zstd"
    )
    values = np.empty((len(planes) // dtype.itemsize, dtype.itemsize), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(dtype.itemsize, len(values))
    ):
        values[:, byte_index] = plane
    return values.view(dtype).ravel()
