"""A run-length compressed Burrows-Wheeler transform (BWT) index over one task's passages, with matching statistics.

The index samples the suffix array only at the first and last row of each BWT run (Gagie, Navarro and Prezza, 2018).
These samples are sufficient to stream matching statistics (Bannai, Gagie and I, 2020; Boucher et al., 2021).
"""

from __future__ import annotations

import numpy as np

from revtide.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)

# Limited to 21 bits so that three values can be packed into one 64-bit sort key.
MAX_SYMBOLS = 2**21 - 1

_POSITION_BITS = MAX_SYMBOLS.bit_length()
_INITIAL_PREFIX_LENGTH = 5
# This byte never occurs in valid UTF-8, so matches cannot cross passage boundaries.
_SEPARATOR = 0xFF
_LANE_WINDOWS = 256


class RunLengthIndex:
    """An index of UTF-8 passages totalling at most :data:`MAX_SYMBOLS` bytes, including one separator per passage."""

    def __init__(self, data: np.ndarray, lengths: np.ndarray) -> None:
        text = np.insert(data, np.cumsum(lengths), _SEPARATOR)
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        is_run_start = run_start_mask(bwt)

        self._words = sliding_uint64(text)
        self._first_rows = np.flatnonzero(is_run_start)
        self._last_rows = np.append(self._first_rows[1:], len(text)) - 1
        self._symbols = bwt[self._first_rows]
        self._first_samples, self._last_samples = (
            suffix_array[self._first_rows],
            suffix_array[self._last_rows],
        )

        # LF mapping: when sorted by symbol, the runs map to consecutive ranges of the suffix array.
        self._by_symbol = np.argsort(self._symbols, kind="stable")
        self._symbol_keys = (
            self._symbols[self._by_symbol].astype(np.int64) << _POSITION_BITS
            | self._by_symbol
        )
        self._shifts = -self._first_rows
        self._shifts[self._by_symbol] += lengths_to_offsets(
            (self._last_rows - self._first_rows + 1)[self._by_symbol]
        )[:-1]

        self._run_bits = np.packbits(
            np.pad(is_run_start, (0, -len(text) % 64)), bitorder="little"
        ).view(np.uint64)
        self._runs_before = lengths_to_offsets(np.bitwise_count(self._run_bits))

    @property
    def n_runs(self) -> int:
        return len(self._symbols)

    def matching_statistics(
        self, data: np.ndarray, lengths: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the length of the longest indexed match starting at each byte of the texts, capped at ``max_length``.

        The texts are split into chunks (lanes) that are scanned right to left in lockstep. Each lane tracks the BWT
        row and text position of its best-matching suffix. When the BWT symbol differs from the query symbol, the lane
        jumps to the boundary of a nearest run of the query symbol, where the suffix array is sampled.
        """
        starts, sizes = overlapping_chunks(lengths, _LANE_WINDOWS, max_length - 1)
        longest_first = np.argsort(-sizes)
        cursors = (starts + sizes)[longest_first]
        rows, match_lengths = np.zeros((2, len(sizes)), np.int64)
        positions = np.full(len(sizes), self._first_samples[0])

        statistics = np.zeros(len(data), np.min_scalar_type(max_length))
        for n_active in np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max(initial=0))
        ):
            cursors, rows, positions, match_lengths = (
                values[:n_active]
                for values in (cursors, rows, positions, match_lengths)
            )
            cursors -= 1
            symbols, runs = data[cursors], self._run_of(rows)
            mismatched = np.flatnonzero(self._symbols[runs] != symbols)
            if len(mismatched):
                new_state = self._move(
                    runs[mismatched],
                    positions[mismatched],
                    match_lengths[mismatched],
                    symbols[mismatched],
                )
                (
                    runs[mismatched],
                    rows[mismatched],
                    positions[mismatched],
                    match_lengths[mismatched],
                ) = new_state
            rows += self._shifts[runs]
            positions -= 1
            np.minimum(match_lengths + 1, max_length, out=match_lengths)
            statistics[cursors] = match_lengths
            lanes_to_reset = mismatched[match_lengths[mismatched] == 0]
            rows[lanes_to_reset], positions[lanes_to_reset] = 0, self._first_samples[0]
        return statistics

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_indices = rows >> 6
        return (
            self._runs_before[word_indices]
            + np.bitwise_count(
                self._run_bits[word_indices] << (~rows & 63).view(np.uint64)
            )
            - 1
        )

    def _move(
        self,
        runs: np.ndarray,
        positions: np.ndarray,
        match_lengths: np.ndarray,
        symbols: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Pick the previous or next run of each symbol, whichever gives the longer match.

        Returns the run, row, text position and match length. The length is -1 if the symbol is not in the index.
        """
        insertion_points = np.searchsorted(
            self._symbol_keys, symbols.astype(np.int64) << _POSITION_BITS | runs
        )
        prev_runs = self._by_symbol[insertion_points - 1]
        next_runs = self._by_symbol[insertion_points % self.n_runs]
        candidates = np.concatenate([prev_runs, next_runs])
        rows = np.concatenate([self._last_rows[prev_runs], self._first_rows[next_runs]])
        samples = np.concatenate(
            [self._last_samples[prev_runs], self._first_samples[next_runs]]
        )
        lcp = self._common_lengths(
            samples, np.tile(positions, 2), np.tile(match_lengths, 2)
        )
        lcp[self._symbols[candidates] != np.tile(symbols, 2)] = -1
        best = np.arange(len(runs)) + len(runs) * (lcp[len(runs) :] > lcp[: len(runs)])
        return candidates[best], rows[best], samples[best], lcp[best]

    def _common_lengths(
        self, left_starts: np.ndarray, right_starts: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of suffixes, capped at ``max_lengths``."""
        lcp = np.zeros(len(left_starts), np.int64)
        active = np.flatnonzero(max_lengths > 0)
        while len(active):
            n_matched = lcp[active]
            diff_bits = (
                self._words[left_starts[active] + n_matched]
                ^ self._words[right_starts[active] + n_matched]
            )
            n_matched += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            lcp[active] = n_matched
            active = active[(diff_bits == 0) & (n_matched < max_lengths[active])]
        return np.minimum(lcp, max_lengths)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The text must not end in a zero byte."""
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"one index holds at most {MAX_SYMBOLS} bytes")
    suffix_array = np.arange(len(text))
    ranks = np.zeros(len(text) + 1, np.int64)
    keys = (
        sliding_uint64(text)[: len(text)].byteswap()
        >> np.uint64(64 - 8 * _INITIAL_PREFIX_LENGTH)
    ).view(np.int64)
    tied = np.arange(len(text))
    prefix_length = _INITIAL_PREFIX_LENGTH
    while len(tied):
        sorted_keys = np.sort(keys << _POSITION_BITS | suffix_array[tied])
        starts = sorted_keys & MAX_SYMBOLS
        is_group_start = run_start_mask(sorted_keys >> _POSITION_BITS)
        group_ranks = np.maximum.accumulate(tied * is_group_start) + 1
        suffix_array[tied], ranks[starts] = starts, group_ranks
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        keys = (
            group_ranks[still_tied] << _POSITION_BITS
            | ranks[np.minimum(starts[still_tied] + prefix_length, len(text))]
        )
        tied = tied[still_tied]
        prefix_length = 2 * prefix_length
    return suffix_array


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))


def overlapping_chunks(
    lengths: np.ndarray, step: int, overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split concatenated texts into overlapping chunks and return the chunk starts and lengths.

    Any ``overlap + 1`` consecutive bytes of a text are fully contained in one chunk.
    """
    n_chunks = np.maximum(-((overlap - lengths) // step), 1)
    text_ids = segment_ids(n_chunks)
    chunk_offsets = concat_ranges(0, n_chunks) * step
    return lengths_to_offsets(lengths)[text_ids] + chunk_offsets, np.minimum(
        lengths[text_ids] - chunk_offsets, step + overlap
    )
