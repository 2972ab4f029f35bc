"""Exact substring deduplication across documents, using run-length compressed suffix indexes.

A *window* is any ``min_length`` consecutive bytes of a text. The corpus is too large for a single index, so identical
windows are first routed to the same *shard*:

1. Each window gets a fingerprint that depends only on its bytes. The earliest document containing a fingerprint is
   its *anchor*. Windows whose fingerprint occurs in only one document are skipped.
2. The remaining windows are merged into passages and shuffled to their anchor's shard. The shard indexes the anchor
   passages and streams passages from later documents against the index. A match of ``min_length`` marks a repeat.
3. An unmatched window is not in its anchor, but may occur in another earlier document. These windows are retried
   with finer fingerprints until none remain. Hashes are only used for routing; matches are verified byte for byte.

The first pass uses minimizers as fingerprints, each shared by about a dozen adjacent windows. Later passes hash the
whole window.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, when

from revtide.frames import union_all
from revtide.functions.columns import aliased_columns
from revtide.llm.arrays import (
    run_start_mask,
    extend_hashes,
    group_hashes,
    splitmix64,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
)
from revtide.llm.blocks import TextBlock, BlockTable
from revtide.llm.exchange import numbered_groups
from revtide.llm.run_length_index import (
    MAX_SYMBOLS,
    RunLengthIndex,
    sliding_uint64,
    overlapping_chunks,
)
from revtide.llm.tables import Materializer, keep, to_keyed_rows, row_key, workspace
from revtide.llm.texts import extract_byte_ranges, flat_bytes, sanitise_utf8

MIN_REPEAT_LENGTH = 50

_MIN_LENGTH_LIMIT = 2**16
_CORPUS_BYTES_PER_SHARD = 12 * 1024 * 1024
# To limit skew, fingerprints with more documents are salted across shards, each with a copy of the anchor passage.
_DOCS_PER_SHARD = 256
# Long texts are also spread across shards, in sections of this size.
_SECTION_BYTES = 8192
_WINDOWS_PER_BATCH = 2**15
_PASSAGE_SCHEMA = "shard int, is_anchor boolean, doc_id bigint, text_hash bigint, start bigint, text binary"
_MATCH_RESULT_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, end bigint, is_repeat boolean, text binary"


class _FingerprintRuns(NamedTuple):
    """Runs of adjacent windows that share a fingerprint: text index, start offset, window count and hash."""

    texts: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    fingerprints: np.ndarray


@dataclass(frozen=True)
class _Fingerprinter:
    """Fingerprints each window of ``window`` bytes by hashing its minimizer, a substring of ``gram`` bytes."""

    window: int
    gram: int
    seed: int

    @property
    def spacing(self) -> float:
        """The expected number of windows per fingerprint run."""
        return (self.window - self.gram) / 2 + 1

    def stretches(self, data: np.ndarray, lengths: np.ndarray) -> _FingerprintRuns:
        """Compute the fingerprint runs of concatenated texts, each of which must be at least one window long."""
        words = sliding_uint64(data)
        offsets = lengths_to_offsets(lengths)
        batch_bounds = [
            *range(0, len(data) - self.window + 1, _WINDOWS_PER_BATCH),
            len(data) - self.window + 1,
        ]
        batch_runs = [
            self._stretches_between(words, offsets, first, end)
            for first, end in pairwise(batch_bounds)
        ]
        return _FingerprintRuns(*map(np.concatenate, zip(*batch_runs, strict=True)))

    def _stretches_between(
        self, words: np.ndarray, offsets: np.ndarray, first: int, end: int
    ) -> _FingerprintRuns:
        minimizer_positions = self._least_grams(
            words[first : end + self.window - self.gram]
        )
        is_start = run_start_mask(minimizer_positions)
        is_start[offsets[slice(*np.searchsorted(offsets, [first, end]))] - first] = True
        starts = first + np.flatnonzero(is_start)
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        n_windows = (
            np.minimum(
                np.append(starts[1:], end), offsets[text_ids + 1] - self.window + 1
            )
            - starts
        )
        text_ids, starts, n_windows = (
            values[n_windows > 0].astype(np.int32)
            for values in (text_ids, starts, n_windows)
        )
        return _FingerprintRuns(
            text_ids,
            starts,
            n_windows,
            self._hash(words[first:], minimizer_positions[starts - first]),
        )

    def _least_grams(self, words: np.ndarray) -> np.ndarray:
        """Return the position in ``words`` of each window's minimizer. Ties go to the leftmost gram."""
        min_keys = self._leading(words) * np.uint64(0x9E3779B97F4A7C15)
        min_keys = min_keys & np.uint64(0xFFFFFFFF << 32) | np.arange(
            len(min_keys), dtype=np.uint64
        )
        n_covered = 1
        n_grams = self.window - self.gram + 1
        while n_covered < n_grams:
            step = min(n_covered, n_grams - n_covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            n_covered = n_covered + step
        return min_keys.astype(np.uint32)

    def _hash(self, words: np.ndarray, gram_starts: np.ndarray) -> np.ndarray:
        hashes = np.full(len(gram_starts), self.seed, np.uint64)
        for offset in (*range(0, self.gram - 8, 8), max(self.gram - 8, 0)):
            hashes = extend_hashes(hashes, self._leading(words[gram_starts + offset]))
        return hashes

    def _leading(self, words: np.ndarray) -> np.ndarray:
        """Mask each 64-bit word to its first ``gram`` bytes. This is a no-op for grams of eight bytes or more."""
        return words & np.uint64(256 ** min(self.gram, 8) - 1)


def mark_repeats(
    documents: DataFrame, min_length: int = MIN_REPEAT_LENGTH
) -> DataFrame:
    """Add ``repeated_spans`` and ``kept_bytes`` to ``documents``, replacing any existing columns with those names.

    A byte of ``text`` (UTF-8) is repeated if it is part of a ``min_length``-byte substring that also occurs in a
    document with a smaller integer ``doc_id``. ``repeated_spans`` lists the maximal runs of such bytes in order, as
    zero-based, half-open ``start`` and ``end`` offsets. ``kept_bytes`` is the text with those spans removed.

    Null text is treated as empty. Repeats within a document, or between rows with the same ``doc_id``, are not
    marked. Rows with a null ``doc_id`` are unordered, so they are excluded from matching in both directions.
    """
    spans_df = _find_repeated_spans(documents, min_length)
    joined_df = to_keyed_rows(documents).join(spans_df, "key", "left")
    marked_df = joined_df.select(
        "row", *aliased_columns(spans="coalesce(spans, array())")
    )
    kept_bytes = arrow_udf(_remove_byte_spans, "binary")(
        sanitise_utf8("row.text").cast("binary"), "spans"
    )
    row = (
        col("row")
        .withField("repeated_spans", col("spans"))
        .withField("kept_bytes", kept_bytes)
    )
    return marked_df.select(row.alias("row")).select("row.*")


def remove_repeats(
    documents: DataFrame, min_length: int = MIN_REPEAT_LENGTH
) -> DataFrame:
    """Remove the spans found by :func:`mark_repeats` from ``text``, leaving all other columns unchanged.

    A multi-byte character split by a span boundary is removed entirely. Documents that become empty are dropped;
    those that were already null or empty are kept as they are.
    """
    joined_df = to_keyed_rows(documents).join(
        _find_repeated_spans(documents, min_length), "key", "left"
    )
    # Only send texts with repeated spans to the Python UDF.
    text_to_edit = when(
        col("spans").isNotNull(), sanitise_utf8("row.text").cast("binary")
    )
    deduplicated_text = arrow_udf(_remove_text_spans, "string").asNondeterministic()(
        text_to_edit, expr("coalesce(spans, array())")
    )
    deduplicated_df = joined_df.withColumn("rest", deduplicated_text).filter(
        "spans IS NULL OR rest <> ''"
    )
    row = col("row").withField("text", expr("if(spans IS NULL, row.text, rest)"))
    return deduplicated_df.select(row.alias("row")).select("row.*")


def _find_repeated_spans(documents: DataFrame, min_length: int) -> DataFrame:
    """Return the ``key`` and ``spans`` of each document that contains repeated bytes."""
    if not 1 <= min_length <= _MIN_LENGTH_LIMIT:
        raise ValueError(f"min_length must be from 1 to {_MIN_LENGTH_LIMIT}")
    texts_df = documents.select(row_key(), sanitise_utf8().cast("binary").alias("text"))
    passages = texts_df.selectExpr(
        "bigint(key.doc_id) AS doc_id", "key.text_hash", "0L AS start", "text"
    )
    passages = passages.filter(f"doc_id IS NOT NULL AND length(text) >= {min_length}")
    fingerprinter = _Fingerprinter(min_length, gram=(min_length + 1) // 2, seed=0)
    repeat_dfs = []
    with workspace(documents.sparkSession, "repeats") as materialize:
        while not repeat_dfs or not passages.isEmpty():
            results_df = _match_with_anchors(passages, fingerprinter, materialize)
            repeat_dfs.append(results_df.filter("is_repeat"))
            passages = results_df.filter("NOT is_repeat").select(*passages.columns)
            fingerprinter = _Fingerprinter(
                min_length, gram=min_length, seed=len(repeat_dfs)
            )
        return keep(_merge_spans(union_all(*repeat_dfs)), "repeats")


def _match_with_anchors(
    passages: DataFrame, fingerprinter: _Fingerprinter, materialize: Materializer
) -> DataFrame:
    """Return the spans of ``passages`` that match their anchor, plus unresolved spans with their ``text`` for retry."""

    def match(shard: pa.Table) -> pa.Table:
        return _match_shard(shard, fingerprinter.window)

    with workspace(passages.sparkSession, "fingerprints") as materialize_temp:
        blocks = BlockTable.of(passages, flat_bytes, materialize_temp)
        n_shards = blocks.n_tasks(_CORPUS_BYTES_PER_SHARD)
        reducers = [np.minimum, np.add, np.maximum]
        fingerprint_stats = blocks.totals(
            partial(_compute_fingerprint_stats, fingerprinter),
            reducers,
            fingerprinter.spacing,
            materialize_temp,
        )
        sharded_df = blocks.map(
            partial(_assign_passage_shards, fingerprinter, n_shards),
            _PASSAGE_SCHEMA,
            fingerprint_stats,
        )
        return materialize(
            numbered_groups(sharded_df, "shard", n_shards).applyInArrow(
                match, _MATCH_RESULT_SCHEMA
            )
        )


def _compute_fingerprint_stats(
    fingerprinter: _Fingerprinter, block: TextBlock
) -> tuple[np.ndarray, ...]:
    """Return the block's distinct fingerprints, each with its min ``doc_id``, document count and max section index."""
    runs = fingerprinter.stretches(*block.arrays)
    groups = group_hashes(runs.fingerprints)
    doc_ids = block.rows["doc_id"].to_numpy()[runs.texts]
    is_new_doc = run_start_mask(runs.fingerprints[groups.order], doc_ids[groups.order])
    doc_counts = np.add.reduceat(is_new_doc, groups.starts, dtype=np.int32)
    sections = (
        _to_document_offsets(block, runs.texts, runs.starts) // _SECTION_BYTES
    ).astype(np.int32)
    return (
        groups.keys,
        groups.reduce(np.minimum, doc_ids),
        doc_counts,
        groups.reduce(np.maximum, sections),
    )


def _to_document_offsets(
    block: TextBlock, texts: np.ndarray, block_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets within the block to offsets within the source documents."""
    return (block.rows["start"].to_numpy() - lengths_to_offsets(block.arrays[1])[:-1])[
        texts
    ] + block_offsets


def _assign_passage_shards(
    fingerprinter: _Fingerprinter,
    n_shards: int,
    block: TextBlock,
    totals: list[np.ndarray],
) -> dict[str, object]:
    """Merge the block's windows with shared fingerprints into passages, and assign each to a shard of its anchor."""
    (data, lengths), (min_doc_ids, doc_counts, sections) = block.arrays, totals
    runs = fingerprinter.stretches(data, lengths)
    codes = group_hashes(runs.fingerprints).codes()
    is_shared = doc_counts[codes] > 1
    text_ids, starts, n_windows, codes = (
        values[is_shared] for values in (*runs[:3], codes)
    )
    anchor_ids = min_doc_ids[codes]
    shard_hashes = extend_hashes(
        splitmix64(anchor_ids), sections[codes].astype(np.uint64)
    )
    # Round the salt count to a power of two so that adjacent fingerprints of a frequent passage stay together.
    n_salts = np.minimum(
        2 ** np.log2(1 + doc_counts[codes] // _DOCS_PER_SHARD).astype(np.int64),
        n_shards,
    )

    skipped_windows = starts - lengths_to_offsets(n_windows)[:-1]
    first_runs = np.flatnonzero(
        run_start_mask(text_ids, skipped_windows, anchor_ids, shard_hashes, n_salts)
    )
    sizes = np.add.reduceat(n_windows, first_runs) + fingerprinter.window - 1
    text_ids, starts, anchor_ids, shard_hashes, n_salts = (
        values[first_runs]
        for values in (text_ids, starts, anchor_ids, shard_hashes, n_salts)
    )

    doc_ids = block.rows["doc_id"].to_numpy()[text_ids]
    is_anchor = doc_ids == anchor_ids
    base_shard, salt = (
        (hashes >> np.uint64(2)).view(np.int64)
        for hashes in (shard_hashes, splitmix64(doc_ids))
    )
    n_replicas = np.where(is_anchor, n_salts, 1)
    shards = (
        concat_ranges(base_shard + np.where(is_anchor, 0, salt % n_salts), n_replicas)
        % n_shards
    )
    is_anchor, text_ids, starts, sizes = (
        np.repeat(values, n_replicas) for values in (is_anchor, text_ids, starts, sizes)
    )
    rows = block.rows.take(text_ids)
    return {
        "shard": shards.astype(np.int32),
        "is_anchor": is_anchor,
        "doc_id": rows["doc_id"],
        "text_hash": rows["text_hash"],
        "start": _to_document_offsets(block, text_ids, starts),
        "text": extract_byte_ranges(data, starts, sizes),
    }


def _match_shard(shard: pa.Table, window_size: int) -> pa.Table:
    """Match the shard's non-anchor passages against an index of its anchor passages.

    Identical windows share an anchor, so any match comes from an earlier document.
    """
    is_anchor = shard["is_anchor"].to_numpy()
    candidates = shard.filter(~is_anchor)
    data, lengths = flat_bytes(candidates["text"])
    offsets = lengths_to_offsets(lengths)

    is_repeat = np.zeros(len(data), bool)
    anchor_data, anchor_lengths = flat_bytes(shard["text"].filter(is_anchor).unique())
    starts, sizes = overlapping_chunks(
        anchor_lengths, _MIN_LENGTH_LIMIT, window_size - 1
    )
    for batch in batch_slices(sizes + 1, MAX_SYMBOLS - 2 * _MIN_LENGTH_LIMIT):
        index = RunLengthIndex(
            anchor_data[concat_ranges(starts[batch], sizes[batch])], sizes[batch]
        )
        is_repeat |= (
            index.matching_statistics(data, lengths, window_size) == window_size
        )

    is_span_start = run_start_mask(is_repeat)
    is_span_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_span_start)
    passage_ids = np.searchsorted(offsets, starts, "right") - 1
    sizes = np.minimum(
        np.diff(starts, append=len(data)) + window_size - 1,
        offsets[passage_ids + 1] - starts,
    )
    passage_ids, starts, sizes = (
        values[sizes >= window_size] for values in (passage_ids, starts, sizes)
    )
    rows = candidates.drop_columns("text").take(passage_ids)
    doc_offsets = rows["start"].to_numpy() + starts - offsets[passage_ids]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "text_hash": rows["text_hash"],
            "start": doc_offsets,
            "end": doc_offsets + sizes,
            "is_repeat": is_repeat[starts],
            "text": extract_byte_ranges(
                data, starts, np.where(is_repeat[starts], 0, sizes)
            ),
        }
    )


def _merge_spans(repeats_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans. The collected list is bounded by the document's length."""
    window_spec = "PARTITION BY key ORDER BY start, end"
    max_previous_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        repeats_df.selectExpr("struct(doc_id, text_hash) AS key", "start", "end")
        .distinct()
        .selectExpr("*", f"start > {max_previous_end} AS follows_gap")
        .selectExpr("*", f"count_if(follows_gap) OVER ({window_spec}) AS span")
        .groupBy("key", "span")
        .agg(*aliased_columns(start="min(start)", end="max(end)"))
        .groupBy("key")
        .agg(*aliased_columns(spans="sort_array(collect_list(struct(start, end)))"))
    )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for text, text_spans in zip(texts.fill_null(b""), spans.to_pylist(), strict=True):
        data = text.as_py()
        starts, ends = [0, *(span["end"] for span in text_spans)], [
            *(span["start"] for span in text_spans),
            len(data),
        ]
        results.append(
            b"".join(data[start:end] for start, end in zip(starts, ends, strict=True))
        )
    return pa.array(results, pa.binary())


def _remove_text_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [
            kept_bytes.as_py().decode(errors="ignore")
            for kept_bytes in _remove_byte_spans(texts, spans)
        ],
        pa.string(),
    )
