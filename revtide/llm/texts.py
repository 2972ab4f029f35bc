"""Executor-side text helpers: byte buffers, tokenization, and derived columns computed in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from revtide.llm.arrays import (
    lengths_to_offsets,
    segment_sums,
    batch_slices,
    concat_ranges,
)

# Vectorised processing needs tens of bytes per byte of text, so this batch size bounds task memory.
PORTION_BYTES = 4 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 16


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts: per-text word counts and each word's index in ``vocabulary``."""

    lengths: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        segment_sums(is_word, word_lists.value_lengths().to_numpy()),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def lowered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase ASCII letters, apply :func:`split_words` and return the lengths, codes and vocabulary hashes."""
    words = split_words(pc.ascii_lower(texts))
    return words.lengths, words.codes, words.vocabulary_hashes()


def flat_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the length of each text. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from concatenated bytes and lengths; the inverse of :func:`flat_bytes`."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return the given byte ranges of ``data`` as an Arrow binary array."""
    return to_binary_array(data[concat_ranges(starts, lengths)], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and per-list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def estimate_row_bytes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Estimate each text's size, including row overhead, for batching against :data:`PORTION_BYTES`."""
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def sanitise_utf8(column_name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(col(column_name).cast("string"))


def with_text_columns(
    documents: DataFrame,
    compute: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]],
    schema_ddl: str,
) -> DataFrame:
    """Add the ``schema_ddl`` columns that ``compute`` derives from ``text``, replacing any with the same names."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def compute_in_batches(texts: pa.Array) -> pa.Array:
        # Halve the batch size, because the full Arrow input and its results also stay in memory.
        results = (
            compute(texts[batch])
            for batch in batch_slices(estimate_row_bytes(texts), PORTION_BYTES // 2)
        )
        structs = [
            pa.record_batch(dict(result), pa.schema(arrow_type)).to_struct_array()
            for result in results
        ]
        return pa.chunked_array(structs, arrow_type).combine_chunks()

    result_struct = arrow_udf(compute_in_batches, schema)(sanitise_utf8())
    return documents.withColumns({name: result_struct[name] for name in schema.names})
