"""Byte-level BPE encoding and decoding in batched merge rounds.

Each task pre-tokenizes a few megabytes of text into words and stores the symbols of the distinct words in one flat
array. In each round, every word merges its lowest-ranked pair; ranks are looked up by binary search over the sorted
pair keys.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from revtide.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    segment_sums,
    batch_slices,
    concat_ranges,
)
from revtide.llm.texts import (
    PORTION_BYTES,
    to_binary_array,
    flat_bytes,
    to_list_array,
    with_text_columns,
)

TOKENIZER_FILE = "byte_bpe_50k.json"

_BYTES_PER_TOKEN = 4
_NO_MERGE = np.iinfo(np.int32).max
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Matches characters with the Unicode White_Space property.
_WHITESPACE_PATTERN = r"[\x09-\x0D\x85\p{Z}]"
# Suffixes that the byte-level pre-tokenizer splits into separate words.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Bytes that map to their own code point in a tokenizer file. The rest map to U+0100 and upwards, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class ByteBpeTokenizer:
    """A trained tokenizer backed by arrays. Merges are sorted by ``pair_keys``, encoded as ``left << 32 | right``."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    added_tokens: dict[bytes, int]
    token_bytes: np.ndarray
    token_lengths: np.ndarray

    @classmethod
    def from_file(cls, path: str | None = None) -> ByteBpeTokenizer:
        """Load a ``tokenizers`` JSON file, by default :data:`TOKENIZER_FILE` in ``$TOKENIZER_DIR``.

        Only the calling process reads the file. Truncation, padding and post-processing are not applied.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
        config = json.loads(file.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{file} is no plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(n): byte for n, byte in enumerate(non_printable, 256)
        }

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        ranks = np.argsort(keys).astype(np.int32)

        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            n: bytes(map(char_to_byte.__getitem__, token))
            for token, n in vocab.items()
            if n not in added_tokens.values()
        }
        id_to_bytes |= {n: token for token, n in added_tokens.items()}
        return cls(
            np.array(
                [
                    vocab[symbol]
                    for symbol in sorted(char_to_byte, key=char_to_byte.get)
                ],
                np.int32,
            ),
            np.append(keys[ranks], np.iinfo(np.int64).max),
            np.append(ranks, np.int32(_NO_MERGE)),
            np.array([vocab[left + right] for left, right in merges], np.int32),
            added_tokens,
            *flat_bytes(
                pa.array([id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 1)])
            ),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        data, lengths = flat_bytes(texts)
        offsets = lengths_to_offsets(lengths)
        word_starts = _find_word_starts(
            data, offsets, self._find_added_tokens(data, offsets)
        )
        words = to_binary_array(
            data, np.diff(word_starts, append=len(data))
        ).dictionary_encode()

        symbols, word_lengths = flat_bytes(words.dictionary)
        ids, word_lengths = self._merge(self.byte_ids[symbols], word_lengths)
        id_offsets = lengths_to_offsets(word_lengths)[:-1]
        added_index = (
            pc.index_in(
                words.dictionary, pa.array(self.added_tokens.keys(), pa.binary())
            )
            .fill_null(-1)
            .to_numpy()
        )
        id_offsets[added_index >= 0], word_lengths[added_index >= 0] = (
            len(ids) + added_index[added_index >= 0],
            1,
        )
        ids = np.append(ids, np.fromiter(self.added_tokens.values(), np.int32))

        codes = words.indices.to_numpy()
        n_tokens = segment_sums(
            word_lengths[codes], np.diff(np.searchsorted(word_starts, offsets))
        )
        return to_list_array(
            ids[concat_ranges(id_offsets[codes], word_lengths[codes])], n_tokens
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text."""
        n_tokens = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        byte_lengths = self.token_lengths.take(ids, mode="clip") * (
            (ids >= 0) & (ids < len(self.token_lengths))
        )
        data = self.token_bytes[
            concat_ranges(
                lengths_to_offsets(self.token_lengths).take(ids, mode="clip"),
                byte_lengths,
            )
        ]
        texts = to_binary_array(data, segment_sums(byte_lengths, n_tokens))
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _find_added_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of each added token in the texts, preferring the longest match."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.added_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        text_spans = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        match_spans = [
            match.span()
            for start, end in text_spans
            for match in pattern.finditer(data.data, start, end)
        ]
        return np.array(match_spans, np.int64).reshape(-1, 2)

    def _merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to a flat array of words. Return the token IDs and the token count of each word."""
        tokens = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        active_lengths = lengths
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(symbols):
            offsets = lengths_to_offsets(active_lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks < _NO_MERGE
            keep_mask = np.repeat(can_merge, active_lengths)
            finished = np.flatnonzero(~keep_mask)
            tokens[positions[finished]] = symbols[finished]

            # Pairs overlap within a run of identical symbols, so merge every other pair, starting from the left.
            pairs = np.flatnonzero(
                (ranks == np.repeat(min_ranks, active_lengths)) & keep_mask
            )
            run_starts = np.maximum.accumulate(
                pairs * run_start_mask(pairs - np.arange(len(pairs)))
            )
            pairs = pairs[(pairs - run_starts) % 2 == 0]
            symbols[pairs], ranks[pairs], keep_mask[pairs + 1] = (
                self.merged_ids[ranks[pairs]],
                -1,
                False,
            )

            active_lengths = np.add.reduceat(keep_mask, offsets[:-1])[can_merge]
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            positions = positions[keep_indices]
            merged = np.flatnonzero(ranks < 0)
            for left in (merged - 1, merged):
                ranks[left] = self._ranks(
                    symbols[left], symbols.take(left + 1, mode="wrap")
                )
        return tokens[tokens >= 0], segment_sums(tokens >= 0, lengths)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # A few distinct pairs dominate a batch, so deduplicate before the binary search.
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        positions = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[positions] == keys, self.pair_ranks[positions], _NO_MERGE
        )[pairs.indices.to_numpy()]


def encode_documents(documents: DataFrame, tokenizer: ByteBpeTokenizer) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to ``documents``, replacing any existing columns with those names.

    The IDs match the ``tokenizers`` library's output for the whole ``text`` with ``add_special_tokens=False``. Null or
    empty text yields no tokens. An added token that appears literally in the text is encoded as its ID.
    """

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = tokenizer.encode(texts)
        return {"token_ids": ids, "n_tokens": ids.value_lengths()}

    return with_text_columns(documents, encode, "token_ids array<int>, n_tokens bigint")


def decode_documents(encoded: DataFrame, tokenizer: ByteBpeTokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, including special tokens.

    A null list decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        slices = batch_slices(
            id_lists.value_lengths().fill_null(0).to_numpy(),
            PORTION_BYTES // _BYTES_PER_TOKEN,
        )
        return pa.chunked_array(
            [tokenizer.decode(id_lists[batch_slice]) for batch_slice in slices],
            pa.string(),
        ).combine_chunks()

    return encoded.withColumn("text", arrow_udf(decode, "string")("token_ids"))


def round_trip_documents(
    documents: DataFrame, tokenizer: ByteBpeTokenizer
) -> DataFrame:
    """Encode and decode in one pass, with the semantics of :func:`encode_documents` and :func:`decode_documents`.

    Adds ``n_tokens``, ``packed_ids`` (little-endian unsigned 32-bit integers, the layout that training jobs
    memory-map) and ``decoded_text``.
    """

    def round_trip(texts: pa.Array) -> dict[str, pa.Array]:
        ids = tokenizer.encode(texts)
        n_tokens = ids.value_lengths()
        packed_ids = to_binary_array(
            ids.flatten().to_numpy().astype("<u4"), 4 * n_tokens.to_numpy()
        )
        return {
            "n_tokens": n_tokens,
            "packed_ids": packed_ids,
            "decoded_text": tokenizer.decode(ids),
        }

    return with_text_columns(
        documents, round_trip, "n_tokens bigint, packed_ids binary, decoded_text string"
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(name) for name in unsupported_options)
        and not any(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        )
    )


def _find_word_starts(
    data: np.ndarray, text_offsets: np.ndarray, added_token_spans: np.ndarray
) -> np.ndarray:
    """Return the byte offset of each word. ``text_offsets`` delimits the texts, and each added token is one word.

    A word is a contraction, a run of whitespace, or a run of letters, of numbers or of other characters with an
    optional leading space.
    """
    code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    padding = max(map(len, _CONTRACTIONS))
    is_boundary = np.zeros(len(code_points) + padding, bool)
    is_boundary[
        np.searchsorted(char_offsets, np.append(text_offsets, added_token_spans))
    ] = True

    char_classes = _classify_characters(code_points)
    is_start = is_boundary.copy()
    is_start[: len(code_points)] |= run_start_mask(char_classes)
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[1 : len(code_points)]
    )
    is_start[last_spaces], is_start[last_spaces + 1] = True, code_points[
        last_spaces
    ] != ord(" ")

    apostrophes = np.flatnonzero(
        (code_points == ord("'")) & is_start[: len(code_points)]
    )
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True

    added_starts, added_ends = np.searchsorted(char_offsets, added_token_spans).T
    is_start[concat_ranges(added_starts + 1, added_ends - added_starts - 1)] = False
    return char_offsets[is_start[: len(code_points)]]


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    class_lookup = np.full(code_points.max(initial=0) + 1, _OTHER, np.uint8)
    unique_code_points = pc.unique(pa.array(code_points)).to_numpy()
    characters = pa.array(map(chr, unique_code_points), pa.string())
    for char_class, mask in (
        (_LETTER, pc.utf8_is_alpha(characters)),
        (_NUMBER, pc.utf8_is_numeric(characters)),
        (_SPACE, pc.match_substring_regex(characters, _WHITESPACE_PATTERN)),
    ):
        class_lookup[unique_code_points[mask.to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    return class_lookup[code_points]
