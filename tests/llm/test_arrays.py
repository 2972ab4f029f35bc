"""Tests for the array helpers, corpus-wide aggregation and connected components."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from revtide.frames import create_small_df
from revtide.llm import arrays
from revtide.llm.blocks import BlockTable
from revtide.llm.components import connected_components
from revtide.llm.tables import workspace
from revtide.llm.texts import lowered_words
from revtide.sources.storage import get_shared_root
from tests.llm.corpora import documents, generate_near_duplicate_corpus, split_words
from tests.support import assert_same_rows


@pytest.mark.parametrize("kind", [np.uint8, np.int32, np.int64, np.uint64])
@pytest.mark.parametrize("size", [0, 1, 1000])
def test_compression_round_trip_preserves_values_and_dtype(kind, size):
    values = np.random.default_rng(0).integers(
        np.iinfo(kind).min, np.iinfo(kind).max, size, kind
    )
    np.testing.assert_array_equal(
        arrays.decompress_array(arrays.compress_array(values)), values, strict=True
    )


def test_group_hashes_distinguishes_hashes_differing_only_in_low_bits():
    hashes = np.array([3, 1, 3, 2**63, 1, 0, 3], np.uint64)
    groups = arrays.group_hashes(hashes)
    assert groups.keys.tolist() == [0, 1, 3, 2**63]
    assert groups.order.tolist() == [5, 1, 4, 0, 2, 6, 3]
    assert groups.keys[groups.codes()].tolist() == hashes.tolist()


def test_ragged_array_helpers_handle_empty_segments():
    lengths = np.array([0, 2, 0, 3, 0])
    assert arrays.concat_ranges(np.array([9, 10, 9, 20, 9]), lengths).tolist() == [
        10,
        11,
        20,
        21,
        22,
    ]
    assert arrays.segment_sums(np.arange(5), lengths).tolist() == [0, 1, 0, 9, 0]
    assert list(arrays.batch_slices(np.array([4, 4, 50, 1]), 6)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]
    assert list(arrays.batch_slices(np.array([], int), 6)) == []


@pytest.mark.parametrize("fan_in_bits", [14, 2], ids=["direct", "through two relays"])
def test_every_block_receives_corpus_wide_totals(spark, monkeypatch, fan_in_bits):
    monkeypatch.setattr("revtide.llm.exchange._FAN_IN_BITS", fan_in_bits)
    monkeypatch.setattr("revtide.llm.blocks._KEYS_PER_BUCKET", 2000)
    monkeypatch.setattr("revtide.llm.blocks.PORTION_BYTES", 2000)
    rows = [*generate_near_duplicate_corpus(0), *[(0, " " * 3000)] * 12]
    counts = Counter(word for _, text in rows for word in split_words(text))

    def count_words(block):
        _, codes, vocabulary = block.arrays
        return np.sort(vocabulary), np.bincount(codes)[np.argsort(vocabulary)]

    def sum_counts_per_document(block, totals):
        lengths, codes, vocabulary = block.arrays
        word_totals = totals[0][np.argsort(np.argsort(vocabulary))]
        return {
            "doc_id": block.rows["doc_id"],
            "total": arrays.segment_sums(word_totals[codes], lengths),
        }

    with workspace(spark, "test") as materialize:
        blocks = BlockTable.of(documents(spark, rows), lowered_words, materialize)
        totals = blocks.totals(count_words, [np.add], 1, materialize)
        assert blocks.n_blocks >= 16
        assert totals.groupBy().sum("n_keys", "total").first() == (
            len(counts),
            counts.total(),
        )
        actual = blocks.map(
            sum_counts_per_document, "doc_id bigint, total bigint", totals
        ).collect()
    assert_same_rows(
        actual,
        [(doc_id, sum(map(counts.get, split_words(text)))) for doc_id, text in rows],
    )


def test_workspace_is_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), workspace(spark, "failing") as materialize:
        materialize(spark.range(3))
        assert list(Path(get_shared_root(spark)).glob("failing-*"))
        raise ZeroDivisionError
    assert not list(Path(get_shared_root(spark)).glob("failing-*"))


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (2000, 1999),
    ]
    with workspace(spark, "test") as materialize:
        edges_df = create_small_df(
            spark,
            [(max(edge), min(edge)) for edge in edges],
            "node bigint, root bigint",
        )
        roots = connected_components(edges_df, materialize).collect()
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 300), 999]),
    ]
    assert_same_rows(roots, [*expected, (2000, 1999)])
