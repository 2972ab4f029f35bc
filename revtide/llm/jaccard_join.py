"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

1. Compute each shingle's document frequency. Documents with the same set size and the same shared (non-unique)
   shingles form an equivalence *class* that is joined only once. This collapses exact duplicates and templates filled
   with unique values.
2. Apply the prefix filter: two similar sets must share one of their rarest shingles. The lowest-numbered class with
   such a shingle is that shingle's *anchor*, and all classes that map to an anchor form its *neighbourhood*.
3. Partition neighbourhoods into *tiles* of bounded size. Each task builds signature trees for a tile, traverses them
   pairwise, and returns one row per class: its link count and the lowest-numbered class reachable from it.
4. Merge the per-tile results with connected components.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.types import StructType

from revtide.functions.columns import aliased_columns
from revtide.joins import balanced_join
from revtide.llm.arrays import (
    run_start_mask,
    extend_hashes,
    group_hashes,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    concat_ranges,
)
from revtide.llm.blocks import TextBlock, BlockTable
from revtide.llm.components import connected_components
from revtide.llm.signature_tree import (
    TreeLevel,
    common_bits,
    find_similar_pairs,
    build_token_bitmaps,
)
from revtide.llm.tables import Materializer, keep, to_keyed_rows, row_key, workspace
from revtide.llm.texts import (
    to_binary_array,
    flat_bytes,
    to_list_array,
    lowered_words,
    sanitise_utf8,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SLICE_SHINGLES = 250_000

_BYTES_PER_WORD = 6
# Minimum weight of a set, in shingles. This bounds the number of sets per slice.
_MIN_WEIGHT = 400
_MEMBER_SCHEMA = "member bigint, n_shingles bigint, n_shared bigint, digest binary, prefix array<bigint>, shared binary"


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``documents``.

    Tokenisation lower-cases A-Z and splits on ASCII whitespace. Each document is the set of its shingles of
    ``shingle_words`` words, compared by 64-bit hash; a shorter document is a single shingle. Two rows are linked if
    their Jaccard similarity is greater than or equal to ``threshold``. ``n_links`` is the number of rows linked to a
    row, and ``component_id`` is the minimum ``doc_id`` in its connected component. Each task compares two slices of
    about ``slice_shingles`` shingles at a time; this setting does not affect the result.

    A text that is null or has no words has an empty set and no links. Duplicate rows are separate documents and link
    to each other. A null ``doc_id`` is linked as usual but ignored when choosing ``component_id``. Other columns are
    ignored.
    """
    clustered = _cluster_documents(documents, shingle_words, threshold, slice_shingles)
    return clustered.select("key.doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`jaccard_join` component, with all its columns.

    Null ids sort last, and ties are broken by a hash of the text. Documents with no words are singleton components
    and are kept. Rows with the same ``doc_id`` and ``text`` are deduplicated.
    """
    clustered = _cluster_documents(documents, shingle_words, threshold, SLICE_SHINGLES)
    canonical_keys = clustered.groupBy("component").agg(
        *aliased_columns(key="min(struct(key.doc_id IS NULL, key)).key")
    )
    return (
        to_keyed_rows(documents)
        .dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _cluster_documents(
    documents: DataFrame, shingle_words: int, min_similarity: float, slice_shingles: int
) -> DataFrame:
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    with workspace(documents.sparkSession, "jaccard") as materialize:
        members = _build_members(documents, shingle_words, threshold, materialize)
        classes = materialize(
            members.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                *aliased_columns(
                    node="min(member)", copies="count(*)", first_id="min(key.doc_id)"
                )
            )
        )
        shingle_sets = members.selectExpr(
            "member AS node", "n_shingles", "n_shared", "prefix", "shared"
        )
        shingle_sets = shingle_sets.join(classes.select("node", "copies"), "node")

        def join_tile(tile: pa.Table) -> pa.Table:
            return _join_tile(tile, threshold)

        tiles = _assign_tiles(shingle_sets, slice_shingles, materialize).groupBy(
            "anchor", "low_slice", "high_slice"
        )
        tile_results = materialize(
            tiles.applyInArrow(join_tile, "node bigint, root bigint, n_partners bigint")
        )
        roots = connected_components(
            tile_results.filter("root < node").select("node", "root"), materialize
        )
        link_counts = tile_results.groupBy("node").agg(
            *aliased_columns(n_partners="sum(n_partners)")
        )
        linked_classes = classes.join(link_counts, "node", "left").join(
            roots, "node", "left"
        )
        linked_classes = materialize(
            linked_classes.withColumn("root", coalesce("root", "node"))
        )
        return keep(_attach_class_links(members, linked_classes, threshold), "jaccard")


def _build_members(
    documents: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    materialize: Materializer,
) -> DataFrame:
    """Return one row per document. Link candidates get a class ``digest``, a ``prefix`` and ``shared`` shingles."""

    def count_doc_frequencies(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        shingles, codes, _ = _build_shingle_sets(block, shingle_words)
        return shingles, np.bincount(codes).astype(np.int32)

    def build_member_columns(
        block: TextBlock, totals: list[np.ndarray]
    ) -> dict[str, object]:
        signatures = _compute_set_signatures(
            *_build_shingle_sets(block, shingle_words), totals[0], threshold
        )
        return {"member": block.row_numbers(), **signatures, "key": block.rows["key"]}

    texts = documents.select(row_key(), sanitise_utf8().alias("text"))
    with workspace(documents.sparkSession, "shingles") as materialize_temp:
        blocks = BlockTable.of(texts, lowered_words, materialize_temp)
        doc_frequencies = blocks.totals(
            count_doc_frequencies, [np.add], _BYTES_PER_WORD, materialize_temp
        )
        return materialize(
            blocks.map(
                build_member_columns,
                StructType.fromDDL(_MEMBER_SCHEMA).add(texts.schema["key"]),
                doc_frequencies,
            )
        )


def _build_shingle_sets(
    block: TextBlock, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingle hashes, each document's sorted indices into them, and the set sizes."""
    lengths, codes, vocabulary = block.arrays
    # Zero-pad short documents to the length of one shingle.
    padded_lengths = np.maximum(lengths, shingle_words)
    starts = lengths_to_offsets(padded_lengths)[:-1]
    words = np.zeros(padded_lengths.sum() + shingle_words, np.uint64)
    words[concat_ranges(starts, lengths)] = vocabulary[codes]
    hashes = words[:-shingle_words]
    for offset in range(1, shingle_words):
        hashes = extend_hashes(hashes, words[offset : offset - shingle_words])

    n_shingles = np.where(lengths > 0, padded_lengths - shingle_words + 1, 0)
    groups = group_hashes(hashes[concat_ranges(starts, n_shingles)])
    doc_shingle_pairs = np.sort(segment_ids(n_shingles) << 32 | groups.codes())
    doc_shingle_pairs = doc_shingle_pairs[run_start_mask(doc_shingle_pairs)]
    return (
        groups.keys,
        doc_shingle_pairs & 0xFFFFFFFF,
        np.bincount(doc_shingle_pairs >> 32, minlength=len(lengths)),
    )


def _compute_set_signatures(
    shingles: np.ndarray,
    codes: np.ndarray,
    sizes: np.ndarray,
    doc_frequencies: np.ndarray,
    threshold: Fraction,
) -> dict[str, object]:
    is_shared = doc_frequencies[codes] > 1
    n_shared = segment_sums(is_shared, sizes)
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    is_candidate = n_shared >= min_overlap
    codes = codes[is_shared & np.repeat(is_candidate, sizes)]
    lengths = n_shared * is_candidate
    shared_shingles = shingles[codes]

    # Unique shingles are the rarest and take up most of the prefix; keep only the remaining, shared part.
    prefix_lengths = (n_shared - min_overlap + 1) * is_candidate
    frequency_order = np.lexsort((doc_frequencies[codes], segment_ids(lengths)))
    prefix = shared_shingles[
        frequency_order[concat_ranges(lengths_to_offsets(lengths)[:-1], prefix_lengths)]
    ]

    digests = np.column_stack(
        [
            segment_sums(shared_shingles, lengths),
            segment_sums(splitmix64(shared_shingles), lengths),
            sizes.astype(np.uint64),
        ]
    )
    return {
        "n_shingles": sizes,
        "n_shared": n_shared,
        "digest": [
            digest.tobytes() if can_link else None
            for digest, can_link in zip(digests, is_candidate, strict=True)
        ],
        "prefix": to_list_array(prefix.view(np.int64), prefix_lengths),
        "shared": to_binary_array(
            shared_shingles.view(np.uint8), lengths * shared_shingles.itemsize
        ),
    }


def _assign_tiles(
    shingle_sets: DataFrame, slice_shingles: int, materialize: Materializer
) -> DataFrame:
    """Replicate each set to every tile it belongs to. A tile is a pair of slices from one neighbourhood."""
    weight_expr = f"greatest(n_shared, {_MIN_WEIGHT}) AS weight"
    postings = materialize(
        shingle_sets.selectExpr("node", weight_expr, "explode(prefix) AS shingle")
    )
    anchors = (
        postings.groupBy("shingle")
        .agg(*aliased_columns(anchor="min(node)", n="count(*)"))
        .filter("n > 1")
        .drop("n")
    )
    node_anchors = materialize(
        balanced_join(postings, anchors, ["shingle"])
        .groupBy("node", "weight")
        .agg(*aliased_columns(anchors="collect_set(anchor)"))
    )
    neighbours = node_anchors.selectExpr("*", "explode(anchors) AS anchor")
    slice_counts = neighbours.groupBy("anchor").agg(
        *aliased_columns(
            n_slices=f"least(ceil(sum(weight) / {slice_shingles}), count(*))"
        )
    )
    slice_assignments = balanced_join(neighbours, slice_counts, ["anchor"]).select(
        "node",
        "anchor",
        "n_slices",
        *aliased_columns(
            slice="pmod(xxhash64(node), n_slices)",
            earlier_anchors="filter(anchors, other -> other < anchor)",
        ),
    )
    return (
        slice_assignments.join(shingle_sets.drop("prefix", "n_shared"), "node")
        .selectExpr("*", "explode(sequence(0, n_slices - 1)) AS other_slice")
        .selectExpr(
            "*",
            "least(slice, other_slice) AS low_slice",
            "greatest(slice, other_slice) AS high_slice",
        )
    )


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """For each linked class in the tile, return the lowest-numbered reachable class and the linked document count."""
    nodes, sizes, copies, slices = (
        tile[name].to_numpy() for name in ("node", "n_shingles", "copies", "slice")
    )
    data, n_bytes = flat_bytes(tile["shared"])
    shingles = data.view(np.uint64)
    lengths = n_bytes // 8
    bitmaps = build_token_bitmaps(shingles, lengths)

    # Similar sets usually share their minimum hash, so sorting by it places them in the same subtrees.
    order = np.lexsort((sizes, shingles[lengths_to_offsets(lengths)[:-1]]))
    slice_ids = sorted({tile[name][0].as_py() for name in ("low_slice", "high_slice")})
    sides = [order[slices[order] == slice_id] for slice_id in slice_ids]
    leaves = [TreeLevel(bitmaps[side], sizes[side], sizes[side]) for side in sides]
    left, right = find_similar_pairs(leaves[0], leaves[-1], threshold)
    left, right = sides[0][left], sides[-1][right]

    # Deduplicate pairs that occur in several neighbourhoods by counting them only in the first.
    earlier_anchors = tile["earlier_anchors"].combine_chunks()
    anchor_bitmaps = build_token_bitmaps(
        splitmix64(earlier_anchors.flatten().to_numpy()),
        earlier_anchors.value_lengths().to_numpy(),
    )
    is_new = common_bits(anchor_bitmaps, anchor_bitmaps, left, right) == 0
    left, right = np.concatenate([left[is_new], right[is_new]]), np.concatenate(
        [right[is_new], left[is_new]]
    )

    n_partners = np.zeros(len(nodes), np.int64)
    np.add.at(n_partners, left, copies[right])
    roots = nodes.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
    return pa.table({"node": nodes, "root": roots, "n_partners": n_partners}).filter(
        n_partners > 0
    )


def _attach_class_links(
    members: DataFrame, classes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join each class's links back to its documents. Within a class, documents overlap only in the shared shingles."""
    component_ids = classes.groupBy("root").agg(
        *aliased_columns(smallest_id="min(first_id)")
    )
    classes_with_ids = balanced_join(classes, component_ids, ["root"])
    documents = members.select("key", "member", "n_shingles", "n_shared", "digest")
    documents_with_class = balanced_join(
        documents.filter("digest IS NOT NULL"), classes_with_ids, ["digest"]
    )
    has_intra_class_links = f"n_shared * {threshold.denominator} >= (2 * n_shingles - n_shared) * {threshold.numerator}"
    n_links_expr = f"coalesce(n_partners, 0) + if({has_intra_class_links}, coalesce(copies - 1, 0), 0)"
    return (
        documents_with_class.unionByName(
            documents.filter("digest IS NULL"), allowMissingColumns=True
        )
        .withColumn("n_links", expr(n_links_expr))
        .select(
            "key",
            "n_shingles",
            "n_links",
            *aliased_columns(
                component="if(n_links > 0, root, member)",
                component_id="if(n_links > 0, smallest_id, key.doc_id)",
            ),
        )
    )
