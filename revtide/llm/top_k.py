"""Exact top-k search by inner product with the three-phase uniform threshold algorithm (Cao and Wang, 2004).

The vector components are split round-robin into ``m`` parts, so a score is the sum of ``m`` local scores, and each
candidate block holds ``m`` local lists per query.

1. Every list emits its top entries. The k-th highest score among those candidates is a safe lower bound, the *cutoff*.
2. The cutoff is sent to all blocks. A candidate that reaches it scores at least ``cutoff / m`` in some list, so the
   lists emit only those entries. Their sums raise the cutoff and give an upper bound on each candidate's score.
3. The blocks compute exact scores for the candidates that are still unresolved.

Each phase pairs every query block with every candidate block, so neither side has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revtide.functions.columns import aliased_columns
from revtide.llm.arrays import segment_ids, batch_slices, concat_ranges
from revtide.llm.tables import keep, workspace

N_PARTS = 2
# A task holds one tile's entries in memory, typically a few percent of its query-candidate pairs.
BLOCK_VECTORS = 8192

_SCORES_PER_BATCH = 2**20
# While the product of two vectors' norms is below this, summing a few of their scores cannot overflow a long.
_MAX_SCORE = 2.0**60
_MISSING_SCORE = -(2**61)
_ENTRY_SCHEMA = "query bigint, block int, candidate bigint, vec_id bigint, score bigint"

_ScoreBatches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def quantise_vector(vector: str, scale: int = 256) -> Column:
    """Quantise a float vector to the integers ``floor(scale * x)``. Null or non-finite components become null."""
    return expr(
        f"transform({vector}, x -> if(abs(double(x)) < double('inf'), floor({scale} * double(x)), NULL))"
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_parts: int = N_PARTS,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches
    rows with its own id. Ties are broken by the smaller id. If there are fewer than ``k`` candidates, all are returned.

    Rows with a null id, vector or vector component are dropped. Pairs whose Euclidean norms multiply to 2^60 or more
    are excluded because their score might overflow. Shorter vectors are zero-padded. Duplicate rows are treated as
    separate queries and candidates. ``n_parts`` and ``block_vectors`` do not affect the result.
    """
    if min(k, n_parts, block_vectors) < 1:
        raise ValueError("k, n_parts and block_vectors must be positive")
    with workspace(queries.sparkSession, "top-k") as materialize:
        # Identical vectors tie, so only their first k ids can be returned. Keep one more in case one is the query's own.
        duplicate_rank = (
            "dense_rank() OVER (PARTITION BY vector ORDER BY vec_id) AS copy"
        )
        eligible = (
            _filter_valid_vectors(candidates)
            .selectExpr("*", duplicate_rank)
            .where(f"copy <= {k + 1}")
            .drop("copy")
        )
        indexed_candidates = materialize(
            eligible.withColumn("candidate", monotonically_increasing_id())
        )
        indexed_queries = materialize(
            _filter_valid_vectors(queries).withColumn(
                "query", monotonically_increasing_id()
            )
        )
        grid = _TileGrid.of(
            indexed_candidates, indexed_queries.count(), block_vectors, n_parts
        )

        local_top = grid.search(
            grid.everywhere(indexed_queries), partial(_local_top_k, k)
        )
        cutoffs = (
            _top_k_per_query(local_top, k)
            .where(f"rank = {k}")
            .selectExpr("query", "score AS cutoff", "vec_id AS last_id")
        )
        with_cutoffs = materialize(
            indexed_queries.join(cutoffs, "query", "left").fillna(
                {"cutoff": _MISSING_SCORE, "last_id": 0}
            )
        )

        entries = grid.search(grid.everywhere(with_cutoffs), _entries_above_threshold)
        partial_sums = materialize(
            entries.groupBy("query", "block", "candidate", "vec_id").agg(
                *aliased_columns(score="sum(score)", n_lists="count(*)")
            )
        )
        fully_scored = materialize(
            _top_k_per_query(
                partial_sums.where(f"n_lists = {n_parts}").drop("n_lists"), k
            )
        )

        resolved = grid.search(
            _find_unresolved_candidates(
                partial_sums, fully_scored, with_cutoffs, k, n_parts
            ),
            _exact_scores,
        )
        top_matches = _top_k_per_query(
            fully_scored.drop("rank").unionByName(resolved), k
        )
        with_query_ids = top_matches.join(
            indexed_queries.selectExpr("query", "vec_id AS query_id"), "query"
        )
        return keep(
            with_query_ids.select("query_id", "rank", "vec_id", "score"), "top-k"
        )


class _Tile:
    """One query block and one candidate block, processed within a task. Candidates are sorted by id."""

    def __init__(self, queries: pa.Table, candidates: pa.Table, n_parts: int) -> None:
        self.queries = queries
        self.candidates = candidates.sort_by("vec_id")
        self.n_parts = n_parts
        self.ids = self.candidates["vec_id"].to_numpy()
        vector_columns = [table["vector"] for table in (self.queries, self.candidates)]
        width = max(
            pc.max(pc.list_value_length(vectors)).as_py() for vectors in vector_columns
        )
        self.asking, self.offered = (
            _to_matrix(vectors, width) for vectors in vector_columns
        )

    def local_scores(self) -> Iterator[tuple[slice, list[np.ndarray], np.ndarray]]:
        """Yield the row slice, the local score lists and a mask of eligible candidates for each batch of queries."""
        # Multiplying doubles is much faster than multiplying integers, and is exact while all sums stay below 2^53.
        query_norms, candidate_norms = (
            np.linalg.norm(vectors, axis=1) for vectors in (self.asking, self.offered)
        )
        dtype = (
            np.float64
            if query_norms.max() * candidate_norms.max() < 2**52
            else np.int64
        )
        norm_limits = _MAX_SCORE / np.maximum(query_norms, 1)
        parts = [slice(part, None, self.n_parts) for part in range(self.n_parts)]
        candidate_parts = [self.offered[:, part].astype(dtype).T for part in parts]
        query_ids = self.queries["vec_id"].to_numpy()
        for rows in batch_slices(
            np.full(len(query_ids), len(self.ids)), _SCORES_PER_BATCH
        ):
            score_lists = [
                self.asking[rows, part].astype(dtype) @ matrix
                for part, matrix in zip(parts, candidate_parts, strict=True)
            ]
            is_eligible = (query_ids[rows, None] != self.ids) & (
                candidate_norms < norm_limits[rows, None]
            )
            yield rows, [scores.astype(np.int64) for scores in score_lists], is_eligible


@dataclass(frozen=True)
class _TileGrid:
    """Candidates hash-partitioned into blocks and replicated for each query block."""

    candidates: DataFrame
    n_blocks: int
    n_query_blocks: int
    n_parts: int

    @classmethod
    def of(
        cls, candidates: DataFrame, n_queries: int, block_vectors: int, n_parts: int
    ) -> _TileGrid:
        n_query_blocks = n_queries // block_vectors + 1
        parallelism = candidates.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(
            candidates.count() // block_vectors + 1, parallelism // n_query_blocks
        )
        block_expr = f"int(pmod(xxhash64(candidate), {n_blocks})) AS block"
        replicated = candidates.selectExpr(
            "*",
            block_expr,
            f"explode(sequence(0, {n_query_blocks - 1})) AS query_block",
        )
        return cls(replicated, n_blocks, n_query_blocks, n_parts)

    def everywhere(self, queries: DataFrame) -> DataFrame:
        """Replicate each query to every candidate block."""
        return queries.selectExpr(
            "*", f"explode(sequence(0, {self.n_blocks - 1})) AS block"
        )

    def search(
        self, queries: DataFrame, phase: Callable[[_Tile], _ScoreBatches]
    ) -> DataFrame:
        """Run ``phase`` on every tile and convert the row indices, column indices and scores it yields to entries."""
        schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))
        n_parts = self.n_parts

        def search_tile(
            query_table: pa.Table, candidate_table: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            tile = _Tile(query_table, candidate_table, n_parts)
            for rows, columns, scores in phase(tile):
                candidate_keys = (
                    tile.candidates[name].to_numpy()[columns]
                    for name in ("block", "candidate", "vec_id")
                )
                yield pa.record_batch(
                    [query_table["query"].to_numpy()[rows], *candidate_keys, scores],
                    schema=schema,
                )

        def search_if_nonempty(
            query_table: pa.Table, candidate_table: pa.Table
        ) -> pa.Table:
            return pa.Table.from_batches(
                (
                    search_tile(query_table, candidate_table)
                    if len(query_table) and len(candidate_table)
                    else []
                ),
                schema,
            )

        partitioned = queries.selectExpr(
            "*", f"int(pmod(xxhash64(query), {self.n_query_blocks})) AS query_block"
        )
        tiles = partitioned.groupBy("query_block", "block").cogroup(
            self.candidates.groupBy("query_block", "block")
        )
        return tiles.applyInArrow(search_if_nonempty, _ENTRY_SCHEMA)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    return typed.where(f"vec_id IS NOT NULL AND sqrt({squared_norm}) < {_MAX_SCORE}D")


def _top_k_per_query(entries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` entries per query. Spark applies the limit within each task before the shuffle."""
    rank = "row_number() OVER (PARTITION BY query ORDER BY score DESC, vec_id) AS rank"
    return entries.selectExpr("*", rank).where(f"rank <= {k}")


def _find_unresolved_candidates(
    partial_sums: DataFrame,
    fully_scored: DataFrame,
    queries: DataFrame,
    k: int,
    n_parts: int,
) -> DataFrame:
    """Return one row per query and block, listing the partially scored candidates that may still reach the cutoff."""
    raised_cutoffs = fully_scored.where(f"rank = {k}").selectExpr(
        "query", "score AS raised_cutoff"
    )
    cutoffs = queries.select("query", "cutoff").join(raised_cutoffs, "query", "left")
    # Any local score pruned for a top-k candidate is at most floor(cutoff / m), and DIV never rounds below that.
    upper_bound = f"score + ({n_parts} - n_lists) * (cutoff DIV {n_parts})"
    partially_scored = partial_sums.where(f"n_lists < {n_parts}").join(cutoffs, "query")
    unresolved = partially_scored.where(
        f"{upper_bound} >= greatest(cutoff, raised_cutoff)"
    )
    return (
        unresolved.groupBy("query", "block")
        .agg(*aliased_columns(wanted="collect_list(candidate)"))
        .join(queries, "query")
    )


def _local_top_k(k: int, tile: _Tile) -> _ScoreBatches:
    """Phase 1: yield the candidates in the top ``k`` of any local list, with their full scores."""
    for rows, score_lists, is_eligible in tile.local_scores():
        in_top_k = np.zeros(is_eligible.shape, bool)
        for scores in score_lists:
            remaining = np.where(is_eligible, scores, _MISSING_SCORE)
            for _ in range(min(k, len(tile.ids))):
                best = np.arange(len(remaining)), remaining.argmax(axis=1)
                in_top_k[best], remaining[best] = True, _MISSING_SCORE
        indices = np.nonzero(in_top_k & is_eligible)
        yield rows.start + indices[0], indices[1], sum(
            scores[indices] for scores in score_lists
        )


def _entries_above_threshold(tile: _Tile) -> _ScoreBatches:
    """Phase 2: yield entries of at least ``cutoff / m``. A candidate that would lose a tie must exceed the cutoff.

    Each list also prunes entries that would miss the cutoff even with the maximum scores of all other lists. This
    removes nearly all entries in a dense cluster, where one list may contribute more than its share of every score.
    """
    cutoffs, last_ids = (
        tile.queries[name].to_numpy()[:, None] for name in ("cutoff", "last_id")
    )
    for rows, score_lists, is_eligible in tile.local_scores():
        required = cutoffs[rows] + (tile.ids > last_ids[rows])
        thresholds = -(-required // tile.n_parts)
        max_scores = [
            scores.max(axis=1, keepdims=True, where=is_eligible, initial=scores.min())
            for scores in score_lists
        ]
        for scores, max_score in zip(score_lists, max_scores, strict=True):
            indices = np.nonzero(
                (
                    scores
                    >= np.maximum(thresholds, required - (sum(max_scores) - max_score))
                )
                & is_eligible
            )
            yield rows.start + indices[0], indices[1], scores[indices]


def _exact_scores(tile: _Tile) -> _ScoreBatches:
    """Phase 3: yield the full scores of the candidates in each query's ``wanted`` column."""
    unresolved = tile.queries["wanted"]
    candidate_keys = tile.candidates["candidate"].combine_chunks()
    rows = segment_ids(pc.list_value_length(unresolved).to_numpy())
    columns = pc.index_in(pc.list_flatten(unresolved), candidate_keys).to_numpy()
    for pairs in batch_slices(
        np.full(len(rows), tile.asking.shape[1]), _SCORES_PER_BATCH
    ):
        yield rows[pairs], columns[pairs], np.einsum(
            "ij,ij->i", tile.asking[rows[pairs]], tile.offered[columns[pairs]]
        )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[segment_ids(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
