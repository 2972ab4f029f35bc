"""Exact corpus-wide statistics for every n-gram of every text.

Texts are stored in *blocks* of a few megabytes. Each block pre-aggregates its n-grams, an exchange merges the partial
aggregates across blocks, and each block receives the statistics for only the n-grams it contains. Blocks are
materialized, so a retried task sees the same n-grams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from revtide.frames import union_all
from revtide.llm.arrays import compress_array, batch_slices, decompress_array
from revtide.llm.exchange import ENTRY_SCHEMA, Exchange, decode_responses
from revtide.llm.tables import LARGE_ROW_WRITE_OPTIONS, Materializer
from revtide.llm.texts import PORTION_BYTES, to_list_array, estimate_row_bytes

_KEYS_PER_BUCKET = 2_500_000
# Bit width of both the block index within a partition and the row index within a block.
_BLOCK_NUMBER_BITS = 20


class TextBlock(NamedTuple):
    """An in-memory block of texts: ``rows`` holds the non-text columns and ``arrays`` holds the encoded texts."""

    block_id: int
    rows: pa.RecordBatch
    arrays: list[np.ndarray]

    def row_numbers(self) -> np.ndarray:
        """Return an ID for each row that is unique across all blocks."""
        return (self.block_id << _BLOCK_NUMBER_BITS) + np.arange(self.rows.num_rows)


@dataclass(frozen=True)
class BlockTable:
    """A materialized ``table`` of ``n_blocks`` blocks containing ``n_bytes`` of text in total."""

    table: DataFrame
    n_blocks: int
    n_bytes: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        encode: Callable[[pa.Array], Sequence[np.ndarray]],
        materializer: Materializer,
    ) -> BlockTable:
        """Materialize ``df`` as blocks, replacing its ``text`` column with the arrays returned by ``encode``."""
        schema = StructType.fromDDL(
            "block_id bigint, n_bytes bigint, arrays array<binary>"
        )
        schema.add("rows", ArrayType(df.drop("text").schema.toNullable()))

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_id, batch in enumerate(
                _rebatch(batches), TaskContext.get().partitionId() << _BLOCK_NUMBER_BITS
            ):
                yield pa.record_batch(
                    {
                        "block_id": [block_id],
                        "n_bytes": [estimate_row_bytes(batch["text"]).sum()],
                        "arrays": [
                            [compress_array(values) for values in encode(batch["text"])]
                        ],
                        "rows": to_list_array(
                            batch.drop_columns("text").to_struct_array(),
                            np.array([len(batch)]),
                        ),
                    }
                )

        table = materializer(
            df.mapInArrow(to_blocks, schema), **LARGE_ROW_WRITE_OPTIONS
        )
        return cls(
            table, *table.selectExpr("count(*)", "coalesce(sum(n_bytes), 0)").first()
        )

    def totals(
        self,
        get_entries: Callable[[TextBlock], Sequence[np.ndarray]],
        reducers: Sequence[np.ufunc],
        bytes_per_key: float,
        materializer: Materializer,
    ) -> DataFrame:
        """Aggregate values by key across all blocks, for use with :meth:`map`.

        ``get_entries`` returns a block's distinct hashes in ascending order, followed by one value array per reducer.
        ``bytes_per_key`` is an estimate used only to size the tasks. Returns the output of ``Exchange.answer``.
        """
        n_buckets = self.n_tasks(bytes_per_key * _KEYS_PER_BUCKET)
        exchange = Exchange(
            reducers, self.n_blocks.bit_length(), (n_buckets - 1).bit_length()
        )

        def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in range(len(batch)):
                    block = _read_block(batch, index)
                    yield exchange.send(block.block_id, get_entries(block))

        return exchange.answer(
            self.table.mapInArrow(emit_entries, ENTRY_SCHEMA), materializer
        )

    def map(
        self,
        func: Callable[..., Mapping[str, object]],
        output_schema: StructType | str,
        *totals: DataFrame,
    ) -> DataFrame:
        """Apply ``func(block, *totals)`` to every block. Totals are passed as arrays aligned with the block's keys."""
        schema = (
            StructType.fromDDL(output_schema)
            if isinstance(output_schema, str)
            else output_schema.toNullable()
        )
        arrow_schema = to_arrow_schema(schema)
        n_totals = len(totals)

        def process_block(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            block_totals = (
                decode_responses(responses.filter(responses["part"].to_numpy() == part))
                for part in range(n_totals)
            )
            return pa.table(
                dict(func(_read_block(blocks, 0), *block_totals)), arrow_schema
            )

        responses = union_all(
            *(df.withColumn("part", lit(part)) for part, df in enumerate(totals))
        )
        return (
            self.table.groupBy("block_id")
            .cogroup(responses.groupBy("sender"))
            .applyInArrow(process_block, schema)
        )

    def n_tasks(self, bytes_per_task: float) -> int:
        """Return the number of tasks needed at ``bytes_per_task`` of text each, with a minimum of one per core."""
        return max(
            self.table.sparkSession.sparkContext.defaultParallelism,
            int(self.n_bytes / bytes_per_task) + 1,
        )


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about :data:`PORTION_BYTES` of text."""
    remainder = None
    for batch in batches:
        if len(batch):
            pending = (
                batch if remainder is None else pa.concat_batches([remainder, batch])
            )
            *full_slices, last_slice = batch_slices(
                estimate_row_bytes(pending["text"]), PORTION_BYTES
            )
            yield from (pending[batch_slice] for batch_slice in full_slices)
            remainder = pending[last_slice]
    if remainder is not None:
        yield remainder


def _read_block(blocks: pa.RecordBatch | pa.Table, index: int) -> TextBlock:
    rows = pa.RecordBatch.from_struct_array(blocks["rows"][index].values)
    arrays = [decompress_array(values.as_py()) for values in blocks["arrays"][index]]
    return TextBlock(blocks["block_id"][index].as_py(), rows, arrays)
