"""Aggregate values by hash key across senders and return the totals to each, without one Spark row per key.

Each sender partitions its sorted keys into hash ranges (*buckets*) and sends each range as one packed row. A single
task aggregates a bucket and responds to every row with the totals for its keys. Even a hot key costs only one entry
per sender, and nothing is broadcast or collected.

The numbers of senders and buckets both grow with the data, so the packed rows would keep shrinking. Above a fixed
number of senders, groups of senders therefore share *relays*, which pre-aggregate coarse buckets, forward them as
finer ones, and route the responses back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from revtide.llm.arrays import (
    HashGroups,
    group_hashes,
    lengths_to_offsets,
    compress_array,
    decompress_array,
)
from revtide.llm.tables import LARGE_ROW_WRITE_OPTIONS, Materializer

ENTRY_SCHEMA = "sender bigint, bucket int, arrays array<binary>"

_RESPONSE_SCHEMA = f"{ENTRY_SCHEMA}, n_keys bigint, total bigint"
# Limit each task's fan-in to about 2^14 senders.
_FAN_IN_BITS = 14
_MAX_TASKS = 2**17


@dataclass(frozen=True)
class Exchange:
    """Aggregates values from up to ``2^sender_bits`` senders with ``operations``, in ``2^bucket_bits`` buckets."""

    operations: Sequence[np.ufunc]
    sender_bits: int
    bucket_bits: int

    def send(self, sender: int, entries: Sequence[np.ndarray]) -> pa.RecordBatch:
        """Pack ``entries`` (sorted distinct hashes, then one array per operation) into :data:`ENTRY_SCHEMA` rows."""
        shift = np.uint64(64 - self._sent_bits)
        # A sender with no keys emits an empty row so that it still gets a response.
        buckets, sizes = (
            np.unique_counts(entries[0] >> shift)
            if len(entries[0])
            else ([0], np.zeros(1, int))
        )
        offsets = lengths_to_offsets(sizes)
        return pa.record_batch(
            {
                "sender": np.full(len(buckets), sender),
                "bucket": np.array(buckets, np.int32),
                "arrays": [
                    [
                        compress_array(values[offsets[i] : offsets[i + 1]])
                        for values in entries
                    ]
                    for i in range(len(buckets))
                ],
            }
        )

    def answer(self, requests: DataFrame, materialize: Materializer) -> DataFrame:
        """Compute and materialize one response per row of ``requests``; see :func:`decode_responses`.

        Summed over all responses, ``total`` is the sum of the first operation's values, and ``n_keys`` is the number
        of keys whose first total is non-zero.
        """
        if not self._relay_bits:
            buckets = numbered_groups(requests, "bucket", 2**self.bucket_bits)
            return materialize(
                buckets.applyInArrow(
                    lambda rows: self._answer_bucket(rows), _RESPONSE_SCHEMA
                ),
                **LARGE_ROW_WRITE_OPTIONS,
            )

        relay_exchange = replace(self, sender_bits=self._relay_bits)

        def forward_requests(rows: pa.Table) -> pa.Table:
            groups, _ = _group_keys(rows)
            return pa.table(
                relay_exchange.send(
                    rows["relay"][0].as_py(),
                    [groups.keys, *self._combine(rows, groups)],
                )
            )

        def route_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
            n_keys, total = (
                responses[name].to_numpy().sum() for name in ("n_keys", "total")
            )
            return _build_responses(
                rows, *_group_keys(rows), decode_responses(responses), n_keys, total
            )

        relays = requests.selectExpr(
            "*", f"pmod(xxhash64(sender), {2**self._relay_bits}) AS relay"
        )
        relays = relays.groupBy("relay", "bucket")
        relay_responses = relay_exchange.answer(
            relays.applyInArrow(forward_requests, ENTRY_SCHEMA), materialize
        )
        relay_responses = relay_responses.selectExpr(
            "*",
            f"shiftright(bucket, {relay_exchange._sent_bits - self._sent_bits}) AS wide_bucket",
        )
        sender_responses = relays.cogroup(
            relay_responses.groupBy("sender", "wide_bucket")
        ).applyInArrow(route_responses, _RESPONSE_SCHEMA)
        return materialize(sender_responses, **LARGE_ROW_WRITE_OPTIONS)

    @property
    def _relay_bits(self) -> int:
        return max(self.sender_bits - _FAN_IN_BITS, 0)

    @property
    def _sent_bits(self) -> int:
        return max(self.bucket_bits - self._relay_bits, 0)

    def _combine(self, rows: pa.Table, groups: HashGroups) -> list[np.ndarray]:
        return [
            groups.reduce(
                operation,
                np.concatenate(_decompress_arrays(rows, index), dtype=np.int64),
            )
            for index, operation in enumerate(self.operations, 1)
        ]

    def _answer_bucket(self, rows: pa.Table) -> pa.Table:
        groups, sizes = _group_keys(rows)
        totals = self._combine(rows, groups)
        return _build_responses(
            rows, groups, sizes, totals, np.count_nonzero(totals[0]), totals[0].sum()
        )


def decode_responses(responses: pa.Table) -> list[np.ndarray]:
    """Decode all responses to one sender into one array of totals per operation, in the sender's key order."""
    sorted_responses = responses.sort_by("bucket")
    return [
        np.concatenate(_decompress_arrays(sorted_responses, index))
        for index in range(len(responses["arrays"][0]))
    ]


def numbered_groups(rows: DataFrame, column: str, n_groups: int) -> GroupedData:
    """Group by an integer id below ``n_groups``. Partitions by id, as hashing so few groups would cause skew."""
    return rows.repartitionById(min(n_groups, _MAX_TASKS), column).groupBy(column)


def _decompress_arrays(rows: pa.Table, index: int) -> list[np.ndarray]:
    return [decompress_array(arrays[index].as_py()) for arrays in rows["arrays"]]


def _group_keys(rows: pa.Table) -> tuple[HashGroups, np.ndarray]:
    """Return the grouped keys of all rows and the number of keys in each row."""
    keys = _decompress_arrays(rows, 0)
    return group_hashes(np.concatenate(keys)), np.array(
        [len(row_keys) for row_keys in keys]
    )


def _build_responses(
    rows: pa.Table,
    groups: HashGroups,
    sizes: np.ndarray,
    totals: Sequence[np.ndarray],
    n_keys: int,
    total: int,
) -> pa.Table:
    codes_per_row = np.split(groups.codes(), lengths_to_offsets(sizes)[1:-1])
    is_first = np.arange(len(codes_per_row)) == 0
    return pa.table(
        {
            "sender": rows["sender"],
            "bucket": rows["bucket"],
            "arrays": [
                [compress_array(values[codes]) for values in totals]
                for codes in codes_per_row
            ],
            "n_keys": is_first * n_keys,
            "total": is_first * total,
        }
    )
