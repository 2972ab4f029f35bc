"""Split CSV files into records in parallel, even when quoted fields contain line breaks.

Spark reads a multiline CSV file in a single task, because a line break may or may not be a record boundary. This
module instead reads every file, regardless of size, as lines grouped into *slices* (input splits). The first pass
computes each slice's final quote state for both possible initial states: inside or outside a quoted field. Chaining
these results gives each slice's actual initial state, so the second pass can assemble records within each partition.
Only records that cross a slice boundary are shuffled.

The grammar follows RFC 4180 with the usual relaxations: a quote only opens a quoted field as its first character and
is a literal elsewhere, records end in LF or CRLF, and blank lines between records are skipped.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from revtide.errors import InputError
from revtide.functions.columns import aliased_columns

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTED_PATTERN = r'(?:[^"]|"")*'
_UNQUOTED_PATTERN = r'(?:[^",][^,]*)?'
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_PATTERN}")?{_UNQUOTED_PATTERN},)*"{_QUOTED_PATTERN}'
)
# Match a line that ends inside a quoted field. The first pattern assumes it starts outside quotes, the second inside.
_UNCLOSED_LINE_PATTERNS = (
    rf"^{_UNCLOSED_QUOTE_PATTERN}$",
    rf'^{_QUOTED_PATTERN}(?:"{_UNQUOTED_PATTERN},{_UNCLOSED_QUOTE_PATTERN})?$',
)
_SLICE_METADATA_SCHEMA = (
    "slice string, ends_open array<boolean>, opens_with_header boolean"
)


@dataclass(frozen=True)
class CsvRecords:
    """The ``lines`` of validated CSV files, with their shared ``header`` line and the first-pass slice metadata.

    ``header_slices`` is the set of slices that contain a file's header. ``continued`` maps each slice that starts
    inside a quoted field to the preceding slice.
    """

    lines: DataFrame
    header: str
    header_slices: frozenset[str]
    continued: dict[str, str]

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> CsvRecords:
        """Run the first pass over a file, or a folder of part files with the same header. Collects one row per slice."""
        lines_df = read_lines(spark, path)
        first_line = lines_df.filter(r"line NOT IN (X'', X'0D')").first()
        if first_line is None:
            raise InputError(f"input {path} has no header")
        header = bytes(first_line.line).removesuffix(b"\r")

        header_slices, continued = set(), {}
        slice_metadata = sorted(
            lines_df.mapInArrow(
                partial(_scan_slice_metadata, header), _SLICE_METADATA_SCHEMA
            ).collect()
        )
        for file_path, slices in groupby(
            slice_metadata, lambda row: row.slice.rpartition("@")[0]
        ):
            in_quotes = False
            has_header = False
            previous_slice_id = None
            for slice_id, ends_in_quotes, starts_with_header in slices:
                if not has_header and starts_with_header is not None:
                    if not starts_with_header:
                        raise InputError(
                            f"input {file_path} has another header than the other parts"
                        )
                    has_header = True
                    header_slices.add(slice_id)
                if in_quotes:
                    continued[slice_id] = previous_slice_id
                in_quotes = ends_in_quotes[in_quotes]
                previous_slice_id = slice_id
            if in_quotes:
                raise InputError(f"input {file_path} ends inside a quoted field")
        return cls(
            lines_df,
            header.decode(errors="replace"),
            frozenset(header_slices),
            continued,
        )

    def read(self) -> DataFrame:
        """Return the raw text of each ``record``, excluding headers and trailing line endings."""
        continued = frozenset(self.continued)
        records_df = self.lines.mapInArrow(
            partial(_extract_complete_records, self.header_slices, continued),
            "record binary",
        )
        if continued:
            records_df = records_df.union(self._crossing_records())
        return records_df.selectExpr("string(record) AS record")

    def _crossing_records(self) -> DataFrame:
        """Reassemble records that cross slice boundaries. Each slice contributes at most two fragments."""
        boundary_slices_df = self.lines.filter(
            col("slice").isin(*self.continued, *self.continued.values())
        )
        fragment_schema = "slice string, begins_record boolean, piece binary"
        fragments_df = boundary_slices_df.mapInArrow(
            partial(_extract_record_fragments, frozenset(self.continued)),
            fragment_schema,
        )
        record_number_expr = "count_if(begins_record) OVER (PARTITION BY file ORDER BY slice, begins_record) AS number"
        concat_expr = r"array_join(sort_array(collect_list(struct(slice, string(piece) AS piece))).piece, '\n')"
        return (
            fragments_df.selectExpr(
                "*", "regexp_replace(slice, '@[0-9]+$', '') AS file"
            )
            .selectExpr("*", record_number_expr)
            .groupBy("file", "number")
            .agg(
                *aliased_columns(
                    record=rf"binary(regexp_replace({concat_expr}, r'\r\z', ''))"
                )
            )
            .select("record")
        )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` as bytes along with its ``slice`` ID. IDs sort in file order, and only LF ends a line."""
    slice_id_expr = (
        "_metadata.file_path || '@' || lpad(_metadata.file_block_start, 16, '0')"
    )
    return spark.read.text(path, lineSep="\n").select(
        *aliased_columns(slice=slice_id_expr, line="binary(value)")
    )


def _iter_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[pa.Array]]]:
    """Group a partition's lines by slice, yielding each slice ID with an iterator over chunks of its lines."""

    def iter_chunks() -> Iterator[tuple[str, pa.Array]]:
        for batch in batches:
            for start, end in pairwise(
                [0, *pc.run_end_encode(batch["slice"]).run_ends.to_pylist()]
            ):
                yield batch["slice"][start].as_py(), batch["line"][start:end]

    return (
        (slice_id, map(itemgetter(1), chunks))
        for slice_id, chunks in groupby(iter_chunks(), itemgetter(0))
    )


def _compute_quote_states(lines: pa.Array) -> np.ndarray:
    """Whether each line ends inside a quoted field: in row 0 if the first began outside of one, in row 1 if inside."""
    from_outside, from_inside = (
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in _UNCLOSED_LINE_PATTERNS
    )
    # Each line either resets the quote state to a fixed value, preserves it, or toggles it.
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset_index = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset_index >= 0,
            (from_outside ^ toggle_parity)[last_reset_index],
            [[False], [True]],
        )
        ^ toggle_parity
    )


def _drop_blank_records(records: pa.Array) -> pa.Array:
    """Strip a trailing carriage return from each record and drop the empty ones."""
    stripped = pc.if_else(
        pc.ends_with(records, "\r"), pc.binary_slice(records, 0, -1), records
    )
    return stripped.filter(pc.not_equal(stripped, b""))


def _scan_slice_metadata(
    header: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for slice_id, chunks in _iter_slices(batches):
        ends_in_quotes, starts_with_header = [False, True], None
        for lines in chunks:
            if starts_with_header is None and len(
                non_blank_lines := _drop_blank_records(lines)
            ):
                starts_with_header = non_blank_lines[0].as_py() == header
            final_states = _compute_quote_states(lines)[:, -1].tolist()
            ends_in_quotes = [final_states[in_quotes] for in_quotes in ends_in_quotes]
        header_flag = pa.array([starts_with_header], pa.bool_())
        yield pa.record_batch(
            {
                "slice": [slice_id],
                "ends_open": [ends_in_quotes],
                "opens_with_header": header_flag,
            }
        )


def _assemble_records(
    chunks: Iterator[pa.Array], in_quotes: bool
) -> Iterator[tuple[str, pa.Array]]:
    """Yield a slice's ``whole`` records, plus the ``end`` and ``beginning`` fragments of records that span slices."""
    is_continuation, buffer = in_quotes, []
    for lines in chunks:
        quote_states = _compute_quote_states(lines)[int(in_quotes)]
        in_quotes = quote_states[-1]
        end_offsets = np.flatnonzero(~quote_states) + 1 + sum(map(len, buffer))
        buffer.append(lines)
        if len(end_offsets):
            buffered_lines = pa.concat_arrays(buffer)
            records = pc.binary_join(
                pa.ListArray.from_arrays(np.append(0, end_offsets), buffered_lines),
                b"\n",
            )
            if is_continuation:
                yield "end", records[:1]
            yield "whole", records[int(is_continuation) :]
            is_continuation = False
            buffer = [buffered_lines[end_offsets[-1] :]]
    if in_quotes:
        yield "end" if is_continuation else "beginning", pa.array(
            [b"\n".join(pa.concat_arrays(buffer).to_pylist())]
        )


def _extract_complete_records(
    header_slices: frozenset[str],
    continued: frozenset[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for slice_id, chunks in _iter_slices(batches):
        skip_header = slice_id in header_slices
        for kind, records in _assemble_records(chunks, slice_id in continued):
            if kind == "whole" and len(
                non_blank_records := _drop_blank_records(records)
            ):
                yield pa.record_batch({"record": non_blank_records[int(skip_header) :]})
                skip_header = False


def _extract_record_fragments(
    continued: frozenset[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for slice_id, chunks in _iter_slices(batches):
        for kind, fragment in _assemble_records(chunks, slice_id in continued):
            if kind != "whole":
                yield pa.record_batch(
                    {
                        "slice": [slice_id],
                        "begins_record": [kind == "beginning"],
                        "piece": fragment,
                    }
                )
