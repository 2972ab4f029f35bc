"""Read and write deduplicated WARC 1.1 archives, storing each payload once and its duplicates as revisit records.

Only headers are shuffled to find duplicates. A payload goes directly from the scan to an archive unless a bitmap
filter flags it as a possible revisit. I/O uses Spark's own writer and reader, so any file system is supported and a
retried task leaves no partially written archive.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    octet_length,
    regexp_replace,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revtide.frames import union_all
from revtide.functions.columns import column_mapping, aliased_columns
from revtide.joins import balanced_join, anti_join_keys
from revtide.llm.tables import keep, workspace, scoped_write_conf
from revtide.llm.texts import PORTION_BYTES
from revtide.sources import storage

MIN_REVISIT_BYTES = 100

_BLANK_LINE = "\r\n\r\n"
_GZIP_LEVEL = 4
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    + _BLANK_LINE
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = """
    archive string, record_id string, record_type string, page_id string, url string, date string,
    declared_digest string, refers_to_record string, payload binary
"""
# Maps record columns to the WARC header fields they are read from.
_WARC_HEADER_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "page_id": "Page-ID",
    "url": "WARC-Target-URI",
    "date": "WARC-Date",
    "declared_digest": "WARC-Payload-Digest",
    "refers_to_record": "WARC-Refers-To",
}


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: datetime | None = None,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``output_dir``, which must not exist.

    The payload is ``html``, UTF-8 encoded if it is a string. Among identical payloads of at least ``min_revisit_bytes``,
    the one with the smallest ``page_id`` is written as a response and the rest as revisits with no payload. All headers
    are generated, using ``date`` (default: now) and record ids derived from the content. Archives are named
    ``*.warc.gz``, and each record is a separate gzip member so that indexing and replay tools can seek to it.

    A null ``html`` becomes an empty payload, and the header field for a null ``url`` or ``page_id`` is omitted. Control
    characters and spaces in a ``url`` are written as ``%20``. Null ids sort last, and ``url`` breaks ties between equal
    ids. Exact duplicate rows produce identical records of the same type. Other columns are ignored.
    """
    spark = pages.sparkSession
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = _build_captures(pages)
    with workspace(spark, "warc") as materialize:
        headers = materialize(
            captures.drop("payload").where(col("payload_bytes") >= min_revisit_bytes)
        )
        first_capture = "min(struct(page_id IS NULL, page_id, url, record_id))"
        originals = (
            headers.groupBy("payload_digest")
            .agg(*aliased_columns(original=first_capture, n="count(*)"))
            .where("n > 1")
            .drop("n")
        )
        revisits = materialize(
            balanced_join(headers, originals, ["payload_digest"]).where(
                "record_id <> original.record_id"
            )
        )
        records = union_all(anti_join_keys(captures, revisits, "record_id"), revisits)
        members = records.select(
            arrow_udf(_to_gzip_members, "binary")(
                _format_record(timestamp).cast("binary")
            ).cast("string")
        )
        with scoped_write_conf(spark):
            members.write.text(output_dir, compression="none", lineSep="\0")
    for part_file in storage.find(spark, f"{output_dir}/part-*.txt"):
        storage.rename(spark, part_file, part_file.removesuffix(".txt") + ".warc.gz")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all ``*.warc.gz`` and ``*.warc`` files at ``path``, with the main header fields as strings.

    ``payload`` is the record's content block without any HTTP header. Records are delimited by ``Content-Length``, so a
    payload may contain arbitrary bytes. A truncated or malformed archive fails the job. Compressed archives of any size
    are streamed through their task, while uncompressed archives are loaded whole.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        for record, size in _parse_archives(batches):
            records.append(record)
            if (n_bytes := n_bytes + size) >= PORTION_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    compressed = spark.read.text(path, lineSep=_BLANK_LINE, pathGlobFilter="*.warc.gz")
    uncompressed = spark.read.text(path, wholetext=True, pathGlobFilter="*.warc")
    chunk_columns = aliased_columns(
        archive="_metadata.file_path", piece="binary(value)"
    )
    return (
        compressed.select(*chunk_columns)
        .union(uncompressed.select(*chunk_columns))
        .mapInArrow(parse_batches, _RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Return the responses and revisits in ``records``, resolving each revisit to its original payload.

    The columns are ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest`` (hex SHA-256 of the
    bytes read), ``refers_to`` (the ``page_id`` of a revisit's original) and, if ``with_payloads`` is set, ``payload``.
    Revisits are joined to responses on the declared payload digest; if several match, the smallest id is used.
    Unmatched revisits are kept, with nulls.
    """
    payload_columns = ["payload_bytes", "payload_digest", *["payload"] * with_payloads]
    with_metadata = records.where("record_type IN ('response', 'revisit')").withColumns(
        column_mapping(
            page_id="try_cast(page_id AS bigint)", **_payload_metadata("payload")
        )
    )
    captures = keep(
        with_metadata.select(
            "page_id", "url", "record_type", "declared_digest", *payload_columns
        ),
        "captures",
    )
    responses = captures.where("record_type = 'response'")
    revisits = captures.where("record_type = 'revisit'")
    first_response = f"min_by(struct(page_id AS refers_to, {', '.join(payload_columns)}), struct(page_id IS NULL, page_id))"
    originals = (
        responses.groupBy("declared_digest")
        .agg(*aliased_columns(original=first_response))
        .select("declared_digest", "original.*")
    )
    resolved = balanced_join(
        revisits.drop(*payload_columns), originals, ["declared_digest"], "left"
    )
    return union_all(responses, resolved).drop("declared_digest")


def _payload_metadata(payload: str) -> dict[str, str]:
    return {
        "payload_bytes": f"bigint(length({payload}))",
        "payload_digest": f"sha2({payload}, 256)",
    }


def _build_captures(pages: DataFrame) -> DataFrame:
    escaped_url = r"regexp_replace(url, r'[\x00-\x20\x7F]', '%20')"
    payloads = pages.select(
        "page_id",
        *aliased_columns(url=escaped_url, payload="coalesce(binary(html), X'')"),
    )
    content_hash = expr("sha2(to_json(struct(page_id, url, payload_digest)), 256)")
    # Format the hash as a version 8 UUID, the version reserved for application-defined values.
    record_id = regexp_replace(
        content_hash,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )
    return payloads.withColumns(
        column_mapping(**_payload_metadata("payload"))
    ).withColumn("record_id", record_id)


def _format_record(timestamp: str) -> Column:
    """Serialise a capture as a WARC record, without the trailing blank line. Rows with an ``original`` are revisits."""
    is_revisit = col("original").isNotNull()
    # Spark preserves the raw bytes when casting binary to string.
    block = concat(
        format_string(_HTTP_HEADER, "payload_bytes"),
        expr("coalesce(string(payload), '')"),
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(timestamp),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "payload_digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, timestamp),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(concat_ws("\r\n", lit("WARC/1.1"), *lines), lit(_BLANK_LINE), block)


def _to_gzip_members(records: pa.Array) -> pa.Array:
    """Compress each record and its trailing blank line into a gzip member, omitting the final zero byte.

    The writer restores that byte as the line separator. A member ends with the high byte of its uncompressed size,
    which is nonzero from 16 MiB up; in that case an empty member is appended so that the output still ends in zero.
    """
    members = []
    for record in records:
        member = gzip.compress(
            record.as_py() + _BLANK_LINE.encode(), _GZIP_LEVEL, mtime=0
        )
        if member[-1]:
            member += gzip.compress(b"", mtime=0)
        members.append(member[:-1])
    return pa.array(members, pa.binary())


def _parse_archives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict[str, object], int]]:
    """Yield each record and its size from the ordered chunks of complete archives, adding a blank line after each chunk."""
    blank_line = _BLANK_LINE.encode()
    current_archive = None
    buffer = bytearray()
    fields = None
    for batch in batches:
        for archive, chunk in zip(
            batch["archive"].to_pylist(), batch["piece"], strict=True
        ):
            if archive != current_archive and fields is not None:
                raise ValueError(f"archive {current_archive} ends inside a record")
            current_archive = archive
            buffer += chunk.as_py() + blank_line
            while buffer:
                if fields is None:
                    end = buffer.find(blank_line)
                    end = len(buffer) if end < 0 else end
                    fields = _parse_header(
                        buffer[:end].decode(errors="replace").strip("\r\n"), archive
                    )
                elif len(buffer) >= (end := int(fields["content-length"])) + len(
                    blank_line
                ):
                    if not buffer.startswith(blank_line, end):
                        raise ValueError(
                            f"archive {archive} has a record of another length than it states"
                        )
                    yield _parse_block(fields, bytes(buffer[:end]), archive), end
                    fields = None
                else:
                    break
                del buffer[: end + len(blank_line)]
    if fields is not None:
        raise ValueError(f"archive {current_archive} ends inside a record")


def _parse_header(header: str, archive: str) -> dict[str, str] | None:
    """Return the header fields keyed by lowercase name, or None for blank lines between records."""
    if not header:
        return None
    version, *lines = header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"archive {archive} has a malformed record header")
    return fields


def _parse_block(
    fields: dict[str, str], block: bytes, archive: str
) -> dict[str, object]:
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE.encode())[2] if is_http else block
    header = {
        name: fields.get(field.lower()) for name, field in _WARC_HEADER_FIELDS.items()
    }
    return {"archive": archive, **header, "payload": payload}
