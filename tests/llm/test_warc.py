"""Tests for WARC write/read round trips, with format checks using an independent parser."""

from __future__ import annotations

import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime
from email.parser import BytesHeaderParser

import pytest
from pyspark.errors import AnalysisException, PythonException

from revtide.frames import create_small_df
from revtide.llm.warc import read_records, resolve_revisits, write_archives
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

# A payload that looks like the end of a record and the start of another.
WARC_LIKE_PAYLOAD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n" * 3
    + "\r\n\r\r\n"
)
PAYLOADS = [
    WARC_LIKE_PAYLOAD,
    "x" * 99,
    "é" * 50,
    None,
    "",
    "\r\n" * 60 + "\r",
    "\0\n" * 1_500_000,
]


def pages(spark, rows, payload_type="string"):
    df = create_small_df(
        spark, rows, f"page_id bigint, url string, html {payload_type}"
    )
    return with_conflicting_columns(df).repartition(3)


def read_warc_records(folder):
    for path in folder.glob("*.warc.gz"):
        with gzip.open(path) as archive:
            while version := archive.readline():
                header = BytesHeaderParser().parsebytes(
                    b"".join(iter(archive.readline, b"\r\n"))
                )
                yield header, archive.read(int(header["Content-Length"]))
                assert (version, archive.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")


def read_gzip_members(folder):
    for path in folder.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def make_warc_record(record_type, digest, block):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Payload-Digest: {digest}\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_payloads_round_trip_and_duplicates_refer_to_lowest_page_id(spark, tmp_path):
    rows = [
        (100 - n, f"http://example.com/{n}", html)
        for n, html in enumerate(PAYLOADS * 2 + [WARC_LIKE_PAYLOAD] * 50)
    ]
    write_archives(pages(spark, rows), str(tmp_path / "out"))
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        canonical_id = (
            min(row[0] for row in rows if row[2] == html)
            if len(payload) >= 100
            else page_id
        )
        record_type, refers_to = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                url,
                record_type,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                payload,
                refers_to,
            )
        )
    resolved_df = resolve_revisits(
        read_records(spark, str(tmp_path / "out")), with_payloads=True
    )
    assert_same_rows(resolved_df.collect(), expected)


def test_archives_are_well_formed_and_deduplicate_payloads(spark, tmp_path):
    rows = [(n, f"http://example.com/{n}", WARC_LIKE_PAYLOAD) for n in range(3)]
    write_archives(
        pages(spark, rows), str(tmp_path / "out"), date=datetime(2024, 5, 6, tzinfo=UTC)
    )
    (response_header, block), *revisits = sorted(
        read_warc_records(tmp_path / "out"), key=lambda record: record[0]["Page-ID"]
    )
    assert response_header["WARC-Type"] == "response" and block.endswith(
        b"\r\n\r\n" + WARC_LIKE_PAYLOAD.encode()
    )
    assert (
        len(
            {header["WARC-Record-ID"] for header, _ in revisits}
            - {response_header["WARC-Record-ID"]}
        )
        == 2
    )
    for header, http_header in revisits:
        assert (header["WARC-Type"], header["WARC-Date"]) == (
            "revisit",
            "2024-05-06T00:00:00Z",
        )
        assert header["WARC-Refers-To"] == response_header["WARC-Record-ID"]
        assert header["WARC-Refers-To-Target-URI"] == "http://example.com/0"
        assert header["WARC-Payload-Digest"] == response_header["WARC-Payload-Digest"]
        assert http_header + WARC_LIKE_PAYLOAD.encode() == block


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    rng = random.Random(0)
    payloads = [b"x" * 2**24, *(rng.randbytes(size) for size in range(1500))]
    rows = [(n, "http://example.com/", payload) for n, payload in enumerate(payloads)]
    write_archives(pages(spark, rows, "binary"), str(tmp_path / "out"))
    members = [member for member in read_gzip_members(tmp_path / "out") if member]
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert sorted(member[:-4].split(b"\r\n\r\n", 2)[2] for member in members) == sorted(
        payloads
    )
    resolved_df = resolve_revisits(read_records(spark, str(tmp_path / "out")))
    digests = [
        (n, hashlib.sha256(payload).hexdigest()) for n, payload in enumerate(payloads)
    ]
    assert collect_sorted_rows(resolved_df, "page_id", "payload_digest") == digests


def test_handles_null_and_duplicate_ids_header_injection_and_binary_payloads(
    spark, tmp_path
):
    payload = bytes(range(256))
    rows = [
        (1, "a", payload),
        (1, "a", payload),
        (1, "b", payload),
        (None, None, payload),
        (2, "c\r\nPage-ID: 9", b""),
    ]
    write_archives(pages(spark, rows, "binary"), str(tmp_path / "out"))
    resolved_df = resolve_revisits(
        read_records(spark, str(tmp_path / "out")), with_payloads=True
    )
    assert collect_sorted_rows(
        resolved_df, "page_id", "url", "record_type", "refers_to", "payload"
    ) == [
        (None, None, "revisit", 1, payload),
        (1, "a", "response", None, payload),
        (1, "a", "response", None, payload),
        (1, "b", "revisit", 1, payload),
        (2, "c%20%20Page-ID:%209", "response", None, b""),
    ]


def test_reads_third_party_archives(spark, tmp_path):
    members = [
        make_warc_record("warcinfo", "none", b"about"),
        make_warc_record("response", "sha1:A", b"body"),
    ]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    (tmp_path / "two.warc").write_bytes(
        make_warc_record("revisit", "sha1:A", b"")
        + make_warc_record("revisit", "sha1:B", b"")
    )
    resolved_df = resolve_revisits(read_records(spark, str(tmp_path)))
    assert collect_sorted_rows(resolved_df, "record_type", "payload_bytes") == [
        ("response", 4),
        ("revisit", None),
        ("revisit", 4),
    ]


@pytest.mark.parametrize(
    "content",
    [make_warc_record("response", "A", b"0123456789")[:-6], b"no archive\r\n\r\n"],
)
def test_corrupt_archive_fails_job(spark, tmp_path, content):
    (tmp_path / "broken.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(PythonException, match="broken.warc.gz"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archives_and_overwrite_is_rejected(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "out"))
    assert resolve_revisits(read_records(spark, str(tmp_path / "out"))).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages(spark, []), str(tmp_path / "out"))
