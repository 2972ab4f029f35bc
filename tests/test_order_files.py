"""Tests for order file parsing and ingestion. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import os
import random
from datetime import datetime
from decimal import Decimal

from revtide.frames import create_small_df
from revtide.functions.csv_text import unquote_fields, split_fields, split_records
from revtide.plans.inbox import OrderInbox
from revtide.sources.order_files import parse_order_files, read_order_files
from tests.support import NOON, collect_sorted_rows, table

HEADER = "order_id,subscription_id,order_date,gross_amount,checkout_metadata"


def make_order_files_df(spark, **file_contents):
    return table(
        spark,
        "order_files",
        [(name, NOON, text) for name, text in file_contents.items()],
    )


def test_splitting_matches_csv_module_on_random_text(spark):
    rng = random.Random(0)
    tokens = ["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\r\n"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(1500)]
    records_df = create_small_df(
        spark, enumerate(texts), "id int, text string"
    ).withColumn("records", split_records("text"))
    fields_df = records_df.selectExpr("id", "posexplode(records)").withColumn(
        "fields", split_fields("col")
    )
    assert collect_sorted_rows(fields_df, "id", "pos", unquote_fields("fields")) == [
        (text_id, position, values)
        for text_id, text in enumerate(texts)
        for position, values in enumerate(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        )
    ]


def test_each_record_gets_first_matching_status(spark):
    lines = [
        "a,s,d,-1.5,",
        "",
        "b,s,d,,m",
        "c,s,d,1",
        "d,s,d,x,m,",
        'e,s,d,"12,50",m',
        "f,s,d, 1,m",
    ]
    text = "\r\n".join([HEADER, *lines, 'g,s,d,x,"cut\noff'])
    parsed_df = parse_order_files(
        make_order_files_df(
            spark, good=text, short="order_id\n1,2", none="", one=HEADER
        )
    )
    assert collect_sorted_rows(
        parsed_df, "file_name", "record_no", "status", "order_id", "gross_amount"
    ) == [
        ("good", 1, "ok", "a", Decimal("-1.50")),
        ("good", 2, "ok", "b", None),
        ("good", 3, "bad_record", None, None),
        ("good", 4, "bad_record", None, None),
        ("good", 5, "bad_amount", None, None),
        ("good", 6, "bad_amount", None, None),
        ("good", 7, "bad_record", None, None),
        ("short", 1, "bad_header", None, None),
    ]


def test_columns_are_resolved_by_header_name_per_file(spark):
    header = (
        '"checkout_metadata",channel,gross_amount,order_date,subscription_id,order_id'
    )
    text = f"\ufeff\n{header}\n" + '"{""a"":\n1}",x,2, d ,,5"\n'
    parsed_df = parse_order_files(
        make_order_files_df(spark, reordered=text, only_a_mark="\ufeff")
    )
    assert collect_sorted_rows(parsed_df, *HEADER.split(",")) == [
        ('5"', None, " d ", 2, '{"a":\n1}')
    ]


def test_large_fields_and_files_are_not_truncated(spark):
    long_field = 'say "x",\n' * 50_000
    text = "\n".join(
        [
            HEADER,
            'a,s,d,1,"' + long_field.replace('"', '""') + '"',
            *["b,s,d,1,m"] * 20_000,
        ]
    )
    parsed_df = parse_order_files(make_order_files_df(spark, large=text))
    assert collect_sorted_rows(
        parsed_df.groupBy("status", "checkout_metadata").count()
    ) == [("ok", "m", 20_000), ("ok", long_field, 1)]


def test_inbox_quarantines_bad_records_and_skips_loaded_files(spark, tmp_path):
    first_csv = f"{HEADER}\na,s,d,1,m\nb,s,d,€1,m\n"
    second_csv = f"{HEADER}\na,s,d,2,m\n"
    OrderInbox(spark, str(tmp_path)).load(make_order_files_df(spark, first=first_csv))
    inbox = OrderInbox(spark, str(tmp_path))
    for _ in range(2):
        inbox.load(make_order_files_df(spark, first=first_csv, second=second_csv))
    assert collect_sorted_rows(
        inbox.orders(), "file_name", "received_at", "gross_amount"
    ) == [
        ("first", NOON, 1),
        ("second", NOON, 2),
    ]
    assert collect_sorted_rows(inbox.quarantine()) == [
        ("first", 2, NOON, "bad_amount", "b,s,d,€1,m")
    ]


def test_read_order_files_returns_name_mtime_and_content_of_csv_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("é,1\n", encoding="utf-8")
    (tmp_path / "notes.txt").write_text("not a delivery")
    os.utime(tmp_path / "a.csv", (0, 86_400))
    assert collect_sorted_rows(read_order_files(spark, str(tmp_path))) == [
        ("a.csv", datetime(1970, 1, 2), "é,1\n")
    ]
