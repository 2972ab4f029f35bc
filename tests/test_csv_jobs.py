"""Tests for CSV extracts, CSV exports and the end-to-end job. All names and malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import logging
import random
from decimal import Decimal
from pathlib import Path

import pytest

from revtide import run_model
from revtide.cli import main
from revtide.errors import ExportError, ImbalanceError, InputError
from revtide.frames import create_small_df
from revtide.plans.extracts import EXTRACT_SCHEMAS, load_extracts
from revtide.sources import schemas
from revtide.sources.csv_files import (
    load_extract,
    read_export,
    read_extract,
    write_export,
)
from revtide.sources.csv_records import read_lines
from revtide.sources.tables import read_table, write_table
from tests import worked_example
from tests.awkward import NAMES, generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    order,
    collect_sorted_rows,
    setting,
    make_subscription,
)


def write_csv(path, column_names, rows, line_end="\r\n"):
    """Write rows with their columns reversed and an extra column in between."""
    with open(path, "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        for row in [column_names, *rows]:
            writer.writerow([*reversed(row[1 : len(column_names)]), "extra", row[0]])


def read_csv_parts(folder):
    """Return the data rows of an export's part files, in file name order."""
    rows = []
    for part_file in sorted(Path(folder).glob("part-*.csv")):
        with open(part_file, encoding="utf-8", newline="") as file:
            rows += list(csv.reader(file))[1:]
    return rows


@pytest.fixture(params=["128m", "2k"])
def task_size(spark, request):
    """Set the maximum partition size. The smaller value splits the test files across multiple partitions."""
    with setting(spark, "spark.sql.files.maxPartitionBytes", request.param):
        yield


@pytest.fixture
def extracts(tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    write_csv(
        folder / "users.csv",
        schemas.USERS.names,
        [("A", "Ana", "Li", "a@example.com", "DE", "2024-01-01")],
    )
    write_csv(
        folder / "subscriptions.csv",
        schemas.SUBSCRIPTIONS.names,
        worked_example.SUBSCRIPTIONS,
    )
    write_csv(folder / "orders.csv", schemas.ORDERS.names, worked_example.ORDERS)
    return folder


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_extracts_load_unchanged_except_empty_strings_become_null(
    spark, tmp_path, line_end, task_size
):
    tables = generate_edge_case_tables(seed=2)
    for name, schema in EXTRACT_SCHEMAS.items():
        write_csv(tmp_path / f"{name}.csv", schema.names, tables[name], line_end)
    for _ in range(2):
        counts = load_extracts(spark, str(tmp_path), str(tmp_path / "tables"))
    for name in EXTRACT_SCHEMAS:
        assert counts[name] == len(tables[name])
        expected = [
            [None if value == "" else value for value in row] for row in tables[name]
        ]
        assert_same_rows(
            read_table(spark, str(tmp_path / "tables"), name).collect(), expected
        )


def test_read_extract_ignores_bom_blank_lines_and_unnamed_columns(
    spark, tmp_path, task_size
):
    (tmp_path / "a.csv").write_text(
        "\ufeffb,,x,x,a\n" + '\n1,2,3,4,"5\n\n6"\n' * 500, encoding="utf-8"
    )
    assert (
        collect_sorted_rows(read_extract(spark, str(tmp_path / "a.csv"), ["a", "b"]))
        == [("5\n\n6", "1")] * 500
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_are_reassembled_across_partitions(spark, tmp_path, line_end):
    rng = random.Random(0)
    tokens = ["a", "é", ",", '"', "\n", "\r\n", "\r"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in "ab"]
        for _ in range(600)
    ]
    rows.insert(300, ["one field over many tasks", "line\n" * 1000])
    write_csv(tmp_path / "a.csv", ["a", "b"], rows, line_end)
    with setting(spark, "spark.sql.files.maxPartitionBytes", 1000):
        assert (
            read_lines(spark, str(tmp_path / "a.csv"))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 10
        )
        records = read_extract(spark, str(tmp_path / "a.csv"), ["a", "b"]).collect()
    assert_same_rows(records, [(a or None, b or None) for a, b in rows])


@pytest.mark.parametrize("task_bytes", ["128m", "1000", "211"])
def test_read_extract_matches_csv_module_for_any_partition_size(
    spark, tmp_path, task_bytes
):
    rng = random.Random(1)
    fields = [
        "",
        "a",
        '5" disk',
        'disk 5"',
        '""',
        '"x,y"',
        '"x\n,""\r\n\n"',
        '"\n"',
        '",\n,"',
        '"""\n"""',
    ]
    records = [
        ",".join(["x", *rng.choices(fields, k=rng.randrange(3))]) for _ in range(400)
    ]
    parts = [
        "".join(
            line + rng.choice(["\n", "\r\n", "\n\r\n"]) for line in ["a,b,c", *records]
        )
        for _ in range(2)
    ]
    (tmp_path / "1.csv").write_bytes(parts[0].rstrip().encode())
    (tmp_path / "2.csv").write_bytes(b"\n" * 1500 + parts[1].encode())
    rows = [
        row
        for part in parts
        for row in list(csv.reader(io.StringIO(part, newline="")))[1:]
        if row
    ]
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", task_bytes),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7),
    ):
        actual = read_extract(spark, str(tmp_path), ["a", "b", "c"]).collect()
    assert_same_rows(
        actual, [[field or None for field in [*row, "", ""][:3]] for row in rows]
    )


def test_records_within_one_partition_are_not_shuffled(spark, tmp_path, task_size):
    (tmp_path / "a.csv").write_text("a,b\n" + '1,"x,y"\n' * 2000)
    assert "Exchange" not in get_executed_plan(
        read_extract(spark, str(tmp_path / "a.csv"), ["a", "b"])
    )


def test_unclosed_quote_raises_and_preserves_existing_output(
    spark, extracts, tmp_path, task_size
):
    (tmp_path / "out" / "mrr_movements").mkdir(parents=True)
    (tmp_path / "out" / "users.parquet").mkdir()
    for existing_dir in (tmp_path / "out").iterdir():
        (existing_dir / "part-0").write_text("earlier")
    with open(extracts / "subscriptions.csv", "a") as file:
        file.write(
            '2025-01-01,2024-01-01,1,Team,A,extra,"s98\n'
            + "2025-01-01,2024-01-01,1,Team,A,extra,s99\n" * 200
        )
    for job in (run_model, load_extracts):
        with pytest.raises(
            InputError, match="subscriptions.csv ends inside a quoted field"
        ):
            job(spark, str(extracts), str(tmp_path / "out"))
    assert [part.read_text() for part in (tmp_path / "out").glob("*/*")] == [
        "earlier"
    ] * 2


def test_extra_field_raises_before_any_table_is_overwritten(spark, extracts, tmp_path):
    table_schemas = {name: EXTRACT_SCHEMAS[name] for name in ("users", "subscriptions")}
    for name in table_schemas:
        (tmp_path / f"{name}.parquet").mkdir()
        (tmp_path / f"{name}.parquet" / "part-0").write_text("earlier")
    with open(extracts / "subscriptions.csv", "a") as file:
        file.write("2025-01-01,2024-01-01,1,Team,A,extra,s99,surplus\n")
    with pytest.raises(InputError, match="subscriptions.csv"):
        load_extracts(spark, str(extracts), str(tmp_path), table_schemas)
    assert [part.read_text() for part in tmp_path.glob("*.parquet/*")] == [
        "earlier"
    ] * 2


@pytest.mark.parametrize("write", [write_export, write_table])
def test_writers_refuse_to_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("kept")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ExportError, match="is not replaced"):
            write(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_uncastable_value_loads_as_null_with_warning(spark, tmp_path, caplog):
    write_csv(
        tmp_path / "a.csv",
        schemas.ORDERS.names,
        [("o1", "s1", "", "12,50", ""), ("o2", "s1", "", "12.5", "")],
    )
    load_extract(
        spark, str(tmp_path / "a.csv"), schemas.ORDERS, str(tmp_path / "table")
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "table")), "gross_amount"
    ) == [(None,), (Decimal("12.50"),)]
    assert "1 unreadable values of gross_amount" in caplog.text


def test_export_round_trip_preserves_values_and_order(spark, tmp_path):
    rows = [(index, name) for index, name in enumerate(NAMES * 20)]
    df = create_small_df(spark, reversed(rows), "n int, name string")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert write_export(df, str(tmp_path / "out"), order_by=["n"]) == len(rows)
    assert (
        collect_sorted_rows(read_export(spark, str(tmp_path / "out"), df.schema))
        == rows
    )
    assert read_csv_parts(tmp_path / "out") == [
        [str(index), name or ""] for index, name in rows
    ]


def test_run_model_exports_results_and_overwrites_on_rerun(
    spark, extracts, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "revtide")
    output_dir = tmp_path / "new" / "out"
    for _ in range(2):
        report = run_model(
            spark, str(extracts), str(output_dir), worked_example.CALENDAR
        )
        assert report.collect() == [
            ("load", "users", 1),
            ("load", "subscriptions", 10),
            ("load", "billing_orders", 11),
            ("export", "mrr_movements", 6),
            ("export", "cohort_retention", 8),
            ("export", "int_customer_mrr", 12),
            ("check", "imbalanced_months", 0),
        ]
        waterfall = read_csv_parts(output_dir / "mrr_movements")
        assert [
            (month, *map(Decimal, metrics)) for month, *metrics in waterfall
        ] == worked_example.EXPECTED_WATERFALL
        retention_keys = [
            (row[0], int(row[1]))
            for row in read_csv_parts(output_dir / "cohort_retention")
        ]
        assert retention_keys == sorted(retention_keys)
        assert len(read_csv_parts(output_dir / "int_customer_mrr")) == 12
        (output_dir / "int_customer_mrr" / "part-left-by-a-stopped-run.csv").write_text(
            "header\nrow\n"
        )
    assert "MRR balances in every month" in caplog.text


def test_imbalance_is_reported_and_raises_only_in_strict_mode(
    spark, extracts, tmp_path, caplog
):
    terms = [
        make_subscription("s1", "A", "2024-01-01", "2024-02-01"),
        make_subscription("s2", "A", "2024-02-01", "2024-03-01"),
    ]
    write_csv(extracts / "subscriptions.csv", schemas.SUBSCRIPTIONS.names, terms)
    write_csv(
        extracts / "orders.csv",
        schemas.ORDERS.names,
        [order("o1", "s1", "120"), order("o2", "s2", "-120")],
    )

    assert run_model(spark, str(extracts), str(tmp_path / "lenient")).collect()[-1] == (
        "check",
        "imbalanced_months",
        1,
    )
    assert "2024-02: opening 10.00" in caplog.text
    with pytest.raises(ImbalanceError, match="2024-02"):
        run_model(spark, str(extracts), str(tmp_path / "strict"), strict=True)
    assert len(read_csv_parts(tmp_path / "strict" / "mrr_movements")) == 2


def test_input_error_lists_all_missing_extracts(spark, tmp_path):
    with pytest.raises(
        InputError, match="users.csv.*subscriptions.csv.*billing_orders.csv"
    ):
        run_model(spark, str(tmp_path), str(tmp_path / "out"))


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("", "users.csv has no header"),
        (
            "user_id,first_name,last_name,email\n",
            "users.csv lacks the column country, signup_date",
        ),
        (
            ",".join(schemas.USERS.names) + "\n1,2,3,4,5,6,7\n",
            "users.csv is missing or cannot be read",
        ),
    ],
)
def test_malformed_extract_raises_with_file_name(
    spark, extracts, tmp_path, content, complaint
):
    (extracts / "users.csv").write_text(content)
    with pytest.raises(InputError, match=complaint):
        run_model(spark, str(extracts), str(tmp_path / "out"))


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path, task_size):
    (tmp_path / "in").mkdir()
    write_csv(
        tmp_path / "in" / "1.csv", schemas.ORDERS.names, [order("o1", "s1", "1")] * 100
    )
    write_csv(
        tmp_path / "in" / "2.csv",
        schemas.ORDERS.names[::-1],
        [order("o2", "s1", "1")[4::-1]],
    )
    with pytest.raises(InputError):
        load_extract(
            spark, str(tmp_path / "in"), schemas.ORDERS, str(tmp_path / "table")
        )


def test_failed_export_raises_with_output_path(spark, tmp_path):
    (tmp_path / "file").write_text("")
    with pytest.raises(ExportError, match="file/out"):
        write_export(spark.range(1), str(tmp_path / "file" / "out"))


def test_cli_runs_job_and_returns_nonzero_exit_code_on_failure(
    spark, extracts, tmp_path
):
    assert main(["run", str(extracts), str(tmp_path / "out"), "--all-months"]) == 0
    months = [row[0] for row in read_csv_parts(tmp_path / "out" / "mrr_movements")]
    assert (months[0], months[-1]) == ("2023-11", "2025-05")
    assert main(["run", str(tmp_path / "nowhere"), str(tmp_path / "out")]) == 1


def test_cli_lists_and_exports_queries(spark, awkward_folder, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "row_counts" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "churn_rates",
                awkward_folder,
                "--months",
                "2024-12:2025-01",
                "--csv",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert sorted(row[0] for row in read_csv_parts(tmp_path / "churn_rates")) == [
        "2024-12",
        "2025-01",
    ]
    assert (
        main(["query", "row_counts", awkward_folder, "--months", "2024-12:2025-01"])
        == 1
    )


def test_large_single_partition_export_is_read_in_parallel_and_preserves_order(
    spark, tmp_path
):
    n_rows, path = 1_200_000, str(tmp_path / "out")
    df = spark.range(n_rows, numPartitions=1)
    with setting(spark, "spark.sql.shuffle.partitions", "1"):
        assert write_export(df, path, order_by=["id"]) == n_rows
    partition_counts = (
        read_export(spark, path, df.schema)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_counts.collect()) < n_rows / 2
    part_files = sorted((tmp_path / "out").glob("part-*"))
    assert [
        int(line) for part in part_files for line in part.read_text().split()[1:]
    ] == list(range(n_rows))
