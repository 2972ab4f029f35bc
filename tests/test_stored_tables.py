"""Tests for persisted tables under replayed, out-of-order and interrupted batches."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest

from revtide import joins
from revtide.frames import materialize, create_small_df
from revtide.plans.layers import LayeredBuild
from revtide.plans.month_close import MonthCloseSnapshots
from revtide.plans.refresh import CustomerMrrRefresh
from revtide.queries import upkeep
from revtide.sources import schemas, storage
from revtide.sources.tables import read_table
from tests import worked_example
from tests.stops import stop_while_writing
from tests.support import (
    change,
    track_input_rows,
    order,
    collect_sorted_rows,
    setting,
    make_subscription,
    table,
    write_tables,
)


def make_delivered_orders_df(spark, file_name, *orders):
    """Build the accepted records of one file, using each order's load timestamp as ``received_at``."""
    schema = f"{schemas.ORDERS.toDDL()}, received_at timestamp_ntz, file_name string, record_no int"
    return create_small_df(
        spark,
        [(*row, file_name, record_no) for record_no, row in enumerate(orders, 1)],
        schema,
    )


def make_changes_df(spark, *rows):
    return table(spark, "subscription_changes", rows)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable the small-input and broadcast thresholds so every table and batch is treated as large."""
    monkeypatch.setattr(joins, "_SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(joins, "_TINY_INPUT_BYTES", -1)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )


def session_without_shared_folder(master):
    session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": master}
    )
    context = session.sparkContext
    context.getCheckpointDir.return_value = None
    context.setCheckpointDir.side_effect = (
        lambda path: context.getCheckpointDir.configure_mock(return_value=path)
    )
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(session_without_shared_folder(master), "anything")


def test_local_session_creates_default_checkpoint_dir():
    session = session_without_shared_folder("local[2]")
    assert Path(storage.get_shared_root(session)).is_dir()
    assert storage.get_shared_root(session) == storage.get_shared_root(session)


@pytest.mark.parametrize(
    ("job", "is_current"),
    [
        (upkeep.subscriptions_merge, "true"),
        (upkeep.subscription_history, "is_current"),
        (upkeep.customer_mrr_refresh, "calendar_month = '2024-01'"),
    ],
)
def test_applies_new_change_log_of_same_length_and_skips_replayed_log(
    spark, tmp_path, job, is_current
):
    subscriptions = [
        make_subscription(key, "A", "2024-01-01", "2024-03-01") for key in ("s1", "s2")
    ]
    orders = [order(key, key, "120") for key in ("s1", "s2")]
    first_log = [change(1, 1, "update", "s1", "B"), change(2, 1, "update", "s2", "C")]
    second_log = [change(3, 2, "update", "s1", "D"), change(4, 2, "delete", "s2")]
    scratch_paths = set(Path(storage.get_shared_root(spark)).iterdir())

    def apply_and_collect_customers(change_log):
        input_dir = write_tables(
            tmp_path,
            subscriptions=subscriptions,
            billing_orders=orders,
            subscription_changes=change_log,
        )
        return collect_sorted_rows(
            job(spark, input_dir, str(tmp_path / "out")).filter(is_current),
            "customer_id",
        )

    assert apply_and_collect_customers(first_log) == [("B",), ("C",)]
    assert apply_and_collect_customers(second_log) == [("D",)]
    output_paths = set(tmp_path.glob("out/**/subscription*/*"))
    assert apply_and_collect_customers(first_log) == [("D",)]
    assert set(tmp_path.glob("out/**/subscription*/*")) == output_paths
    assert set(Path(storage.get_shared_root(spark)).iterdir()) == scratch_paths


def test_two_row_refresh_reads_less_than_half_of_full_rebuild_input(
    spark, larger_folder, tmp_path
):
    subscriptions_df, orders_df = (
        read_table(spark, larger_folder, name)
        for name in ("subscriptions", "billing_orders")
    )
    refresh = CustomerMrrRefresh(spark, str(tmp_path))
    refresh.start(subscriptions_df, orders_df)
    changed_id, billed_id = (
        row.subscription_id for row in subscriptions_df.dropna().take(2)
    )
    batch = make_changes_df(
        spark, change(1, 1, "update", changed_id)
    ), make_delivered_orders_df(spark, "a.csv", order("new", billed_id, "120"))
    with track_input_rows(spark) as rows_read:
        refresh.apply("a", *batch)
    assert 0 < rows_read[0] < (subscriptions_df.count() + orders_df.count()) / 2


def test_refresh_recomputes_only_affected_customers_and_recovers_from_interruption(
    spark, tmp_path
):
    refresh = CustomerMrrRefresh(spark, str(tmp_path))
    subscriptions = [
        make_subscription(f"s{customer_id}", customer_id, "2024-01-01", "2024-02-01")
        for customer_id in "ABCD"
    ]
    orders = [
        order(f"o{customer_id}", f"s{customer_id}", "120") for customer_id in "ABCDE"
    ]
    refresh.start(
        table(spark, "subscriptions", subscriptions),
        table(spark, "billing_orders", orders),
    )
    initial_rows = collect_sorted_rows(refresh.read())

    changes_df = make_changes_df(
        spark, change(1, 1, "update", "sA", None), change(2, 1, "insert", "sE", "E")
    )
    updated_orders_df = make_delivered_orders_df(
        spark, "a.csv", order("oB", "sC", "240")
    )
    with stop_while_writing("/customer_mrr/"):
        refresh.apply("a", changes_df, updated_orders_df)
    assert collect_sorted_rows(refresh.read()) == initial_rows
    for _ in range(2):
        CustomerMrrRefresh(spark, str(tmp_path)).apply(
            "a", changes_df, updated_orders_df
        )

    assert collect_sorted_rows(
        refresh.read(), "customer_id", "calendar_month", "mrr"
    ) == [
        (None, "2024-01", 10),
        (None, "2024-02", 10),
        ("C", "2024-01", 30),
        ("D", "2024-01", 10),
        ("E", "2024-01", 10),
        ("E", "2024-02", 10),
    ]
    replaced_df, _ = refresh.timeline.effect("a")
    assert collect_sorted_rows(replaced_df, "customer_id") == [("A",), ("B",), ("C",)]


def test_refresh_counts_duplicate_terms_and_null_customer_but_skips_null_subscription(
    spark, tmp_path
):
    refresh = CustomerMrrRefresh(spark, str(tmp_path))
    id_pairs = [
        ("twice", "A"),
        ("twice", "A"),
        ("pooled", None),
        (None, "B"),
        ("unpriced", "C"),
    ]
    subscriptions = [
        make_subscription(key, customer_id, "2024-01-01", "2024-02-01")
        for key, customer_id in id_pairs
    ]
    orders = [
        order("o1", "twice", "120"),
        order("o2", None, "120"),
        order("o3", "unpriced", "120"),
    ]
    refresh.start(
        table(spark, "subscriptions", subscriptions),
        table(spark, "billing_orders", orders),
    )
    incoming_orders = [
        order("o1", "twice", "240"),
        order("o2", "pooled", "120"),
        order("o3", "unpriced", None),
    ] * 2
    incoming_orders += [order("o4", None, "120"), order(None, "twice", "120")]
    refresh.apply(
        "a",
        make_changes_df(spark, change(1, 1, "insert", "unbilled", "D")),
        make_delivered_orders_df(spark, "a.csv", *incoming_orders),
    )
    refresh.apply(
        "empty", make_changes_df(spark), make_delivered_orders_df(spark, "b.csv")
    )
    assert collect_sorted_rows(refresh.read(), "customer_id", "mrr") == [
        (None, 10),
        ("A", 40),
        ("C", None),
    ]


def test_refresh_loses_no_data_when_interrupted_batch_is_retried_out_of_order(
    spark, tmp_path
):
    refresh = CustomerMrrRefresh(spark, str(tmp_path))
    subscriptions = [
        make_subscription(f"s{customer_id}", customer_id, "2024-01-01", "2024-02-01")
        for customer_id in "AB"
    ]
    refresh.start(
        table(spark, "subscriptions", subscriptions), table(spark, "billing_orders", [])
    )
    interrupted_batch = make_changes_df(
        spark, change(1, 1, "delete", "sB")
    ), make_delivered_orders_df(spark, "a.csv", order("oA", "sA", "120"))
    with stop_while_writing("/subscriptions/"):
        refresh.apply("a", *interrupted_batch)

    refresh.apply(
        "b",
        make_changes_df(spark),
        make_delivered_orders_df(spark, "b.csv", order("oB", "sB", "240")),
    )
    assert collect_sorted_rows(refresh.read(), "customer_id", "mrr") == [
        ("A", 10),
        ("B", 20),
    ]
    refresh.apply("a", *interrupted_batch)
    assert collect_sorted_rows(refresh.read(), "customer_id", "mrr") == [("A", 10)]


def test_interrupted_build_keeps_completed_layers_and_rebuilds_the_rest(
    spark, tmp_path
):
    model = worked_example.build_example_model(spark)
    with stop_while_writing("/intermediate/"):
        LayeredBuild(model, str(tmp_path)).run()
    staging_paths = sorted((tmp_path / "staging").rglob("*"))

    build = LayeredBuild(model, str(tmp_path))
    with pytest.raises(LookupError):
        build.read("int_customer_mrr")
    assert build.run() == [
        "int_customer_mrr",
        "mart_mrr_movements",
        "mart_cohort_retention",
    ]
    assert build.run() == []
    assert sorted((tmp_path / "staging").rglob("*")) == staging_paths
    assert collect_sorted_rows(build.read("int_customer_mrr")) == collect_sorted_rows(
        model.customer_mrr
    )
    assert (
        collect_sorted_rows(build.read("mart_mrr_movements"))
        == worked_example.EXPECTED_WATERFALL
    )
    assert collect_sorted_rows(
        build.read("mart_cohort_retention")
    ) == collect_sorted_rows(model.cohort_retention)
    assert [row.built_in_run for row in build.report().collect()] == [1, 1, 2, 2, 2]


def test_month_close_snapshots_are_backfilled_and_overwritten_per_month(
    spark, tmp_path
):
    model = worked_example.build_example_model(spark)
    snapshots = MonthCloseSnapshots(model, str(tmp_path))
    snapshots.close(["2024-01", "2024-03"])
    assert snapshots.backfill() == ["2024-02", "2024-04", "2024-05", "2024-06"]
    assert snapshots.backfill() == []
    rows_before = set(collect_sorted_rows(snapshots.read()))

    late_orders_df = table(
        spark,
        "billing_orders",
        [order("late", "s8", "12.60", loaded_at=datetime(2024, 3, 31, 23, 59))],
    )
    MonthCloseSnapshots(
        replace(model, orders=model.orders.union(late_orders_df)), str(tmp_path)
    ).close(["2024-03"])
    rows_after = collect_sorted_rows(snapshots.read())
    assert len(rows_after) == len(rows_before) == 21
    assert set(rows_after) - rows_before == {
        ("2024-03", "2024-01", Decimal("81.05"), Decimal("1.05"))
    }
    with pytest.raises(ValueError, match="2024-07"):
        snapshots.close(["2024-07"])
