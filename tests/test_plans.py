"""Tests for the physical plan properties that scalability depends on."""

from __future__ import annotations

import re

import pytest

from revtide import RevenueModel
from revtide.operators import audits, quality
from revtide.plans.run import (
    CUSTOMER_MRR_EXPORT,
    RETENTION_EXPORT,
    WATERFALL_EXPORT,
    build_export_frames,
)
from revtide.queries import customers
from revtide.sources.tables import read_table
from tests.support import assert_same_rows, get_executed_plan, setting


@pytest.fixture
def model(spark, sample_folder):
    """Yield a model planned as for large tables: no broadcast joins and no repartitioning after scans."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield RevenueModel(
            *(
                read_table(spark, sample_folder, name)
                for name in ("subscriptions", "billing_orders")
            )
        )


def extract_shuffle_keys(plan):
    partitionings = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    return sorted(re.sub(r"#\d+L?", "", keys) for keys in partitionings)


@pytest.mark.parametrize(
    "layer", ["net_orders", "priced_subscriptions", "customer_mrr", "waterfall"]
)
def test_each_table_is_scanned_and_each_order_parsed_once(model, layer):
    plan = get_executed_plan(getattr(model, layer))
    assert plan.count("FileScan") == 2
    assert plan.count("from_json") == 1


def test_waterfall_prunes_unused_columns(model):
    scanned_columns = re.findall(
        r"FileScan parquet \[(.*?)\]", get_executed_plan(model.waterfall)
    )
    assert sorted(re.sub(r"#\d+", "", columns) for columns in scanned_columns) == [
        "subscription_id,customer_id,start_date,end_date",
        "subscription_id,gross_amount,checkout_metadata",
    ]


@pytest.mark.parametrize(
    "layer",
    ["customer_mrr", "customer_movements", "customer_cohorts", "cohort_activity"],
)
def test_shuffles_by_customer_once_after_aggregating_terms(model, layer):
    shuffle_keys = extract_shuffle_keys(get_executed_plan(getattr(model, layer)))
    assert shuffle_keys == [
        "customer_id",
        "customer_id, month",
        "subscription_id",
        "subscription_id",
    ]


def test_exported_marts_avoid_customer_shuffle_and_range_partitioning(model):
    export_dfs = build_export_frames(model)
    for export in (WATERFALL_EXPORT, RETENTION_EXPORT):
        plan = get_executed_plan(export_dfs[export].orderBy(*export.order_by))
        assert "customer_id" not in extract_shuffle_keys(plan)
        assert "rangepartitioning" not in plan


@pytest.mark.parametrize("tables", ["awkward_folder", "empty_folder"])
def test_exports_from_materialized_timeline_match_model(spark, request, tables):
    model = RevenueModel.read(spark, request.getfixturevalue(tables))
    export_dfs = build_export_frames(model)
    assert_same_rows(export_dfs[WATERFALL_EXPORT].collect(), model.waterfall.collect())
    assert_same_rows(
        export_dfs[RETENTION_EXPORT].collect(), model.cohort_retention.collect()
    )
    assert_same_rows(
        export_dfs[CUSTOMER_MRR_EXPORT].collect(), model.customer_mrr.collect()
    )


def test_top_movers_are_limited_before_the_shuffle(spark, sample_folder):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        get_executed_plan(customers.top_movers(spark, sample_folder)),
    )


def test_mrr_adjustment_bridge_does_not_shuffle_raw_json(model):
    plan = get_executed_plan(
        audits.mrr_adjustment_bridge(model.subscriptions, model.orders, model.calendar)
    )
    assert not re.search("(Exchange|Aggregate).*checkout_metadata", plan)
    assert plan.count("from_json") == 1
    assert "Exchange" not in re.search(r"from_json.*?FileScan", plan, re.DOTALL)[0]


@pytest.mark.parametrize("n_rows", [20_000, 80_000])
def test_compare_rows_bounds_partition_size_before_aggregating(spark, n_rows):
    with setting(spark, "spark.sql.files.maxPartitionBytes", "64k"):
        comparison_df = quality.compare_rows(
            spark.range(n_rows), spark.range(1, n_rows + 2)
        )
    n_partitions, upstream_plan = re.search(
        r"hashpartitioning\(id#\d+L, (\d+)\)(.*)",
        get_executed_plan(comparison_df),
        re.DOTALL,
    ).groups()
    assert "Aggregate" not in upstream_plan
    assert n_rows / int(n_partitions) <= 1024
    assert comparison_df.first() == (n_rows, n_rows + 1, 3)
