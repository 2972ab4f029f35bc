"""Tests for reports with non-default settings, using the worked example dataset."""

from __future__ import annotations

from decimal import Decimal

import pytest

from revtide import Calendar
from revtide.frames import materialize, create_small_df
from revtide.operators import (
    breakdowns,
    churn,
    cohorts,
    customers,
    movements,
    overview,
    quality,
)
from tests import worked_example
from tests.support import assert_same_rows, collect_sorted_rows, table
from tests.worked_example import CALENDAR


@pytest.fixture(scope="module")
def spans(spark):
    return materialize(worked_example.build_example_model(spark).spans, "spans")


def test_churn_events_include_lost_plans_and_reactivation_month(spans):
    assert collect_sorted_rows(churn.churn_events(spans, CALENDAR)) == [
        ("B", "2024-03", "ended", -20, "Starter", "2024-05"),
        ("B", "2024-06", "ended", -10, "Starter", None),
        ("C", "2024-04", "ended", Decimal("-30.13"), "Enterprise plus,Starter", None),
        ("D", "2024-02", "ended", -50, "Pro", None),
    ]


def test_survival_curve_ignores_reactivations_and_censors_active_customers(spans):
    expected = [
        (1, 4, 1, 0.75),
        (2, 3, 2, 0.25),
        (3, 1, 0, 0.25),
        (4, 1, 0, 0.25),
        (5, 1, 0, 0.25),
    ]
    assert_same_rows(churn.survival_curve(spans, CALENDAR).collect(), expected)


def test_revenue_retention_over_a_quarter(spans):
    retention_df = churn.revenue_retention(spans, CALENDAR, months_back=3)
    assert collect_sorted_rows(
        retention_df,
        "calendar_month",
        "base_mrr",
        "net_retained_mrr",
        "gross_retained_mrr",
    ) == [
        ("2024-04", 80, 30, 10),
        ("2024-05", 50, 30, 20),
        ("2024-06", Decimal("60.13"), 20, 20),
    ]


def test_renewal_rate_includes_fully_churned_cohorts(spans):
    assert collect_sorted_rows(
        cohorts.compute_renewal_rate(spans, CALENDAR, month_number=4)
    ) == [
        ("2024-01", 3, 2, Decimal("66.7")),
        ("2024-02", 1, 0, 0),
    ]


def test_retention_band_bounds_are_inclusive(spans):
    retention_df = cohorts.compute_retention(spans)
    assert collect_sorted_rows(
        cohorts.classify_retention_bands(
            retention_df, 1, Decimal("37.5"), Decimal(150)
        ),
        "cohort_month",
        "band",
    ) == [
        ("2024-01", "between"),
        ("2024-02", "above_150"),
    ]


def test_summarize_periods_handles_overlapping_and_empty_periods(spans):
    periods = {
        "spring": Calendar("2024-03", "2024-05"),
        "all": CALENDAR,
        "later": Calendar("2030-01", "2030-12"),
    }
    summary_df = overview.summarize_periods(
        movements.waterfall(spans, CALENDAR), periods
    )
    assert collect_sorted_rows(
        summary_df, "period", "months", "opening_mrr", "closing_mrr"
    ) == [
        ("all", 6, 0, 20),
        ("spring", 3, 50, 30),
    ]


def test_top_mover_share_is_relative_to_all_movers(spans):
    top_movers_df = customers.rank_top_movers(spans, CALENDAR, top=1).filter(
        "calendar_month = '2024-01'"
    )
    assert collect_sorted_rows(top_movers_df) == [("2024-01", "new", 1, "D", 50, 62.5)]


def test_normalise_countries_applies_custom_aliases(spark):
    users_df = table(
        spark,
        "users",
        [(country, None, None, None, country, None) for country in ("GB", "US")],
    )
    assert collect_sorted_rows(
        breakdowns.normalise_countries(users_df, {"GB": "UK"}), "country"
    ) == [("UK",), ("US",)]


def test_check_constraints_supports_arbitrary_tables(spark):
    tables = {
        "child": create_small_df(
            spark, [(1,), (7,), (7,), (None,)], "parent_id bigint"
        ),
        "parent": spark.range(3),
    }
    child_constraints = quality.Constraints(
        unique=["parent_id"], references={"parent_id": ("parent", "id")}
    )
    results_df = quality.check_constraints(
        tables,
        {"child": child_constraints, "parent": quality.Constraints(not_null=["id"])},
    )
    assert collect_sorted_rows(results_df) == [
        ("not_null", "parent", "id", 0, True),
        ("references", "child", "parent_id", 2, False),
        ("unique", "child", "parent_id", 1, False),
    ]


def test_compare_rows_counts_missing_duplicated_and_changed_rows(spark):
    expected_df = create_small_df(
        spark, [("same",), ("lost",), ("doubled",), ("",)], "x string"
    )
    actual_df = create_small_df(
        spark, [("same",), ("doubled",), ("doubled",), (None,)], "x string"
    )
    assert collect_sorted_rows(quality.compare_rows(expected_df, actual_df)) == [
        (4, 4, 4)
    ]
