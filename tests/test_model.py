"""Tests for the revenue model: hand-calculated examples and invariants that hold for any clean input."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest

from revtide import Calendar, RevenueModel, register_views
from revtide.frames import create_small_df
from revtide.months import to_index, to_label
from revtide.operators import audits, cohorts, movements, timeline
from revtide.queries import retention
from tests import worked_example
from tests.support import order, collect_sorted_rows, setting, make_subscription, table


@pytest.fixture(scope="module")
def model(spark):
    return worked_example.build_example_model(spark)


def test_net_orders_exclude_tax_and_convert_to_eur(model):
    amounts = {
        row.order_id: (row.net_local, row.net_eur) for row in model.net_orders.collect()
    }
    assert [amounts[order_id] for order_id in ("o1", "o2", "o3", "o4")] == [
        (120, 120),
        (396, 360),
        (204, 240),
        (240, 240),
    ]
    assert "o11" not in amounts


def test_customer_mrr_sums_overlapping_terms_and_does_not_fill_gaps(model):
    assert collect_sorted_rows(model.customer_mrr) == [
        ("A", "2024-01", 10, "Starter"),
        ("A", "2024-02", 10, "Starter"),
        ("A", "2024-03", 30, "Pro"),
        ("A", "2024-04", 30, "Pro"),
        ("A", "2024-05", 20, "Pro"),
        ("A", "2024-06", 20, "Pro"),
        ("B", "2024-01", 20, "Starter"),
        ("B", "2024-02", 20, "Starter"),
        ("B", "2024-05", 10, "Starter"),
        ("C", "2024-02", 20, "Enterprise plus"),
        ("C", "2024-03", Decimal("30.13"), "Enterprise plus,Starter"),
        ("D", "2024-01", 50, "Pro"),
    ]


def test_waterfall(model):
    assert collect_sorted_rows(model.waterfall) == worked_example.EXPECTED_WATERFALL


def test_cohort_retention(model):
    assert collect_sorted_rows(model.cohort_retention) == [
        ("2024-01", 0, 3, 80, 80, 3, 100),
        ("2024-01", 1, 2, 30, 80, 3, Decimal("37.5")),
        ("2024-01", 2, 1, 30, 80, 3, Decimal("37.5")),
        ("2024-01", 3, 1, 30, 80, 3, Decimal("37.5")),
        ("2024-01", 4, 2, 30, 80, 3, Decimal("37.5")),
        ("2024-01", 5, 1, 20, 80, 3, 25),
        ("2024-02", 0, 1, 20, 20, 1, 100),
        ("2024-02", 1, 1, Decimal("30.13"), 20, 1, Decimal("150.7")),
    ]


def test_unclipped_calendar_spans_first_billed_month_to_final_churn(model):
    unclipped_model = model.unclipped()
    assert unclipped_model.calendar == Calendar("2023-11", "2025-05")
    assert collect_sorted_rows(unclipped_model.waterfall)[-1] == (
        "2025-05",
        20,
        0,
        0,
        0,
        -20,
        0,
        -20,
        1,
    )


def test_months_per_order_is_configurable(model):
    quarterly_model = replace(model, months_per_order=3)
    assert collect_sorted_rows(quarterly_model.customer_mrr)[0] == (
        "A",
        "2024-01",
        40,
        "Starter",
    )


def test_register_views_is_idempotent_and_views_are_queryable(spark, model):
    users_df = table(spark, "users", [])
    assert register_views(model, users_df) == register_views(model, users_df)
    assert (
        spark.sql("SELECT * FROM mart_mrr_movements").collect()
        == worked_example.EXPECTED_WATERFALL
    )
    assert (
        spark.sql(
            "SELECT count(*) FROM calendar_months JOIN int_sub_months USING (calendar_month)"
        ).first()[0]
        == 15
    )


def test_null_zero_and_negative_mrr(spark):
    calendar = Calendar("2024-01", "2024-03")
    mrr_by_customer = {"G": [10, None, 10], "H": [20, 0], "I": [5, -5], None: [7, 7]}
    rows = [
        (customer, month, mrr, None)
        for customer, history in mrr_by_customer.items()
        for month, mrr in zip(calendar.labels, history, strict=False)
    ]
    schema = (
        "customer_id string, calendar_month string, mrr decimal(28, 2), plans string"
    )
    spans_df = timeline.customer_mrr_to_spans(create_small_df(spark, rows, schema))

    waterfall_df = movements.waterfall(spans_df, calendar)
    assert collect_sorted_rows(waterfall_df) == [
        ("2024-01", 0, 42, 0, 0, 0, 42, 42, 3),
        ("2024-02", 42, 7, 0, 0, -27, 2, -20, 3),
        ("2024-03", 7, 10, 0, 0, -7, 10, 3, 1),
    ]
    assert collect_sorted_rows(
        movements.compute_waterfall_balance(waterfall_df).filter("NOT balanced"),
        "calendar_month",
        "diff",
    ) == [("2024-02", 20)]
    assert collect_sorted_rows(
        audits.find_unclassified_movements(spans_df, calendar),
        "customer_id",
        "cause",
        "unexplained_mrr",
    ) == [
        ("G", "positive_to_null", -10),
        ("I", "positive_to_negative", -10),
    ]
    assert collect_sorted_rows(cohorts.compute_retention(spans_df)) == [
        ("2024-01", 0, 3, 35, 35, 3, 100),
        ("2024-01", 1, 3, -5, 35, 3, Decimal("-14.3")),
        ("2024-01", 2, 1, 10, 35, 3, Decimal("28.6")),
    ]


def test_month_with_only_null_closing_mrr_passes_balance_check(spark):
    terms = [
        make_subscription("s1", "A", "2024-01-01", "2024-02-01"),
        make_subscription("s2", "A", "2024-02-01", "2024-03-01"),
    ]
    orders = [order("o1", "s1", "120"), order("o2", "s2", "120", exchange_rate=0)]
    waterfall_df = RevenueModel(
        table(spark, "subscriptions", terms), table(spark, "billing_orders", orders)
    ).waterfall
    assert collect_sorted_rows(movements.compute_waterfall_balance(waterfall_df))[
        1:
    ] == [("2024-02", 10, None, 0, None, True)]


@pytest.mark.parametrize(("seed", "partitions"), [(1, 1), (2, 5), (3, 64)])
def test_clean_inputs_always_balance_and_reconcile(spark, seed, partitions):
    rng = random.Random(seed)
    terms, orders = [], []
    for index in range(200):
        start_month = to_index("2022-06") + rng.randrange(48)
        term_dates = (
            f"{to_label(start_month)}-15",
            f"{to_label(start_month + rng.choice([1, 6, 12, 24]))}-15",
        )
        terms.append(
            make_subscription(f"s{index}", f"c{rng.randrange(40)}", *term_dates)
        )
        orders.append(
            order(
                f"o{index}",
                f"s{index}",
                Decimal(rng.randrange(10**6)) / 100,
                tax_percentage=0.19,
            )
        )
    model = RevenueModel(
        table(spark, "subscriptions", terms), table(spark, "billing_orders", orders)
    )

    with setting(spark, "spark.sql.shuffle.partitions", partitions):
        waterfall_rows = sorted(model.waterfall.collect())
        retention_rows = model.cohort_retention.collect()
    retained_mrr, acquired_mrr = Counter(), Counter()
    for row in retention_rows:
        retained_mrr[
            to_label(to_index(row.cohort_month) + row.month_number)
        ] += row.retained_mrr
        acquired_mrr[row.cohort_month] = row.cohort_mrr_month0
    closing_mrr = 0
    for month in waterfall_rows:
        assert month.start_of_period_mrr == closing_mrr
        closing_mrr += month.net_new_mrr
        assert (
            month.end_of_period_mrr == closing_mrr == retained_mrr[month.calendar_month]
        )
        assert month.new_mrr >= acquired_mrr[month.calendar_month]


def test_retention_matrix_pivots_all_months_from_first_renewal(spark, awkward_folder):
    expected = {}
    for cell in RevenueModel.read(spark, awkward_folder).cohort_retention.collect():
        row = expected.setdefault(
            cell.cohort_month, {"cohort_month": cell.cohort_month}
        )
        if cell.month_number >= 12:
            row |= {
                f"mrr_{cell.month_number}": cell.retained_mrr,
                f"pct_{cell.month_number}": cell.mrr_retention_pct,
            }
    actual = {
        row.cohort_month: {
            name: value for name, value in row.asDict().items() if value is not None
        }
        for row in retention.retention_matrix(spark, awkward_folder).collect()
    }
    assert actual == expected
