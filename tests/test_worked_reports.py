"""Tests for reports on a three-customer dataset, with hand-calculated expected values."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from revtide import Calendar
from revtide.frames import create_small_df
from revtide.operators import audits
from revtide.operators.quality import profile_columns
from revtide.queries import billing, customers, revenue
from tests.support import (
    assert_same_rows,
    order,
    collect_sorted_rows,
    make_subscription,
    table,
    write_tables,
)

CALENDAR = Calendar("2024-01", "2024-04")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the input tables and return their directory.

    Starting in January, A's MRR is 10, 10, 30 and 30, and B's is 120, 60 and 60.
    C never subscribes, and D's order has an invalid exchange rate.
    """
    signup_dates = {"A": "2023-12-22", "B": "2023-12-31", "C": "2023-12-01", "D": "tbd"}
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        users=[
            (user_id, None, None, None, None, signup_date)
            for user_id, signup_date in signup_dates.items()
        ],
        subscriptions=[
            make_subscription("a1", "A", "2024-01-01", "2024-03-01", "Starter", 2),
            make_subscription("a2", "A", "2024-03-01", "2024-05-01", "Team", 5),
            make_subscription("b1", "B", "2024-01-04", "2024-02-04", "Team", 4),
            make_subscription("b2", "B", "2024-02-10", "2024-04-10", " team", 4),
            make_subscription("d1", "D", "2024-02-01", "2024-03-01"),
        ],
        billing_orders=[
            order("1", "a1", "120", "2023-12-28"),
            order("2", "a2", "360", "2024-03-01"),
            order("3", "b1", "2880", "2024-01-04", currency="USD", exchange_rate=2),
            order("4", "b2", "2880", "2024-01-04", currency="USD", exchange_rate=4),
            order(
                "5",
                "d1",
                "100",
                "2024-02-01",
                currency="usd",
                exchange_rate=0,
                tax_percentage=0.25,
            ),
        ],
    )


def test_deferred_revenue_opening_balance_includes_prior_billings(spark, folder):
    assert collect_sorted_rows(billing.deferred_revenue(spark, folder, CALENDAR)) == [
        ("2024-01", 120, 2160, 130, 2150),
        ("2024-02", 2150, 0, 70, 2080),
        ("2024-03", 2080, 360, 90, 2350),
        ("2024-04", 2350, 0, 30, 2320),
    ]


def test_invalid_exchange_rate_is_imputed_with_lower_median_of_latest_day(
    spark, folder
):
    expected_row = ("5", date(2024, 2, 1), "USD", date(2024, 1, 4), 2, 40)
    assert collect_sorted_rows(billing.exchange_rate_repair(spark, folder)) == [
        expected_row
    ]


def test_expansion_and_contraction_are_attributed_to_license_changes(spark, folder):
    assert collect_sorted_rows(revenue.expansion_drivers(spark, folder, CALENDAR)) == [
        ("2024-02", "contraction", "same_licenses", 1, -60, 0),
        ("2024-03", "expansion", "more_licenses", 1, 20, 3),
    ]


def test_plan_migrations_ignore_case_and_whitespace_differences(spark, folder):
    assert collect_sorted_rows(revenue.plan_migrations(spark, folder, CALENDAR)) == [
        ("2024-03", "Starter", "Team", 1, 20)
    ]


def test_revenue_concentration_counts_customers_covering_80_percent_of_mrr(
    spark, folder
):
    assert collect_sorted_rows(
        customers.revenue_concentration(spark, folder, CALENDAR)
    ) == [
        ("2024-01", 2, 130, 120, 120, 120, 1),
        ("2024-02", 2, 70, 60, 60, 60, 1),
        ("2024-03", 2, 90, 60, 60, 60, 2),
        ("2024-04", 1, 30, 30, 30, 30, 1),
    ]


def test_signup_conversion_distinguishes_subscribed_from_paying_users(spark, folder):
    expected = [(None, 1, 1, 0, 0.0, None), ("2023-12", 3, 2, 2, 200 / 3, 7.0)]
    assert_same_rows(
        customers.signup_conversion(spark, folder, CALENDAR).collect(), expected
    )


def test_renewal_requires_next_term_to_start_on_previous_end_date(spark, folder):
    assert collect_sorted_rows(customers.term_renewals(spark, folder, CALENDAR)) == [
        ("2024-01", 0, 0, None),
        ("2024-02", 1, 0, 0),
        ("2024-03", 2, 1, 50),
        ("2024-04", 1, 0, 0),
    ]


def test_mrr_adjustment_bridge_deducts_redeliveries_then_duplicate_terms_then_second_year(
    spark,
):
    subscriptions = [make_subscription("s", "A", "2023-02-01", "2024-03-01")] * 2
    orders = [
        order("1", "s", "120"),
        order("1", "s", "120", loaded_at=datetime(2024, 2, 1)),
    ]
    orders += [
        order("1", "s", "120", note="corrected"),
        order(None, "s", "12"),
        order(None, "s", "12"),
    ]
    bridge_df = audits.mrr_adjustment_bridge(
        table(spark, "subscriptions", subscriptions),
        table(spark, "billing_orders", orders),
        CALENDAR,
    )
    assert collect_sorted_rows(bridge_df)[:2] == [
        ("2024-01", 64, 20, 22, 0, 22),
        ("2024-02", 64, 20, 22, 22, 0),
    ]


def test_profile_columns_counts_nulls_distinct_values_and_code_points(spark):
    populated_df = create_small_df(
        spark,
        [("é😀", 1), ("é😀", 2), ("NA", None), (None, None)],
        "name string, n int",
    )
    assert collect_sorted_rows(
        profile_columns(
            {"filled": populated_df, "empty": populated_df.select("name").limit(0)}
        )
    ) == [
        ("empty", "name", 0, 0, 0, 0),
        ("filled", "n", 4, 2, 2, None),
        ("filled", "name", 4, 1, 2, 6),
    ]
