"""A small six-month dataset for tests with hand-calculated expected values."""

from __future__ import annotations

from decimal import Decimal

from revtide import Calendar, RevenueModel
from tests.support import order, make_subscription, table

CALENDAR = Calendar("2024-01", "2024-06")

SUBSCRIPTIONS = [
    make_subscription("s1", "A", "2024-01-15", "2024-03-15", "starter", 1),
    make_subscription("s2", "A", "2024-03-15", "2024-05-15", " PRO ", 3),
    make_subscription("s3", "A", "2024-05-15", "2025-05-15", "Pro", 2),
    make_subscription("s4", "B", "2024-01-31", "2024-03-01", "Starter", 0),
    make_subscription("s5", "B", "2024-05-01", "2024-06-30", "Starter", None),
    make_subscription("s6", "C", "2024-02-01", "2024-04-01", "enterprise PLUS", 5),
    make_subscription("s7", "C", "2024-03-01", "2024-04-01", "Starter", 1),
    make_subscription("s8", "D", "2023-11-10", "2024-02-10", "Pro", 1),
    make_subscription("s9", "E", "2024-04-05", "2024-04-25", "Pro", 1),
    make_subscription("s10", "F", "2024-01-01", "2025-01-01", "Pro", 1),
]
ORDERS = [
    order("o1", "s1", "142.80", tax_percentage=0.19),
    order("o2", "s2", "396.00", currency="USD", exchange_rate=1.1),
    order(
        "o3", "s3", "244.80", currency="GBP", exchange_rate="0.85", tax_percentage=0.2
    ),
    order("o4", "s4", "240.00", tax_percentage=None),
    order("o5", "s5", "120.00"),
    order("o6", "s6", "120.00"),
    order("o7", "s6", "120.00"),
    order("o8", "s7", "121.50"),
    order("o9", "s8", "600.00"),
    order("o10", "s9", "120.00"),
    order("o11", "s99", "120.00"),
]

# Columns: month, opening, new, expansion, contraction, lost, closing, net new, active customers.
EXPECTED_WATERFALL = [
    ("2024-01", 0, 80, 0, 0, 0, 80, 80, 3),
    ("2024-02", 80, 20, 0, 0, -50, 50, -30, 4),
    ("2024-03", 50, 0, Decimal("30.13"), 0, -20, Decimal("60.13"), Decimal("10.13"), 3),
    ("2024-04", Decimal("60.13"), 0, 0, 0, Decimal("-30.13"), 30, Decimal("-30.13"), 2),
    ("2024-05", 30, 10, 0, -10, 0, 30, 0, 2),
    ("2024-06", 30, 0, 0, 0, -10, 20, -10, 2),
]


def build_example_model(spark) -> RevenueModel:
    return RevenueModel(
        table(spark, "subscriptions", SUBSCRIPTIONS),
        table(spark, "billing_orders", ORDERS),
        CALENDAR,
    )
