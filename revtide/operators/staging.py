"""Staging: convert raw orders to net EUR amounts, clean raw subscriptions into terms, and join the two."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from revtide.functions.checkout import (
    extract_checkout_fields,
    parse_json_rate,
    parse_checkout,
)
from revtide.functions.cleaning import clamp_licenses, normalise_plan_name
from revtide.functions.columns import column_mapping, aliased_columns
from revtide.functions.dates import (
    month_index,
    month_label,
    date_to_month_index,
    parse_utc_date,
)
from revtide.functions.money import monthly_amount, net_in_eur, net_of_tax, total
from revtide.joins import SaltCounts, balanced_join, many_to_many_join
from revtide.months import MONTHS_PER_YEAR
from revtide.sources import schemas

NET_ORDER_COLUMNS = (
    "order_id",
    "subscription_id",
    "order_date",
    "gross_amount",
    "currency",
    "exchange_rate",
    "tax_rate",
    "net_local",
    "net_eur",
)
TERM_COLUMNS = (
    "subscription_id",
    "customer_id",
    "plan_name",
    "number_of_licenses",
    "start_date",
    "end_date",
)


def parse_checkout_metadata(orders: DataFrame) -> DataFrame:
    """Add ``is_object``, ``currency``, ``exchange_rate``, ``tax_rate`` and ``has_tax`` from the checkout JSON.

    A missing tax percentage is treated as tax-free. An unparseable one yields a null ``tax_rate``.
    """
    fields = column_mapping(
        is_object="_checkout IS NOT NULL",
        currency="_checkout.currency",
        exchange_rate=parse_json_rate(
            "_checkout.exchange_rate", "checkout_metadata", "exchange_rate"
        ),
        tax_rate=parse_json_rate(
            "coalesce(_checkout.tax_percentage, '0')",
            "checkout_metadata",
            "tax_percentage",
        ),
        has_tax="_checkout.tax_percentage IS NOT NULL",
    )
    return (
        orders.withColumn("_checkout", parse_checkout("checkout_metadata"))
        .withColumn("_checkout", extract_checkout_fields("_checkout"))
        .withColumns(fields)
        .drop("_checkout")
    )


def price_orders(
    orders: DataFrame, months_per_order: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Parse the checkout JSON and ``order_date``, and add ``net_local``, ``net_eur`` and ``mrr``. No rows are dropped."""
    derived_columns = column_mapping(
        order_date=parse_utc_date("order_date"),
        net_local=net_of_tax("gross_amount", "tax_rate"),
        net_eur=net_in_eur("gross_amount", "tax_rate", "exchange_rate"),
    )
    return with_mrr(
        parse_checkout_metadata(orders).withColumns(derived_columns), months_per_order
    )


def hash_order() -> Column:
    """Return the SHA-256 hash of a raw order's values, used to detect exact duplicates."""
    return expr(f"unhex(sha2(to_json(struct({', '.join(schemas.ORDERS.names)})), 256))")


def with_mrr(
    net_orders: DataFrame, months_per_order: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Add each order's ``mrr``, assuming it pays for ``months_per_order`` months regardless of its term length."""
    return net_orders.withColumn("mrr", monthly_amount("net_eur", months_per_order))


def uppercase_currency(orders: DataFrame) -> DataFrame:
    """Convert ``currency`` to upper case, for reports that treat it as case-insensitive."""
    return orders.withColumns(column_mapping(currency="upper(currency)"))


def clean_terms(subscriptions: DataFrame) -> DataFrame:
    """Normalise plans, licence counts and dates, and add each term's month range, excluding the end date's month."""
    cleaned_columns = column_mapping(
        plan_name=normalise_plan_name("plan_name"),
        number_of_licenses=clamp_licenses("number_of_licenses"),
        start_date=parse_utc_date("start_date"),
        end_date=parse_utc_date("end_date"),
    )
    range_columns = column_mapping(
        first_month=date_to_month_index("start_date"),
        last_month=date_to_month_index("end_date") - 1,
    )
    return subscriptions.withColumns(cleaned_columns).withColumns(range_columns)


def flag_linked_orders(orders: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add ``is_linked``: whether the order's subscription exists. Duplicate subscriptions do not fan out the join."""
    subscription_ids = (
        subscriptions.select("subscription_id")
        .distinct()
        .selectExpr("*", "true AS is_linked")
    )
    joined = balanced_join(orders, subscription_ids, ["subscription_id"], "left")
    return joined.select(
        *orders.columns, *aliased_columns(is_linked="is_linked IS NOT NULL")
    )


def drop_orphan_orders(orders: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Keep the orders whose subscription exists."""
    return (
        flag_linked_orders(orders, subscriptions).filter("is_linked").drop("is_linked")
    )


def join_terms_to_orders(terms: DataFrame, priced_orders: DataFrame) -> DataFrame:
    """Return one row per term and order of the same subscription, with the order's ``order_id`` and ``mrr``."""
    return many_to_many_join(
        priced_orders.select("subscription_id", "order_id", "mrr"),
        terms,
        ["subscription_id"],
    )


def aggregate_term_billing(
    terms: DataFrame,
    priced_orders: DataFrame,
    extra_group_columns: Sequence[str] = (),
    skew_probe: Callable[[], SaltCounts] | None = None,
) -> DataFrame:
    """Return one row per billed term with its order totals: ``n_orders``, ``net_eur`` and ``mrr``.

    This gives the same sums as :func:`join_terms_to_orders` without the many-to-many join: a subscription's orders
    are pre-aggregated before the shuffle, however many there are. Orders are also grouped by ``extra_group_columns``.
    ``skew_probe`` detects hot keys in the terms; see ``joins.balanced_join``.
    """
    order_totals = priced_orders.groupBy("subscription_id", *extra_group_columns).agg(
        *aliased_columns(
            n_orders="count(*)", net_eur=total("net_eur"), mrr=total("mrr")
        )
    )
    return balanced_join(terms, order_totals, ["subscription_id"], probe=skew_probe)


def active_window_columns() -> list[Column]:
    """Return the output columns for a term's month range."""
    return aliased_columns(
        first_mrr_month=month_label("first_month"),
        last_mrr_month=month_label("last_month"),
    )


def format_priced_subscriptions(
    term_orders: DataFrame, *leading_columns: str
) -> DataFrame:
    """Format the result of :func:`join_terms_to_orders` as the priced subscriptions table, ``leading_columns`` first."""
    return term_orders.select(
        *leading_columns, *TERM_COLUMNS, *active_window_columns(), "mrr"
    )


def restore_term_ranges(priced_subscriptions: DataFrame) -> DataFrame:
    """Restore ``first_month`` and ``last_month`` from the month labels of a priced subscriptions table."""
    range_columns = column_mapping(
        first_month=month_index("first_mrr_month"),
        last_month=month_index("last_mrr_month"),
    )
    return priced_subscriptions.withColumns(range_columns)
