"""Row-level staging queries that prepare orders and subscriptions for the revenue model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtide.functions.cleaning import clamp_licenses, normalise_plan_name
from revtide.functions.columns import aliased_columns
from revtide.months import DEFAULT_CALENDAR, Calendar
from revtide.operators import breakdowns, staging
from revtide.plans.model import RevenueModel
from revtide.sources.tables import read_for_parsing, read_table


def checkout_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the currency, exchange rate and tax rate from each order's checkout JSON."""
    parsed_df = staging.parse_checkout_metadata(
        read_for_parsing(spark, folder, "billing_orders")
    )
    return parsed_df.select(
        "order_id", "is_object", "currency", "exchange_rate", "tax_rate"
    )


def linked_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw orders that have a matching subscription."""
    return staging.drop_orphan_orders(
        read_table(spark, folder, "billing_orders"),
        read_table(spark, folder, "subscriptions"),
    )


def net_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders that have a matching subscription, net of tax and converted to EUR."""
    return RevenueModel.read(spark, folder).net_orders


def plan_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subscription's raw and normalised plan name."""
    subscriptions_df = read_table(spark, folder, "subscriptions")
    return subscriptions_df.select(
        "subscription_id",
        *aliased_columns(
            raw_plan_name="plan_name", plan_name=normalise_plan_name("plan_name")
        ),
    )


def licence_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subscription's raw licence count and the count clamped to a minimum of one."""
    license_columns = aliased_columns(
        raw_licenses="number_of_licenses",
        number_of_licenses=clamp_licenses("number_of_licenses"),
    )
    return read_table(spark, folder, "subscriptions").select(
        "subscription_id", *license_columns
    )


def active_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subscription's start and end dates, and the first and last month in which it contributes MRR."""
    terms_df = staging.clean_terms(read_for_parsing(spark, folder, "subscriptions"))
    return terms_df.select(
        "subscription_id", "start_date", "end_date", *staging.active_window_columns()
    )


def priced_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned subscriptions joined with the MRR of each of their orders."""
    return RevenueModel.read(spark, folder).priced_subscriptions


def subscription_months(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Explode each priced subscription into one row per reporting month of its term."""
    return RevenueModel.read(spark, folder, calendar).subscription_months


def country_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users with country aliases normalised, so geographic reports group correctly."""
    return breakdowns.normalise_countries(read_table(spark, folder, "users"))
