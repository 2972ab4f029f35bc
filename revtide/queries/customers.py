"""Customer-level and contract term reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtide.months import DEFAULT_CALENDAR, Calendar
from revtide.operators import customers, staging, terms
from revtide.plans.model import RevenueModel
from revtide.sources.tables import read_for_parsing, read_table


def customer_spells(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each customer's spells (consecutive paying months), with their revenue and the gaps between them."""
    return customers.build_spell_report(
        RevenueModel.read(spark, folder, calendar).spans, calendar
    )


def customer_summary(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each customer's cohort, lifetime revenue, peak and current MRR, and revenue rank."""
    return customers.summarize_customers(
        RevenueModel.read(spark, folder, calendar).spans, calendar
    )


def top_movers(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the top ten customers per month by new, expansion, contraction and lost MRR."""
    return customers.rank_top_movers(
        RevenueModel.read(spark, folder, calendar).spans, calendar
    )


def revenue_concentration(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Measure how concentrated each month's MRR is among the largest customers."""
    return customers.compute_revenue_concentration(
        RevenueModel.read(spark, folder, calendar).spans
    )


def signup_conversion(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the number of users who subscribed and paid, and their time to convert, per signup month."""
    model = RevenueModel.read(spark, folder, calendar)
    return customers.compute_signup_conversion(
        read_table(spark, folder, "users"), model.terms, model.spans
    )


def overlapping_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terms that overlap other terms of the same customer."""
    return terms.count_overlaps(_read_terms(spark, folder))


def renewal_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each term through its renewal chain back to the original sale."""
    return terms.resolve_renewal_chains(_read_terms(spark, folder))


def term_renewals(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the share of terms ending in each month that are renewed on their end date."""
    return terms.count_term_renewals(_read_terms(spark, folder), calendar)


def _read_terms(spark: SparkSession, folder: str) -> DataFrame:
    return staging.clean_terms(read_for_parsing(spark, folder, "subscriptions"))
