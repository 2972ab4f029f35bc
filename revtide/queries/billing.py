"""Billings, deferred revenue and month-end closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtide.months import DEFAULT_CALENDAR, Calendar
from revtide.operators import billing
from revtide.plans.model import RevenueModel
from revtide.plans.month_close import MonthCloseSnapshots
from revtide.sources.storage import new_scratch_path


def billings_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly gross billings, tax, net revenue and refunds per billing currency."""
    return billing.monthly_billings(RevenueModel.read(spark, folder).net_orders)


def deferred_revenue(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the monthly balance of revenue that is billed but not yet recognized as MRR."""
    model = RevenueModel.read(spark, folder, calendar)
    return billing.deferred_revenue(model.terms, model.priced_orders, calendar)


def exchange_rate_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Impute EUR amounts for orders without a valid exchange rate, using the rates on other orders."""
    return billing.repair_exchange_rates(RevenueModel.read(spark, folder).net_orders)


def month_close_snapshots(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Backfill and return month-end MRR snapshots with restatements from late orders, partitioned by close month."""
    path = f"{output_folder or new_scratch_path(spark, 'closes')}/month_closes"
    snapshots = MonthCloseSnapshots(RevenueModel.read(spark, folder, calendar), path)
    snapshots.backfill()
    return snapshots.read()
