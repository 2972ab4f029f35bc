"""The revenue model: every layer from raw subscriptions and orders to the marts, as DataFrames."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from revtide.months import DEFAULT_CALENDAR, MONTHS_PER_YEAR, Calendar
from revtide.operators import cohorts, movements, ranges, staging, timeline
from revtide.sources.tables import read_for_parsing

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class RevenueModel:
    """Composes the operators into a pipeline. Nothing is persisted: each layer is a lazy plan built on first access.

    ``months_per_order`` is the number of months that each order is assumed to cover.
    """

    subscriptions: DataFrame
    orders: DataFrame
    calendar: Calendar = DEFAULT_CALENDAR
    months_per_order: int = MONTHS_PER_YEAR

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
    ) -> RevenueModel:
        """Create a model from the Parquet tables ``subscriptions`` and ``billing_orders`` in ``folder``."""
        subscriptions, orders = (
            read_for_parsing(spark, folder, name)
            for name in ("subscriptions", "billing_orders")
        )
        return cls(subscriptions, orders, calendar)

    def unclipped(self) -> RevenueModel:
        """Return the model with an inferred calendar, from the earliest billed month to the last churn month."""
        calendar = timeline.infer_calendar(self.billed_terms)
        if calendar is None:
            log.info(
                "no billed term covers a month, so every calendar gives empty results"
            )
            return self
        log.info(
            "the calendar runs from %s to %s", calendar.first_month, calendar.last_month
        )
        return replace(self, calendar=calendar)

    @cached_property
    def terms(self) -> DataFrame:
        """All subscription rows, cleaned, with their month range."""
        return staging.clean_terms(self.subscriptions)

    @cached_property
    def priced_orders(self) -> DataFrame:
        """All orders, including orphans, with their net amounts and MRR."""
        return staging.price_orders(self.orders, self.months_per_order)

    @cached_property
    def pairs(self) -> DataFrame:
        """Terms joined to their orders, one row per term and order."""
        return staging.join_terms_to_orders(self.terms, self.priced_orders)

    @cached_property
    def billed_terms(self) -> DataFrame:
        """Terms with their aggregated order totals."""
        return staging.aggregate_term_billing(self.terms, self.priced_orders)

    @cached_property
    def spans(self) -> DataFrame:
        """The customer timeline; see :mod:`revtide.operators.timeline`."""
        return timeline.build_customer_spans(
            timeline.compute_term_revenue(self.billed_terms, self.calendar)
        )

    @cached_property
    def net_orders(self) -> DataFrame:
        """Orders that match a subscription, net of tax and converted to EUR."""
        return staging.drop_orphan_orders(
            self.priced_orders.select(*staging.NET_ORDER_COLUMNS), self.subscriptions
        )

    @cached_property
    def priced_subscriptions(self) -> DataFrame:
        """One row per subscription row and order, with the active months and the order's MRR."""
        return staging.format_priced_subscriptions(self.pairs)

    @cached_property
    def calendar_months(self) -> DataFrame:
        """The reporting months."""
        return ranges.with_calendar_month(
            ranges.calendar_months(self.orders.sparkSession, self.calendar)
        )

    @cached_property
    def subscription_months(self) -> DataFrame:
        """Priced subscriptions, exploded to one row per active month."""
        return timeline.subscription_months(self.pairs, self.calendar)

    @cached_property
    def customer_mrr(self) -> DataFrame:
        """MRR and plans per customer and month."""
        return timeline.customer_months(self.spans)

    @cached_property
    def customer_movements(self) -> DataFrame:
        """Month-over-month MRR movements per customer, with a churn row after each run of consecutive months."""
        return movements.customer_movements(
            movements.compute_transitions(self.spans, self.calendar)
        )

    @cached_property
    def merged_movements(self) -> DataFrame:
        """Movements deduplicated to one row per customer and month. Only a null ``customer_id`` can have duplicates."""
        null_customer_movements = movements.deduplicate_movements(
            self.customer_movements.filter("customer_id IS NULL")
        )
        return timeline.drop_null_customers(self.customer_movements).unionByName(
            null_customer_movements
        )

    @cached_property
    def waterfall(self) -> DataFrame:
        """The monthly MRR waterfall."""
        return movements.waterfall(self.spans, self.calendar)

    @cached_property
    def customer_cohorts(self) -> DataFrame:
        """Each customer's cohort."""
        return cohorts.assign_cohorts(self.spans)

    @cached_property
    def cohort_activity(self) -> DataFrame:
        """Each customer's active months, numbered from the cohort month."""
        return cohorts.activity(self.spans)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        """Customers and MRR retained per cohort and month number."""
        return cohorts.compute_retention(self.spans)
