"""Incrementally refresh customer MRR from late-arriving orders, corrections and subscription changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from revtide.frames import apply_deltas, materialize, run_concurrently, union_all
from revtide.functions.columns import aliased_columns
from revtide.functions.money import total
from revtide.joins import SaltCounts, shuffled_join
from revtide.months import DEFAULT_CALENDAR, Calendar
from revtide.operators import staging, timeline
from revtide.operators.ranges import RANGE_COLUMNS
from revtide.plans.stores import START, OrderStore, SubscriptionStore, TimelineStore
from revtide.sources.batch_tables import KeyedTable
from revtide.sources.storage import short_lived

_BILLING_TOTALS_SCHEMA = (
    "subscription_id string, n_orders bigint, n_priced bigint, mrr decimal(28, 2)"
)
_REVENUE_SCHEMA = """
    ownership struct<customer_id: string, subscription_id: string>, customer_id string,
    first_month int, last_month int, mrr decimal(28, 2), plans array<string>
"""
_OWNERSHIP_KEY_EXPR = "struct(customer_id, subscription_id) AS ownership"
_PARTIAL_SUFFIX = ".partial"


class CustomerMrrRefresh:
    """Incrementally maintains the orders, subscriptions and derived customer MRR tables under ``folder``.

    Two intermediate tables hold billing totals per subscription and term revenue per customer. A batch updates all
    five tables in turn, with at most one lookup in each, on that table's clustering key.

    Each table commits a batch independently, and the affected keys are derived from the committed data. Retrying a
    batch after a failure therefore runs only the missing steps. If a different batch arrives first, whatever the
    interrupted batch had already merged is propagated to customer MRR before the new batch is applied.
    """

    def __init__(
        self, spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
    ) -> None:
        self._spark = spark
        self._calendar = calendar
        self._billed = KeyedTable(
            spark,
            f"{folder}/billed_subscriptions",
            _BILLING_TOTALS_SCHEMA,
            "subscription_id",
            unique=True,
        )
        self._revenue = KeyedTable(
            spark,
            f"{folder}/term_revenue",
            _REVENUE_SCHEMA,
            "ownership",
            cluster_by="customer_id",
        )
        self.orders = OrderStore(spark, folder)
        self.subscriptions = SubscriptionStore(spark, folder)
        self.timeline = TimelineStore(spark, folder)

    def start(self, subscriptions: DataFrame, billing_orders: DataFrame) -> None:
        """Run the initial load of all tables. Orders are deduplicated by ``order_id``."""
        if self.timeline.table.has(START):
            return

        def initialize_orders() -> None:
            self.orders.start(billing_orders)
            self._billed.replace(
                START,
                apply_deltas(
                    self._billed.read(),
                    ["subscription_id"],
                    _compute_billing_deltas(self.orders.read()),
                ),
            )

        run_concurrently(
            self._spark,
            initialize_orders,
            partial(self.subscriptions.start, subscriptions),
        )
        salts = self.subscriptions.table.salts()
        self._revenue.replace(
            START,
            self._term_revenue(self.subscriptions.read(), self._billed.read(), salts),
        )
        self.timeline.start(timeline.build_customer_spans(self._revenue.read()))

    def apply(
        self, batch_id: str, changes: DataFrame, incoming_orders: DataFrame
    ) -> None:
        """Merge subscription changes and incoming orders, then recompute only the affected customers."""
        if self.timeline.table.has(batch_id):
            return
        with short_lived(self._spark):
            for interrupted_id in self._unfinished() - {batch_id}:
                self._carry_through(
                    interrupted_id, f"{interrupted_id}{_PARTIAL_SUFFIX}", changes=None
                )
            self.orders.merge(batch_id, incoming_orders)
            self._carry_through(batch_id, batch_id, changes)

    def read(self) -> DataFrame:
        """Return the current customer MRR table."""
        return timeline.customer_months(self.timeline.read())

    def _unfinished(self) -> set[str]:
        """Return the IDs of batches committed to the orders table but not yet to customer MRR."""
        completed_ids = {
            batch_id.removesuffix(_PARTIAL_SUFFIX)
            for batch_id in self.timeline.table.appended()
        }
        return self.orders.table.appended() - completed_ids

    def _carry_through(
        self, batch_id: str, output_batch_id: str, changes: DataFrame | None
    ) -> None:
        """Run all steps after the orders merge. If ``changes`` is None, use only the batch's already merged changes."""
        changed_subscriptions = (
            self.subscriptions.table.read_batch(batch_id)
            if changes is None
            else changes
        )
        affected_df = materialize(
            self._touched(batch_id, changed_subscriptions), "touched"
        )
        subscriptions, billing_totals = run_concurrently(
            self._spark,
            partial(self.subscriptions.merge_and_read, batch_id, changes, affected_df),
            partial(self._rebill, batch_id, affected_df),
        )

        # A row with a null month range is a tombstone for an ownership key that was removed or no longer has revenue.
        previous_subscriptions, _ = self.subscriptions.effect(batch_id)
        tombstones = union_all(previous_subscriptions, subscriptions).selectExpr(
            _OWNERSHIP_KEY_EXPR, "customer_id"
        )
        revenue = union_all(
            self._term_revenue(subscriptions, billing_totals), tombstones
        )
        aggregated_revenue = revenue.groupBy(
            "ownership", "customer_id", *RANGE_COLUMNS, "plans"
        ).agg(*aliased_columns(mrr=total("mrr")))
        self._revenue.append(output_batch_id, aggregated_revenue)

        affected_customers = (
            self._revenue.read_batch(output_batch_id).select("customer_id").distinct()
        )
        terms = self._revenue.read(keys=affected_customers).filter(
            "first_month IS NOT NULL"
        )
        self.timeline.merge(
            output_batch_id, timeline.build_customer_spans(terms), affected_customers
        )

    def _touched(self, batch_id: str, changed_subscriptions: DataFrame) -> DataFrame:
        """Return each affected subscription with its billing deltas, which are null if it had no order changes."""
        old_orders, new_orders = self.orders.effect(batch_id)
        null_deltas = changed_subscriptions.select("subscription_id").to(
            self._billed.schema
        )
        deltas = apply_deltas(
            null_deltas,
            ["subscription_id"],
            _compute_billing_deltas(new_orders),
            _compute_billing_deltas(old_orders),
        )
        return deltas.filter("subscription_id IS NOT NULL")

    def _rebill(self, batch_id: str, affected_df: DataFrame) -> DataFrame:
        """Update and return the billing totals of the subscriptions in ``affected_df``."""
        current_totals = self._billed.read(keys=affected_df)
        if self._billed.has(batch_id):
            return current_totals
        self._billed.append(
            batch_id,
            apply_deltas(
                current_totals,
                ["subscription_id"],
                affected_df.filter("n_orders IS NOT NULL"),
            ),
        )
        return self._billed.read_batch(batch_id)

    def _term_revenue(
        self,
        subscriptions: DataFrame,
        billing_totals: DataFrame,
        salts: SaltCounts | None = None,
    ) -> DataFrame:
        subscription_mrr = billing_totals.filter("n_orders > 0").selectExpr(
            "subscription_id", "if(n_priced > 0, mrr, NULL) AS mrr"
        )
        terms = shuffled_join(
            staging.clean_terms(subscriptions),
            subscription_mrr,
            ["subscription_id"],
            salts=salts,
        )
        return timeline.compute_term_revenue(terms, self._calendar, _OWNERSHIP_KEY_EXPR)


def _compute_billing_deltas(orders: DataFrame) -> DataFrame:
    """Return each order's contribution to its subscription's billing totals."""
    return staging.price_orders(orders).selectExpr(
        "subscription_id", "1 AS n_orders", "int(mrr IS NOT NULL) AS n_priced", "mrr"
    )
