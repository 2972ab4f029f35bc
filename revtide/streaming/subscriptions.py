"""Streaming jobs that consume new subscriptions or subscription changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revtide.frames import apply_deltas, run_concurrently, union_all
from revtide.months import DEFAULT_CALENDAR, Calendar
from revtide.operators import staging
from revtide.operators.breakdowns import active_licenses
from revtide.plans.stores import START, SubscriptionStore
from revtide.sources.batch_tables import BatchTable
from revtide.streaming.job import StreamJob

_TERM_SCHEMA = """
    subscription_id string, customer_id string, plan_name string, number_of_licenses int, start_date date, end_date date
"""


class PricedSubscriptionStream(StreamJob):
    """Join an order stream to a subscription stream, regardless of which side arrives first.

    A match can arrive arbitrarily late, so all rows are buffered indefinitely. The buffers are Parquet tables rather
    than stream-stream join state, which would put all of a subscription's orders in one task's state store.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        mrr_field = "mrr decimal(18, 2)"
        make_buffer = partial(BatchTable, spark, cluster_by="subscription_id")
        self._terms = make_buffer(
            f"{output_dir}/waiting_terms",
            f"{_TERM_SCHEMA}, first_month int, last_month int",
        )
        self._orders = make_buffer(
            f"{output_dir}/waiting_orders",
            f"subscription_id string, order_id string, {mrr_field}",
        )
        self._pairs = BatchTable(
            spark,
            f"{output_dir}/priced_subscriptions",
            f"order_id string, {_TERM_SCHEMA}, first_mrr_month string, last_mrr_month string, {mrr_field}",
        )

    def start(
        self,
        subscriptions: DataFrame,
        orders: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        tagged_streams = subscriptions.selectExpr(
            "*", "false AS is_order"
        ), orders.selectExpr("*", "true AS is_order")
        return self._follow(union_all(*tagged_streams), trigger_interval)

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        run_concurrently(
            self.spark,
            partial(
                self._terms.append,
                batch_id,
                staging.clean_terms(batch_df.filter("NOT is_order")),
            ),
            partial(
                self._orders.append,
                batch_id,
                staging.price_orders(batch_df.filter("is_order")),
            ),
        )
        new_terms = self._terms.read_batch(batch_id)
        new_orders = self._orders.read_batch(batch_id)
        earlier_terms = self._terms.read(before=batch_id, keys=new_orders, exact=False)
        earlier_orders = self._orders.read(before=batch_id, keys=new_terms, exact=False)
        # Emit each match once, when its later row arrives. Matches within one batch come from the new-orders join.
        joined = union_all(
            staging.join_terms_to_orders(
                union_all(earlier_terms, new_terms), new_orders
            ),
            staging.join_terms_to_orders(new_terms, earlier_orders),
        )
        self._pairs.append(
            batch_id, staging.format_priced_subscriptions(joined, "order_id")
        )

    def read(self) -> DataFrame:
        return self._pairs.read()


class ActiveLicenseStream(StreamJob):
    """Maintain subscription and license counts per plan and month, retracting old values on update or delete."""

    _SCHEMA = "calendar_month string, plan_name string, n_subscriptions bigint, licenses bigint"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        calendar: Calendar = DEFAULT_CALENDAR,
    ) -> None:
        super().__init__(spark, output_dir)
        self._calendar = calendar
        self._subscriptions = SubscriptionStore(spark, output_dir)
        self._totals = BatchTable(spark, f"{output_dir}/active_licenses", self._SCHEMA)

    def start(
        self,
        subscriptions: DataFrame,
        changes: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start consuming ``changes``. ``subscriptions`` is the initial snapshot for a new output directory."""
        run_concurrently(
            self.spark,
            partial(self._subscriptions.start, subscriptions),
            partial(self._totals.replace, START, self._count(subscriptions)),
        )
        return self._follow(changes, trigger_interval)

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        self._subscriptions.merge(batch_id, batch_df)
        retractions, additions = map(self._count, self._subscriptions.effect(batch_id))
        totals = apply_deltas(
            self._totals.read(), ["calendar_month", "plan_name"], additions, retractions
        )
        self._totals.replace(batch_id, totals.filter("n_subscriptions > 0"))

    def read(self) -> DataFrame:
        return self._totals.read()

    def _count(self, subscriptions: DataFrame) -> DataFrame:
        return active_licenses(staging.clean_terms(subscriptions), self._calendar)
