"""Launch the streaming jobs on file-based sources."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revtide.months import DEFAULT_CALENDAR, Calendar
from revtide.sources.tables import read_table
from revtide.streaming.job import read_arrivals
from revtide.streaming.orders import (
    DailyBillingStream,
    NetOrderStream,
    OrderDedupStream,
)
from revtide.streaming.subscriptions import (
    ActiveLicenseStream,
    PricedSubscriptionStream,
)
from revtide.streaming.waterfall import WaterfallStream

JOBS = (
    "net_orders",
    "order_dedup",
    "daily_billings",
    "mrr_waterfall",
    "priced_subscriptions",
    "active_licenses",
)


@dataclass(frozen=True)
class StreamLauncher:
    """Start streaming jobs, with one method per entry in ``JOBS``. Each job stores its state in ``<output>/<job>``.

    ``tables`` is the directory of static raw tables. New Parquet files land in ``<arrivals>/<raw table name>``.
    """

    spark: SparkSession
    tables: str
    arrivals: str
    output: str
    calendar: Calendar = DEFAULT_CALENDAR
    every: str | None = None

    def net_orders(self) -> StreamingQuery:
        job = NetOrderStream(
            self.spark, f"{self.output}/net_orders", self._subscriptions()
        )
        return job.start(self._arriving("billing_orders"), self.every)

    def order_dedup(self) -> StreamingQuery:
        job = OrderDedupStream(self.spark, f"{self.output}/order_dedup")
        return job.start(self._arriving("billing_orders"), self.every)

    def daily_billings(self) -> StreamingQuery:
        job = DailyBillingStream(
            self.spark, f"{self.output}/daily_billings", self._subscriptions()
        )
        return job.start(self._arriving("billing_orders"), self.every)

    def mrr_waterfall(self) -> StreamingQuery:
        job = WaterfallStream(
            self.spark,
            f"{self.output}/mrr_waterfall",
            self._subscriptions(),
            self.calendar,
        )
        return job.start(self._arriving("billing_orders"), self.every)

    def priced_subscriptions(self) -> StreamingQuery:
        job = PricedSubscriptionStream(
            self.spark, f"{self.output}/priced_subscriptions"
        )
        return job.start(
            self._arriving("subscriptions"),
            self._arriving("billing_orders"),
            self.every,
        )

    def active_licenses(self) -> StreamingQuery:
        job = ActiveLicenseStream(
            self.spark, f"{self.output}/active_licenses", self.calendar
        )
        return job.start(
            self._subscriptions(), self._arriving("subscription_changes"), self.every
        )

    def _subscriptions(self) -> DataFrame:
        return read_table(self.spark, self.tables, "subscriptions")

    def _arriving(self, table_name: str) -> DataFrame:
        return read_arrivals(self.spark, f"{self.arrivals}/{table_name}", table_name)
