"""Jobs that build and incrementally update persisted tables. Rerunning with the same ``output_folder`` resumes a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtide.months import DEFAULT_CALENDAR, Calendar
from revtide.plans.batches import in_batches
from revtide.plans.inbox import OrderInbox
from revtide.plans.layers import LayeredBuild
from revtide.plans.model import RevenueModel
from revtide.plans.refresh import CustomerMrrRefresh
from revtide.plans.stores import HistoryStore, OrderStore, SubscriptionStore
from revtide.sources.storage import new_scratch_path
from revtide.sources.tables import read_change_log, read_for_parsing, read_table


def model_build_resume(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Persist the staging layer in one run, resume the build in a second, and report what each run built."""
    output_folder = output_folder or new_scratch_path(spark, "layers")
    LayeredBuild(RevenueModel.read(spark, folder, calendar), output_folder).run(
        through="staging"
    )
    resumed_build = LayeredBuild(
        RevenueModel.read(spark, folder, calendar), output_folder
    )
    resumed_build.run()
    return resumed_build.report()


def order_files_ingest(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Ingest the incoming order files, quarantine invalid records, and return every record with its status."""
    return _load_order_inbox(
        spark, folder, output_folder or new_scratch_path(spark, "inbox")
    ).records()


def orders_upsert(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Upsert incoming orders and corrections into the billing orders, keeping the latest version of each order."""
    output_folder = output_folder or new_scratch_path(spark, "orders")
    store = OrderStore(spark, output_folder)
    store.start(read_table(spark, folder, "billing_orders"))
    for batch_id, orders_df in _load_order_batches(
        spark, folder, output_folder
    ).items():
        store.merge(batch_id, orders_df)
    return store.read()


def subscriptions_merge(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Apply the change log's inserts, updates and deletes to the subscriptions."""
    store = SubscriptionStore(
        spark, output_folder or new_scratch_path(spark, "subscriptions")
    )
    store.start(read_table(spark, folder, "subscriptions"))
    for batch_id, changes_df in _load_change_batches(spark, folder).items():
        store.merge(batch_id, changes_df)
    return store.read()


def subscription_history(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 subscription history from the change log, with a validity interval for each version."""
    store = HistoryStore(spark, output_folder or new_scratch_path(spark, "history"))
    for batch_id, changes_df in _load_change_batches(spark, folder).items():
        store.merge(batch_id, changes_df)
    return store.read()


def customer_mrr_refresh(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Incrementally refresh customer MRR from incoming orders and subscription changes, without a full rebuild."""
    output_folder = output_folder or new_scratch_path(spark, "refresh")
    refresh = CustomerMrrRefresh(spark, f"{output_folder}/refresh", calendar)
    refresh.start(
        read_table(spark, folder, "subscriptions"),
        read_table(spark, folder, "billing_orders"),
    )
    change_batches = _load_change_batches(spark, folder)
    order_batches = _load_order_batches(spark, folder, output_folder)
    for change_batch_id, order_batch_id in zip(
        change_batches, order_batches, strict=True
    ):
        refresh.apply(
            f"{change_batch_id}_{order_batch_id}",
            change_batches[change_batch_id],
            order_batches[order_batch_id],
        )
    return refresh.read()


def _load_order_inbox(
    spark: SparkSession, folder: str, output_folder: str
) -> OrderInbox:
    inbox = OrderInbox(spark, f"{output_folder}/inbox")
    inbox.load(read_for_parsing(spark, folder, "order_files"))
    return inbox


def _load_order_batches(
    spark: SparkSession, folder: str, output_folder: str
) -> dict[str, DataFrame]:
    return in_batches(
        _load_order_inbox(spark, folder, output_folder).orders(), "received_at"
    )


def _load_change_batches(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return in_batches(read_change_log(spark, folder), "position")
