"""Streaming jobs that process orders, either alone or joined to a static subscriptions table."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revtide.frames import apply_deltas, cached, run_concurrently, union_all
from revtide.joins import bloom_prefilter
from revtide.operators import billing, staging
from revtide.session import defaults
from revtide.sources import schemas
from revtide.sources.batch_tables import BatchTable, KeyedTable
from revtide.streaming.job import StreamJob

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state store's row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class NetOrderStream(StreamJob):
    """Stage incoming orders. Orders with no matching subscription are written to ``orphans`` unchanged."""

    _SCHEMA = """
        order_id string, subscription_id string, order_date date, gross_amount decimal(18, 2), currency string,
        exchange_rate decimal(14, 6), tax_rate decimal(14, 6), net_local decimal(18, 2), net_eur decimal(18, 2),
        loaded_at timestamp_ntz
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, subscriptions: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self._subscriptions = subscriptions
        self._staged = BatchTable(spark, f"{output_dir}/net_orders", self._SCHEMA)
        self.orphans = BatchTable(
            spark, f"{output_dir}/orphans", schemas.BILLING_ORDERS
        )

    def start(
        self, orders: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return self._follow(orders, trigger_interval)

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        with cached(
            staging.flag_linked_orders(
                batch_df,
                bloom_prefilter(self._subscriptions, batch_df, "subscription_id"),
            )
        ) as flagged_orders:
            self.orphans.append(batch_id, flagged_orders.filter("NOT is_linked"))
            self._staged.append(
                batch_id, staging.price_orders(flagged_orders.filter("is_linked"))
            )

    def read(self) -> DataFrame:
        return self._staged.read()


class OrderDedupStream(StreamJob):
    """Emit each version of an order once. Redeliveries are dropped; corrections are kept as new versions.

    Duplicates can arrive months late, so state never expires. It holds one digest per version rather than the full
    order, and uses RocksDB unless the session configures another state store. All rows with a null ``order_id``
    bypass deduplication and are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._orders = BatchTable(spark, f"{output_dir}/orders", schemas.ORDERS)
        self.quarantine = BatchTable(
            spark, f"{output_dir}/orders_without_id", schemas.BILLING_ORDERS
        )

    def start(
        self, orders: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        order_versions = orders.filter("order_id IS NOT NULL").withColumn(
            "digest", staging.hash_order()
        )
        deduplicated = _deduplicate_within_batches(
            order_versions.drop("loaded_at")
        ).dropDuplicates(["digest"])
        with defaults(orders.sparkSession, _ROCKSDB_STATE_STORE_CONF):
            return self._follow(
                union_all(deduplicated, orders.filter("order_id IS NULL")),
                trigger_interval,
            )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        with cached(batch_df):
            # Spark commits state while computing the batch, so force evaluation even if both tables already have it.
            batch_df.count()
            run_concurrently(
                self.spark,
                partial(
                    self.quarantine.append,
                    batch_id,
                    batch_df.filter("order_id IS NULL"),
                ),
                partial(
                    self._orders.append,
                    batch_id,
                    batch_df.filter("order_id IS NOT NULL"),
                ),
            )

    def read(self) -> DataFrame:
        return self._orders.read()


class DailyBillingStream(StreamJob):
    """Maintain order counts and net EUR per order date and currency. Each batch upserts only the affected days."""

    _SCHEMA = """
        day struct<order_date: date, currency: string>, n_orders bigint, net_eur decimal(28, 2), late_orders bigint
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, subscriptions: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self._subscriptions = subscriptions
        self._totals = KeyedTable(
            spark, f"{output_dir}/daily_billings", self._SCHEMA, "day"
        )

    def start(
        self, orders: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return self._follow(orders, trigger_interval)

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        subscriptions = bloom_prefilter(
            self._subscriptions, batch_df, "subscription_id"
        )
        daily_totals = billing.daily_billings(
            staging.drop_orphan_orders(staging.price_orders(batch_df), subscriptions)
        )
        deltas = daily_totals.selectExpr(
            "struct(order_date, currency) AS day", "n_orders", "net_eur", "late_orders"
        )
        with cached(deltas):
            self._totals.append(
                batch_id, apply_deltas(self._totals.read(keys=deltas), ["day"], deltas)
            )

    def read(self) -> DataFrame:
        return self._totals.read().select("day.*", "n_orders", "net_eur", "late_orders")


def _deduplicate_within_batches(order_versions: DataFrame) -> DataFrame:
    """Deduplicate by ``digest`` within each Arrow batch, so that a heavily duplicated order cannot skew one task.

    Streaming ``dropDuplicates`` does no map-side deduplication before its shuffle.
    """

    def keep_first_per_digest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    return order_versions.mapInArrow(keep_first_per_digest, order_versions.schema)
