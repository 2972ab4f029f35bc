"""Ingest each delivered order file exactly once into an orders table and a quarantine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from revtide.functions.columns import column_mapping
from revtide.sources import schemas
from revtide.sources.batch_tables import BatchTable
from revtide.sources.order_files import parse_order_files

_SCHEMA = f"""
    file_name string, received_at timestamp_ntz, record_no int, status string, raw_text string,
    {schemas.to_ddl(schemas.ORDERS)}, destination string
"""


class OrderInbox:
    """Records from all ingested order files, stored under ``folder``.

    Each load writes its accepted orders and quarantined records as two partitions of one batch. The batch is
    committed atomically, so retrying an interrupted load does not create duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._records = BatchTable(spark, folder, _SCHEMA, partition_by="destination")

    def load(self, files: DataFrame) -> None:
        """Ingest the given ``order_files`` rows, skipping file names that have already been loaded."""
        new_files = files.join(
            self._records.read().select("file_name").distinct(),
            "file_name",
            "left_anti",
        )
        routing_columns = column_mapping(
            destination="if(status = 'ok', 'orders', 'quarantine')",
            raw_text="if(status = 'ok', NULL, raw_text)",
        )
        self._records.append(
            uuid.uuid4().hex, parse_order_files(new_files).withColumns(routing_columns)
        )

    def records(self) -> DataFrame:
        """Return every record with its status and, if it was accepted, its order fields."""
        return self._records.read().select(
            "file_name", "record_no", "status", *schemas.ORDERS.names
        )

    def orders(self) -> DataFrame:
        """Return the accepted orders with their source file, record number and received timestamp."""
        accepted = self._records.read().filter("destination = 'orders'")
        return accepted.select(
            *schemas.ORDERS.names, "file_name", "record_no", "received_at"
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected records with their status and raw text."""
        rejected = self._records.read().filter("destination = 'quarantine'")
        return rejected.select(
            "file_name", "record_no", "received_at", "status", "raw_text"
        )
