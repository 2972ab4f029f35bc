"""Persist point-in-time MRR snapshots for each month-end close."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from revtide.operators.billing import close_snapshots
from revtide.plans.model import RevenueModel
from revtide.sources import storage

_SCHEMA = "close_month string, calendar_month string, reported_mrr decimal(28, 2), restated_by decimal(28, 2)"


class MonthCloseSnapshots:
    """A table at ``path`` partitioned by close month. Each partition is one file, so it is never partially written."""

    def __init__(self, model: RevenueModel, path: str) -> None:
        self._model = model
        self._spark = model.orders.sparkSession
        self._path = path

    def close(self, months: Sequence[str]) -> None:
        """Compute the snapshots for ``months`` in one pass and overwrite only those partitions."""
        if invalid_months := sorted(set(months) - set(self._model.calendar.labels)):
            raise ValueError(
                f"{', '.join(invalid_months)} cannot be closed: not in the calendar"
            )
        snapshots = close_snapshots(
            self._model.terms, self._model.priced_orders, self._model.calendar
        )
        selected_df = snapshots.filter(col("close_month").isin(*months)).repartition(
            "close_month"
        )
        selected_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self._path, "overwrite", "close_month"
        )

    def backfill(self) -> list[str]:
        """Write snapshots for the calendar months that have no partition yet, and return those months."""
        existing_partitions = {
            path.split("/")[-2]
            for path in storage.find(
                self._spark, f"{self._path}/close_month=*/*.parquet"
            )
        }
        missing_months = [
            month
            for month in self._model.calendar.labels
            if f"close_month={month}" not in existing_partitions
        ]
        if missing_months:
            self.close(missing_months)
        return missing_months

    def read(self) -> DataFrame:
        snapshots = self._spark.read.schema(_SCHEMA).parquet(self._path)
        return snapshots.select(
            "close_month", "calendar_month", "reported_mrr", "restated_by"
        )
