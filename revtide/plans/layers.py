"""Build the model as persisted layers, so an interrupted build can resume without recomputing completed tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from revtide.frames import union_all
from revtide.functions.columns import aliased_columns
from revtide.functions.money import sum_or_zero
from revtide.operators import cohorts, movements, staging, timeline
from revtide.plans.model import RevenueModel
from revtide.sources import storage

log = logging.getLogger(__name__)

LAYERS = ("staging", "intermediate", "mart")

_COMPLETION_MARKER_PREFIX = "_BUILT_IN_RUN_"


@dataclass(frozen=True)
class _TableSpec:
    layer: str
    build: Callable[[], DataFrame]
    control_column: str


class LayeredBuild:
    """A resumable model build, written to ``<folder>/<layer>/<table>``. Each table reads its persisted upstream tables.

    A table is complete once its directory contains a marker file with the run number. Only complete tables are read,
    and they are never rebuilt: use a new folder for new inputs.
    """

    def __init__(self, model: RevenueModel, folder: str) -> None:
        self._model = model
        self._spark = model.orders.sparkSession
        self._folder = folder
        self._tables = {
            "stg_orders": _TableSpec("staging", lambda: model.net_orders, "net_eur"),
            "stg_subscriptions": _TableSpec(
                "staging", self._priced_subscriptions, "mrr"
            ),
            "int_customer_mrr": _TableSpec("intermediate", self._customer_mrr, "mrr"),
            "mart_mrr_movements": _TableSpec(
                "mart", self._waterfall, "end_of_period_mrr"
            ),
            "mart_cohort_retention": _TableSpec(
                "mart", self._retention, "retained_mrr"
            ),
        }

    def run(self, through: str = LAYERS[-1]) -> list[str]:
        """Build the incomplete tables up to and including the layer ``through``, and return their names."""
        layers = LAYERS[: LAYERS.index(through) + 1]
        run_ids = {name: self.built_in_run(name) for name in self._tables}
        current_run_id = 1 + max(
            (run_id for run_id in run_ids.values() if run_id), default=0
        )
        pending_tables = [
            name
            for name, spec in self._tables.items()
            if spec.layer in layers and run_ids[name] is None
        ]
        for name in pending_tables:
            storage.check_replaceable(self._spark, self._path(name))
            self._tables[name].build().write.parquet(self._path(name), mode="overwrite")
            storage.touch(
                self._spark,
                f"{self._path(name)}/{_COMPLETION_MARKER_PREFIX}{current_run_id}",
            )
            log.info("run %d built %s", current_run_id, name)
        return pending_tables

    def built_in_run(self, name: str) -> int | None:
        """Return the number of the run that completed the table, or None if it is incomplete."""
        markers = storage.find(
            self._spark, f"{self._path(name)}/{_COMPLETION_MARKER_PREFIX}*"
        )
        return (
            int(markers[0].rpartition(_COMPLETION_MARKER_PREFIX)[2])
            if markers
            else None
        )

    def read(self, name: str) -> DataFrame:
        if self.built_in_run(name) is None:
            raise LookupError(f"table {name} in {self._folder} is not complete")
        return self._spark.read.parquet(self._path(name))

    def report(self) -> DataFrame:
        """Return the layer, run number, row count and control total of each complete table."""
        summaries = [
            self.read(name).agg(
                *aliased_columns(
                    table_name=lit(name),
                    layer=lit(spec.layer),
                    built_in_run=lit(run_id),
                ),
                *aliased_columns(
                    n_rows="count(*)", control_total=sum_or_zero(spec.control_column)
                ),
            )
            for name, spec in self._tables.items()
            if (run_id := self.built_in_run(name))
        ]
        return union_all(*summaries)

    def _path(self, name: str) -> str:
        return f"{self._folder}/{self._tables[name].layer}/{name}"

    def _priced_subscriptions(self) -> DataFrame:
        orders = staging.with_mrr(self.read("stg_orders"), self._model.months_per_order)
        return staging.format_priced_subscriptions(
            staging.join_terms_to_orders(self._model.terms, orders)
        )

    def _customer_mrr(self) -> DataFrame:
        terms = staging.restore_term_ranges(self.read("stg_subscriptions"))
        return timeline.customer_months(
            timeline.build_customer_spans(
                timeline.compute_term_revenue(terms, self._model.calendar)
            )
        )

    def _waterfall(self) -> DataFrame:
        return movements.waterfall(
            timeline.customer_mrr_to_spans(self.read("int_customer_mrr")),
            self._model.calendar,
        )

    def _retention(self) -> DataFrame:
        return cohorts.compute_retention(
            timeline.customer_mrr_to_spans(self.read("int_customer_mrr"))
        )
