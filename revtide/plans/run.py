"""The end-to-end job: load the CSV extracts, build the model, export the results and check the waterfall balance."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from revtide.errors import ImbalanceError
from revtide.frames import materialize, run_concurrently, create_small_df
from revtide.months import DEFAULT_CALENDAR, Calendar
from revtide.operators import cohorts, movements, timeline
from revtide.plans.extracts import EXTRACT_SCHEMAS, load_extracts
from revtide.plans.model import RevenueModel
from revtide.sources import schemas
from revtide.sources.csv_files import read_export, write_export
from revtide.sources.storage import create_temp_folder

log = logging.getLogger(__name__)


class ExportResult(NamedTuple):
    """The row count of a written export and a DataFrame that reads its files back."""

    n_rows: int
    rows: DataFrame


@dataclass(frozen=True)
class ExportSpec:
    """The folder name and sort columns of a CSV export."""

    name: str
    order_by: tuple[str, ...] = ()

    def write(self, rows: DataFrame, output_folder: str) -> ExportResult:
        """Write the export to ``output_folder``, overwriting any previous version."""
        path = f"{output_folder}/{self.name}"
        return ExportResult(
            write_export(rows, path, self.order_by),
            read_export(rows.sparkSession, path, rows.schema),
        )


WATERFALL_EXPORT = ExportSpec("mrr_movements", ("calendar_month",))
RETENTION_EXPORT = ExportSpec("cohort_retention", ("cohort_month", "month_number"))
CUSTOMER_MRR_EXPORT = ExportSpec("int_customer_mrr")


def run_model(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    calendar: Calendar | None = DEFAULT_CALENDAR,
    strict: bool = False,
) -> DataFrame:
    """Run the model on the CSV extracts in ``input_folder`` and write the three CSV exports to ``output_folder``.

    Returns the run report: loaded and exported row counts and the number of imbalanced months. If ``calendar`` is
    None, it is inferred from the billed terms. An imbalance is logged, and with ``strict`` also raises an error after
    the exports are written. A rerun overwrites the output of any previous or interrupted run.
    """
    tables_folder = create_temp_folder(spark, "extracts")
    # The model does not use the load timestamp, so the orders extract may omit it.
    load_counts = load_extracts(
        spark,
        input_folder,
        tables_folder,
        EXTRACT_SCHEMAS | {"billing_orders": schemas.ORDERS},
    )

    model = (
        RevenueModel.read(spark, tables_folder, calendar)
        if calendar
        else RevenueModel.read(spark, tables_folder).unclipped()
    )
    export_results = write_exports(build_export_frames(model), output_folder)

    imbalanced_months = check_balance(export_results[WATERFALL_EXPORT].rows)
    if strict and imbalanced_months:
        raise ImbalanceError(
            f"MRR does not balance in {', '.join(row.calendar_month for row in imbalanced_months)}"
        )

    report_rows = [
        *(("load", name, n_rows) for name, n_rows in load_counts.items()),
        *(
            ("export", spec.name, result.n_rows)
            for spec, result in export_results.items()
        ),
        ("check", "imbalanced_months", len(imbalanced_months)),
    ]
    return create_small_df(
        spark, report_rows, "stage string, item string, n_rows bigint"
    )


def build_export_frames(model: RevenueModel) -> dict[ExportSpec, DataFrame]:
    """Build the three export DataFrames. Their shared customer timeline is materialized eagerly, once."""
    # Spans are already sorted by customer, so the marts' window functions add no shuffle here. No mart uses plans_before.
    spans = materialize(
        timeline.with_cohort(movements.with_adjacent_spans(model.spans)).drop(
            "plans_before"
        ),
        "spans",
    )
    # Mart size depends only on the calendar. Coalescing to one partition lets it be sorted without being computed twice.
    return {
        WATERFALL_EXPORT: movements.waterfall(spans, model.calendar).coalesce(1),
        RETENTION_EXPORT: cohorts.compute_retention(spans).coalesce(1),
        CUSTOMER_MRR_EXPORT: timeline.customer_months(spans),
    }


def write_exports(
    export_frames: Mapping[ExportSpec, DataFrame], output_folder: str
) -> dict[ExportSpec, ExportResult]:
    """Write the exports concurrently."""
    spark = next(iter(export_frames.values())).sparkSession
    results = run_concurrently(
        spark,
        *(partial(spec.write, df, output_folder) for spec, df in export_frames.items()),
    )
    return dict(zip(export_frames, results, strict=True))


def check_balance(
    waterfall: DataFrame, tolerance: Decimal = movements.BALANCE_TOLERANCE
) -> list[Row]:
    """Log whether the waterfall balances, and return the imbalanced months, at most one row per month."""
    imbalanced_months = sorted(
        movements.compute_waterfall_balance(waterfall, tolerance)
        .filter("NOT balanced")
        .collect()
    )
    if imbalanced_months:
        details = "".join(
            f"\n  {row.calendar_month}: opening {row.start_of_period_mrr} + net new {row.net_new_mrr}"
            f" is {row.diff} away from closing {row.end_of_period_mrr}"
            for row in imbalanced_months
        )
        log.warning(
            "MRR does not balance in %d months:%s", len(imbalanced_months), details
        )
    else:
        log.info("MRR balances in every month")
    return imbalanced_months
