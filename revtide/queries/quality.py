"""Data quality checks on the inputs and audits of the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from revtide.frames import union_all
from revtide.months import DEFAULT_CALENDAR, Calendar
from revtide.operators import audits, quality
from revtide.plans.extracts import EXTRACT_SCHEMAS
from revtide.plans.model import RevenueModel
from revtide.plans.run import (
    CUSTOMER_MRR_EXPORT,
    RETENTION_EXPORT,
    WATERFALL_EXPORT,
    write_exports,
    build_export_frames,
)
from revtide.plans.views import register_views
from revtide.sources import schemas
from revtide.sources.storage import new_scratch_path
from revtide.sources.tables import read_for_parsing, read_table, write_table


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each raw table."""
    return quality.row_counts(
        {name: read_table(spark, folder, name) for name in schemas.TABLES}
    )


def model_views_sql(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Register the inputs and model layers as temporary views, and count the rows in each view."""
    view_names = register_views(
        RevenueModel.read(spark, folder, calendar), read_table(spark, folder, "users")
    )
    return quality.row_counts({name: spark.table(name) for name in view_names})


def csv_export_roundtrip(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Write the three CSV exports, read them back, and count the mismatched rows."""
    export_frames = build_export_frames(RevenueModel.read(spark, folder, calendar))
    export_results = write_exports(
        export_frames, output_folder or new_scratch_path(spark, "exports")
    )
    # Each export's first column is a month or customer ID, so no slice has more rows than there are calendar months.
    comparisons = {
        spec.name: quality.compare_rows(
            df, export_results[spec].rows, slice_by=df.columns[:1]
        )
        for spec, df in export_frames.items()
    }
    return union_all(
        *(
            counts.select(lit(name).alias("export"), "*")
            for name, counts in comparisons.items()
        )
    )


def constraint_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check the inputs for unique key, not-null and foreign key violations."""
    return quality.check_constraints(
        {name: read_table(spark, folder, name) for name in EXTRACT_SCHEMAS}
    )


def input_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows affected by each known data quality issue."""
    users = read_table(spark, folder, "users")
    subscriptions = read_table(spark, folder, "subscriptions")
    return quality.count_input_issues(
        users, subscriptions, read_for_parsing(spark, folder, "billing_orders")
    )


def dropped_orders(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return the orders excluded from MRR with the reason, and write their full raw rows to a quarantine table."""
    model = RevenueModel.read(spark, folder, calendar)
    path = f"{output_folder or new_scratch_path(spark, 'quarantine')}/dropped_orders"
    quarantine_df = write_table(
        audits.dropped_orders(model.orders, model.terms, calendar), path
    )
    return quarantine_df.select("order_id", "subscription_id", "gross_amount", "reason")


def unbilled_subscriptions(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the subscriptions that have no matching order and are therefore excluded from all revenue metrics."""
    model = RevenueModel.read(spark, folder, calendar)
    return audits.unbilled_terms(model.terms, model.orders, calendar)


def double_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate charges and the amount by which they may overstate revenue."""
    return audits.find_duplicate_charges(RevenueModel.read(spark, folder).net_orders)


def term_length_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much recognizing one twelfth per month overstates or understates billed revenue, by term length."""
    return audits.audit_term_lengths(RevenueModel.read(spark, folder).billed_terms)


def doubtful_mrr(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the monthly MRR attributable to redelivered orders, duplicate terms and term months beyond the twelfth."""
    subscriptions = read_table(spark, folder, "subscriptions")
    orders = read_table(spark, folder, "billing_orders")
    return audits.mrr_adjustment_bridge(subscriptions, orders, calendar)


def imbalance_trace(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the customers whose unclassified movements cause each month's waterfall imbalance."""
    return audits.find_unclassified_movements(
        RevenueModel.read(spark, folder, calendar).spans, calendar
    )


def mart_reconciliation(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Reconcile customer MRR, the waterfall and cohort retention for each month."""
    export_frames = build_export_frames(RevenueModel.read(spark, folder, calendar))
    return audits.reconcile(
        export_frames[CUSTOMER_MRR_EXPORT],
        export_frames[WATERFALL_EXPORT],
        export_frames[RETENTION_EXPORT],
        calendar,
    )


def subscription_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return subscriptions priced far from their plan's median, which suggests errors the balance check cannot detect."""
    return audits.find_price_outliers(RevenueModel.read(spark, folder).billed_terms)
