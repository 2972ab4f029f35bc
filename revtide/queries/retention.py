"""Cohorts, renewals and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtide.months import DEFAULT_CALENDAR, Calendar
from revtide.operators import churn, cohorts
from revtide.plans.model import RevenueModel
from revtide.plans.run import RETENTION_EXPORT
from revtide.sources.storage import new_scratch_path


def cohort_assignment(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each customer's cohort month: their first month with MRR."""
    return RevenueModel.read(spark, folder, calendar).customer_cohorts


def cohort_activity(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each customer's active months with their cohort and months since acquisition, for retention drill-downs."""
    return RevenueModel.read(spark, folder, calendar).cohort_activity


def cohort_baseline(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each cohort's MRR and size in its first month, the baseline for retention."""
    return cohorts.compute_cohort_baselines(
        RevenueModel.read(spark, folder, calendar).spans
    )


def cohort_retention(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Export retained customers and MRR per cohort and month as CSV, and return the exported rows."""
    retention_df = RevenueModel.read(spark, folder, calendar).cohort_retention
    return RETENTION_EXPORT.write(
        retention_df, output_folder or new_scratch_path(spark, "exports")
    ).rows


def cohort_retention_dense(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return cohort retention with missing months zero-filled, so fully churned cohorts stay visible."""
    return cohorts.fill_retention_gaps(
        RevenueModel.read(spark, folder, calendar).cohort_retention, calendar
    )


def cohort_retention_by_plan(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return cohort retention grouped by the customers' entry plans."""
    return cohorts.compute_retention(
        RevenueModel.read(spark, folder, calendar).spans, ["entry_plans"]
    )


def retention_matrix(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Pivot retention for a heat map: one row per cohort, with retained MRR and percentage from the first renewal on."""
    model = RevenueModel.read(spark, folder, calendar)
    month_numbers = range(cohorts.FIRST_RENEWAL_MONTH, len(calendar.labels))
    return cohorts.pivot_retention_matrix(
        model.cohort_retention,
        month_numbers,
        mrr="retained_mrr",
        pct="mrr_retention_pct",
    )


def retention_milestones(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the mean, median and range of MRR retention across cohorts at each annual renewal."""
    return cohorts.summarize_retention_milestones(
        RevenueModel.read(spark, folder, calendar).cohort_retention
    )


def cohort_bands(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Classify cohorts by whether their MRR expanded, stayed stable or declined at the first renewal."""
    return cohorts.classify_retention_bands(
        RevenueModel.read(spark, folder, calendar).cohort_retention
    )


def renewal_comparison(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare each cohort's MRR retention at the first and second renewals."""
    return cohorts.compare_renewals(
        RevenueModel.read(spark, folder, calendar).cohort_retention
    )


def renewal_rate(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the share of each cohort's customers who are still paying at the first renewal."""
    return cohorts.compute_renewal_rate(
        RevenueModel.read(spark, folder, calendar).spans, calendar
    )


def cohort_gaps(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the customers and MRR acquired per month, including months with no acquisitions."""
    return cohorts.acquisition_months(
        cohorts.compute_cohort_baselines(
            RevenueModel.read(spark, folder, calendar).spans
        )
    )


def churn_events(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each churn event with the lost revenue and plans, and when the customer reactivated, if ever."""
    return churn.churn_events(
        RevenueModel.read(spark, folder, calendar).spans, calendar
    )


def churn_rates(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return monthly customer and revenue churn rates, paying customer counts and average MRR per customer."""
    return churn.churn_rates(RevenueModel.read(spark, folder, calendar).spans, calendar)


def reactivation_split(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Split each month's new MRR between first-time and reactivated customers."""
    return churn.reactivation_split(
        RevenueModel.read(spark, folder, calendar).spans, calendar
    )


def net_revenue_retention(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return year-over-year net and gross revenue retention for each month."""
    return churn.revenue_retention(
        RevenueModel.read(spark, folder, calendar).spans, calendar
    )


def survival_curve(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the share of customers who have not yet churned at each month of tenure."""
    return churn.survival_curve(
        RevenueModel.read(spark, folder, calendar).spans, calendar
    )
