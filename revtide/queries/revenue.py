"""Queries for customer MRR, the MRR waterfall, and the reports derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtide.frames import materialize
from revtide.months import DEFAULT_CALENDAR, Calendar
from revtide.operators import breakdowns, movements, overview, ranges, timeline
from revtide.plans.model import RevenueModel
from revtide.plans.run import CUSTOMER_MRR_EXPORT, WATERFALL_EXPORT, check_balance
from revtide.sources.storage import new_scratch_path
from revtide.sources.tables import read_table


def customer_mrr(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Export MRR and plans per customer and month to CSV, and return the exported rows."""
    mrr_df = RevenueModel.read(spark, folder, calendar).customer_mrr
    return CUSTOMER_MRR_EXPORT.write(
        mrr_df, output_folder or new_scratch_path(spark, "exports")
    ).rows


def prior_month_mrr(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each customer's monthly MRR along with the previous calendar month's MRR, which defaults to 0."""
    model = RevenueModel.read(spark, folder, calendar)
    monthly_df = ranges.explode_months(
        movements.compute_transitions(model.spans, calendar).filter("phase <> 'exit'")
    )
    return ranges.with_calendar_month(
        monthly_df.selectExpr(
            "customer_id", "month", "mrr_end AS mrr", "mrr_start AS prior_mrr"
        )
    )


def customer_movements(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Classify customer months as new, expansion, contraction or lost, with a churn row after each active period."""
    return RevenueModel.read(spark, folder, calendar).customer_movements


def movements_dedup(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the movements deduplicated to one row per customer and month, for drilling down into the waterfall."""
    return RevenueModel.read(spark, folder, calendar).merged_movements


def mrr_waterfall(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Export monthly opening, new, expansion, contraction, lost and closing MRR to CSV, and return the exported rows."""
    waterfall_df = RevenueModel.read(spark, folder, calendar).waterfall
    return WATERFALL_EXPORT.write(
        waterfall_df, output_folder or new_scratch_path(spark, "exports")
    ).rows


def waterfall_balance(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Check that opening plus net new MRR equals closing MRR in each month. Imbalances are logged, not raised."""
    waterfall_df = materialize(
        RevenueModel.read(spark, folder, calendar).waterfall, "waterfall"
    )
    check_balance(waterfall_df)
    return movements.compute_waterfall_balance(waterfall_df)


def dynamic_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return every month from the earliest billed month to the final churn month."""
    month_bounds_df = timeline.compute_month_bounds(
        RevenueModel.read(spark, folder).billed_terms
    )
    return ranges.with_calendar_month(
        ranges.explode_months(month_bounds_df).select("month")
    )


def dynamic_calendar_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Return the waterfall over a calendar derived from the subscriptions, so no months are clipped."""
    return RevenueModel.read(spark, folder).unclipped().waterfall


def waterfall_highlights(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the months of peak MRR, highest acquisition, largest loss, first churn and first expansion."""
    return overview.compute_highlights(
        RevenueModel.read(spark, folder, calendar).waterfall
    )


def period_summary(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate the waterfall by business phase and by calendar year."""
    model = RevenueModel.read(spark, folder, calendar)
    return overview.summarize_periods(
        model.waterfall,
        overview.BUSINESS_PHASES | overview.get_calendar_years(calendar),
    )


def waterfall_series(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Unpivot MRR, customer counts and the four movement types into long format for charting."""
    return overview.unpivot_waterfall(
        RevenueModel.read(spark, folder, calendar).waterfall
    )


def mrr_by_country(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return monthly MRR and paying customer counts by country."""
    model = RevenueModel.read(spark, folder, calendar)
    return breakdowns.mrr_by_country(model.spans, read_table(spark, folder, "users"))


def waterfall_by_country(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the MRR waterfall by country."""
    model = RevenueModel.read(spark, folder, calendar)
    return breakdowns.waterfall_by_country(
        model.spans, read_table(spark, folder, "users"), calendar
    )


def waterfall_by_cohort(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the MRR waterfall by cohort, showing which cohorts drive growth or a drop at renewal."""
    return breakdowns.waterfall_by_cohort(
        RevenueModel.read(spark, folder, calendar).spans, calendar
    )


def mrr_by_plan_and_currency(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return monthly MRR, subscription counts and customer counts by plan and billing currency, with subtotals."""
    model = RevenueModel.read(spark, folder, calendar)
    return breakdowns.mrr_by_plan_and_currency(
        model.terms, model.priced_orders, calendar
    )


def plan_migrations(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Report customer plan changes per month and the resulting change in MRR."""
    return breakdowns.plan_migrations(
        RevenueModel.read(spark, folder, calendar).spans, calendar
    )


def expansion_drivers(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Break down monthly expansion and contraction by whether the licence count rose, fell or was unchanged."""
    model = RevenueModel.read(spark, folder, calendar)
    return breakdowns.expansion_drivers(model.spans, model.billed_terms, calendar)


def renewals_due(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the renewal schedule for the last reporting month's MRR, by plan."""
    return breakdowns.renewals_due(
        RevenueModel.read(spark, folder, calendar).billed_terms, calendar.last
    )
