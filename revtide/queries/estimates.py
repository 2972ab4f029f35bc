"""Approximate aggregates and statistical or machine learning estimates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from revtide.learning import (
    churn_risk,
    customer_value,
    forecast,
    intervals,
    phases,
    segments,
)
from revtide.months import DEFAULT_CALENDAR, Calendar
from revtide.operators import cohorts, sketches
from revtide.plans.model import RevenueModel
from revtide.sources.storage import new_scratch_path
from revtide.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def approx_paying_customers(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Estimate distinct paying customers per country by month, quarter and year, from persisted sketches."""
    model = RevenueModel.read(spark, folder, calendar)
    monthly_sketches = sketches.build_customer_sketches(
        model.spans, read_table(spark, folder, "users")
    )
    path = f"{output_folder or new_scratch_path(spark, 'sketches')}/customer_sketches"
    return sketches.estimate_distinct_customers(write_table(monthly_sketches, path))


def approx_mrr_quantiles(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate the monthly quartiles and upper percentiles of MRR per paying customer."""
    return sketches.estimate_mrr_quantiles(
        RevenueModel.read(spark, folder, calendar).spans
    )


def expected_customer_value(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the expected discounted future revenue of a paying customer, by size and month of the annual cycle."""
    return customer_value.expected_value(
        RevenueModel.read(spark, folder, calendar).spans, calendar
    )


def retention_intervals(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Bootstrap a 90% confidence interval for each cohort's first-renewal MRR retention, to separate signal from noise."""
    model = RevenueModel.read(spark, folder, calendar)
    return intervals.bootstrap_retention_intervals(
        cohorts.renewal_outcomes(model.spans, calendar)
    )


def churn_risk_model(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Score each customer's one-year churn probability, using the last reporting year as the holdout period."""
    model = RevenueModel.read(spark, folder, calendar)
    as_of = calendar.last - churn_risk.HORIZON_MONTHS
    scores = churn_risk.score(
        model.billed_terms, read_table(spark, folder, "users"), as_of
    )
    log.info("churn risk on the held-out year: %s", churn_risk.evaluate(scores))
    return scores


def revenue_at_risk(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the one-year churn probability and MRR at risk for each paying customer in the last reporting month."""
    model = RevenueModel.read(spark, folder, calendar)
    scores = churn_risk.score(
        model.billed_terms, read_table(spark, folder, "users"), calendar.last
    )
    return scores.selectExpr(
        "customer_id",
        "mrr",
        "churn_probability",
        "mrr * churn_probability AS mrr_at_risk",
    )


def mrr_forecast(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Backtest the six-month MRR forecast per country on the last six reporting months."""
    model = RevenueModel.read(spark, folder, calendar)
    training_calendar = calendar.ending(-forecast.HORIZON)
    forecasts = forecast.forecast(
        model.billed_terms, read_table(spark, folder, "users"), training_calendar
    )
    log.info(
        "absolute error of the forecast: %.2f; of unchanged MRR: %.2f",
        *forecast.sum_absolute_errors(forecasts),
    )
    return forecasts


def mrr_outlook(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Forecast MRR per country for the six months after the last reporting month."""
    model = RevenueModel.read(spark, folder, calendar)
    return forecast.forecast(
        model.billed_terms, read_table(spark, folder, "users"), calendar
    ).drop("actual_mrr")


def customer_segments(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Cluster customers into five segments by size, tenure and growth."""
    segmented_df = segments.segment_customers(
        RevenueModel.read(spark, folder, calendar).spans
    )
    for segment in sorted(segments.describe_segments(segmented_df).collect()):
        log.info("customer segment: %s", segment.asDict())
    return segmented_df


def growth_phase_detection(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Detect growth phases in the revenue history, with the cohorts, plans and countries that drive each phase."""
    model = RevenueModel.read(spark, folder, calendar)
    return phases.growth_phases(
        model.billed_terms, read_table(spark, folder, "users"), calendar
    )
