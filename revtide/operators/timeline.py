"""Each customer's recurring revenue over time.

The timeline is a table of *spans*: ``customer_id``, a month range, the ``mrr`` of each of its months and the
array of ``plans``. A customer's spans never overlap, so there is at most one per calendar month,
and windows and joins by customer stay small even for the largest customer. A month without a span is not
covered by any billed term. Terms without a customer are grouped under a null ``customer_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from revtide.functions.columns import aliased_columns
from revtide.functions.dates import month_index
from revtide.months import Calendar, to_label
from revtide.operators.ranges import (
    RANGE_COLUMNS,
    clip_to_calendar,
    explode_months,
    with_calendar_month,
    split_overlapping_ranges,
)

CUSTOMER_WINDOW_SPEC = "PARTITION BY customer_id ORDER BY first_month"
SPAN_MONTHS = "(last_month - first_month + 1)"


def subscription_months(term_orders: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode each priced subscription into one row per month of its term within the calendar."""
    monthly = explode_months(clip_to_calendar(term_orders, calendar))
    return with_calendar_month(
        monthly.select("subscription_id", "customer_id", "plan_name", "mrr", "month")
    )


def compute_term_revenue(
    billed_terms: DataFrame, calendar: Calendar, *extra_columns: str
) -> DataFrame:
    """Return each billed term's revenue within the calendar, using the span schema plus any ``extra_columns``."""
    return clip_to_calendar(billed_terms, calendar).selectExpr(
        "customer_id",
        *RANGE_COLUMNS,
        "mrr",
        "if(plan_name IS NULL, array(), array(plan_name)) AS plans",
        *extra_columns,
    )


def build_customer_spans(revenue: DataFrame) -> DataFrame:
    """Aggregate revenue rows into spans. Spans are also valid input, so new revenue can be merged into existing spans."""
    return split_overlapping_ranges(revenue, "customer_id", ["mrr"], labels="plans")


def customer_months(spans: DataFrame) -> DataFrame:
    """Build the published customer MRR table: one row per customer and covered month."""
    monthly = explode_months(spans.withColumn("plans", format_plan_list("plans")))
    return with_calendar_month(monthly.select("customer_id", "month", "mrr", "plans"))


def customer_mrr_to_spans(customer_mrr: DataFrame) -> DataFrame:
    """Convert a published customer MRR table to one-month spans, treating each plan list as a single plan."""
    month = month_index("calendar_month")
    return customer_mrr.select(
        "customer_id",
        *aliased_columns(
            first_month=month,
            last_month=month,
            mrr="mrr",
            plans="array_compact(array(plans))",
        ),
    )


def format_plan_list(plans: str) -> Column:
    """Format an array of plans as a comma-separated string, or null if it is empty."""
    return expr(f"CASE WHEN size({plans}) > 0 THEN array_join({plans}, ',') END")


def drop_null_customers(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``customer_id``."""
    return df.filter("customer_id IS NOT NULL")


def filter_paying_spans(spans: DataFrame) -> DataFrame:
    """Keep spans with a non-null customer and positive MRR."""
    return drop_null_customers(spans).filter("mrr > 0")


def with_cohort(spans: DataFrame) -> DataFrame:
    """Add ``cohort``, the customer's first month with positive MRR; it is null on the spans before that month.

    Spans that already have the column are returned unchanged, avoiding a shuffle by customer.
    """
    if "cohort" in spans.columns:
        return spans
    return spans.selectExpr(
        "*",
        f"min(if(mrr > 0, first_month, NULL)) OVER ({CUSTOMER_WINDOW_SPEC}) AS cohort",
    )


def compute_month_bounds(terms: DataFrame) -> DataFrame:
    """Return one row with the month range that covers all terms and the final churn month."""
    valid_range_filter = "FILTER (WHERE first_month <= last_month)"
    return terms.agg(
        *aliased_columns(
            first_month=f"min(first_month) {valid_range_filter}",
            last_month=f"max(last_month + 1) {valid_range_filter}",
        )
    )


def infer_calendar(terms: DataFrame) -> Calendar | None:
    """Build a calendar from :func:`compute_month_bounds`, or return None if no term covers a month."""
    first_month, last_month = compute_month_bounds(terms).first()
    return (
        None
        if first_month is None
        else Calendar(to_label(first_month), to_label(last_month))
    )
