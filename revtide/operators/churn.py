"""Customer churn, reactivation and revenue retention metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product

from revtide.functions.columns import column_mapping, aliased_columns
from revtide.functions.dates import month_label
from revtide.functions.money import percent
from revtide.months import MONTHS_PER_YEAR, Calendar
from revtide.operators.customers import compute_paying_spells
from revtide.operators.movements import compute_transitions
from revtide.operators.ranges import (
    clip_to_calendar,
    with_calendar_month,
    sum_by_month,
    reindex_to_calendar,
    split_overlapping_ranges,
)
from revtide.operators.timeline import (
    CUSTOMER_WINDOW_SPEC,
    SPAN_MONTHS,
    drop_null_customers,
    filter_paying_spans,
    format_plan_list,
    with_cohort,
)


def churn_events(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one row per churn event, with the lost MRR and plans and the reactivation month, if any.

    ``cause`` is ``ended`` if no term covers the month and ``zeroed`` if the month's terms sum to zero MRR.
    """
    later_spans_window = f"OVER ({CUSTOMER_WINDOW_SPEC} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    spans_with_reactivation = drop_null_customers(spans).selectExpr(
        "*", f"min(if(mrr > 0, first_month, NULL)) {later_spans_window} AS returned"
    )
    event_columns = aliased_columns(
        calendar_month=month_label("first_month"),
        cause="if(phase = 'exit', 'ended', 'zeroed')",
        lost_mrr="-mrr_start",
        plans=format_plan_list("plans_start"),
        returned_month=month_label("returned"),
    )
    return (
        compute_transitions(spans_with_reactivation, calendar)
        .filter("movement = 'lost'")
        .select("customer_id", *event_columns)
    )


def reactivation_split(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Split monthly new MRR into first-time customers, reactivated customers and rows with a null ``customer_id``."""
    is_first_time = "customer_id IS NOT NULL AND first_month = cohort"
    is_reactivated = "customer_id IS NOT NULL AND first_month > cohort"
    monthly = sum_by_month(
        compute_transitions(with_cohort(spans), calendar).filter("movement = 'new'"),
        first_time_customers=f"int({is_first_time})",
        first_time_mrr=f"if({is_first_time}, mrr_end, 0)",
        reactivated_customers=f"int({is_reactivated})",
        reactivated_mrr=f"if({is_reactivated}, mrr_end, 0)",
        no_customer_mrr="if(customer_id IS NULL, mrr_end, 0)",
    )
    return with_calendar_month(monthly)


def churn_rates(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute monthly customer and MRR churn relative to opening values, plus paying customers and their average MRR."""
    monthly = sum_by_month(
        compute_transitions(drop_null_customers(spans), calendar),
        opening_customers="int(mrr_start > 0)",
        opening_mrr="greatest(mrr_start, 0)",
        churned_customers="int(movement = 'lost')",
        churned_mrr="if(movement = 'lost', mrr_start, 0)",
        paying_customers="int(mrr_end > 0)",
        paying_mrr="greatest(mrr_end, 0)",
    )
    rates = column_mapping(
        customer_churn_pct=percent("churned_customers", "opening_customers"),
        mrr_churn_pct=percent("churned_mrr", "opening_mrr"),
        average_mrr="try_divide(double(paying_mrr), paying_customers)",
    )
    return with_calendar_month(
        reindex_to_calendar(monthly, calendar).withColumns(rates).drop("paying_mrr")
    )


def revenue_retention(
    spans: DataFrame, calendar: Calendar, months_back: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Compute monthly net and gross revenue retention for customers who were paying ``months_back`` months earlier.

    Gross retention caps each customer at their earlier MRR. Each span is combined with a copy shifted forward
    by ``months_back`` months, which avoids a self-join on customer months.
    """
    current_and_shifted_spans = filter_paying_spans(spans).selectExpr(
        "customer_id",
        f"""stack(2,
            first_month, last_month, NULL, mrr,
            first_month + {months_back}, last_month + {months_back}, mrr, NULL
        ) AS (first_month, last_month, mrr_then, mrr_now)""",
    )
    monthly = sum_by_month(
        split_overlapping_ranges(
            clip_to_calendar(current_and_shifted_spans, calendar),
            "customer_id",
            ["mrr_then", "mrr_now"],
        ).filter("mrr_then > 0"),
        base_customers="1",
        base_mrr="mrr_then",
        net_retained_mrr="coalesce(mrr_now, 0)",
        gross_retained_mrr="least(coalesce(mrr_now, 0), mrr_then)",
    )
    rates = column_mapping(
        net_retention_pct=percent("net_retained_mrr", "base_mrr"),
        gross_retention_pct=percent("gross_retained_mrr", "base_mrr"),
    )
    return with_calendar_month(monthly.withColumns(rates))


def survival_curve(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of customers paying continuously beyond each month of tenure.

    Customers whose first spell is still active at the end of the calendar are right-censored at that point.
    """
    first_spells = compute_paying_spells(spans).filter("spell_no = 1")
    durations = first_spells.select(
        *aliased_columns(months=SPAN_MONTHS, ended=f"int(last_month < {calendar.last})")
    )
    tenure_ranges = durations.selectExpr("""stack(2,
            1, months - 1, 0,
            months, months - 1 + ended, 1
        ) AS (first_month, last_month, stopped)""")
    counts_by_tenure = sum_by_month(
        tenure_ranges, at_risk="1", stopped="stopped"
    ).withColumnRenamed("month", "month_number")
    # The unpartitioned window is safe because there is only one row per month of tenure.
    survival = product(expr("1 - stopped / at_risk")).over(
        Window.orderBy("month_number")
    )
    return counts_by_tenure.withColumn("survival", survival)
