"""Cohort retention analysis, with customers grouped by their first month of positive MRR."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from revtide.functions.columns import column_mapping, aliased_columns
from revtide.functions.dates import month_index, month_label
from revtide.functions.money import (
    PERCENT_TYPE,
    cast_to_total,
    divide_and_round,
    total,
    sum_or_zero,
)
from revtide.months import MONTHS_PER_YEAR, Calendar
from revtide.operators.ranges import explode_months, with_calendar_month, sum_by_month
from revtide.operators.timeline import (
    CUSTOMER_WINDOW_SPEC,
    drop_null_customers,
    format_plan_list,
    with_cohort,
)

FIRST_RENEWAL_MONTH = MONTHS_PER_YEAR
SECOND_RENEWAL_MONTH = 2 * MONTHS_PER_YEAR
RENEWAL_MONTHS = (FIRST_RENEWAL_MONTH, SECOND_RENEWAL_MONTH, 3 * MONTHS_PER_YEAR)


def assign_cohorts(spans: DataFrame) -> DataFrame:
    """Return the ``cohort_month`` of each customer who ever had positive MRR. Reactivation does not change it."""
    return (
        spans.filter("mrr > 0")
        .groupBy("customer_id")
        .agg(*aliased_columns(cohort_month=month_label("min(first_month)")))
    )


def cohort_member_spans(spans: DataFrame) -> DataFrame:
    """Return non-null customers' spans from their ``cohort`` onward, filling null MRR with 0 and adding ``entry_plans``."""
    member_spans = with_cohort(drop_null_customers(spans)).filter("cohort IS NOT NULL")
    entry_plans = format_plan_list(f"first(plans) OVER ({CUSTOMER_WINDOW_SPEC})")
    return member_spans.withColumns(
        column_mapping(mrr="coalesce(mrr, 0)", entry_plans=entry_plans)
    )


def activity(spans: DataFrame) -> DataFrame:
    """Return one row per cohort member and covered month. ``month_number`` counts months since joining, including gaps."""
    month_columns = aliased_columns(
        cohort_month=month_label("cohort"),
        calendar_month=month_label("month"),
        month_number="month - cohort",
    )
    return explode_months(cohort_member_spans(spans)).select(
        "customer_id", *month_columns, "mrr"
    )


def compute_retention(spans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute retained customers and MRR by cohort and months since joining, relative to month 0.

    ``by`` segments the cohorts by columns that are constant across a customer's spans, or by ``entry_plans``.
    Months in which no member has a span are omitted; see :func:`fill_retention_gaps`.
    """
    monthly = sum_by_month(
        cohort_member_spans(spans), ["cohort", *by], customers="1", mrr="mrr"
    )
    cohort_window = f"OVER (PARTITION BY {', '.join(['cohort', *by])} ORDER BY month)"
    retention_columns = aliased_columns(
        month_number="month - cohort",
        retained_customers="customers",
        retained_mrr=cast_to_total("mrr"),
        cohort_mrr_month0=cast_to_total(f"first(mrr) {cohort_window}"),
        cohort_size=f"first(customers) {cohort_window}",
    )
    retention = monthly.select(
        month_label("cohort").alias("cohort_month"), *by, *retention_columns
    )
    retention_pct = divide_and_round(
        "100 * retained_mrr", "cohort_mrr_month0", PERCENT_TYPE
    )
    return retention.withColumn("mrr_retention_pct", retention_pct)


def fill_retention_gaps(cohort_retention: DataFrame, calendar: Calendar) -> DataFrame:
    """Add zero-filled rows for each cohort's missing months, through the end of the calendar."""
    next_month_number = expr(
        "lead(month_number) OVER (PARTITION BY cohort_month ORDER BY month_number)"
    )
    fill_until = coalesce(
        next_month_number - 1, calendar.last - month_index("cohort_month")
    )
    zero_fill_exprs = {
        name: f"if(filled = month_number, {name}, 0)"
        for name in ("retained_customers", "retained_mrr", "mrr_retention_pct")
    }
    return (
        cohort_retention.withColumn("until", fill_until)
        .selectExpr("*", "explode(sequence(month_number, until)) AS filled")
        .withColumns(column_mapping(month_number="filled", **zero_fill_exprs))
        .drop("until", "filled")
    )


def compute_cohort_baselines(spans: DataFrame) -> DataFrame:
    """Compute each cohort's MRR and size in month 0."""
    initial_spans = cohort_member_spans(spans).filter("first_month = cohort")
    return initial_spans.groupBy(month_label("cohort").alias("cohort_month")).agg(
        *aliased_columns(cohort_mrr_month0=total("mrr"), cohort_size="count(*)")
    )


def acquisition_months(cohort_baselines: DataFrame) -> DataFrame:
    """Return customers and MRR acquired per month from the first cohort to the last; ``is_gap`` flags months with none."""
    acquisitions = cohort_baselines.select(
        month_index("cohort_month").alias("month"), "cohort_size", "cohort_mrr_month0"
    )
    month_spine = explode_months(
        acquisitions.agg(
            *aliased_columns(first_month="min(month)", last_month="max(month)")
        )
    ).select("month")
    return with_calendar_month(
        month_spine.join(acquisitions, "month", "left")
        .fillna(0)
        .selectExpr("*", "cohort_size = 0 AS is_gap")
    )


def renewal_outcomes(
    spans: DataFrame, calendar: Calendar, month_number: int = FIRST_RENEWAL_MONTH
) -> DataFrame:
    """Return ``cohort``, ``mrr_joined`` and ``mrr_renewed`` for each customer whose cohort has reached ``month_number``."""
    eligible_spans = cohort_member_spans(spans).filter(
        f"cohort + {month_number} <= {calendar.last}"
    )
    agg_exprs = aliased_columns(
        mrr_joined=total("if(first_month = cohort, mrr, NULL)"),
        mrr_renewed=sum_or_zero(
            f"if(cohort + {month_number} BETWEEN first_month AND last_month, mrr, NULL)"
        ),
    )
    return eligible_spans.groupBy("customer_id", "cohort").agg(*agg_exprs)


def compute_renewal_rate(
    spans: DataFrame, calendar: Calendar, month_number: int = FIRST_RENEWAL_MONTH
) -> DataFrame:
    """Compute the percentage of each cohort's customers paying in ``month_number``, regardless of earlier gaps."""
    return (
        renewal_outcomes(spans, calendar, month_number)
        .groupBy(month_label("cohort").alias("cohort_month"))
        .agg(
            *aliased_columns(
                cohort_size="count(*)", renewed_customers="count_if(mrr_renewed > 0)"
            )
        )
        .withColumn(
            "renewal_pct",
            divide_and_round("100 * renewed_customers", "cohort_size", PERCENT_TYPE),
        )
    )


def summarize_retention_milestones(
    cohort_retention: DataFrame, month_numbers: Sequence[int] = RENEWAL_MONTHS
) -> DataFrame:
    """Compute mean, median, min and max MRR retention at each of ``month_numbers``, weighting cohorts equally."""
    agg_exprs = aliased_columns(
        cohorts="count(*)",
        mean_pct="double(sum(mrr_retention_pct)) / count(*)",
        median_pct="median(mrr_retention_pct)",
        min_pct="min(mrr_retention_pct)",
        max_pct="max(mrr_retention_pct)",
    )
    return (
        cohort_retention.filter(col("month_number").isin(*month_numbers))
        .groupBy("month_number")
        .agg(*agg_exprs)
    )


def classify_retention_bands(
    cohort_retention: DataFrame,
    month_number: int = FIRST_RENEWAL_MONTH,
    low: Decimal = Decimal(70),
    high: Decimal = Decimal(100),
) -> DataFrame:
    """Classify each cohort's MRR retention in ``month_number`` as above ``high``, below ``low`` or between them."""
    band_expr = f"""CASE
        WHEN mrr_retention_pct > {high:f} THEN 'above_{high:f}'
        WHEN mrr_retention_pct < {low:f} THEN 'below_{low:f}'
        ELSE 'between'
    END AS band"""
    retention_at_month = cohort_retention.filter(f"month_number = {month_number}")
    return retention_at_month.selectExpr("cohort_month", "mrr_retention_pct", band_expr)


def pivot_retention_matrix(
    cohort_retention: DataFrame, month_numbers: Sequence[int], **metrics: str
) -> DataFrame:
    """Pivot to one row per cohort, with a ``<name>_<month number>`` column per metric and month, null where missing."""
    pivot_exprs = {
        f"{name}_{month_number}": f"max(if(month_number = {month_number}, {column}, NULL))"
        for month_number in month_numbers
        for name, column in metrics.items()
    }
    if not pivot_exprs:
        return cohort_retention.select("cohort_month").distinct()
    return cohort_retention.groupBy("cohort_month").agg(*aliased_columns(**pivot_exprs))


def compare_renewals(
    cohort_retention: DataFrame,
    earlier_month: int = FIRST_RENEWAL_MONTH,
    later_month: int = SECOND_RENEWAL_MONTH,
) -> DataFrame:
    """Return each cohort's MRR retention at two renewals, and the change between them in percentage points."""
    pivoted = pivot_retention_matrix(
        cohort_retention, (earlier_month, later_month), pct="mrr_retention_pct"
    )
    return pivoted.withColumn(
        "change_points",
        expr(f"pct_{later_month} - pct_{earlier_month}").try_cast(PERCENT_TYPE),
    )
