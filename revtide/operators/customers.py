"""Customer-level reports and revenue concentration metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revtide.frames import materialize
from revtide.functions.columns import column_mapping, aliased_columns
from revtide.functions.dates import month_label, date_to_month_index, parse_utc_date
from revtide.functions.money import cast_to_total, percent, total, sum_or_zero
from revtide.joins import balanced_join
from revtide.months import Calendar
from revtide.operators.movements import compute_transitions
from revtide.operators.ranges import explode_months, with_calendar_month
from revtide.operators.timeline import (
    CUSTOMER_WINDOW_SPEC,
    SPAN_MONTHS,
    drop_null_customers,
    filter_paying_spans,
)
from revtide.ordered import with_cumulative_counts


def compute_paying_spells(spans: DataFrame) -> DataFrame:
    """Group each customer's consecutive paying months into spells, with ``spell_no``, month range and ``revenue``."""
    customer_window = f"OVER ({CUSTOMER_WINDOW_SPEC})"
    agg_exprs = aliased_columns(
        first_month="min(first_month)",
        last_month="max(last_month)",
        revenue=total(f"mrr * {SPAN_MONTHS}"),
    )
    return (
        filter_paying_spans(spans)
        .selectExpr(
            "*",
            f"if(lag(last_month) {customer_window} = first_month - 1, 0, 1) AS opens_spell",
        )
        .selectExpr("*", f"int(sum(opens_spell) {customer_window}) AS spell_no")
        .groupBy("customer_id", "spell_no")
        .agg(*agg_exprs)
    )


def build_spell_report(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Return paying spells with their length, the preceding gap and whether they are open at the end of the calendar."""
    report_columns = aliased_columns(
        first_month=month_label("first_month"),
        last_month=month_label("last_month"),
        months=SPAN_MONTHS,
        revenue="revenue",
        gap_months=f"first_month - lag(last_month) OVER ({CUSTOMER_WINDOW_SPEC}) - 1",
        is_open=f"last_month = {calendar.last}",
    )
    return compute_paying_spells(spans).select(
        "customer_id", "spell_no", *report_columns
    )


def summarize_customers(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one row per customer who ever paid, with lifetime revenue and revenue rank. Ties share a rank."""
    agg_exprs = aliased_columns(
        cohort_month=month_label("min(if(mrr > 0, first_month, NULL))"),
        last_paying_month=month_label("max(if(mrr > 0, last_month, NULL))"),
        paying_months=f"int(sum(if(mrr > 0, {SPAN_MONTHS}, 0)))",
        lifetime_revenue=total(f"mrr * {SPAN_MONTHS}"),
        peak_mrr="max(mrr)",
        peak_month=month_label("max_by(first_month, struct(mrr, -first_month))"),
        current_mrr=sum_or_zero(f"if(last_month = {calendar.last}, mrr, NULL)"),
    )
    summary = materialize(
        drop_null_customers(spans)
        .groupBy("customer_id")
        .agg(*agg_exprs)
        .filter("peak_mrr > 0"),
        "customers",
    )
    counts = summary.groupBy("lifetime_revenue").agg(*aliased_columns(n="count(*)"))
    ranks = with_cumulative_counts(counts, [], "lifetime_revenue").selectExpr(
        "lifetime_revenue", "n_total - n_below - n + 1 AS revenue_rank"
    )
    return balanced_join(summary, ranks, ["lifetime_revenue"]).select(
        *summary.columns, "revenue_rank"
    )


def rank_top_movers(spans: DataFrame, calendar: Calendar, top: int = 10) -> DataFrame:
    """Return the ``top`` customers per month and movement type, with their share of the movement's total.

    Spark applies the ``row_number`` limit in each task before the shuffle, so only each task's top rows are shuffled for ranking.
    """
    movements = (
        compute_transitions(drop_null_customers(spans), calendar)
        .filter("movement IS NOT NULL")
        .select(
            "customer_id",
            "movement",
            *aliased_columns(
                month="first_month", amount=cast_to_total("mrr_end - mrr_start")
            ),
        )
    )
    top_movers = movements.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY month, movement ORDER BY abs(amount) DESC, customer_id) AS rank",
    ).filter(f"rank <= {top}")
    totals = movements.groupBy("month", "movement").agg(
        *aliased_columns(moved="sum(amount)")
    )
    shares = top_movers.join(totals, ["month", "movement"]).withColumn(
        "share_pct", percent("amount", "moved")
    )
    return with_calendar_month(
        shares.select("month", "movement", "rank", "customer_id", "amount", "share_pct")
    )


def compute_revenue_concentration(spans: DataFrame) -> DataFrame:
    """Compute exact monthly MRR for the largest customer, top 1% and top 10%, and how many customers make up 80% of MRR.

    Customers are pre-aggregated into counts per MRR value to avoid sorting a month's customers in a single task.
    """
    counts = (
        explode_months(filter_paying_spans(spans))
        .groupBy("month", "mrr")
        .agg(*aliased_columns(n="count(*)"))
    )
    descending_totals = column_mapping(
        n_above="n_total - n_below - n", mrr_above="worth_total - worth_below - mrr * n"
    )
    ranked = with_cumulative_counts(
        counts, ["month"], "mrr", worth="mrr * n"
    ).withColumns(descending_totals)

    def top_fraction_mrr_expr(denominator: int) -> str:
        cutoff_rank = f"(n_total + {denominator - 1}) DIV {denominator}"
        return (
            f"if({cutoff_rank} > n_above, mrr * least({cutoff_rank} - n_above, n), 0)"
        )

    # Scale by 5 to keep the 80% threshold exact; adding the divisor minus one cent gives ceiling division.
    scaled_shortfall = "(4 * worth_total - 5 * mrr_above)"
    customers_needed = (
        f"least({scaled_shortfall} + 5 * mrr - 0.01, 5 * mrr * n) DIV (5 * mrr)"
    )
    agg_exprs = aliased_columns(
        paying_customers="sum(n)",
        total_mrr=total("mrr * n"),
        largest_mrr="max(mrr)",
        top_1_pct_mrr=total(top_fraction_mrr_expr(100)),
        top_10_pct_mrr=total(top_fraction_mrr_expr(10)),
        customers_for_80_pct=f"sum(if({scaled_shortfall} > 0, {customers_needed}, 0))",
    )
    return with_calendar_month(ranked.groupBy("month").agg(*agg_exprs))


def compute_signup_conversion(
    users: DataFrame, terms: DataFrame, spans: DataFrame
) -> DataFrame:
    """Count subscribed and paying users per signup month, with the median days from signup to first term start."""
    subscribers = terms.groupBy(*aliased_columns(user_id="customer_id")).agg(
        *aliased_columns(started="min(start_date)", subscribed="1")
    )
    payers = (
        filter_paying_spans(spans)
        .groupBy(*aliased_columns(user_id="customer_id"))
        .agg(*aliased_columns(paying="1"))
    )
    user_funnel = (
        users.select("user_id", parse_utc_date("signup_date").alias("signed_up"))
        .join(subscribers, "user_id", "left")
        .join(payers, "user_id", "left")
    )
    # Pre-aggregate so each window partition holds one row per wait time in days rather than one per user.
    wait_histogram = user_funnel.groupBy(
        *aliased_columns(
            month=date_to_month_index("signed_up"), wait="datediff(started, signed_up)"
        )
    ).agg(
        *aliased_columns(
            signups="count(*)", subscribed="count(subscribed)", paying="count(paying)"
        )
    )
    signups_with_wait = "if(wait IS NULL, 0, signups)"
    window_counts = column_mapping(
        so_far=f"sum({signups_with_wait}) OVER (PARTITION BY month ORDER BY wait)",
        known=f"sum({signups_with_wait}) OVER (PARTITION BY month)",
    )
    agg_exprs = aliased_columns(
        signups="sum(signups)",
        subscribed="sum(subscribed)",
        paying="sum(paying)",
        conversion_pct=percent("sum(paying)", "sum(signups)"),
        median_wait_days="(min(if(2 * so_far >= known, wait, NULL)) + min(if(2 * so_far > known, wait, NULL))) / 2",
    )
    return (
        wait_histogram.withColumns(window_counts)
        .groupBy(month_label("month").alias("signup_month"))
        .agg(*agg_exprs)
    )
