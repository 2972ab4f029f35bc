"""Month-over-month MRR movements, per customer and aggregated into the monthly waterfall."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from revtide.functions.columns import column_mapping, aliased_columns
from revtide.functions.money import cast_to_total, total, sum_or_zero
from revtide.months import Calendar
from revtide.operators.ranges import RANGE_COLUMNS, explode_months, with_calendar_month
from revtide.operators.timeline import CUSTOMER_WINDOW_SPEC

# SQL predicate for each movement type. Changes to or from null or negative MRR are left unclassified.
MOVEMENT_CONDITIONS = {
    "new": "mrr_start = 0 AND mrr_end > 0",
    "expansion": "0 < mrr_start AND mrr_start < mrr_end",
    "contraction": "0 < mrr_end AND mrr_end < mrr_start",
    "lost": "mrr_start > 0 AND mrr_end = 0",
}
MOVEMENT_COLUMNS = tuple(f"{movement}_mrr" for movement in MOVEMENT_CONDITIONS)

# A month is balanced if the discrepancy is at most one cent.
BALANCE_TOLERANCE = Decimal("0.01")

# Additive measures that a transition contributes to the waterfall in each month of its range.
MOVEMENT_SUM_EXPRS = {
    "mrr_start": "mrr_start",
    "mrr_end": "coalesce(mrr_end, 0)",
    "n_rows": "1",
    "n_known_ends": "int(mrr_end IS NOT NULL)",
    "n_customers": "int(customer_id IS NOT NULL)",
}

_OVER_CUSTOMER_WINDOW = f"OVER ({CUSTOMER_WINDOW_SPEC})"
_CONTINUES_PREVIOUS_SPAN = f"customer_id IS NOT NULL AND lag(last_month) {_OVER_CUSTOMER_WINDOW} = first_month - 1"
_ADJACENT_SPAN_EXPRS = {
    "mrr_before": f"coalesce(CASE WHEN {_CONTINUES_PREVIOUS_SPAN} THEN lag(mrr) {_OVER_CUSTOMER_WINDOW} END, 0)",
    "plans_before": f"CASE WHEN {_CONTINUES_PREVIOUS_SPAN} THEN lag(plans) {_OVER_CUSTOMER_WINDOW} END",
    "is_continued": f"customer_id IS NOT NULL AND lead(first_month) {_OVER_CUSTOMER_WINDOW} <=> last_month + 1",
}


def with_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Add ``mrr_before``, ``plans_before`` and ``is_continued`` from the customer's adjacent spans.

    Existing columns are not recomputed, so spans persisted with these columns avoid a shuffle by customer.
    """
    return spans.select(
        "*",
        *aliased_columns(
            **{
                name: sql
                for name, sql in _ADJACENT_SPAN_EXPRS.items()
                if name not in spans.columns
            }
        ),
    )


def compute_transitions(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Convert spans to month ranges with the customer's monthly ``mrr_start``, ``mrr_end`` and ``movement`` type.

    Each span yields up to three rows, identified by ``phase``: ``entry`` for its first month, ``steady`` for the
    remaining months and ``exit`` for the month after it ends, unless another span follows immediately. ``plans_start``
    and ``plans_end`` hold the plans before and after. Rows with a null ``customer_id`` have no continuity between
    months: each month is an entry from 0, followed by an exit. Additional columns are passed through.
    """
    helper_columns = column_mapping(
        last_entry="if(customer_id IS NULL, last_month, first_month)",
        nothing=cast_to_total("0"),
    )
    phases_expr = f"""stack(3,
        'entry', first_month, last_entry, mrr_before, mrr,
        'steady', last_entry + 1, last_month, coalesce(mrr, nothing), mrr,
        'exit', if(customer_id IS NULL, first_month, last_month) + 1,
            if(is_continued, last_month, least(last_month + 1, {calendar.last})), mrr, nothing
    ) AS (phase, first_month, last_month, mrr_start, mrr_end)"""
    derived_columns = column_mapping(
        movement="CASE "
        + " ".join(
            f"WHEN {condition} THEN '{name}'"
            for name, condition in MOVEMENT_CONDITIONS.items()
        )
        + " END",
        plans_start="if(phase = 'entry', plans_before, plans)",
        plans_end="if(phase = 'exit', NULL, plans)",
    )
    passthrough_columns = [
        name
        for name in spans.columns
        if name not in (*RANGE_COLUMNS, "mrr", *_ADJACENT_SPAN_EXPRS)
    ]
    return (
        with_adjacent_spans(spans)
        .withColumns(helper_columns)
        .selectExpr(*passthrough_columns, "plans_before", phases_expr)
        .filter("first_month <= last_month")
        .withColumns(derived_columns)
        .drop("plans", "plans_before")
    )


def customer_movements(transitions: DataFrame) -> DataFrame:
    """Explode transitions to one row per month, with the MRR change in the column for its movement type.

    An exit is always recorded as lost MRR, even if the customer's previous MRR was null or negative.
    """
    movement_type = "if(phase = 'exit', 'lost', movement)"
    amount_columns = {
        f"{name}_mrr": cast_to_total(
            f"if({movement_type} = '{name}', mrr_end - mrr_start, 0)"
        )
        for name in MOVEMENT_CONDITIONS
    }
    monthly = explode_months(transitions.withColumns(amount_columns))
    return with_calendar_month(
        monthly.select(
            "customer_id", "month", "mrr_start", "mrr_end", *MOVEMENT_COLUMNS
        )
    )


def deduplicate_movements(movements: DataFrame) -> DataFrame:
    """Deduplicate by customer and month, independently taking the max of each balance and gain and the min of each loss."""
    max_exprs = [
        F.max(name).alias(name)
        for name in ("mrr_start", "mrr_end", "new_mrr", "expansion_mrr")
    ]
    min_exprs = [F.min(name).alias(name) for name in ("contraction_mrr", "lost_mrr")]
    return movements.groupBy("customer_id", "calendar_month").agg(
        *max_exprs, *min_exprs
    )


def aggregate_transitions(transitions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate transitions that start or end with positive MRR by month range and movement type.

    The totals are additive across customers, so they can also be maintained incrementally by adding and subtracting.
    """
    active_transitions = transitions.filter("mrr_start > 0 OR mrr_end > 0")
    return active_transitions.groupBy(*by, *RANGE_COLUMNS, "movement").agg(
        *aliased_columns(
            **{name: f"sum({sql})" for name, sql in MOVEMENT_SUM_EXPRS.items()}
        )
    )


def build_waterfall_from_totals(
    transition_totals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build the monthly waterfall from the output of :func:`aggregate_transitions`."""
    mrr_change_template = "CASE WHEN movement {} THEN mrr_end - mrr_start END"
    agg_exprs = aliased_columns(
        start_of_period_mrr=total("mrr_start"),
        **{
            f"{name}_mrr": sum_or_zero(mrr_change_template.format(f"= '{name}'"))
            for name in MOVEMENT_CONDITIONS
        },
        end_of_period_mrr=cast_to_total(
            "CASE WHEN sum(n_known_ends) > 0 THEN sum(mrr_end) END"
        ),
        net_new_mrr=sum_or_zero(mrr_change_template.format("IS NOT NULL")),
        active_customers="sum(n_customers)",
    )
    return with_calendar_month(
        explode_months(transition_totals).groupBy(*by, "month").agg(*agg_exprs)
    )


def waterfall(
    spans: DataFrame, calendar: Calendar, by: Sequence[str] = ()
) -> DataFrame:
    """Compute opening MRR, the four movements and closing MRR per month, optionally grouped by span columns.

    ``active_customers`` includes customers who churned in the month. ``net_new_mrr`` is the sum of the movements,
    so it differs from closing minus opening MRR when a change is unclassified.
    """
    return build_waterfall_from_totals(
        aggregate_transitions(compute_transitions(spans, calendar), by), by
    )


def compute_waterfall_balance(
    monthly_waterfall: DataFrame, tolerance: Decimal = BALANCE_TOLERANCE
) -> DataFrame:
    """Compare each month's opening plus net new MRR with its closing MRR. A null difference counts as balanced."""
    balances = monthly_waterfall.select(
        "calendar_month", "start_of_period_mrr", "end_of_period_mrr", "net_new_mrr"
    )
    balances_with_diff = balances.withColumn(
        "diff",
        cast_to_total("abs(end_of_period_mrr - start_of_period_mrr - net_new_mrr)"),
    )
    return balances_with_diff.withColumn(
        "balanced", expr(f"diff IS NULL OR diff <= {tolerance:f}")
    )
