"""Detect growth phases in the revenue history and attribute each to cohorts, plans and countries."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from revtide.frames import materialize, create_small_df, union_all
from revtide.functions.columns import column_mapping, aliased_columns
from revtide.functions.dates import month_label
from revtide.functions.money import percent, total
from revtide.months import Calendar
from revtide.operators.breakdowns import with_country
from revtide.operators.movements import compute_transitions
from revtide.operators.ranges import RANGE_COLUMNS, sum_by_month, reindex_to_calendar
from revtide.operators.timeline import (
    build_customer_spans,
    compute_term_revenue,
    with_cohort,
)

MIN_PHASE_MONTHS = 3

# Monthly growth thresholds in percent: MRR is flat below the first, and doubles within a year above the second.
_LEVEL_PCT, _RAPID_PCT = 0.5, 6.0
# A loss spike is a loss rate of at least this factor times the greater of the baseline and the ordinary loss rate.
_JUMP_FACTOR, _ORDINARY_LOSS_PCT = 1.5, 1.0
_LOSS_SPIKE_KINDS = ("renewal_cliff", "masked_losses")
_PHASE_SCHEMA = """
    phase_no int, kind string, first_month int, last_month int, opening_mrr decimal(28, 2), closing_mrr decimal(28, 2),
    monthly_growth_pct double, monthly_loss_pct double, holds_peak boolean
"""


class GrowthMetrics(NamedTuple):
    """Monthly growth and loss as a percentage of mean MRR, and whether the period opens at or reaches peak MRR."""

    growth: float
    loss: float
    holds_peak: bool


class Phase(NamedTuple):
    """A range of consecutive months with the same classification, and its :class:`GrowthMetrics`."""

    phase_no: int
    kind: str
    first_month: int
    last_month: int
    opening_mrr: Decimal
    closing_mrr: Decimal
    monthly_growth_pct: float
    monthly_loss_pct: float
    holds_peak: bool


def growth_phases(
    billed_terms: DataFrame, users: DataFrame, calendar: Calendar, top_n: int = 3
) -> DataFrame:
    """Return the growth phases, each with its ``top_n`` contributing segments per ``dimension``.

    ``kind`` is ``rapid_growth``, ``growth``, ``peak``, ``plateau`` or ``decline``, unless losses spike. A spike is a
    ``renewal_cliff`` if MRR falls, or ``masked_losses`` if new sales offset it. Segments are ranked by lost MRR in
    those two kinds, and otherwise by MRR change in the direction of the phase; ``share_pct`` is the segment's share of
    that metric. The first calendar month includes all earlier sales, so it only provides the first phase's opening MRR.
    """
    history = materialize(segment_history(billed_terms, users, calendar), "history")
    totals = (
        history.filter("dimension = 'country'")
        .groupBy("month")
        .agg(*aliased_columns(mrr="sum(mrr)", lost="sum(lost)"))
    )
    monthly_rows = sorted(reindex_to_calendar(totals, calendar).collect())
    phases = find_phases(
        calendar.first,
        [row.mrr for row in monthly_rows],
        [row.lost for row in monthly_rows],
    )

    # Explode each phase into its months plus the preceding one. About one row per calendar month, so safe to broadcast.
    phases_df = create_small_df(history.sparkSession, phases, _PHASE_SCHEMA)
    phase_months = broadcast(
        phases_df.selectExpr(
            "*", "explode(sequence(first_month - 1, last_month)) AS month"
        )
    )
    contributions = aliased_columns(
        mrr_change=total(
            "CASE month WHEN last_month THEN mrr WHEN first_month - 1 THEN -mrr ELSE 0 END"
        ),
        lost_mrr=total("if(month >= first_month, -lost, 0)"),
    )
    impact_sql = f"""CASE
        WHEN kind IN {_LOSS_SPIKE_KINDS} THEN -lost_mrr WHEN closing_mrr < opening_mrr THEN -mrr_change ELSE mrr_change
    END"""
    partition_clause = "PARTITION BY phase_no, dimension"
    ranking_columns = aliased_columns(
        rank=f"row_number() OVER ({partition_clause} ORDER BY push DESC, segment)",
        segment="segment",
        mrr_change="mrr_change",
        lost_mrr="lost_mrr",
        share_pct=percent("push", f"sum(push) OVER ({partition_clause})"),
    )
    return (
        history.join(phase_months, "month")
        .groupBy(*phases_df.columns, "dimension", "segment")
        .agg(*contributions)
        .withColumns(column_mapping(push=impact_sql))
        .filter("push >= 0")
        .select(*phases_df.columns, "dimension", *ranking_columns)
        .filter(f"rank <= {top_n}")
        .withColumns({name: month_label(name) for name in RANGE_COLUMNS})
    )


def segment_history(
    billed_terms: DataFrame, users: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return closing ``mrr`` and ``lost`` MRR per ``month`` for every cohort, plan and country.

    Each term is attributed to its own plan. MRR counts as lost only when the customer churns, not on a plan change.
    Revenue with a null customer ID never counts as lost and has no cohort.
    """
    revenue = (
        compute_term_revenue(billed_terms, calendar)
        .groupBy("customer_id", *RANGE_COLUMNS, "plans")
        .agg(*aliased_columns(mrr=total("mrr")))
    )
    revenue = materialize(revenue, "revenue")
    spans = build_customer_spans(revenue)
    is_lost = "movement = 'lost' AND customer_id IS NOT NULL"

    transitions = compute_transitions(with_cohort(with_country(spans, users)), calendar)
    by_customer = transitions.withColumn(
        "cohort", month_label("if(customer_id IS NULL, NULL, cohort)")
    ).selectExpr(
        *RANGE_COLUMNS,
        "mrr_end AS mrr",
        f"if({is_lost}, mrr_start, 0) AS lost",
        "stack(2, 'cohort', cohort, 'country', country) AS (dimension, segment)",
    )

    by_plan = revenue.selectExpr("*", "'plan' AS dimension", "get(plans, 0) AS segment")
    losses = (
        compute_transitions(spans, calendar)
        .filter(is_lost)
        .selectExpr("customer_id", "first_month AS month")
    )
    lost_by_plan = (
        by_plan.join(losses, "customer_id")
        .filter("month - 1 BETWEEN first_month AND last_month")
        .select(
            "dimension",
            "segment",
            *aliased_columns(first_month="month", last_month="month", lost="mrr"),
        )
    )
    combined = union_all(by_customer, by_plan, lost_by_plan)
    return sum_by_month(
        combined,
        ["dimension", "segment"],
        mrr="coalesce(mrr, 0)",
        lost="coalesce(lost, 0)",
    )


def find_phases(
    first_month: int, mrr: Sequence[Decimal], lost_mrr: Sequence[Decimal]
) -> list[Phase]:
    """Split a monthly series of closing and lost MRR into phases."""
    if len(mrr) < 2 or not any(mrr):
        return []
    mrr_values = np.array(mrr, dtype=float)
    signals = np.column_stack(
        [np.diff(mrr_values), np.array(lost_mrr[1:], dtype=float)]
    )

    def compute_metrics(start: int, stop: int) -> GrowthMetrics:
        growth, loss = (
            100
            * signals[start:stop].mean(axis=0)
            / (np.abs(mrr_values[start : stop + 1]).mean() or 1.0)
        )
        return GrowthMetrics(
            float(growth), float(loss), max(mrr[start : stop + 1]) == max(mrr)
        )

    # Merge adjacent periods of the same kind into one phase.
    starts, kinds, baseline = [], [], None
    for start, stop in pairwise(detect_change_points(signals)):
        kind = _classify_phase(compute_metrics(start, stop), baseline)
        if kind not in _LOSS_SPIKE_KINDS:
            baseline = compute_metrics(start, stop)
        if not kinds or kind != kinds[-1]:
            starts.append(start)
            kinds.append(kind)
    return [
        Phase(
            phase_no,
            kind,
            first_month + start + 1,
            first_month + stop,
            mrr[start],
            mrr[stop],
            *compute_metrics(start, stop),
        )
        for phase_no, (kind, (start, stop)) in enumerate(
            zip(kinds, pairwise([*starts, len(signals)]), strict=True), 1
        )
    ]


def detect_change_points(signals: np.ndarray) -> list[int]:
    """Return the row indices, including 0 and the row count, that best split the signals into constant-mean periods.

    Uses optimal partitioning (Jackson et al., 2005) with a BIC penalty. Noise is estimated from the median absolute
    first difference, which is robust to the few real level shifts.
    """
    n_rows, n_signals = signals.shape
    if n_rows < 2 * MIN_PHASE_MONTHS:
        return [0, n_rows]
    median_abs_diff = np.median(np.abs(np.diff(signals, axis=0)), axis=0)
    noise = np.maximum(
        median_abs_diff / (0.6745 * np.sqrt(2)), 0.1 * signals.std(axis=0)
    )
    scaled = signals / np.where(noise > 0, noise, 1.0)
    penalty = (n_signals + 1) * np.log(n_rows)

    best = {0: (0.0, [0])}
    for stop in range(MIN_PHASE_MONTHS, n_rows + 1):
        best[stop] = min(
            (
                cost + scaled[start:stop].var(axis=0).sum() * (stop - start) + penalty,
                [*change_points, stop],
            )
            for start, (cost, change_points) in best.items()
            if stop - start >= MIN_PHASE_MONTHS
        )
    return best[n_rows][1]


def _classify_phase(metrics: GrowthMetrics, baseline: GrowthMetrics | None) -> str:
    """Classify a period. ``baseline`` holds the metrics of the most recent period without a loss spike."""
    if (
        baseline
        and metrics.growth < baseline.growth
        and metrics.loss >= _JUMP_FACTOR * max(baseline.loss, _ORDINARY_LOSS_PCT)
    ):
        return "renewal_cliff" if metrics.growth <= -_LEVEL_PCT else "masked_losses"
    if abs(metrics.growth) < _LEVEL_PCT:
        return "peak" if metrics.holds_peak else "plateau"
    if metrics.growth < 0:
        return "decline"
    return "rapid_growth" if metrics.growth >= _RAPID_PCT else "growth"
