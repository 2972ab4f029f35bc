"""Estimate customer lifetime value with a Markov chain of observed month-to-month tier transitions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from revtide.frames import create_small_df
from revtide.functions.columns import aliased_columns
from revtide.months import MONTHS_PER_YEAR, Calendar
from revtide.operators.ranges import sum_by_month
from revtide.operators.timeline import (
    CUSTOMER_WINDOW_SPEC,
    filter_paying_spans,
    with_cohort,
)

# Inclusive lower MRR bounds, in EUR, of tiers 2, 3 and 4.
TIER_BOUNDS = (25, 100, 500)
MONTHLY_DISCOUNT_FACTOR = 0.99

_EXPECTED_VALUE_SCHEMA = "tier int, cycle_month int, observations bigint, mean_mrr double, stay_share double, expected_value double"


def tier_transitions(
    spans: DataFrame, calendar: Calendar, tier_bounds: Sequence[int] = TIER_BOUNDS
) -> DataFrame:
    """Aggregate paying months and MRR by ``tier``, month of the annual cycle and ``next_tier`` (null on churn).

    The calendar's last month is excluded because its next state is unknown.
    """
    over_clause = f"OVER ({CUSTOMER_WINDOW_SPEC})"
    tier = " + ".join(["1", *(f"int(mrr >= {bound})" for bound in tier_bounds)])
    tier_after = f"CASE WHEN lead(first_month) {over_clause} = last_month + 1 THEN lead(tier) {over_clause} END"
    # Split each span into two tenure ranges: the months that stay in the tier, and the last month, which transitions.
    tenure_ranges = f"""stack(2,
        first_month - cohort, last_month - 1 - cohort, tier,
        last_month - cohort, least(last_month, {calendar.last - 1}) - cohort, tier_after
    ) AS (first_month, last_month, next_tier)"""
    transitions = (
        with_cohort(filter_paying_spans(spans))
        .selectExpr("*", f"{tier} AS tier")
        .selectExpr("*", f"{tier_after} AS tier_after")
        .selectExpr("tier", "mrr", tenure_ranges)
    )
    return (
        sum_by_month(transitions, ["tier", "next_tier"], months="1", mrr="mrr")
        .groupBy(
            "tier",
            *aliased_columns(cycle_month=f"month % {MONTHS_PER_YEAR}"),
            "next_tier",
        )
        .agg(*aliased_columns(months="sum(months)", mrr="sum(mrr)"))
    )


def expected_value(
    spans: DataFrame,
    calendar: Calendar,
    tier_bounds: Sequence[int] = TIER_BOUNDS,
    discount: float = MONTHLY_DISCOUNT_FACTOR,
) -> DataFrame:
    """Compute the value of each (tier, cycle month) state: mean MRR plus the discounted expected next-state value.

    There is one equation per state (48 with the default tiers), so the linear system is solved directly.
    """
    transitions = tier_transitions(spans, calendar, tier_bounds).collect()
    states = sorted({(row.tier, row.cycle_month) for row in transitions})
    state_index = {state: position for position, state in enumerate(states)}
    observations = [0] * len(states)
    mrr = [0] * len(states)
    retained = [0] * len(states)
    transition_counts = np.zeros((len(states), len(states)))
    for row in transitions:
        source = state_index[row.tier, row.cycle_month]
        observations[source] += row.months
        mrr[source] += row.mrr
        retained[source] += row.months if row.next_tier else 0
        target = state_index.get(
            (row.next_tier, (row.cycle_month + 1) % MONTHS_PER_YEAR)
        )
        if target is not None:
            transition_counts[source, target] = row.months

    state_counts = np.array(observations, dtype=float)
    mean_mrr = np.array(mrr, dtype=float) / state_counts
    state_values = np.linalg.solve(
        np.eye(len(states)) - discount * transition_counts / state_counts[:, None],
        mean_mrr,
    )
    rows = [
        (
            *state,
            observations[i],
            float(mean_mrr[i]),
            retained[i] / observations[i],
            float(state_values[i]),
        )
        for i, state in enumerate(states)
    ]
    return create_small_df(spans.sparkSession, rows, _EXPECTED_VALUE_SCHEMA)
