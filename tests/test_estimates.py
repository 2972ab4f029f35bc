"""Tests that compare approximations with exact results and model predictions with holdout months."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from revtide import Calendar, RevenueModel
from revtide.frames import create_small_df
from revtide.learning import churn_risk, forecast, intervals, phases, segments
from revtide.months import to_index, to_label
from revtide.queries import get_query_catalog, estimates
from revtide.queries.sql import build_statement
from revtide.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    order,
    collect_sorted_rows,
    run_sql,
    setting,
    make_subscription,
    write_tables,
)

ESTIMATE_QUERIES = [
    query
    for query in get_query_catalog().values()
    if query.__module__ == estimates.__name__
]


def run_sql_to_pandas(folder, query_name):
    columns, rows = run_sql(folder, build_statement(query_name))
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(scope="module", params=["larger_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def has_signal(folder, larger_folder):
    """Return whether the dataset has predictive signal. Customer outcomes in the edge-case tables are random."""
    return folder == larger_folder


@pytest.fixture(scope="module")
def paying(folder):
    return run_sql_to_pandas(folder, "paying_months")


@pytest.fixture(scope="module")
def model(spark, folder):
    return RevenueModel.read(spark, folder)


@pytest.fixture(scope="module")
def users(spark, folder):
    return read_table(spark, folder, "users")


@pytest.mark.parametrize("query", ESTIMATE_QUERIES, ids=lambda query: query.__name__)
def test_estimates_handle_empty_input_and_single_customer(
    spark, empty_folder, tmp_path, query
):
    assert query(spark, empty_folder).collect() == []
    terms = [make_subscription("s", "A", "2025-06-01", "2026-03-01")]
    orders = [order("o", "s", "120")]
    terms.append(make_subscription("s", "A", "2026-06-01", "2026-07-01"))
    rows = query(
        spark, write_tables(tmp_path, subscriptions=terms, billing_orders=orders)
    ).collect()
    assert rows
    assert all(
        np.isfinite(value) for row in rows for value in row if isinstance(value, float)
    )


def test_approx_distinct_customers_are_within_five_percent(spark, folder, paying):
    countries = (
        run_sql_to_pandas(folder, "country_normalise")
        .set_index("user_id")
        .country.dropna()
        .to_dict()
    )
    customers_by_group = defaultdict(list)
    for customer, month in zip(paying.customer_id, paying.calendar_month, strict=True):
        quarter = f"{month[:4]}-Q{(int(month[5:]) + 2) // 3}"
        for period in (("month", month), ("quarter", quarter), ("year", month[:4])):
            customers_by_group[(countries.get(customer, "Unknown"), *period)].append(
                customer
            )

    rows = estimates.approx_paying_customers(spark, folder).collect()
    assert {row[:3]: row.customer_months for row in rows} == {
        key: len(ids) for key, ids in customers_by_group.items()
    }
    for row in rows:
        assert row.approx_customers == pytest.approx(
            len(set(customers_by_group[row[:3]])), rel=0.05, abs=2
        )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, folder, paying):
    mrr_by_month = dict(list(paying.groupby("calendar_month").mrr))
    rows = collect_sorted_rows(estimates.approx_mrr_quantiles(spark, folder))
    assert [row[:2] for row in rows] == [
        (month, pct) for month in mrr_by_month for pct in (25, 50, 75, 90, 99)
    ]
    for month, percentile, n_customers, estimate in rows:
        assert n_customers == len(mrr_by_month[month])
        assert (mrr_by_month[month] < estimate).sum() <= (
            percentile / 100 + 0.005
        ) * n_customers + 1
        assert (mrr_by_month[month] <= estimate).sum() >= (
            percentile / 100 - 0.005
        ) * n_customers - 1


def test_expected_customer_value_matches_value_iteration(spark, folder):
    paying_months = [
        row
        for row in run_sql_to_pandas(folder, "cohort_activity").itertuples()
        if row.mrr > 0
    ]
    states = {
        (row.customer_id, row.month_number): (
            1 + sum(row.mrr >= bound for bound in (25, 100, 500)),
            row.month_number % 12,
        )
        for row in paying_months
    }
    revenue = Counter()
    transitions = defaultdict(Counter)
    for row in paying_months:
        if row.calendar_month < "2026-06":
            state = states[row.customer_id, row.month_number]
            revenue[state] += float(row.mrr)
            transitions[state][states.get((row.customer_id, row.month_number + 1))] += 1
    values = {}
    for _ in range(3000):
        values = {
            state: (
                revenue[state]
                + 0.99
                * sum(n * values.get(next_state, 0) for next_state, n in counts.items())
            )
            / counts.total()
            for state, counts in transitions.items()
        }
    expected = [
        (
            *state,
            counts.total(),
            revenue[state] / counts.total(),
            1 - counts[None] / counts.total(),
            values[state],
        )
        for state, counts in transitions.items()
    ]
    assert_same_rows(
        estimates.expected_customer_value(spark, folder).collect(), expected
    )


def test_intervals_match_reference_bootstrap_for_small_and_large_cohorts(spark):
    rng = np.random.default_rng(0)
    cohorts = {}
    for cohort, size in enumerate([1, 2, 3, 4, 7, 60, 1100, 6000], to_index("2023-01")):
        initial_mrr = np.ceil(rng.lognormal(3, 1.5, size))
        cohorts[to_label(cohort)] = initial_mrr, initial_mrr * rng.choice(
            [0, 1, 1, 2, -1], size
        )
    rows = [
        (
            f"{month}/{index}",
            to_index(month),
            Decimal(initial_mrr),
            Decimal(renewed_mrr),
        )
        for month, amounts in cohorts.items()
        for index, (initial_mrr, renewed_mrr) in enumerate(zip(*amounts, strict=True))
    ]
    schema = "customer_id string, cohort int, mrr_joined decimal(28, 2), mrr_renewed decimal(28, 2)"
    result = collect_sorted_rows(
        intervals.bootstrap_retention_intervals(create_small_df(spark, rows, schema))
    )

    assert [row[0] for row in result] == list(cohorts)
    assert result[0][2] == result[0][3] == result[0][4]
    for month, size, retention, low, high in result:
        initial_mrr, renewed_mrr = cohorts[month]
        assert (size, retention) == (
            len(initial_mrr),
            pytest.approx(100 * renewed_mrr.sum() / initial_mrr.sum()),
        )
        resamples = rng.integers(size, size=(4000, size))
        bounds = np.percentile(
            100
            * renewed_mrr[resamples].sum(axis=1)
            / initial_mrr[resamples].sum(axis=1),
            [1, 10, 90, 99],
        )
        assert bounds[0] - 1e-9 <= low <= bounds[1] + 1e-9
        assert bounds[2] - 1e-9 <= high <= bounds[3] + 1e-9
    assert (
        collect_sorted_rows(
            intervals.bootstrap_retention_intervals(
                create_small_df(spark, rows[::-1], schema).repartition(3)
            )
        )
        == result
    )


def test_interval_point_estimates_match_month_12_cohort_retention(
    spark, awkward_folder
):
    month_12 = run_sql_to_pandas(awkward_folder, "cohort_retention_dense").query(
        "month_number == 12"
    )
    retention = 100 * month_12.retained_mrr / month_12.cohort_mrr_month0
    expected = zip(month_12.cohort_month, month_12.cohort_size, retention, strict=True)
    assert_same_rows(
        [
            row[:3]
            for row in estimates.retention_intervals(spark, awkward_folder).collect()
        ],
        expected,
    )


def test_churn_risk_ranks_holdout_year_without_leakage(
    spark, folder, model, users, paying, has_signal
):
    scored_df = estimates.churn_risk_model(spark, folder)
    scores = pd.DataFrame(collect_sorted_rows(scored_df), columns=scored_df.columns)
    at_cutoff, at_horizon = (
        paying[paying.calendar_month == month] for month in ("2025-06", "2026-06")
    )
    expected = zip(
        at_cutoff.customer_id,
        at_cutoff.mrr,
        ~at_cutoff.customer_id.isin(at_horizon.customer_id),
        strict=True,
    )
    assert_same_rows(
        zip(scores.customer_id, scores.mrr, scores.churned, strict=True), expected
    )

    n_churned = scores.churned.sum()
    rank_sum = scores.churn_probability.rank()[scores.churned].sum()
    auc = (rank_sum - n_churned * (n_churned + 1) / 2) / (
        n_churned * (len(scores) - n_churned)
    )
    if has_signal:
        assert auc >= 0.6
        assert abs(scores.churn_probability.mean() - scores.churned.mean()) <= 0.08
    assert churn_risk.evaluate(scored_df).area_under_roc == pytest.approx(auc)

    with setting(spark, "spark.sql.shuffle.partitions", 3):
        point_in_time_df = churn_risk.score(
            model.billed_terms.where("start_date < '2025-07-01'"),
            users,
            to_index("2025-06"),
        )
    assert collect_sorted_rows(
        point_in_time_df, "customer_id", "churn_probability"
    ) == collect_sorted_rows(scored_df, "customer_id", "churn_probability")


def test_forecast_beats_naive_baseline_without_leakage(
    spark, folder, model, users, has_signal
):
    forecast_df = estimates.mrr_forecast(spark, folder)
    rows = collect_sorted_rows(forecast_df)
    mrr = {
        row[:2]: row[2] or 0
        for row in run_sql(folder, build_statement("mrr_by_country"))[1]
    }
    assert [row[:4] for row in rows] == sorted(
        (
            country,
            f"2026-0{month}",
            mrr.get((country, f"2026-0{month}"), 0),
            baseline_mrr,
        )
        for (country, baseline_month), baseline_mrr in mrr.items()
        if baseline_month == "2025-12"
        for month in range(1, 7)
    )
    errors = [
        sum(abs(float(row[2]) - float(row[prediction_idx])) for row in rows)
        for prediction_idx in (4, 3)
    ]
    if has_signal:
        assert errors[0] < errors[1]
    assert forecast.sum_absolute_errors(forecast_df) == pytest.approx(errors)

    training_terms_df = model.billed_terms.where("start_date < '2026-01-01'")
    point_in_time_df = forecast.forecast(
        training_terms_df, users, Calendar("2023-01", "2025-12")
    )
    assert [row[4] for row in collect_sorted_rows(point_in_time_df)] == [
        row[4] for row in rows
    ]


def test_forward_looking_estimates_match_backtests(spark, awkward_folder):
    outlook_df = estimates.mrr_outlook(
        spark, awkward_folder, Calendar("2023-01", "2025-12")
    )
    assert collect_sorted_rows(outlook_df) == collect_sorted_rows(
        estimates.mrr_forecast(spark, awkward_folder).drop("actual_mrr")
    )

    at_risk_df = estimates.revenue_at_risk(
        spark, awkward_folder, Calendar("2023-01", "2025-06")
    )
    backtest_rows = collect_sorted_rows(
        estimates.churn_risk_model(spark, awkward_folder).drop("churned")
    )
    assert_same_rows(
        at_risk_df.collect(),
        [
            (customer, mrr, risk, float(mrr) * risk)
            for customer, mrr, risk in backtest_rows
        ],
    )


def test_segments_explain_most_variance_and_are_deterministic(
    spark, folder, model, paying
):
    segments_df = estimates.customer_segments(spark, folder)
    rows = collect_sorted_rows(segments_df)
    history = (
        paying.astype({"mrr": float}).sort_values("month").groupby("customer_id").mrr
    )
    features = pd.concat(
        [
            np.log(history.mean()),
            history.size(),
            np.log(history.last() / history.first()),
        ],
        axis=1,
    )
    assert_same_rows([row[:4] for row in rows], features.itertuples())

    customers = pd.DataFrame(rows, columns=segments_df.columns)
    scaled = customers[list(segments.FEATURE_COLUMNS)].apply(
        lambda feature: (feature - feature.mean()) / feature.std()
    )
    residuals = scaled - scaled.groupby(customers.segment).transform("mean")
    assert set(customers.segment) == {0, 1, 2, 3, 4}
    assert (residuals**2).sum().sum() <= (scaled**2).sum().sum() / 2
    assert (
        collect_sorted_rows(
            segments.segment_customers(model.spans.repartition(5, "customer_id"))
        )
        == rows
    )


def test_find_phases_recovers_synthetic_phase_boundaries():
    rng = random.Random(0)
    # (months, monthly change, monthly loss). The renewal cliff steepens halfway but still counts as one phase.
    phase_specs = [
        (14, 600, 20),
        (6, 200, 25),
        (6, 0, 30),
        (15, -100, 35),
        (3, -400, 450),
        (3, -650, 700),
    ]
    mrr, lost_mrr = [Decimal(100)], [Decimal(0)]
    for n_months, change, loss in phase_specs:
        for _ in range(n_months):
            mrr.append(mrr[-1] + change + rng.randint(-25, 25))
            lost_mrr.append(Decimal(loss + rng.randint(-15, 15)))
    assert [
        (phase.kind, phase.first_month, phase.last_month)
        for phase in phases.find_phases(0, mrr, lost_mrr)
    ] == [
        ("rapid_growth", 1, 14),
        ("growth", 15, 20),
        ("peak", 21, 26),
        ("decline", 27, 41),
        ("renewal_cliff", 42, 47),
    ]


def test_renewal_cliff_is_attributed_to_plan_and_country(spark, tmp_path):
    users, terms = [], []
    for index in range(24):
        start = f"{to_label(to_index('2023-01') + index)}-01"
        terms.append(
            make_subscription(
                f"stays{index}", f"stays{index}", start, "2030-01-01", "Team"
            )
        )
        terms.append(
            make_subscription(
                f"goes{index}",
                f"goes{index}",
                start,
                f"2026-0{index % 6 + 1}-01",
                "Starter",
            )
        )
        users.append((f"goes{index}", None, None, None, "DE", None))
    orders = [order(term[0], term[0], "1200") for term in terms]
    folder = write_tables(
        tmp_path, users=users, subscriptions=terms, billing_orders=orders
    )

    phases_df = estimates.growth_phase_detection(spark, folder)
    phase_rows = collect_sorted_rows(
        phases_df.select(
            "first_month", "last_month", "kind", "opening_mrr", "closing_mrr"
        ).distinct()
    )
    assert [phase[:3] for phase in phase_rows] == [
        ("2023-02", "2024-12", "rapid_growth"),
        ("2025-01", "2025-12", "peak"),
        ("2026-01", "2026-06", "renewal_cliff"),
    ]
    assert all(previous[4] == current[3] for previous, current in pairwise(phase_rows))
    top_contributors_df = phases_df.where(
        "kind = 'renewal_cliff' AND rank = 1 AND dimension <> 'cohort'"
    )
    assert collect_sorted_rows(
        top_contributors_df, "segment", "lost_mrr", "share_pct"
    ) == [("Germany", -2400, 100), ("Starter", -2400, 100)]


def test_loss_spike_is_not_a_renewal_cliff_while_mrr_grows():
    mrr, lost_mrr = [Decimal(10_000)], [Decimal(0)]
    for change, loss in [(600, 50)] * 12 + [(400, 900)] * 6 + [(-900, 1500)] * 6:
        mrr.append(mrr[-1] + change)
        lost_mrr.append(Decimal(loss))
    assert [phase.kind for phase in phases.find_phases(0, mrr, lost_mrr)] == [
        "growth",
        "masked_losses",
        "renewal_cliff",
    ]


def test_segment_history_splits_by_plan_and_gives_null_customer_no_cohort(
    spark, tmp_path
):
    terms = [
        make_subscription("first", "A", "2024-01-01", "2024-03-01", "Team"),
        make_subscription("added", "A", "2024-02-01", "2024-04-01", "Studio"),
        make_subscription("ownerless", None, "2024-01-01", "2024-03-01", "Team"),
    ]
    orders = [
        order(term[0], term[0], gross)
        for term, gross in zip(terms, ["120", "240", "1200"], strict=True)
    ]
    folder = write_tables(tmp_path, subscriptions=terms, billing_orders=orders)
    model = RevenueModel.read(spark, folder)
    history = phases.segment_history(
        model.billed_terms, read_table(spark, folder, "users"), model.calendar
    ).collect()

    def get_segment_metrics(dimension, month):
        rows = [
            row
            for row in history
            if (row.dimension, row.month) == (dimension, to_index(month))
        ]
        return {row.segment: (row.mrr, row.lost) for row in rows}

    assert get_segment_metrics("cohort", "2024-02") == {
        "2024-01": (30, 0),
        None: (100, 0),
    }
    assert get_segment_metrics("plan", "2024-02") == {
        "Team": (110, 0),
        "Studio": (20, 0),
    }
    assert get_segment_metrics("plan", "2024-03") == {"Studio": (20, 0)}
    assert get_segment_metrics("plan", "2024-04") == {"Studio": (0, 20)}
