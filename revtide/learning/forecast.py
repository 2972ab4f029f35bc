"""Forecast MRR per country a few months ahead.

The forecast for a month is its already contracted MRR, plus a share of the MRR expiring before then, plus a
multiple of the recent trend. Both factors are fitted by backtesting the forecast from every earlier month.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from revtide.frames import materialize
from revtide.functions.columns import aliased_columns
from revtide.functions.dates import month_label
from revtide.functions.money import total, sum_or_zero
from revtide.months import Calendar
from revtide.operators.breakdowns import with_country
from revtide.operators.ranges import RANGE_COLUMNS, clip_to_calendar

HORIZON = 6

_TREND_MONTHS = 6
_SHRINKAGE = 0.01


@dataclass(frozen=True)
class ForecastFactors:
    """Forecast coefficients. The defaults assume that all expiring MRR is replaced and the trend continues."""

    replaced_share: float = 1.0
    trend_multiple: float = 1.0


def build_forecast_features(
    billed_terms: DataFrame, users: DataFrame, history: Calendar, horizon: int
) -> DataFrame:
    """Build point-in-time features and the ``actual`` MRR per country, ``origin`` month and months ``ahead``."""
    extended_calendar = history.ending(horizon)
    # Pre-aggregate by month range to bound the number of rows per customer before joining to users.
    per_customer = (
        clip_to_calendar(billed_terms, extended_calendar)
        .groupBy("customer_id", *RANGE_COLUMNS)
        .agg(*aliased_columns(mrr=total("mrr")))
    )
    per_country = (
        with_country(per_customer, users)
        .groupBy("country", *RANGE_COLUMNS)
        .agg(*aliased_columns(mrr=total("mrr")))
    )

    def build_mrr_sql(started_by: str, active_in: str) -> str:
        return (
            f"if(first_month <= {started_by} AND last_month >= {active_in}, mrr, NULL)"
        )

    lookback_month = f"greatest(origin - {_TREND_MONTHS}, {history.first})"
    steps = range(1, horizon + 1)
    mrr_exprs = {
        "latest": build_mrr_sql("origin", "origin"),
        "earlier": build_mrr_sql(lookback_month, lookback_month),
    }
    for ahead in steps:
        mrr_exprs[f"contracted_{ahead}"] = build_mrr_sql("origin", f"origin + {ahead}")
        mrr_exprs[f"actual_{ahead}"] = build_mrr_sql(
            f"origin + {ahead}", f"origin + {ahead}"
        )
    stack_args = ", ".join(
        f"{ahead}, contracted_{ahead}, actual_{ahead}" for ahead in steps
    )
    return (
        per_country.selectExpr(
            "*", f"explode(sequence({history.first}, {history.last})) AS origin"
        )
        .groupBy("country", "origin")
        .agg(
            *aliased_columns(
                is_present="any(origin BETWEEN first_month AND last_month)"
            ),
            *aliased_columns(
                **{name: sum_or_zero(sql) for name, sql in mrr_exprs.items()}
            ),
        )
        .filter("is_present")
        .selectExpr(
            "*", f"stack({horizon}, {stack_args}) AS (ahead, contracted, actual)"
        )
        .select(
            "country",
            "origin",
            "ahead",
            "latest",
            "contracted",
            "actual",
            *aliased_columns(
                expiring="double(latest - contracted)",
                trend=f"double(latest - earlier) * ahead / greatest(origin - {lookback_month}, 1)",
            ),
        )
    )


def fit(training_df: DataFrame) -> ForecastFactors:
    """Fit weighted least squares on :func:`build_forecast_features` rows, regularized towards the trend baseline.

    All countries are pooled. Errors scale with the square root of a country's MRR, so rows are weighted by inverse MRR.
    """
    residual = "(double(actual - latest) - trend)"
    inverse_weight = "(abs(double(latest)) + 1)"
    features = ("expiring", "trend")
    cross_products = [
        f"coalesce(sum({a} * {b} / {inverse_weight}), 0)"
        for a in features
        for b in (*features, residual)
    ]
    normal_equations = np.reshape(
        training_df.selectExpr(*cross_products).first(), (len(features), -1)
    )
    gram = normal_equations[:, :-1]
    moments = normal_equations[:, -1]
    corrections = np.linalg.solve(
        gram + np.diag(_SHRINKAGE * np.diag(gram) + 1), moments
    )
    # Round off floating-point noise, which depends on the order in which Spark summed the rows.
    return ForecastFactors(
        *(round(1 + float(correction), 6) for correction in corrections)
    )


def forecast(
    billed_terms: DataFrame, users: DataFrame, history: Calendar, horizon: int = HORIZON
) -> DataFrame:
    """Predict ``forecast_mrr`` per country for the ``horizon`` months after ``history``, using data known by its end.

    ``actual_mrr`` is the month's MRR across all billed terms. It is included for evaluation only.
    """
    features_df = materialize(
        build_forecast_features(billed_terms, users, history, horizon), "outlooks"
    )
    factors = fit(
        features_df.filter(
            f"origin - {_TREND_MONTHS} >= {history.first} AND origin + ahead <= {history.last}"
        )
    )
    output_cols = aliased_columns(
        calendar_month=month_label("origin + ahead"),
        actual_mrr="actual",
        last_known_mrr="latest",
        forecast_mrr=f"double(contracted) + {factors.replaced_share}D * expiring + {factors.trend_multiple}D * trend",
    )
    return features_df.filter(f"origin = {history.last}").select(
        "country", *output_cols
    )


def sum_absolute_errors(forecasts: DataFrame) -> tuple[float, float]:
    """Return the total absolute error of a :func:`forecast` and of a naive baseline that assumes constant MRR."""
    errors = (
        f"coalesce(sum(abs(double(actual_mrr) - {prediction_col})), 0)"
        for prediction_col in ("forecast_mrr", "last_known_mrr")
    )
    return tuple(forecasts.selectExpr(*errors).first())
