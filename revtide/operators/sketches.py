"""Approximate metrics computed from bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from revtide.functions.columns import aliased_columns
from revtide.functions.dates import month_label
from revtide.operators.breakdowns import with_country
from revtide.operators.ranges import RANGE_COLUMNS, explode_months, with_calendar_month
from revtide.operators.timeline import filter_paying_spans

PERCENTILES = (25, 50, 75, 90, 99)

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_SKETCH_PRECISION = 14
# A percentile's rank error is at most 1/2000 of the customer count.
_QUANTILE_ACCURACY = 2_000


def build_customer_sketches(spans: DataFrame, users: DataFrame) -> DataFrame:
    """Return the paying customer count and a HyperLogLog ``sketch`` of their IDs per country and month."""
    customer_months = explode_months(
        with_country(filter_paying_spans(spans), users).selectExpr(
            "*", "xxhash64(customer_id) AS member"
        )
    )
    aggregations = aliased_columns(
        customers="count(*)", sketch=f"hll_sketch_agg(member, {_SKETCH_PRECISION})"
    )
    return with_calendar_month(
        customer_months.groupBy("country", "month").agg(*aggregations)
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate each country's distinct paying customers per month, quarter and year by merging monthly sketches."""
    year = "left(calendar_month, 4)"
    quarter = "(int(right(calendar_month, 2)) + 2) DIV 3"
    periods = f"""stack(3,
        'month', calendar_month,
        'quarter', concat({year}, '-Q', string({quarter})),
        'year', {year}
    ) AS (grain, period)"""
    aggregations = aliased_columns(
        customer_months="sum(customers)",
        approx_customers="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    return (
        sketches.selectExpr("*", periods)
        .groupBy("country", "grain", "period")
        .agg(*aggregations)
    )


def estimate_mrr_quantiles(
    spans: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of MRR per paying customer for each month."""
    fractions = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    monthly = (
        explode_months(filter_paying_spans(spans).select(*RANGE_COLUMNS, "mrr"))
        .groupBy("month")
        .agg(
            *aliased_columns(
                paying_customers="count(*)",
                quantiles=f"percentile_approx(mrr, array({fractions}), {_QUANTILE_ACCURACY})",
            )
        )
    )
    explode_expr = f"posexplode(array({', '.join(map(str, percentiles))})) AS (position, percentile)"
    return monthly.selectExpr("*", explode_expr).select(
        month_label("month").alias("calendar_month"),
        "percentile",
        "paying_customers",
        *aliased_columns(approx_mrr="quantiles[position]"),
    )
