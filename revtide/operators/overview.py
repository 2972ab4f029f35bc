"""Dashboard tables derived from the monthly waterfall."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, when

from revtide.functions.columns import aliased_columns
from revtide.functions.money import cast_to_total, percent, total
from revtide.months import MONTHS_PER_YEAR, Calendar
from revtide.operators.movements import MOVEMENT_COLUMNS

# The business phases that reports compare by default: growth, first renewals, maturity and the latest half year.
BUSINESS_PHASES = {
    "phase_1": Calendar("2023-01", "2023-12"),
    "phase_2": Calendar("2024-01", "2024-07"),
    "phase_3": Calendar("2024-08", "2025-12"),
    "phase_4": Calendar("2026-01", "2026-06"),
}


def unpivot_waterfall(waterfall: DataFrame) -> DataFrame:
    """Unpivot MRR, customers and the four signed movements to long format for charting, keeping null values."""
    value_columns = ["end_of_period_mrr", "active_customers", *MOVEMENT_COLUMNS]
    return waterfall.unpivot("calendar_month", value_columns, "series", "value")


def compute_highlights(waterfall: DataFrame, top: int = 3) -> DataFrame:
    """Return the ``top`` months by MRR, customers, new and lost MRR, plus the first months with churn and expansion.

    Ties are broken by earliest month.
    """
    # Each metric has a value, a ranking score (null for ineligible months) and a maximum rank to keep.
    metrics_expr = f"""stack(6,
        'top_mrr', end_of_period_mrr, end_of_period_mrr, {top},
        'top_customers', active_customers, active_customers, {top},
        'top_new', new_mrr, new_mrr, {top},
        'top_lost', lost_mrr, -lost_mrr, {top},
        'first_churn', lost_mrr, if(lost_mrr < 0, even, NULL), 1,
        'first_expansion', expansion_mrr, if(expansion_mrr > 0, even, NULL), 1
    ) AS (metric, value, score, places)"""
    return (
        waterfall.withColumns(
            {
                "active_customers": cast_to_total("active_customers"),
                "even": cast_to_total("0"),
            }
        )
        .selectExpr("calendar_month", metrics_expr)
        .filter("score IS NOT NULL")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY metric ORDER BY score DESC, calendar_month) AS rank",
        )
        .filter("rank <= places")
        .select("metric", "rank", "calendar_month", "value")
    )


def get_calendar_years(calendar: Calendar) -> dict[str, Calendar]:
    """Return a full-year period for each year that overlaps the calendar, keyed by year."""
    years = range(
        calendar.first // MONTHS_PER_YEAR, calendar.last // MONTHS_PER_YEAR + 1
    )
    return {
        f"{year:04d}": Calendar(f"{year:04d}-01", f"{year:04d}-12") for year in years
    }


def summarize_periods(
    waterfall: DataFrame, periods: Mapping[str, Calendar]
) -> DataFrame:
    """Aggregate the waterfall over named periods, which may overlap."""
    month = col("calendar_month")
    period_labels = [
        when(month.between(period.first_month, period.last_month), name)
        for name, period in periods.items()
    ]
    opening_mrr = "min_by(start_of_period_mrr, calendar_month)"
    closing_mrr = "max_by(end_of_period_mrr, calendar_month)"
    agg_exprs = aliased_columns(
        months="int(count(*))",
        opening_mrr=opening_mrr,
        **{name: total(name) for name in MOVEMENT_COLUMNS},
        closing_mrr=closing_mrr,
        change_pct=percent(f"{closing_mrr} - {opening_mrr}", opening_mrr),
        mean_net_new="double(sum(net_new_mrr)) / count(*)",
    )
    return (
        waterfall.withColumn("period", explode(array_compact(array(*period_labels))))
        .groupBy("period")
        .agg(*agg_exprs)
    )
