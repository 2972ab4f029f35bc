"""Audits that detect revenue silently dropped, double-counted or misattributed by the model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from revtide.frames import materialize, union_all
from revtide.functions.columns import aliased_columns
from revtide.functions.dates import month_index, month_label
from revtide.functions.money import cast_to_total, total, sum_or_zero
from revtide.joins import balanced_join
from revtide.months import MONTHS_PER_YEAR, Calendar
from revtide.operators.movements import compute_transitions
from revtide.operators.ranges import (
    clip_to_calendar,
    with_calendar_month,
    sum_by_month,
    count_months_in_calendar,
    reindex_to_calendar,
)
from revtide.operators.staging import (
    TERM_COLUMNS,
    clean_terms,
    hash_order,
    price_orders,
    parse_checkout_metadata,
)
from revtide.operators.timeline import SPAN_MONTHS, drop_null_customers
from revtide.ordered import compute_lower_median
from revtide.sources import schemas


def dropped_orders(
    orders: DataFrame, terms: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return raw orders that contribute no MRR within the calendar, each with the first matching ``reason``."""
    subscription_months = terms.groupBy("subscription_id").agg(
        F.max(count_months_in_calendar(calendar)).alias("months")
    )
    reason = """CASE
        WHEN months IS NULL THEN 'orphan'
        WHEN gross_amount IS NULL THEN 'no_amount'
        WHEN NOT is_object THEN 'bad_metadata'
        WHEN exchange_rate IS NULL OR exchange_rate <= 0 THEN 'unusable_rate'
        WHEN tax_rate IS NULL OR tax_rate = -1 THEN 'unusable_tax'
        WHEN months = 0 THEN 'no_month'
    END"""
    enriched_orders = balanced_join(
        parse_checkout_metadata(orders),
        subscription_months,
        ["subscription_id"],
        "left",
    )
    return enriched_orders.select(
        *orders.columns, *aliased_columns(reason=reason)
    ).filter("reason IS NOT NULL")


def unbilled_terms(
    terms: DataFrame, orders: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return terms with no orders, which are excluded from all revenue, and the number of reporting months they span."""
    unbilled = balanced_join(
        terms,
        orders.select("subscription_id").distinct(),
        ["subscription_id"],
        "left_anti",
    )
    return unbilled.select(
        *TERM_COLUMNS, count_months_in_calendar(calendar).alias("unbilled_months")
    )


def find_duplicate_charges(net_orders: DataFrame) -> DataFrame:
    """Find duplicate charges by subscription, date, currency and amount, with the excess EUR from the duplicates."""
    charge_keys = ["subscription_id", "order_date", "currency", "gross_amount"]
    agg_exprs = aliased_columns(
        n_rows="count(*)",
        n_order_ids="count(DISTINCT order_id)",
        excess_eur=cast_to_total("coalesce(sum(net_eur) - max(net_eur), 0)"),
    )
    charges = net_orders.filter("order_date IS NOT NULL AND gross_amount > 0")
    return charges.groupBy(*charge_keys).agg(*agg_exprs).filter("n_rows > 1")


def audit_term_lengths(billed_terms: DataFrame) -> DataFrame:
    """Compare billed revenue with MRR-attributed revenue by term length, over the full term and after its first year."""
    term_months = f"if({SPAN_MONTHS} < 0, 0, {SPAN_MONTHS})"
    agg_exprs = aliased_columns(
        n_pairs="sum(n_orders)",
        billed_eur=sum_or_zero("net_eur"),
        attributed_eur=sum_or_zero(f"mrr * {term_months}"),
        past_month_12_eur=sum_or_zero(
            f"mrr * greatest({term_months} - {MONTHS_PER_YEAR}, 0)"
        ),
    )
    return billed_terms.groupBy(*aliased_columns(term_months=term_months)).agg(
        *agg_exprs
    )


def mrr_adjustment_bridge(
    subscriptions: DataFrame, orders: DataFrame, calendar: Calendar
) -> DataFrame:
    """Bridge reported monthly MRR to the MRR left after removing duplicates and months beyond a term's first year.

    Adjustments are subtracted in column order, so they are additive. A redelivered order has a non-null ID and matches
    another order on every column except the load time; a repeated term is an exact duplicate of a subscriptions row.
    """
    subscription_mrr = (
        price_orders(
            orders.withColumn("digest", when(col("order_id").isNotNull(), hash_order()))
        )
        .groupBy("subscription_id", "digest", "mrr")
        .agg(*aliased_columns(deliveries="count(*)"))
        .groupBy("subscription_id")
        .agg(
            *aliased_columns(
                delivered=total("mrr * deliveries"),
                once=total("mrr * if(digest IS NULL, deliveries, 1)"),
            )
        )
    )
    terms = clean_terms(
        subscriptions.groupBy(*schemas.SUBSCRIPTIONS.names).agg(
            *aliased_columns(copies="count(*)")
        )
    )
    first_year_split_expr = f"""stack(2,
        first_month, least(last_month, first_month + {MONTHS_PER_YEAR - 1}), true,
        first_month + {MONTHS_PER_YEAR}, last_month, false
    ) AS (first_month, last_month, is_first_year)"""
    term_segments = (
        balanced_join(terms, subscription_mrr, ["subscription_id"])
        .filter("first_month <= last_month")
        .selectExpr("delivered", "once", "copies", first_year_split_expr)
    )
    monthly = sum_by_month(
        clip_to_calendar(term_segments, calendar),
        reported_mrr="delivered * copies",
        redelivered_order_mrr="(delivered - once) * copies",
        repeated_term_mrr="once * (copies - 1)",
        past_month_12_mrr="if(is_first_year, 0, once)",
        remaining_mrr="if(is_first_year, once, 0)",
    )
    return with_calendar_month(reindex_to_calendar(monthly, calendar))


def find_unclassified_movements(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Find customer MRR changes that match no movement type and therefore leave the waterfall unbalanced."""
    output_columns = aliased_columns(
        calendar_month=month_label("first_month"),
        cause="""CASE
            WHEN mrr_start > 0 AND mrr_end IS NULL THEN 'positive_to_null'
            WHEN mrr_start > 0 AND mrr_end < 0 THEN 'positive_to_negative'
            WHEN mrr_start < 0 AND mrr_end > 0 THEN 'negative_to_positive'
        END""",
        mrr_start="mrr_start",
        mrr_end="mrr_end",
        unexplained_mrr=cast_to_total("coalesce(mrr_end, 0) - mrr_start"),
    )
    return (
        compute_transitions(drop_null_customers(spans), calendar)
        .select("customer_id", *output_columns)
        .filter("cause IS NOT NULL")
    )


def reconcile(
    customer_mrr: DataFrame,
    waterfall: DataFrame,
    retention: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Reconcile the three published tables, and check each month's opening MRR against the previous closing MRR."""
    month = month_index("calendar_month")
    entries = union_all(
        customer_mrr.groupBy("calendar_month")
        .agg(
            *aliased_columns(
                customer_total="sum(mrr)",
                no_customer_mrr="sum(if(customer_id IS NULL, mrr, NULL))",
            )
        )
        .withColumn("month", month),
        waterfall.select(
            *aliased_columns(
                month=month,
                waterfall_total="end_of_period_mrr",
                opening_gap="start_of_period_mrr",
            )
        ),
        waterfall.select(
            *aliased_columns(month=month + 1, opening_gap="-end_of_period_mrr")
        ),
        retention.select(
            *aliased_columns(
                month=month_index("cohort_month") + col("month_number"),
                cohort_total="retained_mrr",
            )
        ),
    )
    amount_columns = (
        "customer_total",
        "no_customer_mrr",
        "waterfall_total",
        "cohort_total",
        "opening_gap",
    )
    monthly = entries.groupBy("month").agg(
        *aliased_columns(**{name: total(name) for name in amount_columns})
    )
    is_reconciled = "opening_gap = 0 AND customer_total = waterfall_total AND customer_total = cohort_total + no_customer_mrr"
    return with_calendar_month(
        reindex_to_calendar(monthly, calendar).select(
            "*", *aliased_columns(agrees=is_reconciled)
        )
    )


def find_price_outliers(billed_terms: DataFrame, factor: int = 5) -> DataFrame:
    """Find subscriptions whose MRR per licence is more than ``factor`` times above or below their plan's median."""
    group_keys = ["subscription_id", "plan_name", "number_of_licenses"]
    # The cast preserves enough scale in the quotient to avoid double rounding.
    mrr_per_license = cast_to_total(
        "CAST(sum(mrr) AS decimal(26, 2)) / number_of_licenses"
    )
    prices = materialize(
        billed_terms.groupBy(*group_keys)
        .agg(mrr_per_license.alias("license_mrr"))
        .filter("plan_name IS NOT NULL AND license_mrr > 0"),
        "prices",
    )
    outlier_side = f"""CASE
        WHEN license_mrr > {factor} * plan_median THEN 'high'
        WHEN {factor} * license_mrr < plan_median THEN 'low'
    END"""
    prices_with_median = balanced_join(
        prices,
        compute_lower_median(prices, ["plan_name"], "license_mrr", "plan_median"),
        ["plan_name"],
    )
    return prices_with_median.select(
        *prices.columns, "plan_median", *aliased_columns(side=outlier_side)
    ).filter("side IS NOT NULL")
