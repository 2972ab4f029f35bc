"""MRR breakdowns by country, plan, billing currency and licences."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from revtide.frames import materialize
from revtide.functions.cleaning import COUNTRY_ALIASES, normalise_country
from revtide.functions.columns import aliased_columns
from revtide.functions.dates import month_label
from revtide.functions.money import cast_to_total, total, sum_or_zero
from revtide.months import Calendar
from revtide.operators.movements import compute_transitions, waterfall
from revtide.operators.ranges import (
    RANGE_COLUMNS,
    clip_to_calendar,
    with_calendar_month,
    count_distinct_by_month,
    sum_by_month,
)
from revtide.operators.staging import aggregate_term_billing, uppercase_currency
from revtide.operators.timeline import (
    drop_null_customers,
    format_plan_list,
    with_cohort,
)

UNKNOWN_COUNTRY = "Unknown"


def normalise_countries(
    users: DataFrame, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> DataFrame:
    """Replace country aliases in the user table."""
    return users.withColumn("country", normalise_country("country", aliases))


def with_country(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add each customer's ``country``, defaulting to ``Unknown`` if the user row or its country is missing."""
    countries = normalise_countries(users).selectExpr(
        "user_id AS customer_id", "country"
    )
    return df.join(countries, "customer_id", "left").fillna(
        {"country": UNKNOWN_COUNTRY}
    )


def mrr_by_country(spans: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate MRR and paying customers by country and month."""
    is_paying = "if(customer_id IS NOT NULL AND mrr > 0, 1, 0)"
    return with_calendar_month(
        sum_by_month(
            with_country(spans, users),
            ["country"],
            mrr="mrr",
            paying_customers=is_paying,
        )
    )


def waterfall_by_country(
    spans: DataFrame, users: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute the MRR waterfall for each country."""
    return waterfall(with_country(spans, users), calendar, ["country"])


def waterfall_by_cohort(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the MRR waterfall for each cohort. Rows with a null ``customer_id`` are grouped under a null cohort."""
    cohort_month = month_label("if(customer_id IS NULL, NULL, cohort)")
    return waterfall(
        with_cohort(spans).withColumn("cohort_month", cohort_month),
        calendar,
        ["cohort_month"],
    )


def mrr_by_plan_and_currency(
    terms: DataFrame, priced_orders: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute monthly MRR and exact subscription and customer counts by plan and currency, with subtotals.

    ``breakdown`` identifies each row's grouping set, which distinguishes a subtotal from a null plan or currency.
    """
    billed_terms = clip_to_calendar(
        aggregate_term_billing(terms, uppercase_currency(priced_orders), ["currency"]),
        calendar,
    )
    base_columns = ["subscription_id", "customer_id", *RANGE_COLUMNS, "mrr"]
    group_keys = ["breakdown", "plan_name", "currency"]
    expanded_terms = materialize(
        billed_terms.select(*base_columns, "plan_name", "currency"), "terms"
    ).selectExpr(
        *base_columns,
        """stack(4,
            'plan_currency', plan_name, currency,
            'plan', plan_name, NULL,
            'currency', NULL, currency,
            'total', NULL, NULL
        ) AS (breakdown, plan_name, currency)""",
    )
    monthly = sum_by_month(expanded_terms, group_keys, mrr="mrr")
    for id_column, count_column in (
        ("subscription_id", "n_subscriptions"),
        ("customer_id", "n_customers"),
    ):
        counts = count_distinct_by_month(
            expanded_terms, group_keys, id_column, calendar
        ).withColumnRenamed("members", count_column)
        monthly = monthly.unionByName(counts, allowMissingColumns=True)
    agg_exprs = aliased_columns(
        mrr=total("mrr"),
        n_subscriptions="coalesce(max(n_subscriptions), 0)",
        n_customers="coalesce(max(n_customers), 0)",
    )
    return with_calendar_month(monthly.groupBy("month", *group_keys).agg(*agg_exprs))


def renewals_due(billed_terms: DataFrame, month: int) -> DataFrame:
    """Aggregate the MRR active in ``month`` by renewal month and plan, with a running total per plan."""
    agg_exprs = aliased_columns(
        n_subscriptions="count(DISTINCT subscription_id)",
        n_customers="count(DISTINCT customer_id)",
        mrr_due=sum_or_zero("mrr"),
    )
    return (
        billed_terms.filter(f"{month} BETWEEN first_month AND last_month")
        .groupBy(*aliased_columns(due_month="last_month + 1"), "plan_name")
        .agg(*agg_exprs)
        .withColumn(
            "cumulative_mrr_due",
            cast_to_total(
                "sum(mrr_due) OVER (PARTITION BY plan_name ORDER BY due_month)"
            ),
        )
        .withColumn("due_month", month_label("due_month"))
    )


def plan_migrations(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Count customers who change plans between consecutive paying months, and sum the resulting MRR change."""
    retained = compute_transitions(drop_null_customers(spans), calendar).filter(
        "phase = 'entry' AND mrr_start > 0 AND mrr_end > 0"
    )
    migrations = retained.select(
        *aliased_columns(
            month="first_month",
            from_plans=format_plan_list("plans_start"),
            to_plans=format_plan_list("plans_end"),
        ),
        "mrr_start",
        "mrr_end",
    ).filter("from_plans IS DISTINCT FROM to_plans")
    agg_exprs = aliased_columns(
        customers="count(*)", mrr_change=total("mrr_end - mrr_start")
    )
    return with_calendar_month(
        migrations.groupBy("month", "from_plans", "to_plans").agg(*agg_exprs)
    )


def active_licenses(terms: DataFrame, calendar: Calendar) -> DataFrame:
    """Count active terms and their licences by month and plan, including unbilled terms."""
    licenses = "coalesce(number_of_licenses, 0)"
    monthly = sum_by_month(
        clip_to_calendar(terms, calendar),
        ["plan_name"],
        n_subscriptions="1",
        licenses=licenses,
    )
    return with_calendar_month(
        monthly.select("month", "plan_name", "n_subscriptions", "licenses")
    )


def license_changes(billed_terms: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute each customer's net licence change for every ``month`` that starts or directly follows one of their terms.

    Rows of the same subscription describe the same seats, so the maximum count is used where they overlap.
    """

    def license_count_expr(month: str) -> str:
        active_versions = (
            f"filter(versions, v -> {month} BETWEEN v.first_month AND v.last_month)"
        )
        return f"coalesce(array_max({active_versions}.licenses), 0)"

    return (
        clip_to_calendar(drop_null_customers(billed_terms), calendar)
        .groupBy("subscription_id", "customer_id", *RANGE_COLUMNS)
        .agg(*aliased_columns(licenses="max(number_of_licenses)"))
        .groupBy("subscription_id", "customer_id")
        .agg(
            *aliased_columns(
                versions="collect_list(struct(first_month, last_month, last_month + 1 AS after, licenses))"
            )
        )
        .selectExpr(
            "*", "explode(array_union(versions.first_month, versions.after)) AS month"
        )
        .selectExpr(
            "customer_id",
            "month",
            f"{license_count_expr('month')} - {license_count_expr('month - 1')} AS change",
        )
        .groupBy("customer_id", "month")
        .agg(*aliased_columns(license_change="sum(change)"))
    )


def expansion_drivers(
    spans: DataFrame, billed_terms: DataFrame, calendar: Calendar
) -> DataFrame:
    """Split monthly expansion and contraction by whether the customer's licence count rose, fell or was unchanged."""
    movements = compute_transitions(drop_null_customers(spans), calendar).filter(
        "movement IN ('expansion', 'contraction')"
    )
    driver_expr = """CASE
        WHEN license_change > 0 THEN 'more_licenses'
        WHEN license_change < 0 THEN 'fewer_licenses'
        ELSE 'same_licenses'
    END"""
    agg_exprs = aliased_columns(
        customers="count(*)",
        mrr_change=total("mrr_end - mrr_start"),
        license_change="sum(license_change)",
    )
    return with_calendar_month(
        movements.withColumnRenamed("first_month", "month")
        .join(license_changes(billed_terms, calendar), ["customer_id", "month"])
        .groupBy("month", "movement", *aliased_columns(driver=driver_expr))
        .agg(*agg_exprs)
    )
