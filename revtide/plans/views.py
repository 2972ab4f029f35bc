"""The model for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revtide.plans.model import RevenueModel


def register_views(model: RevenueModel, users: DataFrame) -> list[str]:
    """Make the inputs and every layer of the model temporary views, replacing earlier ones; return their names."""
    relations = {
        "users": users,
        "subscriptions": model.subscriptions,
        "billing_orders": model.orders,
        "stg_orders": model.net_orders,
        "stg_subscriptions": model.priced_subscriptions,
        "calendar_months": model.calendar_months,
        "int_sub_months": model.subscription_months,
        "int_customer_mrr": model.customer_mrr,
        "mrr_movements_raw": model.customer_movements,
        "mrr_movements_deduped": model.merged_movements,
        "mart_mrr_movements": model.waterfall.orderBy("calendar_month"),
        "customer_cohorts": model.customer_cohorts,
        "cohort_customer_months": model.cohort_activity,
        "mart_cohort_retention": model.cohort_retention.orderBy(
            "cohort_month", "month_number"
        ),
    }
    for name, rows in relations.items():
        rows.createOrReplaceTempView(name)
    return list(relations)
