"""Overlaps and renewals among a customer's contract terms, at daily granularity and independent of billing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revtide.frames import materialize, union_all
from revtide.functions.columns import aliased_columns
from revtide.functions.dates import date_to_month_index
from revtide.functions.money import percent
from revtide.months import Calendar
from revtide.operators.ranges import with_calendar_month, reindex_to_calendar
from revtide.ordered import with_running_totals, split_into_range_slices

_TERM_KEY_COLUMNS = ("subscription_id", "customer_id", "start_date", "end_date")


def filter_valid_terms(terms: DataFrame) -> DataFrame:
    """Keep terms with non-null subscription and customer IDs and a start date before their end date."""
    is_valid = "subscription_id IS NOT NULL AND customer_id IS NOT NULL AND start_date < end_date"
    return terms.filter(is_valid).select(*_TERM_KEY_COLUMNS)


def count_overlaps(terms: DataFrame) -> DataFrame:
    """Return the distinct terms that overlap other terms of the same customer, with the number of overlaps.

    This avoids a self-join: a term overlaps all terms that start before its end, except those that ended by its start.
    """
    boundaries = (
        filter_valid_terms(terms)
        .distinct()
        .selectExpr("*", "stack(2, start_date, 1, end_date, 0) AS (day, is_start)")
    )
    sliced = split_into_range_slices(
        boundaries, ["customer_id", "day", "is_start", "subscription_id"]
    )
    running_counts = with_running_totals(
        sliced,
        ["customer_id"],
        "day, is_start",
        started="is_start",
        ended="1 - is_start",
    )
    overlap_count = "sum(if(is_start = 1, -ended, started)) - 1"
    return (
        running_counts.groupBy(*_TERM_KEY_COLUMNS)
        .agg(*aliased_columns(overlapping_terms=overlap_count))
        .filter("overlapping_terms > 0")
    )


def unpivot_term_boundaries(terms: DataFrame) -> DataFrame:
    """Unpivot each subscription into a start and an end ``day``. Conflicting rows resolve to the earliest term."""
    earliest_term = aliased_columns(
        term="min(struct(start_date, end_date, customer_id))"
    )
    unpivot_expr = (
        "stack(2, term.start_date, true, term.end_date, false) AS (day, is_start)"
    )
    subscriptions = (
        filter_valid_terms(terms).groupBy("subscription_id").agg(*earliest_term)
    )
    return subscriptions.selectExpr("subscription_id", "term.customer_id", unpivot_expr)


def count_term_renewals(terms: DataFrame, calendar: Calendar) -> DataFrame:
    """Count the terms ending in each month and how many of them are renewed, as defined by :func:`link_renewals`."""
    by_customer_day = unpivot_term_boundaries(terms).groupBy("customer_id", "day")
    monthly = (
        by_customer_day.agg(
            *aliased_columns(
                ending="count_if(NOT is_start)", starting="count_if(is_start)"
            )
        )
        .groupBy(date_to_month_index("day").alias("month"))
        .agg(
            *aliased_columns(
                terms_due="sum(ending)", terms_renewed="sum(least(ending, starting))"
            )
        )
    )
    return with_calendar_month(
        reindex_to_calendar(monthly, calendar).withColumn(
            "renewal_pct", percent("terms_renewed", "terms_due")
        )
    )


def link_renewals(terms: DataFrame) -> DataFrame:
    """Return one row per subscription, with ``renews``: the customer's subscription ending on its start date, if any.

    If several terms of a customer end and start on the same day, they are matched in ID order.
    """
    boundaries = unpivot_term_boundaries(terms)
    group_keys = ["customer_id", "day", "is_start"]
    ranked = with_running_totals(
        split_into_range_slices(boundaries, [*group_keys, "subscription_id"]),
        group_keys,
        "subscription_id",
        place="1",
    )
    matched = ranked.groupBy("customer_id", "day", "place").agg(
        *aliased_columns(
            subscription_id="max(if(is_start, subscription_id, NULL))",
            renews="max(if(is_start, NULL, subscription_id))",
        )
    )
    return matched.filter("subscription_id IS NOT NULL").select(
        "subscription_id", "customer_id", "renews"
    )


def resolve_renewal_chains(terms: DataFrame) -> DataFrame:
    """Trace each term back to the original sale and return its ``chain_id``, ``renewal_no`` and chain length.

    This uses pointer jumping: each iteration replaces a term's pointer with its target's pointer, doubling the
    distance covered, so a chain of n terms takes about log2(n) iterations. Terms already resolved to their chain's
    root are not rewritten.
    """
    pointers = link_renewals(terms).select(
        "subscription_id",
        "customer_id",
        *aliased_columns(
            chain_id="coalesce(renews, subscription_id)",
            renewal_no="int(renews IS NOT NULL)",
            done="renews IS NULL",
        ),
    )
    current = materialize(pointers, "chains")
    resolved = []
    while not (unresolved := current.filter("NOT done")).isEmpty():
        targets = union_all(*resolved, current).select(
            *aliased_columns(
                chain_id="subscription_id", target="struct(chain_id, renewal_no, done)"
            )
        )
        updated_columns = aliased_columns(
            chain_id="target.chain_id",
            renewal_no="renewal_no + target.renewal_no",
            done="target.done",
        )
        resolved.append(current.filter("done"))
        pointers = unresolved.join(targets, "chain_id").select(
            "subscription_id", "customer_id", *updated_columns
        )
        current = materialize(pointers, "chains")
    # Terms in a chain have distinct start dates, which bounds the size of each window partition.
    chain_length = "int(count(*) OVER (PARTITION BY chain_id)) AS chain_terms"
    return union_all(*resolved, current).drop("done").selectExpr("*", chain_length)
