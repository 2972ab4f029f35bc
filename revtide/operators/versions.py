"""Deduplicate versioned records and build a version history (SCD Type 2) from a change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from revtide.functions.columns import aliased_columns
from revtide.ordered import (
    with_next_value,
    with_previous_value,
    split_into_range_slices,
)
from revtide.sources import schemas

CHANGE_ORDER = ("changed_at", "change_id")
IS_DELETE = "change_type = 'delete'"


def get_latest_records(
    df: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest record for each ``key``, ordered by ``version_columns``; nulls rank lowest.

    Spark applies the one-row limit within each task before the shuffle, so hot keys do not cause skew.
    """
    order_by = ", ".join(f"{column} DESC" for column in version_columns)
    ranked = df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS _rank"
    )
    return ranked.filter("_rank = 1").drop("_rank")


def get_newer_records(
    incoming: DataFrame, existing: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest ``incoming`` record for each key, if it is newer than all ``existing`` records for that key."""
    version = f"struct({', '.join(version_columns)})"
    existing_versions = existing.groupBy(key).agg(
        *aliased_columns(_held=f"max({version})")
    )
    # Both sides are already shuffled by the key, so a broadcast would save nothing.
    joined = get_latest_records(incoming, key, version_columns).join(
        existing_versions.hint("merge"), key, "left"
    )
    return joined.filter(f"_held IS NULL OR {version} > _held").select(
        *incoming.columns
    )


def mark_versions(changes: DataFrame) -> DataFrame:
    """Add ``opens_version`` and ``valid_to`` to the complete, deduplicated change log of a set of subscriptions.

    A change opens a version unless it is a delete or has the same values as the previous change. The version
    is valid until the next delete or the next change that opens a version.
    """
    by = ["subscription_id"]
    state = (
        f"struct({IS_DELETE} AS is_delete, {', '.join(schemas.SUBSCRIPTIONS.names)})"
    )
    with_previous_state = with_previous_value(
        split_into_range_slices(changes, [*by, *CHANGE_ORDER]),
        by,
        CHANGE_ORDER,
        state,
        "state_before",
    )
    is_new_version = f"NOT {IS_DELETE} AND {state} IS DISTINCT FROM state_before"
    flagged = with_previous_state.select(
        "*", *aliased_columns(opens_version=is_new_version)
    )
    with_valid_to = with_next_value(
        flagged,
        by,
        CHANGE_ORDER,
        f"if(opens_version OR {IS_DELETE}, changed_at, NULL)",
        "valid_to",
    )
    return with_valid_to.select(
        *changes.columns,
        "opens_version",
        *aliased_columns(valid_to="if(opens_version, valid_to, NULL)"),
    )
