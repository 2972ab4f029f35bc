"""Running totals, lag/lead values, ranks and medians over groups that are too large for one task.

A window function processes a whole group in one task. Here each group is first split into consecutive *slices*
of its sort order. Windows then run within each slice, and values from earlier or later slices come from one
summary row per slice.

*Sliced* rows have the columns ``slice``, which increases with the sort order, and ``task``, the ID of the
partition that processes the slice. There are about as many slices as tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, spark_partition_id, struct

from revtide.frames import materialize
from revtide.functions.columns import column_mapping, aliased_columns
from revtide.sizing import get_shuffle_partitions

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_SLICES_PER_DOUBLING = 32


def split_into_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows into slices, each sized for roughly one task.

    ``order_by`` must start with the grouping columns. The result is materialized because Spark may choose different
    range boundaries each time it plans the partitioning.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "slice", spark_partition_id()
    )
    return materialize(partitioned, "slices").selectExpr("*", "slice AS task")


def with_running_totals(
    sliced: DataFrame, by: Sequence[str], order_by: str, **amounts: str
) -> DataFrame:
    """Add a running total of each of ``amounts`` to sliced rows, summed over the group's preceding rows."""
    within_slice = {
        name: f"sum({sql}) {_over_preceding_rows([*by, 'slice', 'task'], order_by)}"
        for name, sql in amounts.items()
    }
    across_slices = {
        f"_{name}": f"sum(sum({sql})) {_over_preceding_rows(by, 'slice')}"
        for name, sql in amounts.items()
    }
    totals = {name: f"coalesce({name}, 0) + coalesce(_{name}, 0)" for name in amounts}
    return (
        _apply_sliced_windows(sliced, by, within_slice, across_slices)
        .withColumns(column_mapping(**totals))
        .drop(*across_slices)
    )


def with_previous_value(
    sliced: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` to sliced rows: the last non-null ``value`` among the group's preceding rows."""
    return _with_nearest_value(sliced, by, order_by, value, output_column, "ASC")


def with_next_value(
    sliced: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` to sliced rows: the first non-null ``value`` among the group's following rows."""
    return _with_nearest_value(sliced, by, order_by, value, output_column, "DESC")


def with_cumulative_counts(
    counts: DataFrame, by: Sequence[str], value: str, **amounts: str
) -> DataFrame:
    """Add cumulative sums to a frequency table with one row per group and decimal ``value``, and its count ``n``.

    For ``n`` and each of ``amounts`` this adds ``<name>_below``, the sum over the group's smaller values, and
    ``<name>_total``. Slices are log-scale buckets of values within about 2% of each other, which bounds both the
    number of slices and the distinct values in each.
    """
    amounts = {"n": "n", **amounts}
    signed_log = f"signum({value}) * log2(1 + abs(double({value})))"
    sliced = counts.selectExpr(
        "*", f"int({signed_log} * {_SLICES_PER_DOUBLING}) AS slice"
    )
    summary_exprs, cumulative_exprs = {}, {}
    for name, sql in amounts.items():
        summary_exprs[f"{name}_below"] = (
            f"coalesce(sum(sum({sql})) {_over_preceding_rows(by, 'slice')}, 0)"
        )
        summary_exprs[f"{name}_total"] = (
            f"sum(sum({sql})) OVER ({_partition_by_clause(by)})"
        )
        cumulative_exprs[f"{name}_below"] = (
            f"{name}_below + coalesce(sum({sql}) {_over_preceding_rows(['_slice'], value)}, 0)"
        )
    # A single struct key makes the join null-safe and lets the join and the window share a shuffle.
    join_key = struct(*by, "slice").alias("_slice")
    summary = (
        sliced.groupBy(*by, "slice")
        .agg(*aliased_columns(**summary_exprs))
        .select(join_key, *summary_exprs)
    )
    return (
        sliced.select("*", join_key)
        .join(summary, "_slice")
        .withColumns(column_mapping(**cumulative_exprs))
        .drop("slice", "_slice")
    )


def compute_lower_median(
    df: DataFrame, by: Sequence[str], value: str, output_column: str
) -> DataFrame:
    """Compute the exact median of the non-null decimal ``value`` per group, taking the lower of two middle values."""
    counts = (
        df.filter(f"{value} IS NOT NULL")
        .groupBy(*by, value)
        .agg(*aliased_columns(n="count(*)"))
    )
    medians = with_cumulative_counts(counts, by, value).filter(
        "(n_total + 1) DIV 2 BETWEEN n_below + 1 AND n_below + n"
    )
    return medians.select(*by, col(value).alias(output_column))


def _with_nearest_value(
    sliced: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_column: str,
    direction: str,
) -> DataFrame:
    sort_order = ", ".join(f"{column} {direction}" for column in order_by)
    agg_function = "max_by" if direction == "ASC" else "min_by"
    boundary_value = f"{agg_function}({value}, if({value} IS NULL, NULL, struct({', '.join(order_by)})))"
    within_slice = {
        output_column: f"last({value}) IGNORE NULLS {_over_preceding_rows([*by, 'slice', 'task'], sort_order)}"
    }
    across_slices = {
        "_outside": f"last({boundary_value}) IGNORE NULLS {_over_preceding_rows(by, f'slice {direction}')}"
    }
    return (
        _apply_sliced_windows(sliced, by, within_slice, across_slices)
        .withColumn(output_column, coalesce(output_column, "_outside"))
        .drop("_outside")
    )


def _apply_sliced_windows(
    sliced: DataFrame,
    by: Sequence[str],
    within_slice: Mapping[str, str],
    across_slices: Mapping[str, str],
) -> DataFrame:
    """Add the ``within_slice`` window expressions and join the ``across_slices`` aggregates from other slices."""
    join_key = struct(*by, "slice")
    summary = sliced.groupBy(*by, "slice").agg(*aliased_columns(**across_slices))
    # Only a group that crosses a slice boundary has values to carry over, so this leaves at most one row per slice.
    carryover = broadcast(
        summary.dropna(how="all", subset=list(across_slices)).select(
            join_key.alias("_slice"), *across_slices
        )
    )
    # Hash partitioning so few slices would assign several to some tasks and none to others.
    partitioned = sliced.repartitionById(
        get_shuffle_partitions(sliced.sparkSession), "task"
    )
    return (
        partitioned.withColumns(column_mapping(**within_slice))
        .join(carryover, join_key == col("_slice"), "left")
        .drop("_slice")
    )


def _over_preceding_rows(by: Sequence[str], order_by: str) -> str:
    return (
        f"OVER ({_partition_by_clause(by)} ORDER BY {order_by} {_PRECEDING_ROWS_FRAME})"
    )


def _partition_by_clause(by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(by)}" if by else ""
