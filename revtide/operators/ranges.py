"""Operations on month ranges: rows that are valid from ``first_month`` to ``last_month``, both month indexes.

Revenue is often constant for many months, so the model keeps one row per range and explodes to single months
as late as possible, usually only after the ranges have been aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, inline, when
from pyspark.sql.types import DecimalType

from revtide.functions.columns import aliased_columns
from revtide.functions.dates import month_label
from revtide.functions.money import cast_to_total, total
from revtide.months import Calendar

RANGE_COLUMNS = ("first_month", "last_month")

_MONTHS_PER_WORD = 62


def calendar_months(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Return one row per ``month`` of the calendar."""
    return spark.range(calendar.first, calendar.last + 1, numPartitions=1).selectExpr(
        "int(id) AS month"
    )


def reindex_to_calendar(monthly: DataFrame, calendar: Calendar) -> DataFrame:
    """Reindex a table of metrics per ``month`` to exactly the calendar's months, filling missing values with 0."""
    return (
        calendar_months(monthly.sparkSession, calendar)
        .join(monthly, "month", "left")
        .fillna(0)
    )


def with_calendar_month(monthly: DataFrame) -> DataFrame:
    """Replace the ``month`` index with its ``calendar_month`` label, keeping the column position."""
    return monthly.withColumn("month", month_label("month")).withColumnRenamed(
        "month", "calendar_month"
    )


def count_months_in_calendar(calendar: Calendar) -> Column:
    """Count the months of a row's range that fall within the calendar; 0 for a null or reversed range."""
    overlap_months = f"least(last_month, {calendar.last}) - greatest(first_month, {calendar.first}) + 1"
    return expr(f"if(first_month <= last_month, greatest({overlap_months}, 0), 0)")


def clip_to_calendar(ranges: DataFrame, calendar: Calendar) -> DataFrame:
    """Clip each range to the calendar and drop ranges that do not overlap it."""
    clipped_range = expr(f"""array(struct(
            greatest(first_month, {calendar.first}) AS first_month, least(last_month, {calendar.last}) AS last_month
        ))""")
    other_columns = [name for name in ranges.columns if name not in RANGE_COLUMNS]
    # A plain filter would be pushed below the date parsing, which would then run once per column reference.
    return ranges.select(
        *other_columns,
        inline(when(count_months_in_calendar(calendar) > 0, clipped_range)),
    )


def explode_months(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per ``month``. A null or reversed range produces no rows."""
    return ranges.selectExpr(
        "*",
        "explode(CASE WHEN first_month <= last_month THEN sequence(first_month, last_month) END) AS month",
    )


def sum_by_month(
    ranges: DataFrame, by: Sequence[str] = (), **amounts: str
) -> DataFrame:
    """Sum the SQL expressions in ``amounts`` per group and ``month``, over the rows that cover the month.

    Rows with the same range are pre-aggregated, so the number of rows to explode depends on the calendar
    and not on the input size.
    """
    range_totals = ranges.groupBy(*by, *RANGE_COLUMNS).agg(
        *aliased_columns(**{name: f"sum({sql})" for name, sql in amounts.items()})
    )
    is_decimal = {
        field.name: isinstance(field.dataType, DecimalType)
        for field in range_totals.schema
    }
    sums = {
        name: total(name) if is_decimal[name] else f"sum({name})" for name in amounts
    }
    return (
        explode_months(range_totals).groupBy(*by, "month").agg(*aliased_columns(**sums))
    )


def count_distinct_by_month(
    ranges: DataFrame, by: Sequence[str], column: str, calendar: Calendar
) -> DataFrame:
    """Compute ``members``, the exact count of distinct non-null values of ``column``, per group and ``month``.

    The ranges must fall within the calendar. Each value's months are encoded as a bitmap, so its rows are merged
    before the shuffle instead of being exploded to months.
    """
    word_size = _MONTHS_PER_WORD
    base_month = calendar.first
    bitmap_words = ranges.filter(f"{column} IS NOT NULL").selectExpr(
        "*",
        f"explode(sequence(first_month - (first_month - {base_month}) % {word_size}, last_month, {word_size})) AS word",
    )
    bitmask = f"shiftleft(1L, least(last_month - word + 1, {word_size})) - shiftleft(1L, greatest(first_month - word, 0))"
    return (
        bitmap_words.groupBy(*by, column, "word")
        .agg(*aliased_columns(bits=f"bit_or({bitmask})"))
        .groupBy(*by, "word", "bits")
        .agg(*aliased_columns(members="count(*)"))
        .selectExpr(
            "*",
            f"explode(sequence(word, least(word + {word_size - 1}, {calendar.last}))) AS month",
        )
        .filter("getbit(bits, month - word) = 1")
        .groupBy(*by, "month")
        .agg(*aliased_columns(members="sum(members)"))
    )


def split_overlapping_ranges(
    ranges: DataFrame, by: str, amounts: Sequence[str], labels: str | None = None
) -> DataFrame:
    """Split each group's overlapping ranges into non-overlapping ranges.

    Each output range has the sums of the money columns ``amounts`` over the rows that cover it (null if all
    values are null) and the sorted union of their ``labels``, an array column.

    This is a sweep line: each row emits a positive delta in its first month and a negative delta after its last.
    Deltas are aggregated per month before the shuffle, so a group has at most one row per month regardless of
    its input size.
    """
    window_spec = f"PARTITION BY {by} ORDER BY month"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    deltas = {"covering": "sum(step)"}
    running_totals: dict[str, Column | str] = {
        "covering": f"sum(covering) {running_window}"
    }
    for name in amounts:
        deltas[name] = f"sum(if(step > 0, {name}, -{name}))"
        deltas[f"known_{name}"] = f"sum(if({name} IS NULL, 0, step))"
        running_totals[name] = cast_to_total(
            f"CASE WHEN sum(known_{name}) {running_window} > 0 THEN sum({name}) {running_window} END"
        )
    if labels:
        deltas[labels] = (
            f"collect_set(CASE WHEN step > 0 THEN struct(last_month, {labels}) END)"
        )
        active_ranges = f"filter(flatten(collect_list({labels}) {running_window}), begun -> begun.last_month >= month)"
        running_totals[labels] = (
            f"sort_array(array_distinct(flatten({active_ranges}.{labels})))"
        )

    return (
        ranges.selectExpr(
            "*", "stack(2, first_month, 1, last_month + 1, -1) AS (month, step)"
        )
        .groupBy(by, "month")
        .agg(*aliased_columns(**deltas))
        .select(
            by,
            *aliased_columns(
                first_month="month",
                last_month=f"lead(month) OVER ({window_spec}) - 1",
                **running_totals,
            ),
        )
        .filter("covering > 0")
        .drop("covering")
    )
