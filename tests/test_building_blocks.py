"""Tests for month ranges, range-partitioned windows and skewed joins against brute-force results."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import array_join, spark_partition_id, xxhash64

from revtide import Calendar, joins, ordered
from revtide.frames import create_small_df
from revtide.operators import ranges, staging, terms
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    setting,
    make_subscription,
    table,
)

DECADE = Calendar("2020-01", "2031-12")


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing and auto-broadcast joins so that small inputs are partitioned like large ones."""
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@pytest.fixture(scope="module")
def random_ranges(spark):
    """Return clipped random ranges (inputs may be null, reversed or out of bounds) and the rows covering each (group, month)."""
    rng = random.Random(0)
    rows, rows_by_group_month = [], defaultdict(list)
    for _ in range(60):
        group = rng.choice(["a", "b", None])
        member = rng.choice([*range(8), None])
        first_month = DECADE.first + rng.randint(-20, 160)
        last_month = first_month + rng.choice([-2, 0, 0, 3, 11, 70, 130])
        amount = rng.choice([None, None, Decimal(rng.randint(-500, 500)) / 100])
        rows.append(
            (
                group,
                member,
                first_month,
                last_month,
                amount,
                rng.sample("xyz", rng.randint(0, 2)),
            )
        )
        for month in range(
            max(first_month, DECADE.first), min(last_month, DECADE.last) + 1
        ):
            rows_by_group_month[group, month].append(rows[-1])
    rows += [("a", 1, None, DECADE.last, 1, []), ("a", 1, DECADE.first, None, 1, [])]
    schema = "g string, member int, first_month int, last_month int, amount decimal(18, 2), tags array<string>"
    return (
        ranges.clip_to_calendar(create_small_df(spark, rows, schema), DECADE),
        rows_by_group_month,
    )


def sum_non_null(rows):
    amounts = [row[4] for row in rows if row[4] is not None]
    return sum(amounts) if amounts else None


def test_split_overlapping_ranges_aggregates_sums_and_labels_per_month(random_ranges):
    clipped_df, rows_by_group_month = random_ranges
    months_df = ranges.explode_months(
        ranges.split_overlapping_ranges(clipped_df, "g", ["amount"], labels="tags")
    )
    expected = [
        (
            *key,
            sum_non_null(rows),
            "".join(sorted({tag for row in rows for tag in row[5]})),
        )
        for key, rows in rows_by_group_month.items()
    ]
    assert_same_rows(
        months_df.select("g", "month", "amount", array_join("tags", "")).collect(),
        expected,
    )


def test_sum_by_month_matches_brute_force(random_ranges):
    clipped_df, rows_by_group_month = random_ranges
    expected = [
        (*key, sum_non_null(rows), len(rows))
        for key, rows in rows_by_group_month.items()
    ]
    assert_same_rows(
        ranges.sum_by_month(clipped_df, ["g"], amount="amount", n="1").collect(),
        expected,
    )


def test_count_distinct_by_month_spans_multiple_bitmask_words(random_ranges):
    clipped_df, rows_by_group_month = random_ranges
    counts = [
        (*key, len({row[1] for row in rows} - {None}))
        for key, rows in rows_by_group_month.items()
    ]
    actual = ranges.count_distinct_by_month(
        clipped_df, ["g"], "member", DECADE
    ).collect()
    assert_same_rows(actual, [count for count in counts if count[2]])


@pytest.fixture
def sliced(spark, many_tasks):
    """Return a range-sliced DataFrame with one hot group and long runs of nulls, along with its input rows."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot"] * 8 + ["cold", None]),
            position,
            position if rng.random() < 0.02 else None,
        )
        for position in range(600)
    ]
    df = ordered.split_into_range_slices(
        create_small_df(spark, rows, "g string, position int, value int"),
        ["g", "position"],
    )
    assert df.filter("g = 'hot'").select("slice").distinct().count() >= 6
    return df, rows


def test_running_totals_carry_across_slices(sliced):
    df, rows = sliced
    expected = [
        (position, sum(row[1] for row in rows[:position] if row[0] == group))
        for group, position, _ in rows
    ]
    totals_df = ordered.with_running_totals(df, ["g"], "position", before="position")
    assert collect_sorted_rows(totals_df, "position", "before") == expected


def test_cumulative_counts_include_preceding_and_total_counts(spark):
    counts = [(Decimal(number**3) / 100, number % 4 + 1) for number in range(-150, 150)]
    expected = [
        (value, sum(n for _, n in counts[:index]), 750)
        for index, (value, _) in enumerate(counts)
    ]
    cumulative_df = ordered.with_cumulative_counts(
        create_small_df(spark, counts, "x decimal(18, 2), n bigint"), [], "x"
    )
    assert collect_sorted_rows(cumulative_df, "x", "n_below", "n_total") == expected


def test_previous_and_next_non_null_values_cross_slice_boundaries(sliced):
    df, rows = sliced
    expected = []
    for group, position, _ in rows:
        values = [row[2] for row in rows if row[0] == group and row[2] is not None]
        preceding = [v for v in values if v < position]
        following = [v for v in values if v > position]
        expected.append(
            (position, max(preceding, default=None), min(following, default=None))
        )
    with_previous_df = ordered.with_previous_value(
        df, ["g"], ["position"], "value", "before"
    )
    result_df = ordered.with_next_value(
        with_previous_df, ["g"], ["position"], "value", "after"
    )
    assert collect_sorted_rows(result_df, "position", "before", "after") == expected


def test_lower_median_is_exact(spark):
    rng = random.Random(0)
    groups = {
        name: [
            Decimal(rng.randint(-(10**digits), 10**digits)) / 100 for _ in range(size)
        ]
        for name, size, digits in [
            ("one", 1, 3),
            ("two", 2, 3),
            ("ties", 400, 1),
            ("wide", 401, 15),
            (None, 50, 4),
        ]
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    medians_df = ordered.compute_lower_median(
        create_small_df(spark, rows, "g string, x decimal(18, 2)"), ["g"], "x", "median"
    )
    assert dict(medians_df.collect()) == {
        name: statistics.median_low(values) for name, values in groups.items()
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, many_tasks, how):
    facts_df = spark.range(0, 400, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 9, 5)) AS k", "id % 3 AS v"
    )
    lookup_df = create_small_df(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (77, "e")],
        "k bigint, label string",
    )
    salt_counts = {
        row[0]: 3
        for row in facts_df.filter("k IS NULL OR k < 3")
        .select(xxhash64("k"))
        .distinct()
        .collect()
    }
    joined_df = joins.salted_join(facts_df, lookup_df, ["k"], how, salt_counts)
    assert_same_rows(joined_df.collect(), facts_df.join(lookup_df, "k", how).collect())


def test_balanced_join_spreads_hot_key_across_partitions(spark, many_tasks):
    n_rows = 3_000_000
    facts_df = spark.range(0, n_rows, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 50000) AS k"
    )
    joined_df = joins.balanced_join(
        facts_df, spark.range(50_000).selectExpr("id AS k"), ["k"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) < n_rows / 4


def test_many_to_many_join_spreads_hot_keys_on_both_sides(spark, many_tasks):
    n_rows = 3_000_000
    left_df, right_df = (
        spark.range(0, n_rows, numPartitions=8).selectExpr(
            f"if(id % 3 = 0, {hot_key}, id) AS k"
        )
        for hot_key in (1, 2)
    )
    joined_df = joins.many_to_many_join(left_df, right_df, ["k"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_rows * 4 / 3
    assert max(partition_sizes) < n_rows / 3


def test_null_safe_filter_join_spreads_hot_null_key_across_partitions(
    spark, many_tasks
):
    n_rows = 3_000_000
    existing_df = spark.range(0, n_rows, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id % 50000) AS k"
    )
    matched_df = joins.null_safe_filter_join(
        existing_df, existing_df.distinct(), "k", "left_semi"
    )
    partition_sizes = [
        row["count"]
        for row in matched_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) < n_rows / 4


def test_salted_join_is_correct_after_shuffle_output_loss(spark, many_tasks):
    facts_df = (
        spark.range(4000)
        .selectExpr("id", "if(id % 2 = 0, 0, id % 50) AS k")
        .repartition(8)
    )
    salt_counts = {facts_df.filter("k = 0").select(xxhash64("k")).first()[0]: 8}
    ids_rdd = (
        joins.salted_join(
            facts_df, spark.range(50).selectExpr("id AS k"), ["k"], "inner", salt_counts
        )
        .select("id")
        .rdd
    )

    sc = spark.sparkContext
    rows_before_loss = sc.runJob(ids_rdd, list, range(4))
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    rows_after_loss = sc.runJob(ids_rdd, list, range(4, 8))
    assert sorted(row.id for row in rows_before_loss + rows_after_loss) == list(
        range(4000)
    )


def test_uniformly_distributed_keys_are_not_salted(spark):
    facts_df = spark.range(3_000_000).selectExpr("id AS k")
    assert "_salt" not in get_executed_plan(
        joins.balanced_join(facts_df, facts_df, ["k"])
    )


def test_bloom_prefilter_is_selective_and_semi_and_anti_joins_are_exact(
    spark, many_tasks
):
    n_rows, n_keys = 3_000_000, 500_000
    existing_df = spark.range(n_rows).selectExpr("nullif(id, 0) AS k")
    batch_df = spark.range(n_keys).selectExpr("nullif(id, 0) AS k")
    assert (
        n_keys
        < joins.bloom_prefilter(existing_df, batch_df, "k").count()
        < n_keys + n_rows / 100
    )

    agg_exprs = "count(*)", "min(coalesce(k, 0))", "max(k)"
    assert joins.semi_join_keys(existing_df, batch_df, "k").selectExpr(
        *agg_exprs
    ).first() == (n_keys, 0, n_keys - 1)
    assert joins.anti_join_keys(existing_df, batch_df, "k").selectExpr(
        *agg_exprs
    ).first() == (n_rows - n_keys, n_keys, n_rows - 1)


def test_long_renewal_chains_and_overlapping_terms_for_one_customer(spark, many_tasks):
    def to_iso_date(day_offset):
        return (date(2024, 1, 1) + timedelta(days=day_offset)).isoformat()

    n_chains, chain_length = 5, 37
    rows = [
        make_subscription(
            f"{position:02d}-{chain}",
            "reseller",
            to_iso_date(position),
            to_iso_date(position + 1),
        )
        for chain in range(n_chains)
        for position in range(chain_length)
    ]
    cleaned_df = staging.clean_terms(table(spark, "subscriptions", rows))
    assert collect_sorted_rows(terms.resolve_renewal_chains(cleaned_df)) == [
        (f"{position:02d}-{chain}", "reseller", f"00-{chain}", position, chain_length)
        for position in range(chain_length)
        for chain in range(n_chains)
    ]
    assert collect_sorted_rows(
        terms.count_overlaps(cleaned_df), "overlapping_terms"
    ) == [(n_chains - 1,)] * len(rows)
