"""Data quality checks and profiling for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct
from pyspark.sql.types import StringType

from revtide.frames import union_all
from revtide.functions.cleaning import normalise_country, normalise_plan_name
from revtide.functions.columns import column_mapping, aliased_columns
from revtide.functions.dates import parse_utc_date
from revtide.operators.staging import parse_checkout_metadata
from revtide.sizing import task_bytes, estimate_num_partitions


@dataclass(frozen=True)
class Constraints:
    """Constraints for one table. ``references`` maps each foreign key column to its parent table and column."""

    unique: Sequence[str] = ()
    not_null: Sequence[str] = ()
    references: Mapping[str, tuple[str, str]] = field(default_factory=dict)


INPUT_CONSTRAINTS = {
    "users": Constraints(unique=["user_id"], not_null=["user_id"]),
    "subscriptions": Constraints(
        unique=["subscription_id"],
        not_null=["subscription_id", "customer_id", "start_date", "end_date"],
        references={"customer_id": ("users", "user_id")},
    ),
    "billing_orders": Constraints(
        unique=["order_id"],
        not_null=["order_id", "subscription_id", "gross_amount"],
        references={"subscription_id": ("subscriptions", "subscription_id")},
    ),
}


def check_constraints(
    tables: Mapping[str, DataFrame],
    constraints: Mapping[str, Constraints] = INPUT_CONSTRAINTS,
) -> DataFrame:
    """Count the violations of each constraint. Failed constraints do not raise; they have ``passed`` set to false."""
    results = []
    for name, table_constraints in constraints.items():
        table = tables[name]
        for column in table_constraints.unique:
            results.append(
                _build_violation_report(
                    table,
                    "unique",
                    name,
                    {column: f"count({column}) - count(DISTINCT {column})"},
                )
            )
        if table_constraints.not_null:
            null_counts = {
                column: f"count(*) - count({column})"
                for column in table_constraints.not_null
            }
            results.append(
                _build_violation_report(table, "not_null", name, null_counts)
            )
        for column, (parent_table, parent_key) in table_constraints.references.items():
            unmatched_keys = _count_unmatched_keys(
                table.filter(f"{column} IS NOT NULL"),
                column,
                tables[parent_table],
                parent_key,
            )
            results.append(
                _build_violation_report(
                    unmatched_keys,
                    "references",
                    name,
                    {column: "coalesce(sum(n_rows), 0)"},
                )
            )
    return union_all(*results).selectExpr("*", "violations = 0 AS passed")


def count_input_issues(
    users: DataFrame, subscriptions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count the raw rows affected by each known data quality issue. A row may have several issues."""
    orphan_counts = _count_unmatched_keys(
        orders, "subscription_id", subscriptions, "subscription_id"
    )
    return union_all(
        orphan_counts.agg(
            *aliased_columns(issue="'orphan_order'", n_rows="coalesce(sum(n_rows), 0)")
        ),
        _count_issues(
            parse_checkout_metadata(orders),
            bad_metadata="NOT is_object",
            missing_tax="is_object AND NOT has_tax",
            unreadable_tax="tax_rate IS NULL",
            unusable_rate="exchange_rate IS NULL OR exchange_rate <= 0",
            unreadable_order_date=_is_unparseable_date("order_date"),
        ),
        _count_issues(
            subscriptions,
            untidy_plan=normalise_plan_name("plan_name") != col("plan_name"),
            low_licenses="number_of_licenses < 1",
            unreadable_term_date=_is_unparseable_date("start_date")
            | _is_unparseable_date("end_date"),
        ),
        _count_issues(
            users, country_alias=normalise_country("country") != col("country")
        ),
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table."""
    return union_all(
        *(
            df.agg(*aliased_columns(relation=lit(name), n_rows="count(*)"))
            for name, df in tables.items()
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and, for strings, total character count."""
    profiles = []
    for name, table in tables.items():
        column_stats = [
            struct(
                *aliased_columns(
                    table_name=lit(name),
                    column_name=lit(column.name),
                    n_rows="count(*)",
                    n_null=f"count(*) - count(`{column.name}`)",
                    n_distinct=f"count(DISTINCT `{column.name}`)",
                    n_chars=(
                        f"coalesce(sum(length(`{column.name}`)), 0)"
                        if column.dataType == StringType()
                        else "NULL"
                    ),
                )
            )
            for column in table.schema
        ]
        profiles.append(
            table.agg(array(*column_stats).alias("columns")).select(inline("columns"))
        )
    return union_all(*profiles)


def compare_rows(
    expected: DataFrame, actual: DataFrame, slice_by: Sequence[str] = ()
) -> DataFrame:
    """Compare two tables with the same columns, returning one row with their row counts and the unmatched row count.

    Whole rows are compared in fixed-size partitions, so task memory does not grow with the tables. Rows are
    partitioned by all columns, or by ``slice_by``, which must have few rows per value. Using ``slice_by`` colocates
    similar rows, so they compress well in the shuffle.
    """
    tagged = expected.selectExpr("*", "true AS is_expected").union(
        actual.selectExpr("*", "false")
    )
    # Rows take several times their on-disk size once they are in a hash table.
    num_partitions = estimate_num_partitions(
        tagged, max(task_bytes(tagged.sparkSession) // 4, 1)
    )
    partitioned = tagged.repartition(num_partitions, *(slice_by or expected.columns))
    row_counts = partitioned.groupBy(*expected.columns).agg(
        *aliased_columns(
            n_expected="count_if(is_expected)", n_found="count_if(NOT is_expected)"
        )
    )
    metrics = {
        "n_expected": "n_expected",
        "n_found": "n_found",
        "n_unmatched": "abs(n_expected - n_found)",
    }
    return row_counts.agg(
        *aliased_columns(
            **{name: f"coalesce(sum({sql}), 0)" for name, sql in metrics.items()}
        )
    )


def _build_violation_report(
    df: DataFrame, rule: str, table_name: str, count_exprs: Mapping[str, str]
) -> DataFrame:
    violation_counts = df.agg(*aliased_columns(**count_exprs)).unpivot(
        [], None, "column_name", "violations"
    )
    return violation_counts.select(
        *aliased_columns(rule=lit(rule), table_name=lit(table_name)), "*"
    )


def _count_unmatched_keys(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return ``n_rows`` per ``foreign_key`` value missing from the parent. Both sides are reduced to one row per key."""
    key_counts = df.groupBy(foreign_key).agg(*aliased_columns(n_rows="count(*)"))
    parent_keys = (
        parent_df.select(col(parent_key).alias(foreign_key))
        .distinct()
        .withColumn("is_known", lit(True))
    )
    # An anti join would be pushed below the aggregation, and would then shuffle every row of a hot key to one task.
    return key_counts.join(parent_keys, foreign_key, "left").filter("is_known IS NULL")


def _count_issues(df: DataFrame, **conditions: Column | str) -> DataFrame:
    counts = {
        issue: count_if(condition)
        for issue, condition in column_mapping(**conditions).items()
    }
    return df.agg(*aliased_columns(**counts)).unpivot([], None, "issue", "n_rows")


def _is_unparseable_date(column: str) -> Column:
    return col(column).isNotNull() & parse_utc_date(column).isNull()
