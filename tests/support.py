"""Test data builders and assertion helpers."""

from __future__ import annotations

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from revtide.frames import create_small_df
from revtide.sources import schemas
from revtide.sources.tables import table_path

NOON = datetime(2024, 1, 1, 12)


def make_subscription(
    subscription_id, customer_id, start, end, plan="Team", licenses=1
):
    return subscription_id, customer_id, plan, licenses, start, end


def order(
    order_id,
    subscription_id,
    gross,
    day="2024-01-01",
    loaded_at=NOON,
    **checkout_overrides,
):
    metadata = json.dumps({"currency": "EUR", "exchange_rate": 1, **checkout_overrides})
    return (
        order_id,
        subscription_id,
        day,
        None if gross is None else Decimal(gross),
        metadata,
        loaded_at,
    )


def change(
    change_id,
    day,
    change_type,
    subscription_id,
    customer_id="A",
    plan="Team",
    licenses=1,
):
    subscription = make_subscription(
        subscription_id, customer_id, "2024-01-01", "2024-03-01", plan, licenses
    )
    values = (subscription_id, *[None] * 5) if change_type == "delete" else subscription
    return change_id, datetime(2024, 2, day), change_type, *values


def table(spark, name, rows):
    """Create a DataFrame with the schema of the raw table ``name``."""
    return create_small_df(spark, rows, schemas.TABLES[name].toDDL())


def write_tables(folder, **rows_by_table):
    """Write all raw tables to ``folder`` as Parquet. Tables with no rows provided are written empty."""
    for name, schema in schemas.TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            table_path(folder, name),
        )
    return str(folder)


def run_sql(folder, sql):
    """Run a DuckDB query over the raw tables in ``folder`` and return its column names and rows."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')"
        )
    result = connection.execute(sql)
    return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal, comparing floats with a tolerance and other values exactly."""
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    unexpected = _sort_rows((actual - expected).elements())
    missing = _sort_rows((expected - actual).elements())
    assert len(unexpected) == len(
        missing
    ), f"surplus rows {unexpected[:3]}, missing rows {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(df, folder, sql):
    columns, expected = run_sql(folder, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def track_input_rows(spark):
    """Return a context manager yielding a list that, on exit, holds the number of rows read by the block's Spark jobs."""
    return counted(spark, "inputRecords")


@contextmanager
def counted(spark, metric):
    """Yield a list that, on exit, holds the sum of a stage ``metric`` over the block's Spark jobs."""
    sc = spark.sparkContext._jsc.sc()
    total = []
    first_stage_id = sc.dagScheduler().nextStageId()
    yield total
    sc.listenerBus().waitUntilEmpty()
    planned_stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    # Spark quickly evicts skipped stages from the status store, so ignore IDs with no stage info.
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, planned_stage_ids
    )
    total.append(
        sum(
            getattr(sc.statusStore().lastStageAttempt(stage_id), metric)()
            for stage_id in stage_ids
        )
    )


@contextmanager
def setting(spark, key, value):
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def _sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
