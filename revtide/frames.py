"""Small helpers for working with DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revtide.functions.columns import column_mapping, aliased_columns
from revtide.sources.storage import create_temp_folder
from revtide.sources.tables import write_table

Result = TypeVar("Result")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def apply_deltas(
    totals: DataFrame,
    keys: Sequence[str],
    additions: DataFrame,
    retractions: DataFrame | None = None,
) -> DataFrame:
    """Add ``additions`` to ``totals`` and subtract ``retractions``. All columns other than ``keys`` are summed."""
    measure_cols = [name for name in totals.columns if name not in keys]
    dfs = [totals, additions]
    if retractions is not None:
        dfs.append(
            retractions.withColumns(
                column_mapping(**{name: f"-{name}" for name in measure_cols})
            )
        )
    return (
        union_all(*dfs)
        .groupBy(*keys)
        .agg(*aliased_columns(**{name: f"sum({name})" for name in measure_cols}))
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared temporary storage (see ``create_temp_folder``) and read it back.

    The result survives executor loss, has no lineage, and has size statistics that Spark can use to plan joins.
    """
    return write_table(rows, create_temp_folder(rows.sparkSession, label))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from rows on the driver and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently. Wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
