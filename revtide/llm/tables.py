"""Helpers for materializing intermediate tables in shared storage and building document join keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from revtide.session import defaults
from revtide.sources.storage import create_temp_folder, working_folder

Materializer = Callable[..., DataFrame]

# Multi-megabyte rows need small row groups, and the writer must check the buffered size after every row.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 4 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
    "parquet.enable.dictionary": False,
}
_WRITE_CONF = {
    # Upstream shuffle files are not needed once a table is written. Spark would keep them until its next full GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small, since each has several copies in off-heap memory and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield ``materialize(rows, **parquet_options)``, which writes a temporary table and returns a scan of it.

    Materializing truncates lineage, and the table survives executor loss. Tables are deleted when the context exits.
    """
    table_ids = count()
    with working_folder(spark, purpose) as folder:
        yield lambda rows, **options: _write(
            rows, f"{folder}/{next(table_ids)}", **options
        )


def keep(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a result for the lifetime of the application, so that its :func:`workspace` can be deleted."""
    return _write(rows, f"{create_temp_folder(rows.sparkSession, purpose)}/rows")


def row_key() -> Column:
    """Return the join key ``key``, which matches results to documents even if ``doc_id`` is null or not unique."""
    return struct(
        "doc_id", xxhash64(col("text").cast("string")).alias("text_hash")
    ).alias("key")


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in a ``row`` struct to avoid column name collisions."""
    return documents.select(row_key(), struct("*").alias("row"))


def scoped_write_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which writes use small Arrow batches and clean up their shuffle files."""
    return defaults(spark, _WRITE_CONF)


def _write(rows: DataFrame, path: str, **options: object) -> DataFrame:
    with scoped_write_conf(rows.sparkSession):
        rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
