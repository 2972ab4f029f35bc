"""Read and write plain Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtide.sizing import task_bytes
from revtide.sources import schemas, storage


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the raw table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_for_parsing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with :func:`read_table` for a job that parses dates, JSON or CSV text in every row.

    Parsing is far more expensive than reading, so a small table that would be read by a single task is repartitioned
    across all cores. Larger tables keep their partitioning.
    """
    df = read_table(spark, folder, name)
    parallelism = spark.sparkContext.defaultParallelism
    file_count, total_bytes = storage.get_file_count_and_size(
        spark, table_path(folder, name)
    )
    if file_count >= parallelism or total_bytes >= task_bytes(spark):
        return df
    return df.repartition(parallelism, "_metadata.row_index")


def read_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``subscription_changes`` and add ``position``, the row index within its file, which gives arrival order."""
    return read_table(spark, folder, "subscription_changes").selectExpr(
        "*", "_metadata.row_index AS position"
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path``, overwriting any existing table, and return a DataFrame that reads it back."""
    storage.check_replaceable(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
