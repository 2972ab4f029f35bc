"""Size estimates and settings used by Spark's planner, read from the JVM because PySpark has no public API for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def estimate_plan_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. It is based on file sizes and does not trigger a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's inputs. Unlike Spark's estimate, sizes are not multiplied across joins."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaf_nodes.apply(index).stats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )


def estimate_num_partitions(df: DataFrame, bytes_per_partition: int) -> int:
    """Return the partition count that gives each partition about ``bytes_per_partition`` of input.

    The input size comes from :func:`estimate_input_bytes`. The result is at least the number of shuffle partitions.
    """
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    is_size_known = input_bytes < spark._jconf.defaultSizeInBytes()
    return max(
        get_shuffle_partitions(spark),
        input_bytes // bytes_per_partition + 1 if is_size_known else 1,
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum estimated size, in bytes, at which Spark automatically broadcasts one side of a join."""
    return spark._jconf.autoBroadcastJoinThreshold()


def task_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return spark._jconf.filesMaxPartitionBytes()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jconf.numShufflePartitions()
