"""Hadoop file system helpers and shared scratch storage for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import SparkSession

from revtide.errors import ExportError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Name prefixes of Spark's part files, marker files and uncommitted output. Their checksum files add a leading dot.
_SPARK_OUTPUT_PREFIXES = ("part-", "_", "spark-staging-")

_enclosing_folder: ContextVar[str | None] = ContextVar("enclosing_folder", default=None)


class ManagedFolder:
    """A folder created and owned by this instance. Deletion is limited to these folders, so existing data is safe."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)

    def remove_all_but(self, name: str) -> None:
        for status in self._file_system.listStatus(self._location):
            if status.getPath().getName() != name:
                self._file_system.delete(status.getPath(), True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, so any URI scheme Spark can read is supported."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``ExportError`` if ``path`` exists and is not a folder containing only Spark output files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    if not file_system.getFileStatus(hadoop_path).isDirectory():
        raise ExportError(f"{path} is not replaced, because it is no folder")
    for status in file_system.listStatus(hadoop_path):
        if (
            not (name := status.getPath().getName())
            .removeprefix(".")
            .startswith(_SPARK_OUTPUT_PREFIXES)
        ):
            raise ExportError(
                f"{path} is not replaced, because it holds {name}, which is no output of a job"
            )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising ``OSError`` if the destination already exists or the rename fails."""
    file_system, source_path = _resolve_hadoop_path(spark, path)
    _, target_path = _resolve_hadoop_path(spark, new_path)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"{path} could not be renamed to {new_path}")


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under ``path`` and their total size in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder, which is removed when Python exits.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_folder = tempfile.mkdtemp(prefix="revtide-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_folder)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root folder."""
    return f"{get_shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new shared folder path, deleted when the application or the enclosing :func:`short_lived` block exits."""
    if parent_folder := _enclosing_folder.get():
        return f"{parent_folder}/{purpose}-{uuid.uuid4().hex}"
    folder = ManagedFolder(spark, new_scratch_path(spark, purpose))
    folder.remove_on_exit()
    return folder.path


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a folder at a :func:`new_scratch_path` and delete it when the block exits."""
    folder = ManagedFolder(spark, new_scratch_path(spark, purpose))
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Scope folders from :func:`create_temp_folder` to this block, deleting them when it exits."""
    with working_folder(spark, "batch") as folder:
        token = _enclosing_folder.set(folder)
        try:
            yield
        finally:
            _enclosing_folder.reset(token)
