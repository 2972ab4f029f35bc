"""Fault injection for simulating a job crash during a write."""

from __future__ import annotations

from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

_INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stop_while_writing(path_part: str):
    """Fail Parquet writes to paths containing ``path_part``, leaving data files but no ``_SUCCESS`` marker, and expect the block to raise."""
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path, *args, **kwargs):
        if path_part not in path:
            return original_write(writer, path, *args, **kwargs)
        original_write(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False),
            path,
            *args,
            **kwargs,
        )
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    with mock.patch.object(DataFrameWriter, "parquet", write_then_fail), pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        yield
