"""Read CSV extracts and write CSV exports, both with a header row."""

from __future__ import annotations

import csv
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, assert_true, col, count, from_csv, inline, size
from pyspark.sql.types import StructType

from revtide.errors import ExportError, InputError
from revtide.functions.columns import aliased_columns
from revtide.functions.csv_text import split_fields
from revtide.sources import storage
from revtide.sources.csv_records import CsvRecords

log = logging.getLogger(__name__)

_SPARK_ERRORS = (Py4JJavaError, PySparkException)
# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Fields may contain line breaks, so part files are not splittable and each is read by a single task.
_ROWS_PER_PART = 500_000


def read_extract(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` as strings from a CSV file, or from a folder of part files with the same header.

    Column order, extra columns and line ending style do not matter, and quoted fields may contain line breaks. Files
    are validated eagerly: a missing column, mismatched headers or an unclosed quote raises ``InputError``.
    Empty fields are read as null, and records with too few fields are padded with nulls. A record with too many
    fields fails the job that reads it.
    """
    with _wrap_read_errors(path):
        records = CsvRecords.of(spark, path)
        header = next(csv.reader([records.header]))
    if missing_columns := [name for name in columns if name not in header]:
        raise InputError(f"input {path} lacks the column {', '.join(missing_columns)}")

    schema = ", ".join(f"_{position} string" for position in range(len(header)))
    parsed_record = from_csv(
        "record",
        f"{schema}, misfit string",
        {**_CSV_OPTIONS, "columnNameOfCorruptRecord": "misfit"},
    )
    has_extra_fields = col("misfit").isNotNull() & (
        size(split_fields("misfit")) > len(header)
    )
    return (
        records.read()
        # Use a generator to block predicate pushdown, which would otherwise parse each record twice.
        .select(inline(array(parsed_record)))
        .filter(
            assert_true(
                ~has_extra_fields, "a record has more fields than the header"
            ).isNull()
        )
        .select(*(col(f"_{header.index(name)}").alias(name) for name in columns))
    )


def load_extract(spark: SparkSession, path: str, schema: StructType, table: str) -> int:
    """Run :func:`read_extract`, then :func:`store_extract`. An unreadable file leaves any existing table unchanged."""
    raw_df = read_extract(spark, path, schema.names)
    if storage.exists(spark, table):
        check_records(raw_df, path)
    return store_extract(raw_df, path, schema, table)


def check_records(text: DataFrame, path: str) -> None:
    """Parse every record read from ``path``, and raise ``InputError`` if any has too many fields."""
    with _wrap_read_errors(path):
        text.write.format("noop").mode("append").save()


def store_extract(text: DataFrame, path: str, schema: StructType, table: str) -> int:
    """Cast the extract read from ``path`` to ``schema``, write it to the Parquet ``table``, and return the row count.

    No rows are dropped. Values that fail to cast are written as null, and a warning is logged.
    """
    typed_columns = {
        field.name: col(field.name).try_cast(field.dataType) for field in schema
    }
    cast_failure_counts = {
        name: count(name) - count(column) for name, column in typed_columns.items()
    }
    observation = Observation()
    storage.check_replaceable(text.sparkSession, table)
    with _wrap_read_errors(path):
        observed_df = text.observe(
            observation, *aliased_columns(_rows="count(*)", **cast_failure_counts)
        )
        observed_df.select(*aliased_columns(**typed_columns)).write.parquet(
            table, mode="overwrite"
        )
    metrics = observation.get
    for name in schema.names:
        if metrics[name]:
            log.warning(
                "%s: %d unreadable values of %s were loaded as null",
                path,
                metrics[name],
                name,
            )
    log.info("loaded %s (%d rows)", path, metrics["_rows"])
    return metrics["_rows"]


def write_export(rows: DataFrame, path: str, order_by: Sequence[str] = ()) -> int:
    """Write ``rows`` as CSV part files with headers, overwriting any previous export, and return the row count.

    Rows per file are capped, so larger exports produce more files. With ``order_by``, rows are globally sorted when
    the part files are read in file name order.
    """
    storage.check_replaceable(rows.sparkSession, path)
    observation = Observation()
    observed_df = (rows.orderBy(*order_by) if order_by else rows).observe(
        observation, *aliased_columns(rows="count(*)")
    )
    session_limit = int(rows.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    max_rows_per_file = session_limit if session_limit > 0 else _ROWS_PER_PART
    try:
        writer = observed_df.write.options(
            timestampNTZFormat=_TIMESTAMP_FORMAT,
            maxRecordsPerFile=max_rows_per_file,
            **_CSV_OPTIONS,
        )
        writer.csv(path, mode="overwrite", lineSep="\n")
    except _SPARK_ERRORS as error:
        raise ExportError(f"export {path} could not be written") from error
    row_count = observation.get["rows"]
    log.info("exported %s (%d rows)", path, row_count)
    return row_count


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back exactly as it was written: an empty field is null, and ``""`` is an empty string."""
    # Spark only distinguishes the two when nullValue is set to a non-empty string.
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        lineSep="\n",
        nullValue="\0",
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


@contextmanager
def _wrap_read_errors(path: str) -> Iterator[None]:
    try:
        yield
    except (*_SPARK_ERRORS, csv.Error) as error:
        raise InputError(f"input {path} is missing or cannot be read") from error
