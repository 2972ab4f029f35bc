"""Parse incoming order CSV files using each file's own header, and assign a validation status to every record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtide.functions.columns import column_mapping, aliased_columns
from revtide.functions.csv_text import (
    has_unclosed_quote,
    unquote_fields,
    split_fields,
    split_records,
)
from revtide.sources import schemas

_AMOUNT_PATTERN = r"^-?\d{1,16}(?:\.\d{1,2})?\z"


def read_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's CSV files into the ``order_files`` schema, using the modification time as ``received_at``."""
    files_df = spark.read.load(folder, format="binaryFile", pathGlobFilter="*.csv")
    return files_df.select(
        *aliased_columns(
            file_name="substring_index(path, '/', -1)",
            received_at="timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')",
            csv_text="string(content)",
        )
    )


def parse_order_files(files_df: DataFrame) -> DataFrame:
    """Parse and validate order files, returning one row per record.

    The output has ``file_name``, ``received_at``, ``record_no``, ``status``, ``raw_text`` and the order columns.
    ``status`` is ``bad_header`` if the file is missing an order column, ``bad_record`` for an unclosed quote or the
    wrong number of fields, ``bad_amount`` if the amount is not a plain decimal number, and ``ok`` otherwise. The
    order columns are null unless the status is ``ok``.
    """
    position_exprs = {
        name: f"int(array_position(header, '{name}')) - 1"
        for name in schemas.ORDERS.names
    }
    records_df = (
        files_df.select(
            "file_name", "received_at", split_records("csv_text").alias("records")
        )
        .withColumn("header", split_fields("get(records, 0)"))
        .withColumn("header", unquote_fields("header"))
        .selectExpr(
            "file_name",
            "received_at",
            "size(header) AS width",
            f"struct({', '.join(f'{sql} AS {name}' for name, sql in position_exprs.items())}) AS positions",
            "posexplode_outer(records) AS (record_no, raw_text)",
        )
        # Repartition before the expensive field parsing, so that a large file does not cause task skew.
        .repartition("file_name", "record_no")
        .filter("record_no > 0")
    )

    field_exprs = {
        name: f"nullif(get(fields, positions.{name}), '')"
        for name in schemas.ORDERS.names
    }
    status_expr = f"""CASE
        WHEN array_min(array(positions.*)) < 0 THEN 'bad_header'
        WHEN is_unclosed OR size(fields) <> width THEN 'bad_record'
        WHEN {field_exprs["gross_amount"]} NOT RLIKE r'{_AMOUNT_PATTERN}' THEN 'bad_amount'
        ELSE 'ok'
    END"""
    order_exprs = {
        column.name: f"CASE WHEN status = 'ok' THEN CAST({field_exprs[column.name]} AS {column.dataType.simpleString()}) END"
        for column in schemas.ORDERS
    }
    return (
        records_df.withColumn("fields", split_fields("raw_text"))
        .withColumns(
            column_mapping(
                is_unclosed=has_unclosed_quote("fields"),
                fields=unquote_fields("fields"),
            )
        )
        .withColumns(column_mapping(status=status_expr))
        .select(
            "file_name",
            "received_at",
            "record_no",
            "status",
            "raw_text",
            *aliased_columns(**order_exprs),
        )
    )
