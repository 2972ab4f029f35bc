"""Load the three CSV extracts into typed Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from revtide.errors import InputError
from revtide.frames import run_concurrently
from revtide.sources import schemas, storage
from revtide.sources.csv_files import check_records, read_extract, store_extract
from revtide.sources.tables import table_path

EXTRACT_SCHEMAS = {
    name: schemas.TABLES[name] for name in ("users", "subscriptions", "billing_orders")
}

_FILE_NAME_ALIASES = {"billing_orders": ["orders"]}


def load_extracts(
    spark: SparkSession,
    input_folder: str,
    table_folder: str,
    extracts: Mapping[str, StructType] = EXTRACT_SCHEMAS,
) -> dict[str, int]:
    """Write each ``<name>.csv`` in ``input_folder`` to ``<name>.parquet`` in ``table_folder``; return the row counts.

    Existing tables are overwritten, but only after all extracts have been found and all their records validated.
    The orders extract may also be named ``orders.csv``.
    """
    paths = {name: _find_extract_path(spark, input_folder, name) for name in extracts}
    if missing := [
        f"{input_folder}/{name}.csv" for name, path in paths.items() if path is None
    ]:
        raise InputError(f"missing input: {', '.join(missing)}")
    raw_extracts = run_concurrently(
        spark,
        *(
            partial(read_extract, spark, paths[name], extracts[name].names)
            for name in extracts
        ),
    )
    if any(storage.exists(spark, table_path(table_folder, name)) for name in extracts):
        run_concurrently(
            spark,
            *(
                partial(check_records, *args)
                for args in zip(raw_extracts, paths.values(), strict=True)
            ),
        )
    write_tasks = [
        partial(
            store_extract,
            raw_extract,
            paths[name],
            extracts[name],
            table_path(table_folder, name),
        )
        for name, raw_extract in zip(extracts, raw_extracts, strict=True)
    ]
    return dict(zip(extracts, run_concurrently(spark, *write_tasks), strict=True))


def _find_extract_path(spark: SparkSession, folder: str, name: str) -> str | None:
    candidate_paths = (
        f"{folder}/{file_name}.csv"
        for file_name in (name, *_FILE_NAME_ALIASES.get(name, ()))
    )
    return next((path for path in candidate_paths if storage.exists(spark, path)), None)
