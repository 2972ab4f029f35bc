"""Predefined reports and jobs over a folder of raw Parquet tables.

Each query takes a SparkSession and that folder and returns a DataFrame. Monthly reports also take a ``calendar``.
Queries that write output take an ``output_folder``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from revtide.queries import (
    billing,
    customers,
    estimates,
    quality,
    retention,
    revenue,
    staging,
    upkeep,
)


def get_query_catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in (
            staging,
            revenue,
            retention,
            customers,
            billing,
            quality,
            upkeep,
            estimates,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
