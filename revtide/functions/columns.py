"""Helpers for aliasing columns with keyword arguments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: Column | str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``Column`` objects or SQL expressions."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def column_mapping(**expressions: Column | str) -> dict[str, Column]:
    """Build a mapping for ``withColumns`` from ``Column`` objects or SQL expressions."""
    return {
        name: expr(value) if isinstance(value, str) else value
        for name, value in expressions.items()
    }
