"""Cleaning rules for known data quality issues in plan names, license counts and countries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    lower,
    substr,
    substring,
    trim,
    upper,
    when,
)

# Country codes that appear in the users table alongside full country names.
COUNTRY_ALIASES = {"US": "USA", "DE": "Germany"}


def normalise_plan_name(plan_name: str) -> Column:
    """Trim the name and convert it to sentence case: ``' scale UP'`` becomes ``'Scale up'``."""
    trimmed = trim(expr(plan_name))
    return concat(upper(substring(trimmed, 1, 1)), lower(substr(trimmed, lit(2))))


def clamp_licenses(licenses: str) -> Column:
    """Clamp the license count to a minimum of 1, preserving nulls."""
    return expr(f"if({licenses} < 1, 1, {licenses})")


def normalise_country(
    country: str, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> Column:
    """Map exact alias matches to their canonical country name and leave other values unchanged."""
    raw_country = expr(country)
    return coalesce(
        *(when(raw_country == alias, name) for alias, name in aliases.items()),
        raw_country,
    )
