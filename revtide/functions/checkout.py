"""Parse the checkout JSON payload attached to every order."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, from_json, lit

from revtide.functions.money import RATE_TYPE

# Only the top-level keys in use. They are read as strings because gateways quote some of their numbers.
_CHECKOUT_SCHEMA = (
    "struct<currency: string, exchange_rate: string, tax_percentage: string>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_NUMBER_PATTERN = r"^-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?0*\d{1,4})?\z"
# Matches a double printed at or just below the midpoint for rounding to six decimals, or in scientific notation.
_ROUNDING_BOUNDARY_PATTERN = r"\.\d{6}(?:5|499)|E"
# Random sentinel, regenerated on every run so that it does not collide with input data.
_END_MARKER = secrets.token_hex(8)


def parse_checkout(json_col: str) -> Column:
    """Parse the payload wrapped in a JSON array that ends with a sentinel; see :func:`extract_checkout_fields`.

    ``from_json`` ignores anything after the first value and returns the same result for malformed JSON as
    for ``{}``. Inside the array, anything but a single value either fails to parse or displaces the sentinel.
    """
    wrapped = concat(lit("["), expr(json_col), lit(f',{{"currency":"{_END_MARKER}"}}]'))
    return from_json(wrapped, f"array<{_CHECKOUT_SCHEMA}>", _STRICT_JSON_OPTIONS)


def extract_checkout_fields(parsed: str) -> Column:
    """Return the struct parsed by :func:`parse_checkout`, or null unless the payload was exactly one JSON object."""
    is_single_object = (
        f"size({parsed}) = 2 AND get({parsed}, 1).currency = '{_END_MARKER}'"
    )
    return expr(f"CASE WHEN {is_single_object} THEN get({parsed}, 0) END")


def parse_json_rate(value: str, json_col: str, key: str) -> Column:
    """Cast ``value``, the quoted or unquoted JSON number at ``key``, to six decimals; null if invalid or too large.

    Spark parses an unquoted fractional number as a double. Only when that precision loss could affect rounding are
    the original digits quoted and re-extracted from ``json_col``.
    """
    quoted_json = rf"""regexp_replace({json_col}, r'("{key}"\s*:\s*)(-?\d[\d.eE+-]*)', '$1"$2"')"""
    exact_value = f"get_json_object({quoted_json}, '$.{key}')"
    digits = f"if(length({value}) > 5 AND {value} RLIKE r'{_ROUNDING_BOUNDARY_PATTERN}', {exact_value}, {value})"
    return expr(
        f"CASE WHEN {value} RLIKE r'{_JSON_NUMBER_PATTERN}' THEN try_cast({digits} AS {RATE_TYPE.simpleString()}) END"
    )
