"""Parse CSV text stored in a string column.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. Incoming files each
have their own header and malformed records must be detected, so they are parsed with these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

# All quantifiers are possessive, so matching takes linear time and constant stack space regardless of field length.
_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"?+)?+{_UNQUOTED_PATTERN}'
_RECORD_PATTERN = (
    rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)


def split_records(text: str) -> Column:
    """Split CSV text into raw records, dropping the byte order mark, line terminators and empty lines."""
    return regexp_extract_all(expr(text), lit(_RECORD_PATTERN))


def split_fields(record: str) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return regexp_extract_all(
        expr(f"concat(',', {record})"), lit(rf"\G,({_FIELD_PATTERN})")
    )


def has_unclosed_quote(fields: str) -> Column:
    """Check whether the last raw field has an unterminated quote."""
    return expr(f"element_at({fields}, -1)").rlike(rf'^"{_QUOTED_PATTERN}\z')


def unquote_fields(fields: str) -> Column:
    """Unquote and unescape raw fields. A field is treated as quoted only if it starts with a quote."""
    return transform(expr(fields), _unquote)


def _unquote(field: Column) -> Column:
    pattern = rf'^"({_QUOTED_PATTERN})"?'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_replace(field, pattern, ""))
    ).otherwise(field)
