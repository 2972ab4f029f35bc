"""Date and month expressions. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"
_UTC_OFFSET_PATTERN = r"[+-]\d\d(?::?\d\d)?\z"


def parse_utc_date(text: str) -> Column:
    """Parse an ISO 8601 string (``yyyy-MM-dd`` with optional time and offset) to a UTC date; null if invalid."""
    # Spark only parses an offset that follows a seconds field. Seconds cannot change the date, so always use 00.
    timestamp = f"try_cast(concat(left({text}, 16), ':00', regexp_extract({text}, r'{_UTC_OFFSET_PATTERN}', 0)) AS timestamp_ltz)"
    return expr(rf"""CASE
            WHEN {text} RLIKE r'{_DATE_PATTERN}(?:{_TIME_PATTERN}Z?)?\z' THEN try_cast(left({text}, 10) AS date)
            WHEN {text} RLIKE r'{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}'
            THEN date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))
        END""")


def date_to_month_index(date_col: str) -> Column:
    """Convert a date or a timestamp without time zone to a month index."""
    return expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def month_label(index: str) -> Column:
    """Format a month index as a ``yyyy-MM`` label."""
    # The open-ended sentinel date 9999-12-31 can roll over to a five-digit year when it has a negative UTC offset.
    year = f"lpad(string(({index}) DIV 12), if({index} < 120000, 4, 5), '0')"
    return expr(f"concat({year}, '-', lpad(string(({index}) % 12 + 1), 2, '0'))")


def month_index(label: str) -> Column:
    """Convert a ``yyyy-MM`` label to a month index."""
    return expr(
        f"int(substring_index({label}, '-', 1)) * 12 + int(right({label}, 2)) - 1"
    )
