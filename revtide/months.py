"""The reporting calendar.

Internally, a month is represented as a *month index*, the number of months since January of year 0, so that
month offsets and differences are integer arithmetic. Published tables format months as ``yyyy-MM``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

MONTHS_PER_YEAR = 12


def to_index(label: str) -> int:
    """Convert a ``yyyy-MM`` label to a month index."""
    match = re.fullmatch(r"(\d{4,5})-(0[1-9]|1[0-2])", label)
    if match is None:
        raise ValueError(f"expected a month as yyyy-MM, got {label!r}")
    return int(match[1]) * MONTHS_PER_YEAR + int(match[2]) - 1


def to_label(index: int) -> str:
    """Convert a month index to a ``yyyy-MM`` label."""
    year, month = divmod(index, MONTHS_PER_YEAR)
    return f"{year:04d}-{month + 1:02d}"


@dataclass(frozen=True)
class Calendar:
    """The inclusive range of months that reports cover."""

    first_month: str
    last_month: str

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the calendar starts in {self.first_month}, after its end in {self.last_month}"
            )

    @property
    def first(self) -> int:
        return to_index(self.first_month)

    @property
    def last(self) -> int:
        return to_index(self.last_month)

    @property
    def labels(self) -> list[str]:
        return [to_label(index) for index in range(self.first, self.last + 1)]

    def ending(self, offset_months: int) -> Calendar:
        """Return a calendar with its last month shifted by ``offset_months``. A negative offset shortens it."""
        return Calendar(self.first_month, to_label(self.last + offset_months))


# Reporting period used when the caller does not specify one.
DEFAULT_CALENDAR = Calendar("2023-01", "2026-06")
