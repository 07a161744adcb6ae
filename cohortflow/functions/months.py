"""Delivery month names: six digits forming a calendar month (``YYYYMM``)."""

from __future__ import annotations

import re

from pyspark.sql import Column

MONTH_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])$"
_MONTH_RE = re.compile(MONTH_PATTERN)


class MonthError(ValueError):
    """A month or cutoff is not a calendar month."""


def is_calendar_month(month: Column) -> Column:
    """True for six-digit month names with MM in 01..12; null input gives false."""
    return month.isNotNull() & month.rlike(MONTH_PATTERN)


def require_calendar_month(value: str, what: str = "month") -> str:
    if value is None or not _MONTH_RE.match(str(value)):
        raise MonthError(f"{what} {value!r} is not a calendar month YYYYMM")
    return str(value)
