"""Strict date parsing, day arithmetic and per-patient shifting.

Clinical dates arrive as text.  A value parses only when it is exactly in the
expected ISO-8601 form and names a real day or instant; anything else becomes
null, so one bad cell never fails a job or another row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# Date-time in UTC, written Z or +00:00; seconds may carry a fraction.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)$"

_DATE_FORMAT = "yyyy-MM-dd"
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

MICROS_PER_DAY = 86_400_000_000.0


def parse_iso_date(text: Column) -> Column:
    """``YYYY-MM-DD`` naming a real calendar day, else null."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, _DATE_FORMAT))


def parse_iso_timestamp(text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.f]``, then ``Z`` or ``+00:00``, naming a real UTC instant, else null."""
    return F.when(
        text.rlike(TIMESTAMP_PATTERN),
        F.try_to_timestamp(text, F.lit(_TIMESTAMP_FORMAT)),
    )


def days_between(start: Column, end: Column) -> Column:
    """Signed fractional days from ``start`` to ``end`` (elapsed seconds / 86400)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_DAY)


def shift_timestamp(ts: Column, offset_days: Column) -> Column:
    """Move a timestamp forward by whole 24-hour days, keeping the UTC time of day.

    The arithmetic is on microseconds since the epoch, so it is exact and
    independent of the session time zone and its daylight-saving rules.
    """
    micros = F.unix_micros(ts) + offset_days.cast("long") * F.lit(int(MICROS_PER_DAY))
    return F.timestamp_micros(micros)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def shift_date(d: Column, offset_days: Column) -> Column:
    """Move a date forward by whole days."""
    return F.date_add(d, offset_days)
