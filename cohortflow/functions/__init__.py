"""Column expressions: keyed hashing, date parsing and shifting, month checks.

All of them are built from Spark's native functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from cohortflow.functions.dates import (
    days_between,
    parse_iso_date,
    parse_iso_timestamp,
    shift_date,
    shift_timestamp,
)
from cohortflow.functions.hashing import hmac_sha256_hex, shift_offset_days
from cohortflow.functions.months import is_calendar_month, require_calendar_month

__all__ = [
    "days_between",
    "hmac_sha256_hex",
    "is_calendar_month",
    "parse_iso_date",
    "parse_iso_timestamp",
    "require_calendar_month",
    "shift_date",
    "shift_offset_days",
    "shift_timestamp",
]
