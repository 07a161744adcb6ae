"""Keyed hashing: HMAC-SHA256 (RFC 2104) as a native Spark expression.

Spark has ``sha2`` but no HMAC.  HMAC is ``H(k ^ opad || H(k ^ ipad || m))``,
with the key padded to the 64-byte block; the two padded keys are constants,
computed once on the driver, so the per-row work is two ``sha2`` calls.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def _pads(secret: str) -> tuple[str, str]:
    key = secret.encode("utf-8")
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    inner = bytes(b ^ 0x36 for b in key).hex().upper()
    outer = bytes(b ^ 0x5C for b in key).hex().upper()
    return inner, outer


def hmac_sha256_hex(message: Column, secret: str) -> Column:
    """Lower-case hex HMAC-SHA256 of the UTF-8 ``message``; null stays null."""
    inner, outer = _pads(secret)
    body = F.concat(F.unhex(F.lit(inner)), F.encode(message, "UTF-8"))
    inner_digest = F.unhex(F.sha2(body, 256))
    return F.sha2(F.concat(F.unhex(F.lit(outer)), inner_digest), 256)


# Message prefix that keys the date offset separately from the token itself.
DATE_SHIFT_PREFIX = "date-shift:"


def shift_offset_days(token: Column, secret: str, max_days: int = 365) -> Column:
    """Per-patient forward date offset in ``0 .. max_days - 1``.

    The first 15 hex digits (60 bits) of ``HMAC(secret, 'date-shift:' + token)``
    read as an integer, modulo ``max_days``.  It is keyed, because the token is
    published beside the shifted dates.
    """
    if max_days < 1:
        raise ValueError("max_days must be at least 1")
    digest = hmac_sha256_hex(F.concat(F.lit(DATE_SHIFT_PREFIX), token), secret)
    as_long = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    return F.pmod(as_long, F.lit(max_days)).cast("int")
