"""Deterministic event keys and run-slot labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_HEX_CHARS = 24  # an event key is the first 24 hex characters of a SHA-256 digest


def minute_bucket(ts: Column) -> Column:
    """Poll time as ``YYYY-MM-DDTHH:MM`` text, taken from the zone-less text form."""
    return F.regexp_replace(F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 16), " ", "T")


def event_key(symbol: Column, minute: Column) -> Column:
    """First 24 lowercase hex characters of SHA-256 of ``<symbol>:<minute>``.

    ``concat`` (not ``concat_ws``) so a NULL symbol gives a NULL key instead of hiding it.
    """
    return F.substring(F.sha2(F.concat(symbol, F.lit(":"), minute), 256), 1, KEY_HEX_CHARS)


def slot_start(ts: Column, minutes: int = 5) -> Column:
    """Start of the fixed ``minutes`` slot (a divisor of 60) holding a zone-less timestamp.

    Built from the wall-clock fields, which never read the session time zone.
    """
    if 60 % minutes:
        raise ValueError("slot width must divide an hour")
    ts = ts.cast("timestamp_ntz")
    minute = F.minute(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                minute - minute % F.lit(minutes), F.lit(0))


def batch_label(slot: Column) -> Column:
    """``batch_yyyyMMdd'T'HHmmss`` of a run slot, from the zone-less text form."""
    s = slot.cast("timestamp_ntz").cast("string")
    digits = F.regexp_replace(F.substring(s, 1, 19), "[-: ]", "")
    return F.concat(F.lit("batch_"), F.substring(digits, 1, 8), F.lit("T"), F.substring(digits, 9, 6))
