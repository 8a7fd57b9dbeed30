"""Zone-less timestamp conversions that give the same value in every session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds that fit a timestamp, which counts microseconds in 64 bits.
_MAX_EPOCH = 2 ** 63 // 1_000_000 - 1


def ntz_literal(value: str | _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal from text or a naive datetime, read as wall time."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def as_naive(value: str | _dt.datetime) -> _dt.datetime:
    """A naive datetime from text or a datetime (time-zone aware values are made UTC wall time)."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return value
    return _dt.datetime.fromisoformat(str(value))


def epoch_seconds_to_ntz(epoch: Column) -> Column:
    """Epoch seconds as UTC wall time; NULL, 0 and what no timestamp can hold give NULL."""
    valid = epoch.isNotNull() & (epoch != 0) & epoch.between(-_MAX_EPOCH, _MAX_EPOCH)
    base = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(valid, F.timestamp_add("SECOND", epoch, base))


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 text ending ``+00:00``: six fraction digits, or none on a whole second.

    Built from the zone-less text form, so no session time zone is involved.
    """
    s = ts.cast("timestamp_ntz").cast("string")
    padded = F.when(F.length(s) > 19, F.rpad(s, 26, "0")).otherwise(s)
    return F.concat(F.regexp_replace(padded, " ", "T"), F.lit("+00:00"))


ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{6})?\+00:00$"


def iso_text_to_ntz(text: Column) -> Column:
    """Zone-less timestamp from ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``; anything else gives NULL.

    The offset is checked, then dropped; the wall time is cast straight to TIMESTAMP_NTZ,
    which never consults the session time zone.  Impossible dates give NULL.
    """
    wall = F.regexp_replace(text, r"\+00:00$", "")
    return F.when(text.rlike(ISO_UTC_PATTERN), wall.try_cast("timestamp_ntz"))


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (zone-less timestamps), as BIGINT.

    Built from the calendar date and the wall-clock fields, so no session time zone
    is read.
    """
    def time_of_day(ts: Column) -> Column:
        seconds = F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)
        return (F.hour(ts).cast("bigint") * 3_600_000_000 + F.minute(ts).cast("bigint") * 60_000_000
                + seconds.cast("bigint"))
    days = F.datediff(end.cast("date"), start.cast("date")).cast("bigint")
    return days * 86_400_000_000 + time_of_day(end) - time_of_day(start)
