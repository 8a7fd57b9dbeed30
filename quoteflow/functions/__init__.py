"""Column expressions shared by the jobs.  All are built-in Spark expressions,
so they stay inside whole-stage code generation, and none reads the session
time zone: every timestamp is a zone-less UTC wall time."""

from quoteflow.functions.keys import batch_label, event_key, minute_bucket, slot_start
from quoteflow.functions.timefmt import (epoch_seconds_to_ntz, iso_text_to_ntz, iso_utc_text,
                                         ntz_literal)

__all__ = ["batch_label", "event_key", "minute_bucket", "slot_start", "epoch_seconds_to_ntz",
           "iso_text_to_ntz", "iso_utc_text", "ntz_literal"]
