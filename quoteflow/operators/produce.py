"""Snapshot quotes to keyed price-event messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.keys import event_key, minute_bucket
from quoteflow.functions.timefmt import iso_text_to_ntz, iso_utc_text
from quoteflow.operators.analytics import tracked_list

EVENT_FIELDS = ["event_id", "symbol", "price_usd", "change_24h_pct", "source_updated_at",
                "ingested_at"]


def build_events(quotes: DataFrame) -> DataFrame:
    """One typed price event per poll and symbol quote.

    The key hashes the symbol and the poll minute, so two polls of a symbol in one
    minute share it; all events of a poll share ``ingested_at``.
    """
    return quotes.select(
        "poll_id",
        event_key(F.col("symbol"), minute_bucket(F.col("polled_at"))).alias("event_id"),
        "symbol",
        F.col("usd").alias("price_usd"),
        F.col("usd_24h_change").alias("change_24h_pct"),
        F.col("last_updated_at").alias("source_updated_at"),
        iso_utc_text(F.col("polled_at")).alias("ingested_at"),
    )


def keep_symbols(events: DataFrame, tracked_symbols: DataFrame | None = None,
                 symbols: Sequence[str] | None = None) -> DataFrame:
    """Events of configured symbols only (exact match)."""
    if symbols is not None:
        symbols = list(symbols)
        return events.where(F.col("symbol").isin(symbols) if symbols else F.lit(False))
    return events.join(tracked_list(tracked_symbols), "symbol", "left_semi")


def event_messages(events: DataFrame) -> DataFrame:
    """Log messages: the symbol as key, the six-field event as JSON with explicit nulls, and
    the poll's time as ``timestamp``."""
    value = F.to_json(F.struct(*[F.col(c) for c in EVENT_FIELDS]), {"ignoreNullFields": "false"})
    return events.select("poll_id", F.col("symbol").alias("key"), "event_id", value.alias("value"),
                         iso_text_to_ntz(F.col("ingested_at")).alias("timestamp"))
