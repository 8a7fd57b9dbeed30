"""Snapshot scanning, rejects and event shaping on built rows."""

import datetime as dt
import hashlib
import json

from quoteflow.operators import produce
from quoteflow.schemas import SNAPSHOT_SCHEMA
from quoteflow.sources import snapshots as snap

# Made-up landed responses, one per case.
BODIES = [
    (1, dt.datetime(2026, 8, 6, 10, 35, 5, 123456),
     '{"bitcoin": {"usd": 65000.5, "usd_24h_change": -1.25, "last_updated_at": 1786012500},'
     ' "solana": {}, "Ether ": {"usd": 0, "usd_24h_change": null, "last_updated_at": 0,'
     ' "usd_market_cap": 5}}'),
    (1, dt.datetime(2026, 8, 6, 10, 35, 5, 123456),
     '{"bitcoin": {"usd": 65000.5, "usd_24h_change": -1.25, "last_updated_at": 1786012500},'
     ' "solana": {}, "Ether ": {"usd": 0, "usd_24h_change": null, "last_updated_at": 0,'
     ' "usd_market_cap": 5}}'),
    (2, dt.datetime(2026, 8, 6, 10, 35, 35), '{"bitcoin": {"usd": 65010.0}}'),
    (3, dt.datetime(2026, 8, 6, 10, 36), "{}"),
    (4, dt.datetime(2026, 8, 6, 10, 36), "<html><body>429 Too Many Requests</body></html>"),
    (5, dt.datetime(2026, 8, 6, 10, 36), '{"bitcoin": {"usd": 1'),
    (6, dt.datetime(2026, 8, 6, 10, 36), "[]"),
    (7, dt.datetime(2026, 8, 6, 10, 36), "42"),
]


def _polls(spark):
    return snap.distinct_polls(spark.createDataFrame(BODIES, SNAPSHOT_SCHEMA))


def test_explode_and_rejects(spark):
    rows = {(r.poll_id, r.symbol): r for r in snap.snapshot_quotes(_polls(spark)).collect()}
    assert sorted(rows) == [(1, "Ether "), (1, "bitcoin"), (1, "solana"), (2, "bitcoin")]
    assert (rows[(1, "bitcoin")].usd, rows[(1, "bitcoin")].last_updated_at) == (65000.5, 1786012500)
    assert (rows[(1, "solana")].usd, rows[(1, "solana")].usd_24h_change) == (None, None)
    assert (rows[(1, "Ether ")].usd, rows[(1, "Ether ")].last_updated_at) == (0.0, 0)
    assert rows[(2, "bitcoin")].usd_24h_change is None
    rejects = sorted(r.poll_id for r in snap.snapshot_rejects(_polls(spark)).collect())
    assert rejects == [4, 5, 6, 7]


def test_events_and_messages(spark):
    events = produce.build_events(snap.snapshot_quotes(_polls(spark)))
    got = {(r.poll_id, r.symbol): r for r in events.collect()}
    key = hashlib.sha256(b"bitcoin:2026-08-06T10:35").hexdigest()[:24]
    assert got[(1, "bitcoin")].event_id == key == got[(2, "bitcoin")].event_id
    assert got[(1, "bitcoin")].ingested_at == "2026-08-06T10:35:05.123456+00:00"
    assert got[(2, "bitcoin")].ingested_at == "2026-08-06T10:35:35+00:00"
    assert got[(1, "Ether ")].event_id == hashlib.sha256(b"Ether :2026-08-06T10:35").hexdigest()[:24]
    messages = produce.event_messages(produce.keep_symbols(events, symbols=["bitcoin", "Ether "]))
    out = {(r.poll_id, r.key): json.loads(r.value) for r in messages.collect()}
    assert sorted(out) == [(1, "Ether "), (1, "bitcoin"), (2, "bitcoin")]
    assert out[(1, "Ether ")] == {"event_id": got[(1, "Ether ")].event_id, "symbol": "Ether ",
                                  "price_usd": 0.0, "change_24h_pct": None, "source_updated_at": 0,
                                  "ingested_at": "2026-08-06T10:35:05.123456+00:00"}
    assert produce.keep_symbols(events, symbols=[]).count() == 0
