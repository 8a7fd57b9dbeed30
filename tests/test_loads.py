"""Bronze and Silver loads on a small hand-built log with the awkward cases."""

import datetime as dt
import hashlib
import json

import pytest
from quoteflow.plans import jobs
from quoteflow.schemas import LOG_SCHEMA
from quoteflow.sources.tables import read_bronze, read_silver

NOW = "2026-08-06 10:40:00"


def _key(symbol, iso):
    return hashlib.sha256(f"{symbol}:{iso[:16]}".encode()).hexdigest()[:24]


def _event(symbol, price, change, epoch, iso):
    return json.dumps({"event_id": _key(symbol, iso), "symbol": symbol, "price_usd": price,
                       "change_24h_pct": change, "source_updated_at": epoch, "ingested_at": iso})


# Made-up log records: offsets 0-4 are the first run, 5-10 the second.
MESSAGES = [
    _event("bitcoin", 65000.5, -1.25, 1786012500, "2026-08-06T10:35:05.123456+00:00"),
    _event("bitcoin", 65010.0, -1.2, 1786012530, "2026-08-06T10:35:35.200000+00:00"),
    _event("ethereum", 3200.0, None, 0, "2026-08-06T10:35:05.123456+00:00"),
    _event("solana", None, 0.5, None, "2026-08-06T10:35:05.123456+00:00"),
    _event("cardano", 0.0, 0.0, 1786012500, "2026-08-06T10:35:05.123456+00:00"),
    _event("bitcoin", 65000.5, -1.25, 1786012500, "2026-08-06T10:35:05.123456+00:00"),
    _event("bitcoin", 65020.0, -1.1, 1786012560, "2026-08-06T10:36:00+00:00"),
    _event("ethereum", 3190.0, 0.1, None, "2026-08-06T09:40:00+00:00"),
    _event("solana", 150.0, 0.2, None, "2026-08-06T09:39:59.999999+00:00"),
    "{oops",
    '{"symbol": "bitcoin"}',
]


@pytest.fixture()
def log(spark):
    t0 = dt.datetime(2026, 8, 6, 10, 36)
    rows = [(0, i, t0 + dt.timedelta(seconds=i), b"k", m.encode()) for i, m in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _keys(offsets):
    out = set()
    for o in offsets:
        doc = json.loads(MESSAGES[o])
        out.add(doc["event_id"])
    return out


def test_literal_load_keeps_same_key_repeats(spark, log, scratch):
    report = jobs.load_bronze(spark, log.where("offset <= 4"), f"{scratch}/b", NOW,
                              dedupe_source=False)
    assert report.inserted == 5


def test_rerun_inserts_nothing(spark, log, scratch):
    bronze = f"{scratch}/bronze"
    jobs.load_bronze(spark, log, bronze, NOW)
    assert jobs.load_bronze(spark, log, bronze, NOW).inserted == 0
    assert jobs.load_bronze(spark, log, bronze, NOW, same_date=True).inserted == 0
    assert read_bronze(spark, bronze).count() == 7


def test_strict_mode_raises_before_writing(spark, log, scratch):
    from quoteflow.sources.tables import path_exists
    with pytest.raises(jobs.InvalidRows):
        jobs.load_bronze(spark, log, f"{scratch}/bronze", NOW, on_invalid="fail")
    assert read_bronze(spark, f"{scratch}/bronze").count() == 0
    report = jobs.load_bronze(spark, log.where("offset <= 8"), f"{scratch}/bronze", NOW,
                              keep_rows=True)
    assert report.rows.count() == report.inserted == 7
    with pytest.raises(jobs.InvalidRows):
        jobs.load_silver(spark, report.rows, f"{scratch}/silver", NOW, on_invalid="fail")
    assert read_silver(spark, f"{scratch}/silver").count() == 0
    assert path_exists(spark, f"{scratch}/silver")


def test_union_of_batches_keeps_repeats(spark, log):
    from quoteflow.operators.merge import union_batches
    assert union_batches(log, log.where("offset < 3")).count() == len(MESSAGES) + 3
