"""Streams over several micro-batches against their batch statements."""

import datetime as dt
import hashlib
import json

from quoteflow.operators.decode import project_log
from quoteflow.schemas import LOG_SCHEMA
from quoteflow.sources.log import stream_log
from quoteflow.streaming.latest import LatestPrices, key_winners, latest_of
from quoteflow.streaming.minute_sample import minute_sample, run_minute_sample


def _msg(symbol, price, iso):
    key = hashlib.sha256(f"{symbol}:{iso[:16]}".encode()).hexdigest()[:24]
    return json.dumps({"event_id": key, "symbol": symbol, "price_usd": price, "change_24h_pct": 0.1,
                       "source_updated_at": None, "ingested_at": iso}).encode()


# Made-up readings, in two arrivals.
FIRST = [
    _msg("alpha", 1.0, "2026-08-06T10:34:10+00:00"),
    _msg("alpha", 2.0, "2026-08-06T10:35:35+00:00"),
    _msg("gamma", 4.0, "2026-08-06T10:30:00+00:00"),
    _msg("gamma", 5.0, "2026-08-06T10:37:30+00:00"),
]
SECOND = [
    _msg("alpha", 1.5, "2026-08-06T10:35:05+00:00"),   # earlier reading of alpha's latest key
    _msg("beta", None, "2026-08-06T10:36:05+00:00"),   # beta's first reading has no price
    _msg("beta", 3.0, "2026-08-06T10:36:35+00:00"),
    _msg("gamma", None, "2026-08-06T10:37:10+00:00"),  # gamma's latest key loses its price
    b"{oops",
]


def _write(spark, folder, chunks):
    offset = 0
    for chunk in chunks:
        rows = []
        for value in chunk:
            rows.append((0, offset, dt.datetime(2026, 8, 6, 11, 0) + dt.timedelta(seconds=offset),
                         None, value))
            offset += 1
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_latest_prices_follow_late_readings(spark, scratch):
    # The middle arrival holds only junk, so it changes no key winner.
    _write(spark, f"{scratch}/log", [FIRST, [b"[]", b"null"], SECOND])
    latest = LatestPrices(spark, f"{scratch}/latest")
    got = latest.run(stream_log(spark, f"{scratch}/log", max_files_per_trigger=1))
    prices = {r.symbol: r.price_usd for r in got.collect()}
    assert prices == {"alpha": 1.5, "gamma": 4.0}
    events = project_log(spark.read.parquet(f"{scratch}/log"))
    expected = latest_of(key_winners(events)).select("symbol", "price_usd", "change_24h_pct",
                                                     "ingested_at")
    assert _rows(got) == _rows(expected)
    # A restart on the same checkpoint with nothing new keeps the result.
    again = LatestPrices(spark, f"{scratch}/latest").run(
        stream_log(spark, f"{scratch}/log", max_files_per_trigger=1))
    assert _rows(again) == _rows(expected)


def test_minute_sample_over_batches(spark, scratch):
    _write(spark, f"{scratch}/log", [FIRST, SECOND])
    got = run_minute_sample(spark, stream_log(spark, f"{scratch}/log", max_files_per_trigger=1),
                            f"{scratch}/sample")
    expected = minute_sample(project_log(spark.read.parquet(f"{scratch}/log")))
    assert _rows(got) == _rows(expected)
    alpha = [r for r in got.collect()
             if r.symbol == "alpha" and r.minute_start == dt.datetime(2026, 8, 6, 10, 35)]
    assert [r.price_usd for r in alpha] == [1.5]


def test_late_reading_corrects_its_minute_after_a_restart(spark, scratch):
    def drain():
        return run_minute_sample(spark, stream_log(spark, f"{scratch}/log"), f"{scratch}/sample")

    empty = spark.createDataFrame([], LOG_SCHEMA)
    empty.write.parquet(f"{scratch}/log")
    assert drain().count() == 0
    for messages in (SECOND, FIRST):  # the later readings come first
        _write(spark, f"{scratch}/log", [messages])
        assert _rows(drain()) == _rows(minute_sample(project_log(spark.read.schema(LOG_SCHEMA).parquet(f"{scratch}/log"))))
