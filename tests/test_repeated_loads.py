"""Second runs, whole-text judging and views over growing folders.

The messages and quotes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from quoteflow.operators.decode import judge_text
from quoteflow.sources.snapshots import snapshot_quotes, snapshot_rejects

EVENT = {"event_id": "a" * 24, "symbol": "quellium", "ingested_at": "2026-03-02T10:00:00+00:00", "price_usd": 1.5}


def test_the_whole_text_is_judged(spark):
    event = json.dumps(EVENT)
    cases = {
        event: None, f" {event}\n": None, event + '{"b":2}': "not_json", event + " junk }": "not_json",
        event + ',{"b":2}': "not_json",
        event[:-1] + ', "source_updated_at": 1784505601}': None,
        event[:-1] + ', "source_updated_at": 1784505601.0}': "bad_type",
        event[:-1] + ', "source_updated_at": 1e9}': "bad_type",
        event.replace("1.5", "1e400"): "bad_type",
    }
    rows = judge_text(spark.createDataFrame([(t,) for t in cases], "text string")).select("text", "reason").collect()
    assert {r["text"]: r["reason"] for r in rows} == cases


def test_millisecond_epochs_keep_their_value(spark):
    text = json.dumps({**EVENT, "source_updated_at": 1784505601000})
    judged = judge_text(spark.createDataFrame([(text,)], "text string"))
    assert judged.select(F.year("source_updated_at")).first()[0] > 50000


def test_one_odd_quote_leaves_the_others(spark):
    polls = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 2), '{"a":5,"b":{"usd":1}}'), (2, dt.datetime(2026, 3, 2), "{}{}")],
        "poll_id long, polled_at timestamp_ntz, body string")
    assert {(r["symbol"], r["usd"]) for r in snapshot_quotes(polls).collect()} == {("a", None), ("b", 1.0)}
    assert [r["poll_id"] for r in snapshot_rejects(polls).collect()] == [2]
