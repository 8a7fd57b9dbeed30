"""Named jobs over the sample tables against plain-Python statements of their results."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from brute_force import events_of, first_per_key, judge, slot_of
from conftest import data_root

from quoteflow.plans import log_jobs, snapshot_jobs


def _table(name, sf="sf0.01"):
    return pq.read_table(f"{data_root()}/{sf}/{name}.parquet").to_pylist()


def _is_object(body):
    try:
        return isinstance(json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c))),
                          dict)
    except ValueError:
        return False


@pytest.fixture(scope="module")
def polls():
    out = {}
    for r in _table("quote_snapshots"):
        out.setdefault(r["poll_id"], r)
    return out


def test_snapshot_explode_and_rejects(spark, mid_dir, polls):
    expected, rejects = set(), set()
    for pid, r in polls.items():
        if not _is_object(r["body"]):
            rejects.add(pid)
            continue
        for symbol, q in json.loads(r["body"]).items():
            q = q or {}
            expected.add((pid, r["polled_at"], symbol, q.get("usd"), q.get("usd_24h_change"),
                          q.get("last_updated_at")))
    got = {tuple(r) for r in snapshot_jobs.snapshot_explode(spark, mid_dir).collect()}
    assert got == {tuple(float(v) if isinstance(v, int) and i in (3, 4) else v for i, v in enumerate(e))
                   for e in expected}
    assert {r.poll_id for r in snapshot_jobs.snapshot_rejects(spark, mid_dir).collect()} == rejects


def test_produce_ticks_messages(spark, mid_dir, polls):
    tracked = {r["symbol"] for r in _table("tracked_symbols") if r["tracked"]}
    got = snapshot_jobs.produce_ticks(spark, mid_dir).collect()
    assert len({(r.poll_id, r.key) for r in got}) == len(got)
    for r in got:
        assert r.key in tracked
        doc = json.loads(r.value)
        assert sorted(doc) == sorted(["event_id", "symbol", "price_usd", "change_24h_pct",
                                      "source_updated_at", "ingested_at"])
        assert doc["event_id"] == r.event_id and doc["symbol"] == r.key
        q = json.loads(polls[r.poll_id]["body"])[r.key] or {}
        assert doc["price_usd"] == q.get("usd") and doc["source_updated_at"] == q.get("last_updated_at")
        polled = polls[r.poll_id]["polled_at"]
        assert doc["ingested_at"] == polled.isoformat() + "+00:00"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bronze_loads(spark, folder):
    mid_dir = f"{data_root()}/{folder}"
    events = events_of(_table("tick_log", folder))
    best = first_per_key(events, lambda e: (e["ingested_at"], e["partition"], e["offset"]))
    first = {r.event_id: r for r in log_jobs.bronze_first_load(spark, mid_dir).collect()}
    assert set(first) == set(best)
    for k, r in first.items():
        e = best[k]
        assert (r.symbol, r.price_usd, r.ingested_at, r.raw_payload, r.dt) == (
            e["symbol"], e["price_usd"], e["ingested_at"], e["raw_payload"], e["dt"])
        assert r.loaded_at == dt.datetime(2026, 3, 30)
    stored = {r["event_id"] for r in _table("bronze_raw", folder)}
    merged = {r.event_id for r in log_jobs.merge_bronze(spark, mid_dir).collect()}
    assert merged == set(best) - stored


def test_archive_round_trip(spark, mid_dir):
    expected = []
    for r in _table("tick_log"):
        v = r["value"]
        if v is None:
            continue
        try:
            line = v.decode("utf-8")
        except UnicodeDecodeError:
            continue
        slot = slot_of(r["timestamp"])
        expected.append((slot.date(), "batch_" + slot.strftime("%Y%m%dT%H%M%S"), line))
    got = [tuple(r) for r in log_jobs.archive_ndjson(spark, mid_dir).collect()]
    assert sorted(got) == sorted(expected)


def test_archive_replay(spark, mid_dir):
    lines = _table("tick_archive")
    events = []
    for r in lines:
        reason, e = judge(r["line"].encode())
        if reason is None:
            events.append(dict(e, adt=r["dt"], batch=r["batch"], line=r["line"]))
    best = first_per_key(events, lambda e: (e["ingested_at"], e["adt"], e["batch"], e["line"]))
    stored = {r["event_id"] for r in _table("bronze_raw")}
    got = {r.event_id: r for r in log_jobs.archive_replay(spark, mid_dir).collect()}
    assert set(got) == set(best) - stored
    for k, r in got.items():
        assert (r.raw_payload, r.dt, r.loaded_at) == (best[k]["line"], best[k]["dt"], dt.datetime(2026, 3, 30))


def test_minute_sample_and_latest_winners(spark, mid_dir):
    from quoteflow.operators.decode import project_log
    from quoteflow.schemas import LOG_SCHEMA
    from quoteflow.streaming.latest import key_winners, latest_of
    from quoteflow.streaming.minute_sample import minute_sample

    events = events_of(_table("tick_log"))
    def order(e):
        return (e["ingested_at"], e["partition"], e["offset"])

    firsts = {}
    for e in events:
        k = (e["symbol"], e["ingested_at"].replace(second=0, microsecond=0))
        if k not in firsts or order(e) < order(firsts[k]):
            firsts[k] = e
    log = project_log(spark.read.schema(LOG_SCHEMA).parquet(f"{mid_dir}/tick_log.parquet"))
    got = {(r.symbol, r.minute_start): r.event_id for r in minute_sample(log).collect()}
    assert got == {k: e["event_id"] for k, e in firsts.items()}

    winners = first_per_key(events, order)
    latest = {}
    for e in winners.values():
        if e["price_usd"] is None:
            continue
        s = e["symbol"]
        if s not in latest or (e["ingested_at"], e["event_id"]) > (latest[s]["ingested_at"], latest[s]["event_id"]):
            latest[s] = e
    got = {r.symbol: (r.price_usd, r.ingested_at) for r in
           latest_of(key_winners(log)).collect()}
    assert got == {s: (e["price_usd"], e["ingested_at"]) for s, e in latest.items()}
