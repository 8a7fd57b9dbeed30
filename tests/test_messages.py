import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from brute_force import events_of, first_per_key, judge
from conftest import data_root

from quoteflow.operators.decode import project_log, quarantine_log
from quoteflow.operators.dedup import dedup_events
from quoteflow.operators.runs import batch_counts
from quoteflow.schemas import LOG_SCHEMA

OK = ('{"event_id": "e1", "symbol": "bitcoin", "price_usd": 65000.5, "change_24h_pct": -1.25, '
      '"source_updated_at": 1786012500, "ingested_at": "2026-08-06T10:35:05.123456+00:00"}')

# Made-up log values, one per rule, for the test only.
EDGE_VALUES = [
    (OK.encode(), None),
    (b'{"event_id": "e2", "symbol": "x", "ingested_at": "2026-08-06T10:36:00+00:00"}', None),
    (b'{"event_id": "e3", "symbol": "x", "price_usd": 0, "source_updated_at": 0, '
     b'"ingested_at": "2026-08-06T10:36:00+00:00", "note": "caf\xc3\xa9"}', None),
    (None, "not_json"),
    (b"\xff\xfe\xc3", "not_json"),
    (b"", "not_json"),
    (b"{oops", "not_json"),
    (b"[]", "not_json"),
    (b"null", "not_json"),
    (b"42", "not_json"),
    (b"<html><body>502 Bad Gateway</body></html>", "not_json"),
    (b'{"event_id": "e4", "symbol": "x", "price_usd": NaN, "ingested_at": "2026-08-06T10:36:00+00:00"}',
     "not_json"),
    (b"{}", "missing_field"),
    (b'{"event_id": "e5", "symbol": null, "ingested_at": "2026-08-06T10:36:00+00:00"}', "missing_field"),
    (b'{"event_id": "e6", "symbol": "x"}', "missing_field"),
    (b'{"event_id": "e7", "symbol": "x", "ingested_at": 17}', "bad_type"),
    (b'{"event_id": "e8", "symbol": "x", "ingested_at": "unknown"}', "bad_type"),
    (b'{"event_id": "e9", "symbol": "x", "price_usd": "5.5", "ingested_at": "2026-08-06T10:36:00+00:00"}',
     "bad_type"),
    (b'{"event_id": "e10", "symbol": "x", "price_usd": true, "ingested_at": "2026-08-06T10:36:00+00:00"}',
     "bad_type"),
    (b'{"event_id": "e11", "symbol": "x", "source_updated_at": 1.5, '
     b'"ingested_at": "2026-08-06T10:36:00+00:00"}', "bad_type"),
    (b'{"event_id": 12, "symbol": "x", "ingested_at": "2026-08-06T10:36:00+00:00"}', "bad_type"),
    (b'{"event_id": "e13", "symbol": "x", "ingested_at": "2026-08-06T10:36:00Z"}', "bad_type"),
]


def _log(spark, values):
    t0 = dt.datetime(2026, 8, 6, 10, 40)
    rows = [(0, i, t0 + dt.timedelta(seconds=i), None, v) for i, (v, _) in enumerate(values)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_edge_values_reasons(spark):
    log = _log(spark, EDGE_VALUES)
    got = {r.offset: r.reason for r in quarantine_log(log).collect()}
    expected = {i: reason for i, (_, reason) in enumerate(EDGE_VALUES) if reason}
    assert got == expected
    for i, (v, reason) in enumerate(EDGE_VALUES):
        assert judge(v)[0] == reason, i


def test_edge_values_projection(spark):
    rows = {r.offset: r for r in project_log(_log(spark, EDGE_VALUES)).collect()}
    assert sorted(rows) == [0, 1, 2]
    assert rows[0].price_usd == 65000.5 and rows[0].source_updated_at == dt.datetime(2026, 8, 6, 10, 35)
    assert rows[0].ingested_at == dt.datetime(2026, 8, 6, 10, 35, 5, 123456)
    assert rows[0].raw_payload == OK and rows[0].dt == dt.date(2026, 8, 6)
    assert rows[1].price_usd is None and rows[1].source_updated_at is None
    assert rows[2].price_usd == 0.0 and rows[2].source_updated_at is None



@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_log_matches_brute_force(spark, folder):
    path = f"{data_root()}/{folder}/tick_log.parquet"
    if not os.path.exists(path):
        pytest.skip(f"no {folder} sample")
    rows = pq.read_table(path).to_pylist()
    log = spark.read.schema(LOG_SCHEMA).parquet(path)
    got_q = {(r.partition, r.offset): r.reason for r in quarantine_log(log).collect()}
    exp_q = {}
    for r in rows:
        reason, _ = judge(r["value"])
        if reason:
            exp_q[(r["partition"], r["offset"])] = reason
    assert got_q == exp_q
    cols = ["event_id", "symbol", "price_usd", "change_24h_pct", "source_updated_at", "ingested_at",
            "raw_payload", "dt"]
    got = {(r.partition, r.offset): tuple(r[c] for c in cols) for r in project_log(log).collect()}
    events = events_of(rows)
    exp = {(e["partition"], e["offset"]): tuple(e[c] for c in cols) for e in events}
    assert got == exp
    best = first_per_key(events, lambda e: (e["ingested_at"], e["partition"], e["offset"]))
    dedup = {r.event_id: (r.partition, r.offset) for r in dedup_events(project_log(log)).collect()}
    assert dedup == {k: (e["partition"], e["offset"]) for k, e in best.items()}


def test_batch_counts_laws(spark):
    path = f"{data_root()}/sf0.01/tick_log.parquet"
    log = spark.read.schema(LOG_SCHEMA).parquet(path)
    counts = batch_counts(log).collect()
    assert all(r.consumed == r.quarantined + r.offered for r in counts)
    assert all(r.duplicates == r.offered - r.inserted for r in counts)
    distinct = project_log(log).select("event_id").distinct().count()
    assert sum(r.inserted for r in counts) == distinct
    assert sum(r.consumed for r in counts) == log.count()
    starts = [r.batch_start for r in counts]
    assert all(s.minute % 5 == 0 and s.second == 0 and s.microsecond == 0 for s in starts)
    assert len(set(starts)) == len(starts)
    # A slot's inserted keys are those not carried by an earlier slot.
    rows = pq.read_table(path).to_pylist()
    first = {}
    for e in events_of(rows):
        ts = e["timestamp"]
        slot = ts.replace(minute=ts.minute - ts.minute % 5, second=0, microsecond=0)
        first[e["event_id"]] = min(first.get(e["event_id"], slot), slot)
    per_slot = {}
    for s in first.values():
        per_slot[s] = per_slot.get(s, 0) + 1
    assert {r.batch_start: r.inserted for r in counts if r.inserted} == per_slot
