"""Plain-Python statements of the message rules, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{6})?\+00:00$")
EPOCH = dt.datetime(1970, 1, 1)


def _no_constants(name):
    raise ValueError(name)


def _number(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def judge(value: bytes | None):
    """(reason, event dict or None) for one log value."""
    if value is None:
        return "not_json", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_json", None
    try:
        doc = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_json", None
    if any(doc.get(f) is None for f in ("event_id", "symbol", "ingested_at")):
        return "missing_field", None
    ia = doc["ingested_at"]
    if not (isinstance(doc["event_id"], str) and isinstance(doc["symbol"], str)
            and isinstance(ia, str) and ISO.match(ia)):
        return "bad_type", None
    try:
        ingested = dt.datetime.fromisoformat(ia[:-6])
    except ValueError:
        return "bad_type", None
    for f in ("price_usd", "change_24h_pct"):
        if doc.get(f) is not None and not _number(doc[f]):
            return "bad_type", None
    epoch = doc.get("source_updated_at")
    if epoch is not None and not (isinstance(epoch, int) and not isinstance(epoch, bool)):
        return "bad_type", None
    return None, {
        "event_id": doc["event_id"], "symbol": doc["symbol"],
        "price_usd": None if doc.get("price_usd") is None else float(doc["price_usd"]),
        "change_24h_pct": None if doc.get("change_24h_pct") is None else float(doc["change_24h_pct"]),
        "source_updated_at": EPOCH + dt.timedelta(seconds=epoch) if epoch else None,
        "ingested_at": ingested, "raw_payload": text, "dt": ingested.date(),
    }


def events_of(log_rows):
    """Judged events with their log position, from (partition, offset, timestamp, key, value) rows."""
    out = []
    for r in log_rows:
        reason, ev = judge(r["value"])
        if reason is None:
            ev = dict(ev, partition=r["partition"], offset=r["offset"], timestamp=r["timestamp"])
            out.append(ev)
    return out


def first_per_key(events, order):
    best = {}
    for e in events:
        k = e["event_id"]
        if k not in best or order(e) < order(best[k]):
            best[k] = e
    return best


def slot_of(ts: dt.datetime, minutes: int = 5) -> dt.datetime:
    return ts.replace(minute=ts.minute - ts.minute % minutes, second=0, microsecond=0)


def sequential_loader(log_rows, minutes: int = 5, lookback=dt.timedelta(hours=1)):
    """Run the scheduled loader one run at a time, as a scheduler would.

    Returns (bronze by key, silver by key, [(run_at, nulls, non_positive, total)]).
    """
    step = dt.timedelta(minutes=minutes)
    by_slot = {}
    for r in log_rows:
        by_slot.setdefault(slot_of(r["timestamp"], minutes), []).append(r)
    if not by_slot:
        return {}, {}, []
    bronze, silver, gates = {}, {}, []
    slot, last = min(by_slot), max(by_slot)
    while slot <= last:
        run_at = slot + step
        run_events = events_of(by_slot.get(slot, []))
        best = first_per_key(run_events, lambda e: (e["ingested_at"], e["partition"], e["offset"]))
        for k, e in best.items():
            if k not in bronze:
                bronze[k] = dict(e, loaded_at=run_at)
        cutoff = run_at - lookback
        for k, b in bronze.items():
            if (b["price_usd"] is not None and k not in silver and b["ingested_at"] >= cutoff):
                silver[k] = b
        nulls = sum(1 for b in bronze.values() if b["price_usd"] is None and b["ingested_at"] >= cutoff)
        recent = [s for s in silver.values() if s["ingested_at"] >= cutoff]
        non_pos = sum(1 for s in recent if s["price_usd"] <= 0)
        gates.append((run_at, nulls, non_pos, nulls + len(recent)))
        slot += step
    return bronze, silver, gates
