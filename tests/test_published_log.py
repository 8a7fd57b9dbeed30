"""The written log: positions, reading it back, and the way from snapshots to latest prices."""

import datetime as dt
import json

from quoteflow.plans import snapshot_jobs
from quoteflow.sources.log import publish_to_files, read_log, stream_log
from quoteflow.sources.tables import read_bronze, read_silver

START = dt.datetime(2026, 3, 9, 23, 58, 30)


def _messages(spark, first_poll, polls):
    rows = [(p, START + dt.timedelta(seconds=30 * p), key, f"{key} {p}")
            for p in range(first_poll, first_poll + polls) for key in ("a", "b", "c", "d", "e")]
    return spark.createDataFrame(rows, "poll_id long, timestamp timestamp_ntz, key string, value string")


def test_offsets_continue_without_gaps_in_order_of_time(spark, scratch):
    publish_to_files(_messages(spark, 0, 7), f"{scratch}/log")
    publish_to_files(_messages(spark, 7, 5), f"{scratch}/log")
    places = {}
    for row in read_log(spark, f"{scratch}/log").orderBy("partition", "offset").collect():
        places.setdefault(row["partition"], []).append(row)
    assert sum(map(len, places.values())) == 60
    for rows in places.values():
        assert [r["offset"] for r in rows] == list(range(len(rows)))
        assert [r["timestamp"] for r in rows] == sorted(r["timestamp"] for r in rows)
    assert len({(r["key"].decode(), p) for p, rows in places.items() for r in rows}) == 5


def _expected_latest(spark, folder):
    """The last stored and priced minute of each tracked symbol, in plain Python."""
    tracked = {r["symbol"] for r in spark.read.parquet(f"{folder}/tracked_symbols.parquet").collect() if r["tracked"]}
    polls = {r["poll_id"]: r for r in spark.read.parquet(f"{folder}/quote_snapshots.parquet").collect()}
    first = {}
    for poll in sorted(polls.values(), key=lambda r: (r["polled_at"], r["poll_id"])):
        try:
            quotes = json.loads(poll["body"])
        except (TypeError, ValueError):
            continue
        for symbol in tracked & set(quotes if isinstance(quotes, dict) else ()):
            first.setdefault((symbol, poll["polled_at"].replace(second=0, microsecond=0)),
                             (poll["polled_at"], quotes[symbol] or {}))
    latest = {}
    for (symbol, _), (at, quote) in first.items():
        if quote.get("usd") is not None and at >= latest.get(symbol, (at,))[0]:
            latest[symbol] = (at, quote["usd"], quote.get("usd_24h_change"))
    return latest


def test_snapshots_reach_the_latest_price_view_once(spark, small_dir, scratch):
    root = f"{scratch}/path"
    got = {r["symbol"]: (r["ingested_at"], r["price_usd"], r["change_24h_pct"])
           for r in snapshot_jobs.snapshots_to_latest(spark, small_dir, root).collect()}
    assert got and got == _expected_latest(spark, small_dir)
    sizes = read_bronze(spark, f"{root}/bronze").count(), read_silver(spark, f"{root}/silver").count()
    snapshot_jobs.snapshots_to_latest(spark, small_dir, root)
    assert sizes == (read_bronze(spark, f"{root}/bronze").count(), read_silver(spark, f"{root}/silver").count())
