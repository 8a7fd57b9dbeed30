"""Versioned tables: overlapping writers, repairs, and what is derived from new versions only.

All rows and messages are made up for the tests.
"""

import datetime as dt
import json
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from quoteflow.operators.analytics import latest_prices
from quoteflow.plans import jobs
from quoteflow.schemas import COMMIT_SCHEMA, LOG_SCHEMA, SILVER_SCHEMA
from quoteflow.sources.tables import SILVER_ORDER, bronze_table, silver_table
from quoteflow.sources.versions import Version

NOW = "2026-03-03 00:00:00"


def _rows(spark, keys, day=2, symbol="quellium", price=1.0):
    return spark.createDataFrame([(f"k{k}", symbol, price, None, None, dt.datetime(2026, 3, day, k // 60 % 24, k % 60),
                                   dt.date(2026, 3, day)) for k in keys], SILVER_SCHEMA)


def _log(spark, keys, first=0):
    at = dt.datetime(2026, 3, 2, 10, 1)
    return spark.createDataFrame([(0, first + i, at + dt.timedelta(seconds=i), None, b"junk" if k is None else json.dumps(
        {"event_id": f"k{k}", "symbol": "s", "price_usd": 1.0, "ingested_at": "2026-03-02T10:00:00+00:00"}).encode())
        for i, k in enumerate(keys)], LOG_SCHEMA)


def _keys(df):
    return Counter(r["event_id"] for r in df.select("event_id").collect())


def test_loads_at_once_store_every_key_once(spark, scratch):
    path = f"{scratch}/bronze"
    batches = [_log(spark, range(n, n + 30)) for n in (0, 10, 20)]
    seen = bronze_table(spark, path).create()  # no load sees what another writes
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda batch: jobs.load_bronze(spark, batch, path, NOW, base=seen), batches))
    bronze = bronze_table(spark, path)
    assert _keys(bronze.read()) == Counter(f"k{k}" for k in range(50))
    # The last load may find nothing left to add.
    assert bronze.current().number in (3, 4) and not bronze.publish(Version(3))


def test_versions_start_from_stored_rows_and_replace_days(spark, scratch):
    stored = f"{scratch}/stored.parquet"
    _rows(spark, [1, 1, 2]).union(_rows(spark, [3, 3], day=3)).write.parquet(stored)
    table = silver_table(spark, f"{scratch}/silver")
    first = table.create([stored])
    table.append(_rows(spark, [4], day=3), SILVER_ORDER)
    table.replace(lambda rows: rows.where("dt = DATE'2026-03-03'").distinct(), SILVER_ORDER, ["2026-03-03"])
    assert _keys(table.read()) == {"k1": 2, "k2": 1, "k3": 1, "k4": 1}
    jobs.repair_silver(spark, table.path)
    assert jobs.load_silver(spark, spark.createDataFrame([], bronze_table(spark, "x").schema), table.path, NOW).inserted == 0
    assert _keys(silver_table(spark, table.path).read()) == {"k1": 1, "k2": 1, "k3": 1, "k4": 1}
    assert _keys(table.read(first)) == {"k1": 2, "k2": 1, "k3": 2}


@pytest.fixture()
def lake(spark, scratch):
    """A folder with a short log, no commits and empty tables."""
    _log(spark, [1, 2, None]).write.parquet(f"{scratch}/lake/tick_log.parquet")
    spark.createDataFrame([], COMMIT_SCHEMA).write.parquet(f"{scratch}/lake/offset_commits.parquet")
    spark.createDataFrame([], bronze_table(spark, "x").schema).write.parquet(f"{scratch}/lake/bronze_raw.parquet")
    _rows(spark, []).write.parquet(f"{scratch}/lake/silver_prices.parquet")
    return f"{scratch}/lake"
