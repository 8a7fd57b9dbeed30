"""Insert-only merges: rows whose key the target lacks.

Plain Parquet has no ``MERGE``, so a merge is an anti-join on ``event_id`` followed
by an append.  The target is first reduced to the source's keys.  Where the planner
finds the source small, as in a scheduled run, it sends those keys to the target's
scan, which is then never shuffled.  Otherwise both sides shuffle on the key, which
stays balanced because keys are hashes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.timefmt import as_naive, ntz_literal
from quoteflow.operators.dedup import first_per_key, nulls_last
from quoteflow.schemas import BRONZE_COLUMNS, SILVER_COLUMNS

DEFAULT_LOOKBACK = _dt.timedelta(hours=1)


def rows_missing_from(source: DataFrame, target: DataFrame, key: str = "event_id",
                      same_date: bool = False) -> DataFrame:
    """Source rows whose key occurs nowhere in the target.

    ``same_date=True`` also matches on ``dt``, which lets a ``dt``-partitioned target
    prune to the source's dates; it is exact only when every key always lands on one
    date (true for keys built from symbol and poll minute).
    """
    on = [key, "dt"] if same_date else [key]
    present = target.select(*on).join(source.select(*on), on, "left_semi")
    return source.join(present, on, "left_anti")


def union_batches(*batches: DataFrame) -> DataFrame:
    """One merge source from several drained batches, duplicates kept (matched by name)."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out


def bronze_rows(events: DataFrame, loaded_at: _dt.datetime | str) -> DataFrame:
    """Typed events as Bronze rows stamped with the load time."""
    return (events.withColumn("loaded_at", ntz_literal(loaded_at))
            .withColumn("dt", F.col("ingested_at").cast("date"))
            .select(*BRONZE_COLUMNS))


def lookback_window(df: DataFrame, now: _dt.datetime | str | None,
                    lookback: _dt.timedelta | None = DEFAULT_LOOKBACK) -> DataFrame:
    """Rows with ``ingested_at >= now - lookback`` (inclusive, no upper bound).

    The bound is a literal, so it reaches the Parquet scan; the matching ``dt`` bound
    prunes date partitions.  ``lookback=None`` keeps every row.
    """
    if lookback is None or now is None:
        return df
    cutoff = as_naive(now) - lookback
    return df.where((F.col("ingested_at") >= ntz_literal(cutoff))
                    & (F.col("dt") >= F.lit(cutoff.date().isoformat()).cast("date")))


def silver_candidates(bronze: DataFrame, now: _dt.datetime | str | None,
                      lookback: _dt.timedelta | None = DEFAULT_LOOKBACK) -> DataFrame:
    """Bronze rows fit for Silver: inside the lookback, priced, one per ``event_id``
    (smallest ``ingested_at``, then ``loaded_at``, then payload text, a missing payload
    last)."""
    recent = lookback_window(bronze, now, lookback).where(
        F.col("event_id").isNotNull() & F.col("symbol").isNotNull()
        & F.col("ingested_at").isNotNull() & F.col("price_usd").isNotNull())
    return first_per_key(recent, ["event_id"],
                         [F.col("ingested_at"), F.col("loaded_at"), *nulls_last("raw_payload")],
                         columns=SILVER_COLUMNS)


def silver_inserts(bronze: DataFrame, silver: DataFrame, now: _dt.datetime | str | None,
                   lookback: _dt.timedelta | None = DEFAULT_LOOKBACK) -> DataFrame:
    """Rows a Silver merge inserts: candidates whose ``event_id`` Silver lacks."""
    return rows_missing_from(silver_candidates(bronze, now, lookback), silver)
