"""Named jobs over the message log: judging, typing, de-duplicating, loading Bronze,
per-run accounting, archiving, replay, repair and consumer positions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import runs
from quoteflow.operators.decode import project_log, quarantine_log
from quoteflow.operators.dedup import dedup_events
from quoteflow.plans import jobs
from quoteflow.plans.catalog import messages, table, table_path
from quoteflow.session import scratch_path
from quoteflow.sources import log as logsrc
from quoteflow.sources.archive import read_archive
from quoteflow.sources.tables import bronze_table, read_bronze

# Load time stamped on Bronze rows unless one is given.
LOAD_CLOCK = "2026-03-30 00:00:00"
DEFAULT_GROUP = "tick-loader"


def quarantine_messages(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Store every log record that cannot become a price event, with the reason, in a new folder."""
    rows = quarantine_log(messages(spark, data_dir))
    path = quarantine_path or scratch_path(spark, "quarantine")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def bronze_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of the log typed into Bronze columns, with its log position."""
    return project_log(messages(spark, data_dir))


DEDUP_COLUMNS = ["event_id", "symbol", "price_usd", "change_24h_pct", "source_updated_at",
                 "ingested_at", "partition", "offset"]


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One event per key from the whole log, the earliest reading winning."""
    return dedup_events(project_log(messages(spark, data_dir))).select(*DEDUP_COLUMNS)


def merge_bronze(spark: SparkSession, data_dir: str, now: str | _dt.datetime = LOAD_CLOCK,
                 bronze_path: str | None = None) -> DataFrame:
    """Load the whole log as one batch into the existing Bronze, inserting absent keys.

    Returns the inserted rows; the counts are on the job's report.
    """
    target = bronze_path or scratch_path(spark, "bronze")
    jobs.load_bronze(spark, messages(spark, data_dir), target, now,
                     existing=table(spark, data_dir, "bronze_raw"),
                     quarantine_path=scratch_path(spark, "quarantine"))
    return read_bronze(spark, target)


def bronze_first_load(spark: SparkSession, data_dir: str, now: str | _dt.datetime = LOAD_CLOCK,
                      bronze_path: str | None = None) -> DataFrame:
    """Build Bronze from scratch out of the whole log, one row per key."""
    target = bronze_path or scratch_path(spark, "bronze")
    jobs.load_bronze(spark, messages(spark, data_dir), target, now,
                     quarantine_path=scratch_path(spark, "quarantine"))
    return read_bronze(spark, target)


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumed, quarantined, offered, inserted and duplicate counts per 5-minute run."""
    return runs.batch_counts(messages(spark, data_dir))


def archive_ndjson(spark: SparkSession, data_dir: str, archive_path: str | None = None
                   ) -> DataFrame:
    """Archive every run's raw messages as NDJSON folders and read the archive back."""
    target = archive_path or scratch_path(spark, "archive")
    jobs.archive_batch(table(spark, data_dir, "tick_log"), target)
    return read_archive(spark, target)


def archive_replay(spark: SparkSession, data_dir: str, start: str | _dt.date | None = None,
                   end: str | _dt.date | None = None, now: str | _dt.datetime = LOAD_CLOCK,
                   bronze_path: str | None = None) -> DataFrame:
    """Reload Bronze from the archive rows of a date range, inserting absent keys only."""
    lines = table(spark, data_dir, "tick_archive")
    if start is not None:
        lines = lines.where(F.col("dt") >= F.lit(str(start)).cast("date"))
    if end is not None:
        lines = lines.where(F.col("dt") <= F.lit(str(end)).cast("date"))
    target = bronze_path or scratch_path(spark, "bronze")
    jobs.replay_archive(spark, lines, target, now, existing=table(spark, data_dir, "bronze_raw"),
                        quarantine_path=scratch_path(spark, "quarantine"))
    return read_bronze(spark, target)


def bronze_dedup(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Bronze with one row per key (the row stored first).

    The table at ``out_path`` starts from the stored Bronze; its readers and later loads then
    see the repaired rows.
    """
    target = out_path or scratch_path(spark, "bronze-repaired")
    bronze_table(spark, target).create([table_path(data_dir, "bronze_raw")])
    return jobs.repair_bronze(spark, target)


BRONZE_DEDUP_SQL = """
SELECT event_id, symbol, price_usd, change_24h_pct, source_updated_at, ingested_at, raw_payload,
       loaded_at, dt FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY loaded_at, ingested_at, raw_payload NULLS LAST) AS rn
  FROM bronze_raw) t
WHERE rn = 1
"""


def log_drain(spark: SparkSession, data_dir: str, consumer_group: str = DEFAULT_GROUP
              ) -> DataFrame:
    """Every record the consumer group has not read yet, from its committed positions."""
    return logsrc.drain(table(spark, data_dir, "tick_log"), table(spark, data_dir, "offset_commits"),
                        consumer_group)


LOG_DRAIN_SQL = """
WITH c AS (
  SELECT "partition", next_offset, row_number() OVER (PARTITION BY "partition"
         ORDER BY committed_at DESC, commit_id DESC) AS rn
  FROM offset_commits WHERE consumer_group = 'tick-loader')
SELECT l."partition", l."offset", l."timestamp", l."key", l."value"
FROM tick_log l LEFT JOIN c ON c."partition" = l."partition" AND c.rn = 1
WHERE l."offset" >= coalesce(c.next_offset, 0)
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed position, log end and backlog per consumer group and partition."""
    return logsrc.consumer_lag(table(spark, data_dir, "tick_log"),
                               table(spark, data_dir, "offset_commits"))


CONSUMER_LAG_SQL = """
WITH c AS (
  SELECT consumer_group, "partition", next_offset, committed_at,
         row_number() OVER (PARTITION BY consumer_group, "partition"
                            ORDER BY committed_at DESC, commit_id DESC) AS rn
  FROM offset_commits),
e AS (SELECT "partition", max("offset") + 1 AS end_offset FROM tick_log GROUP BY "partition")
SELECT c.consumer_group, c."partition", c.next_offset, c.committed_at,
       coalesce(e.end_offset, 0) AS end_offset, coalesce(e.end_offset, 0) - c.next_offset AS lag
FROM c LEFT JOIN e ON e."partition" = c."partition"
WHERE c.rn = 1
"""
