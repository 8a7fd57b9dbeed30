"""Load, repair, archive and replay jobs over Parquet tables.

Every job keeps values in columns (nothing is pasted into SQL text) and reads its
clock from a ``now`` parameter.  Inserts go straight from the anti-join that finds
them into new files, which a new version of the table then makes visible at once, so a
task re-run after a lost executor sees the same target and readers see whole loads.
The report reads the inserted rows from those files.  Loads may overlap: see
:mod:`quoteflow.sources.versions`.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators.decode import events_of, judge_log, judge_parsed, judge_text, quarantine_of, text_once
from quoteflow.operators.dedup import dedup_bronze, dedup_events, dedup_silver, first_per_key
from quoteflow.operators.merge import (DEFAULT_LOOKBACK, bronze_rows, lookback_window,
                                       rows_missing_from, silver_candidates)
from quoteflow.operators.quality import silver_quarantine
from quoteflow.schemas import BRONZE_SCHEMA, EVENT_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from quoteflow.session import scratch_path
from quoteflow.sources.archive import archive_lines, write_archive
from quoteflow.sources.tables import (BRONZE_ORDER, SILVER_ORDER, bronze_table, create_table_if_absent,
                                      silver_table)
from quoteflow.sources.versions import Version, VersionedTable


class InvalidRows(ValueError):
    """Raised in strict mode, before anything is written, when a batch holds rows that
    cannot be loaded."""


@dataclass
class LoadReport:
    """Counts of one load, and the rows it inserted, read from their files."""
    consumed: int
    quarantined: int
    offered: int
    inserted: int
    rows: DataFrame | None = None
    quarantine: DataFrame | None = None


def _pin(df: DataFrame) -> DataFrame:
    """Materialize rows as a staging Parquet table in the shared checkpoint folder."""
    spark = df.sparkSession
    path = scratch_path(spark, "staged")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _insert(table: VersionedTable, rows: DataFrame, order: tuple[str, ...], existing: DataFrame | None,
            same_date: bool = False, base: Version | None = None) -> tuple[int, DataFrame]:
    """Add the rows whose key neither the table nor ``existing`` has; returns their number and them."""
    base = base or table.create()
    stored = table.read(base).select("event_id", "dt")
    if existing is not None:
        stored = stored.union(existing.select("event_id", "dt"))
    added = table.insert(rows, partial(rows_missing_from, same_date=same_date), order, base, stored)
    return added.count(), added


def load_bronze(spark: SparkSession, batch: DataFrame, bronze_path: str,
                now: _dt.datetime | str, existing: DataFrame | None = None,
                quarantine_path: str | None = None, dedupe_source: bool = True,
                same_date: bool = False, on_invalid: str = "quarantine",
                keep_rows: bool = True, base: Version | None = None) -> LoadReport:
    """Load one drained batch of log records into Bronze, inserting only absent keys.

    Records that are not events are set aside with a reason (and appended to
    ``quarantine_path`` when given).  With ``dedupe_source`` the batch first keeps one
    event per key, the earliest by ``ingested_at``, partition and offset.  ``existing``
    is Bronze content kept elsewhere; its keys count as present, like those at
    ``bronze_path``, so a second run on the same path inserts nothing.  ``base`` is the version
    of Bronze that the load has seen, by default the current one.  ``keep_rows`` puts the
    inserted rows on the report.
    """
    create_table_if_absent(spark, bronze_path, BRONZE_SCHEMA)
    judged = text_once(judge_log(batch)).drop("key", "timestamp").persist(StorageLevel.MEMORY_AND_DISK)
    counts = judged.agg(F.count("*").alias("consumed"),
                        F.count_if(F.col("reason").isNotNull()).alias("quarantined")).first()
    if on_invalid == "fail" and counts["quarantined"]:
        judged.unpersist()
        raise InvalidRows(f"{counts['quarantined']} message(s) are not price events")
    quarantine = quarantine_of(judged)
    if quarantine_path:
        quarantine.write.mode("append").parquet(quarantine_path)
    events = events_of(judged)
    source = dedup_events(events, [*EVENT_COLUMNS, "raw_payload"]) if dedupe_source else events
    offered = counts["consumed"] - counts["quarantined"]
    inserted, kept = _insert(bronze_table(spark, bronze_path), bronze_rows(source, now), BRONZE_ORDER, existing,
                             same_date, base)
    judged.unpersist()
    return LoadReport(counts["consumed"], counts["quarantined"], offered, inserted, kept if keep_rows else None,
                      quarantine)


def load_silver(spark: SparkSession, bronze: DataFrame, silver_path: str,
                now: _dt.datetime | str | None, lookback: _dt.timedelta | None = DEFAULT_LOOKBACK,
                existing: DataFrame | None = None, on_invalid: str = "quarantine") -> LoadReport:
    """Merge Bronze's lookback window into Silver: priced rows, one per key, keys Silver
    lacks.  ``lookback=None`` backfills from all of Bronze.  Runs even when the last
    Bronze load was empty.  Rows lacking a value Silver requires stay in Bronze (see
    ``silver_quarantine``); ``on_invalid="fail"`` raises :class:`InvalidRows` instead,
    before any write."""
    create_table_if_absent(spark, silver_path, SILVER_SCHEMA)
    if on_invalid == "fail":
        held = silver_quarantine(lookback_window(bronze, now, lookback)).limit(1).count()
        if held:
            raise InvalidRows("Bronze rows in the lookback lack a value Silver requires")
    inserted, kept = _insert(silver_table(spark, silver_path), silver_candidates(bronze, now, lookback), SILVER_ORDER,
                             existing)
    return LoadReport(inserted, 0, inserted, inserted, kept)


def repair_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Keep one row per key in Bronze, the one stored first; readers and later loads then use these."""
    table = bronze_table(spark, bronze_path)
    return table.read(table.replace(dedup_bronze, BRONZE_ORDER))


def repair_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Keep exactly one row per key in Silver."""
    table = silver_table(spark, silver_path)
    return table.read(table.replace(dedup_silver, SILVER_ORDER))


REBUILT_EXTRA = ["volume_24h_usd", "market_cap_usd"]


def rebuilt_silver(bronze: DataFrame) -> DataFrame:
    """Silver re-derived from Bronze's raw payloads alone, with fields added to events
    later.  Payloads that are not events, or lack a price, are left out.

    Rows with a parsed ``payload`` (see ``upkeep.ParsedPayloads``) are not parsed again."""
    if "payload" in bronze.columns:
        judged = judge_parsed(bronze.select("raw_payload", "loaded_at", "payload"), "payload", tuple(REBUILT_EXTRA))
    else:
        judged = judge_text(bronze.select("raw_payload", "loaded_at"), "raw_payload", tuple(REBUILT_EXTRA))
    events = (judged.where(F.col("reason").isNull() & F.col("price_usd").isNotNull())
              .withColumn("dt", F.col("ingested_at").cast("date")))
    return first_per_key(events, ["event_id"], ["ingested_at", "loaded_at", "raw_payload"],
                         columns=SILVER_COLUMNS + REBUILT_EXTRA)


def rebuild_silver(spark: SparkSession, bronze: DataFrame, silver_path: str) -> DataFrame:
    """Put the rows rebuilt from Bronze's payloads in place of Silver's, with the fields added later."""
    rebuilt = rebuilt_silver(bronze)
    table = VersionedTable(spark, silver_path, rebuilt.schema)
    return table.read(table.replace(lambda _: rebuilt, SILVER_ORDER))


def archive_batch(batch: DataFrame, archive_path: str | None, slot_minutes: int = 5) -> str:
    """Archive a drained batch's raw messages per run slot; ``"skipped"`` without a location."""
    return write_archive(archive_lines(batch, slot_minutes), archive_path)


def replay_archive(spark: SparkSession, lines: DataFrame, bronze_path: str,
                   now: _dt.datetime | str, existing: DataFrame | None = None,
                   quarantine_path: str | None = None) -> LoadReport:
    """Reload Bronze from archive lines ``(dt, batch, line)``, inserting absent keys only.

    Lines are judged like log messages.  Events keep one per key: smallest
    ``ingested_at``, then archive date, run label and line text.  ``raw_payload`` is the
    line and ``dt`` the date of ``ingested_at``.
    """
    create_table_if_absent(spark, bronze_path, BRONZE_SCHEMA)
    judged = judge_text(lines.withColumnRenamed("dt", "archive_dt"), "line").persist(
        StorageLevel.MEMORY_AND_DISK)
    counts = judged.agg(F.count("*").alias("consumed"),
                        F.count_if(F.col("reason").isNotNull()).alias("quarantined")).first()
    quarantine = judged.where(F.col("reason").isNotNull()).select(
        F.col("archive_dt").alias("dt"), "batch", "line", "reason")
    if quarantine_path:
        quarantine.write.mode("append").parquet(quarantine_path)
    events = judged.where(F.col("reason").isNull()).withColumn("raw_payload", F.col("line"))
    first = first_per_key(events, ["event_id"], ["ingested_at", "archive_dt", "batch", "line"],
                          columns=["event_id", "symbol", "price_usd", "change_24h_pct",
                                   "source_updated_at", "ingested_at", "raw_payload"])
    offered = counts["consumed"] - counts["quarantined"]
    inserted, kept = _insert(bronze_table(spark, bronze_path), bronze_rows(first, now), BRONZE_ORDER, existing)
    judged.unpersist()
    return LoadReport(counts["consumed"], counts["quarantined"], offered, inserted, kept,
                      quarantine)
