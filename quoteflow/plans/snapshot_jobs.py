"""Named jobs over landed quote snapshots: scan, reject, shape and publish."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quoteflow.operators import produce
from quoteflow.plans.catalog import table
from quoteflow.plans.reads import LATEST_VIEW, publish_latest_view
from quoteflow.session import scratch_path
from quoteflow.sources import log as logsrc
from quoteflow.sources import snapshots as snap
from quoteflow.streaming.loader import ScheduledLoader


def snapshot_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per poll and symbol entry, typed by the fixed quote schema."""
    return snap.snapshot_quotes(snap.distinct_polls(table(spark, data_dir, "quote_snapshots")))


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls whose body is not one JSON object."""
    return snap.snapshot_rejects(snap.distinct_polls(table(spark, data_dir, "quote_snapshots")))


def build_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol quote of every poll as a typed, keyed price event."""
    return produce.build_events(snapshot_explode(spark, data_dir))


BUILD_EVENTS_SQL = """
WITH polls AS (SELECT DISTINCT ON (poll_id) poll_id, polled_at, body FROM quote_snapshots),
ok AS (SELECT * FROM polls WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
e AS (SELECT poll_id, polled_at, unnest(json_keys(body)) AS symbol, body FROM ok)
SELECT poll_id,
       substr(sha256(symbol || ':' || strftime(polled_at, '%Y-%m-%dT%H:%M')), 1, 24) AS event_id,
       symbol,
       CAST(json_extract(body, '$."' || symbol || '".usd') AS DOUBLE) AS price_usd,
       CAST(json_extract(body, '$."' || symbol || '".usd_24h_change') AS DOUBLE) AS change_24h_pct,
       CAST(json_extract(body, '$."' || symbol || '".last_updated_at') AS BIGINT) AS source_updated_at,
       CASE WHEN microsecond(polled_at) % 1000000 = 0
            THEN strftime(polled_at, '%Y-%m-%dT%H:%M:%S') || '+00:00'
            ELSE strftime(polled_at, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' END AS ingested_at
FROM e
"""


def produce_ticks(spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None,
                  log_path: str | None = None) -> DataFrame:
    """Keyed price-event messages, one per configured symbol per poll, appended to a log.

    Returns the messages published: ``poll_id``, ``key``, ``event_id`` and JSON ``value``.
    """
    events = build_events(spark, data_dir)
    messages = produce.event_messages(
        produce.keep_symbols(events, table(spark, data_dir, "tracked_symbols"), symbols))
    target = log_path or scratch_path(spark, "log")
    logsrc.publish_to_files(messages, target)
    return messages.drop("timestamp")


def snapshots_to_latest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Landed snapshots to the latest-price view, through the log and the scheduled loader.

    The view is defined over the still empty Silver table and follows the loader's appends.
    Running the path again under the same ``root`` publishes the messages once more and adds
    no Bronze or Silver rows.
    """
    root = root or scratch_path(spark, "snapshots-to-latest")
    produce_ticks(spark, data_dir, log_path=f"{root}/log")
    loader = ScheduledLoader(spark, root)
    publish_latest_view(spark, f"parquet.`{loader.silver_path}`")
    loader.run_available(logsrc.stream_log(spark, f"{root}/log"), f"{root}/_checkpoint")
    return spark.table(LATEST_VIEW)
