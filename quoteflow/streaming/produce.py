"""Publish price-event messages as quote snapshots land.

Landed snapshots are read as a stream with the fixed schema; each micro-batch
shapes its polls into messages for the configured symbols and appends them to the
log in one write, after which Spark commits the read position.  Publishing is at
least once against a broker (a restart re-sends the last uncommitted batch, with
the same content); the file-backed log replaces the batch's own folder instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import produce
from quoteflow.sources import snapshots as snap
from quoteflow.sources.log import ends_by_partition, log_records, publish_to_kafka
from quoteflow.sources.tables import path_exists
from quoteflow.streaming.state import append_changes

MESSAGE_COLUMNS = ["poll_id", "key", "event_id", "value"]


def messages_of(polls: DataFrame, tracked_symbols: DataFrame | None = None,
                symbols: Sequence[str] | None = None) -> DataFrame:
    events = produce.build_events(snap.snapshot_quotes(snap.distinct_polls(polls)))
    return produce.event_messages(produce.keep_symbols(events, tracked_symbols, symbols))


class SnapshotPublisher:
    def __init__(self, spark: SparkSession, log_path: str, tracked_symbols: DataFrame | None = None,
                 symbols: Sequence[str] | None = None, kafka_servers: str | None = None,
                 topic: str | None = None):
        """Messages go to the file-backed log at ``log_path``, and also to a Kafka topic
        when ``kafka_servers`` and ``topic`` are given (needs the Kafka connector)."""
        self.spark = spark
        self.log_path = log_path
        self.tracked_symbols = tracked_symbols
        self.symbols = symbols
        self.kafka_servers = kafka_servers
        self.topic = topic

    def handle(self, polls: DataFrame, batch_id: int) -> None:
        messages = messages_of(polls, self.tracked_symbols, self.symbols)
        ends = {}
        if path_exists(self.spark, self.log_path):
            earlier = self.spark.read.schema("partition int, offset long, batch_id long").parquet(self.log_path)
            ends = ends_by_partition(earlier.where(F.col("batch_id") < batch_id))
        append_changes(log_records(messages, ends), self.log_path, batch_id)
        if self.kafka_servers and self.topic:
            written = self.spark.read.parquet(self.log_path).where(f"batch_id = {int(batch_id)}")
            publish_to_kafka(written, self.kafka_servers, self.topic)

    def run(self, snapshot_stream: DataFrame, checkpoint: str) -> None:
        query = (snapshot_stream.writeStream.foreachBatch(self.handle)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def published(self) -> DataFrame:
        """Distinct messages published so far."""
        log = self.spark.read.schema("poll_id long, key binary, event_id string, value binary").parquet(self.log_path)
        texts = {name: F.col(name).cast("string") for name in ("key", "value")}
        return log.withColumns(texts).select(*MESSAGE_COLUMNS).distinct()
