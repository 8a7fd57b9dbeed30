"""One reading per symbol and UTC minute over the log stream: the first of each minute.

The first of some rows and the first of others give the first of all.  So every micro-batch
stores its own first reading per minute, and reading the sample picks the first of those.  The
stream keeps no state that would grow with the minutes seen or would have to expire, and a
reading still corrects its minute however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.keys import slot_start
from quoteflow.operators.decode import events_of, judge_log
from quoteflow.sources.tables import dealt, read_table
from quoteflow.streaming.state import write_batch

SAMPLE_COLUMNS = ["event_id", "price_usd", "change_24h_pct", "ingested_at"]
STORED_SCHEMA = ("symbol string, minute_start timestamp_ntz, event_id string, price_usd double, change_24h_pct double, "
                 "ingested_at timestamp_ntz, partition int, offset long")


def first_readings(events: DataFrame) -> DataFrame:
    """First reading per exact symbol and minute, earliest by ingested_at, partition, offset,
    with its place in the log.  Takes events or the first readings of some of them."""
    order = ["ingested_at", "partition", "offset"]
    minute = slot_start(F.col("ingested_at"), 1).alias("minute_start")
    return (events.groupBy("symbol", minute)
            .agg(F.min_by(F.struct(*SAMPLE_COLUMNS, "partition", "offset"), F.struct(*order)).alias("first"))
            .select("symbol", "minute_start", "first.*"))


def minute_sample(events: DataFrame) -> DataFrame:
    """First reading per exact symbol and minute, of batch and streaming events alike."""
    return first_readings(events).select("symbol", "minute_start", *SAMPLE_COLUMNS)


def run_minute_sample(spark: SparkSession, log_stream: DataFrame, root: str) -> DataFrame:
    """Drain the log stream into the per-minute sample under ``root`` and return its current rows."""
    path = f"{root}/first_readings"
    query = (log_stream.writeStream
             .foreachBatch(lambda log, batch_id: write_batch(
                 first_readings(events_of(judge_log(dealt(log)))), path, batch_id))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    stored = spark.createDataFrame([], STORED_SCHEMA).schema
    return minute_sample(read_table(spark, path, stored))
