"""The partitioned message log and its consumer positions.

A log record is ``(partition, offset, timestamp, key, value)``, the columns Spark's
Kafka source yields.  Offline the log is a Parquet dataset with those columns;
against a broker the same readers use the ``kafka`` format (that path needs the
Kafka connector on the classpath).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.functions.keys import slot_start
from quoteflow.schemas import LOG_SCHEMA
from quoteflow.sources.tables import path_exists

#: Partitions of a log that this library writes to files.
LOG_PARTITIONS = 4


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The whole file-backed log as a batch DataFrame."""
    return spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def _stream_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a single Parquet file can back a file stream."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
               ) -> DataFrame:
    """The file-backed log as a stream with the fixed record schema."""
    # A streamed log has a folder per micro-batch; these are no columns of the records.
    reader = spark.readStream.schema(LOG_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_glob(path))


def kafka_log_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                     max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The same record columns read from a Kafka topic, from the earliest offset."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        "partition", "offset", F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        "key", "value")


def log_records(messages: DataFrame, ends: dict[int, int] | None = None,
                partitions: int = LOG_PARTITIONS) -> DataFrame:
    """Messages (``poll_id, timestamp, key, value``) with their ``partition`` and ``offset``.

    A key always goes to one partition.  Offsets continue from ``ends`` without gaps, in
    order of timestamp, poll and key, so a retry gives every message the same place.
    Messages are numbered within their minute, after the counts of the minutes before.
    """
    ends = ends or {}
    placed = messages.withColumns({
        "key": F.col("key").cast("binary"), "value": F.col("value").cast("binary"),
        "partition": F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"),
        "minute": slot_start(F.col("timestamp"), 1)})
    earlier = (Window.partitionBy("partition").orderBy("minute")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = placed.groupBy("partition", "minute").count().select(
        "partition", "minute", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    number = F.row_number().over(
        Window.partitionBy("partition", "minute").orderBy("timestamp", "poll_id", "key")) - 1
    first = F.get(F.array(*(F.lit(ends.get(p, 0)) for p in range(partitions))), F.col("partition"))
    return (placed.withColumn("number", number).join(before, ["partition", "minute"])
            .withColumn("offset", (first + F.col("before") + F.col("number")).cast("long"))
            .drop("minute", "before", "number"))


def ends_by_partition(log: DataFrame) -> dict[int, int]:
    """Where each log partition ends; one entry per partition."""
    return {row["partition"]: row["end_offset"] for row in end_offsets(log).collect()}


def publish_to_files(messages: DataFrame, path: str) -> None:
    """Append keyed messages to a file-backed log, after the records it holds."""
    spark = messages.sparkSession
    ends = ends_by_partition(read_log(spark, path)) if path_exists(spark, path) else {}
    records = log_records(messages, ends).select(*LOG_SCHEMA.fieldNames())
    records.write.mode("append").parquet(path)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write keyed messages to a Kafka topic with full acknowledgement."""
    (messages.select(F.col("key").cast("binary").alias("key"),
                     F.col("value").cast("binary").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.acks", "all")
     .option("topic", topic)
     .save())


def latest_commits(commits: DataFrame) -> DataFrame:
    """Latest commit per consumer group and partition: greatest ``committed_at``, then
    greatest ``commit_id``.  A repeated or rewinding commit counts when it is latest."""
    order = F.struct("committed_at", "commit_id")
    return (commits.groupBy("consumer_group", "partition")
            .agg(F.max_by(F.struct("next_offset", "committed_at"), order).alias("c"))
            .select("consumer_group", "partition", "c.next_offset", "c.committed_at"))


def end_offsets(log: DataFrame) -> DataFrame:
    """One more than the greatest offset of each log partition."""
    return log.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))


def drain(log: DataFrame, commits: DataFrame, consumer_group: str) -> DataFrame:
    """Every record at or after the group's committed position in its partition.

    A partition without a commit starts at offset 0.  The positions are one row per
    log partition, so the join broadcasts them and the log is only filtered.
    """
    starts = (latest_commits(commits.where(F.col("consumer_group") == consumer_group))
              .select("partition", F.col("next_offset").alias("start_offset")))
    return (log.join(F.broadcast(starts), "partition", "left")
            .where(F.col("offset") >= F.coalesce(F.col("start_offset"), F.lit(0)))
            .select(*LOG_SCHEMA.fieldNames()))


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Committed position, log end and unread backlog per consumer group and partition."""
    latest = latest_commits(commits)
    ends = end_offsets(log)
    return (latest.join(ends, "partition", "left")
            .withColumn("end_offset", F.coalesce(F.col("end_offset"), F.lit(0)).cast("bigint"))
            .select("consumer_group", "partition", "next_offset", "committed_at", "end_offset",
                    (F.col("end_offset") - F.col("next_offset")).alias("lag")))
