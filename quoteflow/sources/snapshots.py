"""Landed quote-API responses: ``(poll_id, polled_at, body)`` with a JSON body mapping
each symbol to ``{usd, usd_24h_change, last_updated_at}``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.messages import json_object
from quoteflow.schemas import QUOTE_TYPE, SNAPSHOT_SCHEMA


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def stream_snapshots(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    from quoteflow.sources.log import _stream_glob
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_glob(path))


def distinct_polls(snapshots: DataFrame) -> DataFrame:
    """One row per poll: rows landed twice share a ``poll_id`` and are copies."""
    return snapshots.dropDuplicates(["poll_id"])


def body_is_object(body) -> "F.Column":
    """Whether the body is exactly one JSON object (``{}`` included)."""
    return json_object(body).isNotNull()


def snapshot_quotes(polls: DataFrame) -> DataFrame:
    """One row per poll and symbol entry, typed by the fixed quote schema.

    Bodies that are not one JSON object, and empty objects, give no rows.  Symbols are
    the exact map keys; absent or null quote fields are NULL; other fields are dropped.
    """
    # Each quote is read on its own, so an odd one costs only its own fields.
    entries = F.from_json(F.col("body"), "map<string,string>")
    return (polls.where(body_is_object(F.col("body")))
            .select("poll_id", "polled_at", F.explode(entries).alias("symbol", "quote"))
            .withColumn("q", F.from_json("quote", QUOTE_TYPE))
            .select("poll_id", "polled_at", "symbol",
                    F.col("q.usd").alias("usd"),
                    F.col("q.usd_24h_change").alias("usd_24h_change"),
                    F.col("q.last_updated_at").alias("last_updated_at")))


def snapshot_rejects(polls: DataFrame) -> DataFrame:
    """Polls whose body is not one JSON object, with the body unchanged."""
    return polls.where(~body_is_object(F.col("body"))).select("poll_id", "polled_at", "body")
