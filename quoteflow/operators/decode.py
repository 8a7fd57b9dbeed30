"""Judge every log record and type the events into Bronze columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.messages import (field_kinds, ingestion_time, judge_event, marked_json, object_fields,
                                          printable_text, text_fields, utf8_text)

PROJECTED_COLUMNS = ["partition", "offset", "event_id", "symbol", "price_usd", "change_24h_pct",
                     "source_updated_at", "ingested_at", "raw_payload", "dt"]


def judge_text(df: DataFrame, text_col: str = "text",
               extra_numbers: tuple[str, ...] = ()) -> DataFrame:
    """Add ``reason`` (NULL for an event) and the typed event fields judged from a text column.

    ``extra_numbers`` names further top-level fields to read as DOUBLE (NULL when
    absent, null or not a number).  The text is parsed once in its own projection,
    and the fields are read once in the next, so the judging step only compares them.
    """
    parsed = df.withColumn("_doc", marked_json(F.col(text_col)))
    return _judge_fields(parsed, text_fields(F.col("_doc"), F.col(text_col), extra_numbers), df.columns, extra_numbers)


def judge_parsed(df: DataFrame, doc_col: str, extra_numbers: tuple[str, ...] = ()) -> DataFrame:
    """:func:`judge_text` for messages parsed earlier; ``doc_col`` holds the VARIANT and is left out."""
    return _judge_fields(df, object_fields(F.col(doc_col), extra_numbers), [c for c in df.columns if c != doc_col],
                         extra_numbers)


def _judge_fields(df: DataFrame, fields: Column, kept: list[str], extra_numbers: tuple[str, ...]) -> DataFrame:
    read = df.select(*kept, fields.alias("_fields"))
    typed = read.withColumns({"_kinds": field_kinds(F.col("_fields"), extra_numbers),
                              "_ingested_at": ingestion_time(F.col("_fields"))})
    # The judged fields come out of a generator: a filter on them (say on ``reason``)
    # then stays above it, instead of being pushed down with the parse inlined into
    # the filter condition once per reference.
    judged = judge_event(F.col("_fields"), F.col("_kinds"), F.col("_ingested_at"), extra_numbers)
    return typed.select(*kept, F.inline(F.array(judged)))


def judge_log(log: DataFrame) -> DataFrame:
    """Every log record with its judgement; ``raw_payload`` is the value text."""
    with_text = log.withColumn("raw_payload", utf8_text(F.col("value")))
    judged = judge_text(with_text, "raw_payload")
    return judged.withColumn(
        "reason", F.when(F.col("raw_payload").isNull(), F.lit("not_json")).otherwise(F.col("reason")))


def text_once(judged: DataFrame) -> DataFrame:
    """Judged log records to be kept for several reads: ``value`` stays only where ``raw_payload`` cannot hold it."""
    return judged.withColumn("value", F.when(F.col("raw_payload").isNull(), F.col("value")))


def events_of(judged: DataFrame) -> DataFrame:
    """The records that are events, typed into Bronze columns plus their log position."""
    return (judged.where(F.col("reason").isNull())
            .withColumn("dt", F.col("ingested_at").cast("date")))


def quarantine_of(judged: DataFrame) -> DataFrame:
    """The records that are not events, with the reason and the value as text."""
    return (judged.where(F.col("reason").isNotNull())
            .select("partition", "offset", F.coalesce("raw_payload", printable_text(F.col("value"))).alias("value"), "reason"))


def project_log(log: DataFrame) -> DataFrame:
    """Bronze projection of every event in the log; redeliveries and same-key events stay."""
    return events_of(judge_log(log)).select(*PROJECTED_COLUMNS)


def quarantine_log(log: DataFrame) -> DataFrame:
    return quarantine_of(judge_log(log))
