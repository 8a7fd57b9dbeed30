"""Fixed schemas of the datasets the jobs read and write."""

from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

QUOTE_TYPE = T.StructType([
    T.StructField("usd", T.DoubleType()),
    T.StructField("usd_24h_change", T.DoubleType()),
    T.StructField("last_updated_at", T.LongType()),
])


EVENT_COLUMNS = ["event_id", "symbol", "price_usd", "change_24h_pct", "source_updated_at",
                 "ingested_at"]

BRONZE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("change_24h_pct", T.DoubleType()),
    T.StructField("source_updated_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("dt", T.DateType()),
])
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

SILVER_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("change_24h_pct", T.DoubleType()),
    T.StructField("source_updated_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("dt", T.DateType()),
])
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("dt", T.DateType()),
    T.StructField("batch", T.StringType()),
    T.StructField("line", T.StringType()),
])

COMMIT_SCHEMA = T.StructType([
    T.StructField("commit_id", T.LongType()),
    T.StructField("consumer_group", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("run_id", T.StringType()),
])

GATE_SCHEMA = T.StructType([
    T.StructField("null_price_count", T.LongType()),
    T.StructField("non_positive_price_count", T.LongType()),
    T.StructField("total_recent_rows", T.LongType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("message", T.StringType()),
])
