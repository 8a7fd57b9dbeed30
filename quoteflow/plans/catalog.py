"""Where the named queries find their tables: ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.schemas import (BRONZE_SCHEMA, COMMIT_SCHEMA, LOG_SCHEMA, SILVER_SCHEMA,
                               SNAPSHOT_SCHEMA)
from quoteflow.sources.tables import dealt, filled_parts

TABLE_SCHEMAS = {
    "tick_log": LOG_SCHEMA,
    "quote_snapshots": SNAPSHOT_SCHEMA,
    "bronze_raw": BRONZE_SCHEMA,
    "silver_prices": SILVER_SCHEMA,
    "offset_commits": COMMIT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the lake, read with its fixed schema where it has one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def messages(spark: SparkSession, data_dir: str, name: str = "tick_log") -> DataFrame:
    """A table whose texts are about to be parsed, dealt over the cores if it is stored in few parts."""
    rows = table(spark, data_dir, name)
    return dealt(rows, filled_parts(rows))
