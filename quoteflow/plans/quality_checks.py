"""Named quality checks over Silver and Bronze."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from quoteflow.operators import analytics, quality
from quoteflow.plans.catalog import table
from quoteflow.session import scratch_path

# Clock of the quality checks unless one is given.
GATE_CLOCK = "2026-03-15 18:00:00"


def dq_counts(spark: SparkSession, data_dir: str,
              now: str | _dt.datetime = GATE_CLOCK) -> DataFrame:
    """NULL, non-positive and total rows in Silver's last hour, in one pass."""
    return quality.dq_counts(table(spark, data_dir, "silver_prices"), now)


DQ_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE price_usd IS NULL) AS null_price_count,
       count(*) FILTER (WHERE price_usd <= 0) AS non_positive_price_count,
       count(*) AS total_recent_rows
FROM silver_prices WHERE ingested_at >= TIMESTAMP '2026-03-15 17:00:00'
"""


def dq_gate(spark: SparkSession, data_dir: str, now: str | _dt.datetime = GATE_CLOCK,
            strict: bool = False, results_path: str | None = None) -> DataFrame:
    """The three-rule gate over the last hour of Silver and Silver's quarantine.

    The one-row result is appended to ``results_path`` (a fresh folder by default) as
    the run's record; ``strict=True`` then raises :class:`quality.GateFailed`.
    """
    result = quality.gate(table(spark, data_dir, "silver_prices"),
                          table(spark, data_dir, "bronze_raw"), now)
    out = results_path or scratch_path(spark, "gate")
    result.write.mode("append").parquet(out)
    recorded = spark.read.parquet(out)
    if strict:
        quality.raise_if_failed(recorded.first())
    return recorded


DQ_GATE_SQL = """
WITH w AS (
  SELECT FALSE AS held, price_usd FROM silver_prices
  WHERE ingested_at >= TIMESTAMP '2026-03-15 17:00:00'
  UNION ALL
  SELECT TRUE AS held, price_usd FROM bronze_raw
  WHERE price_usd IS NULL AND ingested_at >= TIMESTAMP '2026-03-15 17:00:00'
), c AS (
  SELECT count(*) FILTER (WHERE held) AS null_price_count,
         count(*) FILTER (WHERE NOT held AND price_usd <= 0) AS non_positive_price_count,
         count(*) AS total_recent_rows
  FROM w)
SELECT *, (null_price_count = 0 AND non_positive_price_count = 0 AND total_recent_rows <> 0) AS passed,
       CASE WHEN null_price_count = 0 AND non_positive_price_count = 0 AND total_recent_rows <> 0 THEN NULL
            ELSE 'Data quality check FAILED: ' || concat_ws('; ',
              CASE WHEN null_price_count > 0 THEN null_price_count || ' row(s) with NULL price_usd' END,
              CASE WHEN non_positive_price_count > 0 THEN non_positive_price_count || ' row(s) with price_usd <= 0' END,
              CASE WHEN total_recent_rows = 0 THEN 'no rows landed in Silver in the last hour - producer or Kafka may be stalled' END)
       END AS message
FROM c
"""


def gate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gate at the end of every 5-minute slot of the stored history, each over the hour before it.

    Shows when the producer stalled or sent bad prices, also in hours that no run has checked.
    """
    return quality.gate_history(table(spark, data_dir, "silver_prices"), table(spark, data_dir, "bronze_raw"))


GATE_HISTORY_SQL = """
WITH w AS (
  SELECT FALSE AS held, price_usd, ingested_at FROM silver_prices WHERE ingested_at IS NOT NULL AND dt IS NOT NULL
  UNION ALL
  SELECT TRUE, price_usd, ingested_at FROM bronze_raw
  WHERE price_usd IS NULL AND ingested_at IS NOT NULL AND dt IS NOT NULL
), runs AS (
  SELECT unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, min(ingested_at)) + INTERVAL 5 MINUTE,
                                time_bucket(INTERVAL 5 MINUTE, max(ingested_at)) + INTERVAL 5 MINUTE,
                                INTERVAL 5 MINUTE)) AS run_at
  FROM w
), c AS (
  SELECT run_at, count(*) FILTER (WHERE held) AS null_price_count,
         count(*) FILTER (WHERE NOT held AND price_usd <= 0) AS non_positive_price_count,
         count(held) AS total_recent_rows
  FROM runs LEFT JOIN w ON ingested_at >= run_at - INTERVAL 1 HOUR AND ingested_at < run_at
  GROUP BY run_at)
SELECT *, (null_price_count = 0 AND non_positive_price_count = 0 AND total_recent_rows <> 0) AS passed,
       CASE WHEN null_price_count = 0 AND non_positive_price_count = 0 AND total_recent_rows <> 0 THEN NULL
            ELSE 'Data quality check FAILED: ' || concat_ws('; ',
              CASE WHEN null_price_count > 0 THEN null_price_count || ' row(s) with NULL price_usd' END,
              CASE WHEN non_positive_price_count > 0 THEN non_positive_price_count || ' row(s) with price_usd <= 0' END,
              CASE WHEN total_recent_rows = 0 THEN 'no rows landed in Silver in the last hour - producer or Kafka may be stalled' END)
       END AS message
FROM c
"""


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows that cannot enter Silver, with the first missing column named."""
    return quality.silver_quarantine(table(spark, data_dir, "bronze_raw"))


SILVER_QUARANTINE_SQL = """
SELECT event_id, symbol, ingested_at, loaded_at,
       CASE WHEN event_id IS NULL THEN 'event_id is null'
            WHEN symbol IS NULL THEN 'symbol is null'
            WHEN ingested_at IS NULL THEN 'ingested_at is null'
            ELSE 'price_usd is null' END AS reason
FROM bronze_raw
WHERE event_id IS NULL OR symbol IS NULL OR ingested_at IS NULL OR price_usd IS NULL
"""


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced Bronze rows that never reached Silver, flagged when loaded already late."""
    return analytics.stranded_rows(table(spark, data_dir, "bronze_raw"),
                                   table(spark, data_dir, "silver_prices"))


STREAM_LATE_ROWS_SQL = """
SELECT b.event_id, b.symbol, b.price_usd, b.ingested_at, b.loaded_at,
       b.loaded_at > b.ingested_at + INTERVAL 1 HOUR AS late
FROM bronze_raw b
WHERE b.price_usd IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_prices s WHERE s.event_id = b.event_id)
"""
