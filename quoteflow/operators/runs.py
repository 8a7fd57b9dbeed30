"""Per-run accounting of a log replayed in scheduled 5-minute runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.keys import slot_start
from quoteflow.operators.decode import judge_log


def batch_counts(log: DataFrame, slot_minutes: int = 5) -> DataFrame:
    """Consumed, quarantined, offered, inserted and duplicate counts per run slot, as a
    replay into an empty Bronze would load them.

    A key is inserted by the first slot that carries it.  Records are first reduced to
    counts per (slot, key), so both the per-slot totals and the first-slot search
    work on that pre-aggregated form.
    """
    judged = (judge_log(log)
              .select(slot_start(F.col("timestamp"), slot_minutes).alias("batch_start"),
                      F.col("reason").isNotNull().alias("held"), "event_id"))
    per_key = (judged.groupBy("batch_start", "held",
                              F.when(~F.col("held"), F.col("event_id")).alias("key"))
               .agg(F.count("*").alias("n")))
    per_slot = per_key.groupBy("batch_start").agg(
        F.sum("n").alias("consumed"),
        F.sum(F.when(F.col("held"), F.col("n")).otherwise(0)).alias("quarantined"),
        F.sum(F.when(~F.col("held"), F.col("n")).otherwise(0)).alias("offered"))
    first_slot = (per_key.where(~F.col("held")).groupBy("key")
                  .agg(F.min("batch_start").alias("batch_start"))
                  .groupBy("batch_start").agg(F.count("*").alias("inserted")))
    return (per_slot.join(first_slot, "batch_start", "left")
            .withColumn("inserted", F.coalesce(F.col("inserted"), F.lit(0)))
            .select("batch_start",
                    *[F.col(c).cast("bigint").alias(c) for c in
                      ("consumed", "quarantined", "offered", "inserted")],
                    (F.col("offered") - F.col("inserted")).cast("bigint").alias("duplicates")))
