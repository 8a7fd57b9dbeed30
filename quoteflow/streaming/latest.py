"""The latest price per symbol, maintained as log messages arrive.

The latest row of a symbol is taken over the *winning* event of each key (the
earliest by ingested_at, partition, offset), skipping keys whose winner has no
price.  Spark cannot chain two streaming aggregations, so:

1. a streaming ``min_by`` keyed by ``event_id`` (state in RocksDB) emits, per
   micro-batch, the keys whose winner changed; they are appended to a changelog;
2. the handler advances a small per-symbol table: the new latest is the greater of
   the old latest and the batch's priced winners.  A winner only ever moves earlier,
   so this is exact unless a symbol's current latest key itself changed winner; only
   those symbols are recomputed from the compacted changelog, and a batch where no
   such symbol exists reads no history at all.

Each micro-batch writes the whole per-symbol table (one row per symbol) under its
batch id, so a restart continues from the last committed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators.decode import events_of, judge_log
from quoteflow.operators.dedup import first_per_key, last_per_key
from quoteflow.streaming.state import (append_changes, compact, latest_batch_before, read_batch,
                                       read_changes, use_disk_backed_state)

WINNER_COLUMNS = ["symbol", "price_usd", "change_24h_pct", "ingested_at"]
LATEST_ORDER = ["ingested_at", "event_id"]
LATEST_COLUMNS = ["symbol", "event_id", "price_usd", "change_24h_pct", "ingested_at"]


def key_winners(events: DataFrame) -> DataFrame:
    """The winning event per key; works on batch and streaming events."""
    return first_per_key(events, ["event_id"], ["ingested_at", "partition", "offset"],
                         columns=["event_id"] + WINNER_COLUMNS)


def latest_of(winners: DataFrame) -> DataFrame:
    """Latest priced winner per symbol: greatest ingested_at, then event_id."""
    return last_per_key(winners.where(F.col("price_usd").isNotNull()), ["symbol"], LATEST_ORDER,
                        columns=LATEST_COLUMNS)


class LatestPrices:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.winners_path = f"{self.root}/winners"
        self.latest_path = f"{self.root}/latest"

    def _table_before(self, batch_id: int) -> DataFrame | None:
        table = latest_batch_before(self.spark, self.latest_path, batch_id)
        return None if table is None else table.select(*LATEST_COLUMNS)

    def handle(self, changed: DataFrame, batch_id: int) -> None:
        spark = self.spark
        append_changes(changed, self.winners_path, batch_id, sort_by=("symbol",))
        changed = read_batch(spark, self.winners_path, batch_id)
        previous = self._table_before(batch_id)
        if changed is None:
            # No key changed its winner (the batch held no events): carry the table on.
            if previous is not None:
                append_changes(previous, self.latest_path, batch_id)
            return
        if previous is None:
            current = latest_of(changed)
        else:
            # Symbols whose latest key has another winner now.  Redelivered messages touch keys too,
            # but leave their winners as they were.
            same = F.struct(*(f"old.{c}" for c in WINNER_COLUMNS)).eqNullSafe(
                F.struct(*(f"new.{c}" for c in WINNER_COLUMNS)))
            moved = (previous.alias("old").join(changed.alias("new"), "event_id").where(~same)
                     .select("old.symbol").distinct())
            kept = previous.join(moved, "symbol", "left_anti")
            current = latest_of(kept.select("event_id", *WINNER_COLUMNS)
                                .unionByName(changed.select("event_id", *WINNER_COLUMNS)))
            if not moved.isEmpty():
                # Compacted over every key: a key's winner may have moved to another symbol.
                history = compact(read_changes(spark, self.winners_path, batch_id),
                                  ["event_id"], WINNER_COLUMNS)
                current = current.join(moved, "symbol", "left_anti").unionByName(
                    latest_of(history.join(moved, "symbol", "left_semi")))
        append_changes(current, self.latest_path, batch_id)

    def run(self, log_stream: DataFrame) -> DataFrame:
        use_disk_backed_state(self.spark)
        winners = key_winners(events_of(judge_log(log_stream)))
        query = (winners.writeStream.outputMode("update").foreachBatch(self.handle)
                 .option("checkpointLocation", f"{self.root}/_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return self.current()

    def current(self) -> DataFrame:
        latest = self._table_before(1 << 62)
        if latest is None:
            return self.spark.createDataFrame(
                [], "symbol string, price_usd double, change_24h_pct double, ingested_at timestamp_ntz")
        return latest.select("symbol", "price_usd", "change_24h_pct", "ingested_at")
