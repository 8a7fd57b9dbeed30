"""One row per key.

Each is a grouped ``min_by`` over an ordering struct: a hash aggregate with a
map-side partial step, so every task ships at most one row per key to the
shuffle, however many repeats a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last(col: str) -> list[Column]:
    """Ordering terms that sort NULLs after every value."""
    return [F.col(col).isNull(), F.col(col)]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the smallest ordering tuple for each key value.

    Ordering ties on every term keep any one of the tied rows.
    """
    columns = list(columns or df.columns)
    keys = list(keys)
    carried = [c for c in columns if c not in keys]
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = (df.groupBy(*keys)
              .agg(F.min_by(F.struct(*carried), order_struct).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in carried]).select(*columns)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ordering tuple for each key value."""
    columns = list(columns or df.columns)
    keys = list(keys)
    carried = [c for c in columns if c not in keys]
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*carried), order_struct).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in carried]).select(*columns)


def dedup_events(events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One event per ``event_id``: smallest ``ingested_at``, then partition, then offset."""
    return first_per_key(events, ["event_id"], ["ingested_at", "partition", "offset"], columns)


def dedup_bronze(bronze: DataFrame) -> DataFrame:
    """One Bronze row per ``event_id``: the one stored first (smallest ``loaded_at``, then
    ``ingested_at``, then payload text, a missing payload last), values as stored."""
    return first_per_key(bronze, ["event_id"],
                         [F.col("loaded_at"), F.col("ingested_at"), *nulls_last("raw_payload")])


def dedup_silver(silver: DataFrame) -> DataFrame:
    """One Silver row per ``event_id``: smallest ``ingested_at``; ties to the smallest price,
    change and source time, NULLs last."""
    order = [F.col("ingested_at"), *nulls_last("price_usd"), *nulls_last("change_24h_pct"),
             *nulls_last("source_updated_at")]
    return first_per_key(silver, ["event_id"], order)
