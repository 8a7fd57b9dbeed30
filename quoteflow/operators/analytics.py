"""Reads over Silver: latest price, recency ranks, trends, ranges and freshness."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.messages import optional_number
from quoteflow.functions.timefmt import as_naive, micros_between, ntz_literal
from quoteflow.operators.dedup import last_per_key
from quoteflow.schemas import SILVER_COLUMNS

LATEST_COLUMNS = ["symbol", "price_usd", "change_24h_pct", "ingested_at"]
# Newest first: greatest ingested_at, then event_id, then price.
RECENCY_ORDER = ["ingested_at", "event_id", "price_usd"]


def latest_prices(silver: DataFrame) -> DataFrame:
    """Latest row per exact symbol over the whole table.

    A grouped ``max_by`` with a map-side partial step: each task sends one row per
    symbol to the shuffle, so a symbol holding a large share of rows is not a hot task.
    """
    return last_per_key(silver, ["symbol"], RECENCY_ORDER, columns=LATEST_COLUMNS)


def change_cards(silver: DataFrame) -> DataFrame:
    """The current 24-hour change per symbol, copied from its latest row (NULL stays NULL)."""
    return latest_prices(silver).select("symbol", "change_24h_pct", "ingested_at")


def hour_of(ts: Column) -> Column:
    """The zone-less hour holding a timestamp, built from its wall-clock fields."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def rank_newest_first(df: DataFrame, group: str, time_col: str,
                      ties: Sequence[str] = ()) -> DataFrame:
    """Add ``rn``, counting from 1 within each ``group`` value, newest ``time_col`` first,
    then the ``ties`` columns descending.

    A window partitioned by the group alone would put a hot group into one task.
    Rows are numbered instead within (group, hour of ``time_col``), so a hot group is
    spread over its hours, and each hour is offset by the exact number of the group's
    rows in later hours.  Those counts are a partial aggregate per (group, hour), so
    nothing depends on sampling and the numbering is the same on every evaluation.
    """
    order = [F.col(time_col).desc(), *[F.col(c).desc() for c in ties]]
    hours = df.withColumn("_hour", hour_of(F.col(time_col)))
    counts = hours.groupBy(group, "_hour").agg(F.count("*").alias("_n"))
    later = (Window.partitionBy(group).orderBy(F.col("_hour").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(group, "_hour",
                            F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_hour").orderBy(*order)
    numbered = hours.withColumn("_local", F.row_number().over(within))
    return (numbered.join(offsets, [group, "_hour"], "left")
            .withColumn("rn", (F.col("_before") + F.col("_local")).cast("int"))
            .drop("_hour", "_local", "_before"))


def rank_by_recency(silver: DataFrame) -> DataFrame:
    """Every Silver row numbered within its symbol, newest first."""
    return rank_newest_first(silver, "symbol", "ingested_at", ["event_id", "price_usd"]).select(
        "symbol", "rn", "event_id", "ingested_at", "price_usd", "change_24h_pct")


def price_trend(silver: DataFrame) -> DataFrame:
    """Price points per symbol in time order, every row kept.  A global sort: range
    partitioning samples (symbol, time), so a hot symbol spans several tasks."""
    return (silver.select("symbol", "ingested_at", "price_usd")
            .orderBy("symbol", "ingested_at"))


def price_range(silver: DataFrame, symbols: Sequence[str], start: _dt.datetime | str,
                end: _dt.datetime | str) -> DataFrame:
    """Rows of the chosen exact symbols with ``start <= ingested_at < end``.

    The bounds are literals (pushed to the scan) and the ``dt`` bounds prune dates.
    """
    symbols = list(symbols)
    if not symbols:
        return silver.select(*SILVER_COLUMNS).where(F.lit(False))
    s, e = as_naive(start), as_naive(end)
    return (silver.where(F.col("symbol").isin(symbols)
                         & (F.col("ingested_at") >= ntz_literal(s))
                         & (F.col("ingested_at") < ntz_literal(e))
                         & (F.col("dt") >= F.lit(s.date().isoformat()).cast("date"))
                         & (F.col("dt") <= F.lit(e.date().isoformat()).cast("date")))
            .select(*SILVER_COLUMNS))


def tracked_list(tracked_symbols: DataFrame) -> DataFrame:
    """The configured symbol list: tracked_symbols rows with ``tracked`` true."""
    return tracked_symbols.where(F.col("tracked")).select("symbol")


def symbol_filter(silver: DataFrame, tracked_symbols: DataFrame | None = None,
                  symbols: Sequence[str] | None = None) -> DataFrame:
    """Silver rows whose exact symbol is configured; ``symbols`` replaces the table's list."""
    if symbols is not None:
        return price_rows_in(silver, list(symbols))
    return silver.join(tracked_list(tracked_symbols), "symbol", "left_semi").select(*SILVER_COLUMNS)


def price_rows_in(silver: DataFrame, symbols: list[str]) -> DataFrame:
    if not symbols:
        return silver.select(*SILVER_COLUMNS).where(F.lit(False))
    return silver.where(F.col("symbol").isin(symbols)).select(*SILVER_COLUMNS)


def symbol_freshness(silver: DataFrame, tracked_symbols: DataFrame, now: _dt.datetime | str,
                     lookback: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """Per tracked symbol: last Silver arrival, rows in the lookback, and a stall flag.

    Silver is first aggregated per symbol (partial aggregation, no hot task), then
    joined to the symbol list.
    """
    cutoff = ntz_literal(as_naive(now) - lookback)
    per_symbol = silver.groupBy("symbol").agg(
        F.max("ingested_at").alias("last_ingested_at"),
        F.count_if(F.col("ingested_at") >= cutoff).alias("rows_last_hour"))
    return (tracked_list(tracked_symbols).join(per_symbol, "symbol", "left")
            .withColumn("rows_last_hour", F.coalesce(F.col("rows_last_hour"), F.lit(0)).cast("bigint"))
            .withColumn("stale", F.col("rows_last_hour") == 0)
            .select("symbol", "last_ingested_at", "rows_last_hour", "stale"))


def stranded_rows(bronze: DataFrame, silver: DataFrame,
                  lookback: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """Priced Bronze rows whose key Silver lacks; ``late`` marks rows already outside the
    lookback when they were loaded."""
    priced = bronze.where(F.col("price_usd").isNotNull())
    seconds = int(lookback.total_seconds())
    late = F.col("loaded_at") > F.timestamp_add("SECOND", F.lit(seconds), F.col("ingested_at"))
    return (priced.join(silver.select("event_id"), "event_id", "left_anti")
            .select("event_id", "symbol", "price_usd", "ingested_at", "loaded_at",
                    late.alias("late")))


def reading_gaps(silver: DataFrame, min_gap: _dt.timedelta = _dt.timedelta(minutes=30)
                 ) -> DataFrame:
    """Per exact symbol, every gap longer than ``min_gap`` between consecutive readings.

    Gaps inside one hour come from a window over (symbol, hour), so a hot symbol is
    spread over its hours; gaps that span hours come from the small per-(symbol, hour)
    table of first and last readings.  Together they are every consecutive pair.
    """
    readings = silver.select("symbol", "ingested_at").withColumn("_hour", hour_of(F.col("ingested_at")))
    inside = (readings.withColumn("gap_start", F.lag("ingested_at").over(
        Window.partitionBy("symbol", "_hour").orderBy("ingested_at")))
        .select("symbol", "gap_start", F.col("ingested_at").alias("gap_end")))
    hours = readings.groupBy("symbol", "_hour").agg(F.min("ingested_at").alias("first"),
                                                    F.max("ingested_at").alias("last"))
    across = (hours.withColumn("gap_start", F.lag("last").over(
        Window.partitionBy("symbol").orderBy("_hour")))
        .select("symbol", "gap_start", F.col("first").alias("gap_end")))
    micros = micros_between(F.col("gap_start"), F.col("gap_end"))
    return (inside.unionByName(across).where(F.col("gap_start").isNotNull())
            .withColumn("gap_minutes", micros.cast("double") / F.lit(60_000_000.0))
            .where(micros > F.lit(int(min_gap.total_seconds() * 1_000_000)))
            .select("symbol", "gap_start", "gap_end", "gap_minutes"))


def asof_before(probes: DataFrame, readings: DataFrame, group: str, probe_time: str,
                reading_time: str, carry: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """For each probe row, the latest reading of the same group at or before ``probe_time``
    (ties to the greatest ``order`` columns).  The reading's ``carry`` columns are added
    as ``base_<name>``; they are NULL when there is no such reading.

    An as-of join without a window over a whole group, which would put a hot group in
    one task.  Probes and readings are interleaved in time within (group, hour), and
    the last reading is carried forward there.  Probes whose hour holds no earlier
    reading take the last reading of the group's latest earlier hour, found by a running
    ``last`` over the small per-(group, hour) table.
    """
    order_key = F.struct(F.col("_t"), *[F.col(c) for c in order])
    r = (readings.withColumn("_t", F.col(reading_time))
         .select(group, "_t", F.struct(*[F.col(c).alias(f"base_{c}") for c in carry]).alias("_r"),
                 order_key.alias("_o")))
    probe_cols = probes.columns
    left = probes.select(*probe_cols, F.col(probe_time).alias("_t"), F.lit(1).alias("_kind"))
    right = r.select(*[F.col(group) if c == group else F.lit(None).cast(probes.schema[c].dataType).alias(c)
                       for c in probe_cols], "_t", F.lit(0).alias("_kind"), "_r", "_o")
    both = (left.withColumn("_r", F.lit(None).cast(r.schema["_r"].dataType))
            .withColumn("_o", F.lit(None).cast(r.schema["_o"].dataType))
            .unionByName(right).withColumn("_hour", hour_of(F.col("_t"))))
    # Readings sort before probes at the same instant: "at or before".
    upto = (Window.partitionBy(group, "_hour").orderBy("_t", "_kind")
            .rowsBetween(Window.unboundedPreceding, 0))
    carried = (both.withColumn("_best", F.max_by("_r", "_o").over(upto))
               .where(F.col("_kind") == 1))
    per_hour = (r.withColumn("_hour", hour_of(F.col("_t"))).groupBy(group, "_hour")
                .agg(F.max_by("_r", "_o").alias("_last")))
    probe_hours = carried.select(group, "_hour").distinct()
    earlier = (Window.partitionBy(group).orderBy("_hour")
               .rowsBetween(Window.unboundedPreceding, -1))
    fallback = (per_hour.join(probe_hours, [group, "_hour"], "full")
                .withColumn("_fallback", F.last("_last", ignorenulls=True).over(earlier))
                .select(group, "_hour", "_fallback"))
    picked = (carried.join(fallback, [group, "_hour"], "left")
              .withColumn("_pick", F.coalesce(F.col("_best"), F.col("_fallback"))))
    return picked.select(*probe_cols, *[F.col(f"_pick.base_{c}").alias(f"base_{c}") for c in carry])


def price_change_check(silver: DataFrame, horizon: _dt.timedelta = _dt.timedelta(hours=24),
                       tolerance: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """Each reading's copied 24-hour change next to one recomputed from Silver itself.

    Silver is first reduced to one row per key.  The base is the symbol's latest reading
    at or before ``ingested_at - horizon`` and not older than ``tolerance`` before that
    mark; rows without such a base are left out.  The recomputed change is NULL when the
    base price is not positive.
    """
    from quoteflow.operators.dedup import dedup_silver
    rows = dedup_silver(silver).select("symbol", "event_id", "ingested_at", "price_usd",
                                       "change_24h_pct")
    seconds = int(horizon.total_seconds())
    probes = rows.withColumn("_mark", F.timestamp_add("SECOND", F.lit(-seconds), F.col("ingested_at")))
    based = asof_before(probes, rows, "symbol", "_mark", "ingested_at",
                        carry=["ingested_at", "price_usd"], order=["event_id", "price_usd"])
    oldest = F.timestamp_add("SECOND", F.lit(-int(tolerance.total_seconds())), F.col("_mark"))
    computed = F.when(F.col("base_price_usd") > 0,
                      (F.col("price_usd") / F.col("base_price_usd") - 1.0) * 100.0)
    return (based.where(F.col("base_ingested_at") >= oldest)
            .select("symbol", "event_id", "ingested_at", "price_usd", "change_24h_pct",
                    "base_ingested_at", "base_price_usd", computed.alias("computed_change_pct"),
                    (computed - F.col("change_24h_pct")).alias("change_gap")))


def reported_volumes(payloads: DataFrame) -> DataFrame:
    """Per symbol and date, the highest 24-hour volume and market value that parsed payloads report.

    Only payloads with a volume count.
    """
    fields = payloads.select(
        F.try_variant_get("payload", "$.symbol", "string").alias("symbol"), "dt",
        *(optional_number(F.col("payload"), name).alias(name) for name in ("volume_24h_usd", "market_cap_usd")))
    return fields.where(F.col("volume_24h_usd").isNotNull()).groupBy("symbol", "dt").agg(
        F.count("*").alias("readings"), F.max("volume_24h_usd").alias("volume_24h_usd"),
        F.max("market_cap_usd").alias("market_cap_usd"))
