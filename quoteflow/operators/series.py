"""Price series per symbol: thinned trend charts, outliers against the near readings, and what a
latest-price view has shown over time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.timefmt import micros_between, ntz_literal
from quoteflow.operators.analytics import hour_of, rank_newest_first
from quoteflow.operators.dedup import dedup_silver

SERIES_COLUMNS = ["event_id", "symbol", "ingested_at", "price_usd"]


def readings(silver: DataFrame) -> DataFrame:
    """One row per key, with a finite price above zero."""
    return dedup_silver(silver).where((F.col("price_usd") > 0) & (F.col("price_usd") < float("inf")))


def _hull(points: Column) -> Column:
    """The points of a time-ordered array that no line between two others passes on the outside.

    Whatever the triangle's other corners are, the largest one has such a point.  Points at one
    time have no slope between them and stay.
    """
    def slope(a: Column, b: Column) -> Column:
        return F.try_divide(b["y"] - a["y"], b["x"] - a["x"])

    def outside(p: Column, i: Column) -> Column:
        before = F.transform(F.slice(points, F.lit(1), i), lambda q: slope(q, p))
        after = F.transform(F.slice(points, i + 2, F.size(points)), lambda q: slope(p, q))
        return (F.coalesce(F.array_min(before) >= F.array_max(after), F.lit(True))
                | F.coalesce(F.array_max(before) <= F.array_min(after), F.lit(True)))

    return F.filter(points, outside)


def trend_points(silver: DataFrame, points: int = 200) -> DataFrame:
    """At most ``points + 2`` readings per symbol that keep the shape and the extremes of its trend chart.

    Readings between the first and the last form ``points - 2`` groups of equal size.  From each
    group in turn stays the one that spans the largest triangle with the reading kept before and
    the next group's mean.  Only that choice goes through a symbol's groups in order; before it,
    every hour is reduced to the few readings that can win, so a long series spreads over tasks.
    """
    if points < 3:
        raise ValueError("a trend chart has three points at least")
    rows = readings(silver).select(*SERIES_COLUMNS)
    at = F.struct("ingested_at", "event_id")
    row = F.struct(*SERIES_COLUMNS)
    whole = rows.groupBy("symbol").agg(
        F.count("*").alias("n"), F.min("ingested_at").alias("start"), F.min_by(row, at).alias("first"),
        F.max_by(row, at).alias("last"), F.min_by(row, F.struct(-F.col("price_usd"), at)).alias("highest"),
        F.min_by(row, F.struct("price_usd", at)).alias("lowest"))
    placed = rank_newest_first(rows, "symbol", "ingested_at", ["event_id"]).join(whole, "symbol")
    short = placed.where(F.col("n") <= points).select(*SERIES_COLUMNS)

    seconds = micros_between(F.col("start"), F.col("ingested_at")) / 1e6
    inner = placed.where((F.col("n") > points) & (F.col("rn") > 1) & (F.col("rn") < F.col("n"))).select(
        "symbol", F.expr(f"(n - rn - 1) * {points - 2} div (n - 2)").alias("group"), hour_of(F.col("ingested_at")).alias("hour"),
        F.struct(seconds.alias("x"), F.col("price_usd").alias("y"), "event_id", "ingested_at").alias("p"))
    hours = inner.groupBy("symbol", "group", "hour").agg(
        F.count("*").alias("n"), F.sum("p.x").alias("x"), F.sum("p.y").alias("y"), F.sort_array(F.collect_list("p")).alias("all"))
    groups = hours.select("symbol", "group", "n", "x", "y", _hull(F.col("all")).alias("best")).groupBy("symbol", "group").agg(
        (F.sum("x") / F.sum("n")).alias("x"), (F.sum("y") / F.sum("n")).alias("y"), F.flatten(F.collect_list("best")).alias("best"))
    series = groups.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("group", "x", "y", "best"))).alias("groups")).join(
        whole, "symbol")

    point = "struct<x:double,y:double,event_id:string,ingested_at:timestamp_ntz>"
    end = F.struct((micros_between(F.col("start"), F.col("last.ingested_at")) / 1e6).alias("x"), F.col("last.price_usd").alias("y"))
    means = F.concat(F.transform("groups", lambda g: F.struct(g["x"], g["y"])), F.array(end))
    steps = F.transform("groups", lambda g, i: F.struct(g["best"].alias("best"), F.get("means", i + 1).alias("next")))
    first = F.struct(F.lit(0.0).alias("x"), F.col("first.price_usd").alias("y"), F.col("first.event_id"), F.col("first.ingested_at"))

    def keep(kept: Column, step: Column) -> Column:
        a, c = F.element_at(kept, -1), step["next"]
        sized = F.transform(step["best"], lambda b: F.struct(
            (-F.abs((a["x"] - c["x"]) * (b["y"] - a["y"]) - (a["x"] - b["x"]) * (c["y"] - a["y"]))).alias("size"),
            b["ingested_at"].alias("at"), b["event_id"].alias("id"), b.alias("p")))
        return F.array_append(kept, F.array_min(sized)["p"])

    chosen = series.withColumn("means", means).select(
        "symbol", "last", "highest", "lowest", F.aggregate(steps, F.array(first).cast(f"array<{point}>"), keep).alias("kept"))
    kept = F.transform("kept", lambda p: F.struct(p["event_id"].alias("event_id"), F.col("symbol"),
                                                  p["ingested_at"].alias("ingested_at"), p["y"].alias("price_usd")))
    every = F.array_distinct(F.concat(kept, F.array("last", "highest", "lowest")))
    return short.union(chosen.select(F.inline(every)))


def price_outliers(silver: DataFrame, window: _dt.timedelta = _dt.timedelta(minutes=30), max_deviation_pct: float = 0.5,
                   min_others: int = 3) -> DataFrame:
    """Readings that lie off the median of their symbol's other readings at most ``window`` away.

    Every reading is compared within its stretch of time, to which the readings of the stretches
    beside it are copied, so a symbol with many readings spreads over tasks.
    """
    width = int(window.total_seconds() * 1_000_000)
    stretch = max(width, 3_600_000_000)
    rows = readings(silver).select(*SERIES_COLUMNS, micros_between(ntz_literal("1970-01-01 00:00:00"), F.col("ingested_at")).alias("at"))
    copies = rows.withColumn("own", F.expr(f"at div {stretch}")).select(
        "*", F.explode(F.array(F.col("own") - 1, F.col("own"), F.col("own") + 1)).alias("stretch"))
    near = Window.partitionBy("symbol", "stretch").orderBy("at").rangeBetween(-width, width)
    seen = copies.withColumn("prices", F.collect_list("price_usd").over(near)).where("own = stretch").withColumn(
        "prices", F.sort_array("prices"))
    # The others in order: the reading's own place is skipped.
    own = F.array_position("prices", F.col("price_usd")) - 1
    others = F.size("prices") - 1

    def other(i: Column) -> Column:
        return F.get("prices", (i + F.when(i >= own, 1).otherwise(0)).cast("int"))

    median = (other(F.floor((others - 1) / 2)) + other(F.floor(others / 2))) / 2
    judged = seen.where(others >= max(1, min_others)).select(
        *SERIES_COLUMNS, others.cast("long").alias("neighbours"), median.alias("market_usd"))
    return judged.withColumn("deviation_pct", 100 * (F.col("price_usd") / F.col("market_usd") - 1)).where(
        F.abs("deviation_pct") > max_deviation_pct)


def shown_prices(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Each reading that the latest-price view has shown per symbol, from when and until when.

    A reading became visible when Bronze first stored its key.  Loads come in runs, so per symbol
    only the newest reading of every run is compared with those before.
    """
    visible = bronze.groupBy("event_id").agg(F.min("loaded_at").alias("shown_from"))
    newest = F.max(F.struct("ingested_at", "event_id", "price_usd"))
    runs = silver.join(visible, "event_id").groupBy("symbol", "shown_from").agg(newest.alias("reading"))
    in_order = Window.partitionBy("symbol").orderBy("shown_from")
    before = F.max("reading").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    shown = runs.withColumn("before", before).where(F.col("before").isNull() | (F.col("reading") > F.col("before")))
    return shown.select("symbol", "shown_from", F.lead("shown_from").over(in_order).alias("shown_until"),
                        "reading.event_id", "reading.ingested_at", "reading.price_usd")
