"""Mixing of sources to target weights, by thresholds on a hash of each document.

Every document has a key drawn by hash.  A source takes its documents up to a threshold
key, so the set for a smaller budget lies within that for a larger one, and taking them is a
plain filter without a sort.  The threshold comes from a histogram: sizes are summed by
source and leading bits of the key, and only the bucket in which the budget runs out is
looked at more closely, until it is one document.

That document does not fit.  Where what is left of the budget still matters, later documents
small enough for the rest get a threshold of their own.  In a large source, one threshold
does.  A budget above the source's size takes all documents once or more and splits the rest.

Everything runs on DataFrame operations.

Defined cases: a missing source is a source of its own; documents of size 0 are taken without
effect; rows that repeat a ``doc_id`` are drawn each; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.common import staged

#: Weights of the sources in their order, repeating.
WEIGHTS = (5, 2, 1)
#: How often a document may occur in the mix.
MOST_COPIES = 3
#: Share of a source's target that may stay unfilled.
TOLERANCE = 0.001
#: Bits of the key, and how many of them each pass over a bucket resolves.
KEY_BITS, STEP_BITS = 60, 15
#: Sources up to which their table, one row of about 200 bytes each, is sent to every task.
BROADCAST_SOURCES = 100_000


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, source_size`` with ``target``, the source's share of the total size.

    Sources weigh in by ``weights``, in order of their names, the missing one last.  None gets
    more than ``most_copies`` times its size; the excess goes to the others by weight.  Both
    steps see all sources in one task, with one row each.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))))
    limit = F.col("source_size") * most_copies
    # From the source that reaches its limit first on: the level, target per weight, of those
    # from here on if all before are at their limits.  It is highest where the limits end.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    onwards = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everywhere = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sources.withColumns({"weight": weight, "limit": limit})
            .withColumn("level", (F.sum("source_size").over(everywhere) - before) / onwards)
            .withColumn("target", F.least(F.col("limit"), F.max("level").over(everywhere) * F.col("weight")).cast("double"))
            .select("source", "source_size", "target"))


def _where_budgets_end(rows: DataFrame, budgets: DataFrame, small: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``source, key, rest``: the first key whose document exceeds the source's budget, and what is left before it.

    ``budgets`` holds ``source, after, budget``; only documents with a key above ``after`` that
    fit the budget count.  Sources that can take all of them are left out.
    """
    ends = budgets.select("source", "after", F.col("budget").alias("most"), F.col("budget").alias("rest"),
                          F.lit(0).cast("long").alias("bucket"))
    in_order = Window.partitionBy("source").orderBy("bucket")
    for shift in range(KEY_BITS - STEP_BITS, -1, -STEP_BITS):
        near = rows.alias("row").join(small(ends).alias("end"), F.col("row.source").eqNullSafe(F.col("end.source"))).where(
            (F.col("key") > F.col("after")) & (F.col("size") <= F.col("most"))
            & (F.shiftright("key", shift + STEP_BITS) == F.col("bucket")))
        sums = near.groupBy("end.source", "after", "most", "rest", F.shiftright("key", shift).alias("bucket")).agg(
            F.sum("size").alias("size"))
        reached = sums.withColumn("sum", F.sum("size").over(in_order)).where(F.col("sum") > F.col("rest"))
        ends = reached.groupBy("source", "after", "most").agg(
            F.min("bucket").alias("bucket"), F.min_by(F.col("rest") - F.col("sum") + F.col("size"), "bucket").alias("rest"))
    return ends.select("source", F.col("bucket").alias("key"), "rest")


def mixed(docs: DataFrame, size: Column, weights: Sequence[int] = WEIGHTS, most_copies: int = MOST_COPIES,
          tolerance: float = TOLERANCE) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies``: how often the mix takes each document.

    ``docs`` needs ``doc_id`` and ``source``; ``size`` is what targets are measured in.
    """
    # The last bits tell repeated rows apart.
    own = F.shiftleft(F.shiftright(F.xxhash64("doc_id"), 64 - KEY_BITS + STEP_BITS), STEP_BITS)
    row = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << STEP_BITS) - 1))
    key = (own + row).bitwiseAND(F.lit((1 << KEY_BITS) - 1))
    rows = staged(docs.select("doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"), key.alias("key")),
                  "mix-sizes")
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = staged(sources.withColumn("copies", copies.cast("int")).select(
        "*", (F.col("target") - F.col("copies") * F.col("source_size")).alias("budget"),
        F.lit(-1).cast("long").alias("after"),
        F.array().cast("array<struct<after:long,until:long,most:double>>").alias("taken")), "mix-sources")
    few = sources.count() <= BROADCAST_SOURCES

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if few else df

    matters = F.col("budget") > F.col("target") * tolerance
    while sources.where(matters).count():
        ends = _where_budgets_end(rows, sources.where(matters), small).alias("end")
        until = F.when(~matters, F.col("after")).otherwise(F.coalesce("end.key", F.lit(1 << KEY_BITS)))
        taken = F.when(~matters, F.col("taken")).otherwise(F.array_append("taken", F.struct(
            "after", until.alias("until"), F.col("budget").alias("most"))))
        sources = staged(sources.alias("now").join(ends, F.col("now.source").eqNullSafe(F.col("end.source")), "left").select(
            "now.source", "source_size", "target", "copies",
            # A source without an end has taken all that fits.
            F.when(~matters, F.col("budget")).otherwise(F.coalesce("end.rest", F.lit(0))).alias("budget"),
            until.alias("after"), taken.alias("taken")), "mix-sources")
    within = F.exists("taken", lambda t: (F.col("key") > t["after"]) & (F.col("key") < t["until"]) & (F.col("size") <= t["most"]))
    return rows.alias("row").join(small(sources).alias("of"), F.col("row.source").eqNullSafe(F.col("of.source"))).select(
        "doc_id", "row.source", "size", "source_size", "target", (F.col("copies") + within.cast("int")).alias("copies"))
