"""Quality rules as a ledger of failure bits.

Every document is measured and every rule evaluated once.  The ledger keeps the
measurements and one bit per failed rule.  A policy is a named set of rules; applying or
changing one is a bitwise test on the ledger and reads no text again, and so is an
ablation, which counts what each rule rejects alone.

Everything runs on built-in functions over one scan, without a shuffle.

Defined cases: a missing text is an empty one; a text without words fails ``few_words``
and no rule that divides by words or lines; repeated rows are judged each on their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.common import WORD_BREAKS


@dataclass(frozen=True)
class Rule:
    """``fails`` is a SQL condition on the measurements; ``bit`` never changes its meaning."""

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "few_words", "n_words < 50"),
    Rule(1, "repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "n_lines >= 4 AND 10 * n_dup_lines > 4 * n_lines"),
    Rule(4, "capitals", "10 * n_capitals > 4 * word_chars"),
    Rule(5, "word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(6, "exclamations", "2 * n_exclamations > n_words"),
)

#: Versions of the filter, by the rules that reject.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "full": tuple(rule.name for rule in RULES),
}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << rule.bit for rule in RULES if rule.name in POLICIES[policy])


def _repeated_words(windows: Column) -> Column:
    """Words that lie in a three-word window found at least twice, from the windows' hashes.

    Hashes are sorted with their positions, so equal windows become neighbours and the cost
    stays near linear in very long texts.  Texts whose windows all differ skip the sort.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    # Each pair of sorted neighbours with one hash yields both positions.
    pairs = F.arrays_zip(F.slice(placed, F.lit(1), F.size(windows) - 1).alias("a"),
                         F.slice(placed, F.lit(2), F.size(windows) - 1).alias("b"))
    equal = F.filter(pairs, lambda p: p["a"]["hash"] == p["b"]["hash"])
    starts = F.sort_array(F.flatten(F.transform(equal, lambda p: F.array(p["a"]["at"], p["b"]["at"]))))
    covered = F.aggregate(
        starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")),
        lambda s, at: F.struct(at.alias("last"), (s["words"] + F.least(F.lit(3), at - s["last"])).alias("words")),
        lambda s: s["words"])
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def measured(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` in the struct ``document``, and the measurements that the rules read."""
    trimmed = F.btrim("text", F.lit(WORD_BREAKS))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"),
                       F.coalesce(docs["text"], F.lit("")).alias("text"))
    rows = rows.select(
        "document", "text",
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t\x0B\f\r]")).alias("lines"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
            F.split(trimmed, r"[ \t\n\x0B\f\r]+")).alias("words"))
    hashes = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    rows = rows.select("*", F.slice(hashes, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"))
    measures = F.struct(*(value.cast("long").alias(name) for name, value in {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("windows")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_exclamations": F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit(""))),
    }.items()))
    # A generator keeps later filters from being pushed below the measuring, which would repeat it.
    return rows.select("document", F.inline(F.array(measures)))


def ledger(docs: DataFrame) -> DataFrame:
    """``measured`` and ``failures``, with bit ``r.bit`` set for each failed rule ``r``."""
    failures = F.lit(0).cast("long")
    for rule in RULES:
        failures = failures.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(0).cast("long"))
    return measured(docs).withColumn("failures", failures)


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects."""
    failed = F.col("failures").bitwiseAND(F.lit(mask(policy)))
    sums = rows.groupBy(failed.alias("failed")).count()
    rules = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit"))
                      for r in RULES if r.name in POLICIES[policy]))
    each = sums.select("failed", "count", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only_this"))


def accepted(docs: DataFrame, policy: str = "full") -> DataFrame:
    """The rows of ``docs`` that pass the policy, unchanged."""
    return ledger(docs).where(passes(policy)).select("document.*")
