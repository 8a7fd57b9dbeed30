"""A quality score from a sparse ensemble of rules.

Texts are reduced to a few statistics.  Decision trees over a labelled sample propose
rules, each the conjunction of conditions on one path.  A logistic regression with an L1
penalty keeps the few that matter, and these become one Spark column expression, so the
whole corpus is scored by plain comparisons of statistics.

Defined cases: a missing or empty text has all statistics 0 and gets their score; labels
of a single class give every document that class's smoothed share; repeated rows are
scored alike.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.common import map_texts, staged
from quoteflow.llm.labelled import labelled_sample

STATISTICS = ("words", "word_chars", "symbols", "exclamations", "capitals", "digits", "repeated_windows",
              "vocabulary", "repeated_lines", "single_chars")
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))

#: Labelled documents to learn from, per class.
LEARN_FROM = 5000
TREES = 20
DEPTH = 4
PENALTY = 0.0005


def statistics(text: str) -> tuple[float, ...]:
    """The values of ``STATISTICS``; all but the first are per word, per byte or per line."""
    data, words = text.encode("utf-8", "replace"), text.split()
    size, count = len(data) or 1, len(words) or 1
    windows = list(zip(words, words[1:], words[2:]))
    lines = [line for line in text.split("\n") if line and not line.isspace()]

    def share(chars: bytes) -> int:
        return len(data) - len(data.translate(None, chars))

    return (float(len(words)), sum(map(len, words)) / count, share(SYMBOLS) / count, share(b"!") / count,
            share(CAPITALS) / size, share(DIGITS) / size, 1 - len(set(windows)) / len(windows) if windows else 0.0,
            log(len(set(words)) + 1) / log(count + 1),
            1 - len(set(lines)) / (len(lines) or 1) if lines else 0.0, sum(len(w) == 1 for w in words) / count)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and one column for each of ``STATISTICS``."""
    def make() -> Callable[[list[str]], list[tuple]]:
        return lambda texts: [statistics(t) for t in texts]

    return map_texts(docs, ", ".join(f"{name} double" for name in STATISTICS), make)


@dataclass(frozen=True)
class RuleEnsemble:
    """``rules`` pairs SQL conditions on the statistics with weights."""

    intercept: float
    rules: tuple[tuple[str, float], ...]

    def probability(self) -> Column:
        total = F.lit(self.intercept)
        for condition, weight in self.rules:
            total = total + F.when(F.expr(condition), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(forest: str) -> list[str]:
    """Every path prefix of a forest's printed trees, as a condition; each condition once."""
    rules, path = {}, []
    for line in forest.splitlines():
        if step := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(step[1])
            path = [p for p in path if p[0] < depth] + [(depth, f"{STATISTICS[int(step[2])]} {step[3]} {step[4]}D")]
            rules[" AND ".join(sorted({condition for _, condition in path}))] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def learn(docs: DataFrame, labels: DataFrame, use: Column, per_class: int = LEARN_FROM) -> RuleEnsemble:
    """An ensemble from the rows of ``labels`` (``doc_id, quality``) that ``use`` selects."""
    sample = labelled_sample(docs, labels, "quality", use, per_class)
    known = sample.select("doc_id", "label")
    rows = staged(with_statistics(sample).join(known, "doc_id").drop("doc_id"), "quality-sample")
    sizes = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    good, bad = sizes.get(1.0, 0), sizes.get(0.0, 0)
    if not good or not bad:
        share = (good + 1) / (good + bad + 2)
        return RuleEnsemble(log(share / (1 - share)), ())

    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="sqrt").fit(
        VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows))
    rules = tree_rules(forest.toDebugString)
    flags = rows.select("label", *(F.expr(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=100).fit(
        VectorAssembler(inputCols=flags.columns[1:], outputCol="features").transform(flags))
    kept = tuple((rule, float(w)) for rule, w in zip(rules, fitted.coefficients.toArray()) if w)
    return RuleEnsemble(float(fitted.intercept), kept)


def score(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """``doc_id``, the statistics, and the probability ``score`` of good quality."""
    return with_statistics(docs).withColumn("score", model.probability())
