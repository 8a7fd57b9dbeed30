"""Toxicity by a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and digits put for
letters become plain letters.  An Aho-Corasick automaton then finds all lexicon entries in
one pass.  An entry counts at the start of a word, unless an exception phrase covers it.
The sum of weights is divided by the logarithm of the text's length and turned into a
probability.

The lexicon starts from common insults and grows from labelled documents: word beginnings
that are much more frequent in toxic ones, weighted by their log odds.

Defined cases: a missing or empty text has the score of a text without any entry; without
labels of both classes the starting lexicon and a fixed curve serve; repeated rows are
scored alike.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import exp, log, log2

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.common import map_texts, staged
from quoteflow.llm.labelled import labelled_sample, without_copies

#: Letters and digits that pass for Latin letters.
LOOKALIKES = str.maketrans(
    "013457@$" "абвекмнорстухіјѕ" "αβεικνορτυχ",
    "oieastas" "abbekmhopctyxijs" "abeikvoptux")
#: Common insults, each with the weight of a moderately telling word.
INSULTS = ("idiot", "moron", "stupid", "scum", "worthless", "pathetic", "disgusting", "loser", "trash", "clown",
           "imbecile", "bastard", "asshole", "dummkopf", "arschloch", "imbécil", "estúpid", "connard", "salaud")
INSULT_WEIGHT = 4.0
#: Harmless phrases that hold an entry.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "clownfish", "pond scum", "class clown")

#: Labelled documents to learn from, per class.
LEARN_FROM = 4000
#: Lengths of the word beginnings that may become entries.
BEGINNINGS = range(3, 13)
#: Least log-likelihood ratio of an entry; chance alone reaches 20 about once in 100,000.
LEAST_EVIDENCE = 20.0
#: Times that an entry must be more frequent in toxic texts.
LEAST_RATIO = 20


def fold(text: str) -> str:
    return text.lower().translate(LOOKALIKES)


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    intercept: float = -3.0
    slope: float = 3.0

    def scorer(self) -> Callable[[str], float]:
        """A function from a text to its length-normalised sum of weights."""
        automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            automaton.add_word(entry, (len(entry), weight))
        for phrase in EXCEPTIONS:
            automaton.add_word(phrase, (len(phrase), 0.0))
        automaton.make_automaton()

        def density(text: str) -> float:
            folded = fold(text)
            found = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(folded)]
            if not found:
                return 0.0
            # An exception covers an entry if one that begins at or before it reaches its end.
            phrases = sorted((start, end) for start, end, weight in found if not weight)
            begins, reach = [start for start, _ in phrases], list(accumulate((end for _, end in phrases), max))
            total = 0.0
            for start, end, weight in found:
                before = bisect_right(begins, start)
                if (start == 0 or not folded[start - 1].isalnum()) and not (before and reach[before - 1] >= end):
                    total += weight
            return total / log2(2 + len(text.split()))

        return density

    def probability(self, density: float) -> float:
        return 1 / (1 + exp(-max(-30.0, min(30.0, self.intercept + self.slope * density))))


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per word beginning and class, summed within the task."""
    counts = Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            words = {w.strip(".,;:!?\"'()[]*#%&") for w in fold(text).split()}
            counts.update((label, b) for b in {w[:n] for w in words for n in BEGINNINGS if len(w) >= n})
    yield pa.RecordBatch.from_pydict({
        "entry": pa.array([b for _, b in counts], pa.string()),
        "toxic": pa.array([n * (label == 1) for (label, _), n in counts.items()], pa.int64()),
        "other": pa.array([n * (label == 0) for (label, _), n in counts.items()], pa.int64())})


def _evidence(toxic: str, other: str, n_toxic: int, n_other: int) -> Column:
    """The log-likelihood ratio of an entry's counts against equal rates in both classes."""
    def part(count: Column, size: int) -> Column:
        expected = (F.col(toxic) + F.col(other)) * size / (n_toxic + n_other)
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    return 2 * (part(F.col(toxic), n_toxic) + part(F.col(other), n_other))


def learn(docs: DataFrame, labels: DataFrame, use: Column, per_class: int = LEARN_FROM) -> ToxicityModel:
    """A model from the rows of ``labels`` (``doc_id, toxic``) that ``use`` selects."""
    # Copies of one text would pass its chance words off as evidence.
    sample = staged(without_copies(labelled_sample(docs, labels, "toxic", use, per_class)), "toxicity-sample")
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    n_toxic, n_other = sizes.get(1.0, 0), sizes.get(0.0, 0)
    weights = dict.fromkeys(map(fold, INSULTS), INSULT_WEIGHT)
    if not n_toxic or not n_other:
        return ToxicityModel(weights)

    counts = sample.select("text", "label").mapInArrow(_count_beginnings, "entry string, toxic long, other long")
    rates = counts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    # As many as the sample of labelled documents bears out.
    telling = (rates.withColumn("evidence", _evidence("toxic", "other", n_toxic, n_other))
               .where((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("toxic") * n_other > LEAST_RATIO * F.col("other") * n_toxic))
               .orderBy(F.desc("evidence"), F.desc(F.length("entry")), "entry").collect())
    learned: dict[str, float] = {}
    for row in telling:
        entry = row["entry"]
        # Of entries that begin alike, the most telling one stands for all.
        if not any(entry.startswith(e) or e.startswith(entry) for e in learned):
            learned[entry] = log((row["toxic"] + 0.5) / (n_toxic + 1)) - log((row["other"] + 0.5) / (n_other + 1))
    weights = {e: w for e, w in weights.items() if not any(e.startswith(x) for x in learned)} | learned

    model = ToxicityModel(weights)
    rows = (map_texts(sample, "density double", _densities(model)).join(sample.select("doc_id", "label"), "doc_id")
            .select("density", "label").collect())
    return ToxicityModel(weights, *_fit_curve(np.array(rows, dtype=float)))


def _densities(model: ToxicityModel) -> Callable[[], Callable[[list[str]], list[tuple]]]:
    def make() -> Callable[[list[str]], list[tuple]]:
        density = model.scorer()
        return lambda texts: [(density(t),) for t in texts]

    return make


def _fit_curve(rows: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope of a logistic curve through (density, label), classes weighted alike."""
    x, y = np.column_stack([np.ones(len(rows)), rows[:, 0]]), rows[:, 1]
    share = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    beta = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (share * (y - p)) - ridge * beta
        beta += np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(2), gradient)
    return float(beta[0]), float(beta[1])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and the probability ``score`` that the text is toxic."""
    def make() -> Callable[[list[str]], list[tuple]]:
        density = model.scorer()
        return lambda texts: [(model.probability(density(t)),) for t in texts]

    return map_texts(docs, "score double", make)
