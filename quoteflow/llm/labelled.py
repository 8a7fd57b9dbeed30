"""Bounded samples of labelled documents, to fit models on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(folds: int) -> Column:
    """A document's fold, from 0, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, use: Column, per_class: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``per_class`` documents of each class, picked by a hash of the id.

    ``use`` selects the rows that may be learned from.  Rows without a label are left out.
    The picked ids are few by construction, so they are sent to the scan of the texts.
    """
    known = labels.where(use).select("doc_id", F.col(label).cast("double").alias("label"))
    picked = reduce(DataFrame.union, (known.where(F.col("label") == value)
                                      .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")


def without_copies(sample: DataFrame) -> DataFrame:
    """``sample`` with about one row for each group of near copies.

    Near copies mostly share the smallest and the largest hash of their three-word windows,
    and other texts do not.
    """
    rows = sample.withColumn("words", F.split("text", r"\s+"))
    hashes = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    ends = rows.withColumn("hashes", hashes).withColumns(
        {"smallest": F.array_min("hashes"), "largest": F.array_max("hashes")})
    return ends.dropDuplicates(["smallest"]).dropDuplicates(["largest"]).select(sample.columns)
