"""Near-duplicate documents by SimHash and multi-index hashing.

A fingerprint has 64 bits; a bit is set when more than half of the document's shingle
hashes have it.  Documents link when their fingerprints differ in at most ``max_bits``
bits, and groups are the connected components of these links.

Links are found without comparing all pairs.  The 64 bits are cut into segments, as many
as leave at most one differing bit in one of them.  Each distinct fingerprint is stored
under every segment value and looks up that value and its neighbours at one bit, and a
match counts only after the whole distance is checked.  Copies of a text share one
fingerprint and take part once.

Defined cases: a missing text is an empty one; texts without words have fingerprint 0;
texts with fewer words than a shingle hash all their words as one; rows that repeat a
``doc_id`` are grouped each on its own text; a missing ``doc_id`` never names a group,
unless the group has no other.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.common import map_texts, staged
from quoteflow.llm.components import connected_components

HASH_SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit integer."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(shingle_words)))] or [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), ">u8", len(shingles))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(shingles)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a signed long) of every document."""
    def make() -> Callable[[list[str]], list[tuple]]:
        return lambda texts: [(fingerprint(t, shingle_words),) for t in texts]

    return map_texts(docs, "fingerprint long", make)


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a < b`` of the distinct values in ``prints.fingerprint`` at most ``max_bits`` apart."""
    segments = max_bits // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    value = F.col("fingerprint")
    keys = [(i, F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1 if high - low < 64 else -1)),
             high - low) for i, (low, high) in enumerate(zip(edges, edges[1:]))]
    stored = prints.select(value.alias("b"), F.explode(F.array(*(
        F.struct(F.lit(i).alias("segment"), key.alias("key")) for i, key, _ in keys))).alias("at")).select("b", "at.*")
    # Two values that differ in one bit of a segment meet from the side where it is clear.
    asked = reduce(DataFrame.union, (prints.select(
        value.alias("a"), F.lit(i).alias("segment"), F.explode(F.array_distinct(F.array(
            key, *(key.bitwiseOR(F.lit(1 << n if n < 63 else -(1 << 63))) for n in range(width))))).alias("key"))
        for i, key, width in keys))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    met = asked.join(stored, ["segment", "key"]).where((F.col("a") != F.col("b")) & near)
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` among all documents that links reach.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(close_pairs(distinct, max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = staged(rooted.join(names, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with exactly one row of each group, one with the smallest ``doc_id``.

    Rows are told apart by a number of their own, so a ``doc_id`` may repeat or be missing;
    a row without one stays only if its group has no other.
    """
    numbered = staged(docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"),
                                  F.monotonically_increasing_id().alias("row")), "numbered-documents")
    doc_id = F.col("document.doc_id")
    key = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "row")
    groups = near_duplicate_groups(numbered.select(key.alias("doc_id"), "document.text"), shingle_words, max_bits)
    extra = groups.where(F.col("doc_id.row") != F.col("component_id.row")).select("doc_id.row")
    return numbered.join(extra, "row", "left_anti").select("document.*")
