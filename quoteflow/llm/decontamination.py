"""Benchmark decontamination: test items found inside documents.

An item is contained in a document when at least ``threshold`` of its word shingles occur
there.  Items are short and documents long, so the search runs from the items' side.  Items
are partitioned by size, and each keeps as its sketch the shingles with the smallest hashes,
so many that an item above the threshold must share one of them with the document: an item
of ``n`` shingles may lack ``n - ceil(threshold * n)``, and the sketch holds one more.  All
documents are checked against the sketches, and every match is verified with the exact
shingles.  No contained item is missed, and nothing is shuffled.

Items reach the tasks in blocks of bounded size; a larger benchmark takes more blocks, each
a pass over the documents.

Defined cases: words are runs of letters and digits in lower case; a text of fewer words
than a shingle is one shingle of all its words; missing texts and texts without words
contain nothing and are found nowhere; repeated items and documents are reported for each
row.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from quoteflow.llm.common import id_and_text
from quoteflow.session import scratch_path

WORD = re.compile(r"[^\W_]+")
#: Words of benchmark text that one block may hold; about 100 bytes each in a task's memory.
BLOCK_WORDS = 2_000_000


def shingles(text: str, size: int) -> set[tuple[str, ...]]:
    words = WORD.findall(text.lower())
    return set(zip(*(words[i:] for i in range(size)))) or ({tuple(words)} if words else set())


@dataclass
class ItemBlock:
    """Items by number, and the sketch shingles that lead to them, per partition of sizes."""

    size: int
    threshold: float
    ids: list = field(default_factory=list)
    items: list[frozenset[tuple[str, ...]]] = field(default_factory=list)
    sketch: dict[tuple[str, ...], list[int]] = field(default_factory=lambda: defaultdict(list))

    def add(self, item_id: object, text: str) -> int:
        """Add one item; return how many words it brings."""
        item = frozenset(shingles(text, self.size))
        if item:
            # A partition holds the sizes up to the next power of two and sketches for the largest.
            largest = 1 << (len(item) - 1).bit_length()
            keep = largest - ceil(self.threshold * largest) + 1
            by_hash = sorted(item, key=lambda s: xxhash.xxh64_intdigest(" ".join(s)))
            for shingle in by_hash[:keep]:
                self.sketch[shingle].append(len(self.items))
            self.ids.append(item_id)
            self.items.append(item)
        return len(item) * self.size

    def contained_in(self, text: str) -> list[tuple[object, int, float]]:
        """``(item id, its shingles, share of them in the text)`` for each item contained."""
        own = shingles(text, self.size)
        found = {number for shingle in self.sketch.keys() & own for number in self.sketch[shingle]}
        shares = [(n, len(self.items[n] & own) / len(self.items[n])) for n in sorted(found)]
        return [(self.ids[n], len(self.items[n]), share) for n, share in shares if share >= self.threshold]


def _blocks(benchmark: DataFrame, size: int, threshold: float, block_words: int) -> Iterator[ItemBlock]:
    """The benchmark's items, streamed to the driver one partition at a time."""
    block, words = ItemBlock(size, threshold), 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        words += block.add(row["item_id"], row["text"])
        if words >= block_words:
            yield block
            block, words = ItemBlock(size, threshold), 0
    if words:
        yield block


def contained_items(docs: DataFrame, benchmark: DataFrame, size: int = 5, threshold: float = 0.8,
                    block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id, item_id, n_shingles, containment`` for each benchmark item in each document."""
    spark = docs.sparkSession
    rows = id_and_text(docs)
    schema = StructType([rows.schema["doc_id"], benchmark.schema["item_id"],
                         *_parse_datatype_string("n_shingles int, containment double").fields])
    path = None
    for block in _blocks(benchmark, size, threshold, block_words):
        path = path or scratch_path(spark, "contained-items")
        shared = spark.sparkContext.broadcast(block)
        rows.mapInArrow(_search(shared, schema), schema).write.mode("append").parquet(path)
        shared.destroy()
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def _search(shared, schema: StructType):
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in batches:
            found = [(doc_id, *hit) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                     for hit in block.contained_in(text)]
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, row)) for row in found], schema=arrow)

    return run


def without_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item.

    Every row is judged by its own text, so a ``doc_id`` may repeat or be missing.
    """
    digest = F.md5(docs["text"].cast("binary"))
    hits = contained_items(docs.select(digest.alias("doc_id"), "text"), benchmark, size, threshold)
    return docs.join(hits.select(F.col("doc_id").alias("found")), digest == F.col("found"), "left_anti")
