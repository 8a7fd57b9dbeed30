"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs.

Rows are the leaves of one tree per part of the dataset, in order; the trees' roots are the
leaves of a top tree.  Runs of ``fanout`` nodes become their digest, level by level.

Nodes carry nested-interval labels: the ranks of the first leaf they cover and of the one
after the last.  A node's ancestors are those whose intervals contain its own, and its
siblings are what its parent's interval holds beside it.  Levels are bucketed: a block holds
the levels of one bucket over an aligned run of nodes, at most ``BLOCK_NODES`` of them.  As
intervals are aligned, the block's number tells which node of the next bucket contains it, so
one equality join attaches the further ancestors of a whole block.  The number of joins is the
logarithm of the row count to that large base.

Defined cases: a missing part is a part of its own and comes first; rows that repeat the order
column are ordered by their digest; an empty table gives an empty manifest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from quoteflow.llm.common import staged

FANOUT = 2
#: Nodes of a block: its rows and digests take about 200 KB.
BLOCK_NODES = 1024

PROOF = "array<struct<before:string,after:string>>"
_NODE = "tree long, begin long, end long, digest string"


def row_digest(*columns: Column | str) -> Column:
    """A row's digest: SHA-256 of its values, each as its UTF-8 length, a colon and its text; missing ones as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _levels(n: int, fanout: int, most: int) -> int:
    """How often ``n`` nodes must be combined until one remains, but no more than ``most`` times."""
    levels = 0
    while n > 1 and levels < most:
        n, levels = -(-n // fanout), levels + 1
    return levels


def subtree(nodes: list[tuple[int, int, str]], levels: int, fanout: int) -> tuple[tuple[int, int, str], list[list]]:
    """The top node over ``(begin, end, digest)`` nodes, and per level what lies beside each node in its parent."""
    beside = []
    for _ in range(levels):
        runs = [nodes[at:at + fanout] for at in range(0, len(nodes), fanout)]
        parents = [(run[0][0], run[-1][1], sha256("".join(node[2] for node in run).encode()).hexdigest()) for run in runs]
        beside.append([("".join(d for _, e, d in run if e <= begin), "".join(d for b, _, d in run if b >= end))
                       for run in runs for begin, end, _ in run])
        nodes = parents
    return nodes[0], beside


def _blocks(nodes: DataFrame, size: int) -> DataFrame:
    """``tree, n, block, nodes``: the ``n`` nodes of each tree (``tree, n, at, begin, end, digest, row``), in blocks."""
    member = F.struct("at", "begin", "end", "digest", "row")
    return nodes.groupBy("tree", "n", F.floor(F.col("at") / size).alias("block")).agg(
        F.sort_array(F.collect_list(member)).alias("nodes"))


def _tops(blocks: DataFrame, fanout: int, depth: int) -> DataFrame:
    """The top node of every block: ``tree, begin, end, digest, n, at``."""
    schema = _parse_datatype_string(_NODE + ", n long, at long")
    arrow = to_arrow_schema(schema)
    labels = F.transform("nodes", lambda x: F.struct(x["begin"], x["end"], x["digest"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for row in batch.to_pylist():
                top, _ = subtree([tuple(node.values()) for node in row["nodes"]], _levels(row["n"], fanout, depth), fanout)
                made.append((row["tree"], *top, -(-row["n"] // fanout ** depth), row["block"]))
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*made), arrow)], schema=arrow)

    return blocks.select("tree", "n", "block", labels.alias("nodes")).mapInArrow(run, schema)


def _proofs(blocks: DataFrame, fanout: int, depth: int) -> DataFrame:
    """``tree, at, digest, row, proof, subroot, root`` of every node, from its block's own ``proof, subroot, root``."""
    row = blocks.schema["nodes"].dataType.elementType["row"].dataType
    schema = StructType([*_parse_datatype_string("tree long, at long, digest string").fields,
                         *StructType().add("row", row).fields,
                         *_parse_datatype_string(f"proof {PROOF}, subroot string, root string").fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                block = batch.slice(at, 1).to_pylist()[0]
                nodes = block["nodes"]
                _, beside = subtree([(x["begin"], x["end"], x["digest"]) for x in nodes],
                                    _levels(block["n"], fanout, depth), fanout)
                above = [(level["before"], level["after"]) for level in block["proof"]]
                made = [(block["tree"], x["at"], x["digest"], x["row"],
                         [level[i // fanout ** up] for up, level in enumerate(beside)] + above,
                         block["subroot"], block["root"]) for i, x in enumerate(nodes)]
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*made), arrow)], schema=arrow)

    return blocks.select("tree", "n", "nodes", "proof", "subroot", "root").mapInArrow(run, schema)


def _ranked(leaves: DataFrame) -> DataFrame:
    """``tree, n, at, begin, end, digest, row`` of leaves ``part, place, digest, row``: trees by part, ranks by place.

    Sorted ranges of rows are stored first.  A rank is then the row's place in its range, after
    the counts of the ranges before, so one large part spreads over many tasks.
    """
    order = ["part", "place", "digest"]
    rows = staged(leaves.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("number")), "manifest-leaves")
    whole = Window.partitionBy("part")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("part", "range").agg(F.min("number").alias("first"), F.count("*").alias("rows")).select(
        "part", "range", "first", F.sum("rows").over(whole).alias("n"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    trees = ranges.select("part").distinct().select(
        "part", (F.row_number().over(Window.orderBy("part")) - 1).cast("long").alias("tree"))
    ranges = staged(ranges.alias("r").join(trees.alias("t"), F.col("r.part").eqNullSafe(F.col("t.part"))).select(
        F.col("r.part").alias("of_part"), F.col("range").alias("of_range"), "first", "n", "before", "tree"), "manifest-ranges")
    at = F.col("number") - F.col("first") + F.col("before")
    return rows.join(ranges, (F.col("range") == F.col("of_range")) & F.col("part").eqNullSafe(F.col("of_part"))).select(
        "tree", "n", at.alias("at"), at.alias("begin"), (at + 1).alias("end"), "digest", "row")


def manifest(docs: DataFrame, leaf: Column, part: str, place: str, fanout: int = FANOUT,
             carry: Column | None = None) -> DataFrame:
    """``row, leaf, subroot, root, proof`` for every row: its tree's root, the dataset's root, and the way there.

    ``part`` names the column with one tree per value, ``place`` the one that orders a tree.
    ``row`` is ``carry``, by default the ``place`` column.  A proof holds, from the leaf up, the
    digests before and after the node in its run.
    """
    depth = 1
    while fanout ** (depth + 1) <= BLOCK_NODES:
        depth += 1
    size = fanout ** depth
    leaves = docs.select(F.col(part).alias("part"), F.col(place).alias("place"), leaf.alias("digest"),
                         (F.col(place) if carry is None else carry).alias("row"))
    floors = []
    nodes = _ranked(staged(leaves, "manifest-digests"))

    def build() -> DataFrame:
        """Adds floors of blocks until every tree has one node, and returns these."""
        tops = nodes
        while True:
            floors.append(staged(_blocks(tops, size), "manifest-blocks"))
            tops = _tops(floors[-1], fanout, depth).withColumn("row", F.lit(0))
            if not floors[-1].where(F.col("n") > size).count():
                return tops

    roots = staged(build(), "manifest-roots")
    lower = len(floors)
    nodes = roots.select(F.lit(0).cast("long").alias("tree"), F.lit(roots.count()).cast("long").alias("n"),
                         F.col("tree").alias("at"), F.col("tree").alias("begin"), (F.col("tree") + 1).alias("end"), "digest", "row")
    top = build()

    # From the root down, every block's nodes get their proofs from the proof of the block.
    above = top.select("tree", F.lit(0).cast("long").alias("at"), "digest", F.array().cast(PROOF).alias("proof"),
                       F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for floor in range(len(floors) - 1, -1, -1):
        if floor == lower - 1:  # the top tree's leaves are the other trees' roots
            above = above.select(F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "digest", "proof",
                                 F.col("digest").alias("subroot"), "root")
        known = above.select(F.col("tree").alias("of"), F.col("at").alias("block_at"), "proof", "subroot", "root")
        blocks = floors[floor].join(known, (F.col("tree") == F.col("of")) & (F.col("block") == F.col("block_at")))
        above = _proofs(blocks, fanout, depth)
    return above.select("row", F.col("digest").alias("leaf"), "subroot", "root", "proof")
