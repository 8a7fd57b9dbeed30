"""Fill-in-the-middle samples, source mixes and Merkle manifests against plain-Python statements.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteflow.llm import fill_in_middle, manifest, mixing, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, form string, root string"
WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty Öl 日本 😀".split()


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def table(spark, rows):
    """Documents ``(doc_id, text, lang, source)`` with further columns, some named like the operators' own."""
    return spark.createDataFrame([(i, t, lang, src, None if t is None else len(t), "x", "y", "z")
                                  for i, t, lang, src in rows], SCHEMA)


ODD = ([(i, prose(i, i % 37), ("de", "en", None)[i % 3], ("a", "b", "ü", None)[i % 4]) for i in range(90)]
       + [(100, None, "en", "a"), (101, "", None, None), (102, " \n\t ", "en", "b"), (103, "has <S> inside", "en", "a"),
          (104, prose(5, 60_000), "fr", "long"), (105, "end<", "de", "a"), (106, "<", "de", "a")])
REPEATED = [(7, prose(7, 7), "en", "b"), (7, "other", "en", "b"), (None, prose(1, 30), "en", "a"), (None, None, None, None)]


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """A folder with odd documents, as the named queries read them."""
    folder = str(tmp_path_factory.mktemp("lake"))
    table(spark, ODD).repartition(5).write.parquet(f"{folder}/documents.parquet")
    table(spark, []).write.parquet(f"{folder}/none/documents.parquet")
    return folder


def test_skip_list_positions():
    rng = random.Random(1)
    for n in (0, 1, 15, 16, 17, 300, 5000):
        widths = np.array([rng.randrange(1, 5) for _ in range(n)], np.int64)
        units = fill_in_middle.SkipList(widths)
        assert [units.position(r) for r in range(n + 1)] == [0, *np.cumsum(widths).tolist()]


def test_middle_samples_equal_plain_cuts(spark, lake):
    rows = {r["doc_id"]: r for r in queries.middle_samples(spark, lake).collect()}
    assert len(rows) == len(ODD) and {r["form"] for r in rows.values()} == {"plain", "psm", "spm"}
    for doc_id, text, *_ in ODD:
        text, row = text or "", rows[doc_id]
        digest = sha256(f"1:{doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        made = {"plain": text, "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}",
                "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}[form]
        cuts = (None, None) if form == "plain" else (a, b - a)
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"]) == (len(text), form, *cuts)
        assert row["output_sha256"] == sha256(made.encode()).hexdigest()
        assert row["restored_sha256"] == sha256(text.encode()).hexdigest()


def test_samples_cut_between_words(spark):
    docs = table(spark, ODD + REPEATED)
    made = fill_in_middle.samples(docs, unit=r"\S+\s*")
    rows = made.withColumn("restored", fill_in_middle.restored(F.col("text"), F.col("form"))).collect()
    assert sorted(r["restored"] for r in rows) == sorted(t or "" for _, t, *_ in ODD + REPEATED)
    for row in rows:
        if row["form"] != "plain":
            text, cut = row["restored"], row["prefix_chars"]
            assert row["n_units"] == max(1, len(text.split()))
            assert all(at in (0, len(text)) or text[at - 1].isspace() for at in (cut, cut + row["middle_chars"]))
    assert fill_in_middle.samples(table(spark, [])).count() == 0


def plain_targets(sizes: dict) -> dict:
    """Targets by capping sources at three times their size, one after the other."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    capped: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        shares = sum(w for s, w in weight.items() if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else left * weight[s] / shares for s in sizes}
        over = {s for s in sizes if s not in capped and target[s] > 3 * sizes[s]}
        if not over:
            return target
        capped |= over


def test_mix_meets_targets(spark, lake):
    rows = queries.source_mix(spark, lake).collect()
    by_id = {r["doc_id"]: r for r in rows}
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in ODD}
    assert {i: r["size"] for i, r in by_id.items()} == words and len(rows) == len(ODD)
    source = {i: src for i, _, _, src in ODD}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, n in words.items():
        sizes[source[i]] += n
        taken[source[i]] += by_id[i]["taken"]
        assert n == 0 or by_id[i]["taken"] % n == 0 and by_id[i]["taken"] <= 3 * n
    targets = plain_targets(sizes)
    for i, row in by_id.items():
        assert row["source_size"] == sizes[source[i]] and row["target"] == pytest.approx(targets[source[i]])
    for src, target in targets.items():
        spare = [words[i] for i in words if source[i] == src and 0 < words[i] and by_id[i]["taken"] < 3 * words[i]]
        assert taken[src] <= target + 1e-6
        assert target - taken[src] <= max(0.001 * target, max(spare, default=0))
    again = queries.source_mix(spark, lake).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_mix_of_many_documents_is_close_and_nested(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
        F.when(F.col("id") % 1000 == 1, 20_000).otherwise(F.col("id") % 90).alias("size"))

    def mix(weights):
        return mixing.mixed(docs, F.col("size"), weights=weights)

    one, other = mix((7, *[1] * 7)), mix((10, *[1] * 7))
    for row in one.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert 0.999 * row["target"] <= row["taken"] <= row["target"] + 1e-6
    hot = {name: {r[0] for r in df.where("source = 'hot' and size < 100 and copies > 0").select("doc_id").collect()}
           for name, df in (("one", one), ("other", other))}
    assert len(hot["one"] - hot["other"]) < 50 < len(hot["other"] - hot["one"])


def test_mix_of_odd_rows(spark):
    docs = table(spark, REPEATED * 50)
    rows = mixing.mixed(docs, F.length("text")).collect()
    assert len(rows) == len(REPEATED) * 50
    assert mixing.mixed(table(spark, []), F.length("text")).count() == 0


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_manifest(rows, fanout):
    """``leaf -> (subroot, root, siblings)`` for rows ``(part, place, leaf)``."""
    def grow(leaves):
        nodes, members, beside = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
        while len(nodes) > 1:
            runs = range(0, len(nodes), fanout)
            for at in range(len(nodes)):
                run = range(at - at % fanout, min(len(nodes), at - at % fanout + fanout))
                for leaf in members[at]:
                    beside[leaf].append("".join(nodes[other] for other in run if other != at))
            members = [sum(members[at:at + fanout], []) for at in runs]
            nodes = [digest(*nodes[at:at + fanout]) for at in runs]
        return nodes[0], beside

    parts = defaultdict(list)
    for part, place, leaf in rows:
        parts[part].append((place, leaf))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: ([leaf for _, leaf in sorted(parts[p])]) for p in order}
    grown = {p: grow(leaves) for p, leaves in trees.items()}
    root, upper = grow([grown[p][0] for p in order])
    return {leaf: (grown[p][0], root, "".join(grown[p][1][i] + upper[at]))
            for at, p in enumerate(order) for i, leaf in enumerate(trees[p])}


def leaf_of(doc_id, source, lang, n_chars, text):
    values = (None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text))
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def test_manifest_of_documents(spark, lake):
    leaves = {i: leaf_of(i, src, lang, None if t is None else len(t), t) for i, t, lang, src in ODD}
    expected = plain_manifest([(lang, i, leaves[i]) for i, _, lang, _ in ODD], 2)
    rows = queries.dataset_manifest(spark, lake).collect()
    assert len(rows) == len(ODD)
    text = {i: t for i, t, *_ in ODD}
    for row in rows:
        subroot, root, siblings = expected[leaves[row["doc_id"]]]
        assert (row["leaf"], row["subroot"], row["root"], row["proof_sha256"]) == (
            leaves[row["doc_id"]], subroot, root, digest(siblings))
        altered = zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0 and text[row["doc_id"]] is not None
        assert row["verified"] == (not altered) and (row["folded_root"] == root) == (not altered)
    assert queries.dataset_manifest(spark, f"{lake}/none").count() == 0


@pytest.mark.parametrize("fanout, count", [(2, 3000), (3, 2500), (40, 1700)])
def test_manifest_over_several_blocks(spark, fanout, count):
    docs = spark.range(count).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "big").otherwise(
        F.concat(F.lit("p"), F.col("id") % 30)).alias("part"))
    rows = manifest.manifest(docs, manifest.row_digest("doc_id"), "part", "doc_id", fanout).select(
        "row", "leaf", "subroot", "root", "proof", manifest.folded(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    part = {i: "big" if i % 10 else f"p{i % 30}" for i in range(count)}
    leaves = {i: digest(f"{len(str(i))}:{i}") for i in range(count)}
    expected = plain_manifest([(part[i], i, leaves[i]) for i in range(count)], fanout)
    assert len(rows) == count
    for row in rows:
        siblings = "".join(level["before"] + level["after"] for level in row["proof"])
        assert (row["subroot"], row["root"], siblings) == expected[row["leaf"]] and row["leaf"] == leaves[row["row"]]
        assert row["folded"] == row["root"]


def test_manifest_of_repeated_rows(spark):
    docs = table(spark, REPEATED * 3)
    rows = manifest.manifest(docs, manifest.row_digest("doc_id", "text"), "lang", "doc_id").select(
        "row", manifest.folded(F.col("leaf"), F.col("proof")).alias("folded"), "root").collect()
    assert len(rows) == 3 * len(REPEATED) and all(r["folded"] == r["root"] for r in rows)
