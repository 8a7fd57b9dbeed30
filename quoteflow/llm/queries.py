"""The corpus operators over the ``documents`` of a lake folder, with production parameters.

Each function takes the session and the folder, covers all documents, and returns digests
(counts, checksums, positions) of what the operator found.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import (decontamination, fill_in_middle, licenses, manifest, mixing, near_duplicates, packing,
                           personal_data, quality_model, quality_rules, secrets, sharding, toxicity)
from quoteflow.llm.common import WORD_BREAKS, documents
from quoteflow.llm.labelled import fold_of


def tokenizer_file(folder: str | None = None) -> str:
    """The BPE ranks in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _joined(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_digest(found: DataFrame, base: tuple[str, ...], *more: Column) -> DataFrame:
    own = F.filter("spans", lambda s: s["kind"].isin(*base))
    return found.select("doc_id", *map(_count, base), F.sha2(_joined(own), 256).alias("base_sha256"),
                        _joined("spans").alias("spans"), *more)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document contains: ``doc_id, item_id, n_shingles, containment``."""
    return decontamination.contained_items(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def secret_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets per document: counts and spans of credentials, access keys, long hex strings and tokens."""
    return _span_digest(secrets.secret_spans(documents(spark, sf_dir)), ("assign", "access", "hex"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity per document; a fifth of the labels is held out of learning."""
    docs, labels = documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet")
    scores = toxicity.score(docs, toxicity.learn(docs, labels, fold_of(5) != 0))
    return scores.select("doc_id", (fold_of(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 1024 tokens."""
    packed = packing.packed_documents(documents(spark, sf_dir), tokenizer_file(tokenizer_dir), with_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line that is a licence notice: ``doc_id, line, license, dice``."""
    return licenses.license_notices(documents(spark, sf_dir))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards with counts at most one apart, equal texts together and texts that share lines near each other."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, sf_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), sharding.line_keys(text).alias("lines"))
    return sharding.balanced_shards(docs, F.col("text_hash"), neighbours="lines").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def personal_data_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data per document: counts and spans of addresses, cards, phone and account numbers.

    ``scores`` tells for each span how likely its surroundings make it, and ``n_likely`` how many
    are likely enough to be masked.
    """
    scores = F.array_join(F.transform("spans", lambda s: s["score"].cast("string")), ",")
    likely = F.size(F.filter("spans", lambda s: s["score"] >= personal_data.MASK_FROM))
    return _span_digest(personal_data.find_personal_data(documents(spark, sf_dir)), ("email", "ip", "card", "phone"),
                        scores.alias("scores"), likely.cast("long").alias("n_likely"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learned quality per document; a quarter of the labels is held out of learning."""
    docs, labels = documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet")
    scores = quality_model.score(docs, quality_model.learn(docs, labels, fold_of(4) != 2))
    return scores.select("doc_id", (fold_of(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failed rules and the full policy's verdict per document."""
    return quality_rules.ledger(documents(spark, sf_dir)).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("full").alias("kept"), "failures")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document, from three-word shingles and three bits."""
    groups = near_duplicates.near_duplicate_groups(documents(spark, sf_dir), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def middle_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill-in-the-middle sample of every document, as digests of the sample and of the text rebuilt from it."""
    made = fill_in_middle.samples(documents(spark, sf_dir))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    words = F.regexp_count("text", F.lit(f"[^{WORD_BREAKS}]+"))
    return mixing.mixed(documents(spark, sf_dir), words).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def dataset_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merkle proofs of all documents, one tree per language, and whether each row still verifies.

    To show what a proof detects, ``n_chars`` is taken as one more in a seventh of the rows.
    """
    docs = documents(spark, sf_dir)
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    found = F.when(altered, manifest.row_digest(*columns[:3], F.col("n_chars") + 1, "text"))
    rows = manifest.manifest(docs, manifest.row_digest(*columns), "lang", "doc_id",
                             carry=F.struct("doc_id", found.alias("found")))
    folded = manifest.folded(F.coalesce("row.found", "leaf"), F.col("proof"))
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return rows.select("row.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                       folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
