"""The corpus operators applied to a folder of tables: documents, benchmark, labels and embeddings.

Each function takes a session and the folder that holds ``<table>.parquet``
and returns its operator's result as ids, counts and checksums.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearlytics.llm.common import small, stored
from arrearlytics.llm.decontaminate import find_contamination
from arrearlytics.llm.fill_middle import fill_middle, restored
from arrearlytics.llm.licenses import scan_licenses
from arrearlytics.llm.line_dedup import find_repeated_lines
from arrearlytics.llm.near_duplicates import find_near_duplicates
from arrearlytics.llm.packing import pack
from arrearlytics.llm.personal_data import BASE_KINDS, find_personal_data
from arrearlytics.llm.quality_classifier import score_quality, train
from arrearlytics.llm.quality_rules import judge_quality
from arrearlytics.llm.secrets import BASE_KINDS as SECRET_KINDS
from arrearlytics.llm.secrets import find_secrets
from arrearlytics.llm.sharding import assign_shards
from arrearlytics.llm.token_counts import count_tokens
from arrearlytics.llm.vector_codes import encode_vectors, train_codebooks

SHARDS = 24


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten-word passages of the benchmark, how many of their words, and of which items."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long"), "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's lines that repeat an earlier line of the corpus; long ones may differ in a word."""
    found = find_repeated_lines(table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", F.size("repeated").cast("long").alias("n_repeated"), "repeated")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024 tokens."""
    return pack(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document, by two-word shingles at a similarity of 0.8."""
    return find_near_duplicates(table(spark, folder, "documents"), shingle=2).drop("text_key")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document; every fifth document's label is kept out of the training, to test with."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = train(docs, labels.where(~_held_out()))
    return score_quality(docs, model).select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in each document that has any."""
    return scan_licenses(table(spark, folder, "documents")).drop("text_key")


def token_limits(spark: SparkSession, folder: str) -> DataFrame:
    """What every possible context limit would keep of the corpus."""
    return count_tokens(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures, and whether the quality rules for documents and hosts keep it."""
    return judge_quality(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_failure")


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document in a shuffled corpus of 24 shards with equally many documents."""
    placed = assign_shards(table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document: counts by kind, and all spans."""
    return _span_digests(find_personal_data(table(spark, folder, "documents")), BASE_KINDS)


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for training to fill gaps, with checksums of the result and of the text rebuilt from it."""
    cut = fill_middle(table(spark, folder, "documents"))
    return cut.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's code of eight bytes, how far it is off, and how far all those with the same label are."""
    vectors = table(spark, folder, "embeddings")
    codebooks = train_codebooks(vectors)
    codes = stored(encode_vectors(vectors, codebooks, keep=("label",)))
    labels = small(stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))))
    checksum = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, codes["label"].eqNullSafe(labels["of"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The passwords, tokens, keys and credentials in each document: counts by kind, and all spans."""
    return _span_digests(find_secrets(table(spark, folder, "documents")), SECRET_KINDS)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _span_digests(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """The number of spans of each of ``kinds``, a checksum of these spans, and all spans as text."""
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
