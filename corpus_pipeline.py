"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists them in order.  Each takes a session, the documents that the
stage before kept, and the folder of the other tables.  All but the last
return documents with the same columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearlytics.llm.decontaminate import remove_documents
from arrearlytics.llm.line_dedup import remove_repeated_lines
from arrearlytics.llm.near_duplicates import remove_near_duplicates
from arrearlytics.llm.packing import pack
from arrearlytics.llm.quality_rules import remove_low_quality
from arrearlytics.sources.sinks import shared_folder


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or come from hosts whose documents mostly do."""
    return remove_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that stand in an earlier document or further up, and documents left without any."""
    deduplicated = remove_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return remove_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return remove_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the packing plan.

    Every stage's result is a Parquet table below ``output``, by default a new
    folder in the shared checkpoint folder, and the next stage reads it from
    there, so a lost executor never sends work back beyond the stage at hand.
    """
    output = output or f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
