"""Quality classifier: documents take the label that the most similar labelled documents have.

Texts become counts of their three-byte sequences, weighted by rarity and
reduced to a few latent dimensions.  Both are fitted on a bounded sample of
labelled documents, whose vectors are broadcast.  Every document is compared
with all of them, in blocks, and its nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the model is fitted on and votes with, at most.
SAMPLE_ROWS = 4000
NEIGHBOURS = 15
DIMENSIONS = 64
#: Three-byte sequences share so many counters.
FEATURES = 2048
THRESHOLD = 0.3
#: Bytes of a text that are counted at once.
SEGMENT = 1 << 20


@dataclass
class Neighbours:
    """Labelled unit vectors in the latent space, and how to get there from counts."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        return unit(unit(np.log1p(counts) * self.weights) @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest vectors, by cosine; the overall share if none is similar."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        near = min(NEIGHBOURS, len(self.labels))
        if not near:
            return np.full(len(counts), prior)
        cosines = self.project(counts) @ self.vectors.T
        nearest = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
        weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(np.float64) ** 4
        # A vote of the prior's own keeps texts without similar neighbours near it.
        return np.clip(((weight * self.labels[nearest]).sum(axis=1) + 1e-3 * prior) / (weight.sum(axis=1) + 1e-3), 0, 1)


def train(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Neighbours:
    """Fit on at most ``sample_rows`` of the documents that ``labels`` gives a label of 0 or 1.

    The sample is spread over the labelled ids by hash, so it is the same
    every time.  Labels of null, and ids without a document, are left out; a
    repeated id counts once, with the text of the smallest hash.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(sample_rows))
    read = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    texts = read.join(F.broadcast(chosen), F.col("id") == F.col("_id")).select("id", "text", "label")
    texts = texts.groupBy("id").agg(F.min(F.struct(F.xxhash64("text").alias("key"), "text", "label")).alias("one")).select(
        "id", "one.text", "one.label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [byte_counts(t.as_py()).astype(np.float32).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(rows, pa.binary())],
                                             ["id", "label", "counts"])

    rows = sorted(texts.mapInArrow(count, f"id {texts.schema['id'].dataType.simpleString()}, label int, counts binary")
                  .collect())
    counts = np.array([np.frombuffer(r["counts"], np.float32) for r in rows]).reshape(-1, FEATURES)
    return fit(counts, np.array([r["label"] for r in rows], np.int64))


def fit(counts: np.ndarray, labels: np.ndarray) -> Neighbours:
    """Weights by rarity, and the main directions of the weighted counts by subspace iteration."""
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    x = unit(np.log1p(counts) * weights)
    axes = np.random.default_rng(0).standard_normal((FEATURES, DIMENSIONS)).astype(np.float32)
    for _ in range(8):
        axes = np.linalg.qr(x.T @ (x @ axes))[0]
    return Neighbours(weights, axes, unit(x @ axes), labels)


def score_quality(docs: DataFrame, model: Neighbours, *, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: label 1 is likelier) and ``predicted`` (1 from ``threshold`` on).

    One row per row of ``docs``.  Whole texts are read, whatever their length;
    a null or empty text gets the labels' overall share.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                counts = np.array([byte_counts(t.as_py()) for t in part.column("text")], np.float32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(shared.value.score(counts), pa.float64())], ["doc_id", "score"])

    read = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    kind = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(score, f"doc_id {kind}, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def byte_counts(text: bytes) -> np.ndarray:
    """How often each group of three-byte sequences occurs in ``text``."""
    total = np.zeros(FEATURES, np.int64)
    data = np.frombuffer(text, np.uint8)
    for at in range(0, max(len(data) - 2, 0), SEGMENT):
        b = data[at:at + SEGMENT + 2].astype(np.uint32)
        key = (b[:-2] * np.uint32(65536) + b[1:-1] * np.uint32(256) + b[2:]) * np.uint32(2654435761)
        total += np.bincount(key >> np.uint32(21), minlength=FEATURES)
    return total


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
