"""Sharding: a reproducible shuffle that gives each document a shard and a slot in it.

Documents are numbered from 0 without gaps, and a Feistel permutation of these
numbers is the shuffle.  A document's place p in it gives shard p mod n and
slot p div n, so shard sizes differ by one document at most, and anyone who
knows the number of documents, the seed and a document's number can compute
where it lies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from arrearlytics.llm.common import small

ROUNDS = 6
#: Documents that are numbered together in one task.
BUCKET_ROWS = 50_000


def assign_shards(docs: DataFrame, shards: int, *, id_col: str = "doc_id", text_col: str = "text",
                  seed: int = 0) -> DataFrame:
    """The shard and slot of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes of
    the text plus 8), ``text_crc32``, ``row_number``, ``shard`` and ``slot``.
    Equal documents, ``seed`` and ``shards`` give equal shards whatever the
    order or partitioning of the input.  Null texts count as empty; rows
    without an id, and rows that repeat one, are placed like any other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(8).cast("long")).alias("size"),
                       F.crc32(text).alias("text_crc32"))
    total = docs.count()
    place = permuted(F.col("row_number"), total, seed)
    return number_rows(rows, total).withColumn("place", place).select(
        "doc_id", "size", "text_crc32", "row_number", (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, *, id_col: str = "doc_id", text_col: str = "text",
                 seed: int = 0) -> None:
    """Write ``docs`` below ``path``, a folder for each shard, with files in the order of the slots.

    Needs ids that do not repeat.
    """
    placed = assign_shards(docs, shards, id_col=id_col, text_col=text_col, seed=seed).select(
        F.col("doc_id").alias("_id"), "shard", "slot")
    joined = docs.join(placed, docs[id_col].eqNullSafe(F.col("_id"))).drop("_id")
    joined.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard").parquet(path)


def number_rows(rows: DataFrame, total: int) -> DataFrame:
    """``rows`` with ``row_number``: 0, 1, 2... in an order that only their values decide.

    Rows are spread over buckets by hash.  The buckets' sizes give each its
    first number, and rows are numbered inside their bucket, so no task sees
    more than a bucket.
    """
    buckets = max(1, math.ceil(total / BUCKET_ROWS))
    bucketed = rows.withColumn("bucket", F.pmod(F.xxhash64(*rows.columns), F.lit(buckets)))
    counts = bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    # One row for every BUCKET_ROWS documents, so one task can sum them up.
    starts = counts.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("first"))
    joined = bucketed.join(small(starts), "bucket")
    order = Window.partitionBy("bucket").orderBy(*rows.columns)
    return joined.withColumn("row_number", F.col("first") + F.row_number().over(order) - 1).drop("bucket", "first")


def permuted(number: Column, total: int, seed: int) -> Column:
    """Where a pseudo-random permutation of 0 to ``total`` - 1 puts ``number``.

    The numbers are cells of a grid of ``high`` x ``low`` with just over
    ``total`` cells.  Each round shifts one coordinate by a hash of the other,
    which can be undone, so the rounds permute the cells.  A number that lands
    on one of the few cells beyond ``total`` walks on along its cycle until it
    is back inside.
    """
    low = max(1, math.isqrt(max(total - 1, 0)) + 1)
    high = max(1, math.ceil(total / low))

    def rounds(cell: Column) -> Column:
        start = F.struct(F.floor(cell / low).alias("a"), (cell % low).alias("b"))
        keys = F.array(*[F.lit(seed * ROUNDS + r).cast("long") for r in range(ROUNDS)])
        return F.aggregate(keys, start, lambda at, key: F.struct(
            F.pmod(at["a"] + F.pmod(F.xxhash64(at["b"], key), F.lit(high)), F.lit(high)).alias("a"),
            F.pmod(at["b"] + F.pmod(F.xxhash64(F.pmod(at["a"] + F.pmod(F.xxhash64(at["b"], key), F.lit(high)),
                                                      F.lit(high)), key), F.lit(low)), F.lit(low)).alias("b")),
            lambda at: at["a"] * low + at["b"])

    # A walk passes each outer cell once at most.  Where these are many, a long
    # walk needs as many hits on a share of them below 1 / sqrt(total).
    steps = min(high * low - total, 32)
    return F.aggregate(F.array_repeat(F.lit(0), steps), rounds(number),
                       lambda cell, _: F.when(cell >= total, rounds(cell)).otherwise(cell))
