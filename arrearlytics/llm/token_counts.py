"""Token counts: an exact histogram of document lengths that answers every question about context limits.

Documents are encoded and summed up by length.  Running sums over the
histogram then give, for each length, the documents up to it and the tokens
left when longer documents are cut there, without reading the corpus again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrearlytics.llm.common import stored
from arrearlytics.llm.tokens import encoder, ranks_path

#: Lengths that are summed up together; their totals give each block its start.
BLOCK = 1024


def count_tokens(docs: DataFrame, *, text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """What a context limit of each occurring length would keep of the corpus.

    Returns a row per distinct document length in tokens: ``tokens``,
    ``documents`` of that length, ``up_to`` (documents of at most that
    length), ``quantile`` (their share), ``whole_tokens`` (tokens in them) and
    ``truncated_tokens`` (tokens of the whole corpus with every document cut
    to that length).  Null and empty texts have length 0.  ``tokenizer`` is
    the folder of the vocabulary, by default TOKENIZER_DIR.
    """
    path = ranks_path(tokenizer)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(path).ids
        for batch in batches:
            found = [len(ids(text.as_py())) // 4 for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["tokens"])

    encoded = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(lengths, "tokens long")
    return limits(stored(encoded.groupBy("tokens").agg(F.count(F.lit(1)).alias("documents"))))


def limits(histogram: DataFrame) -> DataFrame:
    """Running sums over ``tokens`` and ``documents``, the histogram of lengths."""
    blocked = histogram.withColumn("block", F.floor(F.col("tokens") / BLOCK))
    inside = Window.partitionBy("block").orderBy("tokens")
    sums = {"documents": F.col("documents"), "whole": F.col("documents") * F.col("tokens")}
    within = blocked.withColumns({f"{k}_in": F.sum(v).over(inside) for k, v in sums.items()})
    totals = blocked.groupBy("block").agg(*[F.sum(v).alias(k) for k, v in sums.items()])
    # A row for each BLOCK lengths, whatever the number of documents.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = totals.select("block", *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"{k}_before") for k in sums],
                           F.sum("documents").over(every).alias("all_documents"))
    up_to = F.col("documents_in") + F.col("documents_before")
    whole = F.col("whole_in") + F.col("whole_before")
    return within.join(starts, "block").select(
        "tokens", "documents", up_to.alias("up_to"), (up_to / F.col("all_documents")).alias("quantile"),
        whole.alias("whole_tokens"),
        (whole + (F.col("all_documents") - up_to) * F.col("tokens")).alias("truncated_tokens"))
