"""Benchmark decontamination: find and remove benchmark passages in training documents.

The benchmark's texts are cut into windows of consecutive normalised words.
Their hashes are broadcast, every document's word positions are probed against
them, and each hit is verified word by word.  The probe runs while the
documents are scanned, so texts are never shuffled; only hits and one row per
document are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearlytics.llm.common import alnum_words, drop_rows, of_docs, same_document, text_key, with_text

WINDOW = 10
#: Text of benchmark windows that one pass over the documents broadcasts.
BLOCK_BYTES = 64 << 20


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each document, which of its words lie in passages of ``benchmark``.

    A passage is ``window`` consecutive words of an item, or all words of an
    item that has fewer.  Returns one row per row of ``docs``: ``doc_id``,
    ``text_key``, ``n_words``, ``n_hit`` (words inside any passage), ``items``
    (sorted ids, as text, of the items whose passages occur) and ``spans``
    (hit word ranges as ``start`` and ``end``, end exclusive, possibly
    overlapping).

    Null and empty texts have no words and no hits; items without words match
    nothing; an item without an id counts under the empty id.  Equal rows of
    ``docs`` each get their row.  A benchmark whose windows exceed
    ``block_bytes`` is searched in several passes, each with a part of it.
    """
    grams = _windows(benchmark, item_col, item_text_col, window)
    size, lengths = grams.agg(F.sum(F.octet_length("gram") + 64), F.collect_set("length")).first()
    blocks = max(1, -(-(size or 0) // block_bytes))
    read = docs.select(F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key"),
                       alnum_words(F.col(text_col)).alias("words"))
    scans = [_probe(read, grams.where(F.pmod("hash", F.lit(blocks)) == b), sorted(lengths) or [window], b == 0)
             for b in range(blocks)]
    hits = scans[0]
    for more in scans[1:]:
        hits = hits.unionByName(more)
    found = hits.groupBy("doc_id", "text_key", "n_words").agg(
        F.sum("first").alias("copies"),
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return found.select("doc_id", "text_key", "n_words", _covered("spans").alias("n_hit"), "items", "spans",
                        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy")).drop("copy")


def remove_documents(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns stay."""
    found = find_contamination(docs, benchmark, id_col=id_col, text_col=text_col, **options)
    return drop_rows(docs, found.where("n_hit > 0"), id_col, text_col)


def remove_spans(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 **options) -> DataFrame:
    """``docs`` with the words of benchmark passages cut out of their texts.

    A removed word takes the separators after it along.  Other texts, and all
    other columns, stay as they are.
    """
    found = find_contamination(docs, benchmark, id_col=id_col, text_col=text_col, **options).where("n_hit > 0").select(
        "doc_id", "text_key", "spans").dropDuplicates(["doc_id", "text_key"])
    joined = docs.alias("docs").join(found.alias("found"), same_document(id_col, text_col), "left")
    word = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
    apart = rf"[^0-9A-Za-z\x{{80}}-\x{{10FFFF}}]"
    text, spans = of_docs(text_col), F.col("found.spans")
    pieces = F.regexp_extract_all(text, F.lit(f"{word}+{apart}*"), F.lit(0))
    kept = F.filter(pieces, lambda _, i: ~F.exists(spans, lambda s: (s["start"] <= i) & (i < s["end"])))
    cleaned = F.concat(F.regexp_extract(text, f"^{apart}*", 0), F.array_join(kept, ""))
    return with_text(docs, joined, text_col, F.when(spans.isNull(), text).otherwise(cleaned))


def _windows(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """Each distinct window of the benchmark with its hash, length and items."""
    items = (benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                              alnum_words(F.col(text_col)).alias("words"))
             .where(F.size("words") > 0))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    cut = items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i + 1, window))).alias("gram"))
    return (cut.groupBy(F.array_join("gram", " ").alias("gram"), F.size("gram").alias("length"))
            .agg(F.collect_set("item").alias("items"))
            .withColumn("hash", F.xxhash64(F.split("gram", " "))))


def _probe(read: DataFrame, grams: DataFrame, lengths: list[int], first: bool) -> DataFrame:
    """Hits of ``grams`` in the documents and, if ``first``, a row that stands for each document."""
    at = read.select("doc_id", "text_key", F.size("words").alias("n_words"), "words",
                     F.posexplode_outer("words").alias("pos", "word"))
    if len(lengths) == 1:
        at = at.withColumns({"length": F.lit(lengths[0]), "probe": _hash_at("words", "pos", lengths[0])})
    else:
        at = at.select("*", F.inline(F.array(*[
            F.struct(F.lit(n).alias("length"), _hash_at("words", "pos", n).alias("probe")) for n in lengths])))
    joined = at.join(F.broadcast(grams.select("gram", "hash", "items")), F.col("probe") == F.col("hash"), "left")
    # The hash finds candidates; the words themselves decide.
    hit = F.col("gram").isNotNull() & (F.col("pos") + F.col("length") <= F.col("n_words")) & (
        F.array_join(F.slice("words", F.col("pos") + 1, F.col("length")), " ") == F.col("gram"))
    stands = F.coalesce(F.col("pos"), F.lit(0)).eqNullSafe(0) & (F.col("length") == lengths[0])
    span = F.struct(F.col("pos").alias("start"), (F.col("pos") + F.col("length")).alias("end"))
    return (joined.where(stands | hit)
            .select("doc_id", "text_key", "n_words", F.when(stands & F.lit(first), 1).otherwise(0).alias("first"),
                    F.when(hit, span).alias("span"), F.when(hit, F.col("items")).alias("items")))


def _hash_at(array: str, pos: str, n: int) -> Column:
    """The hash of ``n`` words from ``pos`` on, equal to that of an array of these words."""
    return F.xxhash64(*[F.get(F.col(array), F.col(pos) + i) for i in range(n)])


def _covered(spans: str) -> Column:
    """How many positions the sorted, possibly overlapping ``spans`` cover."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(spans, start, lambda acc, s: F.struct(
        (acc["n"] + F.greatest(s["end"] - F.greatest(s["start"], acc["reach"]), F.lit(0))).alias("n"),
        F.greatest(acc["reach"], s["end"]).alias("reach")), lambda acc: acc["n"])
