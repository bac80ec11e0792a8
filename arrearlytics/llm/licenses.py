"""Licence scans: which known licence notices a document carries.

Each wording of a notice is a set of five-word shingles, or one shorter run if
it has fewer words.  Documents are read in overlapping windows, half as long
again as the wordings looked for.  Windows and wordings that share a min-hash
are compared, and the share of the wording's shingles that the window holds
decides.

A window around a wording has at least a quarter of all their shingles in
common with it at the least containment, so each min-hash is shared with that
probability, and all of ``BANDS`` fail with one of 1e-6.

Notices of related licences differ in a word or two, so a passage may hold most
of several.  Of matches that share words, the one that agrees in most words is
returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrearlytics.llm.common import alnum_words, text_key
from arrearlytics.llm.notices import NOTICES

SHINGLE = 5
#: Bands of one min-hash each.
BANDS = 48
MIN_CONTAINMENT = 0.8


def scan_licenses(docs: DataFrame, notices: dict[str, str | tuple[str, ...]] | None = None, *, id_col: str = "doc_id",
                  text_col: str = "text", min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """The licence notices found in ``docs``.

    Returns a row per document and licence: ``doc_id``, ``text_key``,
    ``license``, ``containment`` (the largest share of a wording's shingles
    in one passage) and ``first_word`` (where that passage's first match
    begins).  Documents without a notice have no row; null and empty texts are
    among them.  Rows that repeat an id and text count once.  ``notices`` maps
    names to a wording or several.
    """
    known = _known(docs.sparkSession, notices or NOTICES)
    windows = _windows(docs, known, id_col, text_col)
    bands = windows.select("*", F.posexplode(_minima("shingles")).alias("band", "minimum")).select(
        "*", F.col("minimum.value").alias("value"), F.col("minimum.of").alias("of"))
    wordings = known.select("wording", "run", "width", "notice", F.posexplode(_minima("notice")).alias("band", "minimum")).select(
        "wording", "run", "width", "band", F.col("minimum.value").alias("value"),
        F.array_position("notice", F.col("minimum.of")).alias("nth"))
    # Where the wording would begin, by most of the min-hashes that it shares with the window.
    begin = F.col("start") + F.array_position("shingles", F.col("of")) - F.col("nth")
    found = bands.join(F.broadcast(wordings), ["run", "width", "band", "value"]).groupBy(
        "doc_id", "text_key", "start", "shingles", "wording").agg(F.mode(begin.cast("int"), True).alias("begin"))
    compared = found.join(F.broadcast(known.select("wording", "license", "run", "notice")), "wording")
    held = F.size(F.array_intersect("shingles", "notice"))
    matches = compared.withColumn("held", held).withColumn("containment", F.col("held") / F.size("notice")).where(
        F.col("containment") >= min_containment)
    return (_best(matches.withColumn("places", _places())).groupBy("doc_id", "text_key", "license")
            .agg(F.max("containment").alias("containment"),
                 F.min_by("first_word", F.struct(-F.col("containment"), "first_word")).alias("first_word")))


def _windows(docs: DataFrame, known: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents' overlapping windows for each width of wordings, as ``start`` and ``shingles``.

    A window without any shingle of the wordings has no min-hash in common with
    them, so only those around such shingles are made.
    """
    lengths = [r["run"] for r in known.select("run").distinct().collect()]
    at = docs.select(F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key"),
                     alnum_words(F.col(text_col)).alias("words"))
    at = at.select("doc_id", "text_key", "words", F.posexplode("words").alias("pos", "word"))
    starts = known.select(F.explode("words").alias("word")).distinct()
    runs = F.array(*[_run("words", F.col("pos"), n) for n in lengths])
    at = at.join(F.broadcast(starts), "word", "left_semi").select(
        "doc_id", "text_key", "words", "pos", F.explode(runs).alias("hash"))
    shingles = known.select("run", "width", F.explode("notice").alias("hash")).distinct()
    # Windows begin every quarter of a width and hold one and a half.
    step = F.greatest(F.floor(F.col("width") / 4), F.lit(1)).cast("int")
    length = F.col("width") + F.floor(F.col("width") / 2).cast("int")
    first = F.greatest(F.ceil((F.col("pos") - length + 1) / step), F.lit(0)).cast("int")
    nth = F.explode(F.sequence(first, F.floor(F.col("pos") / step).cast("int")))
    around = at.join(F.broadcast(shingles), "hash").select("*", nth.alias("nth")).select(
        "doc_id", "text_key", "run", "width", (F.col("nth") * step).alias("start"),
        F.slice("words", F.col("nth") * step + 1, length + F.col("run") - 1).alias("words")).distinct()
    return around.withColumn("shingles", shingle_hashes("words", "run")).drop("words")


def _minima(shingles: str) -> Column:
    """For each band the least hash of any shingle, and the shingle that gives it."""
    return F.array(*[F.array_min(F.transform(shingles, lambda h: F.struct(
        F.xxhash64(h, F.lit(seed)).alias("value"), h.alias("of")))) for seed in range(BANDS)])


def shingle_hashes(words: str, run: str) -> Column:
    """The hash of each run of ``run`` words."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - F.col(run) + 1, F.lit(0)))
    return F.transform(starts, lambda w, i: _run(words, i, F.col(run)))


def _run(words: str, start: Column, length: Column | int) -> Column:
    return F.xxhash64(F.slice(words, start + 1, length))


def _places() -> Column:
    """Where each shingle of the notice stands in the document: of several places, the one nearest to its own."""
    here = F.transform("shingles", lambda h, i: F.struct(h.alias("hash"), (F.col("start") + i).alias("at")))
    nearest = F.transform("notice", lambda h, k: F.array_min(F.transform(
        F.filter(here, lambda s: s["hash"] == h),
        lambda s: F.struct(F.abs(s["at"] - F.col("begin") - k).alias("off"), s["at"].alias("at"))))["at"])
    return F.filter(nearest, lambda at: at.isNotNull())


def _best(matches: DataFrame) -> DataFrame:
    """``matches`` without those that share words with a better one that stays."""
    first, last = F.array_min("places"), F.array_max("places") + F.col("run")
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.col("run") - 1))))
    rank = F.struct((-F.col("held") - F.col("run")).alias("agreeing"), (last - first).alias("extent"),
                    (-F.col("containment")).alias("share"), "license", first.alias("first_word"), covered.alias("covered"))
    ranked = matches.select("doc_id", "text_key", first.alias("first"), last.alias("last"), rank.alias("match"))
    # Only matches of one stretch, in which each touches the ones before it, can share words.
    document = Window.partitionBy("doc_id", "text_key").orderBy("first", "last")
    reached = F.max("last").over(document.rowsBetween(Window.unboundedPreceding, -1))
    opens = ranked.withColumn("opens", F.when(F.col("first") < reached, 0).otherwise(1))
    stretches = opens.withColumn("stretch", F.sum("opens").over(document.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = stretches.groupBy("doc_id", "text_key", "stretch").agg(F.array_sort(F.collect_set("match")).alias("matches"))
    kept = F.aggregate("matches", F.slice("matches", 1, 0), lambda kept, m: F.when(
        F.exists(kept, lambda k: F.arrays_overlap(k["covered"], m["covered"])), kept).otherwise(
        F.concat(kept, F.array(m))))
    return grouped.select("doc_id", "text_key", F.explode(kept).alias("match")).select(
        "doc_id", "text_key", "match.license", (-F.col("match.share")).alias("containment"), "match.first_word")


def _known(spark: SparkSession, notices: dict[str, str | tuple[str, ...]]) -> DataFrame:
    """Each wording's words and shingles, their length in words, and the width of the windows that it is looked for in."""
    texts = [(name, text) for name, of in sorted(notices.items()) for text in ([of] if isinstance(of, str) else of)]
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "wording int, license string, text string")
    cut = rows.select("wording", "license", alnum_words(F.col("text")).alias("words")).where(F.size("words") > 0).withColumn(
        "run", F.least(F.size("words"), F.lit(SHINGLE))).withColumn("notice", F.array_distinct(shingle_hashes("words", "run")))
    # Wordings of up to 1, 2, 4, 8, ... shingles are looked for in windows of one width.
    width = F.pow(F.lit(2), F.ceil(F.log2(F.size("notice")))).cast("int")
    return cut.select("wording", "license", "run", "notice", width.alias("width"), "words")
