"""Quality rules: drop documents that break base rules, and those of hosts whose documents mostly do.

Each document is measured once.  Failures are summed by host, a host's failure
rate is shrunk towards the corpus by an empirical beta prior, so that a host
with few documents is judged mostly by the corpus, and the verdict on each
host is joined back to its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearlytics.llm.common import blank_words, drop_rows, small, stored, text_key

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A host is rejected when more than this share of its documents is expected to fail.
MAX_HOST_FAILURE = 0.8


def judge_quality(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                  min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT,
                  max_host_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """Measures and verdict of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``text_key``, ``host``;
    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in three-word runs that occur again);
    ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them repeated), ``host_failure`` (the host's
    shrunken failure rate) and ``kept``.

    A null or empty text measures 0 and fails.  Documents without a host are
    judged by the base rules alone.
    """
    measured = stored(measure(docs, id_col=id_col, text_col=text_col, host_col=host_col).withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))))
    rates = host_failure_rates(measured)
    judged = measured.join(small(rates).withColumnRenamed("host", "_host"), F.col("host") == F.col("_host"), "left")
    return judged.select(
        *measured.columns, "host_failure",
        (~F.col("base_failed") & (F.coalesce("host_failure", F.lit(0.0)) <= max_host_failure)).alias("kept"))


def remove_low_quality(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that :func:`judge_quality` rejects; all columns stay."""
    judged = judge_quality(docs, id_col=id_col, text_col=text_col, **options)
    return drop_rows(docs, judged.where(~F.col("kept")), id_col, text_col)


def host_failure_rates(measured: DataFrame) -> DataFrame:
    """``host`` and ``host_failure``: the share of a host's documents expected to fail.

    With f of n documents failed and a prior of a failed and b passed ones,
    that is (f + a) / (n + a + b).  The prior's mean is the corpus's failure
    rate; its weight, a + b, follows from how much the hosts' own rates vary
    around it.
    """
    hosts = measured.where("host IS NOT NULL").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("base_failed").alias("failed"))
    mean = F.sum("failed") / F.sum("n")
    prior = hosts.agg(mean.alias("mean"), F.var_pop(F.col("failed") / F.col("n")).alias("spread"))
    weight = F.col("mean") * (1 - F.col("mean")) / F.greatest("spread", F.lit(1e-6)) - 1
    prior = prior.select("mean", F.greatest(weight, F.lit(1.0)).alias("weight"))
    return hosts.crossJoin(F.broadcast(prior)).select("host", (
        (F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("host_failure"))


def measure(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
            host_col: str = "source") -> DataFrame:
    """The counts that the base rules use, one row per document, without the text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    read = docs.select(F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key"),
                       F.col(host_col).cast("string").alias("host"), blank_words(F.col(text_col)).alias("words"),
                       lines.alias("lines"), F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"))
    runs = read.withColumn("runs", _run_hashes("words"))
    return runs.select(
        "doc_id", "text_key", "host", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words("runs").alias("n_repeat_words"))


def _run_hashes(words: str) -> Column:
    """The hash of each run of three words, by its first word's position."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(starts, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))


def _repeated_words(runs: str) -> Column:
    """How many words lie in runs that occur more than once.

    Sorted by hash, equal runs are neighbours.  Texts in which no run comes
    back, which the number of distinct hashes tells, need no sorting.
    """
    placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("hash"), i.alias("at"))))
    again = F.flatten(F.transform(F.array(placed), lambda p: F.filter(p, lambda run, i: (
        run["hash"] == F.get(p, i + 1)["hash"]) | (run["hash"] == F.get(p, i - 1)["hash"]))))
    places = F.sort_array(F.transform(again, lambda run: run["at"]))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach"))
    covered = F.aggregate(places, start, lambda acc, at: F.struct(
        (acc["n"] + at + 3 - F.greatest(at, acc["reach"])).alias("n"), (at + 3).alias("reach")), lambda acc: acc["n"])
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered).otherwise(F.lit(0).cast("long"))
