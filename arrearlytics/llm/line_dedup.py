"""Line deduplication: remove lines that repeat an earlier line of the corpus, word for word or but for one word.

Equal lines are found by hash.  Lines that differ in one word share a variant:
what is left of each when one word is deleted.  Only lines that share their
first or second half with a different line can have such a partner, so a cheap
join on half-line hashes picks these, and variants are made for them alone.
Lines with an equal variant and an equal place of the deleted word, and the line
that the variant itself may be, are all one word apart from each other.  They
form a group, of which one line stays at most, so pairs are never listed.

A line only goes if the earlier line that it resembles stays.  This is settled
in rounds: a line that comes first in all its groups stays, and the others of
these groups go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearlytics.llm.common import of_docs, same_document, small, stored, text_key, with_text
from arrearlytics.llm.hashing import mix, sequence_powers, word_hashes

#: Shorter lines only match when they are equal: a single word, such as a name or a year, often makes them differ in
#: what they say.  From here on it is a twentieth of the line at most.
MIN_WORDS = 20

_LINES = "doc_id long, text_key long, line int, words int, hash long, halves array<long>"
_VARIANTS = "doc_id long, line int, hash long, place int, variant long, text binary"


def find_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = MIN_WORDS) -> DataFrame:
    """The lines of each document that repeat an earlier line.

    A line is a run of words between line ends; blank lines don't count, and
    blanks between words don't matter.  Earlier means a smaller id, or a line
    further up.  A line repeats an earlier one that stays if their words are
    equal or, where the longer has at least ``min_words`` words, one word was
    changed, added or left out.  Returns a row per document: ``doc_id``, ``text_key``, ``n_lines``
    (not blank) and ``repeated`` (the repeats' positions among all lines,
    from 0, in order).

    Null and empty texts have no lines.  Rows without an id come first.  Rows
    that repeat id and text are one document; rows that only share the id are
    ordered by hashes of their texts and lines.
    """
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_key(F.col(text_col)).alias("text_key"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    lines = stored(read.mapInArrow(lambda batches: _lines(batches, min_words), _LINES))
    firsts = lines.where("line >= 0").groupBy("hash").agg(
        F.min(_place("text_key", "line", "words", "halves")).alias("first"), F.count(F.lit(1)).alias("copies")).select(
        "hash", "copies", "first.*")
    later = _near_repeats(read, firsts, min_words)
    again = stored(firsts.where("copies > 1").select(
        "hash", F.struct("doc_id", "text_key", "line").alias("first")).join(later, "hash", "full").select(
        "hash", F.when(F.col("near").isNull(), F.col("first")).alias("first")))
    # A near repeat goes wherever it stands, an exact one everywhere but at its first place.
    place = F.struct("doc_id", "text_key", "line")
    found = lines.where("line >= 0").join(again, "hash").where(F.col("first").isNull() | (place > F.col("first")))
    gone = found.select("doc_id", "text_key", F.lit(0).alias("n"), "line")
    counted = lines.select("doc_id", "text_key", F.col("words").alias("n"), F.lit(None).cast("int").alias("line"))
    return gone.unionByName(counted.where("n < 0")).groupBy("doc_id", "text_key").agg(
        (-F.min("n") - 1).cast("long").alias("n_lines"), F.array_sort(F.collect_set("line")).alias("repeated"))


def remove_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                          **options) -> DataFrame:
    """``docs`` without repeated lines; documents that lose all their words that way go too.

    Other columns stay as they are.
    """
    found = find_repeated_lines(docs, id_col=id_col, text_col=text_col, **options).where(F.size("repeated") > 0)
    joined = docs.alias("docs").join(found.alias("found"), same_document(id_col, text_col), "left")
    repeated, text = F.col("found.repeated"), of_docs(text_col)
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(repeated, i))
    left = joined.where(repeated.isNull() | (F.size(repeated) < F.col("found.n_lines")))
    return with_text(docs, left, text_col, F.when(repeated.isNull(), text).otherwise(F.array_join(kept, "\n")))


def one_word_apart(a: list[str], b: list[str]) -> bool:
    """Whether changing, adding or leaving out at most one word turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(short, long, strict=False)) if x != y), len(short))
    return short[at + (len(a) == len(b)):] == long[at + 1:]


def _place(*more: str) -> Column:
    return F.struct("doc_id", *more)


def _near_repeats(read: DataFrame, firsts: DataFrame, min_words: int) -> DataFrame:
    """Hashes of lines that are one word apart from an earlier line that stays."""
    halves = firsts.where(F.col("words") >= min_words - 1).select("hash", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high")
    likely = halves.join(shared, "half", "left_semi").select("hash").distinct()
    wanted = stored(firsts.join(likely, "hash", "left_semi").groupBy("doc_id", "text_key").agg(
        F.collect_set("line").alias("lines")))
    asked = small(wanted.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "lines"))
    texts = read.join(asked, read["doc_id"].eqNullSafe(F.col("_id")) & (read["text_key"] == F.col("_key")))
    variants = stored(texts.select("doc_id", "text", "lines").mapInArrow(
        lambda batches: _variants(batches, min_words), _VARIANTS))
    shared = stored(variants.groupBy("variant").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where(
        "low <> high").select("variant"))
    alike = stored(variants.drop("text").join(small(shared), "variant", "left_semi").select(
        "variant", "place", _place("line", "hash").alias("at")))
    texts = variants.where("place < 0").select("hash", "text").dropDuplicates(["hash"])
    return _later_in_groups(stored(_groups(alike, texts)))


def _groups(alike: DataFrame, texts: DataFrame) -> DataFrame:
    """The lines of each group of two or more: ``variant`` and ``place`` name the group, ``at`` is the line."""
    whole = alike.where("place < 0").select("variant", F.col("at").alias("whole")).dropDuplicates(["variant"])
    cut = alike.where("place >= 0")
    groups = cut.groupBy("variant", "place").agg(F.min("at").alias("first"), F.max("at").alias("last")).join(
        whole, "variant", "left").where("whole IS NOT NULL OR first.hash <> last.hash")
    groups = stored(groups.select("variant", "place", "whole", F.coalesce("whole", "first")["hash"].alias("one")))
    members = stored(cut.join(small(groups.drop("whole")), ["variant", "place"]).unionByName(
        groups.where("whole IS NOT NULL").withColumnRenamed("whole", "at")).withColumn("hash", F.col("at.hash")).distinct())
    pairs = stored(members.where("hash <> one").select("hash", "one").distinct())
    compared = texts.join(small(pairs), "hash").join(
        texts.select(F.col("hash").alias("one"), F.col("text").alias("other")), "one")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = [one_word_apart(a.split(), b.split())
                    for a, b in zip(batch.column("text").to_pylist(), batch.column("other").to_pylist(), strict=True)]
            yield batch.select(["hash", "one"]).filter(pa.array(same, pa.bool_()))

    confirmed = small(stored(compared.select("hash", "one", "text", "other").mapInArrow(confirm, "hash long, one long")))
    return members.where("hash = one").unionByName(members.join(confirmed, ["hash", "one"]).select(members.columns)).drop("one")


def _later_in_groups(members: DataFrame) -> DataFrame:
    """Hashes of the lines that share a group with an earlier line that stays."""
    gone = members.select("hash").limit(0)
    while True:
        first = members.groupBy("variant", "place").agg(F.min("at")["hash"].alias("first"))
        placed = stored(members.join(first, ["variant", "place"]))
        if placed.isEmpty():
            return gone.withColumn("near", F.lit(True))
        stay = placed.groupBy("hash").agg(F.max(F.col("hash") != F.col("first")).alias("later")).where("NOT later")
        go = placed.where("hash <> first").join(stay.select(F.col("hash").alias("first")), "first", "left_semi")
        settled = stored(stay.unionByName(go.select("hash", F.lit(True).alias("later")).distinct()))
        gone = gone.unionByName(settled.where("later").select("hash"))
        members = placed.drop("first").join(small(settled), "hash", "left_anti")


class _Words:
    """A text's word hashes, by line, with running sums that give any stretch's hash."""

    def __init__(self, text: bytes):
        self.hashes, starts = word_hashes(text)
        ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10)
        line = np.searchsorted(ends, starts)
        self.lines, self.first = np.unique(line, return_index=True)
        self.last = np.append(self.first[1:], len(line)) if len(line) else self.first
        self.powers, self.inverses = sequence_powers(len(line) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * self.powers[:-1], dtype=np.uint64)])

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of the words from ``start`` to ``end``, the same wherever they stand."""
        return (self.sums[end] - self.sums[start]) * self.inverses[start]


def _lines(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """A row per line that has words, and one with line -1 per document whose ``words`` is -1 less its lines."""
    for batch in batches:
        for at in range(0, len(batch), 512):
            part, rows = batch.slice(at, 512), []
            for doc, key, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text_key", "text")), strict=True):
                w = _Words(text)
                n = w.last - w.first
                hashed = mix(w.stretch(w.first, w.last) + n.astype(np.uint64)).view(np.int64)
                # One word more or less moves the middle by one at most, so either way of rounding is tried.
                halves = [mix(w.stretch(a, b) * np.uint64(2) + np.uint64(side)).view(np.int64)
                          for h in (n // 2, np.maximum(n - 1, 0) // 2)
                          for side, a, b in ((0, w.first, w.first + h), (1, w.last - h, w.last))]
                keys = np.stack(halves, axis=1) if len(n) else np.zeros((0, 4), np.int64)
                rows.append((doc, key, [-1], [-1 - len(n)], [0], [[]]))
                halved = [sorted(set(k)) if size >= min_words - 1 else [] for k, size in zip(keys.tolist(), n, strict=True)]
                rows.append((doc, key, w.lines.tolist(), n.tolist(), hashed.tolist(), halved))
            sizes = [len(r[2]) for r in rows]
            columns = [np.repeat(np.arange(len(rows)), sizes)]
            docs = pa.array([r[0] for r in rows], pa.int64()).take(pa.array(columns[0]))
            keys = pa.array([r[1] for r in rows], pa.int64()).take(pa.array(columns[0]))
            rest = [pa.array([x for r in rows for x in r[k]], kind)
                    for k, kind in ((2, pa.int32()), (3, pa.int32()), (4, pa.int64()), (5, pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays([docs, keys, *rest], ["doc_id", "text_key", "line", "words", "hash", "halves"])


def _variants(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """For each line asked for, its own hash (place -1, with its text) and that of each deletion of one word."""
    names = ["doc_id", "line", "hash", "place", "variant", "text"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
    for batch in batches:
        for row in batch.to_pylist():
            w, texts = _Words(row["text"]), row["text"].split(b"\n")
            for k in np.flatnonzero(np.isin(w.lines, row["lines"])):
                first, last = int(w.first[k]), int(w.last[k])
                at = np.arange(first, last if last - first >= min_words else first)
                left = w.stretch(np.full(len(at), first), at) + w.stretch(at + 1, np.full(len(at), last)) * w.powers[at - first]
                whole = w.stretch(np.array([first]), np.array([last]))
                n = last - first
                hashed = int(mix(whole + np.uint64(n)).view(np.int64)[0])
                variants = np.concatenate([whole, left]).view(np.int64)
                line = int(w.lines[k])
                made = len(variants)
                columns = [[row["doc_id"]] * made, [line] * made, [hashed] * made,
                           np.arange(-1, made - 1), variants, [texts[line]] + [None] * (made - 1)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)
