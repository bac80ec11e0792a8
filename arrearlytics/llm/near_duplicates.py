"""Near-duplicate documents: min-hash signatures, banding, verified links and connected components.

Documents with equal sets of shingles form one class first, so copies cost one
row each.  Bands of the classes' min-hashes put similar classes into common
buckets.  Signatures rule candidates out, full shingle sets confirm links.

A bucket never emits all its pairs.  Its members are compared with its most
central one, which joins most of them.  The few that are then still outside
their centre's component are compared with every other member, once for each
centre rather than in every band, so that no link of theirs is lost.

Full sets are by far the largest rows.  They are cut from the texts when pairs
are to be confirmed, travel once to where they meet, and are never stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearlytics.llm.common import drop_rows, small, stored, text_key
from arrearlytics.llm.components import connected_components
from arrearlytics.llm.hashing import mix, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
#: Min-hashes agree with a probability equal to the sets' similarity s, so two sets
#: miss each other in all bands with (1 - s**ROWS)**BANDS: 5e-8 at 0.8.
BANDS, ROWS = 32, 4
#: Bits that a signature keeps of each min-hash. Equal min-hashes agree in both, others in one on average.
BITS = 2
#: Standard deviations by which a signature may be further off than the similarity asked for lets expect.
#: A pair at 0.8 is further off with a probability of 1e-7, about that of missing each other in all bands.
SLACK = 6
#: Bits of a set's parity sketch, in which each shingle flips one bit. Two sets differ in
#: at least as many shingles as their sketches do in bits, so a sketch never rules out a link.
PARITY_BITS = 1024
#: Buckets up to this size compare all members.
FEW = 4
#: Members of one centre, or sets to compare with the same one, that are dealt to a task at once.
SHARE = 2000

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _random.integers(0, 1 << 63, BANDS * ROWS, np.uint64)
_SIGNED = ("doc_id long, text_key long, n_shingles long, class long, bands array<long>, "
           "signature array<long>")


def find_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                         similarity: float = SIMILARITY) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    A document's set holds its distinct runs of ``shingle`` words, in lower
    case (A-Z), or its only run if it has fewer words.  Documents whose sets'
    Jaccard similarity is at least ``similarity`` are linked, and linked
    documents form groups.  Returns one row per row of ``docs``: ``doc_id``,
    ``text_key``, ``n_shingles``, ``component_id`` (the group's smallest id)
    and ``kept`` (whether the row has that id).

    Null and empty texts have no shingles, link with nothing and are kept.
    Rows that repeat an id are linked by their own texts.  A row without an id
    takes the group of its text; a group without any id has a null
    ``component_id``, and its rows are kept.
    """
    percent = round(100 * similarity)
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_key(F.col(text_col)).alias("text_key"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    signed = stored(read.mapInArrow(_signer(shingle), _SIGNED))
    classes = signed.where("n_shingles > 0").groupBy("class")
    signatures = stored(classes.agg(F.min(F.struct("text_key", "signature")).alias("one")).select("class", "one.*"))
    buckets = _shared_buckets(classes.agg(F.min("bands").alias("bands")))
    spokes = _spokes(buckets)
    limit = _distance_limit(similarity)
    pairs = stored(_alike(_pairs_of_few(buckets).unionByName(spokes.toDF("a", "b")).distinct(), signatures, limit))
    roots = connected_components(_confirm(pairs, read, signatures, shingle, percent))
    others = _pairs_of_outsiders(spokes, roots, read, signatures, shingle, limit, percent)
    rest = _confirm(others, read, signatures, shingle, percent)
    if not rest.isEmpty():
        roots = connected_components(roots.toDF("a", "b").unionByName(rest))
    return _label(signed, roots)


def remove_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates; all columns stay.

    Rows equal in id and text are kept or dropped together.
    """
    found = find_near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    return drop_rows(docs, found.where(~F.col("kept")), id_col, text_col)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """The sorted hashes of the distinct runs of ``size`` words in ``text``."""
    words, _ = word_hashes(text, fold_case=True)
    size = min(size, len(words))
    runs = np.zeros(max(0, len(words) - size + 1) if size else 0, np.uint64)
    for k in range(size):
        runs = mix(runs + words[k:k + len(runs)])
    return np.unique(runs)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each hash function a * x + b over ``shingles``."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1024):
        values = np.multiply.outer(_FACTORS, shingles[at:at + 1024])
        values += _TERMS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit for each remainder of the hashes: whether an odd number of ``shingles`` has it."""
    counts = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _signer(size: int):
    """Turns batches of texts into their classes, bands and signatures."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, classes, minima = [], [], np.zeros((len(batch), BANDS * ROWS), np.uint64)
            for i, text in enumerate(batch.column("text")):
                found = shingle_set(text.as_py(), size)
                counts.append(len(found))
                classes.append(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                if len(found):
                    minima[i] = min_hashes(found)
            rows = minima.reshape(-1, BANDS, ROWS)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
            for k in range(ROWS):
                bands = mix(bands + rows[:, :, k])
            mixed = mix(minima)
            bits = np.stack([mixed >> np.uint64(k) & np.uint64(1) for k in range(BITS)], axis=2).astype(np.uint8)
            signatures = np.packbits(bits.reshape(len(batch), BITS * BANDS * ROWS), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_key"), pa.array(counts, pa.int64()),
                pa.array(np.array(classes, np.uint64).view(np.int64)), _lists(bands.view(np.int64)), _lists(signatures),
            ], ["doc_id", "text_key", "n_shingles", "class", "bands", "signature"])
    return sign


def _lists(rows: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1)))


def _distance_limit(similarity: float) -> float:
    """The most bits by which the signatures of sets of that similarity differ.

    A min-hash differs with a probability of 1 - similarity, and then each of
    its bits with one half.
    """
    apart = 1 - similarity
    mean, square = apart * BITS / 2, apart * (BITS / 4 + BITS ** 2 / 4)
    return BANDS * ROWS * mean + SLACK * (BANDS * ROWS * (square - mean ** 2)) ** 0.5


def _distance(a: str, b: str, bits: int = BITS * BANDS * ROWS) -> Column:
    """By how many bits two signatures, or sketches of so many ``bits``, differ."""
    longs = bits // 64
    return sum((F.bit_count(F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))) for k in range(longs)), F.lit(0))


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """Each class with the bands, and their numbers of classes, that it shares with others."""
    banded = classes.select("class", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return stored(banded.join(sizes, "band"))


def _pairs_of_few(buckets: DataFrame) -> DataFrame:
    """All pairs of small buckets."""
    few = buckets.where(F.col("size") <= FEW)
    return few.join(few.select("band", F.col("class").alias("b")), "band").where("class < b").select(F.col("class").alias("a"), "b")


def _spokes(buckets: DataFrame) -> DataFrame:
    """The members of each large bucket with its centre: the class that shares buckets with most others."""
    many = buckets.where(F.col("size") > FEW)
    central = many.groupBy("class").agg(F.sum("size").alias("centrality"))
    centres = many.join(central, "class").groupBy("band").agg(
        F.max(F.struct("centrality", "class"))["class"].alias("centre"))
    return stored(many.join(centres, "band").where("class <> centre").select("class", "centre").distinct())


def _alike(pairs: DataFrame, signatures: DataFrame, limit: float) -> DataFrame:
    """The pairs whose signatures don't rule out a link."""
    for end in "ab":
        pairs = pairs.join(signatures.select(F.col("class").alias(end), F.col("signature").alias(f"signature_{end}")), end)
    return pairs.where(_distance("signature_a", "signature_b") <= limit).select("a", "b")


def _pairs_of_outsiders(spokes: DataFrame, roots: DataFrame, read: DataFrame, signatures: DataFrame, size: int,
                        limit: float, percent: int) -> DataFrame:
    """All pairs of classes that share a centre but no component, and may be linked.

    One of each such pair is outside the centre's component, so only these few
    look for partners.  Many are a little too different from all members of a
    large group; the parity sketches tell most of these apart before a pair
    leaves the join.  The members of a large group are dealt to several tasks.
    """
    def root_of(column: str, name: str) -> DataFrame:
        return roots.select(F.col("node").alias(column), F.col("root").alias(name))

    rooted = stored(spokes.join(root_of("class", "root"), "class", "left").join(root_of("centre", "inner"), "centre", "left").select(
        "class", "centre", F.coalesce("root", "class").alias("root"), F.coalesce("inner", "centre").alias("inner")))
    groups = rooted.groupBy("centre").agg(
        F.ceil(F.count(F.lit(1)) / SHARE).cast("int").alias("shares"), F.min("root").alias("low"),
        F.max("root").alias("high")).where("low <> high").select("centre", "shares")
    split = stored(rooted.join(groups, "centre"))
    wanted = stored(signatures.join(split.select("class").distinct(), "class"))
    apart = stored(split.join(_sketches(read, wanted.drop("signature"), size), "class").join(
        wanted.drop("text_key"), "class"))
    outside = apart.where("root <> inner").select(
        "centre", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
        *[F.col(c).alias(f"other_{c}") for c in ("class", "signature", "root", "n", "parity")])
    members = apart.withColumn("share", F.pmod(F.xxhash64("class"), "shares").cast("int"))
    # Sets of n and m shingles, d of them in one set only, have the similarity (n + m - d) / (n + m + d).
    differing = _distance("parity", "other_parity", PARITY_BITS)
    near = ((F.col("root") != F.col("other_root")) & (_distance("signature", "other_signature") <= limit)
            & ((100 + percent) * differing <= (100 - percent) * (F.col("n") + F.col("other_n"))))
    # Of two outsiders, one asks the other.
    once = (F.col("root") == F.col("inner")) | (F.col("class") < F.col("other_class"))
    return stored(members.join(outside, ["centre", "share"]).where(near & once).select(
        F.least("class", "other_class").alias("a"), F.greatest("class", "other_class").alias("b")).distinct())


def _sketches(read: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The number of shingles ``n`` and the ``parity`` sketch of each of the ``wanted`` classes."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _cut(batches, size):
            yield pa.RecordBatch.from_arrays([
                part.column("class"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64())),
            ], ["class", "n", "parity"])

    return _texts(read, wanted).mapInArrow(sketch, "class long, n long, parity array<long>").dropDuplicates(["class"])


def _texts(read: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts, copies included, of the ``wanted`` classes."""
    return read.select("text_key", "text").join(small(wanted), "text_key").select("class", "text")


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Small batches of texts with their shingle sets; each class comes once, however many copies a task reads."""
    seen = set()
    for batch in batches:
        new = []
        for i, one in enumerate(batch.column("class").to_pylist()):
            if one not in seen:
                seen.add(one)
                new.append(i)
        for at in range(0, len(new), 256):
            part = batch.take(pa.array(new[at:at + 256]))
            yield part, [shingle_set(t.as_py(), size) for t in part.column("text")]


def _confirm(pairs: DataFrame, read: DataFrame, signatures: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full sets have the similarity asked for.

    The sets of all ``a`` that are paired with the same ``b`` meet there.  If
    they are many, they are dealt to several meetings, each with the set of ``b``.
    """
    shares = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / SHARE).alias("shares"))
    met = stored(pairs.join(shares, "b").select(
        "a", "b", F.xxhash64("b", F.pmod(F.xxhash64("a"), "shares")).alias("meeting")))
    places = stored(met.select(F.col("a").alias("class"), "meeting", F.lit(True).alias("guest")).unionByName(
        met.select(F.col("b").alias("class"), "meeting", F.lit(False).alias("guest"))).distinct())
    wanted = stored(places.select("class").distinct().join(signatures.select("class", "text_key"), "class"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _cut(batches, size):
            yield pa.RecordBatch.from_arrays([
                part.column("class"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
            ], ["class", "shingles"])

    sets = _texts(read, wanted).mapInArrow(cut, "class long, shingles array<long>")
    meetings = sets.join(small(places), "class").select("meeting", "guest", "class", "shingles").repartition("meeting")
    return stored(meetings.sortWithinPartitions("meeting", "guest", "class").mapInArrow(
        _comparer(percent), "a long, b long"))


def _comparer(percent: int):
    """Compares the sets that meet: each guest's with the host's, which comes first."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting, hosts, last = None, {}, None
        for batch in batches:
            links = []
            rows = zip(*(batch.column(c).to_pylist() for c in ("meeting", "guest", "class")), batch.column("shingles"))
            for at, guest, own, shingles in rows:
                if at != meeting:
                    meeting, hosts, last = at, {}, None
                if guest and own == last:  # a copy of its text, read by another task
                    continue
                found = shingles.values.to_numpy()
                if not guest:
                    hosts[own] = found.copy()
                    continue
                last = own
                for host, others in hosts.items():
                    shared = len(np.intersect1d(found, others, assume_unique=True))
                    if 100 * shared >= percent * (len(found) + len(others) - shared):
                        links.append((own, host))
            yield pa.RecordBatch.from_arrays(
                [pa.array([link[k] for link in links], pa.int64()) for k in range(2)], ["a", "b"])
    return compare


def _label(signed: DataFrame, roots: DataFrame) -> DataFrame:
    """Each document with the smallest id of its component."""
    rooted = signed.select("doc_id", "text_key", "n_shingles", "class").join(
        roots, signed["class"] == roots["node"], "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("root", "class").alias("root"))
    linked = rooted.where("n_shingles > 0")
    lowest = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = rooted.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return linked.join(lowest, "root").select(alone.columns).unionByName(alone).select(
        "doc_id", "text_key", "n_shingles", "component_id",
        (F.col("component_id").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept"))
