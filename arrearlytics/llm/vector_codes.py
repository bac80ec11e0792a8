"""Compressed vectors: each part of a vector is replaced by the number of the nearest entry in that part's codebook.

Codebooks are learnt in rounds over all vectors, in whole numbers, so results
are the same on every run and cluster.  To find nearest entries quickly, a
task lays a coarse grid over each part's space and remembers, for each cell it
meets, the entries that may be nearest somewhere in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearlytics.llm.hashing import mix

#: Parts of a vector, entries of a part's codebook, and rounds of learning.
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are multiplied by it and rounded down to whole numbers.
SCALE = 4096
#: Whole components must be smaller, so that squared distances fit into 64 bits.
LARGEST = 1 << 28
#: Vectors that are compared at once, and cells that a task remembers for each part before it starts anew.
CHUNK, CELLS = 4096, 1 << 18


def train_codebooks(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                    entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Codebooks for ``vectors``: whole numbers by part, entry and position within the part.

    They begin with the vectors of the smallest ids.  Each round assigns every
    part to its nearest entry (the first of equally near ones) and moves each
    entry to the mean of its parts, rounded down; unused ones stay.

    Vectors that are null or have null, infinite or undefined components don't
    count, nor do those of another length than most or with components of
    2**28 / ``scale`` or more.  A repeated id gives one first entry, its
    smallest vector; a null id comes last.  With fewer ids than ``entries``
    there are fewer entries, and none without vectors.
    """
    read = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(_finite("vector"))
    length = read.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
    if length % parts:
        raise ValueError(f"vectors of {length} components don't divide into {parts} equal parts")
    read = read.where(_fits("vector", length, scale))
    first = _first_entries(read, entries, scale)
    books = first.reshape(len(first), parts, length // parts).swapaxes(0, 1).copy()
    for _ in range(rounds if books.size else 0):
        sums = read.select("vector").mapInArrow(
            _summing(books, scale), "part int, entry int, position int, total long, n long").groupBy(
            "part", "entry", "position").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        # One row for each component of the codebooks, whatever the number of vectors.
        for part, entry, position, total, n in sums.collect():
            books[part, entry, position] = int(total) // n
    return books


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, *, id_col: str = "vec_id", vector_col: str = "embedding",
                   keep: tuple[str, ...] = (), scale: int = SCALE) -> DataFrame:
    """``vec_id``, the columns to ``keep``, ``code`` and ``error`` of each vector.

    ``code`` has a byte for each part, the number of its nearest entry;
    ``error`` is the squared distance to these entries.  Rows whose vector is
    null or has null, infinite or undefined components are left out.  Vectors
    that don't fit the codebooks in length or size have neither code nor error.
    """
    parts, entries, width = codebooks.shape
    if entries > 256:
        raise ValueError("a code's byte can't number more than 256 entries")
    read = vectors.select(F.col(id_col).alias("vec_id"), *keep, F.col(vector_col).alias("_vector")).where(_finite("_vector"))
    fits = _fits("_vector", parts * width if codebooks.size else -1, scale)
    others = [f for f in read.schema.fields if f.name != "_vector"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntries(book) for book in codebooks]
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                some = batch.slice(at, CHUNK)
                found = [find(part) for find, part in zip(nearest, _parts(some.column("_vector"), codebooks, scale), strict=True)]
                codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                errors = np.sum([distance for _, distance in found], axis=0)
                yield pa.RecordBatch.from_arrays(
                    [*[some.column(f.name) for f in others], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)],
                    [*[f.name for f in others], "code", "error"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others) + ", code binary, error long"
    rest = read.where(~fits).drop("_vector").withColumns(
        {"code": F.lit(None).cast("binary"), "error": F.lit(None).cast("long")})
    return read.where(fits).mapInArrow(encode, schema).unionByName(rest)


class NearestEntries:
    """Finds the nearest of a codebook's entries for each of many parts, and its squared distance.

    An entry can't be nearest anywhere in a grid cell if even its least
    distance to the cell exceeds another entry's greatest one.  The entries
    left over are remembered by the cell's hash, and only they are compared
    with the parts in it.
    """

    def __init__(self, book: np.ndarray):
        self._book = book
        # Cells about as wide as the entries are spread in one dimension.
        self._shift = np.int64(int(book.std()).bit_length()) if book.size else np.int64(0)
        self._forget()

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells = parts >> self._shift
        hashes = np.zeros(len(cells), np.uint64)
        for position in range(cells.shape[1]):
            hashes = mix(hashes + cells[:, position].view(np.uint64))
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = self._places(keys, cells[first])
        # Of two cells with the same hash, only one is remembered; the other's parts meet all entries.
        may_be = self._near[at][which] | (self._cells[at][which] != cells).any(axis=1)[:, None]
        row, entry = np.nonzero(may_be)
        distances = np.square(parts[row] - self._book[entry]).sum(axis=1)
        begins = np.searchsorted(row, np.arange(len(parts)))
        least = np.minimum.reduceat(distances, begins) if len(parts) else distances
        hits = np.flatnonzero(distances == least[row])
        return entry[hits[np.searchsorted(row[hits], np.arange(len(parts)))]], least

    def _places(self, keys: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Where the cells with these hashes are remembered; new ones are added."""
        if len(self._keys) > CELLS:
            self._forget()
        at = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == keys[inside]
        if not known.all():
            new = ~known
            self._keys = np.insert(self._keys, at[new], keys[new])
            self._cells = np.insert(self._cells, at[new], cells[new], axis=0)
            self._near = np.insert(self._near, at[new], self._candidates(cells[new]), axis=0)
            at = np.searchsorted(self._keys, keys)
        return at

    def _candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries no other one beats everywhere in it."""
        low = (cells << self._shift)[:, None, :]
        high = low + (np.int64(1) << self._shift) - 1
        below, above = low - self._book, self._book - high
        least = np.square(np.maximum(np.maximum(below, above), 0)).sum(axis=2)
        most = np.square(np.maximum(np.abs(below), np.abs(above))).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def _forget(self) -> None:
        entries, width = self._book.shape
        self._keys, self._cells = np.zeros(0, np.uint64), np.zeros((0, width), np.int64)
        self._near = np.zeros((0, entries), bool)


def _finite(vector: str) -> Column:
    # An undefined number is greater than all others.
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def _fits(vector: str, length: int, scale: int) -> Column:
    return (F.size(vector) == length) & F.forall(vector, lambda x: F.abs(x) < LARGEST / scale)


def _whole(values: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(values.astype(np.float64) * scale).astype(np.int64)


def _first_entries(read: DataFrame, entries: int, scale: int) -> np.ndarray:
    """The smallest vector of each of the smallest ids."""
    found: dict = {}
    rest = read
    while len(found) < entries and (rows := rest.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()):
        for key, vector in rows:
            found.setdefault(key, vector)
        last = rows[-1]["id"]
        if last is None:
            break
        rest = read.where((F.col("id") > F.lit(last)) | F.col("id").isNull())
    return _whole(np.array(list(found.values())[:entries]), scale)


def _parts(column: pa.ListArray, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """The whole components of a batch of vectors, by part, vector and position."""
    parts, _, width = codebooks.shape
    values = _whole(column.flatten().to_numpy(zero_copy_only=False), scale)
    return np.ascontiguousarray(values.reshape(-1, parts, width).swapaxes(0, 1))


def _summing(codebooks: np.ndarray, scale: int):
    """Adds up the parts assigned to each entry; each task returns one row for each component of the entries used."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntries(book) for book in codebooks]
        totals, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                for k, part in enumerate(_parts(batch.slice(at, CHUNK).column("vector"), codebooks, scale)):
                    entry, _ = nearest[k](part)
                    np.add.at(totals[k], entry, part)
                    counts[k] += np.bincount(entry, minlength=codebooks.shape[1])
        part, entry, position = np.nonzero(np.broadcast_to(counts[:, :, None] > 0, totals.shape))
        columns = [part.astype(np.int32), entry.astype(np.int32), position.astype(np.int32),
                   totals[part, entry, position], counts[part, entry]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["part", "entry", "position", "total", "n"])
    return add_up
