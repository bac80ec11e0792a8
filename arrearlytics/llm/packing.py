"""Best-fit packing: put documents into as few training sequences of fixed length as possible.

Documents are encoded where they are read, and only the lengths of their
pieces move on.  Blocks of pieces are packed side by side: best fit, largest
first, gives the start, then a local search empties sequences one after the
other by moving and exchanging pieces between those with room left.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearlytics.llm.common import small, stored
from arrearlytics.llm.tokens import encoder, ranks_path

LENGTH = 1024
END_OF_TEXT = 2
#: Documents that are packed together; each block wastes less than a sequence beyond its pieces' gaps.
BLOCK_ROWS = 16_384

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
         end_id: int = END_OF_TEXT, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens lie in sequences of at most ``length``.

    A document's ids end with ``end_id``.  Documents longer than ``length``
    are cut into pieces of that length, the first of which may be shorter.
    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``
    (its place in the sequence; pieces follow each other without gaps).

    Null and empty texts take one token, ``end_id``.  Rows that repeat an id,
    or have none, are packed like any other.
    """
    path = ranks_path(tokenizer)
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).ids
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encode(text.as_py()) + end
                rows += [(doc_id, n, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for n, (a, b) in enumerate(piece_bounds(len(ids) // 4, length))]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    def fill(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=False, ignore_index=True)
        bins, offsets = pack_lengths(block["length"].to_numpy(), length)
        return block.drop(columns="block").assign(sequence_id=(key[0] << 32) + bins, offset=offsets)

    blocks = max(1, math.ceil(docs.count() / BLOCK_ROWS))
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = stored(read.mapInArrow(cut, _PIECES))
    return _dealt(pieces, blocks).groupBy("block").applyInPandas(fill, f"{_PIECES}, sequence_id long, offset long")


def _dealt(pieces: DataFrame, blocks: int) -> DataFrame:
    """``pieces``, which are stored, with a ``block`` for each: by hash, and equal ones spread over all blocks."""
    key = ["doc_id", "piece", "ids_crc32"]
    equal = stored(pieces.groupBy(F.xxhash64(*key).alias("key")).count().where("count > 1").select("key"))
    # Stored rows keep their partition and order, so a task that runs again numbers them alike.
    numbered = pieces.withColumn("key", F.xxhash64(*key)).withColumn("number", F.monotonically_increasing_id())
    marked = numbered.join(small(equal.withColumn("equal", F.lit(True))), "key", "left")
    salted = F.when(F.col("equal"), F.xxhash64("key", "number")).otherwise(F.col("key"))
    return marked.select(*pieces.columns, F.pmod(salted, F.lit(blocks)).cast("long").alias("block"))


def piece_bounds(total: int, length: int) -> list[tuple[int, int]]:
    """Start and end of each piece of ``total`` tokens; all but the first have ``length``."""
    first = (total - 1) % length + 1
    return [(0, first), *((at, at + length) for at in range(first, total, length))]


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A bin for each of ``lengths``, given largest first, and the place in it."""
    bins = [[i] for i in np.flatnonzero(lengths == capacity)]
    open_bins = best_fit(lengths, range(len(bins), len(lengths)), capacity)
    least = math.ceil(int(lengths[len(bins):].sum()) / capacity)
    bins += empty_bins(open_bins, lengths, capacity, least)
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for k, items in enumerate(bins):
        at = 0
        for i in items:
            number[i], offset[i] = k, at
            at += int(lengths[i])
    return number, offset


def best_fit(lengths: np.ndarray, items: range, capacity: int) -> list[list[int]]:
    """Put each item into the fullest bin that has room for it, else into a new one."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room for exactly r
    for i in items:
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, k = capacity, len(bins)
            bins.append([])
        bins[k].append(i)
        by_room[room - size].append(k)
        rooms |= 1 << (room - size)
    return bins


def empty_bins(bins: list[list[int]], lengths: np.ndarray, capacity: int, least: int) -> list[list[int]]:
    """Exchange items between underfull bins until ``least`` are left or none of them can be emptied.

    The emptiest bin gives one or two items to a fuller bin and takes none,
    one or two smaller ones back.  Each exchange moves length to the fuller
    bin, so the sum of squared fills grows and the search ends.
    """
    size = [int(x) for x in lengths]
    fill = [sum(size[i] for i in b) for b in bins]
    count, before = len(bins), len(bins) + 1
    if count <= least:
        return bins
    units = _Units([k for k in range(count) if fill[k] < capacity], bins, fill, size, capacity)
    while least < count < before:
        before = count
        for low in sorted((k for k in range(len(bins)) if 0 < fill[k] < capacity), key=fill.__getitem__):
            if count <= least:
                break
            if fill[low] == capacity:
                continue
            units.remove(low)
            while bins[low] and (swap := units.best(bins[low], fill[low])):
                given, k, taken = swap
                bins[low] = [i for i in bins[low] if i not in given] + taken
                bins[k] = [i for i in bins[k] if i not in taken] + given
                moved = sum(size[i] for i in given) - sum(size[i] for i in taken)
                fill[low] -= moved
                fill[k] += moved
                units.remove(k)
                units.add([k])
            count -= not bins[low]
            units.add([low])
    return [b for b in bins if b]


class _Units:
    """What bins can give in an exchange (nothing, one item or two), as arrays to search at once."""

    def __init__(self, among: list[int], bins: list[list[int]], fill: list[int], size: list[int], capacity: int):
        self.bins, self.fill, self.size, self.capacity = bins, fill, size, capacity
        # Columns: the bin, the two items or -1, their length, and the bin's room.
        self.table = np.zeros((5, 0), np.int64)
        self.add(among)

    @staticmethod
    def _units(items: list[int]) -> list[list[int]]:
        return [[], *([i] for i in items), *([i, j] for n, i in enumerate(items) for j in items[n + 1:])]

    def best(self, items: list[int], filled: int) -> tuple[list[int], int, list[int]] | None:
        """The exchange that moves most length out of ``items`` into a bin at least as full."""
        owner, one, two, total, room = self.table
        found = None
        for given in self._units(items)[1:]:
            moved = sum(self.size[i] for i in given) - total
            fits = (moved > 0) & (moved <= room) & (self.capacity - room + moved > filled)
            if fits.any():
                at = int(np.argmax(np.where(fits, moved, 0)))
                if found is None or moved[at] > found[0]:
                    found = int(moved[at]), (given, int(owner[at]), [int(i) for i in (one[at], two[at]) if i >= 0])
        return found and found[1]

    def remove(self, k: int) -> None:
        self.table = self.table[:, self.table[0] != k]

    def add(self, among: list[int]) -> None:
        """List what those of the bins can give that are neither empty nor full."""
        fresh = [(k, *(unit + [-1, -1])[:2], sum(self.size[i] for i in unit), self.capacity - self.fill[k])
                 for k in among if 0 < self.fill[k] < self.capacity for unit in self._units(self.bins[k])]
        if fresh:
            self.table = np.concatenate([self.table, np.array(fresh, np.int64).T], axis=1)
