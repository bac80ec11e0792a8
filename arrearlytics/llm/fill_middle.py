"""Fill-in-the-middle examples: a text's middle part moves to its end, behind marks that say which part is which.

Models trained on such texts learn to fill a gap from both of its sides.
Texts are cut between words and other characters in their UTF-8 bytes; only
the multibyte characters are recorded to tell which code point a byte is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the parts: prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Per cent of the texts that stay as they are, and of the others those whose suffix comes first.
PLAIN, SUFFIX_FIRST = 10, 20
#: Rows whose texts are returned at once, and bytes of a text that are searched at once.
ROWS, BLOCK = 256, 1 << 20

_RESULT = "n_units long, form string, prefix_chars long, middle_chars long, output string"


def fill_middle(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                plain: int = PLAIN, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Each text in a form to train filling gaps with; one row for each row of ``docs``.

    A text's units are its runs of ASCII letters and every other single
    character.  Two cuts between units, drawn from ``seed`` and the row's id
    alone, separate prefix, middle and suffix, each of which may be empty.
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain`` for unchanged texts: empty ones, those that contain
    one of the marks, and ``plain`` per cent of the rest.

    Returns ``doc_id``, ``n_units``, ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points; null for plain texts) and ``output``.
    Null texts count as empty ones.  Rows that repeat an id are cut by the
    same draw, each in its own text; a null id draws like an empty one.
    """
    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                rows = [_arranged(text.as_py(), _draws(seed, key.as_py()), plain, suffix_first)
                        for key, text in zip(part.column("key"), part.column("text"), strict=True)]
                types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)]
                columns[-1] = columns[-1].view(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *columns],
                    ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    read = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    kind = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(arrange, f"doc_id {kind}, {_RESULT}")


def restored(output: Column, form: Column) -> Column:
    """The original text of an ``output`` in the given ``form``."""
    # The parts hold no marks of their own, so the text splits at exactly the three that were added.
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


class Positions:
    """Converts positions among the bytes of a text in UTF-8 to positions among its code points.

    Records where the multibyte characters stand, and by how many bytes all
    of them up to there exceed their number; all else is arithmetic.
    """

    def __init__(self, text: np.ndarray):
        self._bytes = np.flatnonzero(text >= 0xC0)
        first = text[self._bytes]
        excess = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        self._excess = np.concatenate([[0], np.cumsum(excess)])

    def chars(self, at: int) -> int:
        """The number of code points before the byte ``at``, with which one begins."""
        return int(at - self._excess[np.searchsorted(self._bytes, at)])


def _draws(seed: int, key: str) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return [int.from_bytes(digest[k:k + 4]) for k in range(0, 16, 4)]


def _arranged(text: bytes, draws: list[int], plain: int, suffix_first: int) -> tuple:
    data = np.frombuffer(text, np.uint8)
    begins = _unit_begins(data)
    n = int(np.count_nonzero(begins))
    if not text or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= 100 - plain:
        return n, "plain", None, None, text
    first, second = (_nth(begins, cut) for cut in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    parts = [(PREFIX, prefix), (SUFFIX, suffix)]
    form = "psm"
    if draws[3] % 100 < suffix_first:
        form = "spm"
        parts.reverse()
    output = b"".join(mark.encode() + part for mark, part in [*parts, (MIDDLE, middle)])
    at = Positions(data)
    prefix_chars = at.chars(first)
    return n, form, prefix_chars, at.chars(second) - prefix_chars, output


def _unit_begins(data: np.ndarray) -> np.ndarray:
    """Which bytes begin a unit: those that continue neither a character nor a run of letters."""
    letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return begins


def _nth(flags: np.ndarray, n: int) -> int:
    """Where the flag stands that has ``n`` others before it; the end if there is none."""
    for at in range(0, len(flags), BLOCK):
        block = flags[at:at + BLOCK]
        if n < (found := int(np.count_nonzero(block))):
            return at + int(np.flatnonzero(block)[n])
        n -= found
    return len(flags)
