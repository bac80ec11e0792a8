"""Hashes of a text's words, computed with numpy over its bytes."""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np

#: Bytes that are hashed at once, which bounds memory for very long texts.
SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_AS_IS = np.arange(1, 257, dtype=np.uint64)
_FOLDED = _AS_IS.copy()
_FOLDED[65:91] += np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word: each run without blanks, tabs and line ends.

    With ``fold_case``, A-Z count as a-z.  Equal words have equal hashes.
    """
    if len(text) <= SEGMENT:
        return _segment_hashes(np.frombuffer(text, np.uint8), fold_case)
    data, parts, at = np.frombuffer(text, np.uint8), [], 0
    while at < len(data):
        end = min(at + SEGMENT, len(data))
        if end < len(data):
            blanks = np.flatnonzero(_BLANK[data[at:end]])
            if len(blanks):
                end = at + int(blanks[-1]) + 1
            else:  # inside a word that is longer than a segment
                while end < len(data) and not _BLANK[data[end:end + SEGMENT]].any():
                    end += SEGMENT
                end = min(len(data), end + int(np.argmax(_BLANK[data[end:end + SEGMENT]])) if end < len(data) else end)
                word = text[at:end]
                word = word.translate(bytes(_FOLDED.astype(np.int64) - 1 & 0xFF)) if fold_case else word
                digest = hashlib.blake2b(word, digest_size=8).digest()
                parts.append((np.frombuffer(digest, np.uint64), np.array([at])))
                at = end
                continue
        hashes, starts = _segment_hashes(data[at:end], fold_case)
        parts.append((hashes, starts + at))
        at = end
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def sequence_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base, and their inverses, modulo 2**64."""
    powers, inverses = _powers(max(1 << 12, 1 << (n - 1).bit_length()) if n else 1)
    return powers[:n], inverses[:n]


def _segment_hashes(data: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """A word's hash is its polynomial over the bytes, taken from running sums and shifted to power 0."""
    inside = np.empty(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_not(_BLANK[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = sequence_powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _AS_IS)[data] * powers, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] if len(starts) else sums[:0]), starts


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def up(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return up(_BASE), up(pow(_BASE, -1, 1 << 64))
