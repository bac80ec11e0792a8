"""Token ids of texts by a byte-level BPE vocabulary, for use inside Spark tasks."""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import tiktoken

RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are split before merging: contractions, words, numbers, marks and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids an encoder remembers, about 100 MB: the first it meets, and so the frequent ones.
REMEMBERED = 400_000
#: Characters that are encoded at once where words can't be taken one by one.
BLOCK = 1 << 18
#: What the vocabulary takes for white space, and how many in a row are encoded apart.
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_RUN = re.compile(f"{_SPACE}{{10000,}}")
_BETWEEN_WORDS = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")


def ranks_path(folder: str | None = None) -> str:
    """The vocabulary's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


@cache
def encoder(path: str) -> Encoder:
    """The encoder for the ranks in ``path``, loaded once in each Python worker."""
    return Encoder(path)


class Encoder:
    """Encodes texts to ids, as little-endian unsigned 32-bit integers.

    Ids never reach across a single blank between two other characters, so
    most texts are encoded word by word, and frequent words are looked up.
    The vocabulary's added tokens, such as the end-of-text mark, have ids of
    their own; the texts between them are encoded apart.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        # Takes a text as one word, without the search for words, which gives up on very long white space.
        self._encode_word = tiktoken.Encoding("word", pat_str=r"(?s:.+)", mergeable_ranks=ranks,
                                              special_tokens={}).encode_ordinary
        self._after_blank = _Words(lambda word: self._ids(" " + word))
        with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as vocabulary:
            added = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
        self._added = {name: array("I", [number]).tobytes() for name, number in added.items()}
        longest_first = sorted(added, key=len, reverse=True)
        self._split = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split if added else lambda text: [text]

    def ids(self, text: str) -> bytes:
        # Added tokens stand at odd places.
        return b"".join(self._added[part] if n % 2 else self._between(part) for n, part in enumerate(self._split(text)))

    def _between(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not first or first[-1].isspace():
            return self._in_blocks(text)
        try:
            return self._ids(first) + b"".join(map(self._after_blank.__getitem__, rest))
        except _SpaceBesideBlank:
            return self._in_blocks(text)

    def _ids(self, text: str) -> bytes:
        return array("I", self._encode(text)).tobytes()

    def _in_blocks(self, text: str) -> bytes:
        ids, at = [], 0
        for run in _LONG_RUN.finditer(text):
            # The last of several blanks belongs to what follows.
            end = run.end() - (run.end() < len(text))
            ids += [*map(self._ids, _blocks(text[at:run.start()])), array("I", self._encode_word(text[run.start():end])).tobytes()]
            at = end
        return b"".join([*ids, *map(self._ids, _blocks(text[at:]))])


class _SpaceBesideBlank(Exception):
    """A blank has more white space beside it, which may share a token with it."""


class _Words(dict):
    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _SpaceBesideBlank
        ids = self._encode(word)
        if len(self) < REMEMBERED and len(word) < 64:
            self[word] = ids
        return ids


def _blocks(text: str) -> Iterator[str]:
    """``text`` in pieces, cut where no token reaches across."""
    at = 0
    while len(text) - at > BLOCK and (cut := _BETWEEN_WORDS.search(text, at + BLOCK)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]
