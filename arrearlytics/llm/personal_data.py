"""Personal data: find e-mail and network addresses, card, phone and account numbers in texts.

One pass of an Aho-Corasick automaton over a text finds anchors: at-signs,
digits, schemes and words that announce an account.  Around each anchor a
small parser expands to the span's boundaries and validates it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account")
BASE_KINDS = KINDS[:4]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = "0123456789"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_RUN = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://([^\s/?#@:]+:[^\s/?#@]+)@")
# Blanks are taken whole, or long runs of them would be divided in every possible way.
_ACCOUNT = re.compile(r"(?:\s*+(?:number|no\.?|nr\.?|#))?\s*+[:=#]?\s*+"
                      r"([a-z]{0,4}[0-9][a-z0-9]*(?:[ -][a-z0-9]*[0-9][a-z0-9]*)*)", re.IGNORECASE | re.ASCII)
#: Words that announce an account or identity number.
CUES = ("account", "acct", "iban", "passport", "ssn")

Span = tuple[str, int, int]


def find_spans(text: str) -> list[Span]:
    """Kind, start and end of each piece of personal data, by kind and start; positions count code points.

    Within a kind, spans are the leftmost ones that don't overlap; a candidate
    that fails its check is skipped as a whole.  ``login`` is a user name and
    password in a URL, ``account`` a number of 6 to 34 characters after a word
    that announces it, with a valid checksum if it is an IBAN.
    """
    ends = dict.fromkeys(KINDS, 0)  # where the search of each kind goes on
    found: list[Span] = []
    for last, anchor in _ANCHORS.iter(text):
        for kind, expand in _PARSERS[anchor]:
            if last >= ends[kind] and (span := expand(text, last, ends[kind])):
                start, end, valid = span
                ends[kind] = end
                if valid:
                    found.append((kind, start, end))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end; see :func:`find_spans`) of every row of ``docs``.

    Null and empty texts have no spans.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t.as_py())]
                     for t in batch.column("text")]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    read = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(search, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def _email(text: str, at: int, since: int) -> tuple[int, int, bool] | None:
    start = at
    while start > since and text[start - 1] in _LOCAL:
        start -= 1
    domain = _DOMAIN.match(text, at)
    return (start, domain.end(), True) if start < at and domain else None


def _ip(text: str, at: int, since: int) -> tuple[int, int, bool] | None:
    match = _IP.match(text, at)
    if not match:  # nor does any later digit of this run begin one
        return at, _RUN.match(text, at).end(), False
    return (at, match.end(), all(len(p) < 4 and int(p or "0") < 256 for p in (part.lstrip("0") for part in match[0].split("."))))


def _card(text: str, at: int, since: int) -> tuple[int, int, bool] | None:
    match = _CARD.match(text, at)
    if not match:
        return None
    digits = match[0].replace(" ", "").replace("-", "")
    return at, match.end(), 13 <= len(digits) <= 19 and luhn(digits)


def _phone(text: str, at: int, since: int) -> tuple[int, int, bool] | None:
    match = _PHONE.match(text, at)
    return match and (at, match.end(), 9 <= sum(c in _DIGITS for c in match[0]) <= 15)


def _login(text: str, at: int, since: int) -> tuple[int, int, bool] | None:
    match = _LOGIN.match(text, at - 2)
    return match and (*match.span(1), True)


def _account(text: str, at: int, since: int) -> tuple[int, int, bool] | None:
    match = _ACCOUNT.match(text, at + 1)
    if not match:
        return None
    number = re.sub("[ -]", "", match[1]).upper()
    digits = sum(c in _DIGITS for c in number)
    iban = re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", number)
    return (*match.span(1), 6 <= len(number) <= 34 and digits >= 6 and (not iban or iban_valid(number)))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def iban_valid(number: str) -> bool:
    """Whether an international account number's two check digits are right."""
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


_PARSERS: dict[str, list[tuple[str, Callable]]] = {
    "@": [("email", _email)], "+": [("phone", _phone)], "://": [("login", _login)],
    "digit": [("ip", _ip), ("card", _card)], "cue": [("account", _account)]}


def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for anchor in ("@", "+", "://"):
        anchors.add_word(anchor, anchor)
    for digit in _DIGITS:
        anchors.add_word(digit, "digit")
    for cue in CUES:
        for written in (cue, cue.capitalize(), cue.upper()):
            anchors.add_word(written, "cue")
    anchors.make_automaton()
    return anchors


_ANCHORS = _automaton()

