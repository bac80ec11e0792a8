"""Secrets against a plain search with the same patterns. All credentials here are made up for the test."""

import re

import pytest

from arrearlytics.llm import secrets

KEY = "Zx9" + "aB3dE5gH" * 4
HEX = "0123456789abcdef" * 2
TEXTS = [
    None, "", "nothing here", 'token = "abcdef123" and 😀 Password:hunter22', "token=token:abcdefgh", "secret: ab", "API_KEY='a.b/c+d='",
    f"AKIA{'Q7' * 8}", f"AKIA{'Q7' * 7}", f"AKIAAKIA{'Q7' * 8}", f"é{HEX} {HEX[:23]}", f"{HEX}G{HEX}", "token = " * 500 + "abcdefgh",
    f"key {KEY}", f"user: someone\n😀 {KEY}", f"{KEY} " + "far away " * 40 + " user: someone", f"host = db.example.com {KEY} client_id=abc",
    "user: someone host: db.example.com", "login: mia password: correct-horse", KEY.lower() + " user: someone", "deadbeef " * 3000 + HEX,
    ("secret=abcdef " + HEX + "\n") * 2000,
]


def base_spans(text):
    found = [("assign", m.start(), m.end()) for m in re.finditer(
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, t, "k", "f") for i, t in enumerate(TEXTS)] + [(3, TEXTS[6], "", ""), (3, TEXTS[3], "", ""), *[(None, TEXTS[14], "", "")] * 3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string, found string").repartition(4)
    return [(r["doc_id"], [tuple(s) for s in r["spans"]]) for r in secrets.find_secrets(docs).collect()]


def test_base_kinds_equal_a_plain_search(found):
    assert len(found) == len(TEXTS) + 5
    for i, text in enumerate(TEXTS):
        expected = base_spans(text or "")
        assert expected in [[s for s in spans if s[0] in secrets.BASE_KINDS] for k, spans in found if k == i]
    assert sorted(len(spans) for k, spans in found if k == 3) == [1, 2, 2]


def test_parts_of_credentials_need_their_other_half(found):
    def weak(i):
        return [(kind, (TEXTS[i])[start:end]) for k, spans in found if k == i
                for kind, start, end in spans if kind not in secrets.BASE_KINDS]

    assert weak(13) == weak(15) == weak(17) == weak(19) == []
    assert weak(14) == [("identifier", "user: someone"), ("key", KEY)]
    assert weak(16) == [("endpoint", "host = db.example.com"), ("key", KEY), ("identifier", "client_id=abc")]
    assert weak(18) == [("identifier", "login: mia")]
    assert [len(spans) for k, spans in found if k is None] == [2, 2, 2]


def test_without_rows(spark):
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id string, text string")).count() == 0
