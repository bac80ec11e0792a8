"""Fill-in-the-middle examples against a version that works on code points, and the way back to the text."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrearlytics.llm import fill_middle as fim

TEXTS = [None, "", " ", "word", "two words", "Ünïcode ß and 😀😀 more", "日本語", "a<P>b", "ends <", "S>begins", "<M", "\r\n\t", "x" * 5000,
         "ab1 " * 4000, *[f"Text {i}, né {i * 7} 😀." for i in range(200)]]


def arranged(key, text, seed=1):
    """Form, prefix and middle lengths, output and number of units, unit by unit."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "a", "b", "c") for i, t in enumerate(TEXTS)] + [(5, "a repeated id", "", "", ""), (None, "no id", "", "", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, form string, output string").repartition(3)


@pytest.mark.parametrize("block", [fim.BLOCK, 7])
def test_texts_are_cut_between_units(docs, monkeypatch, block):
    monkeypatch.setattr(fim, "BLOCK", block)
    for key, text in docs.select("doc_id", "text").collect():
        draws = fim._draws(1, "" if key is None else str(key))
        *rest, output = fim._arranged((text or "").encode(), draws, fim.PLAIN, fim.SUFFIX_FIRST)
        assert (*rest, output.decode()) == arranged(key, text)


def test_every_text_comes_back(docs):
    found = fim.fill_middle(docs)
    back = found.select("*", fim.restored(F.col("output"), F.col("form")).alias("back")).collect()
    expected = sorted((str(k), *map(str, arranged(k, t)), t or "") for k, t in docs.select("doc_id", "text").collect())
    assert sorted((str(r[0]), *map(str, r[1:6]), r["back"]) for r in back) == expected
    assert {r["form"] for r in back} == {"psm", "spm", "plain"}


def test_other_shares_and_seeds(docs):
    forms = {r["form"] for r in fim.fill_middle(docs, plain=0, suffix_first=100).where("n_units > 0").collect()}
    assert forms == {"spm", "plain"}  # plain where the text holds a mark
    assert fim.fill_middle(docs, seed=2).exceptAll(fim.fill_middle(docs)).count() > 0
    assert fim.fill_middle(docs.limit(0)).count() == 0


def test_positions_count_code_points():
    text = "aé😀b日"
    at = fim.Positions(np.frombuffer(text.encode(), np.uint8))
    assert [at.chars(len(text[:k].encode())) for k in range(len(text) + 1)] == list(range(len(text) + 1))
