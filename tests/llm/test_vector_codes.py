"""Vector codes against plain sums over whole numbers."""

import math
import random

import numpy as np
import pytest

from arrearlytics.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int, code string, id string, vector string"


def vectors(n=400, width=16):
    rng = random.Random(3)
    centres = [[rng.gauss(0, .2) for _ in range(width)] for _ in range(6)]
    rows = [(i, [float(np.float32(c + rng.gauss(0, .05))) for c in rng.choice(centres)], i % 3) for i in range(n)]
    return rows + [(n + i, rows[7][1], None) for i in range(40)]


def plain_codes(rows, parts, entries, rounds, scale=4096):
    """Codebooks, and by id the code and its squared error."""
    whole = {i: [math.floor(scale * x) for x in v] for i, v, _ in sorted(rows)}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for v in cut.values():
                own[nearest(book, v[p])[1]].append(v[p])
            books[p] = [[sum(c) // len(ps) for c in zip(*ps, strict=True)] if ps else e for e, ps in zip(book, own, strict=True)]
    found = {i: [nearest(b, part) for b, part in zip(books, v, strict=True)] for i, v in cut.items()}
    return books, {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in vectors()], SCHEMA).repartition(5)


@pytest.mark.parametrize(("parts", "entries", "rounds"), [(4, 8, 5), (2, 16, 2), (16, 3, 1)])
def test_codes_equal_plain_sums(table, parts, entries, rounds):
    books, codes = plain_codes(vectors(), parts, entries, rounds)
    learnt = vc.train_codebooks(table, parts=parts, entries=entries, rounds=rounds)
    assert learnt.tolist() == books
    found = vc.encode_vectors(table, learnt, keep=("label",)).collect()
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in found} == codes
    assert len(found) == len(codes) and {r["label"] for r in found} == {0, 1, 2, None}


def test_forgotten_and_clashing_cells_change_nothing(monkeypatch):
    rng = np.random.default_rng(1)
    book, parts = rng.integers(-900, 900, (16, 4)), rng.integers(-900, 900, (3000, 4))
    book[9] = book[4]  # ties go to the first
    squares = np.square(parts[:, None] - book).sum(axis=2)

    def right(find):
        for some in np.array_split(np.arange(len(parts)), 7):
            entry, least = find(parts[some])
            assert (entry == squares[some].argmin(axis=1)).all() and (least == squares[some].min(axis=1)).all()

    right(vc.NearestEntries(book))
    monkeypatch.setattr(vc, "CELLS", 10)
    right(vc.NearestEntries(book))
    monkeypatch.setattr(vc, "mix", lambda hashes: hashes % np.uint64(3))
    right(vc.NearestEntries(book))


def test_odd_vectors(spark, table):
    whole = [.5] * 16
    odd = [(None, whole), (None, None), (900, None), (901, [None] + whole[1:]), (902, [math.nan] + whole[1:]),
           (903, [math.inf] + whole[1:]), (904, []), (905, whole[:5]), (906, [3e9] + whole[1:]), (0, whole), (0, whole)]
    rows = table.unionByName(spark.createDataFrame([(*r, None, "", "", "") for r in odd], SCHEMA))
    books = vc.train_codebooks(rows, parts=4, entries=500, rounds=0)
    assert books.shape == (4, 441, 4) and books[0, -1].tolist() == [2048] * 4  # the row without an id is last
    found = vc.encode_vectors(rows, books[:, :16]).where("vec_id IS NULL OR vec_id >= 900 OR vec_id = 0").collect()
    assert sorted((str(r["vec_id"]), r["code"] is None, r["error"] is None) for r in found) == [
        *[("0", False, False)] * 3, ("904", True, True), ("905", True, True), ("906", True, True), ("None", False, False)]


def test_without_vectors(table):
    for none in (table.limit(0), table.selectExpr("vec_id", "CAST(NULL AS array<float>) AS embedding")):
        assert vc.encode_vectors(none, vc.train_codebooks(none)).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vc.train_codebooks(table, parts=3)
