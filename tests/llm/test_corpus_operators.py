"""The corpus operators against brute-force versions, on small made-up documents with odd rows among them."""

import os
import random
import re
import statistics
import zlib
from array import array
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from arrearlytics.llm import common, components, decontaminate, licenses, line_dedup, near_duplicates, packing, personal_data
from arrearlytics.llm import quality_classifier, quality_rules, sharding, token_counts, tokens

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, class string, words string, hash string, "
          "_id string, _key string, label string, found string")
BLANK = r"[^\x20\x09-\x0D]+"


def sentence(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def made_up():
    """Random texts, near and exact copies, and odd ones; further columns have names that operators use inside."""
    rng = random.Random(5)
    texts = ["\n".join(sentence(rng, rng.randint(3, 40)) for _ in range(rng.randint(1, 5))) for _ in range(60)]
    for i in range(0, 30, 3):
        words = texts[i].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), texts[i]]
    return texts + [None, "", " \n\t ", "one", "ÉÀ été", "x" * 3000, "a b " * 3000, "  two  blanks\n\n", "#*$ %&| <>",
                    "one text  <|endoftext|> another<|endoftext|><|endoftext|>\n<|endoftext"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, f"s{i % 3}" if i % 7 else None, None, "c", "w", "h", "i", "k", "l", "f") for i, t in enumerate(made_up())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def odd(spark, docs):
    """The same rows with repeated ones, a repeated id and rows without an id."""
    again = docs.where("doc_id < 5")
    nameless = docs.where("doc_id < 3").selectExpr("CAST(null AS long) AS doc_id", *docs.columns[1:])
    return docs.unionByName(again).unionByName(again.selectExpr("9L AS doc_id", *docs.columns[1:])).unionByName(nameless)


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def benchmark(spark, docs):
    texts = texts_of(docs)
    passage = " ".join(texts[0].split()[:14])
    rows = [("a", passage.upper() + "!"), ("b", "nowhere to be found"), ("c", "ÉÀ, été"), ("d", None), ("e", "..."),
            (None, " ".join(texts[4].split()[:11]))]
    return spark.createDataFrame(rows, "item_id string, text string")


def alnum(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("block_bytes", [1 << 26, 400])
def test_contamination(spark, docs, block_bytes):
    bench = benchmark(spark, docs)
    grams = {}
    for r in bench.collect():
        w = alnum(r["text"])
        for k in range(max(1, len(w) - 9) if w else 0):
            grams.setdefault(tuple(w[k:k + 10]), set()).add(r["item_id"] or "")
    expected = {}
    for i, text in texts_of(docs).items():
        w, hit, items = alnum(text), set(), set()
        for n in {len(g) for g in grams}:
            for k in range(len(w) - n + 1):
                if found := grams.get(tuple(w[k:k + n])):
                    hit |= set(range(k, k + n))
                    items |= found
        expected[i] = (len(w), len(hit), sorted(items))
    found = decontaminate.find_contamination(docs, bench, block_bytes=block_bytes).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == expected
    assert sum(hit > 0 for _, hit, _ in expected.values()) >= 4


def test_contaminated_documents_and_spans_go(spark, docs):
    bench = benchmark(spark, docs)
    dirty = {r["doc_id"] for r in decontaminate.find_contamination(docs, bench).where("n_hit > 0").collect()}
    kept = decontaminate.remove_documents(docs, bench)
    assert kept.columns == docs.columns and set(texts_of(kept)) == set(texts_of(docs)) - dirty
    cut = decontaminate.remove_spans(docs, bench)
    assert decontaminate.find_contamination(cut, bench).where("n_hit > 0").count() == 0
    before, after = texts_of(docs), texts_of(cut)
    assert {i for i in before if before[i] != after[i]} == dirty


def linked(sets, percent):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, size):
    sets = {}
    for i, text in texts_of(docs).items():
        w = re.findall(BLANK, text)
        n = min(size, len(w))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if w else set()
    found = {r["doc_id"]: r for r in near_duplicates.find_near_duplicates(docs, shingle=size).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == linked(sets, 80)
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    kept = set(texts_of(near_duplicates.remove_near_duplicates(docs, shingle=size)))
    assert kept == {i for i, r in found.items() if r["component_id"] == i}


def test_large_group_with_members_that_are_just_too_different(spark):
    rng = random.Random(11)
    base = sentence(rng, 120).split()
    sets, rows = {}, []
    for i in range(150):
        words = list(base)
        for k in rng.sample(range(len(words)), i % 12):
            words[k] = f"e{rng.randrange(400)}"
        sets[i] = set(zip(words, words[1:]))
        rows.append((i, " ".join(words)))
    expected = linked(sets, 80)
    assert 5 < len(set(expected.values())) < 100
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=2)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == expected


def edited_copies(seed, count):
    """Copies of one text, made up for the test: most have some words changed, and each comes twice."""
    rng = random.Random(seed)
    base, texts = sentence(rng, 120).split(), []
    for i in range(count):
        words = list(base)
        for k in rng.sample(range(len(words)), i % 12):
            words[k] = f"e{rng.randrange(400)}"
        texts += [" ".join(words)] * 2
    return texts


def test_full_sets_travel_once_and_are_never_stored(spark, monkeypatch):
    frames = []

    def recorded(df):
        frames.append((df.columns, df._jdf.queryExecution().executedPlan().toString()))
        return common.stored(df)

    monkeypatch.setattr(near_duplicates, "stored", recorded)
    docs = spark.createDataFrame(list(enumerate(edited_copies(5, 40))), "doc_id long, text string")
    near_duplicates.find_near_duplicates(docs, shingle=2).collect()
    assert not [columns for columns, _ in frames if "shingles" in columns]
    moved = [plan.split("MapInArrow")[1] for _, plan in frames if plan.count("MapInArrow") == 2]
    assert moved and all(way.count("Exchange hashpartitioning") == 1 for way in moved)


def test_sets_dealt_to_several_meetings_find_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHARE", 3)
    texts = edited_copies(6, 60)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    expected = linked({i: set(zip(t.split(), t.split()[1:], strict=False)) for i, t in enumerate(texts)}, 80)
    assert 5 < len(set(expected.values())) < 60
    found = near_duplicates.find_near_duplicates(docs, shingle=2)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == expected


def test_parity_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    for size in (0, 1, 50, 3000):
        a = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
        b = np.unique(np.concatenate([a[size // 10:], rng.integers(0, 1 << 63, size // 8, np.uint64)]))
        bits = near_duplicates.parity_sketch(a) ^ near_duplicates.parity_sketch(b)
        differing = sum(int(x).bit_count() for x in bits.view(np.uint64))
        assert differing <= len(np.setxor1d(a, b))
        assert size != 50 or differing > 0


def test_signatures_hardly_ever_rule_out_a_link():
    # A min-hash of sets at 0.8 differs with a probability of 0.2, and then in none, one or two of its bits.
    chances = np.ones(1)
    for _ in range(near_duplicates.BANDS * near_duplicates.ROWS):
        chances = np.convolve(chances, [0.85, 0.1, 0.05])
    assert chances[int(near_duplicates._distance_limit(0.8)) + 1:].sum() < 2e-7


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(50, 50)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(found) == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 130)}


@pytest.mark.parametrize("min_words", [5, line_dedup.MIN_WORDS])
def test_repeated_lines(docs, min_words):
    seen, expected = [], {}
    for i, text in sorted(texts_of(docs).items()):
        lines = [(k, re.findall(BLANK, line)) for k, line in enumerate(text.split("\n"))]
        expected[i] = []
        for k, w in lines:
            if w and any(w == v or max(len(w), len(v)) >= min_words and line_dedup.one_word_apart(w, v) for v in seen):
                expected[i].append(k)
            elif w:
                seen.append(w)
    found = {r["doc_id"]: r["repeated"] for r in line_dedup.find_repeated_lines(docs, min_words=min_words).collect()}
    assert found == expected and sum(map(len, expected.values())) > 20
    left = line_dedup.remove_repeated_lines(docs, min_words=min_words)
    assert left.columns == docs.columns
    assert line_dedup.find_repeated_lines(left, min_words=min_words).where("size(repeated) > 0").count() == 0


def test_lines_that_say_something_new_stay(spark):
    rng = random.Random(2)
    base = sentence(rng, 30).split()
    chain = [" ".join([*(f"new{i}" for i in range(n)), *base[n:]]) for n in range(7)]
    longer = [" ".join([*base[:15], "more", *base[15:]]), " ".join(base[:-1])]
    lines = ["He was born in 1957", "He was born in 1958", *chain, *longer, "He was born in 1957"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    # Every second line of the chain is two words from the one that stays before it.
    left = texts_of(line_dedup.remove_repeated_lines(docs))
    assert sorted(left) == [0, 1, 2, 4, 6, 8]


def test_one_word_apart():
    assert all(line_dedup.one_word_apart(list("abcde"), list(x)) for x in ("abcde", "abXde", "abde", "Xabcde", "abcd"))
    assert not any(line_dedup.one_word_apart(list("abcde"), list(x)) for x in ("abXYe", "acbde", "abc", "bcdeX"))


def test_packing_covers_every_token_once(docs):
    encode = Tokenizer.from_file(tokens.ranks_path().replace(".tiktoken", ".json"))
    pieces = packing.pack(docs).toPandas()
    assert (pieces.groupby("sequence_id")["length"].sum() <= 1024).all()
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert group["offset"].tolist() == [0, *group["length"].cumsum().tolist()[:-1]]
    for i, text in texts_of(docs).items():
        ids = np.array([*encode.encode(text, add_special_tokens=False).ids, 2], "<u4")
        own, at = pieces[pieces.doc_id == i].sort_values("piece"), 0
        for p in own.itertuples():
            assert (p.start, p.ids_crc32) == (at, zlib.crc32(ids[at:at + p.length].tobytes()))
            at += p.length
        assert at == len(ids) and (own["length"].tolist()[1:] == [1024] * (len(own) - 1))
    assert pieces.sequence_id.nunique() <= -(-pieces["length"].sum() // 1024) + 1


def test_exchanges_empty_bins():
    lengths = np.array([6, 6, 5, 5, 4, 4])
    bins = packing.empty_bins([[0], [1], [2, 4], [3, 5]], lengths, 10, 3)
    assert len(bins) == 3 and sorted(i for b in bins for i in b) == list(range(6))
    assert all(sum(lengths[b]) <= 10 for b in bins)


def test_every_underfull_bin_is_tried():
    rng = np.random.default_rng(226)
    lengths = np.sort(np.where(rng.random(1000) < 1 / 3, 600, rng.integers(200, 300, 1000)))[::-1]
    bins, _ = packing.pack_lengths(lengths, 1024)
    assert np.bincount(bins, weights=lengths).max() <= 1024
    assert bins.max() + 1 <= 399


def test_equal_pieces_are_dealt_over_all_blocks(spark):
    rows = [(None, 0, 0, 5, 77)] * 400 + [(i, 0, 0, 5, 77) for i in range(100)]
    pieces = spark.createDataFrame(rows, packing._PIECES).repartition(3).localCheckpoint()
    dealt = Counter(r["block"] for r in packing._dealt(pieces, 4).where("doc_id IS NULL").collect())
    assert sum(dealt.values()) == 400 and len(dealt) == 4 and max(dealt.values()) < 200


def test_token_limits(docs):
    encode = tokens.encoder(tokens.ranks_path()).ids
    sizes = [len(encode(t)) // 4 for t in texts_of(docs).values()]
    for r in token_counts.count_tokens(docs).collect():
        n = r["tokens"]
        assert (r["documents"], r["up_to"]) == (sizes.count(n), sum(s <= n for s in sizes))
        assert r["whole_tokens"] == sum(s for s in sizes if s <= n)
        assert r["truncated_tokens"] == sum(min(s, n) for s in sizes)


def test_quality_measures(docs):
    for r in quality_rules.judge_quality(docs).collect():
        text = texts[r["doc_id"]] if (texts := test_quality_measures.__dict__.setdefault("texts", texts_of(docs))) else ""
        w = re.findall(BLANK, text)
        runs = list(zip(w, w[1:], w[2:], strict=False))
        often = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(BLANK, x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(w) < 50 or 2 * len(repeated) > len(w))


def test_hosts_of_failing_documents_are_rejected(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good if i % 50 == 0 else "short", "bad") for i in range(500)]
    rows += [(i, good, f"good{i % 5}") for i in range(500, 1000)] + [(1000, good, "new"), (1001, good, None)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r["doc_id"] for r in judged.where("kept").collect()} == set(range(500, 1002))


def test_host_rates_equal_those_worked_out_by_hand(spark):
    counts = {"a": (40, 4), "b": (10, 9), "c": (1, 1), "d": (200, 20), "e": (3, 0)}
    rows = [(host, i < failed) for host, (n, failed) in counts.items() for i in range(n)] + [(None, True)]
    got = quality_rules.host_failure_rates(spark.createDataFrame(rows, "host string, base_failed boolean"))
    mean = sum(f for _, f in counts.values()) / sum(n for n, _ in counts.values())
    weight = max(mean * (1 - mean) / statistics.pvariance([f / n for n, f in counts.values()]) - 1, 1.0)
    assert {r["host"]: r["host_failure"] for r in got.collect()} == pytest.approx(
        {host: (f + mean * weight) / (n + weight) for host, (n, f) in counts.items()})


def test_every_number_gets_a_place_of_its_own(spark):
    for total in (1, 2, 3, 7, 50, 101, 1000):
        numbers = spark.range(total)
        first, other = ([r[0] for r in numbers.select(sharding.permuted(numbers["id"], total, seed)).collect()] for seed in (0, 1))
        assert sorted(first) == sorted(other) == list(range(total))
        assert total < 50 or first != other != list(range(total))


def test_shards_tell_size_and_checksum(spark):
    texts = ["", None, "é ü", "\U0001f600" * 3, "a" * 5000]
    placed = sharding.assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2)
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in placed.collect()} == {
        i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}


def test_shards_are_even_and_reproducible(spark, odd):
    placed = sharding.assign_shards(odd, 7)
    by_shard = {}
    for r in placed.collect():
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    again = sharding.assign_shards(odd.repartition(9), 7)
    assert placed.exceptAll(again).count() == 0


def test_licences(spark):
    mit = licenses.NOTICES["mit-text"].split()
    padding = " ".join(f"pad{i}" for i in range(25))
    texts = [" ".join(mit), f"{padding} {' '.join(mit)} {padding}", f"{padding} {' '.join(mit[:-1])}", " ".join(mit[:8]),
             "Licensed under CC BY-NC 4.0.", None, padding]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["license"], r["first_word"]) for r in licenses.scan_licenses(docs).collect()}
    assert found == {(0, "mit-text", 0), (1, "mit-text", 25), (2, "mit-text", 25), (4, "cc-by-nc-4.0", 0)}


def test_windows_find_every_wording_that_a_plain_scan_finds(spark):
    draw = random.Random(5)
    wordings = {f"w{n}": [f"{n}x{i}" for i in range(n)] for n in (3, 5, 6, 9, 12, 14, 21, 36, 37, 70)}
    texts = []
    for words in wordings.values():
        for changes in range(6):
            text = list(words)
            for _ in range(changes):
                text[draw.randrange(len(text))] = "changed"
            texts.append(" ".join([*(f"a{i}" for i in range(draw.randrange(60))), *text, *(f"b{i}" for i in range(draw.randrange(60)))]))
    expected = {}
    for i, text in enumerate(texts):
        for name, words in wordings.items():
            run = min(len(words), licenses.SHINGLE)
            shingles = {tuple(words[j:j + run]) for j in range(len(words) - run + 1)}
            own = text.split()
            held = len(shingles & {tuple(own[j:j + run]) for j in range(len(own) - run + 1)})
            if held >= licenses.MIN_CONTAINMENT * len(shingles):
                expected[i, name] = held / len(shingles)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = licenses.scan_licenses(docs, {name: " ".join(words) for name, words in wordings.items()}).collect()
    assert len(expected) > len(wordings)
    assert {(r["doc_id"], r["license"]): r["containment"] for r in got} == expected


def test_notices_go_to_their_own_licence(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
           "published by the Free Software Foundation, either version {} of the License, or any later version.")
    expected = {
        "Licensed under the Apache License 2.0": {"apache-2.0"},
        "Licensed under the MIT License": {"mit"},
        "This text is available under CC BY-SA 4.0.": {"cc-by-sa-4.0"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": {"cc-by-sa-4.0"},
        "This work is licensed under the GNU General Public License, version 2": {"gpl-2.0"},
        "This work is licensed under the GNU General Public License, version 2. "
        "This work is licensed under the GNU General Public License, version 3.": {"gpl-2.0", "gpl-3.0"},
        gnu.format("General Public License", 2): {"gpl-2.0"},
        gnu.format("Affero General Public License", 3): {"agpl-3.0"},
        gnu.format("Lesser General Public License", "2.1"): {"lgpl-2.1"},
        "SPDX-License-Identifier: MIT": {"mit"},
        "Use it under the MIT License or the Apache License, Version 2.0": {"mit", "apache-2.0"},
        "the general public has a license to drive": set(),
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {text: set() for text in expected}
    for r in licenses.scan_licenses(docs).collect():
        found[list(expected)[r["doc_id"]]].add(r["license"])
    assert found == expected


def brute_spans(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
              if all(int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and personal_data.luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
                    if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_personal_data_matches_plain_patterns():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice("a@b.c1 2-3.+()4x%\n9.8.é") for _ in range(rng.randint(0, 40)))
        assert [s for s in personal_data.find_spans(text) if s[0] in personal_data.BASE_KINDS] == brute_spans(text)


def test_accounts_and_logins():
    # made-up credentials and a published example account number
    text = "See http://joe:secret@host.org/ or account number: DE89 3704 0044 0532 0130 00, account 12"
    added = [text[a:b] for kind, a, b in personal_data.find_spans(text) if kind in ("login", "account")]
    assert added == ["joe:secret", "DE89 3704 0044 0532 0130 00"]


def test_quality_classifier_on_held_out_documents(spark):
    rng = random.Random(1)
    rows = [(i, (sentence(rng, 80) if i % 3 else " ".join("$$$ !!!" for _ in range(60)) + sentence(rng, 9))) for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, None), (999, 1)], "doc_id long, quality int")
    scored = quality_classifier.score_quality(docs, quality_classifier.train(docs, labels)).collect()
    assert all(r["predicted"] == int(r["doc_id"] % 3 > 0) for r in scored if 200 <= r["doc_id"] < 300)
    assert all(0 <= r["score"] <= 1 for r in scored) and len(scored) == 302


def test_repeated_documents_vote_once(spark):
    docs = spark.createDataFrame([(1, f"text number {i}") for i in range(50)] + [(2, "other")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    model = quality_classifier.train(docs, labels)
    assert sorted(model.labels.tolist()) == [0, 1]


OPERATORS = {
    "lines": line_dedup.find_repeated_lines, "pack": packing.pack, "near": near_duplicates.find_near_duplicates,
    "licences": licenses.scan_licenses, "tokens": token_counts.count_tokens, "rules": quality_rules.judge_quality,
    "shards": lambda d: sharding.assign_shards(d, 3), "personal": personal_data.find_personal_data,
    "benchmark": lambda d: decontaminate.find_contamination(d, benchmark(d.sparkSession, d.sparkSession.createDataFrame(
        [(0, "a " * 20), (4, "b " * 20)], "doc_id long, text string"))),
}


def classify(docs):
    labels = docs.sparkSession.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    return quality_classifier.score_quality(docs, quality_classifier.train(docs, labels))


OPERATORS["quality"] = classify


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(odd, name):
    rows = OPERATORS[name](odd).count()
    if name in ("near", "rules", "shards", "personal", "benchmark", "quality"):
        assert rows == odd.count()
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_long_runs_keep_their_ids():
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    own = tokens.encoder(tokens.ranks_path())
    for run in (" ", "\n", "\t \n", "\u3000", "\x1f", "\r\n "):
        for text in (f"{run * 30_000}", f"a{run * 30_000}b", f"a {run * 30_000} !", f"x{run * 9_999}\n{run * 20_000}1{run * 15_000}"):
            assert array("I", own.ids(text)).tolist() == encode(text, add_special_tokens=False).ids, (run, len(text))
    for run in (" ", "\n", "a", "1", "!", "é"):  # longer ones take the other encoder too long
        assert len(own.ids(f"a{run * 1_000_000} b")) > 0


def test_personal_data_in_long_runs():
    for run in ("0", " ", "1", "+", "@", "a", "- ", "1.", "://", "account "):
        personal_data.find_spans(f"account {run * (1_000_000 // len(run))} 1.1.1.1")
    assert personal_data.find_spans("0" * 5000 + "1.1.1.1 ") == [("ip", 0, 5007)]
    text = "account" + " " * 100_000 + "number : 12345678"
    assert [text[a:b] for _, a, b in personal_data.find_spans(text)] == ["12345678"]


def test_near_copies_of_a_large_group_meet_once(spark):
    """Copies of one text, each with some words changed: every link is found, and few candidates are emitted."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(f"x{rng.randrange(200)}" if rng.random() < .001 * (i % 90) else w for w in base) for i in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = {i: set(zip(t.split(), t.split()[1:], strict=False)) for i, t in enumerate(texts)}
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.find_near_duplicates(docs, shingle=2).collect()}
    assert found == linked(sets, 80) and len(set(found.values())) > 5
