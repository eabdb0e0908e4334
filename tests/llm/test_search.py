"""Ranked search against a plain scoring of all documents, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from adspark.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", "...", "Ärger ärger ÄRGER", "same text", "same text", "SAME-TEXT", "common " * 3000, "a1b2 A1B2 　 wide"]


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items):
    held = [(i, Counter(plain_terms(t))) for i, t in docs if plain_terms(t)]
    n, words = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(plain_terms(text))
    out = []
    for item, terms in wanted.items():
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n // words
            parts = (math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            scores.append((-sum(parts), i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:10]) if s < 0]
    return sorted(out)


def prose(rng, size, words=120):
    return " ".join(f"w{int(words * rng.random() ** 3)}" for _ in range(size))


def test_search_matches_plain_ranking(spark):
    rng = random.Random(4)
    texts = [*ODD, *(prose(rng, rng.randint(1, 80)) for _ in range(300))]
    docs = list(enumerate(texts))
    items = [(1, "w1 W2 w3 w80"), (2, None), (3, "nowhere"), (4, "common text"), (5, prose(rng, 40)), (4, "ärger"), (6, "same text")]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, term string").repartition(3)
    got = search.searched(search.index(frame), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == plain_ranking(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search.searched(search.index(docs.limit(0)), items).count() == 0
    assert search.searched(search.index(docs), items.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_blocks_are_skipped_without_losing_documents(monkeypatch, seed):
    monkeypatch.setattr(search, "BLOCK", 4)
    monkeypatch.setattr(search, "RANGE", 32)
    rng, shard = random.Random(seed), search.Shard()
    for i in range(900):
        shard.add(5000 - i, search.terms_of(prose(rng, rng.randint(1, 60), 400)))
    rows = shard.batch(0).to_pylist()
    sizes = np.frombuffer(rows[-1]["starts"], np.int64)
    impact = lambda count, length: 10**9 * count // (1000 * count + 8 * length)
    weights = {r["term"]: max(1, 9000 // r["documents"]) for r in rows[:-1]}
    lists = [search.Postings(r | {"weight": weights[r["term"]]}, sizes, impact) for r in rows[:-1]]
    asked = rng.sample(lists, 25)
    top, score = search.best_of(asked, len(sizes), np.frombuffer(rows[-1]["firsts"], np.int64))
    decompressed = sum(len(p.blocks) for p in asked)
    scores = np.zeros(len(sizes), np.int64)
    for p in asked:
        p.add_to(scores, 0, range(len(p.firsts)))
    want = sorted(range(len(sizes)), key=lambda d: (-scores[d], 5000 - d))[:10]
    assert top.tolist() == [d for d in want if scores[d]] and score.tolist() == [scores[d] for d in want if scores[d]]
    assert decompressed < sum(len(p.firsts) for p in asked)


def test_packed_numbers_come_back():
    numbers = np.array([0, 1, 127, 128, 16383, 16384, 2**21, 2**28, 2**34], np.int64)
    assert search.unpacked(search.packed(numbers)[0]).tolist() == numbers.tolist()
