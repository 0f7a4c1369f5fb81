"""Ranked search against a direct computation of every score."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log

import pytest

from boxpulse.llm import lexical_search as S

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def every_score(docs, queries, top):
    found = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    total, words = sum(1 for _, c in found if c), sum(c.total() for _, c in found)
    out = []
    for item, text in queries.items():
        scores = []
        for doc_id, c in found:
            score = 0
            for term in terms(text):
                weight = int(1000 * log((2 * total + 2) / (2 * sum(1 for _, d in found if term in d) + 1)))
                m = 25 + 75 * c.total() * total // words
                score += weight * (1000000000 * c[term] // (1000 * c[term] + 8 * m))
            scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item, rank + 1, s[3], -s[0]) for rank, s in enumerate(sorted(s for s in scores if s[0] < 0)[:top])]
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    common, rare = ["the", "Of", "Über", "x1", "naïve"], [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(rng.choice(common if rng.random() < 0.6 else rare) + rng.choice(["", ".", "-", "\n"]) for _ in range(n))
    docs = [(2**60 + i, text(rng.randint(1, 40))) for i in range(150)]
    docs += [(i, docs[4][1]) for i in range(30, 5, -1)]
    return docs + [(1, None), (2, ""), (3, " ,;"), (None, docs[9][1]), (4, text(4000)), docs[0]]


@pytest.mark.parametrize("block", [300, S.BLOCK_BYTES])
@pytest.mark.parametrize("passes", [1, 3])
def test_best_documents_equal_those_of_every_score(spark, rows, monkeypatch, block, passes):
    monkeypatch.setattr(S, "BLOCK_BYTES", block)
    queries = {1: rows[4][1], 2: "w3 w3 W3 the the", 3: rows[9][1] + " unheard", 4: "the", 5: "unheard", 6: "", 7: None, 8: rows[20][1]}
    monkeypatch.setattr(S, "PASS_BYTES", sum(len((q or "").encode()) for q in queries.values()) // passes + 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    items = spark.createDataFrame([*queries.items(), (2, queries[2])], "item_id int, text string")
    got = S.search(docs, items, top=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == every_score(rows, queries, 5)


def test_few_accumulators_once_the_best_are_known():
    postings = {b"rare": (S.np.array([3]), S.np.array([100])), b"common": (S.np.arange(50), S.np.full(50, 7))}
    query = S.Query([(b"rare", 1), (b"common", 2)], [(-90, False, 1)])
    scores = S.accumulate(query, postings, 50, 1)
    assert scores[3] == 114 and scores.sum() == 114


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, score string")
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert S.search(none, items).isEmpty()
    assert S.search(spark.createDataFrame([(1, "a")], "doc_id long, text string"), items.limit(0)).isEmpty()
