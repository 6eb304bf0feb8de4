"""Ranked search against brute force, and how many documents the ball trees skip."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm import lexical_search
from cohortlens.llm.lexical_search import BallTree, Hits, ranked_search, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return TERM.findall(lower)


def brute_force(docs: list[tuple], items: dict, k: int) -> list[tuple]:
    counted = [(i, Counter(_terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for i, c in counted:
            norm = 10 + (90 * sum(c.values()) * n_docs) // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * norm)) for t in set(_terms(text)) if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_terms_follow_the_pattern():
    text = "".join(map(chr, range(1, 0x250))) + " ΑΒΓ x y İ A1_b2"
    assert [t.decode() for t in terms_of(text)] == _terms(text)
    assert terms_of(None) == terms_of("") == terms_of(" ,.") == []


@pytest.mark.parametrize("vocabulary, cells", [(8192, 1 << 24), (20, 2000)])
def test_hits_equal_brute_force(spark, monkeypatch, vocabulary, cells):
    monkeypatch.setattr(lexical_search, "VOCABULARY", vocabulary)  # several blocks of queries
    monkeypatch.setattr(lexical_search, "CELLS", cells)  # several trees in a task
    pick = random.Random(1)
    word = lambda: f"W{int(pick.paretovariate(0.6)) % 300}"
    text = lambda n: " ".join(word() for _ in range(n))
    docs = [(i, text(pick.randint(1, 60))) for i in range(400)]
    docs += [(i, docs[7][1]) for i in range(400, 460)]  # ties
    docs += [(500, None), (501, ""), (502, ".,"), (None, docs[3][1]), (503, text(20_000)), (504, "w1 grüße")]
    items = {i: text(30) for i in range(12)} | {20: docs[7][1], 21: None, 22: "nowhere", 23: "GRüßE!", None: "w1"}
    asked = spark.createDataFrame([(i, t, "clash") for i, t in items.items()], "item_id long, text string, score string")
    corpus = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int").repartition(3)
    found = [tuple(r) for r in ranked_search(corpus, asked, 10).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(found, key=order) == sorted(brute_force(docs, {k: v for k, v in items.items() if k is not None}, 10)
                                              + brute_force(docs, {None: "w1"}, 10), key=order)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search(docs.limit(0), items).collect() == []
    assert ranked_search(docs, items.limit(0)).collect() == []


def test_balls_of_other_topics_are_skipped():
    pick = np.random.default_rng(2)
    topic = np.repeat(np.arange(20), 100)
    matrix = np.zeros((2000, 400), np.int32)
    for row, t in enumerate(topic):
        matrix[row, t * 20 + pick.choice(20, 8, replace=False)] = pick.integers(1, 1000, 8)
    tree = BallTree(pick.permutation(matrix))
    hits = Hits(np.arange(60, 70), np.full(10, 7), 10)
    assert hits.search(tree, np.arange(2000)) <= 250
    assert hits.scores.tolist() == sorted((matrix[:, 60:70].sum(1) * 7).tolist(), reverse=True)[:10]
