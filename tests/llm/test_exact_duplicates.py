"""Exact duplicates against brute force, with one text that most documents repeat."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from cohortlens.llm import exact_duplicates
from cohortlens.llm.exact_duplicates import exact_duplicate_groups

SCHEMA = "doc_id long, text string, kept string, row string"


def _brute_force(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)


@pytest.mark.parametrize("most_frequent", [1, 1000])
def test_groups_equal_brute_force(spark, monkeypatch, most_frequent):
    # with one frequent digest the other groups take the ordinary path
    monkeypatch.setattr(exact_duplicates, "MOST_FREQUENT", most_frequent)
    texts = [None, "", " ", "one", "One", "one ", "x" * 300_000, "Grüße", "Grüße"]
    rows = [(i, "hot" if i % 3 else texts[i % len(texts)] if i % 2 else f"own {i}") for i in range(600)]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(7)
    found = exact_duplicate_groups(docs)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == _brute_force(rows)


def test_rows_without_an_id_and_repeated_rows_keep_one_of_each_group(spark):
    docs = spark.createDataFrame(
        [(None, "a"), (1, "a"), (None, "b"), (None, "b"), (2, "c"), (2, "c")], "doc_id long, text string")
    found = exact_duplicate_groups(docs).collect()
    assert len(found) == 6
    kept = sorted(((r.doc_id, r.keep_id, r.group_size) for r in found if r.kept), key=str)
    assert kept == [(1, 1, 2), (2, 2, 2), (None, None, 2)]


def test_empty_table(spark):
    assert exact_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []
