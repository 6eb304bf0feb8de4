"""Payment-graph reports checked against brute-force answers computed in Python."""

from __future__ import annotations

import math
import random

import numpy as np

from cohortlens import jobs as J
from cohortlens.plans.graph import connected_components, weighted_pagerank


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return {node: min(members) for members in groups.values() for node in members}


def _pagerank(edges, damping=0.85):
    nodes = sorted({n for s, d, _ in edges for n in (s, d)})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, weight in edges:
        w[index[s], index[d]] += weight
    out = w.sum(axis=1)
    trans = np.zeros((n, n))
    for i in range(n):
        trans[i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    # Solve score = (1 - d)/N + d * score @ trans exactly.
    score = np.linalg.solve(np.eye(n) - damping * trans.T, np.full(n, (1 - damping) / n))
    return {node: score[index[node]] for node in nodes}


def test_components_handle_long_paths_repeats_and_self_loops(spark):
    path = [(i, i + 1) for i in range(100, 140)]            # diameter 40
    star = [(7, k) for k in range(200, 230)]                 # one hub
    odd = [(5, 5), (3, 4), (4, 3), (3, 4), (9, 8)]            # self-loop, repeats, both ways
    edges = path + list(reversed(star)) + odd + [(139, 7)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    expected = _union_find(edges)
    expected.setdefault(5, 5)
    assert got == expected


def test_components_of_random_sparse_graphs(spark):
    for seed in (1, 2, 3):
        rng = random.Random(seed)
        edges = [(rng.randint(1, 300), rng.randint(1, 300)) for _ in range(260)]
        df = spark.createDataFrame(edges, "src bigint, dst bigint")
        rows = connected_components(df).collect()
        got = {r["node"]: r["component"] for r in rows}
        assert len(rows) == len(got)
        expected = _union_find([(a, b) for a, b in edges])
        for a, b in edges:
            expected.setdefault(a, a)
        assert got == expected


def test_pagerank_matches_linear_solve_with_dangling_nodes(spark):
    edges = [(1, 2, 3.0), (1, 3, 1.0), (2, 3, 2.0), (3, 1, 1.0), (3, 4, 5.0), (1, 2, 1.0),
             (5, 4, 2.0), (6, 6, 1.0)]                        # 4 dangles; 6 loops on itself
    df = spark.createDataFrame(edges, "src bigint, dst bigint, weight double")
    got = {r["node"]: r["score"] for r in weighted_pagerank(df).collect()}
    expected = _pagerank(edges)
    assert set(got) == set(expected)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)
    for node, score in expected.items():
        assert math.isclose(got[node], score, rel_tol=1e-5), (node, got[node], score)


def _ledger_edges(spark, base_dir):
    return [(r["user_id"], r["counterparty_id"], r["role_type"], float(r["revenue"]))
            for r in J._ledger(J._tables(spark, base_dir)).collect()]


def test_marketplace_components_on_sample_tables(spark, medium_dir):
    entries = _ledger_edges(spark, medium_dir)
    expected = _union_find([(a, b) for a, b, _, _ in entries])
    sizes = {}
    for comp in expected.values():
        sizes[comp] = sizes.get(comp, 0) + 1
    got = J.marketplace_components(spark, medium_dir).collect()
    assert len(got) == len(expected)
    for r in got:
        assert r["component_id"] == expected[r["user_id"]]
        assert r["component_size"] == sizes[expected[r["user_id"]]]


def test_influence_rank_on_sample_tables(spark, medium_dir):
    entries = [(a, b, w) for a, b, role, w in _ledger_edges(spark, medium_dir) if role == "brand"]
    expected = _pagerank(entries)
    got = {r["user_id"]: r["score"] for r in J.creator_influence_rank(spark, medium_dir).collect()}
    assert set(got) == set(expected)
    for node, score in expected.items():
        assert math.isclose(got[node], score, rel_tol=1e-4), (node, got[node], score)
