"""The prefix trie and subtree totals against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from cohortlens.llm import prefix_trie as trie
from cohortlens.llm.tree_contraction import subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Nodes of the trie: id, depth, parent's id, members, children, leaves, saved bytes, ends."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[n] for n in below)
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                   len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                  for node, ids in members.items())


def collected(found: trie.PrefixTrie) -> list[tuple]:
    digests = {r.node: r.ends_sha256 for r in trie.end_digests(found.ends).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    return sorted((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
                   r.saved_bytes, digests.get(r.node, nothing)) for r in found.nodes.collect())


@pytest.fixture(params=[(1024, 4096), (3, 5)], ids=["usual blocks", "small blocks"])
def blocks(request, monkeypatch):
    monkeypatch.setattr(trie, "BLOCK", request.param[0])
    monkeypatch.setattr(trie, "ID_RANGE", request.param[1])


def test_trie_equals_brute_force(spark, blocks):
    # made-up chat turns; short texts from a small set, so that many conversations begin alike
    pick = random.Random(5)
    chats = {i: [(pick.choice(["user", "bot"]), pick.choice(["", "a", "é", "a:b"]))
                 for _ in range(pick.randint(1, 6))] for i in range(80)}
    chats |= {i: [("user", "hello"), ("bot", "hi")] for i in range(100, 130)}
    chats[200] = [("user", f"{i}") for i in range(70)]
    chats[201] = chats[200][:40]
    rows = [(c, i, role, text, "clash") for c, turns in chats.items()
            for i, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    turns = trie.ordered_turns(spark.createDataFrame(rows, SCHEMA))
    no_turns = spark.createDataFrame([(300,), (301,), (5,)], "conv_id long")
    assert collected(trie.prefix_trie(turns, no_turns)) == brute_force(chats | {300: [], 301: []})


def test_order_of_null_and_tied_turns(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 1, "bot", "z"),
            (1, 1, "bot", "z"), (None, 1, "user", "lost")]
    turns = trie.ordered_turns(spark.createDataFrame(rows, SCHEMA.rsplit(",", 1)[0]))
    assert sorted(map(tuple, turns.collect())) == [
        (1, 1, "", "a"), (1, 2, "bot", "z"), (1, 3, "bot", "z"), (1, 4, "user", ""), (1, 5, "user", "c")]


def test_no_conversations(spark):
    found = trie.prefix_trie(trie.ordered_turns(spark.createDataFrame([], SCHEMA)))
    assert found.nodes.collect() == [] and found.ends.collect() == []


def test_subtree_totals_of_random_forests(spark):
    pick = random.Random(3)
    parents: dict[int, int | None] = {0: None, 1: None}
    for i in range(2, 400):  # long chains with branches, and a hub
        parents[i] = i - 1 if i < 200 else pick.choice([0, pick.randrange(i), i - 1])
    depth = {}
    for i, parent in parents.items():
        depth[i] = 0 if parent is None else depth[parent] + 1
    tree = spark.createDataFrame([(i, p, depth[i], 1, i) for i, p in parents.items()],
                                 "node long, parent long, depth long, n long, total long")
    size, total = dict.fromkeys(parents, 1), {i: i for i in parents}
    for i in sorted(parents, reverse=True):
        if parents[i] is not None:
            size[parents[i]] += size[i]
            total[parents[i]] += total[i]
    assert {r.node: (r.n, r.total) for r in subtree_totals(tree, ["n", "total"]).collect()} == {
        i: (size[i], total[i]) for i in parents}
