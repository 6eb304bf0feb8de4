"""The trie of all conversations: where they share their first turns, and what that saves.

A node stands for a distinct sequence of first turns. Its key is the XOR of one 120-bit hash per
turn, each taken over the turn's position, role and text, so that keys are running
aggregates: no conversation has to fit in a row or a task, and texts are dropped as soon as they
are hashed. Figures over subtrees come from ``tree_contraction``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.tree_contraction import subtree_totals
from cohortlens.operators.ordering import position_in_group
from cohortlens.session import stored

#: Turns of a conversation that one window runs over.
BLOCK = 1024
#: Range of conversation ids whose members of a node are joined in one row.
ID_RANGE = 4096


class PrefixTrie(NamedTuple):
    """``nodes``: one row per node with ``node`` (its key), ``conv_id`` (its smallest member),
    ``depth, parent_conv_id, n_convs, n_children, n_leaves`` and ``saved_bytes``.

    ``ends``: for each ``conv_id`` the ``node`` where it ends.
    """

    nodes: DataFrame
    ends: DataFrame


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, position`` (from 1), ``role`` and ``text`` of every turn.

    Turns are ordered by ``turn``, null first, then by role and text. A null role or text becomes
    empty; repeated rows are turns of their own. Rows without a ``conv_id`` are left out.
    """
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return position_in_group(turns, "conv_id", ["turn", "role", "text"]).select(
        "conv_id", "position", "role", "text")


def _turn_hash() -> Column:
    digest = F.md5(F.concat_ws(":", "position", F.char_length("role"), "role", "text"))
    half = lambda start: F.conv(F.substring(digest, start, 15), 16, 10).cast("long")
    return F.struct(half(1).alias("a"), half(17).alias("b"))


def _xor(one: Column, two: Column) -> Column:
    return F.struct(one["a"].bitwiseXOR(two["a"]).alias("a"), one["b"].bitwiseXOR(two["b"]).alias("b"))


def _running_xor(hashed: Column, window: Window) -> Column:
    return F.struct(F.bit_xor(hashed["a"]).over(window).alias("a"),
                    F.bit_xor(hashed["b"]).over(window).alias("b"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Key of the sequence that ends in each turn: ``conv_id, depth, node, parent, n_bytes``.

    Windows run over blocks of a conversation; whole blocks before a turn are added afterwards.
    """
    hashed = turns.select(
        "conv_id", F.col("position").cast("long").alias("depth"), _turn_hash().alias("own"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.expr(f"(position - 1) div {BLOCK}").alias("block"))
    within = Window.partitionBy("conv_id", "block").orderBy("depth")
    hashed = stored(hashed.withColumn("node", _running_xor(F.col("own"), within)), "turn-hashes")
    whole = hashed.where(F.col("depth") % BLOCK == 0).select(
        "conv_id", (F.col("block") + 1).alias("block"),
        _running_xor(F.col("node"), Window.partitionBy("conv_id").orderBy("block")).alias("before"))
    node = F.when(F.col("before").isNull(), F.col("node")).otherwise(_xor(F.col("node"), F.col("before")))
    return hashed.join(whole, ["conv_id", "block"], "left").withColumn("node", node).select(
        "conv_id", "depth", "node", _xor(F.col("node"), F.col("own")).alias("parent"), "n_bytes")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of the conversations in ``turns``.

    ``turns`` has ``conv_id, position, role, text`` as ``ordered_turns`` returns them: positions from 1
    without gaps, no nulls. ``conversations`` may name in ``conv_id`` more conversations, which
    have no turns and end at the root. ``saved_bytes`` sums, over a node's subtree, the bytes of
    each node's last text times its members but one: what storing shared turns once saves.
    Without any conversation there is no node.
    """
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long")))
    top = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    roots = ids.distinct().select(
        "conv_id", F.lit(0).cast("long").alias("depth"), top.alias("node"),
        F.when(F.lit(False), top).alias("parent"), F.lit(0).cast("long").alias("n_bytes"))
    members = stored(_prefixes(turns).unionByName(roots), "trie-members")

    nodes = stored(members.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.min("parent").alias("parent"), F.count("*").alias("n_convs"),
        F.min("n_bytes").alias("n_bytes")), "trie-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0)))
    nodes = stored(nodes, "trie-children")
    totals = subtree_totals(nodes.select(
        "node", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_bytes")), ["n_leaves", "saved_bytes"])
    above = nodes.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return PrefixTrie(
        nodes.join(above, "parent", "left").join(totals, "node").select(
            "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            "saved_bytes"),
        members.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")))


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the ``ids`` of consecutive rows with the same ``a, b``, joined by commas."""
    key, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) == key:
                digest.update(b"," + ids.encode())
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = (a, b), hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if key:
        yield _digest_rows([(*key, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digests = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())],
        ["a", "b", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: a digest of the ids that end there, ascending, joined by commas.

    Ids are sorted and joined by ranges of ``ID_RANGE``, so only the hash of a node's joined text
    runs in one task, row by row. Nodes where no conversation ends have no row.
    """
    ranges = ends.groupBy("node", F.expr(f"conv_id div {ID_RANGE}").alias("range")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids"))
    joined = ranges.select("node.a", "node.b", "range",
                           F.concat_ws(",", F.col("ids").cast("array<string>")).alias("ids"))
    return (
        joined.repartition("a", "b").sortWithinPartitions("a", "b", "range").select("a", "b", "ids")
        .mapInArrow(_hash_runs, "a long, b long, ends_sha256 string")
        .select(F.struct("a", "b").alias("node"), "ends_sha256"))
