"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Every document gets a SuperMinHash signature: each shingle visits the slots of the
signature in an order of its own, and the step at which it comes to a slot is the
leading digit of its rank there. Ranks of one shingle are thus spread evenly over the
slots, which lowers the variance of the estimate, and a document can stop as soon as no
later step can lower any slot. Bands of the signatures find candidates, which are then
compared on their full sets and grouped by union-find.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import hash_words, mix, split_words
from cohortlens.operators.components import connected_components
from cohortlens.session import stored

#: Signature slots are cut into bands; documents that agree on a whole band are compared.
#: At a similarity of 0.8 all 40 bands of 5 slots miss a pair once in 8 million.
BANDS, BAND_SLOTS = 40, 5
SLOTS = BANDS * BAND_SLOTS
GOLDEN = 0x9E3779B97F4A7C15
#: Most documents, and shingles on average, in a block of candidates; columns of the
#: membership matrix that is multiplied at once.
BLOCK_DOCUMENTS, BLOCK_TOTAL, COLUMNS = 1000, 1_000_000, 4096
#: Shingles whose signatures are computed at once, which bounds a task's memory.
BLOCK_SHINGLES = 60_000


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``length`` words.

    Only the letters A-Z are lower-cased. A text with fewer words has one shingle, all of
    it; one without words has none.
    """
    words = split_words(text.lower() if text and text.isascii() else text)
    if text and not text.isascii():
        words = [w.lower() for w in words]  # bytes: changes A-Z alone
    if not words:
        return np.empty(0, np.uint64)
    hashes = hash_words(words)
    length = min(length, len(words))
    total = np.full(len(hashes) - length + 1, length, np.uint64)
    for i in range(length):
        total = mix(total * np.uint64(GOLDEN) + hashes[i:len(hashes) - length + 1 + i])
    total.sort()
    return total[np.append(True, total[1:] != total[:-1])]


def super_minhash(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures, one row of ``SLOTS`` ranks per non-empty set."""
    sizes = np.array([len(s) for s in sets])
    signature = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max, np.uint64)
    flat = signature.ravel()
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = None
    for step in range(SLOTS):
        draw = mix(items + np.uint64((step + 1) * GOLDEN % (1 << 64)))
        rank = (draw >> np.uint64(24)) | np.uint64(step << 40)
        pick = ((draw & np.uint64(0xFFFFFF)) * np.uint64(SLOTS - step) >> np.uint64(24))
        pick = pick.astype(np.int64) + step
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(items))
            slot = order[rows, pick]
            order[rows, pick] = order[:, step]
        np.minimum.at(flat, owner * SLOTS + slot, rank)
        going = signature.max(axis=1) >= np.uint64((step + 1) << 40)
        if not going.any():
            break
        stay = going[owner]
        if order is None:
            items, owner, pick = items[stay], owner[stay], pick[stay]
            order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(items), 1))
            order[np.arange(len(items)), pick] = 0
        elif stay.mean() < 0.7:
            items, owner, order = items[stay], owner[stay], order[stay]
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, which two documents share when the whole band agrees."""
    bands = signature.reshape(len(signature), BANDS, BAND_SLOTS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_SLOTS):
        keys = mix(keys * np.uint64(GOLDEN) + bands[:, :, i])
    return keys


def _sign(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    def block(ids, sets):
        full = [s for s in sets if len(s)]
        keys = iter(band_keys(super_minhash(full)).view(np.int64) if full else ())
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(ids, pa.int64()),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "content": pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                                 for s in sets], pa.binary()),
            "bands": pa.array([next(keys) if len(s) else None for s in sets],
                              pa.list_(pa.int64())),
        })

    ids, sets, held = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc)
            sets.append(shingle_set(text.as_py(), length))
            held += len(sets[-1])
            if held >= BLOCK_SHINGLES or len(ids) >= 5000:
                yield block(ids, sets)
                ids, sets, held = [], [], 0
    if ids:
        yield block(ids, sets)


SIGNATURE_SCHEMA = "doc_id long, n_shingles long, content binary, bands array<long>"


def sign_documents(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, text`` to ``doc_id, n_shingles, content`` (digest of the shingle set) and
    ``bands`` (keys to compare by); the last two are null without shingles."""
    return docs.mapInArrow(lambda batches: _sign(batches, length), SIGNATURE_SCHEMA)


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set on the left shares with each on the right."""
    if len(left) == len(right) == 1:
        return np.array([[len(np.intersect1d(left[0], right[0], assume_unique=True))]])
    sizes = np.array([len(s) for s in [*left, *right]])
    items = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(items, kind="stable")
    items, owner = items[order], owner[order]
    new = np.append(True, items[1:] != items[:-1])
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    column = np.cumsum(new & common)[common] - 1
    owner = owner[common]
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        lo, hi = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sizes), COLUMNS), np.float32)
        held[owner[lo:hi], column[lo:hi] - start] = 1
        counts += (held[:len(left)] @ held[len(left):].T).astype(np.int64)
    return counts


class UnionFind:
    """Disjoint sets of ids, each named by its smallest member."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        parent = self.parent
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    def union(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)

    def links(self) -> list[tuple[int, int]]:
        """Every member that isn't the smallest of its set, with the smallest."""
        return [(x, self.find(x)) for x in list(self.parent) if self.find(x) != x]


def _compare(batches: Iterator[pa.RecordBatch], length: int,
             percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the documents of one unit: within a block, or between two blocks."""
    sides: list[tuple[list, list]] = [([], []), ([], [])]
    within = True
    for batch in batches:
        for row in batch.select(["doc_id", "text", "second", "within"]).to_pylist():
            ids, sets = sides[row["second"]]
            ids.append(row["doc_id"])
            sets.append(shingle_set(row["text"], length))
            within = row["within"]
    (ids, sets), (others, other_sets) = sides[0], sides[0] if within else sides[1]
    groups = UnionFind()
    if ids and others:
        shared = shared_counts(sets, other_sets)
        sizes, other_sizes = (np.array([len(s) for s in x]) for x in (sets, other_sets))
        union = sizes[:, None] + other_sizes[None, :] - shared
        for i, j in np.argwhere((100 * shared >= percent * union) & (union > 0)).tolist():
            if ids[i] != others[j]:
                groups.union(ids[i], others[j])
    links = groups.links()
    yield pa.RecordBatch.from_arrays(
        [pa.array([x[i] for x in links], pa.int64()) for i in range(2)], ["src", "dst"])


def _candidate_groups(signed: DataFrame) -> DataFrame:
    """``leader, doc_id``: every two documents that share a band share a leader.

    The leader of a band is its smallest document. Its table is stored before the join
    that hands it to all members, so that both sides of that join are shuffled afresh and
    adaptive execution can split a band that a large share of the documents has.
    """
    rows = signed.select("doc_id", F.explode("bands").alias("band"))
    leaders = rows.groupBy("band").agg(F.min("doc_id").alias("leader"),
                                       F.max("doc_id").alias("last"))
    leaders = stored(leaders.where("leader < last").select("band", "leader"), "band-leaders")
    members = rows.join(leaders, "band").select("leader", "doc_id")
    return members.distinct()


def near_duplicate_groups(docs: DataFrame, length: int = 5, percent: int = 80,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    A shingle is a run of ``length`` words, with A-Z in lower case. Two documents belong to
    one group when a chain of such similar pairs joins them. Returns one row per document:
    ``doc_id, n_shingles`` and ``component_id``, the smallest id of the group. Documents
    without words, null texts included, stand alone, and so do rows without an id, whose
    ``component_id`` is null. Ids must be unique; columns other than the two named are ignored.

    1. Documents with equal shingle sets collapse into the smallest of them.
    2. Of the others, those that agree on a band of their signatures become candidates.
    3. Candidates are compared on their full sets. Large groups are cut into blocks, and
       each pair of blocks is a unit of work of its own, which returns a spanning forest of
       its links rather than all of them.
    4. Connected components over the forests give the groups.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    unnamed, docs = docs.where("doc_id is null"), docs.where("doc_id is not null")
    signed = stored(sign_documents(docs, length), "signatures")
    contents = stored(
        signed.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("first")),
        "distinct-contents")
    firsts = signed.join(contents.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    groups = stored(_candidate_groups(firsts), "candidate-groups")

    sizes = groups.join(signed.select("doc_id", "n_shingles"), "doc_id").groupBy("leader").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS),
                   F.ceil(F.sum("n_shingles") / BLOCK_TOTAL)).cast("int").alias("blocks"))
    # Only documents with a candidate partner travel on with their texts.
    wanted = groups.join(stored(sizes, "group-sizes"), "leader").groupBy("doc_id").agg(
        F.collect_list(F.struct("leader", "blocks")).alias("groups"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    units = (
        docs.join(wanted, "doc_id")
        .select("doc_id", "text", F.inline("groups"))
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("leader", F.least("block", "other").alias("one"),
                F.greatest("block", "other").alias("two"), "doc_id", "text",
                (F.col("block") > F.col("other")).cast("int").alias("second"),
                (F.col("block") == F.col("other")).alias("within"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compare(batches, length, percent)

    links = units.groupBy("leader", "one", "two").applyInArrow(compare, "src long, dst long")
    labels = stored(connected_components(links), "components")

    first = (
        contents.join(labels.withColumnRenamed("node", "first"), "first", "left")
        .select("content", F.coalesce("component", "first").alias("component_id"))
    )
    return (
        signed.select("doc_id", "n_shingles", "content")
        .join(stored(first, "content-groups"), "content", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .unionByName(sign_documents(unnamed, length).select(
            "doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    )
