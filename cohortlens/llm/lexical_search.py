"""Exact ranked search for texts by their terms, with ball trees that skip most documents.

A document's score for a query is the inner product of two sparse vectors: what each term
weighs (rare terms more) and how much of it the document has for its length. Both are
integers, so scores and bounds are exact and a skipped document can't have been better.

Queries are taken in blocks with a bounded vocabulary. For each block the documents are cut down to
the terms that it asks for, and every task builds ball trees over runs of its documents. A ball
is its centre and, per term, a radius that no document in it exceeds. (With one Euclidean radius for
all terms together, bounds of sparse vectors are so loose that hardly a ball can be skipped.) A query
opens the balls with the best bounds first, and none once the bounds fall below its worst hit.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import stored

#: Terms are runs of ASCII letters, ASCII digits and anything beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: A block of queries ends with the one that brings it to this many terms.
VOCABULARY = 8192
#: Numbers in the matrix of one tree's documents (rows by terms).
CELLS = 1 << 24
LEAF = 16
#: Dimensions that a tree is laid out in; bounds and scores don't depend on it.
SKETCH = 48


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, with repeats, as UTF-8; null has none."""
    return text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split() if text else []


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [sorted(set(terms_of(t))) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), pa.array(terms, pa.list_(pa.binary()))], ["item_id", "terms"])


def query_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """Blocks of ``(item_id, terms)``; only one block is on the driver at a time."""
    block, vocabulary = [], set()
    for row in items.toLocalIterator():
        terms = [bytes(t) for t in row["terms"]]
        block.append((row["item_id"], terms))
        vocabulary.update(terms)
        if len(vocabulary) >= VOCABULARY:
            yield block
            block, vocabulary = [], set()
    if block:
        yield block


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms`` (all, with repeats) and, for the vocabulary, ``terms`` and ``counts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, offsets, terms, counts = [], [0], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                found = Counter(filter(None, map(vocabulary.get, words)))
                lengths.append(len(words))
                terms.extend(found)
                counts.extend(found.values())
                offsets.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))
                     for values in (terms, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists],
                ["doc_id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class BallTree:
    """Balls over the rows of an integer matrix, each cut in two until it has ``LEAF`` rows.

    ``reach`` holds per ball and column the centre plus the radius. ``rows`` lists row numbers so that
    ball ``i`` has ``rows[first[i]:last[i]]``; ``below[i]`` is the first of its two halves, or 0.
    """

    def __init__(self, matrix: np.ndarray):
        sketch = matrix.astype(np.float32) @ np.random.default_rng(0).standard_normal(
            (matrix.shape[1], SKETCH), np.float32)
        self.rows = np.arange(len(matrix))
        self.first, self.last, self.below = [0], [len(matrix)], [0]
        ball = 0
        while ball < len(self.first):
            first, last = self.first[ball], self.last[ball]
            cut = self._halve(sketch, first, last) if last - first > LEAF else 0
            if cut:
                self.below[ball] = len(self.first)
                self.first += [first, cut]
                self.last += [cut, last]
                self.below += [0, 0]
            ball += 1
        self.matrix = matrix[self.rows]
        self.reach = np.empty((len(self.first), matrix.shape[1]), matrix.dtype)
        for ball in reversed(range(len(self.first))):
            half = self.below[ball]
            inside = self.reach[half:half + 2] if half else self.matrix[self.first[ball]:self.last[ball]]
            # The tightest centre lies midway between the extremes, so both sum to the largest.
            self.reach[ball] = inside.max(axis=0)

    def _halve(self, sketch: np.ndarray, first: int, last: int) -> int:
        """Order the rows of a ball by which of two far points they are nearer to; where to cut."""
        rows = self.rows[first:last]
        points = sketch[rows]
        away = lambda point: ((points - point) ** 2).sum(axis=1)
        one = away(points[away(points.mean(axis=0)).argmax()])
        if not one.max() > 0:  # all alike
            return 0
        side = one - away(points[one.argmax()])
        self.rows[first:last] = rows[np.argsort(side, kind="stable")]
        least = len(rows) // 8 + 1
        return first + min(max(int((side < 0).sum()), least), len(rows) - least)


class Hits:
    """The best ``most`` documents of one query so far, as columns of scores and ids."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, most: int):
        self.terms, self.weights, self.most = terms, weights, most
        self.scores, self.ids, self.worst = np.empty(0, np.int64), np.empty(0, np.int64), 1

    def search(self, tree: BallTree, ids: np.ndarray) -> int:
        """Add the documents of a tree; returns how many were scored."""
        scored = 0
        queue = [(-self._dot(tree.reach[:1])[0], 0)]
        while queue and -queue[0][0] >= self.worst:
            _, ball = heappop(queue)
            half = tree.below[ball]
            if half:
                for i, bound in enumerate(self._dot(tree.reach[half:half + 2]).tolist()):
                    heappush(queue, (-bound, half + i))
                continue
            rows = slice(tree.first[ball], tree.last[ball])
            scores = self._dot(tree.matrix[rows])
            scored += len(scores)
            good = scores >= self.worst
            if good.any():
                self._add(scores[good], ids[tree.rows[rows]][good])
        return scored

    def _dot(self, vectors: np.ndarray) -> np.ndarray:
        return vectors.take(self.terms, axis=1).astype(np.int64) @ self.weights

    def _add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        best = np.lexsort((ids, -scores))[:self.most]
        self.scores, self.ids = scores[best], ids[best]
        if len(best) == self.most:
            self.worst = int(self.scores[-1])


def _impacts(batch: pa.RecordBatch, width: int, n_docs: int, n_terms: int) -> np.ndarray:
    """Per row and term what the term adds to a score before it is weighed."""
    column = lambda name: batch.column(name).flatten().to_numpy()
    lengths = batch.column("n_terms").to_numpy()
    held = np.diff(batch.column("terms").offsets.to_numpy())
    norm = np.repeat(10 + (90 * lengths * n_docs) // max(n_terms, 1), held)
    counts = column("counts").astype(np.int64)
    matrix = np.zeros((batch.num_rows, width), np.int32)
    matrix[np.repeat(np.arange(batch.num_rows), held), column("terms")] = (
        1_000_000_000 * counts // (1000 * counts + 8 * norm))
    return matrix


def _search_block(docs: DataFrame, block: list[tuple[int | None, list[bytes]]], most: int) -> DataFrame:
    """The best hits of every task for a block of queries: ``item_id, doc_id, score``."""
    # Terms count from 1, so that a term is never falsy.
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, terms in block for t in terms}), 1)}
    width = len(vocabulary) + 1
    counted = stored(_count_terms(docs, vocabulary), "query-term-counts")
    n_docs, n_terms = counted.where("n_terms > 0").agg(
        F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = np.zeros(width, np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    weigh = lambda term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(held[term]) + 1)))
    queries = []
    for item_id, terms in block:
        places = np.array([vocabulary[t] for t in terms], np.int64)
        queries.append((item_id, places, np.array([weigh(t) for t in places], np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = [Hits(places, weights, most) for _, places, weights in queries]
        for batch in batches:
            for start in range(0, batch.num_rows, max(LEAF, CELLS // width)):
                part = batch.slice(start, max(LEAF, CELLS // width))
                tree = BallTree(_impacts(part, width, n_docs, n_terms))
                ids = part.column("doc_id").to_numpy()
                for hit in hits:
                    hit.search(tree, ids)
        found = [len(hit.ids) for hit in hits]
        items = [item_id for (item_id, *_), n in zip(queries, found) for _ in range(n)]
        join = lambda arrays: pa.array(np.concatenate([np.empty(0, np.int64), *arrays]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(items, pa.int64()), join(h.ids for h in hits), join(h.scores for h in hits)],
            ["item_id", "doc_id", "score"])

    return counted.where("doc_id is not null and size(terms) > 0").mapInArrow(
        search, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id",
                  item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` documents that match each item's text best.

    Both tables have an integer id and ``text``. Returns ``item_id, rank`` (from 1), ``doc_id, score``;
    equal scores are ranked by the smaller ``doc_id``. Documents that share no term with the item, or
    only terms without weight, are not listed, so an item may have fewer rows or none.

    A null text has no terms. Rows of ``items`` that share an id (or have none) are one item with the
    terms of all. Documents without an id count in the statistics but can't be listed;
    those that share an id are listed one by one. Other columns are ignored.
    """
    columns = lambda df, key, name: df.select(F.col(key).cast("long").alias(name), F.col(text).alias("text"))
    docs = columns(docs, doc_id, "doc_id")
    asked = stored(
        columns(items, item_id, "item_id").mapInArrow(_query_terms, "item_id long, terms array<binary>")
        .groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")),
        "query-terms")
    found = [stored(_search_block(docs, block, k), "block-hits") for block in query_blocks(asked)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
