"""Exact search for the vectors with the largest inner products, by a dual-tree walk.

Queries and data share one cover tree. Its points are chosen farthest first, so that each
level's points are further apart than the level's scale, and every point lies that close
to one of the level above. The tree has a bounded number of leaves; each row belongs to the
leaf of its nearest point, and the covering radii are measured over all rows.

The walk goes over pairs of nodes, one for queries and one for data. With centres c and radii r,
no inner product between the two balls exceeds ``c1·c2 + r1|c2| + r2|c1| + r1 r2``. A pair is
skipped when that is below the worst k-th best score of the group of queries, which
is known from a first look at the most promising leaves. The surviving pairs of leaves are
cut into blocks and compared by Spark tasks.

Of equal vectors only the k + 1 smallest ids can matter to a query, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.vectors import as_matrix, dimensions
from cohortlens.session import stored

#: The tree's leaves, and the vectors from which their points are chosen.
LEAVES, SAMPLE = 256, 4096
#: Rows of a leaf that are compared at once.
DATA_BLOCK, QUERY_BLOCK = 4096, 1024


class CoverTree:
    """Points in farthest-first order, each below the nearest point of a coarser level."""

    def __init__(self, sample: np.ndarray, leaves: int = LEAVES):
        if not len(sample):
            sample = np.zeros((1, sample.shape[1]))
        chosen, parents, scales = [0], [-1], [np.inf]
        distance = np.linalg.norm(sample - sample[0], axis=1)
        while len(chosen) < leaves and distance.max() > 0:
            new = int(distance.argmax())
            scale = 2.0 ** np.floor(np.log2(distance[new]))  # of the level where it first appears
            above = [i for i, s in enumerate(scales) if s > scale]
            gaps = np.linalg.norm(sample[[chosen[i] for i in above]] - sample[new], axis=1)
            parents.append(above[int(gaps.argmin())])
            scales.append(scale)
            chosen.append(new)
            distance = np.minimum(distance, np.linalg.norm(sample - sample[new], axis=1))
        self.points, self.parents = sample[chosen], parents
        self.children = [[] for _ in chosen]
        for i, parent in enumerate(parents[1:], 1):
            self.children[parent].append(i)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaf of each row and the distance to its point."""
        squares = (self.points**2).sum(axis=1) - 2 * (rows @ self.points.T)
        leaf = squares.argmin(axis=1)
        return leaf, np.linalg.norm(rows - self.points[leaf], axis=1)

    def covering(self, radii: np.ndarray) -> np.ndarray:
        """Radius around each point that covers all leaves below it; negative if they are empty."""
        out = radii.copy()
        for i in range(len(radii) - 1, 0, -1):  # children come after their parent
            if out[i] >= 0:
                gap = np.linalg.norm(self.points[i] - self.points[self.parents[i]])
                out[self.parents[i]] = max(out[self.parents[i]], out[i] + gap)
        return out

    def near_pairs(self, query_radii: np.ndarray, data_radii: np.ndarray,
                   worst: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of query and data leaves that may hold a score of at least the group's ``worst``.

        Radii are by leaf, negative for empty ones.
        """
        n = len(self.points)
        norms, products = np.linalg.norm(self.points, axis=1), self.points @ self.points.T
        radii = [np.append(self.covering(r), r) for r in (query_radii, data_radii)]
        least = worst.copy()
        for i in range(n - 1, 0, -1):
            least[self.parents[i]] = min(least[self.parents[i]], least[i])
        least = np.append(least, worst)
        # Nodes 0 to n - 1 are subtrees, n to 2n - 1 the leaves at their points.
        below = [[n + i, *c] for i, c in enumerate(self.children)] + [[n + i] for i in range(n)]
        found, open_pairs = set(), [(0, 0)]
        while open_pairs:
            q, d = open_pairs.pop()
            rq, rd = radii[0][q], radii[1][d]
            if rq < 0 or rd < 0:
                continue
            a, b = q % n, d % n
            most = products[a, b] + rq * norms[b] + rd * norms[a] + rq * rd
            if most * (1 + 1e-9 * np.sign(most)) + 1e-9 < least[q]:
                continue
            if q >= n and d >= n:
                found.add((a, b))
            else:
                open_pairs += [(x, y) for x in below[q] for y in below[d]]
        return found


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of integer vectors; by floating point where that is exact."""
    largest = max(int(np.abs(a).max(initial=0)), 1) * max(int(np.abs(b).max(initial=0)), 1)
    if largest * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _best(batches: Iterator[pa.RecordBatch], dims: int, most: int) -> Iterator[pa.RecordBatch]:
    """The ``most`` best scores of each query of a unit against the unit's data."""
    table = pa.Table.from_batches(batches)
    asks = table["asks"].to_numpy()
    queries, data = np.flatnonzero(asks), np.flatnonzero(~asks)
    vectors = as_matrix(table["vector"], dims, np.int64)
    ids = table["ids"].take(pa.array(data)).to_pylist()
    first = np.array([i[0] for i in ids], np.int64)
    scores = inner_products(vectors[queries], vectors[data])
    place = max(0, len(data) - most)
    limits = np.partition(scores, place, axis=1)[:, place] if scores.size else ()
    out = {"query": [], "vec_id": [], "score": []}
    for key, row, limit in zip(table["key"].to_numpy()[queries].tolist(), scores, limits):
        near = np.flatnonzero(row >= limit)
        near = near[np.lexsort((first[near], -row[near]))][:most]
        found = sorted((-int(row[j]), i) for j in near for i in ids[j])[:most]
        out["query"] += [key] * len(found)
        out["vec_id"] += [i for _, i in found]
        out["score"] += [-s for s, _ in found]
    yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in out.items()})


def _search(placed: DataFrame, pairs: set[tuple[int, int]], sizes: dict[int, tuple[int, int]],
            dims: int, most: int) -> DataFrame:
    """Compare the queries and data of pairs of leaves: ``query, vec_id, score``."""
    blocks = lambda leaf, i, size: -(-sizes[leaf][i] // size)
    rows = [(q, d, blocks(q, 0, QUERY_BLOCK), blocks(d, 1, DATA_BLOCK)) for q, d in sorted(pairs)]
    pairs = placed.sparkSession.createDataFrame(  # LEAVES ** 2 rows at most
        rows, "one int, two int, query_blocks int, data_blocks int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int")
    columns = ["one", "two", "query_block", "data_block", "key", "ids", "vector", "asks"]
    queries = placed.where("asked").join(pairs, F.col("leaf") == F.col("one")).withColumns(
        {"query_block": own("query_blocks"), "asks": F.lit(True)}).withColumn(
        "data_block", spread("data_blocks"))
    data = placed.join(pairs, F.col("leaf") == F.col("two")).withColumns(
        {"data_block": own("data_blocks"), "asks": F.lit(False)}).withColumn(
        "query_block", spread("query_blocks"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _best(batches, dims, most)

    return queries.select(columns).unionByName(data.select(columns)).groupBy(
        "one", "two", "query_block", "data_block").applyInArrow(
        compare, "query long, vec_id long, score long")


def _top(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id",
                       vector: str = "vector") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query, among all rows.

    ``vector`` is an array of integers; ``is_query`` marks the rows of the table that are
    queries. A row is no candidate for a query with its own id. Ties go to the smaller id.
    Returns ``query_id, rank`` (from 1), ``vec_id, score``; fewer than ``k`` rows where there are
    fewer candidates, none for an empty table.

    Rows take no part without an id, without a vector or with null components. Shorter vectors
    count as filled up with zeros. Repeated rows count once. Other columns are ignored.
    """
    most = k + 1  # a query may find itself
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<long>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asked"))
    rows = rows.where("vec_id is not null and forall(vector, x -> x is not null)")
    rows = rows.groupBy("vector", "vec_id").agg(F.max("asked").alias("asked"))
    rows = stored(rows, "searched-vectors")
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    ids = rows.withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= most)
    asked = rows.where("asked").select("vector").distinct()
    distinct = stored(
        ids.select("vector", "vec_id", F.lit(False).alias("asked")).unionByName(
            asked.select("vector", F.lit(None).cast("long").alias("vec_id"), F.lit(True).alias("asked")))
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"),
                               F.max("asked").alias("asked"))
        .withColumn("key", F.monotonically_increasing_id()), "distinct-vectors")

    dims = dimensions(distinct)
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()
    tree = CoverTree(as_matrix(sample["vector"], dims))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, distance = tree.nearest(as_matrix(batch.column("vector"), dims))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(leaf.astype(np.int32)), pa.array(distance)],
                [*batch.schema.names, "leaf", "distance"])

    placed = stored(distinct.mapInArrow(
        place, "vector array<long>, ids array<long>, asked boolean, key long, leaf int, "
        "distance double"), "tree-leaves")
    query_radii, data_radii = np.full((2, len(tree.points)), -1.0)
    sizes = {}
    for row in placed.groupBy("leaf").agg(
            F.max("distance").alias("data"), F.max(F.when(F.col("asked"), F.col("distance"))).alias("queries"),
            F.count("*").alias("n"), F.count_if("asked").alias("n_queries")).collect():
        data_radii[row["leaf"]] = row["data"]
        sizes[row["leaf"]] = row["n_queries"], row["n"]
        if row["n_queries"]:
            query_radii[row["leaf"]] = row["queries"]

    # First look: for each group of queries the leaves with the best centres, until they hold k + 1.
    seeds = set()
    for q in np.flatnonzero(query_radii >= 0).tolist():
        held = 0
        for d in np.argsort(-(tree.points @ tree.points[q]), kind="stable").tolist():
            if d in sizes and held < most:
                seeds.add((q, d))
                held += sizes[d][1]
    found = stored(_top(_search(placed, seeds, sizes, dims, most), most).drop("rank"), "first-scores")
    kth = found.groupBy("query").agg(F.min("score").alias("score"), F.count("*").alias("n"))
    worst = np.full(len(tree.points), np.inf)
    for row in (
        placed.where("asked").join(kth, F.col("key") == F.col("query"))
        .groupBy("leaf").agg(F.min(F.when(F.col("n") >= most, F.col("score"))).alias("worst"),
                             F.min("n").alias("n")).collect()):
        worst[row["leaf"]] = row["worst"] if row["n"] >= most else -np.inf
    rest = tree.near_pairs(query_radii, data_radii, worst) - seeds
    if rest:
        found = found.unionByName(_search(placed, rest, sizes, dims, most))
    best = stored(
        _top(found, most).groupBy("query").agg(
            F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found"))
        .join(placed.select("key", "vector"), F.col("query") == F.col("key"))
        .select("vector", "found"), "best-scores")
    other = F.filter("found", lambda f: f["vec_id"] != F.col("query_id"))
    return (
        rows.where("asked").select(F.col("vec_id").alias("query_id"), "vector").join(best, "vector")
        .select("query_id", F.posexplode(F.slice(other, 1, k)).alias("place", "hit"))
        .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score"))
