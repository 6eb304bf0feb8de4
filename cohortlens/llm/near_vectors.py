"""Find all pairs of vectors whose cosine reaches a threshold, and the groups they form.

On unit vectors a cosine is a distance, so this is an epsilon join. Vectors are sorted by
the grid cells, one epsilon wide, that they occupy on the leading principal dimensions
(the epsilon grid order). Intervals of the sorted sequence are joined recursively: two
intervals whose boxes are further apart than epsilon are skipped with all that lies in
them. What remains are pairs of small blocks, each a unit of work that compares its
vectors in double precision.

Equal vectors are compared once, however many rows have them. A unit returns how many links
each vector has and a spanning forest of the links, never the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.vectors import as_matrix, dimensions, is_finite
from cohortlens.operators.components import connected_components
from cohortlens.operators.ordering import position_in_group
from cohortlens.session import stored

#: Leading principal dimensions that make up the grid.
GRID_DIMENSIONS = 12
#: A block has 2 ** 12 places of the sorted sequence; further up, intervals grow by these bits.
BLOCK_BITS, INTERVAL_BITS = 12, (17, 22, 27, 32, 37, 42, 63)


def unit_rows(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors scaled to length 1."""
    rows = as_matrix(column, dims)
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Leading axes of all vectors, one per column, from their matrix of second moments."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            rows = unit_rows(batch.column(0), dims)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(dims * dims)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("vector").mapInArrow(moments, "cell long, value double").groupBy(
        "cell").agg(F.sum("value").alias("value")).collect()  # dims ** 2 rows
    total = np.zeros(dims * dims)
    for row in cells:
        total[row["cell"]] = row["value"]
    return np.linalg.eigh(total.reshape(dims, dims))[1][:, ::-1][:, :GRID_DIMENSIONS]


def in_grid_order(vectors: DataFrame, dims: int, reach: float) -> DataFrame:
    """Sort vectors by their grid cells; adds ``place`` in the sequence and coordinates ``x0..``."""
    axes = principal_axes(vectors, dims)
    names = [f"x{i}" for i in range(axes.shape[1])]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots = unit_rows(batch.column("vector"), dims) @ axes
            cells = np.floor(spots / reach).astype(np.int32)
            flat = pa.ListArray.from_arrays(
                np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1], cells.ravel())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, flat, *[pa.array(spots[:, i].copy()) for i in range(len(names))]],
                [*batch.schema.names, "cells", *names])

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema]
    located = vectors.mapInArrow(
        locate, ", ".join([*fields, "cells array<int>", *[f"{n} double" for n in names]]))
    # Places have no gaps, so that blocks are full whatever the number of partitions.
    placed = position_in_group(located.withColumn("all", F.lit(0)), "all", ["cells", "key"], "place", "long")
    return stored(placed.drop("all", "cells").withColumn("place", F.col("place") - 1), "grid-order")


def near_blocks(ordered: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks, ``one <= two``, whose boxes are no further apart than ``reach``."""
    names = [c for c in ordered.columns if c[0] == "x" and c[1:].isdigit()]
    last = ordered.agg(F.max("place")).first()[0] or 0
    interval = lambda bits: F.shiftright("place", bits) if bits < 63 else F.lit(0).cast("long")
    bits = [BLOCK_BITS]
    while last >> bits[-1]:
        bits.append(next(b for b in INTERVAL_BITS if b > bits[-1]))
    boxes = stored(
        ordered.groupBy(interval(BLOCK_BITS).alias("node")).agg(
            F.min("place").alias("place"), *[F.min(n).alias(f"low_{n}") for n in names],
            *[F.max(n).alias(f"high_{n}") for n in names]), "grid-boxes")

    def level(i: int, side: str) -> DataFrame:
        """Intervals of one size with the larger interval that each lies in."""
        above = interval(bits[i + 1]) if i + 1 < len(bits) else F.lit(0).cast("long")
        found = boxes.groupBy(interval(bits[i]).alias("node"), above.alias("above")).agg(
            *[F.min(f"low_{n}").alias(f"low_{n}") for n in names],
            *[F.max(f"high_{n}").alias(f"high_{n}") for n in names])
        return found.select(*[F.col(c).alias(f"{side}_{c}") for c in found.columns])

    gap = sum(F.pow(F.greatest(F.lit(0.0), F.col(f"a_low_{n}") - F.col(f"b_high_{n}"),
                               F.col(f"b_low_{n}") - F.col(f"a_high_{n}")), 2) for n in names)
    pairs = None
    for i in reversed(range(len(bits))):
        if pairs is None:  # a single interval holds everything
            pairs = level(i, "a").select(F.col("a_node").alias("one"), F.col("a_node").alias("two"))
            continue
        pairs = (
            pairs.join(level(i, "a"), F.col("one") == F.col("a_above"))
            .join(level(i, "b"), F.col("two") == F.col("b_above"))
            .where((F.col("a_node") <= F.col("b_node")) & (gap <= reach * reach))
            .select(F.col("a_node").alias("one"), F.col("b_node").alias("two")))
    return pairs


def spanning_links(linked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Connected groups of rows and columns of a matrix that tells which are linked."""
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    for root in np.flatnonzero(rows):
        if not rows[root]:
            continue
        new_rows, own_rows, own_columns = np.array([root]), [], []
        while len(new_rows):
            rows[new_rows] = False
            own_rows.append(new_rows)
            new_columns = np.flatnonzero(linked[new_rows].any(axis=0) & columns)
            columns[new_columns] = False
            own_columns.append(new_columns)
            new_rows = np.flatnonzero(linked[:, new_columns].any(axis=1) & rows)
        yield np.concatenate(own_rows), np.concatenate(own_columns)


def _compare(batches: Iterator[pa.RecordBatch], dims: int,
             threshold: float) -> Iterator[pa.RecordBatch]:
    """Links within a block or between two: per vector their number and one to a group's root."""
    table = pa.Table.from_batches(batches)
    second = table["second"].to_numpy()
    key, copies = table["key"].to_numpy(), table["copies"].to_numpy().astype(np.float64)
    vectors = unit_rows(table["vector"], dims)
    a = np.flatnonzero(~second)
    within = not second.any()
    b = a if within else np.flatnonzero(second)
    linked = vectors[a] @ vectors[b].T >= threshold
    if within:
        np.fill_diagonal(linked, True)  # connects a vector's row to its column
    number, root = np.zeros(len(key)), np.full(len(key), -1)
    number[a] += linked @ copies[b]
    if within:
        number[a] -= copies[a]
    else:
        number[b] += linked.T @ copies[a]
    for rows, columns in spanning_links(linked):
        root[b[columns]] = root[a[rows]] = a[rows[0]]
    some = np.flatnonzero(number > 0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(key[some]), pa.array(number[some].astype(np.int64)), pa.array(key[root[some]])],
        ["key", "links", "other"])


def linked_vectors(vectors: DataFrame, threshold: float = 0.9, vec_id: str = "vec_id",
                   embedding: str = "embedding") -> DataFrame:
    """Count for each vector those with a cosine of ``threshold`` or more, and group them.

    ``threshold`` lies above 0. Returns one row per row of ``vectors``: ``vec_id, n_links`` (other
    vectors linked directly) and ``component_id``, the smallest id that links lead to.

    Vectors that are null, empty or zero, or hold null or non-finite components, link with
    nothing. Shorter vectors count as filled up with zeros. Rows that share an id are
    vectors of their own; rows without one link with nothing. Other columns are ignored.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("vector"))
    unnamed, rows = rows.where("vec_id is null"), rows.where("vec_id is not null")
    usable = rows.where(is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    distinct = stored(
        usable.groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("key", F.monotonically_increasing_id()), "distinct-vectors")
    dims = dimensions(distinct)
    reach = (2 - 2 * threshold) ** 0.5 + 1e-6
    ordered = in_grid_order(distinct.select("key", "copies", "vector"), dims, reach)
    pairs = near_blocks(ordered, reach)
    first = F.struct(F.col("one").alias("block"), F.lit(False).alias("second"))
    second = F.struct(F.col("two").alias("block"), F.lit(True).alias("second"))
    sides = stored(pairs.select("one", "two", F.inline(F.when(
        F.col("one") == F.col("two"), F.array(first)).otherwise(F.array(first, second)))), "block-pairs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compare(batches, dims, threshold)

    links = stored(
        ordered.select(F.shiftright("place", BLOCK_BITS).alias("block"), "key", "copies", "vector")
        .join(sides, "block").groupBy("one", "two")
        .applyInArrow(compare, "key long, links long, other long"), "vector-links")
    groups = stored(connected_components(links, "key", "other"), "vector-components")
    known = (
        distinct.join(links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .join(groups.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("component", F.coalesce("component", "key")))
    known = stored(known.select(
        "vector", "first", "component",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-groups")
    smallest = stored(known.groupBy("component").agg(F.min("first").alias("component_id")),
                      "component-ids")
    known = stored(known.join(smallest, "component").select("vector", "n_links", "component_id"),
                   "vector-results")
    return rows.join(known, "vector", "left").unionByName(unnamed, allowMissingColumns=True).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
