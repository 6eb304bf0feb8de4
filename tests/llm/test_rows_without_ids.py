"""Rows without an id stay in the results of the similarity operators, linked with nothing."""

from __future__ import annotations

from cohortlens.llm.near_duplicates import near_duplicate_groups
from cohortlens.llm.near_vectors import in_grid_order, linked_vectors, near_blocks


def test_rows_without_ids_stay_alone(spark):
    docs = spark.createDataFrame([(2, "a b c"), (1, "a b c"), (None, "a b c"), (None, None)], "doc_id long, text string")
    found = {tuple(r) for r in near_duplicate_groups(docs, length=2).collect()}
    assert found == {(1, 2, 1), (2, 2, 1), (None, 2, None), (None, 0, None)}
    vectors = spark.createDataFrame([(3, [1.0, 0.0]), (4, [2.0, 0.0]), (None, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert {tuple(r) for r in linked_vectors(vectors).collect()} == {(3, 1, 3), (4, 1, 3), (None, 0, None)}


def test_blocks_do_not_depend_on_partitions(spark):
    vectors = spark.range(9000).selectExpr(
        "id as key", "1L as copies", "array(cos(id / 1500), sin(id / 1500)) as vector")
    for partitions in (2, 40):
        ordered = in_grid_order(vectors.repartition(partitions), 2, 0.1)
        assert near_blocks(ordered, 0.1).selectExpr("max(two)").first()[0] == 2
