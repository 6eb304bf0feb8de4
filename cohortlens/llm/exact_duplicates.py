"""Groups of documents with exactly the same text, whatever the size of a group.

A text that a large share of all documents repeat (an error page, a licence) would send all
its copies to one task. So the most frequent digests are found first, by a Misra-Gries
summary of bounded size. Their exact counts and winners are then taken with a map-side
aggregate and broadcast, which settles their copies where they lie. What is left has only
groups that are small against the table, and one shuffle of digests and ids settles them.

Texts are compared by SHA-256; only digests and ids are stored or shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import stored

#: Digests that are settled by broadcast, at most.
MOST_FREQUENT = 1_000
#: Counters of the summary. A digest can escape it only with a share of all rows
#: of about 3.5 / TRACKED or less.
TRACKED = 65_536


def exact_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Which documents have the same text, and which one of each group to keep.

    Returns one row per row of ``docs``: ``doc_id, keep_id`` (the largest id of its group),
    ``group_size, kept`` and ``text_sha256``. A null text counts as empty. A row without an id
    stays only where no row of its group has one; of rows that share an id and a text one stays.
    Other columns are ignored.
    """
    rows = stored(
        docs.select(F.col(doc_id).alias("doc_id"),
                    F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_sha256"))
        .withColumn("row", F.monotonically_increasing_id()), "text-digests")
    last = F.max(F.struct("doc_id", "row"))

    summary = rows.select(F.expr(f"approx_top_k(text_sha256, {MOST_FREQUENT}, {TRACKED})").alias("top"))
    frequent = summary.select(F.inline("top")).select(F.col("item").alias("text_sha256"))
    winners = stored(
        rows.join(F.broadcast(frequent), "text_sha256")
        .groupBy("text_sha256").agg(last.alias("last"), F.count("*").alias("group_size")),
        "frequent-digests")
    settled = rows.join(F.broadcast(winners), "text_sha256")

    group = Window.partitionBy("text_sha256")
    others = rows.join(F.broadcast(winners), "text_sha256", "left_anti").withColumns(
        {"last": last.over(group), "group_size": F.count("*").over(group)})
    return settled.unionByName(others).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256")
