"""Each stage of the corpus pipeline on its own, and all in a row. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.packing import pack_sequences

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
INSULTS = ["you are a stupid idiot", "shut up you worthless moron", "what a pathetic stupid loser"]
KEY = "AKIA" + "Q7ZX" * 4


def _docs(spark, rows):
    return spark.createDataFrame(
        [(i, t, "en", source, None if t is None else len(t)) for i, t, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of two sources, some insulting, with labels for most of them."""
    base, pick = tmp_path_factory.mktemp("corpus"), random.Random(2)
    words = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(400):
        text = " ".join(pick.choice(words) for _ in range(30))
        rows.append((i, f"{text} {pick.choice(INSULTS)} {text[:40]}" if i % 4 == 0 else text, f"s{i % 2}"))
    _docs(spark, rows).write.parquet(str(base / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(0, 400) if i % 7], "doc_id long, quality int, toxic int"
                          ).write.parquet(str(base / "labels.parquet"))
    return str(base)


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert sum(i % 4 == 0 for i in ids) <= 5 and sum(i % 4 != 0 for i in ids) >= 295


def test_one_near_copy_stays(spark, folder):
    text = " ".join(f"w{i}" for i in range(60))
    docs = _docs(spark, [(5, text, "a"), (3, text + " end", "b"), (9, text, "a"), (4, "another text", "a"),
                         (6, None, None), (7, "", "a"), (None, text, "a")])
    kept = pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [3, 4, 6, 7]


def test_secrets_are_masked_and_lengths_follow(spark, folder):
    docs = _docs(spark, [(1, f"the key {KEY} is here", "a"), (2, "nothing to hide", "a"), (3, None, "a"), (4, "", "a")])
    rows = {r.doc_id: r for r in pipeline.mask_found_secrets(spark, docs, folder).collect()}
    assert rows[1].text == "the key [secret] is here" and rows[1].n_chars == len(rows[1].text)
    assert rows[2].text == "nothing to hide" and rows[3].text is None and rows[4].text == ""


def test_documents_are_repeated_to_the_targets(spark, folder):
    docs = _docs(spark, [(i, "word " * (1 + i % 5), "ab"[i % 2]) for i in range(300)])
    mixed = pipeline.mix_to_targets(spark, docs, folder)
    assert mixed.columns == docs.columns
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    total = sum(1 + i % 5 for i in range(300))
    assert abs(words["a"] - total / 3) <= 5 and abs(words["b"] - total * 2 / 3) <= 5
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3


def test_tokens_decode_to_the_texts(spark, folder):
    docs = _docs(spark, [(1, "Plain words.", "a"), (2, None, "b"), (3, "", None)])
    rows = {r.doc_id: r for r in pipeline.to_tokens(spark, docs, folder).collect()}
    assert rows[1].n_tokens == len(rows[1].token_ids) == 3 and rows[1].decoded == "plain</w> words</w> .</w>"
    assert rows[2].n_tokens == rows[3].n_tokens == 0


def test_stages_run_in_a_row(spark, folder):
    assert [name for name, _ in pipeline.STAGES] == ["toxicity", "near_duplicates", "secrets", "mixing", "tokens"]
    tokens = pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "source", "n_tokens", "token_ids", "decoded"]
    assert tokens.where("doc_id % 4 = 0").select("doc_id").distinct().count() <= 5


def test_token_ids_beyond_the_vocabulary_fail(spark):
    docs = spark.createDataFrame([(1, [1, 70_000])], "doc_id long, token_ids array<int>")
    with pytest.raises(Exception, match="outside 0 to 99"):
        pack_sequences(docs, n_ids=100, length=10).collect()


def test_tokens_take_few_texts_at_a_time(spark):
    docs = spark.createDataFrame([(i, "web", f"text {i}") for i in range(5)], "doc_id long, source string, text string")
    tokens = pipeline.to_tokens(spark, docs, "")
    assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 1000
    assert tokens.where("n_tokens > 0").count() == 5
