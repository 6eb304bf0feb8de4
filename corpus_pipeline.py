"""Turn a raw document table into token ids for training.

``STAGES`` are applied in order. Each takes the rows that the stage before kept:

1. ``toxicity``: documents that the classifier scores as toxic go.
2. ``near_duplicates``: one document of each group of near copies stays.
3. ``secrets``: secrets in the texts are masked.
4. ``mixing``: documents are repeated or left out so that sources reach their target shares.
5. ``tokens``: texts are encoded, and decoded again from the ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.bpe import decode_ids, encode_texts, load_bpe
from cohortlens.llm.mixing import mix_sources
from cohortlens.llm.near_duplicates import near_duplicate_groups
from cohortlens.llm.queries import TOXIC, read, tokenizer_file, toxicity_model
from cohortlens.llm.secrets import mask_secrets
from cohortlens.llm.toxicity import score_toxicity
from cohortlens.session import prepare_session, stored

#: Texts that a Python worker gets at a time: it holds them with their ids and decoded forms.
TEXTS_PER_BATCH = 1000


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents with a toxicity score of ``TOXIC`` or more."""
    model = toxicity_model(docs, read(spark, base_dir, "labels"))
    scored = score_toxicity(docs, model, name="_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the smallest id of each group that shares 80 % of its runs of five words.

    Rows that share an id stay or go together; rows without one stay.
    """
    prepare_session(spark)
    groups = near_duplicate_groups(docs, length=5, percent=80)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mask_found_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mask secrets; ``n_chars`` follows the new text."""
    prepare_session(spark)
    return mask_secrets(docs).withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_targets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat each document as often as the mix takes it, which may be never.

    Rows that share an id are taken equally often.
    """
    prepare_session(spark)
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("_id")).agg(
        F.max("copies").alias("_copies")).where("_copies > 0")
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``doc_id, source, n_tokens, token_ids`` and ``decoded``, the text that the ids stand for."""
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(batch)) <= TEXTS_PER_BATCH:
        spark.conf.set(batch, TEXTS_PER_BATCH)
    bpe = load_bpe(tokenizer_file())
    tokens = decode_ids(encode_texts(docs.select("doc_id", "source", "text"), bpe), bpe)
    return tokens.select("doc_id", "source", F.size("token_ids").cast("long").alias("n_tokens"),
                         "token_ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_found_secrets),
    ("mixing", mix_to_targets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written before the next stage."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
