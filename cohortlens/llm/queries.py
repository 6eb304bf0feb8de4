"""Corpus reports: each reads its tables from a folder and applies one operator to all rows.

Long results are returned as SHA-256 digests beside their counts, so that a report stays
small and two runs can be compared; the operators themselves return the full texts,
ids and spans.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.bpe import decode_ids, encode_by_ranks, encode_texts, load_bpe
from cohortlens.llm.cover_tree import top_inner_products
from cohortlens.llm.exact_duplicates import exact_duplicate_groups
from cohortlens.llm.lexical_search import ranked_search
from cohortlens.llm.mixing import mix_sources
from cohortlens.llm.near_duplicates import near_duplicate_groups
from cohortlens.llm.near_vectors import linked_vectors
from cohortlens.llm.packing import pack_sequences
from cohortlens.llm.personal_data import STRICT, find_personal_data
from cohortlens.llm.repeats import remove_repeated_passages
from cohortlens.llm.secrets import find_secrets
from cohortlens.llm.spans import by_kind, described
from cohortlens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from cohortlens.llm.vectors import is_finite
from cohortlens.session import prepare_session

#: Score from which a document counts as toxic.
TOXIC = 0.3


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return prepare_session(spark).read.parquet(f"{base_dir}/{table}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the number of BPE tokens and digests of its ids and of the decoded text."""
    bpe = load_bpe(tokenizer_file())
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    tokens = decode_ids(encode_texts(docs, bpe), bpe)
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document its words, how many repeat an earlier document, and a digest of the rest."""
    return remove_repeated_passages(read(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more; the smallest id of each is kept."""
    return linked_vectors(read(spark, base_dir, "embeddings"), 0.9).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def training_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token ids, packed into training sequences of 2048 ids.

    The vocabulary has 50,256 entries; the free id after them fills up each sequence.
    """
    tokens = encode_by_ranks(read(spark, base_dir, "documents").select("doc_id", "text"),
                             tokenizer_file("byte_bpe_50k.tiktoken"))
    return pack_sequences(tokens, n_ids=50_257, length=2048, pad=50_256)


def top_embedding_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every twentieth embedding the 20 others with the largest inner product.

    Components are rounded down to 64ths, so scores are exact integers.
    """
    vectors = read(spark, base_dir, "embeddings").where(is_finite(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0, 20)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs; the smallest id is kept."""
    groups = near_duplicate_groups(read(spark, base_dir, "documents"), length=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known formats and all spans."""
    found = find_secrets(read(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(described(F.col("base")), 256).alias("base_sha256"),
        described(F.array_sort(F.concat("base", "added"))).alias("spans"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts of the strict formats and all spans."""
    found = find_personal_data(read(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
        F.sha2(described(F.col("base")), 256).alias("base_sha256"),
        described(by_kind(F.concat("base", "added"), STRICT)).alias("spans"))


def held_out(doc_id: str) -> Column:
    """Whether a document's label is kept from training."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model fitted to the labels that are not held out."""
    return fit_toxicity(docs, labels.where(~held_out("doc_id")))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that no held-out label has influenced.

    A quarter of the documents, chosen by a checksum of their id, is held out.
    """
    docs = read(spark, base_dir, "documents")
    model = toxicity_model(docs, read(spark, base_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model, name="score").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mix_sources(read(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with the same text; the largest id of each is kept."""
    return exact_duplicate_groups(read(spark, base_dir, "documents"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked test data."""
    return ranked_search(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"), 10)
