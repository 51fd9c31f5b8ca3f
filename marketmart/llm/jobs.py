"""Corpus jobs: each applies one operator to a whole table of the folder given.

The operators return texts, spans and files; the jobs report on them in small
columns (counts and digests) that can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm import chat, exact_copies, near_vectors, passages, pieces, quality, shards, similar_texts, source_mix, top_scores, toxicity
from marketmart.llm.common import read

SHARDS = 24


def chat_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation with its roles repaired, rendered as one text."""
    return chat.format_conversations(read(spark, tables, "conversations"))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes, by source weights 3, 1, 2, and from which slot on."""
    line = source_mix.lay_out(read(spark, tables, "documents"))
    return (source_mix.words_taken(line, source_mix.mixed_spans(line))
            .select("doc_id", "size", "source_size", "target", "taken", "first_slot"))


def tokenizer_path() -> str:
    """The model file in the folder that TOKENIZER_DIR names on the driver; tasks get its content."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document's piece ids and of the text decoded from them."""
    model = pieces.model_bytes(spark, tokenizer_path())
    encoded = pieces.encode(read(spark, tables, "documents").select("doc_id", "text"), model).drop("text")
    return pieces.decode(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words each document loses to passages of 35 words or more that stand elsewhere too."""
    kept = passages.remove_repeated_passages(read(spark, tables, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document by its id, its slot there, and its shard once there is one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return shards.assign_shards(docs, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to: 80% of five-word shingles in common, directly or in steps."""
    return similar_texts.similar_documents(read(spark, tables, "documents"))


def equal_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it is the row that stays: the largest doc_id."""
    return exact_copies.equal_texts(read(spark, tables, "documents"), keep="largest")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    return near_vectors.nearest_vectors(read(spark, tables, "embeddings"))


def top_embedding_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 highest integer scores among all embeddings for every twentieth one."""
    return top_scores.top_scores(read(spark, tables, "embeddings"))


def _fold(folds: int) -> Column:
    """Which of several equal parts a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality; a third of the labels is held out from training."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    field = quality.train(docs, read(spark, tables, "labels").filter(_fold(3) != 1))
    return (docs.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), quality.score(F.col("text"), field).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labels is held out from training."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    evidence = toxicity.train(docs, read(spark, tables, "labels").filter(_fold(5) != 0))
    return (docs.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), toxicity.score(F.col("text"), evidence).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
