"""The operators applied to a folder of tables: ``documents``, ``pages``,
``embeddings`` and ``conversations``, one Parquet table each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (chat, hard_negatives, html_text, language_id, mixing, near_dedup, ngram_lm, pieces, quality,
                            source_audit, token_records, top_k, vector_dedup)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents say nearly the same, and which one of each group stays."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is by a model of six sevenths of them."""
    held_out = language_id.held_out(F.col("doc_id"), 7)
    scores = ngram_lm.score_texts(_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    return language_id.language_predictions(_table(spark, folder, "documents"))


def document_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenise all documents into record files, and describe what these hold."""
    return token_records.token_record_digests(_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings of a label are nearly the same, and which one stays."""
    return vector_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training text for each of its participants."""
    return chat.rotate_perspectives(_table(spark, folder, "conversations"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mixing.mix_plan(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of each document, and whether they decode to its text."""
    return pieces.round_trips(_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document's faults, and whether it is worth keeping."""
    return quality.measure_quality(_table(spark, folder, "documents"))


def top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_k.top_matches(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def hard_negatives_of_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding. One label in seven is moved
    on by one, so that labels and vectors don't always agree."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, label)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in the words they use."""
    return source_audit.source_divergence(_table(spark, folder, "documents"))
