"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the source
tables, and returns the documents that go on, with the same columns; the last
returns their token ids. Results are stored between stages, so that a lost
executor costs one stage's work at most.

A document is known by its id and text together: texts that share an id, or
have none, are judged each by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import language_id, mixing, near_dedup, pieces, quality
from ledgerflow.llm.jobs import tokenizer_path
from ledgerflow.session import stage_table


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_key", F.xxhash64("doc_id", "text"))


def label_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Label every document with the language of its text; those without any go."""
    model = language_id.learn_languages(docs)
    found = language_id.identify_languages(_keyed(docs), model, "text_key").where(F.col("lang_pred") != language_id.UNDETERMINED)
    found = found.groupBy("text_key").agg(F.max("lang_pred").alias("found"))
    labelled = _keyed(docs).join(found, "text_key")
    return labelled.select(*[F.col("found").alias("lang") if c == "lang" else F.col(c) for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    good = quality.measure_quality(_keyed(docs), "text_key").where("kept").select("text_key")
    return _keyed(docs).join(good, "text_key", "left_semi").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    keyed = _keyed(docs)
    groups = near_dedup.near_duplicates(keyed, "text_key").select("text_key", "component_id").distinct()
    first = keyed.select("text_key", "doc_id").join(groups, "text_key").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "text_key")).alias("first")).select("first.text_key")
    return keyed.join(first, "text_key", "left_semi").dropDuplicates(["text_key"]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document in the mix."""
    return pieces.encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("language identification", label_languages),
    ("quality rules", keep_good_texts),
    ("near-duplicate removal", keep_one_of_each),
    ("source mixing", mix_sources),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
