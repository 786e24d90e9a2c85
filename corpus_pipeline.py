"""Cleaning a document corpus, stage by stage, down to token ids.

Each stage takes ``(spark, docs, input_dir)`` and returns a DataFrame; ``run`` stores every
stage's result in the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricestar.llm import decontamination, line_dedup, ngram_join, quality, sentencepiece_codec
from pricestar.llm.tables import read, saved

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def good_documents(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.learn(read(spark, input_dir, "documents"), read(spark, input_dir, "labels"))
    return quality.score(docs.select(*COLUMNS), model).where("predicted = 1").select(*COLUMNS)


def uncommon_lines(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents without the lines that many of them share, which stay only where they occur first.

    A document that loses all its text this way goes: every line of it stays elsewhere.
    """
    kept = (line_dedup.drop_common_lines(docs.select(*COLUMNS), keep_first=True)
            .where(r"n_dropped = 0 or kept_text rlike '[^ \\t\\n\\x0B\\f\\r]'"))
    return (kept.withColumn("text", F.col("kept_text"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def one_of_each_group(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    kept = (ngram_join.similar_groups(docs).where("component_id <=> doc_id")
            .select(F.col("doc_id").alias("_doc")).distinct())
    return docs.select(*COLUMNS).join(kept, F.col("doc_id").eqNullSafe(F.col("_doc")), "left_semi")


def without_benchmark(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs.select(*COLUMNS), read(spark, input_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    decoded = sentencepiece_codec.round_trip(docs.select("doc_id", "text"), sentencepiece_codec.read_model())
    return decoded.select("doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("quality", good_documents),
    ("line_dedup", uncommon_lines),
    ("ngram_join", one_of_each_group),
    ("decontamination", without_benchmark),
    ("sentencepiece", tokens),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read(spark, input_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, input_dir))
    return docs
