"""Prepares a corpus of documents for training a language model.

Each stage takes the documents that the stage before it kept. All stages but
the last return the columns of the documents table; the last one returns the
documents' tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.benchmark_leaks import find_leaks
from basketlens.llm.language_net import UNKNOWN, predict_languages
from basketlens.llm.near_copies import near_copy_groups
from basketlens.llm.repeated_lines import remove_repeated_lines
from basketlens.llm.shared import broadcast_if_small, read_table, stored, stored_table
from basketlens.llm.word_bpe import encode_and_decode

#: A document whose best language is less likely than this is no text in any known language.
LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those in no language that the labels name."""
    found = predict_languages(docs, F.col("lang").isNotNull())
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document or line holds; drop documents that only repeat."""
    cleaned = remove_repeated_lines(docs).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    later = stored(near_copy_groups(docs).where(F.col("group_id") != F.col("doc_id")).select("doc_id"))
    return docs.join(broadcast_if_small(later, 16), "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = stored(find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct())
    return docs.join(broadcast_if_small(leaks, 16), "doc_id", "left_anti").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    coded = encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("known_language", known_language),
    ("without_repeated_lines", without_repeated_lines),
    ("one_of_near_copies", one_of_near_copies),
    ("without_benchmark_leaks", without_benchmark_leaks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in sf_dir."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored_table(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
