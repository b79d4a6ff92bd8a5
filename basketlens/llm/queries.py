"""One function per result table, taking the session and the folder of the input tables."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm import benchmark_leaks, context_trees, language_net, near_copies, page_text, personal_data, phrases, proof_trees, repeated_lines, sequence_packing, top_products, word_bpe
from basketlens.llm.shared import read_table


def fold(folds: int) -> Column:
    """The fold of a document, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of the folds other than 2 of 7."""
    return context_trees.score_texts(read_table(spark, folder, "documents"), fold(7) == 2)


def token_digests(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = word_bpe.encode_and_decode(read_table(spark, folder, "documents").select("doc_id", "text"), file)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = page_text.extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the folds other than 2 of 4."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language_net.predict_languages(documents, fold(4) != 2)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of each fixed pattern and all spans as kind:start:end."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    digest = F.sha2(listed(of(*personal_data.BASE_KINDS)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, listed(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    vectors = top_products.whole_numbers(read_table(spark, folder, "embeddings"))
    return top_products.top_products(vectors, F.col("vec_id") % 20 == 0)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that an earlier line repeats."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeated_lines.remove_repeated_lines(documents)


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.near_copy_groups(read_table(spark, folder, "documents"))


def benchmark_leaks_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, whole or slightly changed."""
    return benchmark_leaks.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, and whether it still holds for a copy in which a third of the texts were lower-cased."""
    documents = read_table(spark, folder, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    fields = ["doc_id", "source", "lang", "n_chars"]
    digests = documents.select("doc_id", "lang", proof_trees.row_digest(*fields, "text").alias("leaf"), proof_trees.row_digest(*fields, changed).alias("copy"))
    proven = proof_trees.prove_rows(digests, "lang", "doc_id")
    checked = proven.select("doc_id", "leaf", "subroot", "root", proof_trees.siblings_digest(F.col("proof")).alias("proof_sha256"), proof_trees.folded(F.col("copy"), F.col("proof")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def packed_documents(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """The place of every document's pieces in training sequences of 1024 tokens."""
    file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = sequence_packing.token_pieces(read_table(spark, folder, "documents").select("doc_id", "text"), file)
    placed = sequence_packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def phrase_collocations(spark: SparkSession, folder: str, most: int = 2000) -> DataFrame:
    """The phrases of each language that bind their words most strongly, the strongest first."""
    found = phrases.collocations(phrases.count_phrases(read_table(spark, folder, "documents")))
    strongest = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = found.withColumn("rank", strongest.cast("long")).where(F.col("rank") <= most)
    return ranked.select(F.col("group").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
