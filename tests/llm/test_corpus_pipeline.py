"""The corpus pipeline stage by stage and as a whole. All texts are invented for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the a of river stone walks under bright morning with many people and their old house near water while birds sing".split(),
    "de": "der die das und ein nicht mit auf haus wasser unter vielen menschen ihre alte nähe morgen vögel singen während".split(),
}


def text(source, lang, n):
    return " ".join(source.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean documents in two languages, and from id 1000 on one odd document each."""
    source = random.Random(3)
    rows = [(i, text(source, lang, 60), lang) for i in range(300) for lang in [("en", "de")[i % 2]]]
    item, line = text(source, "en", 30), text(source, "en", 15)
    odd = {
        1000: None, 1001: "", 1002: " \n\t", 1003: "12345 67890",
        1004: rows[0][1], 1005: rows[2][1] + " extra",
        1006: text(source, "en", 20) + " " + item + " " + text(source, "en", 20),
        1007: text(source, "en", 40) + "\n" + line, 1008: text(source, "en", 40) + "\n" + line,
        1009: "\n".join(text(source, "en", 200) for _ in range(500)),
    }
    rows += [(i, value, "en") for i, value in odd.items()] + [(1010, text(source, "de", 50), None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    table = spark.createDataFrame([(i, value, lang, "web", None if value is None else len(value)) for i, value, lang in rows], DOCUMENTS)
    table.withColumn("score", F.lit("x")).withColumn("group_id", F.lit(1)).withColumn("key", F.lit(None).cast("int")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_what_it_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    clean = set(range(300)) | {1009, 1010}

    def kept(name, docs):
        found = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus)
        assert found.columns == docs.columns
        rows = {r.doc_id: r for r in found.collect()}
        assert clean <= set(rows)
        return rows

    everything = {r.doc_id for r in docs.collect()}
    assert everything - set(kept("known_language", docs)) == {1000, 1001, 1002, 1003}
    lines = kept("without_repeated_lines", docs)
    assert "\n" in lines[1007].text and lines[1008].text.strip().count("\n") == 0 and 1004 not in lines
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in lines.values())
    assert everything - set(kept("one_of_near_copies", docs)) == {1004, 1005}
    assert everything - set(kept("without_benchmark_leaks", docs)) == {1006}


def test_whole_pipeline_and_empty_table(spark, corpus, tmp_path):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, corpus).collect()}
    assert set(found) == set(range(300)) | {1007, 1008, 1009, 1010}
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in found.values())
    spark.read.parquet(f"{corpus}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{corpus}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
