"""Packed sequences, collocations and row proofs against brute force. All texts are invented for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlens.llm import phrases, proof_trees, sequence_packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
ODD = [(1, None, "en"), (2, "", "en"), (3, " \n\t", None), (4, "word " * 200_000, "de"), (5, "One.", "en"), (5, "One.", "en"), (None, "é 日本 <|endoftext|>", None)]


def odd_rows(spark):
    """Null, empty, blank and very long texts, repeated rows, null keys and columns named like results."""
    rows = spark.createDataFrame(ODD, "doc_id long, text string, lang string")
    for name in ("piece", "sequence_id", "leaf", "root", "tree", "position", "n", "phrase", "my.column"):
        rows = rows.withColumn(name, F.lit("given"))
    return rows


def test_pieces_equal_the_library(spark):
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces = sequence_packing.token_pieces(odd_rows(spark).where("doc_id is null or doc_id < 5"), RANKS, 1024).collect()
    for doc_id, text, _ in ODD[:4] + ODD[6:]:
        ids = library.encode(text or "", add_special_tokens=False).ids + [sequence_packing.END_TOKEN]
        mine = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece)
        assert [p.piece for p in mine] == list(range(len(mine))) and all(p.length == 1024 for p in mine[1:]) and mine[0].length <= 1024
        assert [p.start for p in mine] == np.cumsum([0] + [p.length for p in mine])[:-1].tolist()
        assert np.concatenate([np.frombuffer(p.tokens, "<u4") for p in mine]).tolist() == ids
        assert mine[0]["my.column"] == "given"


@pytest.mark.parametrize("region", [4096, 300])
def test_packing_is_gapless_and_near_the_least_number(spark, monkeypatch, region):
    monkeypatch.setattr(sequence_packing, "REGION", region)
    source = random.Random(1)
    lengths = [source.randrange(1, 90) for _ in range(900)] + [100, 100, 0, None]
    rows = spark.createDataFrame(list(enumerate(lengths)), "id long, length long").withColumn("offset", F.lit("given"))
    found = sequence_packing.pack(rows, 100).collect()
    assert sorted((r.id, r.length) for r in found) == list(enumerate(lengths))
    held = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset, r.length or 0)):
        assert r.offset == held.get(r.sequence_id, 0)
        held[r.sequence_id] = r.offset + (r.length or 0)
    assert max(held.values()) <= 100 and len(held) <= sum(filter(None, lengths)) / 100 * 1.01 + 2


def test_children_keep_every_piece_and_reach_a_known_best_packing():
    chance = np.random.default_rng(2)
    cuts = [np.diff([0, *sorted(chance.choice(np.arange(1, 100), 3, replace=False)), 100]) for _ in range(60)]
    lengths = np.concatenate(cuts)
    one, other = (sequence_packing.evolved(lengths, [], 100, [seed]) for seed in (3, 4))
    child = sequence_packing.crossed(one, other, lengths, 100, chance)
    assert np.bincount(child, lengths).max() <= 100 and np.bincount(child, lengths).sum() == lengths.sum()
    assert one.max() + 1 <= 61


def counted(rows, least, longest):
    found, words = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", text or ""):
            run = re.findall("[^ \t]+", re.sub("[A-Z]+", lambda m: m[0].lower(), piece))
            words[lang or "und"] += len(run)
            found.update((lang or "und", *run[i : i + k]) for k in range(1, longest + 1) for i in range(len(run) - k + 1))
    return {k: n for k, n in found.items() if n >= least}, words


def test_spelling_phrases_takes_little_memory():
    words = [f"w{i % 997}" for i in range(200_000)]
    texts = pa.array([" ".join(words[i : i + 500]) for i in range(0, len(words), 500)])
    batch = pa.RecordBatch.from_arrays([pa.array(np.zeros(len(texts), np.int64)), texts], ["code", "text"])
    everything = np.zeros(1 << phrases.PLACES_BITS, np.uint8)
    tracemalloc.start()
    spelled = {s for rows in phrases.spellings(iter([batch]), everything, 2) for s in rows["spelling"].to_pylist()}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {"", "w5", "w5 w6", "w996 w0"} <= spelled and len(spelled) == 1 + 2 * 997
    assert peak < 100e6


def test_collocations_equal_brute_force(spark):
    source = random.Random(5)
    words = ["New", "york", "city", "É", "a", "b", "of", "the"]
    rows = [(i, "".join(source.choice(words) + source.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(60)) + "new YORK city hall of fame", source.choice(["en", "de", None])) for i in range(300)]
    rows += ODD
    counts, total = counted(rows, 40, 5)
    table = phrases.count_phrases(spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("phrase", F.lit(1)), least=40)
    assert {(r.group, *r.phrase.split()): r.n for r in table.where("words > 0").collect()} == counts
    expected = set()
    for (lang, *run), a in counts.items():
        longer = [n for (other, *words), n in counts.items() if other == lang and len(words) > len(run) and any(words[i : i + len(run)] == run for i in range(len(words)))]
        if len(run) > 1 and all(n < a for n in longer):
            parts = [(counts[(lang, *run[:k])], counts[(lang, *run[k:])]) for k in range(1, len(run))]
            score, k = min((1000 * a * total[lang] // (l * r), k) for k, (l, r) in enumerate(parts))
            expected.add((lang, " ".join(run), a, *parts[k], total[lang], score))
    assert {tuple(r) for r in phrases.collocations(table).collect()} == expected and len(expected) > 20


def test_scores_beyond_64_bits(spark):
    n = 3 * 10**14
    rows = [("en", "", 0, n), ("en", "a", 1, 7 * 10**13 + 1), ("en", "b", 1, 9 * 10**13 + 7), ("en", "a b", 2, 6 * 10**13 + 5)]
    found = phrases.collocations(spark.createDataFrame(rows, "group string, phrase string, words int, n long")).collect()
    assert [r.score for r in found] == [1000 * rows[3][3] * n // (rows[1][3] * rows[2][3])]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The top of a tree and the siblings of every leaf, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for path, a in zip(paths, at):
            path.append(("".join(runs[a // 8][: a % 8]), "".join(runs[a // 8][a % 8 + 1 :])))
        nodes, at = [digest(*run) for run in runs], [a // 8 for a in at]
    return nodes[0], paths


def test_proofs_equal_brute_force(spark):
    rows = [(i, f"text {i}", "many") for i in range(4097 * 8)] + [(i, None, lang) for i, lang in enumerate([None, "é", "z", "z", "", "Z", "a", "b", "c"])]
    random.Random(6).shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("leaf", proof_trees.row_digest("doc_id", "text"))
    found = {(r.lang, r.doc_id): r for r in proof_trees.prove_rows(table, "lang", "doc_id").collect()}
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: sorted((r[0], digest(f"{len(str(r[0]))}:{r[0]}", "-" if r[1] is None else f"{len(r[1])}:{r[1]}")) for r in rows if r[2] == lang) for lang in langs}
    tops = {lang: tree([leaf for _, leaf in leaves[lang]]) for lang in langs}
    root, above = tree([tops[lang][0] for lang in langs])
    for lang, upper in zip(langs, above):
        for (doc_id, leaf), path in zip(leaves[lang], tops[lang][1]):
            r = found.pop((lang, doc_id))
            assert (r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) == (leaf, tops[lang][0], root, path + upper)
    assert not found


def test_a_proof_holds_for_its_row_only(spark):
    rows = odd_rows(spark).drop("leaf").withColumn("leaf", proof_trees.row_digest("doc_id", "text"))
    proven = proof_trees.prove_rows(rows, "lang", "doc_id")
    checks = proven.select((proof_trees.folded(F.col("leaf"), F.col("proof")) == F.col("root")).alias("same"), (proof_trees.folded(proof_trees.row_digest("doc_id", F.lit("other")), F.col("proof")) == F.col("root")).alias("other"))
    assert [tuple(r) for r in checks.collect()] == [(True, False)] * len(ODD)
    assert proven.select("`my.column`", "tree").distinct().collect() == [("given", "given")]


def test_empty_tables(spark):
    rows = odd_rows(spark).limit(0)
    assert phrases.collocations(phrases.count_phrases(rows)).count() == 0
    assert sequence_packing.pack(sequence_packing.token_pieces(rows, RANKS)).count() == 0
    assert proof_trees.prove_rows(rows, "lang", "doc_id").count() == 0
