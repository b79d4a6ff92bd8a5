"""Text operators against brute force, exact round trips and held-out rows. All texts are invented for the tests."""

import gzip
import math
import os
import random
import re
import time
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlens.llm import benchmark_leaks, context_trees, language_net, near_copies, page_text, personal_data, repeated_lines, top_products, web_archive, word_bpe

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()
DOCUMENTS = "doc_id long, text string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sentence(source, n):
    return " ".join(source.choice(WORDS) for _ in range(n))


def edited(source, words, edits):
    words = list(words)
    for _ in range(edits):
        place, kind = source.randrange(len(words)), source.randrange(3)
        words[place : place + (kind != 1)] = [] if kind == 0 and len(words) > 1 else [source.choice(WORDS)]
    return words


def odd_rows(spark):
    """Null, empty and blank texts, a very long one, repeated rows and a column whose name clashes with results."""
    long = "word " * 200_000
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, long), (5, "One."), (6, "One."), (7, "퟿ é 日本 12"), (8, "\n\n\n")]
    return spark.createDataFrame(rows, DOCUMENTS).withColumn("score", F.lit("x")).withColumn("lang", F.lit("en")).withColumn("key", F.lit(1))


@pytest.mark.parametrize(
    "apply",
    [
        lambda d: context_trees.score_texts(d, F.col("doc_id") == 2),
        lambda d: word_bpe.encode_and_decode(d, VOCABULARY),
        lambda d: page_text.extract_text(d, "text"),
        repeated_lines.remove_repeated_lines,
        lambda d: language_net.predict_languages(d, F.lit(True)),
        personal_data.find_personal_data,
        near_copies.near_copy_groups,
    ],
    ids=["scores", "tokens", "pages", "lines", "languages", "personal", "copies"],
)
def test_odd_and_no_rows(spark, apply):
    documents = odd_rows(spark)
    assert apply(documents).count() == 8
    assert apply(documents.limit(0)).count() == 0


def weighted_scores(training, texts, min_count):
    """Context-tree weighting by its definition, one dictionary entry per context and decision."""
    end, depths = 255, range(context_trees.DEPTH + 1)

    def decisions(text):
        symbols = [end] * context_trees.DEPTH + list(text.lower().encode()) + [end]
        for i in range(context_trees.DEPTH, len(symbols)):
            for level in range(8):
                yield symbols[i - context_trees.DEPTH : i], (level, symbols[i] >> (8 - level)), symbols[i] >> (7 - level) & 1

    counts = defaultdict(lambda: [0, 0])
    for text in training:
        for context, decision, bit in decisions(text):
            for d in depths:
                counts[tuple(context[len(context) - d :]), decision][bit] += 1
    nodes = {key: n for key, n in counts.items() if sum(n) >= min_count or not key[0]}
    longer = defaultdict(list)
    for context, decision in nodes:
        if context:
            longer[context[1:], decision].append((context, decision))

    def log_estimate(n):
        return math.lgamma(n[0] + 0.5) + math.lgamma(n[1] + 0.5) - math.lgamma(sum(n) + 1) - math.log(math.pi)

    def rest(key):
        return [nodes[key][bit] - sum(nodes[child][bit] for child in longer[key]) for bit in (0, 1)]

    @cache
    def weights(key):
        own, split = log_estimate(nodes[key]), log_estimate(rest(key)) + sum(weights(child)[1] for child in longer[key])
        return math.exp(own - np.logaddexp(own, split)), np.logaddexp(own, split) - math.log(2)

    def probability(context, decision, bit):
        mixed, left, last = 0.0, 1.0, [0, 0]
        for d in depths:
            key = tuple(context[len(context) - d :]), decision
            if key not in nodes:
                break
            share, last = weights(key)[0], rest(key)
            mixed += left * share * (nodes[key][bit] + 0.5) / (sum(nodes[key]) + 1)
            left *= 1 - share
        return mixed + left * (last[bit] + 0.5) / (sum(last) + 1)

    return [sum(math.log10(probability(*d)) for d in decisions(text)) for text in texts]


@pytest.mark.parametrize("slot_bits", [21, 6])
def test_context_trees_equal_their_definition(spark, monkeypatch, slot_bits):
    monkeypatch.setattr(context_trees, "BUCKET_RUNS", 100)
    source = random.Random(1)
    texts = [sentence(source, 12) for _ in range(40)] + ["", "é Zeta", "a"]
    found = context_trees.score_texts(spark.createDataFrame(list(enumerate(texts)), DOCUMENTS), F.col("doc_id") >= 30, 3, slot_bits=slot_bits).collect()  # few slots: most runs are joined
    expected = weighted_scores(texts[:30], texts, 3)
    assert len(found) == len(texts)
    for row in found:
        assert row.score == pytest.approx(expected[row.doc_id], rel=1e-4)


def test_context_trees_learn_and_grow(spark):
    source = random.Random(1)
    documents = spark.createDataFrame([(i, sentence(source, 60)) for i in range(300)], DOCUMENTS)
    bits = []
    for learned in (5, 250):
        found = context_trees.score_texts(documents.where((F.col("doc_id") < learned) | (F.col("doc_id") >= 250)), F.col("doc_id") >= 250)
        bits.append(np.mean([-r.score / np.log10(2) / (r.n_bytes + 1) for r in found.where("held_out").collect()]))
    assert bits[1] < 1.1 and bits[1] < bits[0]  # twenty equally likely words take about 0.8 bits a byte


def test_unigram_score(spark):
    rows = [(1, "A b\tb"), (2, "b c"), (3, "b x"), (4, None)]
    found = {r.doc_id: r for r in context_trees.score_texts(spark.createDataFrame(rows, DOCUMENTS), F.col("doc_id") > 2).collect()}
    counts, total, kinds = {"a": 1, "b": 3, "c": 1, "": 2}, 7, 4
    for doc_id, tokens in ((1, ["a", "b", "b", ""]), (3, ["b", "x", ""]), (4, [""])):
        expected = sum(np.log10((counts.get(t, 0) + 1) / (total + kinds + 1)) for t in tokens)
        assert found[doc_id].base_score == pytest.approx(expected)
        assert (found[doc_id].n_tokens, found[doc_id].n_known, found[doc_id].train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)


def test_tokens_equal_the_library(spark):
    source = random.Random(2)
    texts = ["It's <|endoftext|> HERE", "ΟΔΟΣ", "", "a" * 3000, "don't we'll 123 $$$ ééé 😀👍"]
    texts += ["".join(source.choice("abcdeorstn  'éÀß.,1") for _ in range(200)) for _ in range(300)]
    library = Tokenizer.from_file(VOCABULARY)
    found = word_bpe.encode_and_decode(spark.createDataFrame(list(enumerate(texts)), DOCUMENTS), VOCABULARY).collect()
    for row in found:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_every_character_is_encoded_like_the_library():
    encoder, library = word_bpe.Encoder(word_bpe.Vocabulary(open(VOCABULARY, encoding="utf-8").read())), Tokenizer.from_file(VOCABULARY)
    characters = [chr(c) for c in [*range(1, 0xD800), *range(0xE000, 0x110000, 7)]]
    for i in range(0, len(characters), 5000):
        texts = [f"a{c}1 {c}{c}" for c in characters[i : i + 5000]]
        assert encoder.encode(texts).to_pylist() == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_a_word_of_many_letters_takes_seconds():
    source, library = random.Random(12), Tokenizer.from_file(VOCABULARY)
    encoder = word_bpe.Encoder(word_bpe.Vocabulary(open(VOCABULARY, encoding="utf-8").read()))
    word = "".join(source.choice("acgt") for _ in range(400_000))
    assert encoder.encode([word[:20_000]]).to_pylist() == [library.encode(word[:20_000], add_special_tokens=False).ids]
    start = time.process_time()
    encoder.encode([word])
    assert time.process_time() - start < 30


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="has-menu"><nav><a href=/a>Home</a><a href=/b>News</a></nav>
<div class="cookie-notice">We use cookies.</div><main><h1>A  title</h1><p>First &amp; <b>bold</b>
text of the article.<p>Yes.</p><aside>Related things to read.</aside><p>Last paragraph, with <a href="/x">a link</a> inside.</p>
<form>Your mail <input></form></main><section id="comments"><p>Nice article, I liked it very much.</p></section><footer>&copy; 2024</footer>"""


def test_page_text():
    found = page_text.main_text(PAGE, page_text.train_prices())
    assert found == "A title\nFirst & bold text of the article.\nYes.\nLast paragraph, with a link inside."


@pytest.mark.parametrize("tag", ["<svg-icon></svg-icon>", "<button-group>", "<svg class=a/>", "<svg/>", '<math title="a > b" />'])
def test_page_text_goes_on_after_elements_without_hidden_text(tag):
    page = f"<main><p>The first paragraph.</p>{tag}<p>The second paragraph.</p></main>"
    assert page_text.main_text(page, page_text.train_prices()) == "The first paragraph.\nThe second paragraph."
    hidden = page.replace(tag, '<svg title="a/>b"><text>Drawn</text></svg>')
    assert page_text.main_text(hidden, page_text.train_prices()) == "The first paragraph.\nThe second paragraph."


@pytest.mark.parametrize(
    "page",
    [
        "<p title=it's>First one here.</p><p>I don't know.</p><p>Last one.</p>",
        "<p>First one here.</p><button class=x>Menu<p>I don't know.</p><button>OK</button><p>Last one.</p>",
        "<p>First one here.</p><canvas><p>I don't know.</p><object><object>no</object>no</object><p>Last one.</p>",
        "<p>First one here.</p><select><option>no<select><option>no</select><p title='a > b'>I don't know.</p><a href=/x?a='b>Last one.</a>",
    ],
)
def test_page_text_keeps_text_around_stray_quotes_and_unclosed_elements(page):
    lines = page_text.main_text(f"<main>{page}</main>", page_text.train_prices()).split("\n")
    shown = [line.removeprefix("Menu ") for line in lines if line not in ("Menu", "no")]
    assert shown == ["First one here.", "I don't know.", "Last one."]


def test_long_pages_take_time_in_proportion():
    weights, seconds = page_text.train_prices(), []
    for n in (5_000, 20_000):
        page = "<main>" + "<p>A paragraph of the article, with some words.</p><div><a href=/x>Link</a></div><button>" * n + "</main>"
        start = time.process_time()
        assert page_text.main_text(page, weights).count("A paragraph") == n
        seconds.append(time.process_time() - start)
    assert seconds[1] < 8 * seconds[0]


def test_minimum_cut():
    source = random.Random(3)
    for _ in range(200):
        n = source.randrange(1, 8)
        a, b = [source.random() for _ in range(n)], [source.random() for _ in range(n)]
        ties = [(i, j, source.random()) for i in range(n) for j in range(i) if source.random() < 0.5]

        def cost(side):
            return sum(b[i] if s else a[i] for i, s in enumerate(side)) + sum(w for i, j, w in ties if side[i] != side[j])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(page_text.source_side(a, b, ties)) == pytest.approx(best)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        after = [i]
        for j, y in enumerate(b, 1):
            after.append(min(after[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = after
    return row[-1]


def test_repeated_lines_equal_brute_force(spark):
    source = random.Random(4)
    base = [sentence(source, source.choice([3, 9, 10, 11, 12])).split() for _ in range(12)]
    rows = [(i, "\n".join(" ".join(edited(source, source.choice(base), source.choice([0, 1, 1, 2]))) for _ in range(source.randrange(4)))) for i in range(120)]
    seen, expected = [], {}
    for doc_id, text in rows:
        kept = []
        for line in text.split("\n"):
            words = line.split()
            repeats = words and any(words == s or (min(len(words), len(s)) >= 10 and distance(words, s) <= 1) for s in seen)
            kept += [] if repeats else [line]
            seen.append(words)
        expected[doc_id] = "\n".join(kept)
    found = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r.doc_id: r.text for r in found} == expected


def test_short_lines_and_lines_without_spaces_repeat(spark):
    rows = [(1, "All rights reserved.\n版权所有,翻印必究\n---\nYes"), (2, "all rights reserved\nNew\n---\n版权所有,翻印必究"), (3, "yes!\n\nสวัสดี"), (4, "สวัสดี")]
    found = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == {1: (rows[0][1], 0), 2: ("New\n---", 2), 3: ("\nสวัสดี", 1), 4: ("", 1)}


def test_repeated_lines_with_columns_named_like_its_own(spark):
    rows = spark.createDataFrame([(1, "Yes\nNo"), (2, "Yes\nOther")], DOCUMENTS)
    for name in ("removed", "removed_from", "places", "key", "at", "n_removed", "my.column"):
        rows = rows.withColumn(name, F.lit("given"))
    found = repeated_lines.remove_repeated_lines(rows).orderBy("doc_id").collect()
    assert [(r.text, r.n_removed, r.places, r["my.column"]) for r in found] == [("Yes\nNo", 0, "given", "given"), ("Other", 1, "given", "given")]


def test_languages_on_held_out_rows(spark):
    source = random.Random(5)
    parts = {"aa": ["ka", "mo", "ti", "ra"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["é", "eau", "ois", "que"]}
    rows = [(i, " ".join("".join(source.choices(parts[lang], k=3)) for _ in range(80)), lang) for i in range(240) for lang in [source.choice(list(parts))]]
    rows.append((999, "123 !", "aa"))
    found = language_net.predict_languages(spark.createDataFrame(rows, f"{DOCUMENTS}, lang string"), F.col("doc_id") % 4 != 2).collect()
    held = [r for r in found if r.doc_id % 4 == 2]
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.95 and all(0 <= r.score <= 1 for r in found)
    assert [r.lang_pred for r in found if r.doc_id == 999] == ["und"]


def test_fixed_patterns_equal_their_regular_expressions():
    source = random.Random(6)
    texts = ["".join(source.choice("aZ09.+-@@.. _%1234()") for _ in range(60)) for _ in range(5000)]
    for text in [*texts, "4111-1111 1111 1111", "1.2.3.4.5.6.7.8", "a@b.c_d@e.f", "+1 (678) 555-5272", "a" * 100_000 + "@", "1" * 100_000]:
        if len(text) > 1000:  # only quick if the time grows with the length
            personal_data.base_spans(text)
            continue
        expected = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expected += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        expected += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(d := re.sub(r"\D", "", m[0])) <= 19 and personal_data.luhn(d)]
        expected += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub(r"\D", "", m[0])) <= 15]
        assert personal_data.base_spans(text) == expected


def test_learned_personal_data():
    tagger = personal_data.ShapeTagger()
    texts = ["Then Mr. Adam West came in.", "She lives at 99 Oak Street, they say.", "It is 111-22-3333 now", "Nothing to see here. Other words follow."]
    found = [[text[a:b] for _, a, b in personal_data.learned_spans(text, kinds)] if kinds.any() else [] for text, kinds in zip(texts, tagger.tag([t.split() for t in texts]))]
    assert found == [["Adam West"], ["99 Oak Street"], ["111-22-3333"], []]


@pytest.mark.parametrize("scale", [1.0, 1e9])
def test_top_products_equal_brute_force(spark, scale):
    source = np.random.default_rng(7)
    x = (source.normal(size=(300, 8)) * source.exponential(size=(300, 1)) * scale).round(3)
    x[10] = x[20]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8)]
    vectors = top_products.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = top_products.top_products(vectors, F.col("vec_id") % 20 == 0, 5).collect()
    whole = [[int(v) for v in np.floor(row * 64)] for row in x]
    clip = lambda s: max(-(2**63), min(2**63 - 1, s))
    expected = []
    for q in range(0, 300, 20):
        scores = sorted((-clip(sum(a * b for a, b in zip(whole[q], whole[i]))), i) for i in range(300) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(tuple(r) for r in found) == expected


def test_top_products_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BLOCK", 16)
    monkeypatch.setattr(top_products, "QUERY_BLOCK", 3)
    x = np.random.default_rng(8).integers(-9, 10, (200, 4)) * np.arange(200)[:, None] // 20
    vectors = top_products.whole_numbers(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x.astype(float))], "vec_id long, embedding array<double>"), scale=1)
    found = top_products.top_products(vectors, F.col("vec_id") % 20 == 0, 5)
    expected = [(q, r, i, -s) for q in range(0, 200, 20) for r, (s, i) in enumerate(sorted((-int(x[q] @ x[i]), i) for i in range(200) if i != q)[:5], 1)]
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert top_products.top_products(vectors.limit(0), F.lit(True)).count() == 0


def test_archive_records_round_trip(spark, scratch):
    message = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<p>Un été</p>".encode("latin-1")
    rows = [("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", bytearray(message)), ("<urn:uuid:2>", "http://b.example/", None, None)]
    records = web_archive.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, content binary"))
    found = {(r.refers_to, r.warc_type): r for r in records.collect()}
    assert len(found) == 4
    text = found["<urn:uuid:1>", "conversion"].record
    head, _, block = text.partition("\r\n\r\n")
    assert block == "Un été\r\n\r\n" and "WARC-Refers-To: <urn:uuid:1>" in head and f"Content-Length: {len('Un été'.encode())}" in head
    assert web_archive.digest(b"<p>Un \xe9t\xe9</p>") in found["<urn:uuid:1>", "metadata"].record
    web_archive.write_records(records.coalesce(1), f"{scratch}/warc")
    written = "".join(open(f"{scratch}/warc/{f}", newline="").read() for f in os.listdir(f"{scratch}/warc") if f.startswith("part"))
    assert sorted(written.split("WARC/1.1\r\n")) == sorted("".join(r.record for r in found.values()).split("WARC/1.1\r\n"))


def test_archived_bodies_are_decoded(spark):
    page = "<p>Un été</p>".encode() * 2
    flat = zlib.compressobj(wbits=-15)
    bodies = {
        "gzip": gzip.compress(page), "deflate": zlib.compress(page), "deflate ": flat.compress(page) + flat.flush(),
        "identity": page, "gzip ": page, "br": b"\x1b\x03",
    }
    rows = []
    for encoding, body in bodies.items():
        for chunked in (False, True):
            sent = b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in (body[:9], body[9:], b"") if part or not body[9:]) + b"0\r\n\r\n" if chunked else body
            head = f"HTTP/1.1 200 OK\r\nDate: Mon, 01 Jan 2024 01:02:03 GMT\r\nContent-Encoding: {encoding}\r\n{'Transfer-Encoding: chunked' * chunked}\r\n\r\n"
            rows.append((None, f"http://a.example/{encoding}/{chunked}", None, bytearray(head.encode().replace(b"\r\n\r\n\r\n", b"\r\n\r\n") + sent)))
    found = web_archive.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, content binary")).collect()
    assert len({r.record_id for r in found}) == len(found) == 2 * len(rows)
    for r in found:
        assert "WARC-Date: 2024-01-01T01:02:03Z" in r.record
        if r.warc_type == "conversion":
            assert r.record.partition("\r\n\r\n")[2].strip() == ("" if "/br/" in r.target_uri else "Un été\nUn été"), r.target_uri


def test_near_copies_equal_brute_force(spark):
    source = random.Random(8)
    base = [sentence(source, source.choice([3, 40, 80, 150])).split() for _ in range(40)]
    rows = [(i, " ".join(edited(source, source.choice(base), source.choice([0, 0, 1, 2, 6])))) for i in range(300)]
    grams = {}
    for doc_id, text in rows:
        words = text.split()
        grams[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
    group = {i: i for i in grams}
    links = [(i, j) for i in grams for j in range(i) if len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])]
    for _ in range(20):
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert np.mean([found[i] == found[j] for i, j in links]) >= 0.99
    members = defaultdict(set)
    for i, g in group.items():
        members[g].add(i)
    assert all(group[i] == group[g] for i, g in found.items())  # nothing is joined without a link


@pytest.mark.parametrize("block", [500, 20])
def test_links_within_a_large_group_are_all_counted(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block)
    source = random.Random(10)
    vocabulary = [f"{a}{b}" for a in WORDS for b in WORDS]
    base = [source.choice(vocabulary) for _ in range(200)]
    rows = [(i, " ".join(edited(source, base, source.choice([1, 1, 2, 3])))) for i in range(150)]
    grams = [{tuple(words[k : k + 5]) for k in range(len(words) - 4)} for words in (text.split() for _, text in rows)]
    expected = {i: sum(a != b and len(a & b) >= 0.8 * len(a | b) for b in grams) for i, a in enumerate(grams)}
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert len({*map(frozenset, grams)}) == 150 and 0 < min(expected.values()) < max(expected.values())
    assert {r.doc_id: r.n_links for r in found} == expected and {r.group_id for r in found} == {0}


def test_leaks_of_edited_items():
    source = random.Random(9)
    vocabulary = [f"{a}{b}" for a in WORDS for b in WORDS]
    items = [[source.choice(vocabulary) for _ in range(source.randrange(15, 60))] for _ in range(100)]
    index = benchmark_leaks.index_items([*range(100), 100, 101], [*map(" ".join, items), None, "too short"])
    texts = []
    for i in range(300):
        around = [source.choice(vocabulary) for _ in range(100)]
        held = edited(source, items[i % 100], int(len(items[i % 100]) * 0.2)) if i < 200 else []
        texts.append(" ".join([*around[:50], *held, *around[50:]]))
    found = benchmark_leaks.find_items(index, pa.array([*texts, None, ""]))
    hits = {(text, item) for text, item, _ in found}
    assert sum((i, i % 100) in hits for i in range(200)) >= 190 and all(text < 200 for text, _ in hits)


def test_leaks_of_short_items():
    index = benchmark_leaks.index_items([7, 8, 9, 10, 11], ["Who wrote it?", "谁写的?", "who wrote IT", "...", None])
    found = benchmark_leaks.find_items(index, pa.array(["They ask: who wrote it, and when?", "Who wrote", "it. 谁写的?", None, "Who wrote this"]))
    assert sorted((text, index.ids[item], edits) for text, item, edits in found) == [(0, 7, 0), (0, 9, 0), (2, 8, 0)]


def test_leaks_of_every_length_in_one_benchmark():
    source = random.Random(13)
    vocabulary = [f"{a}{b}" for a in WORDS for b in WORDS]
    lengths = [5, 6, 7, 8, 10, 14, 15, 20, 30] * 8 + [60] * 400
    items = [[source.choice(vocabulary) for _ in range(n)] for n in lengths]
    index = benchmark_leaks.index_items([*range(len(items))], [*map(" ".join, items)])
    for n in sorted(set(lengths)):
        own = [i for i, m in enumerate(lengths) if m == n][:8] * 12
        texts = [" ".join([*source.choices(vocabulary, k=40), *edited(source, items[i], n // 5), *source.choices(vocabulary, k=40)]) for i in own]
        hits = {(text, item) for text, item, _ in benchmark_leaks.find_items(index, pa.array(texts))}
        found = sum((text, i) in hits for text, i in enumerate(own))
        assert found == len(own) if n < 15 else found >= 0.95 * len(own), n


def test_find_leaks_in_tables(spark):
    texts = [(1, "Before it: One two three four five six, seven eight. After"), (2, None), (3, ""), (4, "one two three FOUR changed six seven eight"), (4, "nothing")]
    documents = spark.createDataFrame(texts, DOCUMENTS).withColumn("edits", F.lit("given"))
    benchmark = spark.createDataFrame([(7, "one two three four five six seven eight"), (8, None), (9, "")], "item_id long, text string")
    assert {tuple(r) for r in benchmark_leaks.find_leaks(documents, benchmark).collect()} == {(1, 7, 0), (4, 7, 1)}
    assert benchmark_leaks.find_leaks(documents, benchmark.limit(0)).count() == benchmark_leaks.find_leaks(documents.limit(0), benchmark).count() == 0
