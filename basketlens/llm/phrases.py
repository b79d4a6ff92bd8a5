"""Collocations: phrases that occur far more often than their parts suggest.

Phrases are counted by dynamic itemset counting. The texts are dealt to SHARDS
shards, which are scanned one after the other, round and round. Words are
counted from the first scan on; a longer phrase joins in as soon as the phrase
without its last word and the one without its first word have both reached the
threshold, and is counted for one full cycle from there. So all lengths are
counted side by side, every count that reaches the threshold is exact, and
phrases that cannot reach it are mostly never counted.

Phrases are 64-bit hashes until the end. When a phrase reaches the threshold,
the number of that scan is kept in a table of fixed size, at a place that its
hash names, and tasks read there what to count. Two phrases that share a place
only make a phrase be counted that need not be. The chance that any two of a
billion counted phrases have the same hash is about 3 %.

A null text is empty. A text whose group is null belongs to the group UNKNOWN.
An empty table gives no phrases.
"""

from __future__ import annotations

import string
import uuid
import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.shared import broadcast_if_small, shared_folder, stored
from basketlens.llm.words import CHUNK_BYTES, buffers, chunks, mixed, separators, word_hashes

UNKNOWN = "und"
SHARDS = 4
PLACES_BITS = 24
NOT_YET = 255
#: A task that spells phrases remembers the latest one at each of these places, in 8 MB.
LATEST_BITS = 20
#: No phrase goes beyond one of these.
PIECE_ENDS = ".,;:!?\n\v\f\r"
_BLANKS = " \t"
_WORDS = separators(_BLANKS.encode())
_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)


_MARKS = bytes.maketrans((string.ascii_uppercase + PIECE_ENDS).encode(), (string.ascii_lowercase + "\n" * len(PIECE_ENDS)).encode())


def _marked(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case and a line feed for each end of a piece; a null text is empty."""
    data, offsets = buffers(texts)
    changed = data[offsets[0] : offsets[-1]].tobytes().translate(_MARKS)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(changed)])


class Phrases:
    """The phrases of up to longest words that begin at each word of some texts: their hashes, by number of words."""

    def __init__(self, texts: pa.Array, groups: np.ndarray, longest: int):
        pieces = pc.split_pattern(_marked(texts), "\n")
        self.pieces = pieces.flatten()
        words, bounds = word_hashes(self.pieces, _WORDS)
        sizes = np.diff(bounds)
        self.room = np.repeat(bounds[1:], sizes) - np.arange(len(words))
        self.group = np.repeat(np.repeat(groups, pc.list_value_length(pieces).to_numpy()), sizes)
        self.hashes = [self.group.view(np.uint64)]  # the phrase of no words is its group
        for n in range(1, longest + 1):
            shorter = self.hashes[-1][: max(0, len(words) - n + 1)]
            self.hashes.append(mixed(shorter * _FACTOR + words[n - 1 :]))

    def of(self, n: int, reached: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of n words begin, and the scan by which both of their longest parts had reached the threshold."""
        begins = np.flatnonzero(self.room >= n)
        if n < 2:
            return begins, np.zeros(len(begins), np.uint8)
        part = reached[place(self.hashes[n - 1])]
        return begins, np.maximum(part[begins], part[begins + 1])

    def spelled(self, begins: np.ndarray, n: int) -> pa.Array:
        """The phrases of n words at begins, with single spaces."""
        if n == 0 or not len(begins):
            return pa.array([""] * len(begins), pa.string())
        if not hasattr(self, "words"):
            words = pc.ascii_split_whitespace(self.pieces).flatten()  # within pieces, blanks are the only white space of ASCII
            self.words = words.filter(pc.not_equal(words, "")).cast(pa.string())
        return pc.binary_join_element_wise(*(self.words.take(pa.array(begins + k)) for k in range(n)), " ")


def place(hashes: np.ndarray, bits: int = PLACES_BITS) -> np.ndarray:
    """The place of each hash in a table of 1 << bits places, that of scans by default."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _parts(batches: Iterator[pa.RecordBatch], longest: int, size: int = CHUNK_BYTES) -> Iterator[Phrases]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_string())
        groups = batch.column("code").to_numpy()
        for i, j in chunks(buffers(texts)[1], size):
            yield Phrases(texts.slice(i, j - i), groups[i:j], longest)


def _dealt(texts: DataFrame, text: str, group: str) -> list[DataFrame]:
    """The texts as SHARDS tables of group, its code and text."""
    name = F.coalesce(F.col(f"`{group}`").cast("string"), F.lit(UNKNOWN))
    path = f"{shared_folder(texts.sparkSession)}/phrase-shards-{uuid.uuid4().hex}"
    rows = texts.select(name.alias("group"), F.xxhash64(name).alias("code"), F.col(f"`{text}`").alias("text"))
    rows.withColumn("shard", (F.monotonically_increasing_id() % SHARDS).cast("int")).write.partitionBy("shard").parquet(path)
    stored_rows = texts.sparkSession.read.schema("`group` string, code long, text string, shard int").parquet(path)
    return [stored_rows.where(F.col("shard") == i).drop("shard") for i in range(SHARDS)]


def count_phrases(texts: DataFrame, text: str = "text", group: str = "lang", least: int = 100, longest: int = 5) -> DataFrame:
    """group, phrase, words and n of every phrase of up to longest words that occurs least times in its group.

    The phrase of no words stands for the group: its n is the number of all words.
    """
    spark = texts.sparkSession
    shards = _dealt(texts, text, group)
    reached = np.full(1 << PLACES_BITS, NOT_YET, np.uint8)
    counting = spark.createDataFrame([], "phrase long, kind int, n long")
    found, ends, last_news = [], [], 0  # no phrase goes on from the longest ones, so their places are kept apart
    since = F.floor(F.col("kind") / (longest + 1))  # kind holds the scan from which on a phrase counts, and its words
    for scan in count(1):
        table = spark.sparkContext.broadcast(zlib.compress(reached, 1))

        def tally(batches: Iterator[pa.RecordBatch], scan: int = scan, table=table) -> Iterator[pa.RecordBatch]:
            scans = np.frombuffer(zlib.decompress(table.value), np.uint8)
            for part in _parts(batches, longest):
                for n in range(0 if scan <= SHARDS else 2, longest + 1):
                    begins, since = part.of(n, scans)
                    active = (since.astype(np.int64) < scan) & (scan <= since.astype(np.int64) + SHARDS)
                    begins, since = begins[active], since[active]
                    for start in np.flatnonzero(np.bincount(since)):  # a phrase has one start, so plain sorting will do
                        hashes, times = np.unique(part.hashes[n][begins[since == start]], return_counts=True)
                        kind = np.full(len(hashes), start * (longest + 1) + n, np.int32)
                        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(kind), pa.array(times)], ["phrase", "kind", "n"])

        fresh = shards[(scan - 1) % SHARDS].select("code", "text").mapInArrow(tally, "phrase long, kind int, n long")
        both = counting.withColumn("before", F.col("n")).unionByName(fresh.withColumn("before", F.lit(0).cast("long")))
        counted = stored(both.groupBy("phrase", "kind").agg(F.sum("n").alias("n"), F.sum("before").alias("before")))
        table.destroy()
        news = counted.where((F.col("n") >= least) & (F.col("before") < least))
        at = F.shiftrightunsigned("phrase", 64 - PLACES_BITS).cast("int").alias("place")
        places = news.groupBy(at).agg(F.min(F.col("kind") % (longest + 1)).alias("words")).toArrow()  # at most 1 << PLACES_BITS rows
        new, shorter = places["place"].to_numpy(), places["words"].to_numpy() < longest
        ends.append(new[~shorter])
        new = new[shorter]
        new = new[reached[new] == NOT_YET]
        reached = reached.copy()
        reached[new] = scan
        last_news = scan if len(new) else last_news
        found.append(counted.where((since + SHARDS == scan) & (F.col("n") >= least)).select("phrase", "n"))
        counting = counted.where(since + SHARDS > scan).select("phrase", "kind", "n")
        if scan >= last_news + SHARDS:
            break
    reached[np.concatenate(ends)] = 0
    return _spelled(shards, stored(reduce(DataFrame.unionByName, found)), reached, longest)


def spellings(batches: Iterator[pa.RecordBatch], scans: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """phrase, code, words and spelling of the phrases whose places in the table of scans are taken, most of them once.

    Texts are taken in small parts, as their words are held as strings here.
    """
    latest = np.zeros(1 << LATEST_BITS, np.uint64)
    latest[0] = 1  # no phrase of the first place, not even that of hash 0, counts as spelled
    for part in _parts(batches, longest, CHUNK_BYTES // 4):
        for n in range(longest + 1):
            begins, _ = part.of(n, scans)
            begins = begins[scans[place(part.hashes[n][begins])] != NOT_YET]
            begins = begins[latest[place(part.hashes[n][begins], LATEST_BITS)] != part.hashes[n][begins]]
            hashes, first = np.unique(part.hashes[n][begins], return_index=True)
            begins = begins[first]
            latest[place(hashes, LATEST_BITS)] = hashes
            columns = [pa.array(hashes.view(np.int64)), pa.array(part.group[begins]), pa.array(np.full(len(begins), n, np.int32)), part.spelled(begins, n)]
            yield pa.RecordBatch.from_arrays(columns, ["phrase", "code", "words", "spelling"])


def _spelled(shards: list[DataFrame], found: DataFrame, reached: np.ndarray, longest: int) -> DataFrame:
    """The words of the phrases found, from their places in the texts."""
    table = found.sparkSession.sparkContext.broadcast(zlib.compress(reached, 1))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from spellings(batches, np.frombuffer(zlib.decompress(table.value), np.uint8), longest)

    everywhere = reduce(DataFrame.unionByName, shards)
    seen = everywhere.select("code", "text").mapInArrow(spell, "phrase long, code long, words int, spelling string")
    known = seen.join(broadcast_if_small(found, 16), "phrase").dropDuplicates(["phrase"])
    names = stored(everywhere.select("code", "group").distinct())
    return known.join(broadcast_if_small(names, 64), "code").select("group", F.col("spelling").alias("phrase"), "words", "n")


def _part(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(counts: DataFrame) -> DataFrame:
    """group, phrase, a, l, r, n and score of the phrases from ``count_phrases`` that no longer one accounts for.

    A phrase of a occurrences is cut in two where floor(1000 * a * n / (l * r)) is lowest; l and r are the
    occurrences of its parts and n is the number of words of the group. Of equal cuts the first counts. A phrase is
    left out if a longer one that holds it occurs as often.
    """
    counts = stored(counts)
    words = F.split("phrase", " ")
    cuts = counts.where(F.col("words") > 1).select("group", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = stored(cuts.select("*", _part(words, F.lit(1), F.col("cut")).alias("first"), _part(words, F.col("cut") + 1, F.col("words") - F.col("cut")).alias("rest")))
    one_less = [cuts.where(F.col("cut") == F.col("words") - 1).select("group", F.col("first").alias("phrase"), "a"), cuts.where(F.col("cut") == 1).select("group", F.col("rest").alias("phrase"), "a")]
    longer = one_less[0].unionByName(one_less[1]).groupBy("group", "phrase").agg(F.max("a").alias("longer"))
    total = counts.where(F.col("words") == 0).select("group", F.col("n").cast("decimal(16,0)").alias("n"))
    left = counts.select("group", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select("group", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    scored = cuts.join(left, ["group", "first"]).join(right, ["group", "rest"]).join(total, "group")
    expected = F.col("l").cast("decimal(16,0)") * F.col("r").cast("decimal(16,0)")
    scored = scored.withColumn("times", F.col("a").cast("decimal(16,0)") * F.col("n") * F.lit(1000).cast("decimal(4,0)")).withColumn("expected", expected)
    scored = scored.withColumn("score", F.expr("times div expected"))
    lowest = F.row_number().over(Window.partitionBy("group", "phrase").orderBy("score", "cut"))
    scored = scored.withColumn("place", lowest).where(F.col("place") == 1)
    kept = scored.join(longer, ["group", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("a")))
    return kept.select("group", "phrase", "a", "l", "r", F.col("n").cast("long").alias("n"), "score")
