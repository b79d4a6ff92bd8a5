"""Removal of repeated lines across all texts, by deletion neighbourhoods.

Lines repeat when they have the same words (case and punctuation aside) or
differ by one word put in, left out or replaced; the earliest by doc_id and
place stays. Two such lines share a variant: replaced words leave the same line
when the word at the same place is deleted, and a line with a word too many
gives the other one when that word is deleted. Every line emits its variants
as hashes, and the earliest line of each variant is found by aggregation, so a
very common line costs no more than a rare one and pairs are never listed.
The edit distance of each match is verified on the words.

Before that, lines that share neither their first nor their last half with
any other line are set aside: one edit leaves one half intact.

Lines of fewer than ``EDITED`` words, among them lines in scripts that put no
spaces between words, must have equal words to repeat. Lines without a word
stay. A null text stays null; a text whose lines are all repeats becomes empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.shared import broadcast_if_small, stored, stored_table
from basketlens.llm.words import mixed, powers, word_hashes

EDITED = 10
_BASE = 0xA24BAED4963EE407 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


class Lines:
    """Hashes of any run of words of many lines, from running sums over all words."""

    def __init__(self, lines: pa.Array):
        self.hashes, self.offsets = word_hashes(pc.utf8_lower(lines))
        self.forward = powers(_BASE, len(self.hashes) + 1)
        self.backward = powers(_INVERSE, len(self.hashes) + 2)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.hashes * self.forward[:-1], dtype=np.uint64)))

    def run(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.backward[start]

    def without(self, start: np.ndarray, stop: np.ndarray, gap: np.ndarray) -> np.ndarray:
        """The run from start to stop without the word at gap."""
        after = (self.sums[stop] - self.sums[gap + 1]) * np.uint64(_INVERSE)
        return (self.sums[gap] - self.sums[start] + after) * self.backward[start]


def _at(doc_id: str = "doc_id", place: str = "place") -> Column:
    """doc_id and place as one number, in their order, of which a hash aggregate can take the minimum."""
    return (F.col(doc_id).cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + F.col(place)).cast("decimal(38,0)")


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines, the text of each, and where each text's lines begin."""
    parts = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    return parts.flatten(), pc.list_parent_indices(parts).to_numpy(), parts.offsets.to_numpy() - parts.offsets[0].as_py()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place, number of words, key (a hash of all words) and halves of every line that has a word.

    The halves are hashes of a line's first and last half, as a line of its
    length and one of a word less are cut; lines too short for an edit have none.
    """
    for batch in (whole.slice(i, 1000) for whole in batches for i in range(0, whole.num_rows, 1000)):
        lines, owner, begins = _split(batch.column("text"))
        found = Lines(lines)
        start, stop = found.offsets[:-1], found.offsets[1:]
        sizes = stop - start
        rows = np.flatnonzero(sizes > 0)
        start, stop, words = start[rows], stop[rows], sizes[rows]
        halves = []
        for shorter in (0, 1):
            size = words - shorter
            first = size // 2
            halves.append(mixed(found.run(start, start + first) + size.astype(np.uint64)))
            halves.append(mixed(found.run(stop - (size - first), stop) + ~size.astype(np.uint64)))
        keys = mixed(found.run(start, stop) + words.astype(np.uint64))
        columns = [pa.array(np.arange(len(owner))[rows] - begins[owner[rows]]), pa.array(words), pa.array(keys.view(np.int64)), *(pa.array(h.view(np.int64), mask=words < EDITED) for h in halves)]
        names = ["doc_id", "place", "words", "key", "half0", "half1", "half2", "half3"]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner[rows])), *columns], names)


def _picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines at the given places of each text."""
    for batch in batches:
        lines, _, begins = _split(batch.column("text"))
        wanted = batch.column("places")
        owner, place = pc.list_parent_indices(wanted).to_numpy(), wanted.flatten().to_numpy()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(owner)), pa.array(place), lines.take(pa.array(begins[owner] + place))], ["doc_id", "place", "line"]
        )


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with one word deleted.

    Variants marked with the deleted word's place match lines in which that
    word was replaced; the plain ones match the line itself as another line's variant.
    """
    for batch in batches:
        for i in range(0, batch.num_rows, 1000):
            part = batch.slice(i, 1000)
            found = Lines(part.column("line"))
            sizes = np.diff(found.offsets)
            row = np.repeat(np.arange(len(sizes)), sizes)
            word = np.arange(len(row))
            start, stop = found.offsets[row], found.offsets[row + 1]
            deleted = found.without(start, stop, word)
            whole = found.run(found.offsets[:-1], found.offsets[1:])
            variants = [mixed(mixed(deleted) + (word - start + 1).astype(np.uint64)), mixed(deleted), mixed(whole)]
            rows = np.concatenate((row, row, np.arange(len(sizes))))
            whole_line = np.arange(len(rows)) >= 2 * len(row)
            one_less = (np.arange(len(rows)) >= len(row)) & ~whole_line
            kinds = np.where(whole_line, 2, np.where(one_less, 1, 0)).astype(np.int8)
            columns = [part.column("doc_id").take(pa.array(rows)), part.column("place").take(pa.array(rows)), pa.array(np.concatenate(variants).view(np.int64)), pa.array(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "place", "variant", "kind"])


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of lines that are at most one word from their match: equal words at both ends leave one word at most."""
    for batch in batches:
        ours, theirs = Lines(batch.column("line")), Lines(batch.column("match"))
        kept = []
        for i in range(batch.num_rows):
            a, b = ours.hashes[ours.offsets[i] : ours.offsets[i + 1]], theirs.hashes[theirs.offsets[i] : theirs.offsets[i + 1]]
            n = min(len(a), len(b))
            ahead, behind = a[:n] != b[:n], a[len(a) - n :][::-1] != b[len(b) - n :][::-1]
            same = (int(ahead.argmax()) if ahead.any() else n) + (int(behind.argmax()) if behind.any() else n)
            kept.append(abs(len(a) - len(b)) <= 1 and same >= max(len(a), len(b)) - 1)
        yield pa.RecordBatch.from_arrays([batch.column("at").filter(pa.array(kept, pa.bool_()))], ["at"])


def _edited(documents: DataFrame, distinct: DataFrame) -> DataFrame:
    """at of the lines that are one word from an earlier line; distinct has the first line of each key."""
    long = distinct.where(F.col("words") >= EDITED)
    halves = long.select("doc_id", "place", "key", F.explode(F.array("half0", "half1", "half2", "half3")).alias("half"))
    shared = halves.groupBy("half").agg(F.min("key").alias("low"), F.max("key").alias("high")).where(F.col("low") < F.col("high")).select("half")
    places = halves.join(broadcast_if_small(stored(shared), 16), "half").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    wanted = broadcast_if_small(stored(places), 64)
    lines = stored_table(documents.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(_picked, "doc_id long, place long, line string"), "lines")
    variants = lines.mapInArrow(_variants, "doc_id long, place long, variant long, kind byte").select(_at().alias("at"), "variant", "kind")
    # Of each variant: the earliest line with that word replaced, with a word more, and the line itself.
    earliest = variants.groupBy("variant").agg(
        *[F.min(F.when(F.col("kind") == kind, F.col("at"))).alias(name) for kind, name in enumerate(("replaced", "longer", "whole"))],
        F.max("at").alias("last"),
    )
    earliest = earliest.where(F.least("replaced", "longer", "whole") < F.col("last")).drop("last")
    match = F.when(F.col("kind") == 0, F.col("replaced")).when(F.col("kind") == 1, F.col("whole")).otherwise(F.col("longer"))
    matches = variants.join(broadcast_if_small(stored(earliest), 64), "variant").select("at", match.alias("match_at")).where("match_at < at").distinct()
    texts = lines.select(_at().alias("at"), "line")
    pairs = matches.join(texts, "at").join(texts.toDF("match_at", "match"), "match_at")
    return pairs.select("at", "line", "match").mapInArrow(_near, "at decimal(38,0)").distinct()


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """documents (with a doc_id of its own per row) without repeated lines in text; adds n_removed."""
    columns = "doc_id long, place long, words long, key long, half0 long, half1 long, half2 long, half3 long"
    lines = stored_table(documents.select("doc_id", "text").mapInArrow(_describe, columns), "line_keys").withColumn("at", _at())
    firsts = stored(lines.groupBy("key").agg(F.min("at").alias("first")))  # Spark splits the join of a very common line only if this is no aggregate
    marked = stored_table(lines.join(firsts, "key").withColumn("repeated", F.col("at") != F.col("first")).drop("first"), "marked_lines")
    edited = stored(_edited(documents, marked.where(~F.col("repeated"))))
    # Only the first line of a key can be an edited one: its copies are repeats anyway.
    first_edited = marked.where(~F.col("repeated")).join(broadcast_if_small(edited, 32), "at", "left_semi")
    removed = marked.where("repeated").select("doc_id", "place").union(first_edited.select("doc_id", "place"))
    by_text = removed.groupBy("doc_id").agg(F.collect_set(F.col("place").cast("int")).alias("places"))  # places within one text
    given, lost = documents.alias("given"), broadcast_if_small(stored(by_text), 64).alias("lost")
    kept = F.array_join(F.filter(F.split("given.text", "\n"), lambda line, i: ~F.array_contains("lost.places", i)), "\n")
    text = F.when(F.col("lost.places").isNull(), F.col("given.text")).otherwise(kept).alias("text")
    columns = [text if c == "text" else F.col(f"given.`{c}`") for c in documents.columns if c != "n_removed"]
    joined = given.join(lost, F.col("given.doc_id") == F.col("lost.doc_id"), "left")
    return joined.select(*columns, F.coalesce(F.size("lost.places"), F.lit(0)).alias("n_removed"))
