"""Near copies of texts: word 5-grams with a Jaccard similarity of 0.8 or more.

MinHash LSH with ``TREES`` signatures of ``LEVELS`` minimum hashes a text. Texts
are neighbours where their signatures begin alike in any tree, for as many
hashes as find a pair at the threshold with the target recall. Texts that
neighbours connect form a neighbourhood, and within it every text is compared
with every other on the exact sets of 5-grams. Large neighbourhoods are dealt
out in blocks, each pair of blocks is compared as a whole, and only the number
of links of each text and what they connect leave it, so no list of pairs is
ever made.

Texts with the same set of 5-grams are one class from the start. The links
between different texts join classes to groups; a group is named after its
smallest id. Case and punctuation do not count. Texts of one to four words have
all of them as their only gram; null texts and those without a word are alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.shared import broadcast_if_small, stored
from basketlens.llm.words import chunks, mixed, powers, shingles, word_hashes

GRAM = 5
SIMILARITY = 0.8
RECALL = 0.99
TREES = 16
LEVELS = 10
#: Texts and grams of a block, about.
BLOCK_TEXTS = 500
BLOCK_GRAMS = 1 << 20
RARE = 8
_MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 31, TREES * LEVELS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shortest_prefix(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix whose match in any tree finds a pair of this similarity with this recall."""
    depths = [d for d in range(1, LEVELS + 1) if 1 - (1 - similarity**d) ** TREES >= recall]
    return max(depths, default=1)


def _gram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 5-grams of each text in ascending order, and the text of each."""
    grams, offsets = shingles(*word_hashes(pc.utf8_lower(pc.fill_null(texts, ""))), GRAM)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    first = np.ones(len(order), dtype=bool)
    first[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[first], owner[first]


def _signatures(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over each text's grams; every text has some."""
    out = np.empty((len(offsets) - 1, len(_MULTIPLIERS)), dtype=np.uint32)
    for i, j in chunks(offsets, 1 << 15):
        part = grams[offsets[i] : offsets[j]]
        low, high = part.astype(np.uint32), (part >> np.uint64(32)).astype(np.uint32)
        starts = offsets[i:j] - offsets[i]
        for k, multiplier in enumerate(_MULTIPLIERS):
            value = (low ^ (high >> np.uint32(k % 13))) * multiplier
            value ^= value >> np.uint32(15)
            value *= np.uint32(0x2C1B3C6D)
            out[i:j, k] = np.minimum.reduceat(value, starts)
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, a key of the set of grams, its size, and the signature."""
    for batch in batches:
        for i in range(0, batch.num_rows, 2000):
            part = batch.slice(i, 2000)
            grams, owner = _gram_sets(part.column("text"))
            filled, starts, sizes = np.unique(owner, return_index=True, return_counts=True)
            sums = [np.add.reduceat(mixed(grams + np.uint64(salt)), starts) if len(filled) else grams for salt in (1, 2)]
            signatures = _signatures(grams, np.append(starts, len(grams))) if len(filled) else np.empty((0, 1), np.uint32)
            columns = [*(pa.array(s.view(np.int64)) for s in sums), pa.array(sizes.astype(np.int64)), pa.array([row.tobytes() for row in signatures], pa.binary())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(filled)), *columns], ["doc_id", "key", "key2", "size", "signature"])


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text's node in each tree: a hash of the first minimum hashes."""
    depth = shortest_prefix()
    for batch in batches:
        signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(batch.num_rows, TREES, LEVELS)[:, :, :depth].astype(np.uint64)
        sums = np.sum(mixed(signatures + np.uint64(1)) * powers(0x9E3779B97F4A7C15 | 1, depth), axis=2, dtype=np.uint64)
        keys = mixed(sums + np.arange(TREES, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))
        doc_ids = np.repeat(batch.column("doc_id").to_numpy(), TREES)
        yield pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array(keys.ravel().view(np.int64))], ["doc_id", "node"])


def common_grams(grams: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many grams each two of n texts have in common; grams are distinct within a text."""
    order = np.lexsort((owner, grams))
    grams, owner = grams[order], owner[order]
    starts = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    counts = np.diff(np.append(starts, len(grams)))
    common = np.zeros(n * n, dtype=np.int64)
    # Grams of few texts are counted pair by pair, those of many by matrix products.
    rare = np.repeat(counts <= RARE, counts)
    some, texts = grams[rare], owner[rare]
    for apart in range(1, RARE):
        same = np.flatnonzero(some[apart:] == some[:-apart])
        if not len(same):
            break
        common += np.bincount(texts[same] * n + texts[same + apart], minlength=n * n)
    common = common.reshape(n, n)
    common = common + common.T
    column, texts = np.repeat(np.arange((counts > RARE).sum()), counts[counts > RARE]), owner[~rare]
    for first in range(0, column[-1] + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, (first, first + 4096))
        held = np.zeros((n, column[high - 1] + 1 - first), dtype=np.float32)
        held[texts[low:high], column[low:high] - first] = 1
        common += (held @ held.T).astype(np.int64)
    return common


def _linked(texts: pa.Table) -> pa.Table:
    """Number of links of each text of one or two blocks, and the smallest text that they connect it to.

    Texts of two blocks are only compared across them.
    """
    texts = texts.sort_by("doc_id")
    n, block = texts.num_rows, texts["block"].to_numpy()
    grams, owner = _gram_sets(texts["text"].combine_chunks())
    sizes, common = np.bincount(owner, minlength=n), common_grams(grams, owner, n)
    linked = common >= SIMILARITY * (sizes[:, None] + sizes - common)
    linked &= (block[:, None] != block) if texts["low"][0] != texts["high"][0] else ~np.eye(n, dtype=bool)
    n_links, nearest = linked.sum(axis=1), np.arange(n)
    while True:
        after = np.minimum(nearest, np.where(linked, nearest, n).min(axis=1))
        after = after[after]
        if (after == nearest).all():
            break
        nearest = after
    kept, doc_ids = np.flatnonzero(n_links), texts["doc_id"].to_numpy()
    return pa.table({"doc_id": doc_ids[kept], "other": doc_ids[nearest[kept]], "n_links": n_links[kept]})


def groups(links: DataFrame) -> DataFrame:
    """id and group (the smallest id it is connected to) of every id in links (doc_id, other)."""
    both = stored(links.select("doc_id", "other").union(links.select("other", "doc_id")).toDF("id", "near"))
    labels = stored(both.groupBy("id").agg(F.min("near").alias("near")).select("id", F.least("id", "near").alias("group")))
    while True:
        # The smallest group among the neighbours, then that group's own group.
        nearest = both.join(labels.select(F.col("id").alias("near"), "group"), "near").groupBy("id").agg(F.min("group").alias("offered"))
        better = labels.join(nearest, "id").select("id", F.col("group").alias("old"), F.least("group", "offered").alias("group"))
        jumped = better.join(labels.select(F.col("id").alias("group"), F.col("group").alias("next")), "group", "left")
        after = stored(jumped.select("id", "old", F.least("group", F.coalesce("next", "group")).alias("group")))
        if after.where(F.col("old") != F.col("group")).isEmpty():
            return labels
        labels = after.select("id", "group")


def near_copy_groups(documents: DataFrame) -> DataFrame:
    """doc_id, group_id, n_copies (same set of grams, itself included) and n_links of every document.

    n_links counts the different texts at the threshold or above, of all that
    the document's neighbourhood holds.
    """
    texts = documents.select("doc_id", "text")
    described = stored(texts.mapInArrow(_describe, "doc_id long, key long, key2 long, size long, signature binary"))
    classes = described.groupBy("key", "key2").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n_copies"))
    members = stored(described.select("doc_id", "key", "key2").join(classes, ["key", "key2"]).select("doc_id", "class_id", "n_copies"))
    signatures = described.join(members.where(F.col("doc_id") == F.col("class_id")).select("doc_id"), "doc_id", "left_semi").select("doc_id", "size", "signature")
    signatures = stored(signatures)
    nodes = signatures.mapInArrow(_nodes, "doc_id long, node long")
    centres = nodes.groupBy("node").agg(F.min("doc_id").alias("other"), F.max("doc_id").alias("high")).where(F.col("other") < F.col("high")).drop("high")
    neighbours = stored(nodes.join(centres, "node").where(F.col("doc_id") != F.col("other")).select("doc_id", "other").distinct())
    near = stored(groups(neighbours).withColumnRenamed("id", "doc_id").join(signatures.select("doc_id", "size"), "doc_id"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_GRAMS)).cast("int")
    dealt = near.join(near.groupBy("group").agg(blocks.alias("blocks")), "group").select(
        "doc_id", "group", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block")
    )
    links = stored(
        texts.join(broadcast_if_small(stored(dealt), 32), "doc_id")
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "text", "group", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
        .groupBy("group", "low", "high")
        .applyInArrow(_linked, "doc_id long, other long, n_links long")
    )
    counts = links.groupBy(F.col("doc_id").alias("class_id")).agg(F.sum("n_links").alias("n_links"))
    named = groups(links).withColumnRenamed("id", "class_id").join(counts, "class_id")
    found = members.join(named, "class_id", "left").select("doc_id", F.coalesce("group", "class_id").alias("group_id"), "n_copies", "n_links")
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        F.coalesce("group_id", "doc_id").alias("group_id"),
        F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
