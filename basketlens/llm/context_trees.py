"""Language-model scores from context-tree weighting over bytes.

Each byte is eight binary decisions. Every decision has a tree of its own over
the bytes before it (up to ``DEPTH``) with Krichevsky-Trofimov counts, and the
weighted mixture over all depths gives the probability, so a text's score is
its code length. A context has a node in a decision's tree once it has met the
decision ``MIN_COUNT`` times, at any corpus size, so the model grows with the
corpus. What rarer contexts saw is pooled in their suffix's node and scores
contexts that the model does not know.

Spark counts byte runs (a byte and the ``DEPTH`` bytes before it) over the
corpus. Runs whose newest ``SHARED`` context bytes agree are weighed together,
as many at a time as a task holds; only the trees' first levels, a number of
nodes that does not depend on the corpus, are weighed in one place. Every run
of the texts gets its probability. Tasks look up most runs in a table with room
for ``2 ** SLOT_BITS``, which the most frequent ones fill, and the rest by a join.

A word-unigram score with add-one smoothing comes along for comparison. Words
with a share of ``FREQUENT_SHARE`` or more (a bounded number) are looked up in a
table that every task has, all others by a join on the word.

Null and empty texts count as a lone end of text. Repeated rows are scored
each; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.shared import stored
from basketlens.llm.words import SPACED_WORDS, buffers, chunks, word_hashes

DEPTH = 5
SHARED = 3
MIN_COUNT = 16
BUCKET_RUNS = 1 << 19
SLOT_BITS = 21
FREQUENT_SHARE = 2.0**-20
END = 0xFF  # never part of UTF-8; stands between texts
_PENDING = 1 << 21
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def counted(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their counts."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    return key[first], np.add.reduceat(count[order], first)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.diff(np.append(first, len(keys)))


def ended_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lower-cased bytes of the texts, each followed by END, after DEPTH more ENDs."""
    out = np.insert(_LOWER[data[offsets[0] : offsets[-1]]], offsets[1:] - offsets[0], END)
    return np.concatenate((np.full(DEPTH, END, np.uint8), out))


def byte_runs(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each byte with the DEPTH bytes before it, packed in one integer; before a text there are only ENDs."""
    data, offsets = buffers(texts)
    for i, j in chunks(offsets):
        symbols = ended_bytes(data, offsets[i : j + 1])
        runs = np.zeros(len(symbols) - DEPTH, dtype=np.int64)
        for k in range(DEPTH + 1):
            runs = (runs << 8) | symbols[k : len(symbols) - DEPTH + k]
        starts = offsets[i:j] - offsets[i] + np.arange(j - i)
        for k in range(DEPTH):  # END has all bits set
            starts = starts[starts + k < len(runs)]
            runs[starts + k] |= _bits(DEPTH + 1) & ~_bits(k + 1)
        yield runs


def _bits(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def count_keys(texts: DataFrame, keys_of, name: str) -> DataFrame:
    """How often each 64-bit key occurs in the column text, counted in tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, pending = [], [], 0

        def flushed() -> pa.RecordBatch:
            key, count = counted(keys, counts)
            return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(count.astype(np.int64))], [name, "n"])

        for batch in (whole.slice(i, 1000) for whole in batches for i in range(0, whole.num_rows, 1000)):
            for found in keys_of(batch.column(0)):
                if len(found):
                    key, count = distinct(found)
                    keys.append(key)
                    counts.append(count)
                    pending += len(key)
                if pending > _PENDING:
                    key, count = counted(keys, counts)
                    if len(key) > _PENDING // 2:
                        yield flushed()
                        key, count = key[:0], count[:0]
                    keys, counts, pending = [key], [count], len(key)
        if pending:
            yield flushed()

    return texts.mapInArrow(count, f"{name} long, n long").groupBy(name).agg(F.sum("n").alias("n"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """log of the gamma function for x > 0: Stirling's series after a shift by six."""
    shift = np.ones_like(x)
    for k in range(6):
        shift *= x + k
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - np.log(shift)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """log of the Krichevsky-Trofimov probability of a sequence with these zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _next_one(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones + 0.5) / (zeros + ones + 1)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in ascending order with the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def _node(runs: np.ndarray, depth: int, level: int) -> np.ndarray:
    """Key of the level-th decision on a run's last byte, in its context of the given depth."""
    return (runs & (_bits(depth + 1) - 255)) | (((runs & 255) | 256) >> (8 - level))


def _nodes(runs: np.ndarray, counts: np.ndarray, depth: int, min_count: int) -> tuple[np.ndarray, ...]:
    """Keys, zeros and ones of the nodes at a depth; at depth 0 every decision that was met has one."""
    runs, counts = _summed(runs & _bits(depth + 1), counts)
    ones = [np.where((runs >> (7 - level)) & 1, counts, 0.0) for level in range(8)]
    keys, total, ones = _summed(np.concatenate([_node(runs, depth, level) for level in range(8)]), np.tile(counts, 8), np.concatenate(ones))
    kept = total >= (min_count if depth else 1)
    return keys[kept], (total - ones)[kept], ones[kept]


def _weigh(levels: list[tuple[np.ndarray, ...]], first: int, longer: tuple[np.ndarray, ...] | None) -> tuple[list, tuple[np.ndarray, ...]]:
    """What each node weighs against its longer contexts, and its estimate for contexts without a node.

    levels: nodes from depth first on; longer: the parents, zeros, ones and log
    weighted probabilities of the nodes one depth below them. Returns the same
    four of the first level too.
    """
    weights = []
    for depth in range(first + len(levels) - 1, first - 1, -1):
        keys, zeros, ones = levels[depth - first]
        rest_zeros, rest_ones, split = zeros, ones, 0.0
        if longer is not None:
            at = np.searchsorted(keys, longer[0])
            used_zeros, used_ones, split = (np.bincount(at, v, len(keys)) for v in longer[1:])
            rest_zeros, rest_ones = zeros - used_zeros, ones - used_ones
        own, split = _log_estimate(zeros, ones), split + _log_estimate(rest_zeros, rest_ones)
        weights.append((1 / (1 + np.exp(np.clip(split - own, -700, 700))), _next_one(rest_zeros, rest_ones)))
        longer = keys & _bits(depth), zeros, ones, np.logaddexp(own, split) - np.log(2)
    return weights[::-1], longer


def _mix(levels: list[tuple[np.ndarray, ...]], weights: list, first: int, above: tuple[np.ndarray, ...] | None) -> tuple[list, tuple[np.ndarray, ...]]:
    """Each node's keys and probabilities of a one, mixed over all depths.

    above: keys of the nodes one depth up, what their mixture has so far, and
    the weight that is left. Returns these of the last level too.
    """
    found = []
    for depth, (keys, zeros, ones), (share, rest) in zip(range(first, first + len(levels)), levels, weights):
        mixed, left = np.zeros(len(keys)), np.ones(len(keys))
        if above is not None:
            at = np.searchsorted(above[0], keys & _bits(depth))
            mixed, left = above[1][at], above[2][at]
        mixed, left = mixed + left * share * _next_one(zeros, ones), left * (1 - share)
        found.append((keys, mixed + left * rest))
        above = keys, mixed, left
    return found, above


def _log_probabilities(runs: np.ndarray, nodes: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """log10 probability of each run's last byte: every decision takes the deepest node that the model has."""
    out = np.zeros(len(runs))
    for level in range(8):
        one, at = np.full(len(runs), 0.5), np.arange(len(runs))
        for depth, (keys, ones) in enumerate(nodes):
            wanted = _node(runs[at], depth, level)
            place = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            hit = keys[place] == wanted if len(keys) else np.zeros(len(at), bool)
            at, place = at[hit], place[hit]
            one[at] = ones[place]
        out += np.log10(np.clip(np.where((runs >> (7 - level)) & 1, one, 1 - one), 1e-12, 1))
    return out


def _slots(runs: np.ndarray, bits: int) -> np.ndarray:
    return ((runs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def _longer_levels(runs: pa.Table, min_count: int) -> list[tuple[np.ndarray, ...]]:
    trained = runs.filter(pa.compute.greater(runs["n"], 0))
    keys, counts = trained["run"].to_numpy(), trained["n"].to_numpy().astype(float)
    return [_nodes(keys, counts, depth, min_count) for depth in range(SHARED, DEPTH + 1)]


def score_runs(training: DataFrame, others: DataFrame, min_count: int = MIN_COUNT, slot_bits: int = SLOT_BITS) -> DataFrame:
    """run, score (log10 probability of its last byte), slot and n_all of every byte run in the column text.

    The model learns from training alone; n_all counts a run in both tables.
    """
    seen = count_keys(training.select("text"), byte_runs, "run").select("run", "n", F.col("n").alias("n_all"))
    unseen = count_keys(others.select("text"), byte_runs, "run").select("run", F.lit(0).cast("long").alias("n"), F.col("n").alias("n_all"))
    runs = stored(seen.union(unseen).groupBy("run").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all")))
    buckets = runs.count() // BUCKET_RUNS + 1
    shared = F.col("run").bitwiseAND(_bits(SHARED + 1) - 255)
    bucketed = runs.groupBy(F.pmod(F.xxhash64(shared), F.lit(buckets)).alias("bucket"))

    def parents(bucket: pa.Table) -> pa.Table:
        _, longer = _weigh(_longer_levels(bucket, min_count), SHARED, None)
        return pa.table(dict(zip(("parent", "zeros", "ones", "weighted"), _summed(*longer))))

    sums = bucketed.applyInArrow(parents, "parent long, zeros double, ones double, weighted double").groupBy("parent")
    longer = sums.agg(F.sum("zeros"), F.sum("ones"), F.sum("weighted")).toArrow()
    short = runs.where("n > 0").groupBy(F.col("run").bitwiseAND(_bits(SHARED)).alias("run")).agg(F.sum("n").cast("double").alias("n")).toArrow()
    levels = [_nodes(short["run"].to_numpy(), short["n"].to_numpy(), depth, min_count) for depth in range(SHARED)]
    weights, _ = _weigh(levels, 0, tuple(column.to_numpy() for column in longer.columns))
    first_levels = training.sparkSession.sparkContext.broadcast(_mix(levels, weights, 0, None))

    def score(bucket: pa.Table) -> pa.Table:
        nodes, above = first_levels.value
        levels = _longer_levels(bucket, min_count)
        deeper, _ = _mix(levels, _weigh(levels, SHARED, None)[0], SHARED, above)
        keys = bucket["run"].to_numpy()
        return pa.table({"run": keys, "score": _log_probabilities(keys, nodes + deeper).astype(np.float32), "slot": _slots(keys, slot_bits), "n_all": bucket["n_all"]})

    return stored(bucketed.applyInArrow(score, "run long, score float, slot long, n_all long"))


def frequent_runs(scores: DataFrame, slot_bits: int = SLOT_BITS) -> tuple[np.ndarray, np.ndarray]:
    """For each slot the most frequent of its runs (-1 if it has none), and that run's score."""
    best = scores.groupBy("slot").agg(F.max(F.struct("n_all", "run", "score")).alias("best")).select("slot", "best.run", "best.score").toArrow()
    runs, values = np.full(1 << slot_bits, -1, dtype=np.int64), np.zeros(1 << slot_bits, dtype=np.float32)
    slots = best["slot"].to_numpy()
    runs[slots], values[slots] = best["run"].to_numpy(), best["score"].to_numpy()
    return runs, values


def _look_up(texts: pa.Array, runs: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The sum of each text's scores found in the slots, and its runs that are not there."""
    offsets = buffers(texts)[1]
    sums, rare, n_rare = np.zeros(len(texts)), [], np.zeros(len(texts) + 1, dtype=np.int32)
    for (i, j), found in zip(chunks(offsets), byte_runs(texts)):
        slots = _slots(found, len(runs).bit_length() - 1)
        hit = runs.take(slots) == found
        starts = offsets[i:j] - offsets[i] + np.arange(j - i)
        sums[i:j] = np.add.reduceat(np.where(hit, values.take(slots), 0), starts, dtype=np.float64)
        n_rare[i + 1 : j + 1] = np.add.reduceat(~hit, starts, dtype=np.int32)
        rare.append(found[~hit])
    return sums, pa.ListArray.from_arrays(pa.array(np.cumsum(n_rare, dtype=np.int32)), pa.array(np.concatenate(rare) if rare else np.empty(0, np.int64)))


def score_texts(
    documents: DataFrame, held_out: Column, min_count: int = MIN_COUNT, frequent_share: float = FREQUENT_SHARE, slot_bits: int = SLOT_BITS
) -> DataFrame:
    """Score every text by context trees and a word unigram learned from the rows that are not held out.

    documents needs doc_id and text. Returns doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score, score and n_bytes.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", "text", held_out.alias("held_out"))
    training = rows.where(~F.col("held_out")).select("text")
    words = stored(count_keys(training, lambda texts: [word_hashes(texts, SPACED_WORDS)[0]], "word"))
    n_texts = training.count()
    n_words, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens = n_words + n_texts
    norm = float(np.log10(train_tokens + n_distinct + (n_texts > 0) + 1))
    frequent = words.where(F.col("n") >= max(1.0, train_tokens * frequent_share)).toArrow().sort_by("word")
    runs = score_runs(training, rows.where("held_out").select("text"), min_count, slot_bits)
    shipped = spark.sparkContext.broadcast((frequent_runs(runs, slot_bits), frequent["word"].to_numpy(), np.log10(frequent["n"].to_numpy() + 1.0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, known, logs = shipped.value
        for batch in (whole.slice(i, 1000) for whole in batches for i in range(0, whole.num_rows, 1000)):
            hashes, offsets = word_hashes(batch.column("text"), SPACED_WORDS)
            hashes = hashes.view(np.int64)
            at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            hit = known[at] == hashes if len(known) else np.zeros(len(hashes), dtype=bool)
            sums = np.concatenate(([0.0], np.cumsum(np.where(hit, logs[at], 0.0) if len(known) else np.zeros(len(hashes)))))
            hits = np.concatenate(([0], np.cumsum(hit)))
            rare_offsets = (offsets - hits[offsets]).astype(np.int32)
            scores, rare_runs = _look_up(batch.column("text"), *slots)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("held_out"),
                    pa.array(np.diff(offsets) + 1), pa.array(hits[offsets[1:]] - hits[offsets[:-1]]),
                    pa.array(sums[offsets[1:]] - sums[offsets[:-1]]), pa.array(scores),
                    pa.array(np.diff(buffers(batch.column("text"))[1])),
                    pa.ListArray.from_arrays(pa.array(rare_offsets), pa.array(hashes[~hit])), rare_runs,
                ],
                ["doc_id", "held_out", "n_tokens", "frequent", "logs", "score", "n_bytes", "rare", "rare_runs"],
            )

    scored = stored(
        rows.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, frequent long, logs double, score double, n_bytes long, rare array<long>, rare_runs array<long>")
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(words, "word")
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    )
    rare_scores = (
        scored.select("row", F.explode("rare_runs").alias("run"))
        .join(runs.select("run", F.col("score").alias("run_score")), "run")
        .groupBy("row")
        .agg(F.sum("run_score").alias("rare_score"))
    )
    end_known, end_log = int(n_texts > 0), float(np.log10(n_texts + 1))
    return scored.join(rare, "row", "left").join(rare_scores, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("frequent") + F.coalesce("rare_known", F.lit(0)) + end_known).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + end_log - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
        "n_bytes",
    )
