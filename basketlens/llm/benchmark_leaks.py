"""Benchmark passages in texts, found also when some of their words were changed.

The CGK embedding turns edit distance into Hamming distance: a walk over a
run of words repeats or leaves each word by a random bit of its hash, so two
runs fall back in step after an edit. A few sampled steps of the walk make a
key. Keys of every benchmark item, from several places in it, are kept in a
small table; the same walks from every word of a text find the windows that
may hold an item, and those are verified by the exact edit distance between
the item and the best fitting stretch of the window. The number of different
walks is raised until items of every length, with as many random edits as
allowed, are found with the target recall.

A match has at most ``EDITS`` edits per word of the item. Items of fewer than
``LEAST_WORDS`` words, and any whose length misses the recall after
``MOST_WALKS`` walks, are searched exactly: cut into one part more than it may
have edits, an item leaves one part unchanged. Null items and those without a
word are not searched. Case and punctuation do not count. Benchmarks of any
size are searched in blocks of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import mixed, word_hashes

EDITS = 0.2
LEAST_WORDS = 15
#: Windows of one item that begin within so many words are verified as one.
CLOSE = 8
#: Edited copies that measure the recall of each length.
PROBES = 200
RECALL = 0.99
STEPS = 14
SAMPLES = 5
MOST_WALKS = 64
BLOCK_ITEMS = 5000
_random = np.random.default_rng(5)
#: For every walk the hash bit that moves it on at each step, and the steps whose words make the key.
_BITS = _random.integers(0, 64, (MOST_WALKS, STEPS)).astype(np.uint64)
_SAMPLED = [{0, *_random.choice(np.arange(1, STEPS), SAMPLES - 1, replace=False).tolist()} for _ in range(MOST_WALKS)]


@dataclass
class Items:
    """A block of benchmark items: their ids and words, and the keys of each walk in ascending order.

    hints[walk][n] marks the low bits of all keys after n samples, so that most
    words of a text are given up after one or two steps. parts has, by number of
    words, the hashes of the parts of items that are searched exactly, in
    ascending order, with the items and the places of the parts in them.
    """

    ids: list
    words: list[np.ndarray]
    keys: list[np.ndarray]
    owners: list[np.ndarray]
    offsets: list[np.ndarray]
    hints: list[list[np.ndarray]]
    parts: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def walk(words: np.ndarray, starts: np.ndarray, number: int, hints: list[np.ndarray] | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
    """The starts whose partial keys all fit the hints, and their keys after each sample.

    words must end with STEPS zeros, which stand for no word.
    """
    at, key, keys = starts, np.zeros(len(starts), np.uint64), []
    for step in range(max(_SAMPLED[number]) + 1):
        word = words[at]
        if step in _SAMPLED[number]:
            key = mixed(key + word)
            if hints:
                kept = np.flatnonzero(hints[len(keys)][(key & np.uint64(0xFFFFF)).astype(np.int64)])
                starts, at, key, word = starts[kept], at[kept], key[kept], word[kept]
            keys.append(key)
        at = at + ((word >> _BITS[number, step]) & np.uint64(1)).astype(np.int64)
    return starts, keys


def _padded(words: np.ndarray) -> np.ndarray:
    return np.concatenate((words, np.zeros(STEPS + 1, np.uint64)))


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the n words from each word on that has as many."""
    size = max(len(words) - n + 1, 0)
    keys = np.zeros(size, np.uint64)
    for k in range(n):
        keys = mixed(keys + words[k : k + size])
    return keys


def _edited(words: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """words after as many random edits as a match may have."""
    for _ in range(int(len(words) * EDITS)):
        place, kind = random.integers(len(words)), random.integers(3)
        new = random.integers(1, 1 << 62, 1).astype(np.uint64)
        words = np.concatenate((words[:place], new[: int(kind != 0)], words[place + (kind != 1) :]))
    return _padded(words)


def _add_walk(items: Items, searched: list[int]) -> None:
    """Add the keys of one more walk over these items."""
    number = len(items.keys)
    starts = [np.arange(0, len(items.words[i]) - CLOSE + 1, 2) for i in searched]
    keys = [walk(_padded(items.words[i]), begin, number)[1] for i, begin in zip(searched, starts)]
    levels = [np.concatenate(level) for level in zip(*keys)]
    hints = [np.zeros(1 << 20, dtype=bool) for _ in levels]
    for hint, level in zip(hints, levels):
        hint[(level & np.uint64(0xFFFFF)).astype(np.int64)] = True
    order = np.argsort(levels[-1], kind="stable")
    items.keys.append(levels[-1][order])
    items.owners.append(np.repeat(searched, list(map(len, starts)))[order])
    items.offsets.append(np.concatenate(starts)[order])
    items.hints.append(hints)


def _add_parts(items: Items, searched: list[int]) -> None:
    """Cut each of these items into one part more than it may have edits."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    for i in searched:
        words = items.words[i]
        cuts = np.linspace(0, len(words), int(len(words) * EDITS) + 2).astype(int).tolist()
        for start, stop in zip(cuts, cuts[1:]):
            found.setdefault(stop - start, []).append((int(_runs(words[start:stop], stop - start)[0]), i, start))
    for n, parts in found.items():
        keys, owners, offsets = zip(*sorted(parts))
        items.parts[n] = np.array(keys, np.uint64), np.array(owners), np.array(offsets)


def index_items(ids: list, texts: list[str | None], recall: float = RECALL) -> Items:
    """Keys of the items for as many walks as the target recall takes at each length."""
    hashes, bounds = word_hashes(pc.utf8_lower(pa.array([t or "" for t in texts], pa.string())))
    kept = np.flatnonzero(np.diff(bounds) > 0)
    items = Items([ids[i] for i in kept], [hashes[bounds[i] : bounds[i + 1]] for i in kept], [], [], [], [], {})
    by_length: dict[int, list[int]] = {}
    for i, words in enumerate(items.words):
        if len(words) >= LEAST_WORDS:
            by_length.setdefault(int(2 * np.log2(len(words))), []).append(i)
    random = np.random.default_rng(17)
    missing = {length: [(i, _edited(items.words[i], random)) for i in np.resize(random.permutation(own), PROBES)] for length, own in by_length.items()}
    while missing and len(items.keys) < MOST_WALKS:
        _add_walk(items, [i for length in missing for i in by_length[length]])
        for length, probes in list(missing.items()):
            missing[length] = [(i, words) for i, words in probes if i not in _hits(items, len(items.keys) - 1, words)[1]]
            if len(missing[length]) <= (1 - recall) * PROBES:
                del missing[length]
    _add_parts(items, [i for i, words in enumerate(items.words) if len(words) < LEAST_WORDS or int(2 * np.log2(len(words))) in missing])
    return items


def _matches(keys: np.ndarray, starts: np.ndarray, known: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where an item may begin, which, and where its key was met, for every key that is one of the known."""
    low, high = np.searchsorted(known[0], keys), np.searchsorted(known[0], keys, side="right")
    found = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
    where = np.repeat(starts, high - low)
    return where - known[2][found], known[1][found], where


def _hits(items: Items, number: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The matches of one walk from every word."""
    starts, keys = walk(words, np.arange(len(words) - STEPS - 1), number, items.hints[number])
    return _matches(keys[-1], starts, (items.keys[number], items.owners[number], items.offsets[number]))


def best_fit(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The smallest edit distance between the item and any stretch of each window (a row)."""
    along = np.arange(windows.shape[1] + 1)
    row = np.zeros((len(windows), windows.shape[1] + 1), dtype=np.int64)
    for i, word in enumerate(item, 1):
        after = np.minimum(row[:, 1:] + 1, row[:, :-1] + (windows != word))
        row = np.concatenate((np.full((len(windows), 1), i), after), axis=1)
        row = np.minimum.accumulate(row - along, axis=1) + along
    return row.min(axis=1)


def find_items(items: Items, texts: pa.Array) -> list[tuple[int, int, int]]:
    """Text, item and edit distance of every item found in every text."""
    hashes, bounds = word_hashes(pc.utf8_lower(pc.fill_null(texts, "")))
    words = _padded(hashes)
    found = [_hits(items, number, words) for number in range(len(items.keys))]
    for n, parts in items.parts.items():
        runs = _runs(hashes, n)
        found.append(_matches(runs, np.arange(len(runs)), parts))
    if not found:
        return []
    begin, owner, where = (np.concatenate(column) for column in zip(*found))
    text = np.searchsorted(bounds, where, side="right") - 1
    close = np.unique(np.stack((owner, text, begin // CLOSE), axis=1), axis=0) if len(owner) else np.empty((0, 3), np.int64)
    best: dict[tuple[int, int], int] = {}
    for item in np.unique(close[:, 0]):
        own, rows = items.words[item], close[close[:, 0] == item]
        allowed = int(len(own) * EDITS)
        for i in range(0, len(rows), 4096):
            part = rows[i : i + 4096]
            spots = part[:, 2:] * CLOSE - allowed + np.arange(len(own) + 2 * allowed + CLOSE)
            inside = (spots >= bounds[part[:, 1]][:, None]) & (spots < bounds[part[:, 1] + 1][:, None])
            windows = np.where(inside, words[np.clip(spots, 0, len(words) - 1)], np.uint64(0))
            likely = np.flatnonzero(np.isin(windows, own).sum(axis=1) >= len(own) - allowed)  # too few common words cannot fit
            for row, distance in zip(likely, best_fit(own, windows[likely])):
                if distance <= allowed:
                    pair = int(part[row, 1]), int(item)
                    best[pair] = min(distance, best.get(pair, distance))
    return [(text, item, int(distance)) for (text, item), distance in best.items()]


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and edits of every benchmark item (item_id, text) that a document (doc_id, text) holds."""
    blocks = -(-benchmark.count() // BLOCK_ITEMS) or 1

    def searched(block: int) -> DataFrame:
        rows = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").toArrow()
        shipped = documents.sparkSession.sparkContext.broadcast(index_items(rows["item_id"].to_pylist(), rows["text"].to_pylist()))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = shipped.value
            for batch in batches:
                for i in range(0, batch.num_rows, 1000):
                    part = batch.slice(i, 1000)
                    ids = part.column("doc_id").to_pylist()
                    rows = [(ids[text], items.ids[item], edits) for text, item, edits in find_items(items, part.column("text"))]
                    columns = zip(*rows) if rows else ([], [], [])
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits"])

        return documents.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, edits long")

    return reduce(DataFrame.unionByName, map(searched, range(blocks)))
