"""Words of many texts at once, as 64-bit hashes in flat NumPy arrays.

A text's words are the runs of bytes that a separator table does not mark.
All functions work on the UTF-8 buffer of an Arrow string array, a few
megabytes at a time, so no Python object is made for any word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a finalizer of multiplications and shifts)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def separators(marked: bytes) -> np.ndarray:
    """Byte values of hashing, 0 for the bytes that separate words; A-Z count as a-z."""
    values = _BYTE_VALUES.copy()
    values[65:91] = values[97:123]
    values[list(marked)] = 0
    return values


#: Everything in ASCII but letters and digits separates words.
PLAIN_WORDS = separators(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Only white space separates words.
SPACED_WORDS = separators(b"\x20\x09\x0a\x0b\x0c\x0d")


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets at which each begins; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)), offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about size bytes together; a longer text stands alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield i, j
        i = j


def word_hashes(texts: pa.Array, values: np.ndarray = PLAIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets of each text's words among them."""
    data, offsets = buffers(texts)
    hashes, counts = [], np.zeros(len(offsets), dtype=np.int64)
    for i, j in chunks(offsets):
        first, last = offsets[i], offsets[j]
        coded = values[data[first:last]]
        inside = np.concatenate(([False], coded != 0, [False]))
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        bounds = offsets[i:j] - first
        bounds = bounds[bounds < last - first]
        begins[bounds] |= inside[1:-1][bounds]
        bounds = bounds[bounds > 0] - 1
        ends[bounds] |= inside[1:-1][bounds]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(coded * powers(_BASE, len(coded)), dtype=np.uint64)))
        hashes.append(mixed((sums[stops] - sums[starts]) * powers(_INVERSE, len(coded) + 1)[starts]))
        counts[i + 1 : j + 1] = np.searchsorted(starts, offsets[i + 1 : j + 1] - first) - np.searchsorted(starts, offsets[i:j] - first)
    return (np.concatenate(hashes) if hashes else np.empty(0, np.uint64)), np.cumsum(counts)


def shingles(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of n words, and their offsets.

    A text of fewer than n words, but at least one, has one shingle: all its words.
    """
    lengths = np.diff(offsets)
    per_text = np.where(lengths >= n, lengths - n + 1, (lengths > 0).astype(np.int64))
    out = np.concatenate(([0], np.cumsum(per_text)))
    starts = np.repeat(offsets[:-1] - out[:-1], per_text) + np.arange(out[-1])
    widths = np.repeat(np.minimum(lengths, n), per_text)
    sums = np.zeros(len(starts), dtype=np.uint64)
    for k in range(n):
        here = starts + np.minimum(k, widths - 1)
        sums = sums * np.uint64(_BASE) + np.where(k < widths, hashes[here], np.uint64(k)) if len(starts) else sums
    return mixed(sums), out
