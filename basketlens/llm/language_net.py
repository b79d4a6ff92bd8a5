"""Language identification by a small convolutional network over bytes.

A text's UTF-8 bytes are cut into windows of ``WINDOW`` bytes. Filters of
several widths slide over each window, the strongest response of each filter
is kept, and a softmax over those gives the languages' probabilities; a text's
prediction is the mean over all its windows, weighted by their bytes. The
network is trained in NumPy on a bounded sample: ``SAMPLE`` labelled texts per
language, chosen by a hash of their id, with ``PARTS`` pieces of each.

A text that is null or has no letter is ``und`` with score 0, and so is every
text when no labelled row exists.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.words import buffers, chunks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
SAMPLE = 250
PARTS = 6
UNKNOWN = "und"


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' windows (the last of a text filled with zeros), the text of each and its bytes."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    firsts = np.concatenate(([0], np.cumsum(counts)))
    out = np.zeros(firsts[-1] * WINDOW, dtype=np.uint8)
    out[np.arange(sizes.sum()) + np.repeat(firsts[:-1] * WINDOW - (offsets[:-1] - offsets[0]), sizes)] = data[offsets[0] : offsets[-1]]
    owner = np.repeat(np.arange(len(sizes)), counts)
    filled = np.minimum(WINDOW, sizes[owner] - (np.arange(firsts[-1]) - firsts[owner]) * WINDOW)
    return out.reshape(-1, WINDOW), owner, filled


@dataclass
class LanguageNet:
    """filters: for each width an array (place in the filter, byte, filter); the rest is the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter and where it begins, for each window."""
        best, places = [], []
        for tables in self.filters:
            n = WINDOW - len(tables) + 1
            response = tables[0].take(x[:, :n], axis=0)
            for k in range(1, len(tables)):
                response += tables[k].take(x[:, k : k + n], axis=0)
            places.append(response.argmax(axis=1) if self.training else None)
            best.append(response.max(axis=1))
        return np.concatenate(best, axis=1), np.concatenate(places, axis=1) if self.training else None

    training = False

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.weights + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language and its probability for each text that has bytes."""
        data, offsets = buffers(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for i, j in chunks(offsets, 1 << 18):
            x, owner, filled = windows(data, offsets[i : j + 1])
            for k in range(0, len(x), 256):
                found = self.probabilities(self.pooled(x[k : k + 256])[0]) * filled[k : k + 256, None]
                np.add.at(totals, i + owner[k : k + 256], found)
        return totals.argmax(axis=1), totals.max(axis=1) / np.maximum(np.diff(offsets), 1)


def train(texts: list[str], labels: list[str], steps: int = 400, batch: int = 128, rate: float = 0.01) -> LanguageNet:
    """Fit the network to labelled pieces of text with Adam, on balanced batches."""
    random = np.random.default_rng(7)
    languages = sorted(set(labels))
    net = LanguageNet(
        languages,
        [random.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS],
        random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), dtype=np.float32),
    )
    x, owner, _ = windows(*buffers(pa.array(texts, pa.string())))
    y = np.searchsorted(languages, labels)[owner]
    by_language = [np.flatnonzero(y == k) for k in range(len(languages)) if (y == k).any()]
    if not by_language:
        return net
    net.training = True
    values = [*net.filters, net.weights, net.bias]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        rows = np.concatenate([random.choice(own, -(-batch // len(by_language))) for own in by_language])
        pooled, places = net.pooled(x[rows])
        error = net.probabilities(pooled)
        error[np.arange(len(rows)), y[rows]] -= 1
        error /= len(rows)
        back = (error @ net.weights.T) * (pooled > 0)
        slopes = []
        for w, tables in enumerate(net.filters):
            slope, own = np.zeros_like(tables), slice(w * FILTERS, (w + 1) * FILTERS)
            for k in range(len(tables)):
                np.add.at(slope[k], (x[rows[:, None], places[:, own] + k], np.arange(FILTERS)), back[:, own])
            slopes.append(slope)
        slopes += [np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
        for value, slope, mean, square in zip(values, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    net.training = False
    return net


def learn(labelled: DataFrame, per_language: int = SAMPLE) -> LanguageNet:
    """Train on per_language texts of each value of lang; labelled needs doc_id, text and lang."""
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = usable.select("doc_id", "lang").withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_language)
    spread = [F.substring("text", F.floor(F.length("text") * k / PARTS).cast("int") + 1, F.lit(WINDOW)) for k in range(PARTS)]
    pieces = (
        usable.select("doc_id", "text")
        .join(F.broadcast(sample.select("doc_id", "lang")), "doc_id")  # per_language rows of each language at most
        .select("lang", F.explode(F.array(*spread)).alias("piece"))
        .toPandas()
        .sort_values(["lang", "piece"])
    )
    return train(pieces["piece"].tolist(), pieces["lang"].tolist())


def predict_languages(documents: DataFrame, labelled: Column, per_language: int = SAMPLE) -> DataFrame:
    """Add lang_pred and score to every document, learning from the rows that labelled marks.

    documents needs doc_id, text and lang; only text is used to predict.
    """
    net = learn(documents.where(labelled).select("doc_id", "text", "lang"), per_language)
    shipped = documents.sparkSession.sparkContext.broadcast(net)
    given = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), "text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shipped.value
        names = pa.array([*net.languages, UNKNOWN])
        for batch in batches:
            texts = batch.column("text")
            readable = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            if net.languages:
                best, score = net.predict(texts)
            else:
                best, score, readable = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts), bool)
            best = np.where(readable, best, len(net.languages))
            score = np.where(readable, np.clip(score, 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("row"), names.take(pa.array(best)), pa.array(score)], ["row", "lang_pred", "score"])

    out = given.mapInArrow(predict, f"row {given.schema['row'].dataType.simpleString()}, lang_pred string, score double")
    kept = [F.col(f"row.`{c}`") for c in documents.columns if c not in ("lang_pred", "score")]
    return out.select(*kept, "lang_pred", "score")
