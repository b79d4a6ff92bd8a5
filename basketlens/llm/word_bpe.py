"""Byte-pair encoding by guess and check, and decoding.

A word is first cut greedily into the longest tokens of the vocabulary. That
cut is the true encoding exactly when every two neighbouring tokens would stay
apart if they were encoded together, which is tested for all pairs of a batch
at once. Only words with a failing pair go through merging step by step.
Words are encoded once per task and looked up after that.

Works for vocabulary files of the tokenizers library whose text is composed
(NFC), lower-cased, split by a pattern and merged with a word-end suffix. A null
text is encoded as an empty one: no tokens. Texts are never cut.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

_WORD_END = "\ue000"
_CACHED_WORDS = 400_000
_FAR = 1 << 40


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in such vocabularies.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on, in order.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = iter(range(256, 512))
    return [chr(b) if b in set(shown) else chr(next(hidden)) for b in range(256)]


@cache
def newer_letters() -> tuple[frozenset[str], dict[int, str]]:
    """Where the splitting library's Unicode is newer than that of the tokenizers library.

    The characters that only the former takes for letters or digits; and those, unknown to Python, that have a lower case.
    """
    everything = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    recent = [c for c in regex.findall(r"[\p{L}\p{N}]", everything) if unicodedata.category(c) == "Cn"]
    split = pre_tokenizers.Split(Regex(r"[\p{L}\p{N}]"), "isolated")
    known = {piece for piece, _ in split.pre_tokenize_str("\n" + "\n".join(recent) + "\n")}
    lower = normalizers.Lowercase().normalize_str
    return frozenset(recent) - known, {ord(c): lower(c) for c in recent if lower(c) != c.lower()}


class Vocabulary:
    """Tokens, merges and split pattern of one vocabulary file's content."""

    def __init__(self, content: str):
        parts = json.loads(content)
        model = parts["model"]
        suffix = model["end_of_word_suffix"]
        self.ids = {t[: -len(suffix)] + _WORD_END if t.endswith(suffix) and t != suffix else t: i for t, i in model["vocab"].items()}
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.pattern = next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.tokens = [""] * (1 + max([*model["vocab"].values(), *self.added.values()]))
        for token, i in [*model["vocab"].items(), *self.added.items()]:
            self.tokens[i] = token
        # For every token the step that makes it (-1 for single letters) and its two parts.
        self.made = np.full(len(self.tokens), -1, dtype=np.int64)
        self.left, self.right = np.arange(len(self.tokens)), np.arange(len(self.tokens))
        self.merges: dict[tuple[str, str], int] = {}
        pairs = []
        for step, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            b = b[: -len(suffix)] + _WORD_END if b.endswith(suffix) else b
            self.merges.setdefault((a, b), step)
            whole = self.ids[a + b]
            pairs.append((self.ids[a] << 32) | self.ids[b])
            if self.made[whole] < 0:
                self.made[whole], self.left[whole], self.right[whole] = step, self.ids[a], self.ids[b]
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.steps = np.array(pairs)[order], order
        # A token that merging never yields for its own letters cannot be guessed.
        self.guesses = {t: i for t, i in self.ids.items() if len(t.rstrip(_WORD_END)) == 1 or self.merged(t) == [i]}
        # The length of the longest guess that begins with these two letters.
        self.longest: dict[str, int] = {}
        for t in self.guesses:
            self.longest[t[:2]] = max(len(t), self.longest.get(t[:2], 0))

    def merged(self, word: str) -> list[int]:
        """The exact encoding: always merge the pair that was learned first, the leftmost of equal ones.

        Pairs wait in a heap; a pair whose parts have changed meanwhile is passed over.
        """
        parts = list(word[:-2]) + [word[-2:]] if word[-1] == _WORD_END else list(word)
        n, step_of = len(parts), self.merges.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(step, i) for i, pair in enumerate(zip(parts, parts[1:])) if (step := step_of(pair)) is not None]
        heapify(waiting)
        while waiting:
            step, i = heappop(waiting)
            j = after[i]
            if j >= n or parts[i] is None or step_of((parts[i], parts[j])) != step:
                continue
            parts[i], parts[j] = parts[i] + parts[j], None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < n and (step := step_of((parts[a], parts[b]))) is not None:
                    heappush(waiting, (step, a))
        return [self.ids[p] for p in parts if p in self.ids]

    def guessed(self, word: str) -> list[int]:
        """Longest tokens from the left; the word end never stands alone."""
        found, i, n = [], 0, len(word)
        while i < n:
            for j in range(min(n, i + self.longest.get(word[i : i + 2], 1)), i, -1):
                token = self.guesses.get(word[i:j]) if j != n - 1 else None
                if token is not None:
                    found.append(token)
                    i = j
                    break
            else:
                return []
        return found

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the letters of a and b together gives a and b again, for each pair.

        Goes back through the steps that made both tokens. While the last part
        of a and the first part of b stand side by side, no earlier step may join them.
        """
        apart, at = np.ones(len(a), dtype=bool), np.arange(len(a))
        a_ends, b_ends = np.full(len(a), _FAR), np.full(len(a), _FAR)
        while len(at):
            key = (a << 32) | b
            found = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            step = np.where(self.pairs[found] == key, self.steps[found], _FAR + 1)
            joined = (step < a_ends) & (step <= b_ends)
            apart[at[joined]] = False
            undo_a = self.made[a] > self.made[b]
            a_ends, b_ends = np.where(undo_a, self.made[a], a_ends), np.where(undo_a, b_ends, self.made[b])
            going = ~joined & ((self.made[a] >= 0) | (self.made[b] >= 0))
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            at, a, b, a_ends, b_ends = at[going], a[going], b[going], a_ends[going], b_ends[going]
        return apart

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word, which must end with the word end."""
        found = [self.guessed(w) for w in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique((flat[inner] << 32) | flat[inner + 1], return_inverse=True)
        apart = self.stay_apart(pairs >> 32, pairs & 0xFFFFFFFF)[which]
        for i in {*owner[inner[~apart]].tolist(), *np.flatnonzero(sizes == 0).tolist()}:
            found[i] = self.merged(words[i])
        return found


class Encoder:
    """Encodes texts and remembers the words it has seen, up to a fixed number."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()
        self.letters = byte_letters()
        pattern = vocabulary.pattern.replace(r"\s", r"\p{White_Space}")
        self.split = regex.compile(pattern).findall
        newer, self.lower = newer_letters()
        self.uncertain = newer.union(map(chr, self.lower))
        others = "".join(map(regex.escape, sorted(newer)))
        for kind in (r"\p{L}", r"\p{N}") if others else ():
            pattern = pattern.replace(kind, f"[{kind}--[{others}]]")
        self.careful_split = regex.compile(pattern, regex.V1).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.added)) + ")") if vocabulary.added else None
        self.hint = min((t[:2] for t in vocabulary.added), default="")

    def forget(self) -> None:
        """Known words by number; the tokens of all of them lie in one array, one word after the other."""
        self.known: dict[str | tuple[str], int] = {}
        self.sizes, self.ids = np.empty(0, np.int64), np.empty(0, np.int32)

    def learn(self, words: list, ids: list[list[int]]) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.sizes = np.concatenate((self.sizes, np.fromiter(map(len, ids), np.int64, len(ids))))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(ids), np.int32)))

    def words(self, text: str) -> list[str]:
        text = text if unicodedata.is_normalized("NFC", text) else unicodedata.normalize("NFC", text)
        lower = text.replace("Σ", "σ").lower()  # each letter by itself, so no final sigma
        if text.isascii() or self.uncertain.isdisjoint(text):
            return self.split(lower)
        return self.careful_split(lower.translate(self.lower))

    def encode(self, texts: list[str | None]) -> pa.Array:
        added, split = self.vocabulary.added, []
        for text in texts:
            if text and self.special and self.hint in text:
                pieces = self.special.split(text)
                split.append([w for i, p in enumerate(pieces) for w in ([(p,)] if i % 2 else self.words(p))])
            else:
                split.append(self.words(text) if text else [])
        if len(self.known) > _CACHED_WORDS:
            self.forget()
        fresh = [w for w in set().union(*split) if w not in self.known]
        plain = [w for w in fresh if isinstance(w, str)]
        coded = ["".join(map(self.letters.__getitem__, w.encode())) + _WORD_END for w in plain]
        self.learn(plain, self.vocabulary.encode_words(coded))
        special = [w for w in fresh if not isinstance(w, str)]
        self.learn(special, [[added[w[0]]] for w in special])
        which = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        sizes = self.sizes[which]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        starts = (np.cumsum(self.sizes) - self.sizes)[which]
        ids = self.ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        offsets = ends[np.concatenate(([0], np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))))]
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))


def decode_tokens(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The tokens' strings joined by one space, as these vocabularies (they name no decoder) define it."""
    strings = tokens.take(ids.flatten())
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, strings), " ")


def encode_and_decode(texts: DataFrame, vocabulary_file: str, column: str = "text") -> DataFrame:
    """Add token_ids (array of int) and decoded (string) to every row; the driver reads the vocabulary file."""
    with open(vocabulary_file, encoding="utf-8") as f:
        shipped = texts.sparkSession.sparkContext.broadcast(Vocabulary(f.read()))
    # The given columns travel as one, so their names cannot clash with the new ones.
    row = F.struct(*[F.col(f"`{c}`") for c in texts.columns])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shipped.value)
        tokens = pa.array(shipped.value.tokens)
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                ids = encoder.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("row"), ids, decode_tokens(ids, tokens)], ["row", "token_ids", "decoded"])

    given = texts.select(row.alias("row"), F.col(f"`{column}`").alias("text"))
    out = given.mapInArrow(encode, f"row {given.schema['row'].dataType.simpleString()}, token_ids array<int>, decoded string")
    kept = [F.col(f"row.`{c}`") for c in texts.columns if c not in ("token_ids", "decoded")]
    return out.select(*kept, "token_ids", "decoded")
