"""Personal data in texts: fixed patterns, and a linear-chain conditional random field.

E-mail and IP addresses, payment cards and international phone numbers are
found by their form. Names of people, street addresses and national identity
numbers are found by a conditional random field over word shapes and a few cue
words, trained on the small labelled table below and decoded by Viterbi in
NumPy batches. Spans count code points, the end is exclusive.

Null and empty texts have no spans. Texts are read whole, in time that grows
with their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("name", "address", "identity")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with the longest run of local characters before it and a dotted domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    """Whether the check digit is right: every second digit from the right counts twice, its digits summed."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        value = int(d) << (i & 1)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [("email", a, b) for a, b in emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups())]
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _NOT_DIGITS.sub("", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return spans


#: Invented sentences for training; marked words are [kind word ...].
LABELLED_SENTENCES = """
Yesterday Mr. [name John Smith] went to the market with friends .
Please contact Mrs. [name Anna Kowalska] about the order .
We thank Dr. [name Maria Lopez] for her advice .
Signed by Mr. [name Peter Jones] and sent on Friday .
Er. Others came. Et. Les gens. In. Das Haus. An. Other people.
Is Anna home ? To Berlin and back. The house is Green. For Others it was.
On. Then. Up. Ok. No. So it is. At Home. By Then. Of Old. It. Was. Here.
Over. Over. Over. Over. Over. Over.
This This This This This This This This
Big Old Trees Stand Near Every River And Every Hill
Often The Best Days, Come After Rain. Then Sun. Then Wind.
Item 12 Blue Item 14 Green Item 155 Red 3 4 5 6
The report was signed by Prof. [name Wei Zhang] last week .
We met Mr. [name Tom Hall] today , and Dr. [name Eva Stone] too .
Mrs. [name Ida Moore] left. Then Mr. [name Paul Reed] spoke.
Apple, Pear, Plum, Apple, Pear, Plum, Apple, Apple, Apple, Apple,
Ms. [name Clara O'Neil] will call you back .
Name: [name Robert Brown] Date: today
Dear Mr. [name Keller], your parcel has arrived .
He lives at [address 12 Main Street] in the old town .
Send it to [address 221 Baker Street] before noon .
Our office is at [address 4500 Green Valley Road] near the park .
The shop moved to [address 7 Station Avenue], next to the bank .
Visit us at [address 18 Long Lane] on Monday .
Her SSN is [identity 123-45-6789] and must stay secret .
SSN: [identity 987-65-4321] was found in the file .
The number [identity 219-09-9999] belongs to him .
The market opens at 9 and closes at 17 every day .
In 2019 the company sold 1200 cars and 35 trucks .
The street was empty . Main roads were closed .
A Long Road To Freedom is a book about hope .
Chapter 12 The Green House and the Garden
They met on 12 May 2020 in the City Hall of the town .
The score was 3-2 and then 4-2 in the end .
Call 555-1234 for more , or 020-7946-0000 at night .
Version 1.2.3 came out on 2021-03-04 with 15 new features .
The and of to in that is was for on with as by at from
Thing other often rather. Then another. These are the words.
Der Markt ist heute offen und die Leute sind froh .
La ville est grande et les rues sont belles . Les gens .
El mercado abre hoy y la gente compra pan . Las calles .
I live in a small house and my brother is a doctor .
It is what it is . Is it the name of the rose ?
Dr. is a title , and so is Prof. in many countries .
Mr. and Mrs. are titles too .
"""
#: Words that tell the kind of what stands next to them.
CUES = frozenset(
    "mr. mrs. ms. dr. prof. mr mrs dr name: ssn ssn: street road avenue lane drive boulevard square st. rd. ave.".split()
)
KINDS = ("", *LEARNED_KINDS)
UNSEEN = 8.0


class _Forms(dict):
    """Letters and digits to X, x and d; other characters stay."""

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        self[code] = "d" if letter.isdigit() else letter if not letter.isalpha() else "X" if letter.isupper() else "x"
        return self[code]


_FORMS = _Forms()
_LONG_RUN = re.compile(r"(([Xx])\2)\2+")


def shape(word: str) -> tuple[str, str]:
    """The word's shape, with runs of letters shortened, and the cue word it is, if any."""
    lower = word[:24].lower().strip(",;()\"")
    lower = lower if lower in CUES else lower.rstrip(".")
    return _LONG_RUN.sub(r"\1", word[:24].translate(_FORMS)), lower if lower in CUES else ""


class ShapeTagger:
    """Scores: shape and cue of the word and its neighbours; transitions between kinds."""

    def __init__(self, sentences: str = LABELLED_SENTENCES, steps: int = 400, penalty: float = 0.02):
        rows = []
        for line in sentences.strip().splitlines():
            kinds, words, kind = [], [], 0
            for part in line.split():
                if part.startswith("["):
                    kind = KINDS.index(part[1:])
                    continue
                closes = "]" in part
                words.append(part.replace("]", ""))
                kinds.append(kind)
                kind = 0 if closes else kind
            rows.append((words, kinds))
        found = [[shape(w) for w in words] for words, _ in rows]
        self.shapes = {s: i + 1 for i, s in enumerate(sorted({s for row in found for s, _ in row}))}
        self.cues = {c: i for i, c in enumerate(["", *sorted(CUES)])}
        # Tables by place (before, at, after the word); row 0 of shapes is every unseen shape, which speaks for "none".
        self.by_shape = np.zeros((3, len(self.shapes) + 1, len(KINDS)))
        self.by_shape[1, 0, 0] = UNSEEN
        self.by_cue = np.zeros((3, len(self.cues), len(KINDS)))
        self.steps = np.zeros((len(KINDS), len(KINDS)))
        self._train([(np.array([self.features(w) for w in words]), np.array(kinds)) for words, kinds in rows], steps, penalty)
        self.word_cache: dict[str, int] = {}

    def features(self, word: str) -> tuple[int, int]:
        form, cue = shape(word)
        return self.shapes.get(form, 0), self.cues[cue]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Score of each kind for each word of one run of words; outside of it stand unseen shapes."""
        wide = np.concatenate((np.zeros((1, 2), np.int64), features, np.zeros((1, 2), np.int64)))
        return sum(self.by_shape[k].take(wide[k : k + len(features), 0], axis=0) + self.by_cue[k].take(wide[k : k + len(features), 1], axis=0) for k in range(3))

    def _train(self, rows: list[tuple[np.ndarray, np.ndarray]], steps: int, penalty: float) -> None:
        """Gradient ascent on the log-likelihood; expected counts by the forward and backward sums."""
        tables, sizes = (self.by_shape, self.by_cue, self.steps), [np.zeros_like(t) for t in (self.by_shape, self.by_cue, self.steps)]
        for _ in range(steps):
            slopes = [-penalty * t for t in (self.by_shape, self.by_cue, 10 * self.steps)]
            for features, kinds in rows:
                scores, n = self.scores(features), len(kinds)
                ahead, behind = scores.copy(), np.zeros_like(scores)
                for t in range(1, n):
                    ahead[t] += np.logaddexp.reduce(ahead[t - 1][:, None] + self.steps, axis=0)
                for t in range(n - 2, -1, -1):
                    behind[t] = np.logaddexp.reduce(self.steps + scores[t + 1] + behind[t + 1], axis=1)
                total = np.logaddexp.reduce(ahead[-1])
                error = -np.exp(ahead + behind - total)
                error[np.arange(n), kinds] += 1
                wide = np.concatenate((np.zeros((1, 2), np.int64), features, np.zeros((1, 2), np.int64)))
                for k in range(3):
                    np.add.at(slopes[0][k], wide[k : k + n, 0], error)
                    np.add.at(slopes[1][k], wide[k : k + n, 1], error)
                both = ahead[:-1, :, None] + self.steps + (scores[1:] + behind[1:])[:, None, :] - total
                slopes[2] -= np.exp(both).sum(axis=0)
                np.add.at(slopes[2], (kinds[:-1], kinds[1:]), 1)
            slopes[0][:, 0] = 0
            slopes[1][:, 0] = 0
            for table, slope, size in zip(tables, slopes, sizes):
                size += slope**2
                table += 0.2 * slope / (np.sqrt(size) + 1e-6)

    def tag(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The best kind of every word of every text.

        A word whose score for "none" beats every other kind by more than the
        transitions to and from that kind can gain is "none" in the best path.
        Such words cut the texts into short runs, which Viterbi decodes
        together by length.
        """
        if len(self.word_cache) > 500_000:
            self.word_cache = {}
        known, width = self.word_cache, len(self.cues)
        for word in set().union(*texts) - known.keys():
            form, cue = self.features(word)
            known[word] = form * width + cue
        sizes = np.array([len(words) for words in texts])
        flat = np.zeros(sizes.sum() + len(texts) + 1, dtype=np.int64)  # an unseen shape stands between texts
        starts = np.cumsum(sizes + 1) - sizes
        for words, start in zip(texts, starts):
            flat[start : start + len(words)] = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        scores = self.scores(np.stack((flat // width, flat % width), axis=1))
        scores[0], scores[np.append(starts[1:] - 1, len(flat) - 1)] = [9e9, 0, 0, 0], [9e9, 0, 0, 0]
        gain = (self.steps - self.steps[:, :1]).max(axis=0) + (self.steps - self.steps[:1]).max(axis=1)
        open_words = np.flatnonzero((scores[:, 1:] + gain[1:] >= scores[:, :1]).any(axis=1))
        kinds = np.zeros(len(flat), dtype=np.int64)
        breaks = np.flatnonzero(np.diff(open_words, prepend=-2) > 1)
        lengths = np.diff(np.append(breaks, len(open_words)))
        for length in np.unique(lengths):
            at = open_words[breaks[lengths == length]][:, None] + np.arange(length)
            best, came = self.steps[0] + scores[at[:, 0]], []
            for t in range(1, length):
                options = best[:, :, None] + self.steps
                came.append(options.argmax(axis=1))
                best = options.max(axis=1) + scores[at[:, t]]
            now = (best + self.steps[:, 0]).argmax(axis=1)
            kinds[at[:, -1]] = now
            for t in range(length - 2, -1, -1):
                now = came[t][np.arange(len(now)), now]
                kinds[at[:, t]] = now
        return [kinds[start : start + size] for start, size in zip(starts, sizes)]


def learned_spans(text: str, kinds: np.ndarray) -> list[tuple[str, int, int]]:
    """Neighbouring words of one kind as one span, without the punctuation around it."""
    spans, places = [], [m.span() for m in re.finditer(r"\S+", text)]
    marked = np.flatnonzero(kinds)
    for run in np.split(marked, np.flatnonzero((np.diff(marked) > 1) | (np.diff(kinds[marked]) != 0)) + 1):
        start, end = places[run[0]][0], places[run[-1]][1]
        while end > start and text[end - 1] in ".,;:!?)\"'":
            end -= 1
        while start < end and text[start] in "(\"'":
            start += 1
        if end > start:
            spans.append((KINDS[kinds[run[0]]], start, end))
    return spans


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end; patterns first, in order of kind and place) of every row."""
    shipped = documents.sparkSession.sparkContext.broadcast(ShapeTagger())
    order = {kind: i for i, kind in enumerate((*BASE_KINDS, *LEARNED_KINDS))}
    kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = shipped.value
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                texts = [text or "" for text in part.column("text").to_pylist()]
                rows = []
                for text, kinds in zip(texts, tagger.tag([re.findall(r"\S+", text) for text in texts])):
                    spans = base_spans(text) + (learned_spans(text, kinds) if kinds.any() else [])
                    rows.append([{"kind": k, "start": a, "end": b} for k, a, b in sorted(spans, key=lambda s: (order[s[0]], s[1]))])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, kind_type)], ["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(find, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")
