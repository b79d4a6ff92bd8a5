"""Packing of tokenized documents into as few sequences of fixed length as possible.

``token_pieces`` encodes every text and cuts only those longer than a sequence;
``pack`` then places the pieces by a grouping genetic algorithm. Its
individuals are whole packings. A child takes some of one parent's fullest
sequences as they are; the other parent's sequences that hold any of the same
pieces are dissolved, and the pieces that this displaces are best-fitted into
the room that is left.

Pieces are dealt to regions of about REGION pieces, each small enough for one
task, and several islands evolve the packing of a region on their own. Then
each island's best packing migrates to the next island, and at last the best of
all islands meet. Sequences of all regions that still have room, at most the
emptier half of each, are packed again together, with the old packing among the
parents, until one region is left; so the regions cost hardly any sequences,
and no step holds more than one region.

A null text is empty and has the end token only. A piece without a length
counts as empty; one longer than a sequence gets a sequence of its own.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm.shared import stored

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_TOKEN = 2
REGION = 4096
ISLANDS = 3
PARENTS = 4
CHILDREN = 32
_PLACES = "region long, island int, origin int, id long, length int, sequence long"


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a file of ranks: lines of a token in base 64 and its id."""
    by_token = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=by_token, special_tokens={"<|endoftext|>": len(by_token)})


def token_pieces(documents: DataFrame, ranks_file: str, size: int = 1024, text: str = "text") -> DataFrame:
    """documents without their text, one row per piece: piece from 0, start, length and tokens.

    tokens holds the ids as little-endian unsigned 32-bit integers, the last of a document being END_TOKEN. Of a
    document that is cut, the first piece may be shorter than size. ranks_file is a byte-level vocabulary as ranks.
    """
    results = ("piece", "start", "length", "tokens")
    with open(ranks_file, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in documents.columns if c not in (text, *results)]
    given = documents.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate((*kept, text))))

    names = [*given.columns[:-1], *results]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks.value).encode_to_numpy
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                rows, pieces, starts, lengths, tokens = [], [], [], [], []
                for row, value in enumerate(part.columns[-1]):
                    ids = np.append(encode(value.as_py() or "", allowed_special="all"), END_TOKEN).astype("<u4")
                    bounds = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                    for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(stop - start)
                        tokens.append(ids[start:stop].tobytes())
                repeated = [column.take(pa.array(rows, pa.int64())) for column in part.columns[:-1]]
                made = [pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(tokens, pa.binary())]
                yield pa.RecordBatch.from_arrays(repeated + made, names)

    made_fields = T.StructType.fromDDL("piece int, start long, length long, tokens binary").fields
    pieces = given.mapInArrow(cut, T.StructType(given.schema.fields[:-1] + made_fields))
    return pieces.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(kept)), *results)


class ByNumber:
    """Things by a number from 0 up, such as loose pieces by length; the bits of taken show which numbers there are."""

    def __init__(self):
        self.taken = 0
        self.members: dict[int, list[int]] = {}

    def put(self, number: int, member: int) -> None:
        if not self.taken >> number & 1:
            self.members[number] = []
            self.taken |= 1 << number
        self.members[number].append(member)

    def take(self, number: int) -> int:
        member = self.members[number].pop()
        if not self.members[number]:
            self.taken ^= 1 << number
        return member


def best_fit(lengths: np.ndarray, loose: np.ndarray, sequence: np.ndarray, room: list[int], size: int) -> None:
    """Put the loose pieces, the longest first, into the sequence with the least room that takes it, or into a new one."""
    rooms = ByNumber()
    for number, free in enumerate(room):
        if free:
            rooms.put(free, number)
    order = loose[np.argsort(-lengths[loose], kind="stable")]
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms.taken >> length
        if fitting:
            number = rooms.take(length + (fitting & -fitting).bit_length() - 1)
        else:
            number = len(room)
            room.append(size)
        sequence[piece] = number
        room[number] -= length
        if room[number]:
            rooms.put(room[number], number)


def _numbered(sequence: np.ndarray) -> np.ndarray:
    return np.unique(sequence, return_inverse=True)[1].astype(np.int64)


def crossed(one: np.ndarray, other: np.ndarray, lengths: np.ndarray, size: int, chance: np.random.Generator) -> np.ndarray:
    """A child of two packings: some of the fullest sequences of one, what they leave of the other, the rest best-fitted."""
    fill = np.bincount(one, lengths)
    fullest = np.argsort(-fill, kind="stable")[: max(1, len(fill) // 2)]
    injected = np.zeros(len(fill), bool)
    injected[chance.choice(fullest, max(1, len(fullest) // 8), replace=False)] = True
    inside = injected[one]
    dissolved = np.bincount(other, lengths) < size
    dissolved &= chance.random(len(dissolved)) < chance.random()
    dissolved[other[inside]] = True
    child = np.where(inside, len(dissolved) + one, other)
    loose = np.flatnonzero(dissolved[other] & ~inside)
    fixed = np.ones(len(child), bool)
    fixed[loose] = False
    child[fixed] = _numbered(child[fixed])
    count = int(child[fixed].max()) + 1 if fixed.any() else 0
    room = (size - np.bincount(child[fixed], lengths[fixed], count)).astype(int).tolist()
    best_fit(lengths, loose, child, room, size)
    return _numbered(child)


def worth(sequence: np.ndarray, lengths: np.ndarray, size: int) -> tuple[int, float]:
    """Fewer sequences are better; of as many, those with fuller and emptier sequences."""
    fill = np.bincount(sequence, lengths)
    return -len(fill), float(np.square(fill / size).sum())


def evolved(lengths: np.ndarray, parents: Sequence[np.ndarray], size: int, seed: Sequence[int]) -> np.ndarray:
    """The best packing after CHILDREN crossings, starting from parents and from best fits, one of all pieces and others of one half after the other."""
    chance = np.random.default_rng(seed)
    people = [_numbered(p) for p in parents]
    while len(people) < PARENTS:
        early = chance.random(len(lengths)) < (0.5 if len(people) > len(parents) else 1)
        sequence, room = np.zeros(len(lengths), np.int64), []
        for part in (early, ~early):
            best_fit(lengths, np.flatnonzero(part), sequence, room, size)
        people.append(_numbered(sequence))
    people.sort(key=lambda p: worth(p, lengths, size), reverse=True)
    fewest = math.ceil(lengths.sum() / size)
    for _ in range(CHILDREN):
        if len(lengths) < 2 or people[0].max() + 1 <= fewest:
            break
        one, other = chance.choice(len(people), 2, replace=False)
        people.append(crossed(people[one], people[other], lengths, size, chance))
        people.sort(key=lambda p: worth(p, lengths, size), reverse=True)
        people.pop()
    return people[0]


def _epoch(places: DataFrame, size: int, seed: int) -> DataFrame:
    """Let every island of every region evolve from the packings that its rows bring, one for each origin."""

    def evolve(key: tuple, rows: pa.Table) -> pa.Table:
        region, island = key[0].as_py(), key[1].as_py()
        rows = rows.sort_by([("origin", "ascending"), ("id", "ascending")])
        origins = len(np.unique(rows["origin"].to_numpy()))
        ids, lengths = (rows[name].to_numpy().reshape(origins, -1)[0] for name in ("id", "length"))
        parents = rows["sequence"].to_numpy().reshape(origins, -1)
        sequence = evolved(lengths.astype(np.int64), parents, size, [seed, region, island])
        first = np.full(sequence.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, sequence, ids)  # a sequence is named by the smallest id in it
        n = len(ids)
        return pa.table({"region": np.full(n, region), "island": np.full(n, island, np.int32), "origin": np.full(n, island, np.int32), "id": ids, "length": lengths, "sequence": first[sequence]})

    return places.groupBy("region", "island").applyInArrow(evolve, _PLACES)


def _settled(places: DataFrame, size: int, last: bool) -> DataFrame:
    """id, length, sequence, offset of every piece, and again: whether its sequence has room and is in the emptier half of the region."""

    def settle(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("sequence", "ascending"), ("id", "ascending")])
        lengths = rows["length"].to_numpy().astype(np.int64)
        names, first, number = np.unique(rows["sequence"].to_numpy(), return_index=True, return_inverse=True)
        before = np.cumsum(lengths) - lengths
        fill = np.bincount(number, lengths)
        again = np.zeros(len(names), bool)
        if not last:
            again[np.argsort(fill, kind="stable")[: math.ceil(len(names) / 2)]] = True
            again &= fill < size
        return pa.table({"id": rows["id"], "length": rows["length"], "sequence": rows["sequence"], "offset": before - before[first][number], "again": again[number]})

    return places.groupBy("region").applyInArrow(settle, "id long, length int, sequence long, offset long, again boolean")


def _packed(pieces: DataFrame, size: int) -> list[DataFrame]:
    """id, sequence and offset of all pieces (id, length, and sequence if they were packed before), in several tables."""
    done, count, turn, before = [], pieces.count(), 0, None
    while count:
        regions = math.ceil(count / REGION)
        region = F.pmod(F.xxhash64("sequence", F.lit(turn)), F.lit(regions)).cast("long")
        start = pieces.select(region.alias("region"), F.lit(0).alias("origin"), "id", "length", "sequence")
        islands = start.withColumn("island", F.explode(F.array(*map(F.lit, range(ISLANDS)))))
        apart = stored(_epoch(islands.select("region", "island", "origin", "id", "length", "sequence"), size, turn))
        arrivals = apart.withColumn("island", F.explode(F.array(F.col("island"), (F.col("island") + 1) % ISLANDS)))
        migrated = stored(_epoch(arrivals, size, turn + 1))
        met = _epoch(migrated.withColumn("island", F.lit(0)), size, turn + 2)
        settled = stored(_settled(met, size, last=regions == 1 or count == before))
        done.append(settled.where(~F.col("again")).select("id", "sequence", "offset"))
        pieces = settled.where("again").select("id", "length", "sequence")
        before, count, turn = count, pieces.count(), turn + 3
    return done


def pack(pieces: DataFrame, size: int = 1024, length: str = "length") -> DataFrame:
    """pieces with sequence_id and offset, their place in a sequence of at most size tokens."""
    given = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    row = F.struct(F.lit(0).alias("c"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(given)))
    rows = stored(pieces.select(F.monotonically_increasing_id().alias("id"), F.coalesce(F.col(f"`{length}`"), F.lit(0)).cast("int").alias("length"), row.alias("row")))
    whole = rows.where(F.col("length") >= size).select("row", F.col("id").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    parts = _packed(rows.where(F.col("length") < size).select("id", "length", F.col("id").alias("sequence")), size)
    packed = whole
    if parts:
        places = reduce(DataFrame.unionByName, parts)
        packed = whole.unionByName(rows.join(places, "id").select("row", F.col("sequence").alias("sequence_id"), "offset"))
    return packed.select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(given)), "sequence_id", "offset")
