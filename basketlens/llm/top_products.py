"""Exact top-k search by integer inner product.

Vectors are sorted by descending length and packed in blocks; the queries are
packed too. The longest block gives every query a first threshold: its k-th
best score so far. Every other block is then compared with the packs of queries
that its longest vector can still matter to. In a basis rotated by the singular vectors of the data, the
first coordinates carry most of a product, and Cauchy-Schwarz bounds the rest
by the lengths of the remainders; only pairs whose bound reaches the threshold
are scored in full, with exact integers.

Vectors that are null or hold a null or non-finite component take no part; of
different lengths, the shorter one counts as filled with zeros. Equal scores go
to the smaller id. A query is never its own result.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.shared import stored

BLOCK = 4096
QUERY_BLOCK = 512
_EXACT = 2.0**53
_FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vectors: DataFrame, column: str = "embedding", scale: int = 64) -> DataFrame:
    """vec_id, x (each component as floor(scale * component)) and length of the usable vectors."""
    given = F.col(f"`{column}`").cast("array<double>")
    finite = F.forall(given, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    x = F.transform(given, lambda v: F.floor(v * scale))
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, v: total + v.cast("double") * v))
    return vectors.where(given.isNotNull() & finite).select("vec_id", x.alias("x")).withColumn("length", length)


def _matrix(values: pa.Array, size: int) -> np.ndarray:
    """Rows of equal size from lists that may be shorter."""
    sizes = np.diff(values.offsets.to_numpy())
    out = np.zeros((len(values), size), dtype=np.int64)
    out[np.arange(size) < sizes[:, None]] = values.flatten().to_numpy()
    return out


def packed(vectors: DataFrame, size: int, rows: int) -> DataFrame:
    """Blocks of up to rows vectors, the longest first: block, longest, ids and x as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, rows):
                part = batch.slice(i, rows)
                columns = [part.column("vec_id").to_numpy().tobytes(), _matrix(part.column("x"), size).tobytes()]
                yield pa.RecordBatch.from_pylist([{"longest": max(part.column("length").to_pylist()), "ids": columns[0], "x": columns[1]}])

    ordered = vectors.repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")
    return stored(ordered.mapInArrow(pack, "longest double, ids binary, x binary").withColumn("block", F.monotonically_increasing_id()))


def _rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """Right singular vectors of all vectors, from the sums of products that each task makes."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = _matrix(batch.column("x"), size).astype(np.float64)
            total += x.T @ x
        row = np.repeat(np.arange(size), size)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(np.tile(np.arange(size), size)), pa.array(total.ravel())], ["i", "j", "product"])

    sums = vectors.select("x").mapInArrow(products, "i long, j long, product double").groupBy("i", "j").agg(F.sum("product").alias("product"))
    total = np.zeros((size, size))
    for i, j, product in sums.collect():  # size * size numbers
        total[i, j] = product
    return np.linalg.eigh(total)[1][:, ::-1]


def best_of(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, x: np.ndarray, ids: np.ndarray, rotation: np.ndarray, k: int) -> list[np.ndarray]:
    """Up to k results of one block for each query, among those that reach its floor: query ids, ids, scores."""
    lead = max(1, x.shape[1] // 4)
    q, c = queries @ rotation, x @ rotation
    bound = q[:, :lead] @ c[:, :lead].T
    bound += np.linalg.norm(q[:, lead:], axis=1)[:, None] * np.linalg.norm(c[:, lead:], axis=1)
    slack = 1e-9 * np.linalg.norm(q, axis=1) * np.linalg.norm(c, axis=1).max(initial=0) + 1e-6
    row, column = np.nonzero(bound >= (floors - slack)[:, None])
    del bound
    other = query_ids[row] != ids[column]
    row, column = row[other], column[other]
    if float(np.abs(queries).max(initial=0)) * float(np.abs(x).max(initial=0)) * max(1, x.shape[1]) < _EXACT:
        if len(row) > len(queries) * len(x) // 256:  # then the whole product is cheaper than picking pairs
            score = (queries.astype(np.float64) @ x.T.astype(np.float64))[row, column].astype(np.int64)
        else:
            score = np.concatenate([np.zeros(0, np.int64), *(np.einsum("ij,ij->i", queries[row[i : i + 65536]], x[column[i : i + 65536]]) for i in range(0, len(row), 65536))])
    else:  # Python integers; a product beyond 64 bits counts as the largest or smallest
        exact = [sum(int(a) * int(b) for a, b in zip(queries[i], x[j])) for i, j in zip(row, column)]
        score = np.array([max(-(2**63), min(2**63 - 1, s)) for s in exact], dtype=np.int64)
    enough = score >= floors[row]
    row, column, score = row[enough], column[enough], score[enough]
    order = np.lexsort((ids[column], ~score, row))
    row, column, score = row[order], column[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    kept = place < k
    return [query_ids[row[kept]], ids[column[kept]], score[kept]]


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k best other vectors of every query: query_id, rank from 1, vec_id, score.

    vectors comes from ``whole_numbers``; is_query marks the rows that ask.
    """
    vectors = stored(vectors)
    size = max(1, vectors.agg(F.max(F.size("x"))).first()[0] or 1)
    shipped = vectors.sparkSession.sparkContext.broadcast(_rotation(vectors, size))
    blocks, queries = packed(vectors, size, BLOCK), packed(vectors.where(is_query), size, QUERY_BLOCK)
    first = blocks.agg(F.min("block")).first()[0]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                asked, ids = np.frombuffer(pair["query_ids"], np.int64), np.frombuffer(pair["ids"], np.int64)
                floors = np.full(len(asked), -np.inf) if pair["floors"] is None else np.frombuffer(pair["floors"])
                q = np.frombuffer(pair["queries"], np.int64).reshape(len(asked), size)
                open_queries = np.linalg.norm(q.astype(np.float64), axis=1) * pair["longest"] * (1 + 1e-9) >= floors
                found = best_of(q[open_queries], asked[open_queries], floors[open_queries], np.frombuffer(pair["x"], np.int64).reshape(len(ids), size), ids, shipped.value, k)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], ["query_id", "vec_id", "score"])

    def searched(asked: DataFrame, where: DataFrame) -> DataFrame:
        """Every pack of queries meets the blocks that reach it: it is copied to each one's number.

        The driver sees a block's number and longest length, two numbers for ``BLOCK`` vectors.
        """
        known = [[row.block, row.longest] for row in where.select("block", "longest").collect()]
        numbers = F.from_json(F.lit(json.dumps([{"block": block, "longest": longest} for block, longest in known])), "array<struct<block: long, longest: double>>")
        reached = F.filter(numbers, lambda b: b["longest"] * (1 + 1e-9) >= F.col("reach"))
        copies = asked.withColumn("block", F.explode(F.transform(reached, lambda b: b["block"]))).drop("reach")
        return copies.join(where, "block").drop("block").mapInArrow(search, _FOUND)

    asked = queries.select(F.col("block").alias("pack"), F.col("ids").alias("query_ids"), F.col("x").alias("queries"))
    spread = asked.repartition(2 * vectors.sparkSession.sparkContext.defaultParallelism, "pack").withColumn("floors", F.lit(None).cast("binary"))
    longest_block = F.broadcast(blocks.where(F.col("block") == first).drop("block"))  # one row of at most BLOCK vectors
    start = stored(spread.join(longest_block, F.lit(True)).mapInArrow(search, _FOUND))

    def with_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["query_ids"], np.int64)
                known = {f["query_id"]: f["floor"] for f in row.pop("known") or []}
                floors = np.array([known.get(i, -np.inf) for i in ids.tolist()], dtype=np.float64)
                lengths = np.linalg.norm(np.frombuffer(row["queries"], np.int64).reshape(len(ids), size).astype(np.float64), axis=1)
                row["floors"] = floors.tobytes()
                # A block whose longest vector is shorter than this has nothing for any of the queries.
                row["reach"] = float(np.where(floors > 0, floors / np.maximum(lengths, 1e-300), -1.0).min())
                yield pa.RecordBatch.from_pylist([row])

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["query_ids"], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), row["pack"])), pa.array(ids)], ["pack", "query_id"])

    floors = start.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("floor")).where(F.col("n") >= k)
    per_pack = (
        asked.select("pack", "query_ids")
        .mapInArrow(members, "pack long, query_id long")
        .join(floors, "query_id")
        .groupBy("pack")
        .agg(F.collect_list(F.struct("query_id", "floor")).alias("known"))  # at most QUERY_BLOCK
    )
    bounded = asked.join(per_pack, "pack", "left").mapInArrow(with_floors, "pack long, query_ids binary, queries binary, floors binary, reach double")
    found = start.unionByName(searched(bounded, blocks.where(F.col("block") != first)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
