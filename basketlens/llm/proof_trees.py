"""Merkle manifest of a table: one root digest, and for every row the proof that it belongs to it.

Rows are leaves of one tree per group, in a given order; runs of FAN nodes
become their parent until one is left, and the groups' tops form a tree of
their own in the same way. The trees are processed by time-forward processing:
nodes are labelled so that children come before their parent, and a priority
queue ordered by label hands the digests of the children to the parent. A
second sweep runs through the labels backwards and hands every node's proof to
its children, which add their own siblings to it.

A tree is cut into blocks of LEVELS levels. Inside a block the queue is a heap
of at most FAN ** LEVELS entries; between blocks it is Spark's sorted shuffle,
where a message is a row with the label of the block that it goes to. So no
task holds more than one block, however large a group is.

Null groups come first, then groups by the bytes of their name. Rows that tie
in the order are put in the order of their digests, so repeated rows don't
change the root. An empty table gives no rows. Given columns are kept, except
those named like a result column.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm.shared import broadcast_if_small, stored

FAN = 8
LEVELS = 4
BLOCK = FAN**LEVELS
RESULTS = ("leaf", "subroot", "root", "proof")
_PROOF = T.ArrayType(T.StructType().add("before", "string").add("after", "string"))
_ARROW_PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and itself; a null as a dash."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def siblings_digest(proof: Column) -> Column:
    """One digest of all siblings that a proof names, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def height(nodes: int) -> int:
    """Levels above the lowest one in a block of a tree whose lowest level has so many nodes."""
    levels = 0
    while FAN**levels < nodes and levels < LEVELS:
        levels += 1
    return levels


def digests_forward(leaves: Sequence[str], levels: int) -> dict[tuple[int, int], list[str]]:
    """The children's digests of every inner node, by its label (level, place), and the top's own digest above them."""
    queue = [(1, i // FAN, i, digest) for i, digest in enumerate(leaves)]
    inner: dict[tuple[int, int], list[str]] = {}
    while queue:
        level, place = label = queue[0][:2]
        children = []
        while queue and queue[0][:2] == label:
            children.append(heapq.heappop(queue)[3])
        inner[label] = children
        if level <= levels:
            heapq.heappush(queue, (level + 1, place // FAN, place, hashlib.sha256("".join(children).encode()).hexdigest()))
    return inner


def proofs_backward(inner: dict[tuple[int, int], list[str]], levels: int, above: list) -> list[list]:
    """The proof of every leaf in order, from the proof of the top."""
    queue = [(-levels, 0, above)]
    leaves = []
    while queue:
        level, place, proof = heapq.heappop(queue)
        if level == 0:
            leaves.append(proof)
            continue
        children = inner[-level, place]
        for i in range(len(children)):
            siblings = ("".join(children[:i]), "".join(children[i + 1 :]))
            heapq.heappush(queue, (level + 1, place * FAN + i, [siblings, *proof]))
    return leaves


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Number the rows of each tree: position from 0, and total, the tree's number of rows."""
    sorted_rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(sorted_rows.withColumn("place", F.monotonically_increasing_id())).withColumn("part", F.shiftright("place", 33))
    runs = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = stored(runs.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total")))
    return placed.join(broadcast_if_small(starts, 128), ["tree", "part"]).withColumn("position", F.col("place") + F.col("shift"))


def _tops(nodes: DataFrame) -> DataFrame:
    """The top node of every block; they are the lowest level of the next blocks."""

    def sweep(key: tuple, block: pa.Table) -> pa.Table:
        total = block["total"][0].as_py()
        levels = height(total)
        inner = digests_forward(block.sort_by("position")["digest"].to_pylist(), levels)
        top = inner[levels + 1, 0][0]
        return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()], "total": [-(-total // BLOCK)], "digest": [top]})

    blocks = nodes.select("tree", "position", "total", "digest", F.floor(F.col("position") / BLOCK).alias("block"))
    return blocks.groupBy("tree", "block").applyInArrow(sweep, "tree string, position long, total long, digest string")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of the blocks of those, until every tree has one node."""
    levels = [nodes, stored(_tops(nodes))]
    while (levels[-1].agg(F.max("total")).first()[0] or 0) > 1:
        levels.append(stored(_tops(levels[-1])))
    return levels


def _handed_down(messages: DataFrame, nodes: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Every node with subroot and proof, which come from the message to the top of its block."""

    def sweep(key: tuple, message: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        levels = height(block["total"][0].as_py())
        above = [(level["before"], level["after"]) for level in message["proof"][0].as_py()]
        proofs = proofs_backward(digests_forward(block["digest"].to_pylist(), levels), levels, above)
        subroots = pa.array([message["subroot"][0].as_py()] * len(block), pa.string())
        columns = {name: block[name] for name in ("tree", "position", "digest", *kept)}
        return pa.table(columns | {"subroot": subroots, "proof": pa.array(proofs, _ARROW_PROOF)})

    blocks = nodes.select("tree", "position", "digest", *kept, "total", F.floor(F.col("position") / BLOCK).alias("block"))
    result = T.StructType(blocks.schema.fields[:-2]).add("subroot", "string").add("proof", _PROOF)
    to = messages.select("tree", F.col("position").alias("block"), "subroot", "proof")
    return to.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(sweep, result)


def prove_rows(rows: DataFrame, group: str, order: str, digest: str = "leaf") -> DataFrame:
    """rows with leaf, subroot (of its group), root and proof: the siblings before and after, level by level to the root.

    digest names the column with the leaves, such as ``row_digest`` makes.
    """
    given = [c for c in rows.columns if c not in RESULTS]
    row = F.struct(F.lit(0).alias("c"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(given)))
    tree = F.coalesce(F.concat(F.lit("+"), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(f"`{order}`").alias("rank"), F.col(f"`{digest}`").alias("digest"), row.alias("row"))
    levels = _levels(_in_order(leaves, "rank", "digest"))
    groups = _levels(_in_order(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "digest"), "rank"))
    root = groups[-1].select("digest").first()
    messages = groups[-1].select("tree", "position", F.lit(None).cast("string").alias("subroot"), F.array().cast(_PROOF).alias("proof"))
    for nodes in reversed(groups[:-1]):
        messages = stored(_handed_down(messages, nodes, ["rank"] if nodes is groups[0] else []))
    messages = messages.select(F.col("rank").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "proof")
    for nodes in reversed(levels[1:-1]):
        messages = stored(_handed_down(messages, nodes))
    proven = _handed_down(messages, levels[0], ["row"])
    back = [F.col(f"row.c{i}").alias(c) for i, c in enumerate(given)]
    return proven.select(*back, F.col("digest").alias("leaf"), "subroot", F.lit(root and root[0]).cast("string").alias("root"), "proof")
