"""Merkle manifest of a table: one root for all rows, and for each row the witness that it belongs there.

Rows are the leaves of one binary tree per group, in key order; the groups' roots are the leaves of
a last tree. Nodes are appended in order. An appended node's witness starts empty and grows each time
that the subtree around it gets its sibling, so a witness is partial only while its subtree is open.
Tasks append aligned blocks of 2**BLOCK_LEVELS nodes; the root of a block is then a node to append in
the tree above, and what its witness gains there belongs to every row of the block.

A node without a sibling is hashed alone, unless it is the only one of its tree. Groups and keys may
be null: null is a group of its own and comes first. Rows that share a key are ordered by their
digest, so repeated rows give the same root in any order. An empty table has an empty manifest.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwatch.llm.numbering import numbered
from syncwatch.session import fresh_dir
from syncwatch.sources.stores import materialize

BLOCK_LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before: string, after: string>>"


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, ``:`` and text; null is ``-``."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(path: Column) -> Column:
    """SHA-256 of a witness: its siblings from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


class Witnesses:
    """Nodes appended in order, with the siblings known so far for each of them."""

    def __init__(self, room: int, height: int):
        self.height = height
        self.before = np.zeros((room, height), dtype="S64")
        self.after = np.zeros((room, height), dtype="S64")
        self.size = 0
        self.open: list[tuple[int, int, bytes]] = []  # subtrees without a sibling: level, first node, digest

    def _join_siblings(self, level: int, first: int, digest: bytes) -> None:
        while self.open and self.open[-1][0] == level:
            _, start, left = self.open.pop()
            self.after[start:first, level] = digest
            self.before[first : self.size, level] = left
            level, first, digest = level + 1, start, sha256(left + digest).hexdigest().encode()
        self.open.append((level, first, digest))

    def append(self, digest: bytes) -> None:
        self.size += 1
        self._join_siblings(0, self.size - 1, digest)

    def root(self) -> bytes:
        """Close the tree: subtrees that get no sibling any more are hashed alone up to its height."""
        while self.open[-1][0] < self.height:
            level, first, digest = self.open.pop()
            self._join_siblings(level + 1, first, sha256(digest).hexdigest().encode())
        return self.open[-1][2]


def _witnessed(nodes: DataFrame) -> DataFrame:
    """Adds ``block``, ``path`` and ``root`` (both within the block) to nodes with tree, position, size and digest."""
    width = 1 << BLOCK_LEVELS
    nodes = nodes.withColumn("block", F.shiftright("position", BLOCK_LEVELS))

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position").combine_chunks()
        of_tree = rows["size"][0].as_py()
        height = BLOCK_LEVELS if of_tree > width else (of_tree - 1).bit_length()
        block = Witnesses(len(rows), height)
        for digest in rows["digest"].to_pylist():
            block.append(digest.encode())
        root = block.root().decode()
        sides = [pa.array(side.ravel().astype("U64"), pa.string()) for side in (block.before, block.after)]
        steps = pa.StructArray.from_arrays(sides, ["before", "after"])
        ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * height)
        paths = pa.ListArray.from_arrays(ends, steps)
        return rows.append_column("path", paths).append_column("root", pa.array([root] * len(rows), pa.string()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
    return nodes.groupBy("tree", "block").applyInArrow(run, f"{fields}, path {_PATH}, root string")


def _grown(nodes: DataFrame, folder: str) -> DataFrame:
    """Nodes with ``path`` and ``root`` in their whole tree; the roots of blocks are appended a level further up."""
    found = materialize(nodes.sparkSession, _witnessed(nodes), folder)
    width = 1 << BLOCK_LEVELS
    if found.where(F.col("size") > width).isEmpty():
        return found.drop("block")
    first = found.where(F.col("position") % width == 0)
    roots = first.select(
        "tree", F.col("block").alias("position"), F.ceil(F.col("size") / width).alias("size"), F.col("root").alias("digest")
    )
    above = _grown(roots, folder).select("tree", F.col("position").alias("block"), F.col("path").alias("_up"), F.col("root").alias("_top"))
    joined = found.join(above, ["tree", "block"])
    return joined.withColumns({"path": F.concat("path", "_up"), "root": F.col("_top")}).drop("_up", "_top", "block")


def manifest(rows: DataFrame, fields: Sequence[str] = FIELDS, key: str = "doc_id", group: str = "lang", carry: Sequence[str] = ()) -> DataFrame:
    """``key, group, leaf, path, subroot, root`` for each row, and the columns in ``carry``.

    ``path`` holds what stands before and after the node at each level, from the leaf to the root.
    """
    folder = fresh_dir(rows.sparkSession, "manifest")
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        leaf_digest([F.col(f) for f in fields]).alias("digest"),
        F.struct(F.col(key).alias("key"), F.col(group).alias("group"), *[F.col(c).alias(f"carry{k}") for k, c in enumerate(carry)]).alias("row"),
    )
    # Written before they are dealt out: the ranges are chosen from a sample, which would hash every text again.
    leaves = materialize(rows.sparkSession, leaves, folder)
    found = _grown(numbered(leaves, "tree", [F.col("row.key"), F.col("digest")], folder), folder)
    subroots = found.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    top = _grown(numbered(subroots, "tree", [F.col("name")], folder), folder)
    top = top.select(F.col("name").alias("tree"), F.col("path").alias("_up"), F.col("root").alias("_top"))
    return found.join(top, "tree").select(
        F.col("row.key").alias(key),
        F.col("row.group").alias(group),
        F.col("digest").alias("leaf"),
        F.concat("path", "_up").alias("path"),
        F.col("root").alias("subroot"),
        F.col("_top").alias("root"),
        *[F.col(f"row.carry{k}").alias(c) for k, c in enumerate(carry)],
    )


def verify(witnessed: DataFrame, found: str) -> DataFrame:
    """Adds ``folded_root``, from the digest in column ``found`` of the row as it is now, and whether it is the root."""
    return witnessed.withColumn("folded_root", folded(F.col(found), F.col("path"))).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )
