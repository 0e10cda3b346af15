"""Link documents whose sets of five-word shingles overlap, by a tree over count vectors.

A document's shingles are hashed into groups, and the counts by group are a point. The overlap
of two sets is at most the sum of the smaller counts, and for a whole node of the tree at most
the sum over its greatest counts, so a search skips every node and point below the overlap
that a link needs, and compares sets only for what is left.

One tree over a whole corpus would compare most of it with itself, since unrelated texts have
similar counts. So documents meet in a tree only where a link is possible at all: linked sets
share one of their ``n // 4 + 1`` rarest shingles. Equal sets are one point. Trees with many
points are joined leaf by leaf, and each pair of leaves is a task of its own. No candidate is
left out, and nothing depends on how many documents hold a shingle except its rank.

Null text, and text without words, has no shingles and links with nothing. A text of fewer
than five words is one shingle. Repeated rows link with each other. Rows without an id link like
others, and their group is named by the ids in it, or null if there are none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwatch.llm import shared_keys as sk
from syncwatch.llm import textarrays as ta
from syncwatch.llm.components import components
from syncwatch.llm.numbering import numbered
from syncwatch.session import fresh_dir
from syncwatch.sources.stores import materialize

WIDTH = 5
#: Link when 100 * intersection >= PERCENT * union.
PERCENT = 75
GROUPS = 64
NODE_POINTS = 16
LEAF_POINTS = 512
_RUN_BYTES = 8 << 20


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner and hash of each text's distinct shingles, sorted, and each text's set id (0: empty set)."""
    low = ta.LOWER[data]
    starts, ends, first = ta.words(low, offsets)
    hashes = ta.SpanHasher(low)(starts, ends)
    keys, at = ta.shingle_hashes(hashes, first, WIDTH)
    owner = ta.owners(first)[at]
    n_words = np.diff(first)
    for width in range(1, WIDTH):
        short = np.flatnonzero(n_words == width)
        if len(short):
            total = np.zeros(len(short), dtype=np.uint64)
            for k in range(width):
                total = ta.mix(total + hashes[first[short] + k] + np.uint64(width))
            keys, owner = np.concatenate([keys, total]), np.concatenate([owner, short])
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    once = np.ones(len(keys), dtype=bool)
    once[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    keys, owner = keys[once], owner[once]
    sums = np.zeros(len(keys) + 1, dtype=np.uint64)
    np.cumsum(ta.mix(keys ^ np.uint64(0x5BD1E995)), out=sums[1:])
    cuts = np.searchsorted(owner, np.arange(len(offsets)))
    return owner, keys, ta.mix(sums[cuts[1:]] - sums[cuts[:-1]]) * (cuts[1:] > cuts[:-1])


def set_ids(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id``; texts with equal sets share a set id, an empty set has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in ta.slices(batch["text"]):
                owner, _, ids = shingle_sets(data, offsets)
                n = np.bincount(owner, minlength=len(ids))
                columns = [batch["doc_id"][row : row + len(ids)], pa.array(n), pa.array(ids.view(np.int64), mask=n == 0)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, set_id long")


def rare_shared_shingles(docs: DataFrame, buckets: int) -> DataFrame:
    """``shingle, set_id, n``: the shingles by which a set can meet another that it links with."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0

        def packed() -> pa.RecordBatch:
            owner, n, keys = (np.concatenate(c) for c in zip(*held))
            held.clear()
            return sk.pack(sk.bucket_of(keys, buckets), buckets, owner, n, keys)

        for batch in batches:
            for _, data, offsets in ta.slices(batch["text"]):
                owner, keys, ids = shingle_sets(data, offsets)
                n = np.bincount(owner, minlength=len(ids))
                once = np.zeros(len(ids), dtype=bool)
                once[np.unique(ids, return_index=True)[1]] = True
                keep = once[owner]
                held.append((ids[owner[keep]], n[owner[keep]], keys[keep]))
                size += len(data)
                if size > _RUN_BYTES:
                    yield packed()
                    size = 0
        if held:
            yield packed()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, n, key, holders = sk.unpack(batches)
        order = np.lexsort((key, holders, owner))
        owner, n, key = owner[order], n[order].astype(np.int64), key[order]
        starts = np.searchsorted(owner, owner)
        count = np.searchsorted(owner, owner, side="right") - starts
        # Shingles that no other set has are the rarest, and come before these.
        keep = np.arange(len(owner)) - starts + n - count <= n * (100 - PERCENT) // 100
        columns = [pa.array(c[keep].view(np.int64)) for c in (key, owner, n)]
        yield pa.RecordBatch.from_arrays(columns, ["shingle", "set_id", "n"])

    packed_keys = docs.select("text").mapInArrow(pack, sk.SCHEMA)
    dealt = sk.shared(packed_keys, buckets).repartition(buckets, "bucket")
    return dealt.mapInArrow(choose, "shingle long, set_id long, n long")


class CountTree:
    """Points of one or two leaves, sorted by set size, under nodes of ``NODE_POINTS`` points."""

    def __init__(self, sets: list[np.ndarray]):
        self.n = np.array([len(s) for s in sets])
        joined = np.concatenate(sets)
        self.items = np.unique(joined, return_inverse=True)[1]
        self.cuts = np.concatenate([[0], np.cumsum(self.n)])
        group = (joined >> np.uint64(58)).astype(np.int64)
        points = np.bincount(np.repeat(np.arange(len(sets)), self.n) * GROUPS + group, minlength=len(sets) * GROUPS)
        self.points = points.reshape(len(sets), GROUPS)
        self.node_starts = np.arange(0, len(sets), NODE_POINTS)
        self.node_top = np.maximum.reduceat(self.points, self.node_starts)
        self.node_least = np.minimum.reduceat(self.n, self.node_starts)

    def _reaches(self, bound: np.ndarray, n: np.ndarray, own: int) -> np.ndarray:
        """Whether an overlap of ``bound`` is enough: intersection / (sum of sizes - intersection) >= PERCENT %."""
        return (100 + PERCENT) * bound >= PERCENT * (n + own)

    def near(self, k: int, skip: np.ndarray) -> np.ndarray:
        """Points that may link with point ``k``, without those in ``skip``."""
        nodes = np.flatnonzero(self._reaches(np.minimum(self.node_top, self.points[k]).sum(axis=1), self.node_least, self.n[k]))
        found = (self.node_starts[nodes][:, None] + np.arange(NODE_POINTS)).ravel()
        found = found[found < len(self.n)]
        found = found[~skip[found]]
        return found[self._reaches(np.minimum(self.points[found], self.points[k]).sum(axis=1), self.n[found], self.n[k])]

    def links(self, leaf: np.ndarray) -> list[tuple[int, int]]:
        """Links that join the points' components; with two leaves, only links between them are looked for."""
        component = np.arange(len(self.n))
        two = leaf.min() != leaf.max()
        mark = np.zeros(self.items.max() + 1, dtype=bool)
        found = []
        for k in range(len(self.n)):
            skip = component == component[k]
            skip |= (leaf == leaf[k]) if two else (np.arange(len(self.n)) < k)
            if two and leaf[k] != leaf.min():
                continue
            own = self.items[self.cuts[k] : self.cuts[k + 1]]
            mark[own] = True
            for other in self.near(k, skip):
                if component[other] == component[k]:
                    continue
                both = int(mark[self.items[self.cuts[other] : self.cuts[other + 1]]].sum())
                if 100 * both >= PERCENT * (self.n[k] + self.n[other] - both):
                    found.append((k, int(other)))
                    component[component == component[other]] = component[k]
            mark[own] = False
        return found


def _tree_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the leaves of each task; rows come sorted by task (``root, first, second``), size and set id."""
    task, rows = None, []

    def joined() -> pa.RecordBatch:
        found = CountTree([np.frombuffer(r["shingles"], np.uint64) for r in rows]).links(np.array([r["leaf"] for r in rows]))
        a, b = ([rows[pair[side]]["set_id"] for pair in found] for side in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        key = row["root"], row["first"], row["second"]
        if key != task and rows:
            yield joined()
            rows = []
        task = key
        rows.append(row)
    if rows:
        yield joined()


def link_sets(docs: DataFrame, ids: DataFrame, buckets: int) -> DataFrame:
    """Links ``a, b`` between set ids, enough to connect all that are connected."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "ngram-join")
    meeting = materialize(spark, rare_shared_shingles(docs, buckets), folder)
    least = meeting.groupBy("shingle").agg(F.min("set_id").alias("b"))
    trees = components(meeting.join(least, "shingle").select(F.col("set_id").alias("a"), "b").where("a <> b").distinct())
    sizes = meeting.select("set_id", "n").distinct()
    points = trees.withColumnRenamed("node", "set_id").join(sizes, "set_id")
    points = numbered(points, "root", [F.col("n"), F.col("set_id")], folder)
    leaf = F.floor(F.col("position") / LEAF_POINTS).cast("int").alias("leaf")
    points = materialize(spark, points.select("root", "set_id", "n", leaf), folder)

    leaves = points.groupBy("root", "leaf").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    a, b = leaves.alias("a"), leaves.alias("b")
    near = F.expr(f"a.root = b.root AND a.leaf <= b.leaf AND 100 * a.most >= {PERCENT} * b.least")
    tasks = a.join(b, near).select("a.root", F.col("a.leaf").alias("first"), F.col("b.leaf").alias("second"))
    sides = tasks.withColumn("leaf", F.explode(F.array_distinct(F.array("first", "second"))))

    holders = ids.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    wanted = holders.join(points.select("set_id"), "set_id")

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch["set_id"].fill_null(0).to_numpy()
            for row, data, offsets in ta.slices(batch["text"]):
                owner, keys, found = shingle_sets(data, offsets)
                cuts = np.searchsorted(owner, np.arange(len(offsets)))
                # An id that is used twice brings texts with other sets, too.
                wanted_here = asked[row : row + len(found)]
                right = np.flatnonzero((found != 0) & ((found.view(np.int64) == wanted_here) | (wanted_here == 0)))
                sets = [keys[cuts[k] : cuts[k + 1]].tobytes() for k in right]
                yield pa.RecordBatch.from_arrays([pa.array(found[right].view(np.int64)), pa.array(sets, pa.binary())], ["set_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("set_id", "text")
    # Rows without an id cannot be asked for; each brings its own set.
    texts = texts.unionByName(docs.where("doc_id IS NULL").select(F.lit(None).cast("long").alias("set_id"), "text"))
    sets = texts.mapInArrow(read_sets, "set_id long, shingles binary").dropDuplicates(["set_id"])
    rows = points.join(sets, "set_id").join(sides, ["root", "leaf"])
    rows = rows.select("root", "first", "second", "leaf", "n", "set_id", "shingles")
    rows = rows.repartition(buckets, "root", "first", "second").sortWithinPartitions("root", "first", "second", "n", "set_id")
    return rows.mapInArrow(_tree_links, "a long, b long")


def link_documents(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id that links lead to. Keys are dealt to ``buckets``, by
    default two for each shuffle partition, as a bucket is held in memory.
    """
    spark = docs.sparkSession
    buckets = buckets or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = materialize(spark, set_ids(docs), fresh_dir(spark, "ngram-join"))
    roots = components(link_sets(docs, ids, buckets))
    holders = ids.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    group = F.coalesce("root", "set_id")
    grouped = holders.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select("set_id", "least", group.alias("group_id"))
    names = grouped.groupBy("group_id").agg(F.min("least").alias("component_id"))
    named = grouped.join(names, "group_id").select("set_id", "component_id")
    return ids.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
