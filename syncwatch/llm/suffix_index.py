"""Remove byte strings that an earlier document already holds, with a family of suffix arrays.

A string of ``SPAN`` bytes repeats when it starts in a document with a smaller id. The smallest
hashed ``ANCHOR``-byte string inside a span is the same wherever the span occurs, so spans are
dealt by it, and only stretches whose anchor two or more documents hold travel with their text.

In each bucket the documents come in id order, in batches. A batch gets a suffix array: its
suffixes in byte order, compared up to ``SPAN`` bytes, as only equality at that length
matters. It is scanned against the arrays before it, joins them as a new level, and levels of
like size are merged, so that a bucket has a logarithmic number of levels.

Null text is empty. Texts shorter than a span lose nothing. Rows that share an id do not remove
each other's text; rows without an id come after all others. Overlapping spans are joined, and
what is left may begin or end inside a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncwatch.llm import shared_keys as sk
from syncwatch.llm import textarrays as ta

SPAN = 50
ANCHOR = 20
_NO_ID = 2**63 - 1
_RUN_BYTES = 8 << 20
_BATCH_BYTES = 1 << 20
#: About as many batches a bucket has at most, so that a large one does not meet ever more levels.
_BATCHES = 16
#: Stretches of this much text are packed together, which compresses them well.
_PACKED_BYTES = 2 << 20
_STRETCHES = "bucket int, docs binary, tags binary, starts binary, lengths binary, text binary"


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, anchor, first start and number of the spans in each run of neighbours with one anchor."""
    n = len(data) - SPAN + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(len(data) - ANCHOR + 1)
    least = ta.SpanHasher(data)(at, at + ANCHOR)
    width, reach = SPAN - ANCHOR + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    inside = np.zeros(n + 1, dtype=np.int32)
    long = np.diff(offsets) >= SPAN
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - SPAN + 1, -1)
    start = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
    anchor = least[start]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    text = np.searchsorted(offsets, start[first], side="right") - 1
    return text, anchor[first], start[first], np.diff(np.append(first, len(start)))


def _tags(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A short hash of each text, to tell rows with the same id apart."""
    return (ta.SpanHasher(data)(offsets[:-1], offsets[1:]) >> np.uint64(32)).astype(np.uint32)


def _document_bucket(owner: np.ndarray, buckets: int) -> np.ndarray:
    """Higher bits count too, so that ids with a common factor spread over all buckets."""
    owner = owner.view(np.int64)
    return (owner ^ (owner >> 5) ^ (owner >> 11) ^ (owner >> 23)) % buckets


def suffixes(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The first ``SPAN`` bytes of the suffixes of ``text`` that start at ``at``."""
    every = np.ndarray(max(0, len(text) - SPAN + 1), f"S{SPAN}", np.ascontiguousarray(text), strides=(1,))
    return every[at]


def byte_order(found: np.ndarray) -> np.ndarray:
    """Stable order of suffixes: first by eight bytes read as a number, which leaves little to the slower sort of strings."""
    head = np.dtype({"names": ["head"], "formats": [">u8"], "offsets": [0], "itemsize": SPAN})
    rough = np.argsort(found.view(head)["head"].astype(np.uint64), kind="stable")
    return rough[np.argsort(found.take(rough), kind="stable")]


class SuffixLevels:
    """The suffix arrays of one bucket: suffixes in byte order with the first document of each."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, found: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Index a batch of suffixes and tell which of them start in an earlier document.

        Documents ascend, within a batch and from one to the next.
        """
        order = byte_order(found)
        array = found.take(order)
        new = np.ones(len(array), dtype=bool)
        new[1:] = array[1:] != array[:-1]
        keys, first = array[new], docs[order[new]]
        del array
        unseen = np.ones(len(keys), dtype=bool)
        for known, holder in self.levels:
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            same = known.take(at) == keys
            first[same] = holder[at[same]]
            unseen &= ~same
        if unseen.any():
            self.levels.append((keys[unseen], first[unseen]))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            (a, x), (b, y) = self.levels.pop(), self.levels.pop()
            merged, holder = np.concatenate([a, b]), np.concatenate([x, y])
            by_bytes = np.argsort(merged, kind="stable")
            self.levels.append((merged.take(by_bytes), holder[by_bytes]))
        earlier = np.empty(len(docs), dtype=bool)
        earlier[order] = first[np.cumsum(new) - 1] < docs[order]
        return earlier


def _find_repeats(buckets: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: dict[str, list[bytes]] = {name: [] for name in ("docs", "tags", "starts", "lengths", "text")}
        for batch in batches:
            for name, values in columns.items():
                values += batch[name].to_pylist() if name != "text" else map(zstandard.decompress, batch[name].to_pylist())
        kinds = {"docs": np.int64, "tags": np.uint32, "starts": np.int64, "lengths": np.int64, "text": np.uint8}
        docs, tags, starts, lengths, text = (np.frombuffer(b"".join(columns.pop(k)), t) for k, t in kinds.items())
        begins = np.cumsum(lengths) - lengths
        order = np.argsort(docs, kind="stable")
        docs, tags, starts, lengths, begins = docs[order], tags[order], starts[order], lengths[order], begins[order]
        index, a = SuffixLevels(), 0
        ends = np.cumsum(lengths)
        limit = max(_BATCH_BYTES, len(text) // _BATCHES)
        while a < len(docs):
            b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + limit, side="right")))
            size = lengths[a:b]
            cuts = np.cumsum(size) - size
            part = text[np.repeat(begins[a:b] - cuts, size) + np.arange(size.sum())]
            spans = size - SPAN + 1
            row = np.repeat(np.arange(len(size)), spans)
            inner = np.arange(len(row)) - np.repeat(np.cumsum(spans) - spans, spans)
            at = cuts[row] + inner
            hit = np.flatnonzero(index.add(suffixes(part, at), docs[a:b][row]))
            if len(hit):
                new = np.ones(len(hit), dtype=bool)
                new[1:] = (row[hit[1:]] != row[hit[:-1]]) | (hit[1:] != hit[:-1] + 1)
                first = np.flatnonzero(new)
                count = np.diff(np.append(first, len(hit)))
                row, inner = row[hit[first]], inner[hit[first]]
                owner = docs[a:b][row].view(np.uint64)
                where = (starts[a:b][row] + inner).astype(np.uint64)
                yield sk.pack(_document_bucket(owner, buckets), buckets, owner, tags[a:b][row], where, count + SPAN - 1)
            a = b

    return find


def find_repeats(docs: DataFrame, buckets: int | None = None, carry: tuple[str, ...] = (), as_text: bool = False) -> DataFrame:
    """Repeated strings of each row of ``docs`` (``doc_id, text``), and its text without them.

    Returns ``doc_id, n_bytes, spans`` (start and length of each removed run), ``kept`` (the
    remaining bytes) and ``carried``, a struct of the columns named in ``carry``. With
    ``as_text``, ``kept`` is a string without the characters that a removal cut through.
    By default there are two buckets for each shuffle partition, as a bucket is held in memory.
    """
    buckets = buckets or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    mixed = place
    for bits in (5, 11, 23):  # as in _document_bucket
        mixed = mixed.bitwiseXOR(F.shiftright(place, bits))
    rows = docs.select(
        "doc_id", place.alias("place"), "text", F.struct(F.lit(1).alias("one"), *carry).alias("carried"),
        F.pmod(mixed, F.lit(buckets)).cast("int").alias("bucket"),
    )

    def pack_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def packed() -> pa.RecordBatch:
            owner, keys = (np.concatenate(c) for c in zip(*held))
            held.clear()
            return sk.pack(sk.bucket_of(keys, buckets), buckets, owner, np.zeros(len(keys), np.uint32), keys)

        for batch in batches:
            ids = batch["place"].to_numpy().view(np.uint64)
            for row, data, offsets in ta.slices(batch["text"]):
                text, anchor, _, _ = anchored_runs(data, offsets)
                held.append((ids[row + text], anchor))
                size += len(data)
                if size > _RUN_BYTES:
                    yield packed()
                    size = 0
        if held:
            yield packed()

    anchors = sk.shared(rows.select("place", "text").mapInArrow(pack_anchors, sk.SCHEMA), buckets, _document_bucket)
    texts = rows.repartition(buckets, "bucket").groupBy("bucket")

    def cut_stretches(left: pa.Table, right: pa.Table) -> pa.Table:
        owner, _, key, _ = sk.unpack(iter(right.to_batches()))
        known = np.sort(ta.mix(owner) ^ key)
        found = []
        ids = left["place"].to_numpy()
        for row, data, offsets in ta.slices(left["text"], _PACKED_BYTES) if len(known) else ():
            text, anchor, start, spans = anchored_runs(data, offsets)
            pair = ta.mix(ids[row + text].view(np.uint64)) ^ anchor
            keep = known[np.minimum(np.searchsorted(known, pair), len(known) - 1)] == pair
            text, anchor, start, length = text[keep], anchor[keep], start[keep], spans[keep] + SPAN - 1
            place = sk.bucket_of(anchor, buckets).astype(np.int64)
            order = np.argsort(place, kind="stable")
            place, text, start, length = place[order], text[order], start[order], length[order]
            joined = data[np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())]
            used = np.unique(place)
            cuts = np.append(np.searchsorted(place, used), len(place))
            byte_cuts = np.append(0, np.cumsum(length))[cuts]
            parts = [ids[row + text], _tags(data, offsets)[text], start - offsets[text], length]
            columns = [[part[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])] for part in parts]
            columns.append([zstandard.compress(joined[a:b].tobytes(), 5) for a, b in zip(byte_cuts[:-1], byte_cuts[1:])])
            arrays = [pa.array(used.astype(np.int32)), *(pa.array(c, pa.binary()) for c in columns)]
            found.append(pa.table(arrays, ["bucket", "docs", "tags", "starts", "lengths", "text"]))
        empty = pa.table([pa.array([], pa.int32()), *[pa.array([], pa.binary())] * 5], ["bucket", "docs", "tags", "starts", "lengths", "text"])
        return pa.concat_tables(found) if found else empty

    def remove(left: pa.Table, right: pa.Table) -> pa.Table:
        owner, tag, start, length = sk.unpack(iter(right.to_batches()))
        owner, start, length = owner.view(np.int64), start.astype(np.int64), length.astype(np.int64)
        order = np.lexsort((tag, owner))
        owner, tag, start, length = owner[order], tag[order], start[order], length[order]
        pair = np.sort(ta.mix(owner.view(np.uint64)) ^ tag) if len(owner) else np.zeros(0, np.uint64)
        by_pair = np.argsort(ta.mix(owner.view(np.uint64)) ^ tag, kind="stable")
        start, length = start[by_pair], length[by_pair]
        ids = left["place"].to_numpy()
        n_bytes, spans, kept = [], [], []
        for row, data, offsets in ta.slices(left["text"]):
            wanted = ta.mix(ids[row : row + len(offsets) - 1].view(np.uint64)) ^ _tags(data, offsets)
            a, b = np.searchsorted(pair, wanted), np.searchsorted(pair, wanted, side="right")
            text = np.repeat(np.arange(len(wanted)), b - a)
            at = np.repeat(a - (np.cumsum(b - a) - (b - a)), b - a) + np.arange(len(text))
            marks = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(marks, offsets[text] + start[at], 1)
            np.add.at(marks, offsets[text] + start[at] + length[at], -1)
            removed = np.cumsum(marks[:-1]) > 0
            starts, ends = ta.spans(removed, offsets)
            cuts = np.searchsorted(starts, offsets)
            rest = data[~removed].tobytes()
            ends_kept = np.append(0, np.cumsum(~removed))[offsets]
            for k in range(len(wanted)):
                x, y = cuts[k], cuts[k + 1]
                spans.append([{"start": int(s), "length": int(e)} for s, e in zip(starts[x:y] - offsets[k], ends[x:y] - starts[x:y])])
                kept.append(rest[ends_kept[k] : ends_kept[k + 1]])
            n_bytes.append(np.diff(offsets))
        span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        total = np.concatenate(n_bytes) if n_bytes else np.zeros(0, np.int64)
        left_over = pa.array([k.decode("utf-8", "ignore") for k in kept] if as_text else kept, pa.string() if as_text else pa.binary())
        columns = [left["doc_id"].cast(pa.int64()), pa.array(total), pa.array(spans, span), left_over, left["carried"]]
        return pa.table(columns, ["doc_id", "n_bytes", "spans", "kept", "carried"])

    stretches = texts.cogroup(anchors.groupBy("bucket")).applyInArrow(cut_stretches, _STRETCHES)
    repeats = stretches.repartition(buckets, "bucket").mapInArrow(_find_repeats(buckets), sk.SHARED_SCHEMA)
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType())])
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("spans", T.ArrayType(span)),
        T.StructField("kept", T.StringType() if as_text else T.BinaryType()),
        rows.schema["carried"],
    ])
    return texts.cogroup(repeats.groupBy("bucket")).applyInArrow(remove, schema)
