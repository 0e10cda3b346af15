"""Periodic runs of words: stretches that repeat with a fixed period at least twice.

A run of period q holds an aligned block of words that occurs again q words later. So for blocks of
2, 4, 8, ... words, the sum of squared differences between a block and every place in the window after
it is computed as a convolution, exactly, by number-theoretic transforms; it is zero where the block
occurs again. Each such distance seeds a run, which is then extended word by word to both sides. A
block takes part only if each of its words comes again within the window, and not where a run of a
smaller period already explains the window.

Words are runs of characters other than space and ``\\x09``-``\\x0D``; a text of null has none. Two words
are equal if their 64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwatch.llm import textarrays as ta

#: Words that a run has at least, besides two periods.
MIN_LENGTH = 12
SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

#: 15 * 2**27 + 1 is prime, with the primitive root 31; products of two residues fit 64 bits.
PRIME = 15 * 2**27 + 1
_P = np.uint64(PRIME)
_CHUNK = 1 << 17


@lru_cache(maxsize=64)
def _roots(n: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of an ``n``-th root of one."""
    root = pow(31, (PRIME - 1) // n, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(max(1, n // 2), dtype=np.uint64)
    done = 1
    while done < len(powers):
        powers[done : 2 * done] = powers[:done] * np.uint64(pow(root, done, PRIME)) % _P
        done *= 2
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in place and in bit-reversed order."""
    n = rows.shape[1]
    while n > 1:
        pairs = rows.reshape(-1, 2, n // 2)
        low, high = pairs[:, 0], pairs[:, 1]
        difference = (low + _P - high) * _roots(n, False) % _P
        low += high
        low %= _P
        high[:] = difference
        n //= 2
    return rows


def restore(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``transform``, in place."""
    n = 2
    while n <= rows.shape[1]:
        pairs = rows.reshape(-1, 2, n // 2)
        low, high = pairs[:, 0], pairs[:, 1]
        turned = high * _roots(n, True) % _P
        high[:] = (low + _P - turned) % _P
        low += turned
        low %= _P
        n *= 2
    rows *= np.uint64(pow(rows.shape[1], -1, PRIME))
    rows %= _P
    return rows


def occurrences(ids: np.ndarray, starts: np.ndarray, size: int, nearest: int, furthest: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) where the block of ``size`` ids at a start occurs again at these distances.

    ``ids`` end with at least ``furthest + size`` zeros. Sums are exact modulo a prime, so every
    occurrence is found; a sum that is a multiple of the prime can name a place that is none.
    """
    reach = furthest - nearest + 1
    width = 1 << (reach + 2 * size - 3).bit_length()  # holds a whole product, so nothing wraps around
    squares = np.zeros(len(ids) + 1, dtype=np.uint64)
    np.cumsum(ids * ids % _P, out=squares[1:])
    found = []
    for at in range(0, len(starts), max(1, _CHUNK // width)):
        part = starts[at : at + max(1, _CHUNK // width)]
        blocks = np.zeros((len(part), width), dtype=np.uint64)
        blocks[:, :size] = ids[part[:, None] + np.arange(size - 1, -1, -1)]
        windows = np.zeros((len(part), width), dtype=np.uint64)
        windows[:, : reach + size - 1] = ids[part[:, None] + nearest + np.arange(reach + size - 1)]
        products = restore(transform(blocks) * transform(windows) % _P)[:, size - 1 : size - 1 + reach]
        places = part[:, None] + nearest + np.arange(reach)
        own = squares[part + size] - squares[part]
        differences = squares[places + size] - squares[places] + own[:, None] + np.uint64(2) * (_P - products)
        block, distance = np.nonzero(differences % _P == 0)
        found.append((part[block], distance + nearest))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([s for s, _ in found]), np.concatenate([d for _, d in found])


def _equal_ahead(ids: np.ndarray, at: int, period: int) -> int:
    """First place from ``at`` on that differs from the one a period later."""
    step = 64
    while True:
        end = min(at + step, len(ids) - period)
        differs = ids[at:end] != ids[at + period : end + period]
        first = int(differs.argmax()) if len(differs) else 0
        if len(differs) == 0 or differs[first]:
            return at + first
        at, step = end, 2 * step


def _equal_behind(ids: np.ndarray, at: int, period: int) -> int:
    """First place of the stretch up to ``at`` that equals the one a period later."""
    step = 64
    while at:
        start = max(0, at - step)
        differs = (ids[start:at] != ids[start + period : at + period])[::-1]
        first = int(differs.argmax())
        if differs[first]:
            return at - first
        at, step = start, 2 * step
    return 0


def find(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows of (start, end, period) of all runs in an array of word ids, each above 0, by start and period.

    ``longest`` bounds the length of a run.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    gap = np.full(n, n, dtype=np.int64)  # to the next equal word
    gap[order[:-1][same]] = (order[1:] - order[:-1])[same]
    runs: dict[tuple[int, int], int] = {}
    known_end, known_period = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    size = 2
    while (1 if size == 2 else 2 * size - 1) * 2 <= longest:
        nearest, furthest = 1 if size == 2 else 2 * size - 1, 4 * size - 2
        ids = np.concatenate([words.astype(np.uint64), np.zeros(furthest + size, np.uint64)])
        blocks = np.flatnonzero(gap[: n - n % size].reshape(-1, size).max(axis=1) <= furthest) * size
        explained = (known_period[blocks] <= size) & (known_end[blocks] >= blocks + furthest + size)
        starts, distances = occurrences(ids, blocks[~explained], size, nearest, furthest)
        new = (known_period[starts] > size) | (known_end[starts] < starts + distances + size)
        starts, distances = starts[new], distances[new]
        by_distance = np.lexsort((starts, distances))
        starts, distances = starts[by_distance], distances[by_distance]
        borders = np.flatnonzero(np.diff(distances, prepend=-1, append=-1))
        for first, last in zip(borders[:-1], borders[1:]):
            period, seeds, k = int(distances[first]), starts[first:last], 0
            while k < len(seeds):
                seed = int(seeds[k])
                end = _equal_ahead(words, seed, period)
                if end < seed + size:
                    k += 1
                    continue
                start = _equal_behind(words, seed, period)
                if end + period - start >= max(MIN_LENGTH, 2 * period):
                    runs.setdefault((start, end + period), period)
                    inside = known_end[start : end + period] < end + period
                    known_end[start : end + period][inside] = end + period
                    known_period[start : end + period][inside] = runs[start, end + period]
                k = int(np.searchsorted(seeds, end))
        size *= 2
    found = np.array([(start, end, period) for (start, end), period in runs.items()], dtype=np.int64).reshape(-1, 3)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _of_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and its words without the repeats."""
    starts, ends, first = ta.words(data, offsets)
    own = ta.owners(first)
    # A word has another id in each text, so no run crosses a border.
    keys = ta.mix(ta.SpanHasher(data)(starts, ends) + ta.mix(own.astype(np.uint64) + np.uint64(1)))
    ids = np.unique(keys, return_inverse=True)[1] + 1
    found = find(ids, int(np.diff(first).max())) if len(ids) else np.zeros((0, 3), np.int64)
    repeated = np.zeros(len(ids) + 1, dtype=np.int64)
    np.add.at(repeated, found[:, 0] + found[:, 2], 1)
    np.add.at(repeated, found[:, 1], -1)
    repeated = np.cumsum(repeated)[:-1] > 0
    dropped = ta.sums_by_text(repeated, first)
    texts = []
    for k in range(len(offsets) - 1):
        words = data[offsets[k] : offsets[k + 1]].tobytes().split()
        if dropped[k]:
            words = [word for word, again in zip(words, repeated[first[k] : first[k + 1]]) if not again]
        texts.append(b" ".join(words))
    of = own[found[:, 0]]
    fields = [found[:, 0] - first[of], found[:, 1] - found[:, 0], found[:, 2]]
    runs = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"])
    borders = np.searchsorted(of, np.arange(len(offsets))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(borders), runs), pa.array(texts, pa.binary()).cast(pa.string())


def collapse(docs: DataFrame) -> DataFrame:
    """The rows of ``SCHEMA`` for documents with ``doc_id`` and ``text``.

    ``runs`` are sorted by first word and period. ``collapsed`` holds the words, joined by one space,
    without those that a run repeats after its first period.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in ta.slices(batch["text"]):
                ids = batch["doc_id"][row : row + len(offsets) - 1]
                yield pa.RecordBatch.from_arrays([ids, *_of_texts(data, offsets)], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def summary(found: DataFrame) -> DataFrame:
    """For each document the number of runs, its longest run, and digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length = -F.col("_longest.less")
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "_longest.start",
        length.alias("length"),
        "_longest.period",
        F.floor(1000 * length / F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
