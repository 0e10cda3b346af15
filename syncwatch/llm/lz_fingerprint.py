"""Fingerprints of documents from their Lempel-Ziv phrases.

A text is read as symbols: its words, long ones cut into pieces of four bytes. The parse adds
the shortest run of symbols that is not yet in the dictionary as a new phrase, so texts that
would compress each other share phrases. A fingerprint holds, for each of 64 hash functions,
the smallest hash in the phrase set; the share of equal entries estimates the Jaccard
similarity of two phrase sets.

Null text is empty. Texts without words have no phrases, one common fingerprint, and
likeness 1 to each other. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwatch.llm import textarrays as ta

HASHES = 64
PIECE_BYTES = 4

_rng = np.random.default_rng(61)
_FACTORS = _rng.integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _rng.integers(0, 2**63, HASHES, dtype=np.uint64)
_MASK = (1 << 61) - 1
_STEP = 0x1F0D3A5C7B9
_LOWEST_ID = -(2**63)


def phrases(symbols: list[int]) -> set[int]:
    """Hashes of the dictionary phrases of one text."""
    known: set[int] = set()
    phrase = 0
    for symbol in symbols:
        phrase = (phrase * _STEP + symbol) & _MASK
        if phrase not in known:
            known.add(phrase)
            phrase = 0
    return known


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of ``HASHES`` 32-bit minima for each text."""
    out = np.full((len(texts), HASHES), 0xFFFFFFFF, dtype=np.uint32)
    for row, data, offsets in ta.slices(texts):
        starts, ends, first = ta.words(data, offsets)
        pieces = (ends - starts + PIECE_BYTES - 1) // PIECE_BYTES
        before = np.cumsum(pieces) - pieces
        start = np.repeat(starts, pieces) + PIECE_BYTES * (np.arange(pieces.sum()) - np.repeat(before, pieces))
        end = np.minimum(start + PIECE_BYTES, np.repeat(ends, pieces))
        symbols = (ta.SpanHasher(data)(start, end) >> np.uint64(3)).tolist()
        cuts = np.append(before, len(symbols))[first]
        sets = [phrases(symbols[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        if not len(full):
            continue
        hashes = ta.mix(np.concatenate([np.fromiter(sets[k], np.uint64, sizes[k]) for k in full]))
        begins = np.cumsum(sizes[full]) - sizes[full]
        for k in range(HASHES):
            out[row + full, k] = np.minimum.reduceat((hashes * _FACTORS[k] + _TERMS[k]) >> np.uint64(32), begins)
    return out


def _as_text(minima: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in minima.astype(">u4")]


def with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """Documents in descending ``doc_id`` order, dealt to ``ranges`` id ranges.

    A range is followed by a copy of the document that comes next (``guest``), so that each
    document finds its successor inside its own range; the last document is followed by the
    first. Only range borders, at most ``ranges`` ids, pass through the driver.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "place", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST_ID))
    )
    shares = [k / ranges for k in range(1, ranges)] or [0.5]
    borders = sorted(set(docs.agg(F.percentile_approx("place", shares, 100 * ranges)).first()[0] or []))
    part = F.lit(0)
    if borders:
        part = F.size(F.filter(F.lit(borders).cast("array<long>"), lambda border: border > F.col("place")))
    docs = docs.withColumn("part", part)
    heads = docs.groupBy("part").agg(F.max("place").alias("place")).orderBy("part").collect()
    hosts = [(head["place"], heads[k - 1]["part"]) for k, head in enumerate(heads)]
    guests = spark.createDataFrame(hosts, "place long, host int")
    own = F.struct("part", F.lit(False).alias("guest"))
    other = F.struct(F.col("host").alias("part"), F.lit(True).alias("guest"))
    dealt = docs.join(F.broadcast(guests), "place", "left").withColumn(
        "seat", F.explode(F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, other)))
    )
    dealt = dealt.select("doc_id", "text", "place", "seat.part", "seat.guest").repartition(ranges, "part")
    return dealt.sortWithinPartitions("part", "guest", F.desc("place"), "text")


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many characters from the start of ``following``."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


def fingerprint_with_edits(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint each document and an edited copy, and compare both, and the next document.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``. The next document is the one with the next smaller ``doc_id``; rows that
    share an id follow each other by text, and a null id comes last.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(ids: list, texts: pa.Array, prints: np.ndarray, guests: list[bool]) -> pa.RecordBatch:
        """Rows for all but the last text, each compared with the one after it."""
        strings = texts.to_pylist()
        keep = [k for k in range(len(strings) - 1) if not guests[k]]
        changed = [edited(strings[k], strings[k + 1]) for k in keep]
        after = fingerprints(pa.array(changed, pa.large_string()))
        at = np.array(keep, dtype=np.int64)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([ids[k] for k in keep], pa.int64()),
                pa.array([len(strings[k]) for k in keep], pa.int64()),
                pa.array([hashlib.sha256(c.encode()).hexdigest() for c in changed], pa.string()),
                pa.array(_as_text(prints[at]), pa.string()),
                pa.array(_as_text(after), pa.string()),
                pa.array((prints[at] == after).mean(axis=1), pa.float64()),
                pa.array((prints[at] == prints[at + 1]).mean(axis=1), pa.float64()),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            column = batch["text"].cast(pa.large_string())
            for a, b in ta.row_slices(column):
                ids, guests = batch["doc_id"][a:b].to_pylist(), batch["guest"][a:b].to_pylist()
                texts, prints = column[a:b], fingerprints(column[a:b])
                if held:
                    ids, guests = held[0] + ids, held[3] + guests
                    texts, prints = pa.concat_arrays([held[1], texts]), np.concatenate([held[2], prints])
                if len(ids) > 1:
                    yield compare(ids, texts, prints, guests)
                held = ids[-1:], pa.array(texts[-1:].to_pylist(), pa.large_string()), prints[-1:], guests[-1:]

    return with_next(docs, ranges).select(F.col("doc_id").cast("long"), "text", "guest").mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
