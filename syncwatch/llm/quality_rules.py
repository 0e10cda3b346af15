"""Quality verdicts: fixed rules, then a calibrated text classifier.

Rules count words, symbols, repeated lines and repeated five-word runs over the whole text.
The classifier is a logistic regression on the relative frequencies of hashed words and
four-byte runs, so scoring a text is a mean of table entries. It learns from hand labels, and
a second logistic fit on rows that it did not see turns its output into a probability.

Null text has no words and fails the rules. Labels that are null are not learned from; without
labels of both kinds the classifier is undecided (0.5) and only the rules decide. A document
labelled more than once counts with each label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwatch.llm import textarrays as ta

#: Labelled documents that training reads at most; a hash of the id chooses them.
TRAINING_ROWS = 3000
#: A document is kept from this probability of good quality on.
MIN_PROBABILITY = 0.5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
RUN = 5
BUCKET_BITS = 12
_BUCKETS = 1 << BUCKET_BITS
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys within their text: whether one equals an earlier one, and whether any other is equal."""
    keys = ta.mix(keys + ta.mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_equal = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    any_equal[order[1:]] = same
    any_equal[order[:-1]] |= same
    return later, any_equal


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The rows of ``_STATISTICS`` for each text of a slice."""
    starts, ends, first = ta.words(data, offsets)
    hasher = ta.SpanHasher(data)
    n_words = np.diff(first)
    word_chars = ta.sums_by_text(~ta.SPACE[data] & ((data & 0xC0) != 0x80), offsets)
    n_symbols = ta.sums_by_text(_SYMBOLS[data], offsets)

    line_starts, line_ends = ta.spans(data != 0x0A, offsets)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_owner = np.searchsorted(offsets, line_starts, side="right") - 1
    later, _ = _repeats(hasher(line_starts, line_ends), line_owner)
    n_dup_lines = np.bincount(line_owner[later], minlength=len(n_words))

    runs, at = ta.shingle_hashes(hasher(starts, ends), first, RUN)
    word_owner = ta.owners(first)
    _, repeated = _repeats(runs, word_owner[at])
    marks = np.zeros(len(starts) + RUN + 1, dtype=np.int64)
    np.add.at(marks, at[repeated], 1)
    np.add.at(marks, at[repeated] + RUN, -1)
    n_repeat_words = np.bincount(word_owner[np.cumsum(marks)[: len(starts)] > 0], minlength=len(n_words))
    return np.stack([n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words])


def features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(owner, bucket) of each word and of each four-byte run within a text; buckets of the runs follow those of the words."""
    low = ta.LOWER[data]
    starts, ends, first = ta.words(low, offsets)
    shift = np.uint64(64 - BUCKET_BITS)
    word = (ta.SpanHasher(low)(starts, ends) >> shift).astype(np.int32)
    wide = low.astype(np.uint32)
    run = wide[:-3] | (wide[1:-2] << np.uint32(8)) | (wide[2:-1] << np.uint32(16)) | (wide[3:] << np.uint32(24))
    run = ((run * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32) + _BUCKETS
    owner = ta.owners(offsets)
    within = owner[:-3] == owner[3:]
    return [(ta.owners(first), word), (owner[:-3][within], run[within])]


@dataclass(frozen=True)
class Model:
    """Weights of the hashed frequencies, and slope and shift of the calibration."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n = len(offsets) - 1
        total = np.zeros(n)
        for owner, bucket in features(data, offsets):
            sums = np.bincount(owner, weights=self.weights[bucket], minlength=n)
            total += sums / np.maximum(1, np.bincount(owner, minlength=n))
        return _sigmoid(self.slope * total + self.shift)


UNDECIDED = Model(np.zeros(2 * _BUCKETS), 0.0, 0.0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Logistic regression by accelerated gradient descent; the last weight is the intercept."""
    rate = 4 / ((x * x).sum(axis=1).mean() + 1)
    w, ahead = np.zeros(x.shape[1] + 1, x.dtype), np.zeros(x.shape[1] + 1, x.dtype)
    for step in range(steps):
        error = _sigmoid(x @ ahead[:-1] + ahead[-1]) - y
        gradient = np.append(x.T @ error / len(y) + penalty * ahead[:-1], error.mean()).astype(x.dtype)
        after = ahead - rate * gradient
        ahead = after + step / (step + 3) * (after - w)
        w = after
    return w


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit the classifier on at most ``rows`` labelled documents; a fifth of them calibrates it."""
    chosen = (
        labels.where("quality IS NOT NULL").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(rows)
    )
    size = 2 * _BUCKETS

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in ta.slices(batch["text"]):
                n = len(offsets) - 1
                table = np.zeros((n, size), dtype=np.float32)
                for owner, bucket in features(data, offsets):
                    np.add.at(table, (owner, bucket), 1 / np.maximum(1, np.bincount(owner, minlength=n))[owner])
                packed = pa.array([v.astype(np.float16).tobytes() for v in table], pa.binary())
                meta = [batch["doc_id"][row : row + n], batch["quality"][row : row + n]]
                yield pa.RecordBatch.from_arrays([*meta, packed], ["doc_id", "quality", "vector"])

    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
    found = sorted(labelled.mapInArrow(vectors, "doc_id long, quality int, vector binary").toLocalIterator())
    y = np.array([row[1] > 0 for row in found], dtype=np.float32)
    unseen = np.arange(len(y)) % 5 == 0
    if len(set(y[~unseen])) < 2:
        return UNDECIDED
    x = np.stack([np.frombuffer(row[2], dtype=np.float16) for row in found]).astype(np.float32)
    del found
    scale = 1 / np.sqrt((x**2).mean(axis=0) + 1e-7) / 32
    x *= scale
    w = _fit(x[~unseen], y[~unseen])
    output = x[unseen] @ w[:-1]
    # Targets short of 0 and 1 keep the calibration finite where the classes are apart.
    good, bad = y[unseen].sum(), (1 - y[unseen]).sum()
    target = np.where(y[unseen] > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    spread = output.std() + 1e-9
    slope, shift = _fit(((output - output.mean()) / spread)[:, None].astype(np.float64), target, penalty=0.0, steps=2000)
    return Model((w[:-1] * scale).astype(np.float64), float(slope / spread), float(shift - slope * output.mean() / spread))


def judge(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``probability`` and ``kept`` of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in ta.slices(batch["text"]):
                columns = [pa.array(c, pa.int64()) for c in statistics(data, offsets)]
                ids, good = batch["doc_id"][row : row + len(offsets) - 1], pa.array(model.probability(data, offsets))
                yield pa.RecordBatch.from_arrays([ids, *columns, good], ["doc_id", *_STATISTICS, "probability"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in _STATISTICS) + ", probability double"
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("probability") >= MIN_PROBABILITY))
