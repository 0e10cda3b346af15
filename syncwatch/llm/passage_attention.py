"""Quality of documents by attention over their passages (multiple-instance learning).

A label speaks of a whole document, though often only part of it shows why. Every document is cut into
passages that cover it whole: 64 words each, longer ones where that would give more than 64 passages. An
encoder turns the hashed words and three-byte runs of a passage, and a few shares that tell its style, into a short vector; gated attention
weighs the passages of a document against each other; the weighted mean of their vectors is scored by a
logistic output. All three are learned together from the labels of documents.

Null and empty texts are one passage without words. Labels that are null are not learned from, a
document labelled more than once counts with each label, and without labels of both kinds every score is
0.5. Repeated rows score equally.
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
PASSAGE_WORDS = 64
MAX_PASSAGES = 64
BUCKETS = 512  #: for words, and as many for three-byte runs
HIDDEN = 32
#: Kinds of bytes whose share of a passage tells its style: capitals, digits, symbols, white space, other ASCII signs.
STYLES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&|<>",
    b" \t\n\v\f\r",
    b"!\"'(),-./:;?@[\\]^_`{}~+=",
)
FEATURES = 2 * BUCKETS + len(STYLES) + 3
STEPS = 120
_ROWS = 2048
_IS_STYLE = [np.isin(np.arange(256), np.frombuffer(kind, np.uint8)) for kind in STYLES]
SCHEMA = "doc_id long, score double, n_passages long, strongest_passage long"


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets that cut the texts of a slice into passages, and the first passage of each text (one more at the end)."""
    starts, _, first = ta.words(data, offsets)
    n_words = np.diff(first)
    length = np.maximum(PASSAGE_WORDS, -(-n_words // MAX_PASSAGES))
    n = np.maximum(1, -(-n_words // length))
    own = np.repeat(np.arange(len(n)), n)
    at = np.concatenate([[0], np.cumsum(n)])
    place = np.arange(at[-1]) - at[own]
    cuts = offsets[own].astype(np.int64)
    inner = place > 0
    cuts[inner] = starts[(first[own] + place * length[own])[inner]]
    return np.append(cuts, offsets[-1]), at


def vectors(data: np.ndarray, cuts: np.ndarray) -> Iterator[np.ndarray]:
    """Root frequencies of the hashed words and three-byte runs, then the style, for up to ``_ROWS`` passages at a time."""
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    for row in range(0, len(cuts) - 1, _ROWS):
        part = cuts[row : row + _ROWS + 1]
        text, own = data[part[0] : part[-1]], part - part[0]
        starts, ends, first = ta.words(text, own)
        keys, of_word = ta.SpanHasher(text)(starts, ends), ta.owners(first)
        word = (keys >> shift).astype(np.int64)
        wide = text.astype(np.uint32)
        run = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
        run = (run * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int64)
        holder = ta.owners(own)
        within = holder[:-2] == holder[2:]  # runs across a border belong to no passage
        table = np.zeros((len(part) - 1, FEATURES), dtype=np.float32)
        for k, (passage, bucket) in enumerate([(of_word, word), (holder[:-2][within], run[within])]):
            counts = np.bincount(passage * BUCKETS + bucket, minlength=len(table) * BUCKETS).reshape(-1, BUCKETS)
            table[:, k * BUCKETS : (k + 1) * BUCKETS] = np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))
        n_bytes, n_words = np.maximum(1, np.diff(own)), np.maximum(1, np.diff(first))
        style = [np.sqrt(ta.sums_by_text(kind[text], own) / n_bytes) for kind in _IS_STYLE]
        distinct = np.unique(ta.mix(keys + ta.mix(of_word.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
        style.append(np.bincount(of_word[distinct], minlength=len(table)) / n_words)
        again = (keys[1:] == keys[:-1]) & (of_word[1:] == of_word[:-1])
        style.append(np.bincount(of_word[1:][again], minlength=len(table)) / n_words)
        style.append(np.minimum(1, np.diff(first) / PASSAGE_WORDS))
        table[:, 2 * BUCKETS :] = np.stack(style, axis=1)
        yield table


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class Model:
    """Encoder, the two gates and the weights of attention, and the output; each with its shift."""

    encoder: np.ndarray
    shift: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def _forward(self, x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        encoded = np.tanh(x @ self.encoder + self.shift)
        content, gate = np.tanh(encoded @ self.content), _sigmoid(encoded @ self.gate)
        weight = np.exp((content * gate) @ self.attention)  # bounded: each factor is below 1
        weight /= np.repeat(np.add.reduceat(weight, at[:-1]), np.diff(at))
        pooled = np.add.reduceat(weight[:, None] * encoded, at[:-1])
        return encoded, content, gate, weight, pooled, _sigmoid(pooled @ self.output + self.bias[0])

    def score(self, x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of good quality for each document, and the weight of each of its passages."""
        *_, weight, _, probability = self._forward(x, at)
        return probability, weight

    def gradients(self, x: np.ndarray, at: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss, in the order of the fields."""
        encoded, content, gate, weight, pooled, probability = self._forward(x, at)
        error = (probability - y) / len(y)
        own = np.repeat(np.arange(len(y)), np.diff(at))
        back = error[own, None] * self.output  # to the pooled vector, for each passage
        pull = weight * (back * (encoded - pooled[own])).sum(axis=1)
        gated = pull[:, None] * self.attention
        to_content, to_gate = gated * gate * (1 - content**2), gated * content * gate * (1 - gate)
        to_encoded = weight[:, None] * back + to_content @ self.content.T + to_gate @ self.gate.T
        to_encoded *= 1 - encoded**2
        return [
            x.T @ to_encoded,
            to_encoded.sum(axis=0),
            encoded.T @ to_content,
            encoded.T @ to_gate,
            (content * gate).T @ pull,
            pooled.T @ error,
            np.array([error.sum()]),
        ]


def _start(seed: int = 7) -> Model:
    rng = np.random.default_rng(seed)
    shapes = [(FEATURES, HIDDEN), (HIDDEN,), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]
    return Model(*[(rng.normal(size=s) / np.sqrt(s[0]) if len(s) > 1 else np.zeros(s)).astype(np.float32) for s in shapes])


UNDECIDED = _start()


def fit(x: np.ndarray, at: np.ndarray, y: np.ndarray, steps: int = STEPS, rate: float = 0.02, decay: float = 10.0) -> Model:
    """Learn from passages ``x`` of documents that begin at ``at``, by Adam over all of them."""
    weights = [getattr(UNDECIDED, f) for f in Model.__dataclass_fields__]
    rng = np.random.default_rng(11)
    weights[4], weights[5] = (rng.normal(size=HIDDEN).astype(np.float32) / 4 for _ in range(2))
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        for k, gradient in enumerate(Model(*weights).gradients(x, at, y)):
            gradient = gradient + decay * weights[k] * (weights[k].ndim > 1) / len(y)
            mean[k] = 0.9 * mean[k] + 0.1 * gradient
            spread[k] = 0.99 * spread[k] + 0.01 * gradient**2
            change = mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
            weights[k] = (weights[k] - rate * change).astype(np.float32)
    return Model(*weights)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most ``rows`` labelled documents; ``labels`` has ``doc_id`` and ``quality`` (above 0: good)."""
    chosen = (
        labels.where("quality IS NOT NULL").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(rows)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in ta.slices(batch["text"]):
                cuts, at = passages(data, offsets)
                table = np.concatenate([v.astype(np.float16) for v in vectors(data, cuts)])
                packed = pa.array([table[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())
                meta = [batch[c][row : row + len(offsets) - 1] for c in ("doc_id", "quality")]
                yield pa.RecordBatch.from_arrays([*meta, packed], ["doc_id", "quality", "passages"])

    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    labelled = labelled.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
    found = sorted(labelled.mapInArrow(encode, "doc_id long, quality int, passages binary").toLocalIterator())
    y = np.array([quality > 0 for _, quality, _ in found], dtype=np.float32)
    if len(set(y)) < 2:
        return UNDECIDED
    bags = [np.frombuffer(bag, dtype=np.float16).reshape(-1, FEATURES) for *_, bag in found]
    return fit(np.concatenate(bags).astype(np.float32), np.cumsum([0, *map(len, bags)]), y)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The score of each document, how many passages it has, and which of them (from 0) weighs most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in ta.slices(batch["text"]):
                cuts, at = passages(data, offsets)
                probability, strongest = [], []
                last = 0
                while last < len(offsets) - 1:  # whole documents, about as many passages as one table holds
                    first, last = last, max(last + 1, int(np.searchsorted(at, at[last] + _ROWS, side="right")) - 1)
                    own = at[first : last + 1]
                    x = np.concatenate(list(vectors(data, cuts[own[0] : own[-1] + 1])))
                    p, weight = model.score(x, own - own[0])
                    probability.append(p)
                    strongest += [int(weight[a:b].argmax()) for a, b in zip(own[:-1] - own[0], own[1:] - own[0])]
                columns = [
                    batch["doc_id"][row : row + len(offsets) - 1],
                    pa.array(np.concatenate(probability).astype(np.float64)),
                    pa.array(np.diff(at), pa.int64()),
                    pa.array(strongest, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "n_passages", "strongest_passage"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
