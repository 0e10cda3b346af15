"""Pack tokenized documents into sequences of a fixed length, by sum of squares.

A document is its token ids and a closing id 0. Full sequences are cut off its front; the rest
goes, in one piece, to the open sequence whose new fill level leaves the smallest sum of
squared counts of partly filled sequences at each level. That keeps every level in supply, so
pieces keep finding sequences that they complete. At the end of a task's input the sequences
still open are joined, cutting pieces where one is full; one sequence for each task is padded.

Null text is empty: its document is the closing id alone. Repeated rows are packed each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwatch.llm import tokens

LENGTH = 1024
CLOSING_ID = 0
_OUTPUT_ROWS = 4096
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_NAMES = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

#: doc_id, ids before the piece, ids of the piece, ids of the document
Piece = tuple[int, int, np.ndarray, int]


class Packer:
    """Places pieces online; ``rows`` holds those whose place is final."""

    def __init__(self, first_sequence: int, length: int = LENGTH):
        self.length = length
        self.next_sequence = first_sequence
        self.counts = np.zeros(length + 1, dtype=np.int64)  # open sequences at each fill level
        self.open: list[list[list[Piece]]] = [[] for _ in range(length + 1)]
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Place one document."""
        full = len(ids) - len(ids) % self.length
        for start in range(0, full, self.length):
            self._close([(doc_id, start, ids[start : start + self.length], len(ids))])
        if full < len(ids):
            self._place((doc_id, full, ids[full:], len(ids)))

    def _place(self, piece: Piece) -> None:
        size, counts = len(piece[2]), self.counts
        levels = np.flatnonzero(counts[: self.length - size + 1])
        levels = np.append(levels, 0)  # level 0: a new sequence
        after = levels + size
        change = np.where(after < self.length, 2 * counts[after] + 1, 0) - np.where(levels > 0, 2 * counts[levels] - 1, 0)
        level = int(levels[change.argmin()])
        sequence = self.open[level].pop() if level else []
        counts[level] -= level > 0
        sequence.append(piece)
        if level + size == self.length:
            self._close(sequence)
        else:
            self.open[level + size].append(sequence)
            counts[level + size] += 1

    def _close(self, sequence: list[Piece]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in sequence:
            self.rows.append((doc_id, start, len(ids), doc_tokens, self.next_sequence, offset, ids.astype("<u4").tobytes()))
            offset += len(ids)
        self.next_sequence += 1

    def finish(self) -> None:
        """Join the open sequences, fullest first, into full ones and one that is not."""
        joined: list[Piece] = []
        room = self.length
        for doc_id, start, ids, doc_tokens in (p for level in reversed(self.open) for sequence in level for p in sequence):
            while len(ids) >= room:
                self._close([*joined, (doc_id, start, ids[:room], doc_tokens)])
                start, ids, joined, room = start + room, ids[room:], [], self.length
            if len(ids):
                joined.append((doc_id, start, ids, doc_tokens))
                room -= len(ids)
        if joined:
            self._close(joined)
        self.open = [[] for _ in range(self.length + 1)]
        self.counts[:] = 0


def pack(docs: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """Pieces of ``docs`` (``doc_id, text``) with their sequence, place and ids (32-bit, little-endian)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 40, length)

        def found() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], _NAMES)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                packer.add(doc_id, np.append(tokens.token_ids(text.as_py() or "", vocabulary), np.uint32(CLOSING_ID)))
                if len(packer.rows) >= _OUTPUT_ROWS:
                    yield found()
        packer.finish()
        if packer.rows:
            yield found()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
