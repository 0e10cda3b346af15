"""Find which of very many hashed keys more than one owner holds.

Keys travel in packed arrays, one row for each bucket and stretch of input, which costs a
fraction of a row for each key. An owner is a document or a class of equal documents and may
carry one number (``weight``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "bucket int, owners binary, weights binary, counts binary, keys binary"
SHARED_SCHEMA = SCHEMA + ", holders binary"
_FIELDS = [("bucket", pa.int32()), *[(n, pa.binary()) for n in ("owners", "weights", "counts", "keys", "holders")]]


def pack(place: np.ndarray, buckets: int, owner: np.ndarray, weight: np.ndarray, key: np.ndarray, holders: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each bucket with keys; ``place`` gives each key's bucket. Keys of an owner should be adjacent."""
    order = np.argsort(place.astype(np.uint16) if buckets <= 1 << 16 else place, kind="stable")
    place, owner, weight, key = place[order], owner[order], weight[order], key[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (weight[1:] != weight[:-1]) | (place[1:] != place[:-1])
    runs = np.flatnonzero(new)
    counts = np.diff(np.append(runs, len(key))).astype(np.uint32)
    found = np.unique(place)
    a, b = np.searchsorted(place, found), np.searchsorted(place, found, side="right")
    c, d = np.searchsorted(runs, a), np.searchsorted(runs, b)
    columns = [
        found.astype(np.int32).tolist(),
        [owner[runs[x:y]].astype(np.uint64).tobytes() for x, y in zip(c, d)],
        [weight[runs[x:y]].astype(np.uint32).tobytes() for x, y in zip(c, d)],
        [counts[x:y].tobytes() for x, y in zip(c, d)],
        [key[x:y].astype(np.uint64).tobytes() for x, y in zip(a, b)],
    ]
    if holders is not None:
        holders = holders[order].astype(np.uint32)
        columns.append([holders[x:y].tobytes() for x, y in zip(a, b)])
    fields = _FIELDS[: len(columns)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def _joined(rows: list, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows), dtype=dtype)


def unpack(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """Owner, weight, key and (if there) number of holders, one entry for each key of a partition."""
    parts: dict[str, list[bytes]] = {name: [] for name, _ in _FIELDS[1:]}
    for batch in batches:
        for name in parts.keys() & set(batch.schema.names):
            parts[name] += [v for v in batch[name].to_pylist() if v is not None]
    counts = _joined(parts["counts"], np.uint32)
    owner, weight = (np.repeat(_joined(parts[n], t), counts) for n, t in (("owners", np.uint64), ("weights", np.uint32)))
    return owner, weight, _joined(parts["keys"], np.uint64), _joined(parts["holders"], np.uint32)


def bucket_of(values: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of a key, or of an owner that is a hash."""
    return ((values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(buckets)


def shared(packed: DataFrame, buckets: int, owner_bucket: Callable[[np.ndarray, int], np.ndarray] = bucket_of) -> DataFrame:
    """Keys that two or more owners hold, dealt by ``owner_bucket``, with the number of holders of each.

    ``packed`` is dealt by key; a key that an owner has in several rows counts once.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, weight, key, _ = unpack(batches)
        order = np.lexsort((owner, key))
        owner, weight, key = owner[order], weight[order], key[order]
        new_key = np.ones(len(key), dtype=bool)
        new_key[1:] = key[1:] != key[:-1]
        once = new_key.copy()
        once[1:] |= owner[1:] != owner[:-1]
        owner, weight, key, new_key = owner[once], weight[once], key[once], new_key[once]
        starts = np.flatnonzero(new_key)
        holders = np.diff(np.append(starts, len(key)))
        holders = np.repeat(holders, holders)
        keep = np.flatnonzero(holders > 1)
        keep = keep[np.argsort(owner[keep], kind="stable")]
        if len(keep):
            yield pack(owner_bucket(owner[keep], buckets), buckets, owner[keep], weight[keep], key[keep], holders[keep])

    return packed.repartition(buckets, "bucket").mapInArrow(find, SHARED_SCHEMA)
