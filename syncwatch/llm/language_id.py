"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent runs of one to three letters, most frequent first; a word's
start and end count as letters. A document gets the language whose profile is nearest to its
own: each of its n-grams adds the number of places by which its ranks differ, or the profile
length where the language's profile lacks it. The score is 1 minus the mean of that distance
as a share of the profile length.

Null text, and text without a letter, is ``und`` with score 0. Rows without a language are not
learned from. With nothing to learn from, every document is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncwatch.llm import textarrays as ta

PROFILE_LENGTH = 400
#: A document below this score, times the coverage of its language's profile, resembles no learned language.
MIN_SCORE = 0.2
_GRAM_BITS = np.uint64(40)
_GRAM_MASK = np.uint64((1 << 40) - 1)
_SPACE = 0x20
#: Stands for all n-grams of a language together; hashed n-grams are not negative.
_ALL_GRAMS = -1


class Profile(NamedTuple):
    """A language's n-grams, most frequent first, and the share of all its n-grams that they make up.

    The share is about 0.9 for languages with an alphabet and 0.3 for those with thousands of characters.
    """

    grams: np.ndarray
    coverage: float


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or a space for anything but letters."""
    folded = np.full(0x110000, _SPACE, dtype=np.uint64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            folded[point] = ord(low) if len(low) == 1 else point
    return folded


def gram_counts(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, hashed n-gram and count of the n-grams in texts that belong to numbered groups."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    lengths = ta.sums_by_text((data & 0xC0) != 0x80, offsets)
    # A space on both sides of each text keeps n-grams inside it.
    at = np.arange(len(points)) + np.repeat(np.arange(len(lengths)), lengths) + 1
    chars = np.full(len(points) + len(lengths) + 1, _SPACE, dtype=np.uint64)
    chars[at] = _letters()[points]
    group = np.zeros(len(chars), dtype=np.uint64)
    group[at] = np.repeat(groups.astype(np.uint64), lengths)
    a, b, c = chars[:-2], chars[1:-1], chars[2:]
    letter = np.flatnonzero(b != _SPACE)  # every n-gram is found at a letter: alone, with the one after, with both
    a, b, c, group = a[letter], b[letter], c[letter], group[1:-1][letter]
    begins = a == _SPACE
    codes = [b, (b << np.uint64(21)) | c, (a << np.uint64(42)) | (b << np.uint64(21)) | c]
    codes.append((np.uint64(_SPACE) << np.uint64(21)) | b[begins])
    keys = np.concatenate([(g << _GRAM_BITS) | (ta.mix(k) & _GRAM_MASK) for k, g in zip(codes, [group, group, group, group[begins]])])
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first] >> _GRAM_BITS, keys[first] & _GRAM_MASK, np.diff(np.append(first, len(keys)))


def learn_profiles(docs: DataFrame, length: int = PROFILE_LENGTH) -> dict[str, Profile]:
    """Each language's profile, counted over all of ``docs`` (``text, lang``).

    The driver receives ``length`` n-grams for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch["lang"].dictionary_encode()
            groups = coded.indices.to_numpy(zero_copy_only=False)
            found = [
                np.stack(gram_counts(data, offsets, groups[row : row + len(offsets) - 1]))
                for row, data, offsets in ta.slices(batch["text"])
            ]
            if not found:
                continue
            group, gram, n = np.concatenate(found, axis=1).astype(np.uint64)
            keys, place = np.unique((group << _GRAM_BITS) | gram, return_inverse=True)
            total = np.bincount(place, weights=n.astype(np.float64), minlength=len(keys))
            lang = coded.dictionary.take(pa.array((keys >> _GRAM_BITS).astype(np.int64)))
            columns = [lang.cast(pa.string()), pa.array((keys & _GRAM_MASK).astype(np.int64)), pa.array(total.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])
            whole = np.bincount(group.astype(np.int64), weights=n.astype(np.float64), minlength=len(coded.dictionary)).astype(np.int64)
            columns = [coded.dictionary.cast(pa.string()), pa.array(np.full(len(whole), _ALL_GRAMS)), pa.array(whole)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    # The row for all n-grams comes first, as none is more frequent.
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length + 1)
    found: dict[str, list[tuple[int, int]]] = {}
    for row in top.orderBy("lang", "rank").collect():
        found.setdefault(row["lang"], []).append((row["gram"], row["n"]))
    return {
        lang: Profile(np.array([gram for gram, _ in grams], dtype=np.uint64), sum(n for _, n in grams) / whole)
        for lang, ((_, whole), *grams) in found.items()
        if grams
    }


def nearest(texts: pa.Array, profiles: dict[str, Profile], length: int = PROFILE_LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest profile (-1: no letter) and the score of each text."""
    choice, score = np.full(len(texts), -1), np.zeros(len(texts))
    sorters = [(np.argsort(p.grams), p.grams) for p in profiles.values()]
    for row, data, offsets in ta.slices(texts):
        n_texts = len(offsets) - 1
        text, gram, n = gram_counts(data, offsets, np.arange(n_texts))
        if not len(text) or not profiles:
            continue
        order = np.lexsort((gram, -n, text))
        text, gram = text[order].astype(np.int64), gram[order]
        begins = np.searchsorted(text, np.arange(n_texts))
        rank = np.arange(len(text)) - begins[text]
        top = rank < length
        text, gram, rank = text[top], gram[top], rank[top]
        grams_in_text = np.bincount(text, minlength=n_texts)
        distance = np.full((len(sorters), n_texts), np.inf)
        for k, (order, grams) in enumerate(sorters):
            at = order[np.minimum(np.searchsorted(grams, gram, sorter=order), len(grams) - 1)]
            apart = np.where(grams[at] == gram, np.abs(at - rank), length)
            distance[k] = np.bincount(text, weights=apart, minlength=n_texts)
        full = np.flatnonzero(grams_in_text)
        choice[row + full] = distance[:, full].argmin(axis=0)
        score[row + full] = np.maximum(0, 1 - distance[:, full].min(axis=0) / (length * grams_in_text[full]))
    return choice, score


def predict(docs: DataFrame, profiles: dict[str, Profile]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, replacing columns of these names."""
    names = pa.array([*profiles, "und"], pa.string())
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            choice, score = nearest(batch["text"], profiles)
            columns = [names.take(pa.array(choice % len(names))), pa.array(score)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "score"])

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    schema = T.StructType([*docs.schema.fields, *added])
    return docs.mapInArrow(run, schema)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of the id, that profiles never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``, with profiles learned from the rows that are not held out."""
    profiles = learn_profiles(docs.where(~is_held_out()))
    return predict(docs.select("doc_id", is_held_out().alias("held_out"), "text"), profiles).drop("text")
