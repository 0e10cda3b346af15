"""The corpus jobs and the pipeline's stages over a folder of small tables, against plain Python."""

from __future__ import annotations

import hashlib
import re
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from syncwatch.llm import jobs, tokens

from .builders import corpus, documents


@pytest.fixture(scope="module")
def folder(spark) -> str:
    path = tempfile.mkdtemp(prefix="run-")
    documents(spark, corpus()).withColumn("extra", F.lit(1)).write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], k % 2, int(k == 9)) for k, r in enumerate(corpus())]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_packed_documents(spark, folder):
    path = tokens.default_vocabulary()
    ids = {r[0]: [*tokens.token_ids(r[1] or "", path).tolist(), 0] for r in corpus()}
    found = jobs.packed_documents(spark, folder).collect()
    for p in found:
        piece = np.array(ids[p["doc_id"]][p["start"] : p["start"] + p["length"]], "<u4").tobytes()
        assert p["ids_crc32"] == zlib.crc32(piece) and p["doc_tokens"] == len(ids[p["doc_id"]])
    assert sum(p["length"] for p in found) == sum(map(len, ids.values()))


def test_repeated_strings(spark, folder):
    first, expected = {}, set()
    for doc_id, text in sorted((r[0], r[1] or "") for r in corpus()):
        data, gone = text.encode(), np.zeros(len(text.encode()) + 1, dtype=bool)
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], doc_id) < doc_id:
                gone[at : at + 50] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        n_spans = int((gone[1:] < gone[:-1]).sum())
        expected.add((doc_id, len(data), int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest()))
    assert {tuple(r) for r in jobs.repeated_strings(spark, folder).collect()} == expected


def test_mixed_sources_and_quality(spark, folder):
    sizes = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in corpus()}
    mixed = jobs.mixed_sources(spark, folder).collect()
    assert {r["doc_id"]: r["size"] for r in mixed} == sizes
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in mixed)
    scored = jobs.passage_quality(spark, folder).collect()
    assert {r["doc_id"]: r["held_out"] for r in scored} == {k: zlib.crc32(str(k).encode()) % 3 == 1 for k in sizes}
    assert all(r["predicted"] == (r["score"] >= 0.5) for r in scored)
