"""Token ids, packing, token totals and source mixing."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from syncwatch.llm import packing, source_mix, tokens
from syncwatch.llm.token_rollup import TokenRollup

from .builders import corpus, documents


def test_ids_equal_the_tokenizers_library():
    path = tokens.default_vocabulary()
    reference = Tokenizer.from_file(path)
    texts = [r[1] or "" for r in corpus()] + ["a <|endoftext|> b", " \n\n x　 y", "it's I'LL 12three \x00 日本"]
    assert all(tokens.token_ids(t, path).tolist() == reference.encode(t, add_special_tokens=False).ids for t in texts)


def test_very_long_white_space(spark):
    path = tokens.default_vocabulary()
    reference = Tokenizer.from_file(path)
    for text in (" " * 1_000_000, "a" + "\n" * 500_000 + " b", "c \t" + "\u2003" * 100_000 + "d"):
        expected = reference.encode(text, add_special_tokens=False).ids
        assert tokens.token_ids(text, path).tolist() == expected
        pieces = packing.pack(documents(spark, [(1, text, None, None, 0)]), path)
        assert pieces.agg(F.sum("length")).first()[0] == len(expected) + 1


def test_tokenizer_versions_stand_side_by_side(spark):
    path, folder = tokens.default_vocabulary(), tempfile.mkdtemp(prefix="run-")
    rows = corpus(n=12)
    docs = documents(spark, rows).withColumn("deleted", F.lit(False))
    first, second = (TokenRollup(spark, folder, version, path) for version in ("v1", "v/2"))
    assert first.commit(docs, "a") and second.commit(docs, "a") and not second.commit(docs, "a")
    second.commit(docs.withColumn("deleted", F.lit(True)).limit(2), "b")
    found = {r["tokenizer"]: r["n"] for r in first.totals().groupBy("tokenizer").agg(F.sum("n_docs").alias("n")).collect()}
    assert found == {"v1": len(rows), "v/2": len(rows) - 2}
    assert TokenRollup(spark, tempfile.mkdtemp(prefix="run-"), "v1", path).totals().count() == 0


@pytest.mark.parametrize("length", [16, 1024])
def test_packing_holds_each_id_once(spark, length):
    path, rows = tokens.default_vocabulary(), corpus()
    pieces = packing.pack(documents(spark, rows).coalesce(2), path, length).collect()
    for doc_id, text, *_ in rows:
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*tokens.token_ids(text or "", path).tolist(), 0]
        assert [p["start"] for p in own] == np.cumsum([0, *[p["length"] for p in own]])[:-1].tolist()
    fills = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert p["offset"] == fills.get(p["sequence_id"], 0)
        fills[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(fills.values()) <= length and sum(f < length for f in fills.values()) <= 2


def test_token_totals_follow_changes(spark):
    path = tokens.default_vocabulary()
    rollup = TokenRollup(spark, tempfile.mkdtemp(prefix="run-"), "v1", path)
    rows = corpus(n=30)
    docs = documents(spark, rows).withColumn("deleted", F.lit(False))
    assert rollup.commit(docs, "1") and not rollup.commit(docs, "1")
    changed = [(rows[10][0], "a new text", "en", "moved", 0)]
    rollup.commit(documents(spark, changed).withColumn("deleted", F.lit(False)), "2")
    gone = documents(spark, [rows[12], (10_000, None, None, None, 0)]).withColumn("deleted", F.lit(True))
    rollup.commit(gone, "3")
    expected = {}
    for doc_id, text, lang, source, _ in [*(r for k, r in enumerate(rows) if k not in (10, 12)), *changed]:
        docs_, n = expected.get((source, lang), (0, 0))
        expected[source, lang] = docs_ + 1, n + len(tokens.token_ids(text or "", path))
    assert {(r["source"], r["lang"]): (r["n_docs"], r["n_tokens"]) for r in rollup.totals().collect()} == expected


def test_token_totals_count_rows_without_an_id(spark):
    path = tokens.default_vocabulary()
    rollup = TokenRollup(spark, tempfile.mkdtemp(prefix="run-"), "v1", path)
    rows = [(None, "some text", "en", "a", 0), (None, "some text", "en", "a", 0), (1, "other", "en", "a", 0)]
    rollup.commit(documents(spark, rows).withColumn("deleted", F.lit(False)), "1")
    rollup.commit(documents(spark, rows[1:]).withColumn("deleted", F.lit(True)), "2")
    n = len(tokens.token_ids("some text", path))
    assert [(r["n_docs"], r["n_tokens"]) for r in rollup.totals().collect()] == [(2, 2 * n)]


def _targets(sizes: dict) -> dict:
    """Share by weight, cap at twice the size, share the excess again."""
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [5, 2, 1] * len(sizes)))
    fixed, left = {}, 1.5 * sum(sizes.values())
    while True:
        free = {s: w for s, w in weights.items() if s not in fixed}
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = [s for s in share if share[s] > 2 * sizes[s]]
        if not over:
            return fixed | share
        for s in over:
            fixed[s] = 2.0 * sizes[s]
            left -= fixed[s]


def test_targets_equal_repeated_sharing(spark):
    for sizes in ({"a": 100, "b": 100, "c": 100, None: 50}, {"a": 1, "b": 5, "c": 900, "d": 3}, {"z": 7}):
        df = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
        found = {r["source"]: r["target"] for r in source_mix.targets(df).collect()}
        assert found == pytest.approx(_targets(sizes))


def test_mix_comes_near_its_targets(spark):
    rows = [(k, "w " * (5 + k % 40), None, [None, "a", "b", "b"][k % 4], 0) for k in range(2000)]
    docs = documents(spark, rows).withColumn("copies", F.lit("own"))
    plan = source_mix.plan_mix(docs)
    for r in plan.groupBy("target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert r["taken"] == pytest.approx(r["target"], rel=0.01)
    mixed = source_mix.mix(docs)
    assert mixed.columns == docs.columns and mixed.where("copies <> 'own'").count() == 0
    assert mixed.count() == plan.agg(F.sum("copies")).first()[0]
    assert source_mix.mix(documents(spark, [])).count() == 0
