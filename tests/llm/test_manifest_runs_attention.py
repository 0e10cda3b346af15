"""Merkle manifests, periodic runs of words and attention over passages, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from syncwatch.llm import merkle, passage_attention, word_runs

from .builders import corpus, documents


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    return _sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_sha(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0]


ODD = [(5, "again", "en", "s", 5)] * 3 + [(None, "no id", "en", None, None), (None, None, None, None, None), (-4, "", "", "", 0)]


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    """Small blocks put several levels of block roots above the rows."""
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    rows = corpus() + ODD
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        groups.setdefault(row[2], []).append(_leaf(row))
    subroots = {lang: _root(leaves) for lang, leaves in groups.items()}
    root = _root([subroots[lang] for lang in sorted(groups, key=lambda g: (g is not None, g or ""))])
    docs = documents(spark, rows).withColumns({"path": F.lit("own"), "position": F.lit(1)})
    found = merkle.manifest(docs, carry=("position",))
    checked = merkle.verify(found, "leaf").collect()
    assert sorted(r["leaf"] for r in checked) == sorted(map(_leaf, rows))
    assert all(r["root"] == root and r["subroot"] == subroots[r["lang"]] and r["verified"] and r["position"] == 1 for r in checked)
    changed = merkle.verify(found.withColumn("now", F.sha2("leaf", 256)), "now")
    assert changed.where("verified").count() == 0


def test_manifest_of_one_row_and_of_none(spark):
    only = merkle.manifest(documents(spark, ODD[:1])).first()
    assert only["path"] == [] and only["leaf"] == only["subroot"] == only["root"] == _leaf(ODD[0])
    assert merkle.manifest(documents(spark, [])).count() == 0


def _plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run by its definition: stretches of words that equal those a period later."""
    found: dict = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for at in range(len(words) - period + 1):
            if at < len(words) - period and words[at] == words[at + period]:
                start = at if start is None else start
            elif start is not None:
                if at + period - start >= max(12, 2 * period):
                    found.setdefault((start, at + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _periodic(rng: random.Random) -> str:
    words: list[str] = []
    while len(words) < 250:
        cycle = [rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 5, 6, 7, 14, 15, 31]))]
        words += (cycle * 40)[: rng.randint(1, 90)] + [rng.choice("abcdefgh")]
    return " ".join(words)


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(4)
    texts = [r[1] for r in corpus()] + [_periodic(rng) for _ in range(40)]
    texts += ["a " * 30_000, "a b\n" * 6, "a " * 11, "a " * 12, "Same line here\n" * 300]
    rows = [(k, text, None, None, 0) for k, text in enumerate(texts)] + [(None, "a " * 12, None, None, 0)]
    docs = documents(spark, rows).withColumn("runs", F.lit("own"))
    found = word_runs.collapse(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "") if r["doc_id"] is not None else ["a"] * 12
        runs = [(0, len(words), 1)] if len(words) > 20_000 and len(set(words)) == 1 else None if len(words) > 5000 else _plain_runs(words)
        if runs is None:
            continue
        assert [tuple(run) for run in r["runs"]] == sorted(runs, key=lambda run: (run[0], run[2]))
        again = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert r["collapsed"] == " ".join(word for k, word in enumerate(words) if k not in again)


def test_summary_of_runs(spark):
    rows = [(1, "x " * 13 + "y z " * 7 + "end", None, None, 0), (2, None, None, None, 0)]
    found = {r["doc_id"]: r for r in word_runs.summary(word_runs.collapse(documents(spark, rows))).collect()}
    assert tuple(found[1])[1:6] == (2, 13, 14, 2, 7000)
    assert found[1]["runs_sha256"] == _sha("0,13,1\n13,14,2\n") and found[1]["collapsed_sha256"] == _sha("x y z end")
    assert tuple(found[2])[1:] == (0, None, None, None, None, _sha(), _sha())
    assert word_runs.collapse(documents(spark, [])).count() == 0


def test_sums_of_squared_differences_name_every_occurrence():
    rng = np.random.default_rng(3)
    ids = np.concatenate([rng.integers(1, 4, 400), np.zeros(40, np.int64)]).astype(np.uint64)
    for size in (2, 4, 8):
        starts = np.arange(0, 400 - size, size)
        found = set(zip(*(a.tolist() for a in word_runs.occurrences(ids, starts, size, 1, 4 * size - 2))))
        assert found == {
            (s, d) for s in starts.tolist() for d in range(1, 4 * size - 1) if (ids[s : s + size] == ids[s + d : s + d + size]).all()
        }


def test_passages_cover_every_text():
    import pyarrow as pa

    from syncwatch.llm import textarrays

    texts = [r[1] for r in corpus()]
    for _, data, offsets in textarrays.slices(pa.array(texts, pa.string()), 1 << 30):
        cuts, first = passage_attention.passages(data, offsets)
        assert (np.diff(cuts) >= 0).all() and (cuts[first] == offsets).all()
        counts = [len((text or "").split()) for text in texts]
        assert np.diff(first).tolist() == [max(1, -(-n // max(64, -(-n // 64)))) for n in counts]


def test_gradients_equal_differences():
    rng = np.random.default_rng(5)
    fields = [rng.normal(size=getattr(passage_attention.UNDECIDED, f).shape) / 8 for f in passage_attention.Model.__dataclass_fields__]
    x, at, y = rng.random((9, passage_attention.FEATURES)), np.array([0, 1, 5, 9]), np.array([1.0, 0.0, 1.0])

    def loss() -> float:
        p, _ = passage_attention.Model(*fields).score(x, at)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for field, gradient in zip(fields, passage_attention.Model(*fields).gradients(x, at, y)):
        for place in [tuple(rng.integers(0, n) for n in field.shape) for _ in range(5)]:
            before = field[place]
            field[place] = before + 1e-5
            above = loss()
            field[place] = before - 1e-5
            slope = (above - loss()) / 2e-5
            field[place] = before
            assert gradient[place] == pytest.approx(slope, rel=1e-3, abs=1e-8)


def test_quality_of_documents_that_were_not_learned_from(spark):
    """Made-up junk stands in one passage of the bad half; the second hundred is scored unseen."""
    rng = random.Random(2)
    calm = "a calm walk by the sea in late summer with friends and some bread".split()
    rows = []
    for k in range(200):
        words = [rng.choice(calm) for _ in range(300)]
        if k % 2:
            words[100:140] = ["BUY!!", "$$$", "NOW"] * 13
        rows.append((k, " ".join(words), None, None, 0))
    rows += [(300, None, None, None, 0), (301, "", None, None, 0), (301, "", None, None, 0), (None, "a b", None, None, 0)]
    docs = documents(spark, rows).withColumn("score", F.lit("own"))
    labels = spark.createDataFrame([(k, (k + 1) % 2) for k in range(100)] + [(150, None)], "doc_id long, quality int")
    scored = passage_attention.score(docs, passage_attention.train(docs, labels)).collect()
    assert len(scored) == len(rows) and all(0 <= r["score"] <= 1 for r in scored)
    unseen = {r["doc_id"]: r for r in scored if r["doc_id"] is not None and 100 <= r["doc_id"] < 200}
    assert all((r["score"] > 0.5) == (k % 2 == 0) for k, r in unseen.items())
    assert all(r["strongest_passage"] in (1, 2) for k, r in unseen.items() if k % 2)
    assert len({r["score"] for r in scored if r["doc_id"] in (300, 301)}) == 1
    one_kind = passage_attention.train(docs, labels.where("quality = 1"))
    assert {r["score"] for r in passage_attention.score(docs, one_kind).collect()} == {0.5}
    assert passage_attention.score(documents(spark, []), one_kind).count() == 0
