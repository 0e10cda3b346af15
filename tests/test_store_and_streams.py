"""Feature store and streaming jobs: reruns, incremental hours and restarts."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile

import pandas as pd
import pytest

from syncwatch import schemas
from syncwatch.operators import alerts as alert_ops
from syncwatch.plans import common
from syncwatch.sources import tables
from syncwatch.streaming import alerts as alert_stream

from .oracle import rows_of_spark


def _same(a, b):
    ka = sorted(rows_of_spark(a.select(*schemas.FEATURE_COLUMNS)), key=str)
    kb = sorted(rows_of_spark(b.select(*schemas.FEATURE_COLUMNS)), key=str)
    assert ka == kb


def _chunked_copy(spark, path, n_chunks):
    """Copies the snapshots table into files in landing order, oldest first."""
    out = tempfile.mkdtemp(prefix="run-")
    pdf = tables.snapshots(spark, path).toPandas().sort_values(["landed_at", "object_key"], kind="stable")
    size = max(1, len(pdf) // n_chunks + 1)
    for i in range(n_chunks):
        part = pdf.iloc[i * size : (i + 1) * size]
        if len(part):
            spark.createDataFrame(part, schemas.SNAPSHOTS).coalesce(1).write.parquet(f"{out}/snapshots_{i:03d}.tmp")
            os.rename(f"{out}/snapshots_{i:03d}.tmp", f"{out}/part{i:03d}")
    return out, len(pdf)


def _python_stream_fold(cands: pd.DataFrame) -> set:
    cands = cands.sort_values(["landed_at", "object_key", "ingested_at", "_sev", "table_name"], na_position="first", kind="stable")
    last = {}
    passed = set()
    for r in cands.itertuples(index=False):
        k = (r.connector_id, r.issue, r.alert_type)
        t = pd.Timestamp(r.fired_at)
        if k not in last or t > last[k] + pd.Timedelta(minutes=60):
            last[k] = t
            passed.add((k, t.isoformat(), r.table_name, r.object_key))
    return passed


def test_alert_stream_with_restart_equals_sequential_fold(spark, root):
    path = os.path.join(root, "sf0.001")
    src, _ = _chunked_copy(spark, path, 3)
    run = tempfile.mkdtemp(prefix="run-")
    landing = tempfile.mkdtemp(prefix="run-")
    files = sorted(p for p in os.listdir(src) if p.startswith("part"))
    for i, name in enumerate(files):
        for f in os.listdir(f"{src}/{name}"):
            if f.endswith(".parquet"):
                os.link(f"{src}/{name}/{f}", f"{landing}/snapshots-{name}.parquet")
        alert_stream.start(spark, landing, f"{run}/out", f"{run}/ckpt", max_files=1).awaitTermination()
    got = {
        ((r["connector_id"], r["issue"], r["alert_type"]), pd.Timestamp(r["fired_at"]).isoformat(), r["table_name"], r["object_key"])
        for r in alert_stream.read_passed(spark, f"{run}/out").collect()
    }
    cands = alert_stream.object_candidates(tables.snapshots(spark, path)).toPandas()
    assert got == _python_stream_fold(cands)
    assert spark.read.parquet(f"{run}/out/alert_log").count() == len(got)


def test_backfill_equals_python_fold(spark, root):
    from syncwatch.plans import alert_jobs

    path = os.path.join(root, "sf0.001")
    cands = alert_jobs.backfill_candidates(common.current(spark, path)).toPandas()
    cands["_sev"] = (cands["severity"] != "critical").astype(int)
    cands = cands.sort_values(["run_time", "_sev", "table_name"], na_position="first", kind="stable")
    last, expected = {}, set()
    for r in cands.itertuples(index=False):
        k = (r.connector_id, r.issue, r.alert_type)
        t = pd.Timestamp(r.run_time)
        if k not in last or t > last[k] + pd.Timedelta(minutes=60):
            last[k] = t
            expected.add((k, t.isoformat(), r.severity, r.table_name))
    got = {
        ((r["connector_id"], r["issue"], r["alert_type"]), pd.Timestamp(r["fired_at"]).isoformat(), r["severity"], r["table_name"])
        for r in alert_jobs.alert_backfill(spark, path).collect()
    }
    assert got == expected
