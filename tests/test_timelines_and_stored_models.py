"""Landing gaps, outages, alert log rows, stored models across training runs, and the backtest."""

from __future__ import annotations

import datetime as _dt
import glob
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from syncwatch.functions.times import ts_literal
from syncwatch.operators import timelines
from syncwatch.plans import alert_jobs
from syncwatch.sources import snapshots as snap
from syncwatch.sources import tables

from .builders import AS_OF, connector, snapshot_row, snapshots_df
from .oracle import  rows_of_spark


def _at(hours_before: int) -> _dt.datetime:
    return AS_OF - _dt.timedelta(hours=hours_before) + _dt.timedelta(minutes=2)


def test_gap_tells_lost_runs_from_a_silent_connector(spark):
    rows = [snapshot_row(connector("a"), [], _at(h)) for h in (9, 5, 1)]
    rows += [snapshot_row(connector("b"), [], _at(h)) for h in (7, 5)]
    gaps = timelines.landing_gaps(snap.current_summary(snapshots_df(spark, rows)), ts_literal(AS_OF))
    got = {(r["connector_id"], r["n_hours"], r["n_run_hours"], r["still_open"]) for r in gaps.collect()}
    assert got == {("a", 3, 2, False), ("a", 3, 3, False), ("b", 1, 1, False), ("b", 4, 3, True)}


def test_outage_ends_with_the_next_healthy_snapshot(spark):
    states = {8: "syncing", 7: "ERROR", 4: "failed", 3: "syncing", 1: "broken"}
    rows = [snapshot_row(connector("a", sync_state=s), [], _at(h)) for h, s in states.items()]
    found = timelines.outages(timelines.connector_states(snapshots_df(spark, rows)), ts_literal(AS_OF))
    got = {(r["n_snapshots"], r["recovered_at"] is None, r["down_minutes"]) for r in found.collect()}
    assert got == {(2, False, 240), (1, True, 58)}


def test_newest_snapshot_prefers_the_key_that_names_the_connector(spark):
    own = snapshot_row(connector("m"), [], _at(1))
    rows = [dict(own, object_key=own["object_key"].replace("/m.json", f"/{k}.json")) for k in ("z", "m", "a")]
    rows.append(snapshot_row(connector("x", id=None), [], _at(1)))
    newest = snap.newest_per_connector(snap.current_snapshots(snapshots_df(spark, rows)), ts_literal(AS_OF)).collect()
    assert [r["object_key"] for r in newest] == [own["object_key"]]


def test_appended_alerts_have_new_ids_and_their_facts(spark, root):
    path = os.path.join(root, "sf0.001")
    rows = alert_jobs.alert_log_append(spark, path).collect()
    logged = {r["id"] for r in tables.alert_log(spark, path).select("id").collect()}
    ids = [r["id"] for r in rows]
    assert len(rows) == alert_jobs.suppress_in_batch(spark, path).count() > 0
    assert len(set(ids)) == len(ids) and not logged & set(ids) and min(ids) > 0
    facts = {"connector_health": set(), "row_anomaly": {"table", "previous", "current", "pct_change"}}
    for r in rows:
        details = set(json.loads(r["details"]))
        assert details == facts.get(r["alert_type"], details)
        assert r["alert_type"] != "ml_anomaly" or {"forecast_value", "anomaly_score", "alert_reasons"} <= details


def test_appending_a_run_again_adds_nothing(spark, root):
    from syncwatch.sources import stores

    base = tables.alert_log(spark, os.path.join(root, "sf0.001"))
    log = stores.AppendLog(spark, base, tempfile.mkdtemp(prefix="run-") + "/log")
    batch = stores.materialize(spark, base.dropDuplicates(["connector_id", "fired_at"]).limit(5), tempfile.mkdtemp(prefix="run-"))
    for _ in range(2):
        log.append(batch, unless=["connector_id", "fired_at"])
    assert log.read().count() == base.count() + 5
