"""The kept newest snapshot per connector equals reading every landed object."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile

import pytest

from syncwatch import params
from syncwatch.functions.times import ts_literal
from syncwatch.plans import health_jobs
from syncwatch.sources import snapshots as snap
from syncwatch.sources import tables
from syncwatch.sources.newest import NewestSnapshots

from .builders import AS_OF, connector, snapshot_row, snapshots_df
from .oracle import rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_kept_rows_equal_the_whole_history(spark, root, folder):
    path = os.path.join(root, folder)
    kept = health_jobs.connector_latest(spark, path)
    current = snap.current_snapshots(tables.all_snapshots(spark, path))
    whole = snap.newest_per_connector(current, ts_literal(params.LATER_AS_OF))
    columns = ["object_key", "ingested_ts", "connector", "history"]
    assert sorted(rows_of_spark(kept.select(*columns)), key=str) == sorted(rows_of_spark(whole.select(*columns)), key=str)


def test_replaced_late_and_future_objects(spark):
    def row(cid, hours_before, minute=2, key=None):
        made = snapshot_row(connector(cid), [], AS_OF - _dt.timedelta(hours=hours_before) + _dt.timedelta(minutes=minute))
        return made | ({"object_key": key["object_key"]} if key else {})

    old, newest = row("a", 30), row("a", 2)
    batches = [
        [old, newest, row("b", 1)],
        [row("c", 2, 30, key=newest)],
        [row("b", 26), row("b", -3)],
        [row("b", 26), row("b", -3)],
    ]
    kept = NewestSnapshots(spark, tempfile.mkdtemp(prefix="run-"))
    at = ts_literal(AS_OF)
    seen = []
    for batch in batches:
        kept.update(snapshots_df(spark, batch), at)
        seen.append({(r["connector"]["id"], r["object_key"]) for r in kept.read(at).collect()})
    b = ("b", row("b", 1)["object_key"])
    assert seen[0] == {("a", newest["object_key"]), b}
    assert seen[1] == seen[2] == seen[3] == {("a", old["object_key"]), ("c", newest["object_key"]), b}
    later = {r["connector"]["id"]: r["object_key"] for r in kept.read(ts_literal(AS_OF + _dt.timedelta(hours=9))).collect()}
    assert later["b"] == row("b", -3)["object_key"]


def test_a_first_history_is_written_once(spark):
    path = tempfile.mkdtemp(prefix="run-")
    rows = [snapshot_row(connector(cid), [], AS_OF - _dt.timedelta(hours=h)) for cid in "ab" for h in (2, 30)]
    kept = NewestSnapshots(spark, path)
    kept.update(snapshots_df(spark, rows), ts_literal(AS_OF))
    assert sorted(os.listdir(path)) == ["newest", "objects"]  # no copy beside them
    assert kept.read(ts_literal(AS_OF)).count() == 2
