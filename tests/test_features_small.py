"""Feature windows and observation rules on small built series."""

from __future__ import annotations

import math

from syncwatch.operators import features as feat
from syncwatch.operators import observations as obs_ops
from syncwatch.sources import snapshots as snap

from .builders import connector, series_rows, snapshot_row, snapshots_df, sync


def _features(spark, rows):
    return feat.feature_table(obs_ops.observations(snap.current_snapshots(snapshots_df(spark, rows)))).orderBy("sync_time").collect()


def test_ten_twenty_sixty(spark):
    got = _features(spark, series_rows("c", "s.t", [10, 20, 60]))
    assert [r["rows_delta"] for r in got] == [0, 10, 40]
    assert [r["rows_pct_change"] for r in got] == [0.0, 100.0, 200.0]
    assert [r["rolling_mean_7d"] for r in got] == [0.0, 10.0, 15.0]
    assert [round(r["rolling_std_7d"], 4) for r in got] == [0.0, 0.0, 7.0711]
    assert [round(r["z_score"], 4) for r in got] == [0.0, 0.0, 6.364]
    assert [r["rolling_min_7d"] for r in got] == [None, 10, 10]
    assert [r["rows_lag1"] for r in got] == [0, 10, 20]


def test_jump_after_flat_history_scores_zero(spark):
    got = _features(spark, series_rows("c", "s.t", [5, 5, 5, 900]))
    assert got[-1]["z_score"] == 0.0


def test_frames_count_rows_not_days(spark):
    counts = list(range(1, 41))
    got = _features(spark, series_rows("c", "s.t", counts))
    last = got[-1]
    assert last["rolling_mean_7d"] == sum(range(33, 40)) / 7
    assert last["rolling_mean_30d"] == sum(range(10, 40)) / 30
    assert last["rolling_max_7d"] == 39


def test_feature_count_prefers_updated_then_inserted(spark):
    row = snapshot_row(connector(cid="c"), [sync({"t": (0, 7), "u": (None, 9), "v": (None, None)})])
    got = {r["table_name"]: r["rows_updated"] for r in obs_ops.observations(snap.current_snapshots(snapshots_df(spark, [row]))).collect()}
    assert got == {"t": 0, "u": 9, "v": 0}


def test_lower_case_success_ignored_by_features(spark):
    row = snapshot_row(connector(cid="c"), [sync({"t": 100}, "successful"), sync({"t": 5})])
    got = obs_ops.observations(snap.current_snapshots(snapshots_df(spark, [row]))).collect()
    assert [r["rows_updated"] for r in got] == [5]


def test_rerun_in_the_same_hour_replaces_the_snapshot(spark):
    first = snapshot_row(connector(cid="c"), [sync({"t": 1})])
    rerun = dict(first)
    rerun["ingested_at"] = first["ingested_at"].replace(".000000", ".500000")
    rerun["history"] = [sync({"t": 2})]
    got = obs_ops.observations(snap.current_snapshots(snapshots_df(spark, [first, rerun, first]))).collect()
    assert [r["rows_updated"] for r in got] == [2]


def test_calendar_fields_are_utc_iso(spark):
    got = _features(spark, series_rows("c", "s.t", [1]))
    r = got[0]
    assert r["day_of_week"] == 2 and r["hour_of_day"] == 23 and r["is_weekend"] == 0 and r["week_of_year"] == 14
    assert not math.isnan(r["z_score"])


def test_day_frames_use_time_not_rows(spark):
    import datetime as _dt

    from .builders import AS_OF

    # one count per day for ten days: a 7-day frame holds the 7 previous days
    rows = series_rows("c", "s.t", list(range(1, 11)), start=AS_OF - _dt.timedelta(days=10))
    rows = [dict(r) for r in rows]
    for i, r in enumerate(rows):
        run = AS_OF - _dt.timedelta(days=10 - i)
        r.update(snapshot_row(connector(cid="c"), [sync({"s.t": i + 1})], run=run))
    obs = obs_ops.observations(snap.current_snapshots(snapshots_df(spark, rows)))
    got = feat.feature_table(obs, frame="days").orderBy("sync_time").collect()
    assert got[-1]["rolling_mean_7d"] == sum(range(3, 10)) / 7
    assert got[-1]["rolling_mean_30d"] == sum(range(1, 10)) / 9
