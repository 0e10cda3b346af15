"""Snapshot, observation and feature jobs equal their DuckDB reference queries."""

from __future__ import annotations

import os

import pytest

from syncwatch.plans import feature_jobs as fj

from .oracle import assert_same, duck

CASES = [
    ("snapshot_current", fj.snapshot_current, fj.SNAPSHOT_CURRENT_SQL),
    ("partition_keys", fj.partition_keys, fj.PARTITION_KEYS_SQL),
    ("sync_events", fj.sync_events, fj.SYNC_EVENTS_SQL),
    ("table_row_counts", fj.table_row_counts, fj.TABLE_ROW_COUNTS_SQL),
    ("observations", fj.observations, fj.OBSERVATIONS_SQL),
    ("row_lags", fj.row_lags, fj.ROW_LAGS_SQL),
    ("row_change", fj.row_change, fj.ROW_CHANGE_SQL),
    ("rolling_short", fj.rolling_short, fj.ROLLING_SHORT_SQL),
    ("rolling_long", fj.rolling_long, fj.ROLLING_LONG_SQL),
    ("z_score", fj.z_score, fj.Z_SCORE_SQL),
    ("calendar_features", fj.calendar_features, fj.CALENDAR_FEATURES_SQL),
    ("feature_table", fj.feature_table, fj.FEATURE_TABLE_SQL),
    ("latest_features", fj.latest_features, fj.LATEST_FEATURES_SQL),
    ("training_window", fj.training_window, fj.TRAINING_WINDOW_SQL),
    ("feature_vectors", fj.feature_vectors, fj.FEATURE_VECTORS_SQL),
    ("series_inventory", fj.series_inventory, fj.SERIES_INVENTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference(spark, root, folder, name, job, sql):
    path = os.path.join(root, folder)
    assert_same(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_furthest_from_history_ranked(spark, root, folder):
    path = os.path.join(root, folder)
    assert_same(fj.furthest_from_history(spark, path), duck(path), fj.FURTHEST_FROM_HISTORY_SQL, ordered=False)
