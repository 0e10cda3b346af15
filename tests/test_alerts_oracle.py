"""Health, row-volume and alert jobs equal their DuckDB reference queries."""

from __future__ import annotations

import os

import pytest

from syncwatch.plans import alert_jobs as aj
from syncwatch.plans import health_jobs as hj

from .oracle import assert_same, duck

CASES = [
    ("connector_status", hj.connector_status, hj.CONNECTOR_STATUS_SQL),
    ("connector_staleness", hj.connector_staleness, hj.CONNECTOR_STALENESS_SQL),
    ("health_broken", hj.health_broken, hj.HEALTH_BROKEN_SQL),
    ("health_paused", hj.health_paused, hj.HEALTH_PAUSED_SQL),
    ("health_rescheduled", hj.health_rescheduled, hj.HEALTH_RESCHEDULED_SQL),
    ("health_delayed", hj.health_delayed, hj.HEALTH_DELAYED_SQL),
    ("group_health_summary", hj.group_health_summary, hj.GROUP_HEALTH_SUMMARY_SQL),
    ("last_two_syncs", hj.last_two_syncs, hj.LAST_TWO_SYNCS_SQL),
    ("sync_pair_align", hj.sync_pair_align, hj.SYNC_PAIR_ALIGN_SQL),
    ("rows_zero", hj.rows_zero, hj.ROWS_ZERO_SQL),
    ("rows_drop", hj.rows_drop, hj.ROWS_DROP_SQL),
    ("rows_spike", hj.rows_spike, hj.ROWS_SPIKE_SQL),
    ("ml_alerts", aj.ml_alerts, aj.ML_ALERTS_SQL),
    ("alert_union", aj.alert_union, aj.ALERT_UNION_SQL),
    ("suppress_logged", aj.suppress_logged, aj.SUPPRESS_LOGGED_SQL),
    ("suppress_in_batch", aj.suppress_in_batch, aj.SUPPRESS_IN_BATCH_SQL),
    ("alert_digest", aj.alert_digest, aj.ALERT_DIGEST_SQL),
    ("health_gauges", aj.health_gauges, aj.HEALTH_GAUGES_SQL),
    ("dispatch_counts", aj.dispatch_counts, aj.DISPATCH_COUNTS_SQL),
    ("alert_log_rollup", aj.alert_log_rollup, aj.ALERT_LOG_ROLLUP_SQL),
    ("suppress_replay", aj.suppress_replay, aj.SUPPRESS_REPLAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference(spark, root, folder, name, job, sql):
    path = os.path.join(root, folder)
    assert_same(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pending_ml_alerts_newest_first(spark, root, folder):
    path = os.path.join(root, folder)
    assert_same(aj.pending_ml_alerts(spark, path), duck(path), aj.PENDING_ML_ALERTS_SQL, ordered=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alert_run_rows(spark, root, folder):
    path = os.path.join(root, folder)
    got = aj.alert_run(spark, path).drop("reason")
    assert_same(got, duck(path), aj.ALERT_RUN_SQL)
