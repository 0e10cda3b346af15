"""Suppression, digest, counters and upsert on small built inputs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from syncwatch import schemas
from syncwatch.functions.times import ts_literal
from syncwatch.operators import alerts

from .builders import AS_OF

T0 = _dt.datetime(2025, 3, 31, 10, 0)


def _cands(spark, rows):
    cols = ["source", "connector_id", "connector_name", "alert_type", "issue", "severity", "table_name", "scored_at", "fired_at", "reason"]
    schema = "source string, connector_id string, connector_name string, alert_type string, issue string, severity string, table_name string, scored_at timestamp, fired_at timestamp, reason string"
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def _log(spark, rows):
    return spark.createDataFrame(
        [(r["id"], r["connector_id"], None, r["alert_type"], r["issue"], "warning", "r", "{}", r["fired_at"], r["fired_at"]) for r in rows],
        schemas.ALERT_LOG,
    )


def _row(cid="c1", issue="drop", atype="row_anomaly", sev="warning", table=None, source="row", scored=None):
    return {"source": source, "connector_id": cid, "connector_name": cid, "alert_type": atype, "issue": issue,
            "severity": sev, "table_name": table, "scored_at": scored, "fired_at": AS_OF.replace(tzinfo=None), "reason": "x"}


def test_logged_exactly_one_window_ago_is_suppressed(spark):
    log = _log(spark, [
        {"id": 1, "connector_id": "c1", "issue": "drop", "alert_type": "row_anomaly", "fired_at": (AS_OF - _dt.timedelta(minutes=60)).replace(tzinfo=None)},
        {"id": 2, "connector_id": "c2", "issue": "drop", "alert_type": "row_anomaly", "fired_at": (AS_OF - _dt.timedelta(minutes=61)).replace(tzinfo=None)},
    ])
    kept = alerts.suppress_logged(_cands(spark, [_row("c1"), _row("c2")]), log, ts_literal(AS_OF)).collect()
    assert [r["connector_id"] for r in kept] == ["c2"]


def test_one_alert_per_key_in_a_run_critical_first(spark):
    c = _cands(spark, [_row(table="b", sev="warning"), _row(table="a", sev="warning"), _row(table="z", sev="critical")])
    got = alerts.suppress_in_batch(c).collect()
    assert len(got) == 1 and got[0]["table_name"] == "z"
    digest = alerts.alert_digest(c).collect()[0]
    assert digest["row_alerts"] == 3 and digest["status"] == "red"


def test_ml_alerts_never_make_the_digest_red(spark):
    c = _cands(spark, [_row(source="ml", atype="ml_anomaly", issue="ml_anomaly", sev="critical")])
    assert alerts.alert_digest(c).collect()[0]["status"] == "amber"


def test_replay_passes_at_zero_and_eighty(spark):
    minutes = [0, 40, 60, 80, 120, 130]
    log = _log(spark, [
        {"id": i, "connector_id": "c", "issue": "drop", "alert_type": "row_anomaly", "fired_at": T0 + _dt.timedelta(minutes=m)}
        for i, m in enumerate(minutes)
    ] + [{"id": 99, "connector_id": "c", "issue": "drop", "alert_type": "row_anomaly", "fired_at": T0}])
    got = {r["id"]: r["passed"] for r in alerts.suppress_replay(log).collect()}
    assert [got[i] for i in range(6)] == [True, False, False, True, False, False]
    assert got[99] is False


def test_dispatch_counts_include_suppressed(spark):
    c = _cands(spark, [_row(table="a"), _row(table="b"), _row(cid="c2", issue="broken", atype="connector_health", sev="critical", source="health")])
    fired = alerts.suppress_in_batch(c)
    got = {(r["outcome"], r["severity"], r["alert_type"]): r["n"] for r in alerts.dispatch_counts(c, fired).collect()}
    assert got == {("fired", "warning", "row_anomaly"): 1, ("suppressed", "warning", "row_anomaly"): 1, ("fired", "critical", "connector_health"): 1}


def _pred(spark, rows):
    return spark.createDataFrame(rows, schemas.ML_PREDICTIONS)


def test_replay_matches_sequential_fold_on_random_log(spark):
    import random

    rng = random.Random(7)
    rows, i = [], 0
    for key in ["hot", "a", "b"]:
        t = T0
        n = 600 if key == "hot" else 40
        for _ in range(n):
            # made-up fire times: bursts, repeats at the same time, and quiet gaps
            t = t + _dt.timedelta(minutes=rng.choice([0, 0, 5, 30, 59, 60, 61, 90, 200]))
            rows.append({"id": i, "connector_id": key, "issue": "drop", "alert_type": "row_anomaly", "fired_at": t})
            i += 1
    rng.shuffle(rows)
    log = _log(spark, rows).select("id", "connector_id", "issue", "alert_type", "fired_at")
    got = {r["id"]: r["passed"] for r in alerts.suppress_replay(_log(spark, rows)).collect()}
    split = alerts.replay_passes(log, alerts.KEY, "fired_at", [F.col("id")], 60, hot_key_rows=100)
    assert {r["id"]: r["passed"] for r in split.collect()} == got
    expected, last = {}, {}
    for r in sorted(rows, key=lambda r: (r["connector_id"], r["fired_at"], r["id"])):
        k = r["connector_id"]
        ok = k not in last or r["fired_at"] > last[k] + _dt.timedelta(minutes=60)
        expected[r["id"]] = ok
        if ok:
            last[k] = r["fired_at"]
    assert got == expected


def test_long_sessions_by_pointer_doubling_equal_the_fold(spark):
    import random

    rng = random.Random(11)
    rows, i = [], 0
    for key in ["hot", "a"]:
        t = T0
        for _ in range(300 if key == "hot" else 30):
            # made-up fire times that keep one key alerting without a quiet hour
            t = t + _dt.timedelta(minutes=rng.choice([0, 10, 20, 40, 59, 60]))
            rows.append({"id": i, "connector_id": key, "issue": "drop", "alert_type": "row_anomaly", "fired_at": t})
            i += 1
    log = _log(spark, rows).select("id", "connector_id", "issue", "alert_type", "fired_at")
    folded = alerts.replay_passes(log, alerts.KEY, "fired_at", [F.col("id")], 60, hot_key_rows=0)
    doubled = alerts.replay_passes(log, alerts.KEY, "fired_at", [F.col("id")], 60, long_session=0, hot_key_rows=0)
    a = {r["id"]: r["passed"] for r in folded.collect()}
    b = {r["id"]: r["passed"] for r in doubled.collect()}
    assert a == b and any(a.values())
