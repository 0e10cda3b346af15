"""Physical plan shape: shuffles and Python operators of the main jobs."""

from __future__ import annotations

import os
import re

from syncwatch.plans import alert_jobs, feature_jobs, health_jobs


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


PYTHON_NODES = ("ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "BatchEvalPython")


def test_feature_table_has_two_shuffles_and_no_python(spark, root):
    plan = _plan(feature_jobs.feature_table(spark, os.path.join(root, "sf0.001")))
    assert _exchanges(plan) == 2
    assert not any(p in plan for p in PYTHON_NODES)
    assert "WindowGroupLimit" in plan


def test_rules_scan_snapshots_once(spark, root):
    plan = _plan(alert_jobs.alert_union(spark, os.path.join(root, "sf0.001")))
    assert plan.count("FileScan parquet") == 2  # snapshots and predictions
    assert not any(p in plan for p in PYTHON_NODES)


def test_health_rules_prune_history(spark, root):
    plan = _plan(health_jobs.health_broken(spark, os.path.join(root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "history" not in scan


def test_hour_scan_pushes_the_key_prefix(spark, root):
    plan = _plan(feature_jobs.snapshot_scan(spark, os.path.join(root, "sf0.001")))
    assert "StringStartsWith(object_key,raw/2025/03/31/23/)" in plan
