"""Awkward landings: tables stored as folders, odd keys, emptied hours, replaced objects, odd responses.

All rows and responses are made up for the tests.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import tempfile

import pytest

from syncwatch.operators import features as feat
from syncwatch.operators import observations as obs_ops
from syncwatch.plans import alert_jobs, feature_jobs, health_jobs
from syncwatch.streaming import alerts as alert_stream

from .builders import AS_OF, snapshots_df


def _at(hours_before: float) -> _dt.datetime:
    return AS_OF - _dt.timedelta(hours=hours_before)


def _rows(df) -> list:
    return sorted(map(repr, df.select("connector_id", "table_name", "sync_time", "rows_updated", "rows_lag1").collect()))


def _batch_features(spark, rows):
    return feat.feature_table(obs_ops.observations(obs_ops.current_counts(snapshots_df(spark, rows))))


@pytest.mark.parametrize("job", [feature_jobs.feature_table, health_jobs.rows_zero, alert_jobs.alert_union])
def test_no_shuffle_carries_the_history(spark, root, job):
    df = job(spark, os.path.join(root, "sf0.001"))
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    moved = [block for block in plan.split("\n\n") if ") Exchange" in block.split("\n")[0]]
    assert moved and not any("history" in block for block in moved)


def _response(spark, body, endpoint="schemas"):
    row = ("r1", "wren", endpoint, _dt.datetime(2025, 3, 31, 12), 200, body)
    return spark.createDataFrame(
        [row], "request_id string, connector_id string, endpoint string, requested_at timestamp, http_status int, body string"
    )
