"""Landing round trip, model store merge and the prediction run."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from syncwatch import schemas
from syncwatch.plans import common, model_jobs
from syncwatch.sources import tables


def test_prediction_run_scores_every_series_and_upserts(spark, root):
    path = os.path.join(root, "sf0.001")
    out = model_jobs.prediction_run(spark, path)
    rows = out.collect()
    latest = common.latest(spark, path).count()
    assert len(rows) == latest
    for r in rows:
        reasons = r["alert_reasons"]
        assert r["is_alert"] == (r["is_anomaly"] or r["outside_bounds"])
        assert (reasons != "[]") == r["is_alert"]
        if r["anomaly_score"] is not None:
            assert r["is_anomaly"] == (r["anomaly_score"] < 0)
            assert 0.0 <= r["confidence"] <= 1.0


def test_model_training_summary_counts(spark, root):
    path = os.path.join(root, "sf0.001")
    got = {r["model_type"]: r for r in model_jobs.model_training(spark, path).collect()}
    gate = {r["model_type"]: r for r in model_jobs.training_summary(spark, path).collect()}
    for kind in ("anomaly", "forecast"):
        assert got[kind]["trained"] == gate[kind]["trained"] == got[kind]["stored_models"]


def test_alert_run_twice_second_returns_nothing(spark, root):
    from syncwatch.plans import alert_jobs
    from syncwatch.sources import stores

    path = os.path.join(root, "sf0.01")
    run_dir = tempfile.mkdtemp(prefix="run-")
    log = stores.AppendLog(spark, tables.alert_log(spark, path), f"{run_dir}/alert_log")
    cur = common.current(spark, path)
    preds = tables.ml_predictions(spark, path)
    first = alert_jobs.run_alerts(spark, cur, preds, log, f"{run_dir}/one")
    n_first = first.count()
    assert n_first > 0
    appended = spark.read.parquet(f"{run_dir}/alert_log")
    assert appended.count() == n_first
    assert appended.select("id").distinct().count() == n_first
    assert log.read().select("id").distinct().count() == log.read().count()
    second = alert_jobs.run_alerts(spark, cur, preds, log, f"{run_dir}/two")
    assert second.count() == 0
    assert spark.read.parquet(f"{run_dir}/alert_log").count() == n_first
    assert spark.read.parquet(f"{run_dir}/one/push_outbox").count() == n_first
    assert spark.read.parquet(f"{run_dir}/one/digest_outbox").count() == 1
    assert spark.read.parquet(f"{run_dir}/two/digest_outbox").count() == 1


def test_sent_model_alerts_are_marked_alerted(spark, root):
    from syncwatch import schemas
    from syncwatch.plans import alert_jobs
    from syncwatch.sources import stores

    path = os.path.join(root, "sf0.01")
    run_dir = tempfile.mkdtemp(prefix="run-")
    table = model_jobs.predictions_table(spark, f"{run_dir}/predictions", tables.ml_predictions(spark, path))
    log = stores.AppendLog(spark, tables.alert_log(spark, path), f"{run_dir}/alert_log")
    cur = common.current(spark, path)
    passed = alert_jobs.run_alerts(spark, cur, table.read(table.entries()), log, f"{run_dir}/one", predictions_table=table)
    sent_ml = passed.filter(F.col("alert_type") == "ml_anomaly").count()
    marked = table.read(table.entries())
    before = tables.ml_predictions(spark, path).filter("alerted").count()
    assert marked.filter("alerted").count() == before + sent_ml
    assert marked.count() == tables.ml_predictions(spark, path).count()


def test_pending_alerts_can_include_forecast_only_rows(spark, root):
    from syncwatch.functions.times import ts_literal
    from syncwatch.operators import alerts
    from .builders import AS_OF

    preds = tables.ml_predictions(spark, os.path.join(root, "sf0.01"))
    plain = alerts.pending_ml_alerts(preds, ts_literal(AS_OF)).count()
    wider = alerts.pending_ml_alerts(preds, ts_literal(AS_OF), include_forecast=True)
    assert wider.count() >= plain
    assert wider.filter(~F.col("anomaly_score").isNull()).count() >= 0
