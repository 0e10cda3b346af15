"""Landing, training-input and prediction jobs equal their DuckDB reference queries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from syncwatch.plans import model_jobs as mj

from .oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_prediction_upsert_matches_reference(spark, root, folder):
    path = os.path.join(root, folder)
    got = mj.prediction_upsert(spark, path)
    ids = got.select("id").collect()
    assert len({r["id"] for r in ids}) == len(ids)
    new_ids = got.filter(F.col("created_at") == F.lit("2025-04-01 00:00:00").cast("timestamp"))
    masked = got.withColumn("id", F.when(F.col("id").isin([r["id"] for r in new_ids.select("id").collect()]), F.lit(None).cast("long")).otherwise(F.col("id")))
    assert_same(masked, duck(path), mj.PREDICTION_UPSERT_SQL)
