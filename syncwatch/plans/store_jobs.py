"""Feature store jobs: the full build, the hourly incremental run and the compaction of closed days."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwatch import params
from syncwatch.functions.times import ts_literal
from syncwatch.operators import observations as obs_ops
from syncwatch.plans import common
from syncwatch.session import fresh_dir
from syncwatch.sources import snapshots as snap
from syncwatch.sources import tables
from syncwatch.sources.featurestore import FeatureStore

DEFAULT_HOUR = "2025-03-31T23:00:00Z"


def build(spark: SparkSession, snapshots: DataFrame, store: FeatureStore) -> DataFrame:
    """Brings the store up to date with every landed snapshot and returns its feature rows.

    An empty store is filled from scratch. In one that holds data only the partitions are
    written whose rows change. Reports the rows of each partition next to them.
    """
    common.prepare(spark)
    store.merge(obs_ops.current_counts(snapshots))
    store.partition_counts().write.mode("overwrite").parquet(f"{store.path}/reports/build")
    return store.features()


def feature_build(spark: SparkSession, root: str) -> DataFrame:
    """The feature store built from the whole snapshots table."""
    store = FeatureStore(spark, fresh_dir(spark, "feature_store"))
    return build(spark, tables.snapshots(spark, root), store)


def _hour(value) -> _dt.datetime:
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc).replace(minute=0, second=0, microsecond=0)


def add_hour(spark: SparkSession, snapshots: DataFrame, store: FeatureStore, hour) -> DataFrame:
    """Adds one landed hour to the store and returns its feature rows.

    Reads only the hour's objects (key prefix) plus each series' stored tail as window
    context. Rerunning an hour changes nothing, unless newer objects landed in it.
    """
    common.prepare(spark)
    h = _hour(hour)
    store.merge(obs_ops.current_counts(snap.scan_hour(snapshots, h.strftime("%Y/%m/%d/%H")).drop("ingested_ts")))
    part = h.strftime("%Y-%m-%d-%H")
    return store.features(part, part)


def seed_before(spark: SparkSession, snapshots: DataFrame, store: FeatureStore, hour) -> None:
    """Fills an empty store with everything before ``hour``."""
    store.merge(obs_ops.current_counts(snapshots).filter(F.col("ingested_ts") < ts_literal(_hour(hour))))


def feature_incremental(spark: SparkSession, root: str, hour=DEFAULT_HOUR) -> DataFrame:
    """Seeds a store with everything before ``hour``, then adds the hour incrementally."""
    common.prepare(spark)
    store = FeatureStore(spark, fresh_dir(spark, "feature_store"))
    snaps = tables.snapshots(spark, root)
    seed_before(spark, snaps, store, hour)
    return add_hour(spark, snaps, store, hour)


def feature_store_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Compacts the closed days, before and after late objects change some of them; one row per closed day."""
    common.prepare(spark)
    store = FeatureStore(spark, fresh_dir(spark, "feature_store"))
    for name, as_of in (("snapshots", params.AS_OF), ("snapshots_later", params.LATER_AS_OF)):
        store.merge(obs_ops.current_counts(tables.read_table(spark, root, name)))
        store.compact(as_of)
    return store.days(params.LATER_AS_OF)
