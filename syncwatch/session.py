"""Session settings and the shared working store.

Jobs that write tables (feature store, alert log appends, outboxes, models,
stream checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session; a local
session without it gets a fresh folder of its own, a cluster session must
provide it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "syncwatch.store.dir"


def build_session(master: str = "local[*]", app: str = "syncwatch", partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """All calendar fields and partition names are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set locally when missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="syncwatch-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def store_root(spark: SparkSession) -> str:
    """Root folder of the working store: ``syncwatch.store.dir`` or the checkpoint folder."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/syncwatch-store"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job under the store root."""
    return f"{store_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table in a data folder."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"
