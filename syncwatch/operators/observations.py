"""From current snapshots to per-table row-count observations.

A series is (connector_id, table_name); table names compare exactly as stored.
Everything here is a narrow projection of the snapshot rows: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncwatch.sources import snapshots as snap

SUCCESS = "SUCCESSFUL"


def _map_size(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull(), F.lit(0)).otherwise(F.size(col)).cast("int")


def sync_events(current: DataFrame) -> DataFrame:
    """One row per history item whose status is exactly 'SUCCESSFUL', with its 0-based position."""
    return (
        current.select(
            "object_key",
            F.col("connector.id").alias("connector_id"),
            F.col("connector.schema").alias("connector_name"),
            F.col("connector.sync_frequency").alias("sync_frequency"),
            F.col("ingested_ts").alias("sync_time"),
            F.posexplode("history").alias("history_pos", "item"),
        )
        .filter(F.col("item.status") == SUCCESS)
        .select(
            "object_key",
            F.col("history_pos").cast("int").alias("history_pos"),
            "connector_id",
            "connector_name",
            "sync_frequency",
            "sync_time",
            _map_size("item.data").alias("n_tables"),
            F.col("item.data").alias("data"),
        )
    )


def table_row_counts(events: DataFrame) -> DataFrame:
    """One row per table of each successful sync; an empty sync gives one row with a null table.

    The count is the first non-null of rows_updated, rows_inserted, 0.
    """
    exploded = events.select(
        "object_key",
        "history_pos",
        "connector_id",
        "sync_time",
        F.explode_outer("data").alias("table_name", "stats"),
    )
    return exploded.select(
        "object_key",
        "history_pos",
        "connector_id",
        "sync_time",
        "table_name",
        F.coalesce(F.col("stats.rows_updated"), F.col("stats.rows_inserted"), F.lit(0)).cast("long").alias("rows_updated"),
    )


SERIES = ("connector_id", "table_name")


def newest_counts(rows: DataFrame) -> DataFrame:
    """Replaces each snapshot's history by ``counts``: table name to rows of its newest successful sync."""
    newest_ok = F.get(F.filter("history", lambda h: h["status"] == SUCCESS), 0)
    count = lambda _, stats: F.coalesce(stats["rows_updated"], stats["rows_inserted"], F.lit(0)).cast("long")
    connector = F.struct(*[F.col("connector")[c].alias(c) for c in ("id", "schema", "sync_frequency")])
    return rows.select(
        "object_key",
        "landed_at",
        "ingested_ts",
        connector.alias("connector"),
        F.transform_values(newest_ok["data"], count).alias("counts"),
    )


def current_counts(snapshots: DataFrame) -> DataFrame:
    """The current snapshots' newest row counts; only these counts travel, not the history."""
    return snap.pick_current(newest_counts(snap.with_run_time(snapshots)))


def observations(current: DataFrame) -> DataFrame:
    """One row count per series and snapshot time, from each snapshot's newest successful sync.

    A snapshot without a connector id gives none. A snapshot copied under another connector's key repeats (series, time); the copy
    whose key names the connector is kept, then the smallest key. The repeat check
    runs in a window partitioned by series, the same partitioning the feature
    windows use, so it costs no shuffle of its own.
    """
    if "counts" not in current.columns:
        current = newest_counts(current)
    current = current.filter(F.col("connector.id").isNotNull())
    rows = current.select(
        "object_key",
        snap.names_connector().alias("_key_ok"),
        F.col("connector.id").alias("connector_id"),
        F.col("connector.schema").alias("connector_name"),
        F.col("connector.sync_frequency").alias("sync_frequency"),
        F.col("ingested_ts").alias("sync_time"),
        F.explode("counts").alias("table_name", "rows_updated"),
    )
    w = Window.partitionBy(*SERIES).orderBy(
        F.col("sync_time"), F.col("_key_ok").desc_nulls_last(), F.col("object_key")
    )
    return (
        rows.withColumn("_prev", F.lag("sync_time").over(w))
        .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("sync_time")))
        .select(
            "connector_id",
            "connector_name",
            "table_name",
            "sync_frequency",
            "sync_time",
            "rows_updated",
        )
    )
