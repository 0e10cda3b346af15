"""Landed connector snapshots: hourly scans, current-object resolution, validation.

A snapshot is one landed JSON object ``{ingested_at, connector, history}`` per
connector and landing run, stored under ``raw/YYYY/MM/DD/HH/<connector id>.json``.
A rerun within the hour lands a second object under the same key with a later
``ingested_at``; the *current* snapshot of a key is the latest of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncwatch.functions.times import hour_path, parse_run_time


def with_run_time(snapshots: DataFrame) -> DataFrame:
    """Adds ``ingested_ts``: the parsed run time, null when malformed."""
    return snapshots.withColumn("ingested_ts", parse_run_time("ingested_at"))


def scan_hour(snapshots: DataFrame, hour: str) -> DataFrame:
    """Every landed row of one hour ('YYYY/MM/DD/HH'), repeats included.

    The key-prefix filter reaches the Parquet scan, so other hours are skipped
    by row-group statistics (and by directory pruning on a store laid out by hour).
    """
    prefix = f"raw/{hour.strip('/')}/"
    scanned = snapshots.filter(F.col("object_key").startswith(prefix))
    return with_run_time(scanned).select(
        "object_key", "landed_at", "ingested_at", "ingested_ts", "connector", "history"
    )


def pick_current(rows: DataFrame) -> DataFrame:
    """Keeps the current row per object key of rows carrying ``ingested_ts`` and ``landed_at``.

    Rows without a parsable run time are dropped. Per key the row with the latest
    run time wins, then the latest landing; exact repeats collapse. One shuffle by
    key; the window keeps only the top row per key (planned as a group limit on
    both sides of the shuffle). Project before calling it to keep the shuffle narrow.
    """
    w = Window.partitionBy("object_key").orderBy(F.col("ingested_ts").desc(), F.col("landed_at").desc())
    return (
        rows.filter(F.col("ingested_ts").isNotNull())
        .withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") == 1)
        .drop("_pick")
    )


def current_snapshots(snapshots: DataFrame) -> DataFrame:
    """The current snapshot of each object key, with ``ingested_ts``."""
    return pick_current(with_run_time(snapshots))


def current_summary(snapshots: DataFrame) -> DataFrame:
    """One row per current object: key, connector, run time, landing time, history length.

    The history length is taken before the shuffle, so the nested history never moves.
    """
    narrow = with_run_time(snapshots).select(
        "object_key",
        F.col("connector.id").alias("connector_id"),
        "ingested_ts",
        "landed_at",
        F.when(F.col("history").isNull(), F.lit(0)).otherwise(F.size("history")).cast("int").alias("history_len"),
    )
    return pick_current(narrow)


def names_connector() -> Column:
    """Whether an object's key names the connector it holds (copies land under other connectors' keys)."""
    return F.col("object_key").endswith(F.concat(F.lit("/"), F.col("connector.id"), F.lit(".json")))


def newest_per_connector(current: DataFrame, as_of) -> DataFrame:
    """Each connector's newest current snapshot with a run time at or before ``as_of``.

    Of several with one run time, the object whose key names the connector wins, then
    the smallest key. Snapshots without a connector id belong to nobody and are left out.
    """
    w = Window.partitionBy(F.col("connector.id")).orderBy(
        F.col("ingested_ts").desc(), names_connector().desc(), F.col("object_key")
    )
    return (
        current.filter((F.col("ingested_ts") <= as_of) & F.col("connector.id").isNotNull())
        .withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") == 1)
        .drop("_pick")
    )


def quarantine_reason(df: DataFrame) -> DataFrame:
    """Adds ``reason``: the first failed check, or null for a usable row.

    Checks, in order: run time present and parsable; connector and its id present;
    object key equal to the one the run time and id imply; history present.
    """
    ts = parse_run_time("ingested_at")
    cid = F.col("connector.id")
    expected_key = F.concat(F.lit("raw/"), hour_path(ts), F.lit("/"), cid, F.lit(".json"))
    reason = (
        F.when(ts.isNull(), F.lit("no_time"))
        .when(F.col("connector").isNull() | cid.isNull() | (cid == ""), F.lit("no_connector"))
        .when(~F.col("object_key").eqNullSafe(expected_key), F.lit("key_mismatch"))
        .when(F.col("history").isNull(), F.lit("no_history"))
    )
    return df.withColumn("reason", reason)


def quarantined(snapshots: DataFrame) -> DataFrame:
    """Rows no later job can use, one per failing input row, with the reason."""
    return quarantine_reason(snapshots).filter(F.col("reason").isNotNull()).select("object_key", "landed_at", "reason")


def valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Rows that pass every check, in the input schema."""
    return quarantine_reason(snapshots).filter(F.col("reason").isNull()).drop("reason")
