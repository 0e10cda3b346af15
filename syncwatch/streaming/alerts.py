"""Rule alerts raised and suppressed continuously as snapshot objects arrive.

Every landed object is evaluated alone at its own run time. Suppression keeps,
per (connector_id, issue, alert_type), the fired time of the last passed alert
as streaming state (``applyInPandasWithState``); an alert passes when the key has
none or it fired more than the window after it. A late object is therefore
suppressed. The state is one timestamp per key, so it grows with the number of
connectors, not with the data; it is not expired because a late object must
still meet it.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from syncwatch import params, schemas
from syncwatch.functions import text
from syncwatch.operators import rules
from syncwatch.session import fresh_dir, table_path, use_utc
from syncwatch.sources import snapshots as snap
from syncwatch.sources import stores
from syncwatch.streaming.features import snapshot_stream

CARRY = ["object_key", "landed_at", "ingested_at", "ingested_ts"]
KEY = ["connector_id", "issue", "alert_type"]

CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("connector_id", T.StringType()),
        T.StructField("issue", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("connector_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("fired_at", T.TimestampType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("ingested_at", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("_sev", T.IntegerType()),
    ]
)
PASSED_SCHEMA = T.StructType([f for f in CANDIDATE_SCHEMA.fields if f.name != "_sev"])
STATE_SCHEMA = T.StructType([T.StructField("last_passed", T.LongType())])


def object_candidates(rows: DataFrame) -> DataFrame:
    """The seven rule alerts of each landed object, evaluated at its own run time."""
    t = F.col("ingested_ts")
    usable = snap.with_run_time(rows).filter(F.col("ingested_ts").isNotNull())
    u = rules.rule_candidates(usable, t, extra=CARRY)
    return u.select(
        "connector_id",
        "issue",
        "alert_type",
        "connector_name",
        "severity",
        "table_name",
        F.col("ingested_ts").alias("fired_at"),
        "object_key",
        "landed_at",
        "ingested_at",
        F.when(F.col("source") == "health", text.health_reason()).otherwise(text.row_reason()).alias("reason"),
        F.when(F.col("source") == "health", text.health_details()).otherwise(text.row_details()).alias("details"),
        F.when(F.col("severity") == "critical", F.lit(0)).otherwise(F.lit(1)).alias("_sev"),
    )


def _suppress(window_minutes: int):
    window = pd.Timedelta(minutes=int(window_minutes))

    def fold(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(pdfs), ignore_index=True)
        pdf = pdf.sort_values(
            ["landed_at", "object_key", "ingested_at", "_sev", "table_name"], na_position="first", kind="stable"
        )
        last = None
        if state.exists:
            last = pd.Timestamp(int(state.get[0]), unit="us", tz="UTC")
        fired = pd.to_datetime(pdf["fired_at"], utc=True)
        keep = []
        for t in fired:
            ok = last is None or t > last + window
            keep.append(ok)
            if ok:
                last = t
        if last is not None:
            state.update(((last - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1),))
        yield pdf[keep]

    return fold


def passed_alerts(candidates: DataFrame, window_minutes: int = params.SUPPRESS_MINUTES) -> DataFrame:
    return candidates.groupBy(*KEY).applyInPandasWithState(
        _suppress(window_minutes), CANDIDATE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def _write_batch(out: str, df: DataFrame, batch_id: int) -> None:
    """Writes the batch once; the log rows derive from what was written."""
    passed = f"{out}/passed/batch={batch_id}"
    df.drop("_sev").write.mode("overwrite").parquet(passed)
    # Positive, with room above for logs that number their rows on from the greatest id.
    log_id = F.xxhash64("connector_id", "issue", "alert_type", "fired_at", "object_key").bitwiseAND(F.lit((1 << 62) - 1))
    log_rows = df.sparkSession.read.schema(PASSED_SCHEMA).parquet(passed).select(
        log_id.alias("id"),
        "connector_id",
        "connector_name",
        "alert_type",
        "issue",
        "severity",
        "reason",
        "details",
        "fired_at",
        F.col("fired_at").alias("created_at"),
    )
    log_rows.write.mode("overwrite").parquet(f"{out}/alert_log/batch={batch_id}")


def follow(landed: DataFrame, out: str, checkpoint: str):
    """Raises and suppresses the alerts of a stream of snapshots; processes what is available and stops."""
    use_utc(landed.sparkSession)
    return (
        passed_alerts(object_candidates(landed))
        .writeStream.outputMode("append")
        .foreachBatch(lambda df, bid: _write_batch(out, df, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start(spark: SparkSession, folder: str, out: str, checkpoint: str, file_glob: str = "*.parquet", max_files: int | None = None):
    """Follows the Parquet files of a snapshots table."""
    return follow(snapshot_stream(spark, folder, file_glob, max_files), out, checkpoint)


PASSED_COLUMNS = ("fired_at", "connector_id", "alert_type", "issue", "severity", "table_name", "object_key")


def read_passed(spark: SparkSession, out: str) -> DataFrame:
    return stores.read_or_empty(spark, f"{out}/passed", PASSED_SCHEMA).select(*PASSED_COLUMNS)


def alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Consumes the snapshots table as a stream; returns every passed alert."""
    run = fresh_dir(spark, "alert_stream")
    q = start(spark, table_path(root, "snapshots"), f"{run}/out", f"{run}/checkpoint")
    q.awaitTermination()
    return read_passed(spark, f"{run}/out")
