"""Declared schemas. No job infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

TABLE_STATS = T.StructType(
    [
        T.StructField("rows_updated", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
    ]
)

SYNC_ITEM = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("data", T.MapType(T.StringType(), TABLE_STATS)),
    ]
)

HISTORY = T.ArrayType(SYNC_ITEM)

CONNECTOR_STATUS = T.StructType(
    [
        T.StructField("sync_state", T.StringType()),
        T.StructField("update_state", T.StringType()),
    ]
)

CONNECTOR = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("group_id", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("paused", T.BooleanType()),
        T.StructField("succeeded_at", T.StringType()),
        T.StructField("failed_at", T.StringType()),
        T.StructField("sync_frequency", T.IntegerType()),
        T.StructField("status", CONNECTOR_STATUS),
    ]
)

# A landed object as stored by the landing job.
SNAPSHOT_OBJECT = T.StructType(
    [
        T.StructField("ingested_at", T.StringType()),
        T.StructField("connector", CONNECTOR),
        T.StructField("history", HISTORY),
    ]
)

# A landed object together with its storage metadata.
SNAPSHOTS = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("ingested_at", T.StringType()),
        T.StructField("connector", CONNECTOR),
        T.StructField("history", HISTORY),
    ]
)

CONNECTOR_PAGES = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("group_filter", T.StringType()),
        T.StructField("cursor", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

HISTORY_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("connector_id", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

ALERT_LOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("connector_id", T.StringType()),
        T.StructField("connector_name", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("issue", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("fired_at", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

ML_PREDICTIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("connector_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("sync_time", T.TimestampType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("rows_updated", T.LongType()),
        T.StructField("anomaly_score", T.DoubleType()),
        T.StructField("is_anomaly", T.BooleanType()),
        T.StructField("forecast_value", T.DoubleType()),
        T.StructField("forecast_lower", T.DoubleType()),
        T.StructField("forecast_upper", T.DoubleType()),
        T.StructField("alert_reasons", T.StringType()),
        T.StructField("alerted", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

CONNECTOR_METADATA = T.StructType(
    [
        T.StructField("connector_id", T.StringType()),
        T.StructField("connector_name", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("sync_frequency", T.IntegerType()),
        T.StructField("paused", T.BooleanType()),
        T.StructField("last_seen_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

CONNECTOR_GROUPS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

TABLES = {
    "snapshots": SNAPSHOTS,
    "snapshots_later": SNAPSHOTS,
    "connector_pages": CONNECTOR_PAGES,
    "history_responses": HISTORY_RESPONSES,
    "alert_log": ALERT_LOG,
    "ml_predictions": ML_PREDICTIONS,
    "connector_metadata": CONNECTOR_METADATA,
    "connector_groups": CONNECTOR_GROUPS,
}

OBSERVATION_COLUMNS = (
    "connector_id",
    "connector_name",
    "table_name",
    "sync_frequency",
    "sync_time",
    "rows_updated",
)

FEATURE_COLUMNS = (
    "connector_id",
    "connector_name",
    "table_name",
    "sync_frequency",
    "sync_time",
    "rows_updated",
    "rows_lag1",
    "rows_lag2",
    "rows_lag3",
    "rows_delta",
    "rows_pct_change",
    "rolling_mean_7d",
    "rolling_std_7d",
    "rolling_min_7d",
    "rolling_max_7d",
    "rolling_mean_30d",
    "rolling_std_30d",
    "z_score",
    "day_of_week",
    "hour_of_day",
    "is_weekend",
    "week_of_year",
)

# The seventeen columns that training and scoring read.
MODEL_INPUT_COLUMNS = (
    "connector_id",
    "connector_name",
    "table_name",
    "sync_time",
    "rows_updated",
    "rows_pct_change",
    "z_score",
    "rolling_mean_7d",
    "rolling_std_7d",
    "rolling_mean_30d",
    "rolling_std_30d",
    "rows_lag1",
    "rows_lag2",
    "rows_lag3",
    "day_of_week",
    "hour_of_day",
    "is_weekend",
)

ALERT_COLUMNS = (
    "source",
    "connector_id",
    "connector_name",
    "alert_type",
    "issue",
    "severity",
    "table_name",
    "scored_at",
    "fired_at",
)
