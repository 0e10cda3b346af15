"""Snapshot and feature jobs that read the landed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwatch import params
from syncwatch.functions import times
from syncwatch.operators import features as feat
from syncwatch.operators import observations as obs_ops
from syncwatch.plans import common
from syncwatch.sources import snapshots as snap
from syncwatch.sources import tables


def snapshot_scan(spark: SparkSession, root: str, hour: str = "2025/03/31/23") -> DataFrame:
    """Every landed row of one hour, with the parsed run time."""
    common.prepare(spark)
    return snap.scan_hour(tables.snapshots(spark, root), hour)


def snapshot_current(spark: SparkSession, root: str) -> DataFrame:
    """The current snapshot per object key."""
    common.prepare(spark)
    return snap.current_summary(tables.snapshots(spark, root))


def partition_keys(spark: SparkSession, root: str) -> DataFrame:
    """Hour path, raw key and feature partition of each current snapshot."""
    cur = common.current(spark, root)
    ts = F.col("ingested_ts")
    return cur.select(
        "object_key",
        F.col("connector.id").alias("connector_id"),
        times.hour_path(ts).alias("hour_path"),
        times.raw_key(ts, F.col("connector.id")).alias("raw_key"),
        times.feature_partition(ts).alias("dt"),
    )


def sync_events(spark: SparkSession, root: str) -> DataFrame:
    return obs_ops.sync_events(common.current(spark, root)).drop("data")


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return obs_ops.table_row_counts(obs_ops.sync_events(common.current(spark, root)))


def observations(spark: SparkSession, root: str) -> DataFrame:
    return common.observations(spark, root)


def row_lags(spark: SparkSession, root: str) -> DataFrame:
    return feat.row_lags(common.observations(spark, root))


def row_change(spark: SparkSession, root: str) -> DataFrame:
    return feat.row_change(common.observations(spark, root))


def rolling_short(spark: SparkSession, root: str) -> DataFrame:
    return feat.rolling_short(common.observations(spark, root))


def rolling_long(spark: SparkSession, root: str) -> DataFrame:
    return feat.rolling_long(common.observations(spark, root))


def z_score(spark: SparkSession, root: str) -> DataFrame:
    return feat.z_score(common.observations(spark, root))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.calendar_features(common.observations(spark, root))


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    return common.features(spark, root)


def latest_features(spark: SparkSession, root: str) -> DataFrame:
    return common.latest(spark, root)


def furthest_from_history(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return feat.furthest_from_history(common.latest(spark, root), k)


def training_window(spark: SparkSession, root: str, as_of=None, lookback_days: int = params.LOOKBACK_DAYS) -> DataFrame:
    return common.training_rows(spark, root, as_of, lookback_days)


def feature_vectors(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return feat.feature_vectors(common.training_rows(spark, root, as_of))


def series_inventory(spark: SparkSession, root: str) -> DataFrame:
    return feat.series_inventory(common.observations(spark, root))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) for the deterministic jobs above.

SNAPSHOT_CURRENT_SQL = f"""WITH {common.CURRENT_SNAPSHOTS_CTE}
SELECT object_key, struct_extract(connector, 'id') AS connector_id, ingested_ts, landed_at,
       CAST(coalesce(len(history), 0) AS INTEGER) AS history_len
FROM cur"""

PARTITION_KEYS_SQL = f"""WITH {common.CURRENT_SNAPSHOTS_CTE}
SELECT object_key, struct_extract(connector, 'id') AS connector_id,
       strftime(ingested_ts, '%Y/%m/%d/%H') AS hour_path,
       'raw/' || strftime(ingested_ts, '%Y/%m/%d/%H') || '/' || struct_extract(connector, 'id') || '.json' AS raw_key,
       strftime(ingested_ts, '%Y-%m-%d-%H') AS dt
FROM cur"""

SNAPSHOT_SCAN_SQL = f"""SELECT object_key, timezone('UTC', landed_at) AS landed_at, ingested_at,
       {common.RUN_TIME_SQL} AS ingested_ts, connector, history
FROM snapshots WHERE starts_with(object_key, 'raw/2025/03/31/23/')"""

SYNC_EVENTS_SQL = f"""WITH {common.CURRENT_SNAPSHOTS_CTE},
items AS (
  SELECT object_key, connector, ingested_ts, unnest(history) AS item, generate_subscripts(history, 1) - 1 AS pos FROM cur
)
SELECT object_key, CAST(pos AS INTEGER) AS history_pos, struct_extract(connector, 'id') AS connector_id,
       struct_extract(connector, 'schema') AS connector_name, struct_extract(connector, 'sync_frequency') AS sync_frequency,
       ingested_ts AS sync_time, CAST(coalesce(cardinality(item.data), 0) AS INTEGER) AS n_tables
FROM items WHERE item.status = 'SUCCESSFUL'"""

TABLE_ROW_COUNTS_SQL = f"""WITH {common.CURRENT_SNAPSHOTS_CTE},
items AS (
  SELECT object_key, connector, ingested_ts, unnest(history) AS item, generate_subscripts(history, 1) - 1 AS pos FROM cur
),
ok AS (SELECT * FROM items WHERE item.status = 'SUCCESSFUL'),
entries AS (
  SELECT object_key, pos, connector, ingested_ts,
         unnest(CASE WHEN item.data IS NULL OR cardinality(item.data) = 0 THEN [NULL] ELSE map_entries(item.data) END) AS e
  FROM ok
)
SELECT object_key, CAST(pos AS INTEGER) AS history_pos, struct_extract(connector, 'id') AS connector_id,
       ingested_ts AS sync_time, e.key AS table_name,
       CAST(coalesce(e.value.rows_updated, e.value.rows_inserted, 0) AS BIGINT) AS rows_updated
FROM entries"""

OBSERVATIONS_SQL = f"WITH {common.OBSERVATIONS_CTE}\nSELECT * FROM obs"

FEATURE_TABLE_SQL = f"WITH {common.FEATURES_CTE}\nSELECT * FROM features"

ROW_LAGS_SQL = f"""WITH {common.FEATURES_CTE}
SELECT connector_id, table_name, sync_time, rows_updated, l1 AS rows_lag1, l2 AS rows_lag2, l3 AS rows_lag3 FROM win"""

ROW_CHANGE_SQL = f"""WITH {common.FEATURES_CTE}
SELECT connector_id, table_name, sync_time, rows_delta, rows_pct_change FROM features"""

ROLLING_SHORT_SQL = f"""WITH {common.FEATURES_CTE}
SELECT connector_id, table_name, sync_time, m7 AS rolling_mean_7d, s7 AS rolling_std_7d,
       mn7 AS rolling_min_7d, mx7 AS rolling_max_7d FROM win"""

ROLLING_LONG_SQL = f"""WITH {common.FEATURES_CTE}
SELECT connector_id, table_name, sync_time, m30 AS rolling_mean_30d, s30 AS rolling_std_30d FROM win"""

Z_SCORE_SQL = f"""WITH {common.FEATURES_CTE}
SELECT connector_id, table_name, sync_time, z_score FROM features"""

CALENDAR_FEATURES_SQL = f"""WITH {common.FEATURES_CTE}
SELECT connector_id, table_name, sync_time, day_of_week, hour_of_day, is_weekend, week_of_year FROM features"""

MODEL_INPUT_SQL_COLUMNS = (
    "connector_id, connector_name, table_name, sync_time, rows_updated, rows_pct_change, z_score, "
    "rolling_mean_7d, rolling_std_7d, rolling_mean_30d, rolling_std_30d, rows_lag1, rows_lag2, rows_lag3, "
    "day_of_week, hour_of_day, is_weekend"
)

LATEST_FEATURES_SQL = f"WITH {common.FEATURES_CTE}\nSELECT {MODEL_INPUT_SQL_COLUMNS} FROM latest"

FURTHEST_FROM_HISTORY_SQL = f"""WITH {common.FEATURES_CTE}
SELECT CAST(row_number() OVER (ORDER BY round(abs(z_score), 9) DESC, connector_id, table_name) AS INTEGER) AS rank,
       connector_id, table_name, sync_time, rows_updated, rolling_mean_30d, z_score
FROM latest ORDER BY round(abs(z_score), 9) DESC, connector_id, table_name LIMIT 20"""

TRAINING_WINDOW_SQL = f"""WITH {common.FEATURES_CTE}
SELECT {MODEL_INPUT_SQL_COLUMNS} FROM features WHERE sync_time >= TIMESTAMP '2025-04-01 00:00:00' - INTERVAL 90 DAY"""

FEATURE_VECTORS_SQL = f"""WITH {common.FEATURES_CTE}
SELECT connector_id, table_name, sync_time,
       [CAST(rows_updated AS DOUBLE), rows_pct_change, z_score, rolling_mean_7d, rolling_std_7d, rolling_mean_30d,
        rolling_std_30d, CAST(rows_lag1 AS DOUBLE), CAST(rows_lag2 AS DOUBLE), CAST(rows_lag3 AS DOUBLE),
        CAST(day_of_week AS DOUBLE), CAST(hour_of_day AS DOUBLE), CAST(is_weekend AS DOUBLE)] AS features
FROM features WHERE sync_time >= TIMESTAMP '2025-04-01 00:00:00' - INTERVAL 90 DAY"""

SERIES_INVENTORY_SQL = f"""WITH {common.OBSERVATIONS_CTE},
s AS (
  SELECT connector_id, table_name, min(sync_time) AS first_seen, max(sync_time) AS last_seen, count(*) AS n_obs,
         arg_max(rows_updated, sync_time) AS last_rows
  FROM obs GROUP BY connector_id, table_name
)
SELECT connector_id, table_name, first_seen, last_seen, n_obs, last_rows,
       last_seen < max(last_seen) OVER (PARTITION BY connector_id) AS stale, n_obs >= 30 AS trainable
FROM s"""
