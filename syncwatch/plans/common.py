"""Shared inputs of the jobs: current snapshots, observations, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncwatch import params
from syncwatch.functions.times import ts_literal
from syncwatch.operators import features as feat
from syncwatch.operators import observations as obs_ops
from syncwatch.operators import rowrules
from syncwatch.session import use_utc
from syncwatch.sources import snapshots as snap
from syncwatch.sources import tables


def prepare(spark: SparkSession) -> None:
    use_utc(spark)


def as_of_col(as_of=None):
    return ts_literal(as_of if as_of is not None else params.AS_OF)


def current(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return snap.current_snapshots(tables.snapshots(spark, root))


def current_rule_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current snapshots with the two newest usable syncs that the rules compare, not the whole history."""
    prepare(spark)
    rows = rowrules.usable_pair(snap.with_run_time(tables.snapshots(spark, root)))
    return snap.pick_current(rows.drop("history"))


def observations(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return obs_ops.observations(obs_ops.current_counts(tables.snapshots(spark, root)))


def features(spark: SparkSession, root: str) -> DataFrame:
    return feat.feature_table(observations(spark, root))


def latest(spark: SparkSession, root: str) -> DataFrame:
    return feat.latest_features(features(spark, root))


def training_rows(spark: SparkSession, root: str, as_of=None, lookback_days: int = params.LOOKBACK_DAYS) -> DataFrame:
    return feat.training_window(features(spark, root), as_of_col(as_of), lookback_days)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) shared by the jobs' reference queries. The snapshot
# views are the input tables registered under their own names.

RUN_TIME_SQL = (
    "CASE WHEN regexp_full_match(ingested_at, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|\\+00:00)') "
    "THEN try_cast(regexp_replace(ingested_at, '(Z|\\+00:00)$', '') AS TIMESTAMP) END"
)

CURRENT_SNAPSHOTS_CTE = f"""
parsed AS (
  SELECT object_key, timezone('UTC', landed_at) AS landed_at, ingested_at, connector, history,
         {RUN_TIME_SQL} AS ingested_ts
  FROM snapshots
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY ingested_ts DESC, landed_at DESC) AS rn
    FROM parsed WHERE ingested_ts IS NOT NULL
  ) WHERE rn = 1
)"""

OBSERVATIONS_CTE = CURRENT_SNAPSHOTS_CTE + """,
obs_all AS (
  SELECT object_key,
         ends_with(object_key, '/' || struct_extract(connector, 'id') || '.json') AS key_ok,
         struct_extract(connector, 'id') AS connector_id,
         struct_extract(connector, 'schema') AS connector_name,
         struct_extract(connector, 'sync_frequency') AS sync_frequency,
         ingested_ts AS sync_time,
         unnest(map_entries(list_filter(history, lambda h: h.status = 'SUCCESSFUL')[1].data)) AS e
  FROM cur
),
obs AS (
  SELECT connector_id, connector_name, e.key AS table_name, sync_frequency, sync_time,
         CAST(coalesce(e.value.rows_updated, e.value.rows_inserted, 0) AS BIGINT) AS rows_updated
  FROM (
    SELECT *, row_number() OVER (PARTITION BY connector_id, e.key, sync_time ORDER BY key_ok DESC NULLS LAST, object_key) AS rn
    FROM obs_all WHERE connector_id IS NOT NULL
  ) WHERE rn = 1
)"""

FEATURES_CTE = OBSERVATIONS_CTE + """,
win AS (
  SELECT *,
    lag(rows_updated, 1) OVER w AS l1, lag(rows_updated, 2) OVER w AS l2, lag(rows_updated, 3) OVER w AS l3,
    avg(rows_updated) OVER w7 AS m7, stddev_samp(rows_updated) OVER w7 AS s7,
    min(rows_updated) OVER w7 AS mn7, max(rows_updated) OVER w7 AS mx7,
    avg(rows_updated) OVER w30 AS m30, stddev_samp(rows_updated) OVER w30 AS s30
  FROM obs
  WINDOW w AS (PARTITION BY connector_id, table_name ORDER BY sync_time),
         w7 AS (PARTITION BY connector_id, table_name ORDER BY sync_time ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         w30 AS (PARTITION BY connector_id, table_name ORDER BY sync_time ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
),
features AS (
  SELECT connector_id, connector_name, table_name, sync_frequency, sync_time, rows_updated,
    coalesce(l1, 0) AS rows_lag1, coalesce(l2, 0) AS rows_lag2, coalesce(l3, 0) AS rows_lag3,
    coalesce(rows_updated - l1, 0) AS rows_delta,
    CASE WHEN l1 > 0 THEN CAST(rows_updated - l1 AS DOUBLE) / l1 * 100 ELSE 0.0 END AS rows_pct_change,
    coalesce(m7, 0.0) AS rolling_mean_7d, coalesce(s7, 0.0) AS rolling_std_7d,
    mn7 AS rolling_min_7d, mx7 AS rolling_max_7d,
    coalesce(m30, 0.0) AS rolling_mean_30d, coalesce(s30, 0.0) AS rolling_std_30d,
    CASE WHEN s30 IS NOT NULL AND s30 > 0 THEN (rows_updated - m30) / s30 ELSE 0.0 END AS z_score,
    CAST(dayofweek(sync_time) + 1 AS INTEGER) AS day_of_week,
    CAST(hour(sync_time) AS INTEGER) AS hour_of_day,
    CASE WHEN dayofweek(sync_time) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
    CAST(weekofyear(sync_time) AS INTEGER) AS week_of_year
  FROM win
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY connector_id, table_name ORDER BY sync_time DESC) AS rn FROM features
  ) WHERE rn = 1
)"""

AS_OF_SQL = "TIMESTAMP '2025-04-01 00:00:00'"


def sync_time_sql(col: str) -> str:
    """Reference parse of a success/failure time: trailing 'Z's removed, bare UTC time."""
    bare = f"regexp_replace({col}, 'Z+$', '')"
    return (
        f"CASE WHEN regexp_full_match({bare}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
        f"THEN try_cast({bare} AS TIMESTAMP) END"
    )


STATUS_CTE = CURRENT_SNAPSHOTS_CTE + f""",
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY struct_extract(connector, 'id')
      ORDER BY ingested_ts DESC, ends_with(object_key, '/' || struct_extract(connector, 'id') || '.json') DESC, object_key) AS rn
    FROM cur WHERE ingested_ts <= {AS_OF_SQL} AND struct_extract(connector, 'id') IS NOT NULL
  ) WHERE rn = 1
),
status AS (
  SELECT struct_extract(connector, 'id') AS connector_id,
         coalesce(struct_extract(connector, 'schema'), struct_extract(connector, 'id')) AS connector_name,
         coalesce(lower(connector.status.sync_state), '') AS sync_state,
         coalesce(lower(connector.status.update_state), '') AS update_state,
         coalesce(connector.paused, false) AS paused,
         connector.sync_frequency AS sync_frequency,
         connector.succeeded_at AS succeeded_at, connector.failed_at AS failed_at,
         ingested_ts AS snapshot_time, connector.group_id AS group_id,
         {sync_time_sql('connector.succeeded_at')} AS success_ts,
         {sync_time_sql('connector.failed_at')} AS failure_ts
  FROM newest
),
stale AS (
  SELECT *,
    CAST(floor((epoch_us({AS_OF_SQL}) - epoch_us(success_ts)) / 60000000) AS BIGINT) AS minutes_since_success,
    CAST(floor((epoch_us({AS_OF_SQL}) - epoch_us(failure_ts)) / 3600000000) AS BIGINT) AS hours_failing,
    (sync_state IN ('error', 'broken', 'incomplete', 'failed') OR update_state IN ('error', 'broken', 'incomplete', 'failed')) AS is_broken,
    CASE WHEN succeeded_at IS NULL OR succeeded_at = '' THEN 'never' ELSE succeeded_at END AS last_success
  FROM status
),
flags AS (
  SELECT *,
    (NOT is_broken AND (paused OR sync_state = 'paused')) AS is_paused,
    (NOT is_broken AND NOT (paused OR sync_state = 'paused') AND sync_state = 'rescheduled') AS is_rescheduled,
    (sync_frequency IS NOT NULL AND sync_frequency <> 0 AND success_ts IS NOT NULL AND NOT paused
     AND sync_state NOT IN ('error', 'broken', 'incomplete', 'failed')
     AND CAST(epoch_us({AS_OF_SQL}) - epoch_us(success_ts) AS DOUBLE) > sync_frequency * 2.0 * 60000000.0) AS is_delayed
  FROM stale
),
usable AS (
  SELECT struct_extract(connector, 'id') AS connector_id,
         coalesce(struct_extract(connector, 'schema'), struct_extract(connector, 'id')) AS connector_name,
         pos, item
  FROM (
    SELECT connector, unnest(list_slice(history, 1, 5)) AS item, generate_subscripts(list_slice(history, 1, 5), 1) - 1 AS pos
    FROM newest
  )
  WHERE lower(item.status) = 'successful' AND item.data IS NOT NULL AND cardinality(item.data) > 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY connector_id ORDER BY pos) AS rank,
         count(*) OVER (PARTITION BY connector_id) AS n_usable
  FROM usable
),
pair AS (
  SELECT c.connector_id, c.connector_name, c.item.data AS cur_data, p.item.data AS prev_data
  FROM ranked c JOIN ranked p ON c.connector_id IS NOT DISTINCT FROM p.connector_id AND c.rank = 1 AND p.rank = 2
),
aligned AS (
  SELECT connector_id, connector_name, table_name,
    CAST(CASE WHEN map_extract_value(prev_data, table_name).rows_updated IS NOT NULL AND map_extract_value(prev_data, table_name).rows_updated <> 0
              THEN map_extract_value(prev_data, table_name).rows_updated
              WHEN map_extract_value(prev_data, table_name).rows_inserted IS NOT NULL AND map_extract_value(prev_data, table_name).rows_inserted <> 0
              THEN map_extract_value(prev_data, table_name).rows_inserted ELSE 0 END AS BIGINT) AS previous_rows,
    CAST(CASE WHEN map_extract_value(cur_data, table_name).rows_updated IS NOT NULL AND map_extract_value(cur_data, table_name).rows_updated <> 0
              THEN map_extract_value(cur_data, table_name).rows_updated
              WHEN map_extract_value(cur_data, table_name).rows_inserted IS NOT NULL AND map_extract_value(cur_data, table_name).rows_inserted <> 0
              THEN map_extract_value(cur_data, table_name).rows_inserted ELSE 0 END AS BIGINT) AS current_rows
  FROM (SELECT *, unnest(list_distinct(list_concat(map_keys(cur_data), map_keys(prev_data)))) AS table_name FROM pair)
),
row_alerts AS (
  SELECT connector_id, connector_name, table_name, 'row_anomaly' AS alert_type,
    CASE WHEN current_rows = 0 AND previous_rows > 0 THEN 'zero'
         WHEN CAST(current_rows - previous_rows AS DOUBLE) / previous_rows * 100 <= -20 THEN 'drop'
         WHEN CAST(current_rows - previous_rows AS DOUBLE) / previous_rows * 100 >= 200 THEN 'spike' END AS issue,
    previous_rows, current_rows,
    CASE WHEN current_rows = 0 AND previous_rows > 0 THEN -100.0
         ELSE CAST(current_rows - previous_rows AS DOUBLE) / previous_rows * 100 END AS pct_change
  FROM aligned WHERE previous_rows <> 0
),
row_alerts_sev AS (
  SELECT connector_id, connector_name, table_name, alert_type, issue,
    CASE WHEN issue = 'zero' THEN 'critical' WHEN issue = 'drop' AND abs(pct_change) >= 50 THEN 'critical' ELSE 'warning' END AS severity,
    previous_rows, current_rows, pct_change
  FROM row_alerts WHERE issue IS NOT NULL
),
health_alerts AS (
  SELECT connector_id, connector_name, 'connector_health' AS alert_type, 'broken' AS issue, 'critical' AS severity FROM flags WHERE is_broken
  UNION ALL SELECT connector_id, connector_name, 'connector_health', 'paused', 'warning' FROM flags WHERE is_paused
  UNION ALL SELECT connector_id, connector_name, 'connector_health', 'rescheduled', 'warning' FROM flags WHERE is_rescheduled
  UNION ALL SELECT connector_id, connector_name, 'connector_health', 'delayed', 'warning' FROM flags WHERE is_delayed
),
pending AS (
  SELECT connector_id, table_name, timezone('UTC', sync_time) AS sync_time, timezone('UTC', scored_at) AS scored_at,
         rows_updated, anomaly_score, forecast_value, forecast_lower, forecast_upper, alert_reasons
  FROM ml_predictions
  WHERE is_anomaly = true AND alerted = false AND timezone('UTC', scored_at) >= {AS_OF_SQL} - INTERVAL 2 HOUR
),
union_all AS (
  SELECT 'health' AS source, connector_id, connector_name, alert_type, issue, severity, CAST(NULL AS VARCHAR) AS table_name,
         CAST(NULL AS TIMESTAMP) AS scored_at, {AS_OF_SQL} AS fired_at FROM health_alerts
  UNION ALL
  SELECT 'row', connector_id, connector_name, alert_type, issue, severity, table_name, CAST(NULL AS TIMESTAMP), {AS_OF_SQL} FROM row_alerts_sev
  UNION ALL
  SELECT 'ml', connector_id, connector_id, 'ml_anomaly', 'ml_anomaly', 'warning', table_name, scored_at, {AS_OF_SQL} FROM pending
),
survivors AS (
  SELECT u.* FROM union_all u
  WHERE NOT EXISTS (
    SELECT 1 FROM alert_log l
    WHERE l.connector_id = u.connector_id AND l.issue = u.issue AND l.alert_type = u.alert_type
      AND timezone('UTC', l.fired_at) >= {AS_OF_SQL} - INTERVAL 60 MINUTE
  )
),
fired AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY connector_id, issue, alert_type
      ORDER BY CASE WHEN severity = 'critical' THEN 0 ELSE 1 END, scored_at DESC NULLS LAST, table_name ASC NULLS FIRST) AS rn
    FROM survivors
  ) WHERE rn = 1
)"""
