"""Health and row-volume rule jobs over each connector's newest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwatch import params
from syncwatch.operators import health, rowrules, timelines
from syncwatch.plans import common
from syncwatch.session import fresh_dir
from syncwatch.sources import snapshots as snap
from syncwatch.sources import tables
from syncwatch.sources.newest import NewestSnapshots


def newest(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each connector's newest current snapshot at or before ``as_of``."""
    return snap.newest_per_connector(common.current_rule_rows(spark, root), common.as_of_col(as_of))


def stale_status(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    a = common.as_of_col(as_of)
    return health.with_staleness(health.connector_status(newest(spark, root, as_of)), a)


def connector_status(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return health.connector_status(newest(spark, root, as_of)).drop("group_id")


def connector_staleness(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return stale_status(spark, root, as_of).select(
        "connector_id", "success_ts", "failure_ts", "minutes_since_success", "hours_failing"
    )


def health_broken(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return health.health_broken(stale_status(spark, root, as_of))


def health_paused(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return health.health_paused(stale_status(spark, root, as_of))


def health_rescheduled(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return health.health_rescheduled(stale_status(spark, root, as_of))


def health_delayed(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return health.health_delayed(stale_status(spark, root, as_of), common.as_of_col(as_of))


def group_health_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    groups = tables.connector_groups(spark, root)
    return health.group_health_summary(stale_status(spark, root, as_of), groups, common.as_of_col(as_of))


def connector_latest(spark: SparkSession, root: str, as_of=params.LATER_AS_OF) -> DataFrame:
    """Each connector's newest snapshot, from the first landing period and then day by day of the second."""
    common.prepare(spark)
    at = common.as_of_col(as_of)
    kept = NewestSnapshots(spark, fresh_dir(spark, "connector_latest"))
    kept.update(tables.snapshots(spark, root), at)
    later = tables.read_table(spark, root, "snapshots_later")
    landed_on = F.to_date("landed_at")
    for day in sorted(r["day"] for r in later.select(landed_on.alias("day")).distinct().collect()):
        kept.update(later.filter(landed_on == F.lit(day)), at)
    return kept.read(at).select(F.col("connector.id").alias("connector_id"), "object_key", "ingested_ts", "connector", "history")


def connector_outages(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """When each connector broke, when it recovered and how long it was down."""
    common.prepare(spark)
    return timelines.outages(timelines.connector_states(tables.snapshots(spark, root)), common.as_of_col(as_of))


def last_two_syncs(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rowrules.last_two_syncs(newest(spark, root, as_of))


def sync_pair_align(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rowrules.sync_pair_align(newest(spark, root, as_of)).drop("connector_name")


def row_alerts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rowrules.row_candidates(rowrules.sync_pair_align(newest(spark, root, as_of)))


def rows_zero(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return row_alerts(spark, root, as_of).filter(F.col("issue") == "zero")


def rows_drop(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return row_alerts(spark, root, as_of).filter(F.col("issue") == "drop")


def rows_spike(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return row_alerts(spark, root, as_of).filter(F.col("issue") == "spike")


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) for the deterministic jobs above.

CONNECTOR_STATUS_SQL = f"""WITH {common.STATUS_CTE}
SELECT connector_id, connector_name, sync_state, update_state, paused, sync_frequency, succeeded_at, failed_at, snapshot_time
FROM status"""

CONNECTOR_STALENESS_SQL = f"""WITH {common.STATUS_CTE}
SELECT connector_id, success_ts, failure_ts, minutes_since_success, hours_failing FROM stale"""

HEALTH_BROKEN_SQL = f"""WITH {common.STATUS_CTE}
SELECT connector_id, connector_name, 'connector_health' AS alert_type, 'broken' AS issue, 'critical' AS severity,
       sync_state, hours_failing, last_success
FROM flags WHERE is_broken"""

HEALTH_PAUSED_SQL = f"""WITH {common.STATUS_CTE}
SELECT connector_id, connector_name, 'connector_health' AS alert_type, 'paused' AS issue, 'warning' AS severity, last_success
FROM flags WHERE is_paused"""

HEALTH_RESCHEDULED_SQL = f"""WITH {common.STATUS_CTE}
SELECT connector_id, connector_name, 'connector_health' AS alert_type, 'rescheduled' AS issue, 'warning' AS severity, last_success
FROM flags WHERE is_rescheduled"""

HEALTH_DELAYED_SQL = f"""WITH {common.STATUS_CTE}
SELECT connector_id, connector_name, 'connector_health' AS alert_type, 'delayed' AS issue, 'warning' AS severity,
       minutes_since_success AS minutes_elapsed, sync_frequency
FROM flags WHERE is_delayed"""

GROUP_HEALTH_SUMMARY_SQL = f"""WITH {common.STATUS_CTE},
per_group AS (
  SELECT group_id, count(*) AS connectors, sum(CAST(is_broken AS INTEGER)) AS broken, sum(CAST(is_paused AS INTEGER)) AS paused,
         sum(CAST(is_rescheduled AS INTEGER)) AS rescheduled, sum(CAST(is_delayed AS INTEGER)) AS delayed
  FROM flags GROUP BY group_id
)
SELECT g.group_id, g.name, CAST(coalesce(p.connectors, 0) AS BIGINT) AS connectors, CAST(coalesce(p.broken, 0) AS BIGINT) AS broken,
       CAST(coalesce(p.paused, 0) AS BIGINT) AS paused, CAST(coalesce(p.rescheduled, 0) AS BIGINT) AS rescheduled,
       CAST(coalesce(p.delayed, 0) AS BIGINT) AS delayed
FROM connector_groups g LEFT JOIN per_group p ON p.group_id = g.group_id
UNION ALL
SELECT NULL, NULL, CAST(sum(connectors) AS BIGINT), CAST(sum(broken) AS BIGINT), CAST(sum(paused) AS BIGINT),
       CAST(sum(rescheduled) AS BIGINT), CAST(sum(delayed) AS BIGINT)
FROM per_group p WHERE p.group_id IS NULL OR p.group_id NOT IN (SELECT group_id FROM connector_groups)
HAVING count(*) > 0"""

LAST_TWO_SYNCS_SQL = f"""WITH {common.STATUS_CTE}
SELECT connector_id, CAST(rank AS INTEGER) AS rank, CAST(pos AS INTEGER) AS history_pos, CAST(cardinality(item.data) AS INTEGER) AS n_tables
FROM ranked WHERE n_usable >= 2 AND rank <= 2"""

SYNC_PAIR_ALIGN_SQL = f"""WITH {common.STATUS_CTE}
SELECT connector_id, table_name, previous_rows, current_rows FROM aligned"""

ROWS_ZERO_SQL = f"""WITH {common.STATUS_CTE}
SELECT * FROM row_alerts_sev WHERE issue = 'zero'"""

ROWS_DROP_SQL = f"""WITH {common.STATUS_CTE}
SELECT * FROM row_alerts_sev WHERE issue = 'drop'"""

ROWS_SPIKE_SQL = f"""WITH {common.STATUS_CTE}
SELECT * FROM row_alerts_sev WHERE issue = 'spike'"""


CONNECTOR_OUTAGES_SQL = f"""WITH {common.CURRENT_SNAPSHOTS_CTE},
one AS (
  SELECT connector.id AS connector_id, ingested_ts AS ts,
         coalesce(lower(connector.status.sync_state) IN ('error', 'broken', 'incomplete', 'failed'), false)
           OR coalesce(lower(connector.status.update_state) IN ('error', 'broken', 'incomplete', 'failed'), false) AS down
  FROM cur WHERE connector.id IS NOT NULL AND ingested_ts <= {common.AS_OF_SQL}
  QUALIFY row_number() OVER (
    PARTITION BY connector.id, ingested_ts ORDER BY ends_with(object_key, '/' || connector.id || '.json') DESC, object_key) = 1
),
ends AS (
  SELECT d.connector_id, d.ts, (SELECT min(u.ts) FROM one u WHERE u.connector_id = d.connector_id AND u.ts > d.ts AND NOT u.down) AS recovered_at
  FROM one d WHERE d.down
)
SELECT connector_id, min(ts) AS started_at, recovered_at, count(*) AS n_snapshots,
       CAST(floor((epoch_us(coalesce(recovered_at, {common.AS_OF_SQL})) - epoch_us(min(ts))) / 60000000) AS BIGINT) AS down_minutes
FROM ends GROUP BY connector_id, recovered_at"""
