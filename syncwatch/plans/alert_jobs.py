"""Alert jobs: candidates of a run, suppression, the hourly alert run and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwatch import params, schemas
from syncwatch.operators import alerts, health, outbox, rules
from syncwatch.plans import common
from syncwatch.plans.health_jobs import newest, stale_status
from syncwatch.session import fresh_dir
from syncwatch.sources import snapshots as snap
from syncwatch.sources import stores, tables

RUN_COLUMNS = ("connector_id", "connector_name", "alert_type", "issue", "severity", "table_name", "fired_at", "reason")


def rule_candidates(current: DataFrame, predictions: DataFrame, as_of) -> DataFrame:
    """Health, row and model candidates of one run at ``as_of`` (a timestamp column).

    ``current`` may be all current snapshots or the newest row per connector that
    ``sources.newest`` keeps; the result is the same.
    """
    newest_rows = snap.newest_per_connector(current, as_of)
    r = rules.rule_candidates(newest_rows, as_of)
    m = alerts.ml_alerts(alerts.pending_ml_alerts(predictions, as_of))
    return alerts.candidates(r, m, as_of)


def _candidates(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    a = common.as_of_col(as_of)
    return rule_candidates(common.current_rule_rows(spark, root), tables.ml_predictions(spark, root), a)


def pending_ml_alerts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    common.prepare(spark)
    pending = alerts.pending_ml_alerts(tables.ml_predictions(spark, root), common.as_of_col(as_of))
    return pending.orderBy(F.col("scored_at").desc(), "connector_id", "table_name", "sync_time")


def ml_alerts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    common.prepare(spark)
    pending = alerts.pending_ml_alerts(tables.ml_predictions(spark, root), common.as_of_col(as_of))
    return alerts.ml_alerts(pending).drop("details")


def alert_union(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Candidates listed health first, then row, then model alerts."""
    cands = _candidates(spark, root, as_of)
    order = [F.col("_src"), F.col("connector_id").asc_nulls_first(), F.col("issue"), F.col("table_name").asc_nulls_first()]
    return alerts.alert_union(cands.orderBy(*order))


def alert_reasons(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every candidate alert of the run with its reason text and details."""
    return _candidates(spark, root, as_of).select(
        "source", "connector_id", "connector_name", "alert_type", "issue", "severity", "table_name", "reason", "details"
    )


def suppress_logged(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    a = common.as_of_col(as_of)
    kept = alerts.suppress_logged(_candidates(spark, root, as_of), tables.alert_log(spark, root), a)
    return alerts.alert_union(kept)


def suppress_in_batch(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    a = common.as_of_col(as_of)
    kept = alerts.suppress_logged(_candidates(spark, root, as_of), tables.alert_log(spark, root), a)
    return alerts.alert_union(alerts.suppress_in_batch(kept))


def suppress_replay(spark: SparkSession, root: str) -> DataFrame:
    common.prepare(spark)
    return alerts.suppress_replay(tables.alert_log(spark, root))


def alert_log_rollup(spark: SparkSession, root: str) -> DataFrame:
    common.prepare(spark)
    return alerts.alert_log_rollup(tables.alert_log(spark, root))


def alert_digest(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return alerts.alert_digest(_candidates(spark, root, as_of))


def health_gauges(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return health.health_gauges(stale_status(spark, root, as_of), common.as_of_col(as_of))


def dispatch_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    a = common.as_of_col(as_of)
    cands = _candidates(spark, root, as_of)
    fired = alerts.suppress_in_batch(alerts.suppress_logged(cands, tables.alert_log(spark, root), a))
    return alerts.dispatch_counts(cands, fired)


def digest_outbox(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return outbox.digest_outbox(_candidates(spark, root, as_of))


# ---------------------------------------------------------------- the alert run


def run_alerts(
    spark: SparkSession,
    current: DataFrame,
    predictions: DataFrame,
    log: stores.AppendLog,
    run_dir: str,
    as_of=None,
    predictions_table: stores.PartitionedTable | None = None,
) -> DataFrame:
    """One hourly alert run: candidates, suppression, outboxes, counters, log append.

    Candidates and survivors are written before the log is appended, so the run
    never reads its own alerts back. Returns the passed alerts with their reasons.
    With ``predictions_table`` (see ``model_jobs.predictions_table``), the
    model alerts that were sent are marked ``alerted`` there, so they
    stop being pending.
    """
    a = common.as_of_col(as_of)
    cands = stores.materialize(spark, rule_candidates(current, predictions, a), f"{run_dir}/candidates")
    survivors = alerts.suppress_in_batch(alerts.suppress_logged(cands, log.read(), a))
    passed = stores.materialize(spark, survivors, f"{run_dir}/passed")

    outbox.push_outbox(passed).write.mode("overwrite").parquet(f"{run_dir}/push_outbox")
    outbox.email_outbox(passed).write.mode("overwrite").parquet(f"{run_dir}/email_outbox")
    outbox.digest_outbox(cands).write.mode("overwrite").parquet(f"{run_dir}/digest_outbox")
    alerts.health_gauges(cands).write.mode("overwrite").parquet(f"{run_dir}/health_gauges")
    alerts.dispatch_counts(cands, passed).write.mode("overwrite").parquet(f"{run_dir}/dispatch_counts")

    top = log.read().agg(F.max("id").alias("m")).first()
    start = int(top["m"]) if top and top["m"] is not None else 0
    log_rows = passed.select(
        (F.lit(start + 1) + F.monotonically_increasing_id()).alias("id"),
        "connector_id",
        "connector_name",
        "alert_type",
        "issue",
        "severity",
        "reason",
        F.when(F.col("source") == "health", F.lit("{}")).otherwise(F.col("details")).alias("details"),
        "fired_at",
        F.col("fired_at").alias("created_at"),
    )
    log.append(log_rows, unless=[*alerts.KEY, "fired_at"])
    if predictions_table is not None:
        entries = predictions_table.entries()
        pending = predictions_table.read(entries).filter("is_anomaly AND NOT alerted")
        days = {r[0] for r in pending.select(predictions_table.part).distinct().collect()}
        touched = [e for e in entries if e["part"] in days]
        if touched:
            predictions_table.write(alerts.mark_alerted(predictions_table.read(touched), passed), replaced=touched)
    return passed.select(*RUN_COLUMNS)


def _alert_run_dir(spark: SparkSession, root: str, as_of=None) -> tuple[str, DataFrame]:
    common.prepare(spark)
    run_dir = fresh_dir(spark, "alert_run")
    log = stores.AppendLog(spark, tables.alert_log(spark, root), f"{run_dir}/alert_log")
    passed = run_alerts(spark, common.current_rule_rows(spark, root), tables.ml_predictions(spark, root), log, run_dir, as_of)
    return run_dir, passed


def alert_run(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The hourly alert job; its outboxes and log append land in a new run folder."""
    return _alert_run_dir(spark, root, as_of)[1]


def alert_log_append(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Runs the hourly alert job and returns the rows that it appended to the alert log."""
    run_dir, _ = _alert_run_dir(spark, root, as_of)
    return stores.read_or_empty(spark, f"{run_dir}/alert_log", schemas.ALERT_LOG)


def push_outbox(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    run_dir, _ = _alert_run_dir(spark, root, as_of)
    return spark.read.parquet(f"{run_dir}/push_outbox")


def email_outbox(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    run_dir, _ = _alert_run_dir(spark, root, as_of)
    return spark.read.parquet(f"{run_dir}/email_outbox")


# ------------------------------------------------------------------- backfill


def backfill_candidates(current: DataFrame) -> DataFrame:
    """Rule candidates of every landed hour h, run at h + 45 min on that hour's snapshots."""
    hour_text = F.regexp_extract("object_key", r"^raw/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/", 1)
    hour = F.try_to_timestamp(F.concat(hour_text, F.lit("Z")), F.lit("yyyy/MM/dd/HHXXX"))
    with_hour = current.withColumn("run_time", hour + F.expr("INTERVAL 45 MINUTES")).filter(
        F.col("run_time").isNotNull()
    )
    key_ok = F.col("object_key") == F.concat(
        F.lit("raw/"), hour_text, F.lit("/"), F.col("connector.id"), F.lit(".json")
    )
    w = Window.partitionBy("run_time", F.col("connector.id")).orderBy(key_ok.desc_nulls_last(), F.col("object_key"))
    per_run = with_hour.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")
    cands = rules.rule_candidates(per_run, F.col("run_time"), extra=["run_time"])
    return cands.select("run_time", "connector_id", "alert_type", "issue", "severity", "table_name").withColumn(
        "scored_at", F.lit(None).cast("timestamp")
    )


def replay_backfill(cands: DataFrame, minutes: int = params.SUPPRESS_MINUTES) -> DataFrame:
    marked = alerts.replay_passes(cands, alerts.KEY, "run_time", alerts.batch_order(), minutes)
    return marked.filter("passed").select(
        F.col("run_time").alias("fired_at"), "connector_id", "alert_type", "issue", "severity", "table_name"
    )


def alert_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rule alerts of every landed hour with suppression replayed across runs.

    The candidates are written once, since the replay reads them more than once.
    """
    run = fresh_dir(spark, "alert_backfill")
    cands = stores.materialize(spark, backfill_candidates(common.current_rule_rows(spark, root)), f"{run}/candidates")
    return replay_backfill(cands)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) for the deterministic jobs above.

_UNION_COLUMNS = "source, connector_id, connector_name, alert_type, issue, severity, table_name, scored_at, fired_at"

PENDING_ML_ALERTS_SQL = f"""WITH {common.STATUS_CTE}
SELECT * FROM pending ORDER BY scored_at DESC, connector_id, table_name, sync_time"""

ML_ALERTS_SQL = f"""WITH {common.STATUS_CTE}
SELECT connector_id, connector_id AS connector_name, table_name, sync_time, scored_at, 'ml_anomaly' AS alert_type,
       'ml_anomaly' AS issue, 'warning' AS severity, coalesce(alert_reasons, 'ML anomaly detected') AS reason
FROM pending"""

ALERT_UNION_SQL = f"WITH {common.STATUS_CTE}\nSELECT {_UNION_COLUMNS} FROM union_all"

SUPPRESS_LOGGED_SQL = f"WITH {common.STATUS_CTE}\nSELECT {_UNION_COLUMNS} FROM survivors"

SUPPRESS_IN_BATCH_SQL = f"WITH {common.STATUS_CTE}\nSELECT {_UNION_COLUMNS} FROM fired"

ALERT_DIGEST_SQL = f"""WITH {common.STATUS_CTE},
c AS (
  SELECT CAST(count(*) FILTER (WHERE source = 'health') AS BIGINT) AS health_alerts,
         CAST(count(*) FILTER (WHERE source = 'row') AS BIGINT) AS row_alerts,
         CAST(count(*) FILTER (WHERE source = 'ml') AS BIGINT) AS ml_alerts,
         coalesce(bool_or(source <> 'ml' AND severity = 'critical'), false) AS crit
  FROM union_all
)
SELECT health_alerts, row_alerts, ml_alerts, health_alerts + row_alerts + ml_alerts AS total,
       CASE WHEN health_alerts + row_alerts + ml_alerts = 0 THEN 'green' WHEN crit THEN 'red' ELSE 'amber' END AS status
FROM c"""

HEALTH_GAUGES_SQL = f"""WITH {common.STATUS_CTE}
SELECT CAST(count(*) FILTER (WHERE source = 'health' AND issue = 'broken') AS BIGINT) AS broken,
       CAST(count(*) FILTER (WHERE source = 'health' AND issue = 'delayed') AS BIGINT) AS delayed,
       CAST(count(*) FILTER (WHERE source = 'health' AND issue = 'paused') AS BIGINT) AS paused
FROM union_all"""

DISPATCH_COUNTS_SQL = f"""WITH {common.STATUS_CTE},
a AS (SELECT severity, alert_type, count(*) AS n_all FROM union_all GROUP BY ALL),
f AS (SELECT severity, alert_type, count(*) AS n_fired FROM fired GROUP BY ALL),
j AS (SELECT a.severity, a.alert_type, a.n_all, coalesce(f.n_fired, 0) AS n_fired FROM a LEFT JOIN f USING (severity, alert_type))
SELECT 'fired' AS outcome, severity, alert_type, 'all' AS channel, CAST(n_fired AS BIGINT) AS n FROM j WHERE n_fired > 0
UNION ALL
SELECT 'suppressed', severity, alert_type, 'all', CAST(n_all - n_fired AS BIGINT) FROM j WHERE n_all - n_fired > 0"""

ALERT_RUN_SQL = f"""WITH {common.STATUS_CTE}
SELECT connector_id, connector_name, alert_type, issue, severity, table_name, fired_at FROM fired"""

ALERT_LOG_ROLLUP_SQL = """SELECT connector_id, CAST(timezone('UTC', fired_at) AS DATE) AS day, alert_type, issue,
       count(*) AS n_rows,
       count(DISTINCT (coalesce(severity, '\x01'), coalesce(reason, '\x01'), coalesce(details, '\x01'), timezone('UTC', fired_at))) AS n_distinct,
       count(*) FILTER (WHERE severity = 'critical') AS n_critical,
       min(timezone('UTC', fired_at)) AS first_fired, max(timezone('UTC', fired_at)) AS last_fired
FROM alert_log GROUP BY ALL"""

SUPPRESS_REPLAY_SQL = """WITH RECURSIVE
ordered AS (
  SELECT id, connector_id, issue, alert_type, timezone('UTC', fired_at) AS fired_at,
         row_number() OVER (PARTITION BY connector_id, issue, alert_type ORDER BY fired_at, id) AS rn
  FROM alert_log
),
passes(connector_id, issue, alert_type, rn, fired_at) AS (
  SELECT connector_id, issue, alert_type, rn, fired_at FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.connector_id, o.issue, o.alert_type, o.rn, o.fired_at
  FROM passes p JOIN ordered o
    ON o.connector_id = p.connector_id AND o.issue = p.issue AND o.alert_type = p.alert_type
   AND o.rn = (SELECT min(o2.rn) FROM ordered o2
               WHERE o2.connector_id = p.connector_id AND o2.issue = p.issue AND o2.alert_type = p.alert_type
                 AND o2.fired_at > p.fired_at + INTERVAL 60 MINUTE)
)
SELECT o.id, o.connector_id, o.issue, o.alert_type, o.fired_at,
       EXISTS (SELECT 1 FROM passes p WHERE p.connector_id = o.connector_id AND p.issue = o.issue
               AND p.alert_type = o.alert_type AND p.rn = o.rn) AS passed
FROM ordered o"""
