"""Training, scoring and prediction jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncwatch import params, schemas
from syncwatch.functions import text
from syncwatch.operators import anomaly, forecast, predictions, training
from syncwatch.operators import features as feat
from syncwatch.plans import common
from syncwatch.session import fresh_dir
from syncwatch.sources import stores, tables

SERIES = ("connector_id", "table_name")
#: A forest has 0.3 to 1 MB, and a task sorts those of one bucket.
FORESTS_IN_BUCKET = 200


def _window(spark, root, as_of=None):
    return common.training_rows(spark, root, as_of)


def connector_totals(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return training.connector_totals(_window(spark, root, as_of))


def training_gate(spark: SparkSession, root: str, as_of=None, min_samples: int = params.MIN_SAMPLES) -> DataFrame:
    w = _window(spark, root, as_of)
    return training.training_gate(w, training.connector_totals(w), min_samples)


def standardize_features(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return training.standardize_features(feat.feature_vectors(_window(spark, root, as_of)))


def training_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return training.training_summary(training_gate(spark, root, as_of))


# ---------------------------------------------------------------- models

ANOMALY_SUMMARY = ("connector_id", "table_name", "n_rows", "n_trees", "sample_size", "offset", "train_flag_rate")


def fit_anomaly_models(window_rows: DataFrame, **kw) -> DataFrame:
    return anomaly.train(feat.feature_vectors(window_rows), **kw)


def fit_forecast_models(window_rows: DataFrame, **kw) -> DataFrame:
    return forecast.train(training.connector_totals(window_rows), **kw)


class ModelStore:
    """Model tables by key. Retraining overwrites; a key skipped this time keeps its old model.

    Forests are large and lie in buckets by series, so that scoring moves only the rows to score.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.anomaly = stores.BucketedTable(spark, f"{path}/anomaly", list(SERIES), stores.WIDE_ROWS, FORESTS_IN_BUCKET)
        self.forecast = stores.VersionedTable(spark, f"{path}/forecast")

    @staticmethod
    def _merge(table: stores.VersionedTable | stores.BucketedTable, new: DataFrame, key: list[str], trained_at) -> DataFrame:
        new = new.withColumn("trained_at", F.lit(None).cast("timestamp") if trained_at is None else trained_at)
        # Written first: the merge reads the models twice, and fitting them is the costly part.
        new = stores.materialize(table.spark, new, f"{table.path}/_fitted", stores.WIDE_ROWS)
        old = table.read(new.schema)
        merged = new if old is None else new.unionByName(old.join(new.select(*key), key, "left_anti"))
        table.write(merged)
        return table.read(new.schema)

    def save_anomaly(self, models: DataFrame, trained_at=None) -> DataFrame:
        return self._merge(self.anomaly, models, list(SERIES), trained_at)

    def save_forecast(self, models: DataFrame, trained_at=None) -> DataFrame:
        return self._merge(self.forecast, models, ["connector_id"], trained_at)

    def load_anomaly(self) -> DataFrame | None:
        return self.anomaly.read(_stored(anomaly.MODEL_SCHEMA))

    def load_forecast(self) -> DataFrame | None:
        return self.forecast.read(_stored(forecast.MODEL_SCHEMA))


def _stored(model: T.StructType) -> T.StructType:
    return T.StructType([*model.fields, T.StructField("trained_at", T.TimestampType())])


def train_models(
    spark: SparkSession, window_rows: DataFrame, store: ModelStore, trained_at=None
) -> tuple[DataFrame, DataFrame]:
    """Fits both model families and saves them; returns the stored model tables.

    The time of every attempt, also of those with too few rows, is kept with the store (``attempts``).
    """
    tried = {
        "anomaly": anomaly.attempts(feat.feature_vectors(window_rows)),
        "forecast": forecast.attempts(training.connector_totals(window_rows)),
    }
    tried = {kind: stores.materialize(spark, rows, f"{store.path}/_attempts", stores.WIDE_ROWS) for kind, rows in tried.items()}
    if trained_at is not None:
        run_at = trained_at.alias("run_at")
        spent = [rows.select(run_at, F.lit(kind).alias("model_type"), "fit_seconds") for kind, rows in tried.items()]
        run = spark.range(1).select(F.date_format(trained_at, "yyyyMMddHHmmss")).first()[0]
        spent[0].unionByName(spent[1]).write.mode("overwrite").parquet(f"{store.path}/attempts/run={run}")
    a = store.save_anomaly(tried["anomaly"].filter(F.col("offset").isNotNull()), trained_at)
    f = store.save_forecast(tried["forecast"].filter(F.col("sigma").isNotNull()), trained_at)
    return a, f


def anomaly_train(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Forest per eligible series; returns one summary row per fitted model."""
    return fit_anomaly_models(_window(spark, root, as_of)).select(*ANOMALY_SUMMARY)


def forecast_train(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Forecast model per eligible connector; returns its fitted parameters."""
    m = fit_forecast_models(_window(spark, root, as_of))
    return m.select(
        "connector_id",
        "n_rows",
        "last_time",
        "y_scale",
        "k",
        "m",
        F.size("changepoints").alias("n_changepoints"),
        "sigma",
        "slope_change",
    )


def forecast_horizon(spark: SparkSession, root: str, as_of=None, hours: int = params.FORECAST_HORIZON_HOURS) -> DataFrame:
    models = fit_forecast_models(_window(spark, root, as_of))
    return forecast.horizon(models, hours)


def _features_once(spark: SparkSession, root: str, run: str) -> DataFrame:
    """The feature table computed once and written under the run folder.

    Jobs that read features several times (training window, totals, latest rows)
    read this copy instead of recomputing the windows from the snapshots.
    """
    return stores.materialize(spark, common.features(spark, root), f"{run}/features")


def _window_of(features: DataFrame, as_of=None) -> DataFrame:
    return feat.training_window(features, common.as_of_col(as_of))


def _latest_vectors_of(features: DataFrame) -> DataFrame:
    return feat.latest_features(features).withColumn("features", feat.vector_expr())


def anomaly_score(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Scores each series' latest row with a forest fitted on its training window."""
    run = fresh_dir(spark, "anomaly_score")
    features = _features_once(spark, root, run)
    store = ModelStore(spark, f"{run}/models")
    models = store.save_anomaly(fit_anomaly_models(_window_of(features, as_of)))
    scored = anomaly.score(_latest_vectors_of(features), models)
    return scored.select(
        "connector_id", "table_name", "sync_time", "rows_updated", "anomaly_score", "is_anomaly", "confidence", "threshold"
    )


def model_training(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Daily training job: window, gate, both model families into the model store, summary."""
    run = fresh_dir(spark, "model_training")
    w = _window_of(_features_once(spark, root, run), as_of)
    store = ModelStore(spark, f"{run}/models")
    a, f = train_models(spark, w, store)
    gate = training.training_gate(w, training.connector_totals(w))
    summary = training.training_summary(gate)
    stored = a.agg(F.count(F.lit(1)).alias("n")).select(F.lit("anomaly").alias("model_type"), "n").unionByName(
        f.agg(F.count(F.lit(1)).alias("n")).select(F.lit("forecast").alias("model_type"), "n")
    )
    return summary.join(stored.withColumnRenamed("n", "stored_models"), "model_type", "left")


# ------------------------------------------------------------ predictions


def reasons_text(reasons: F.Column) -> F.Column:
    """A list of reasons as Python-literal text, e.g. "['a', 'b']"."""
    quoted = F.transform(reasons, lambda r: F.concat(F.lit("'"), F.replace(r, F.lit("'"), F.lit("\\'")), F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def score_latest(
    latest_vectors: DataFrame,
    anomaly_models: DataFrame,
    forecast_models: DataFrame,
    align: str = "table",
    totals: DataFrame | None = None,
) -> DataFrame:
    """Forest verdict per series plus a forecast verdict.

    By default a table's latest count is checked against its connector's forecast
    24 h after training ends. With ``align="connector"`` the connector's total at the
    row's own time (``totals``: connector_id, sync_time, total_rows) is checked
    against the forecast evaluated at that time.
    """
    scored = anomaly.score(latest_vectors, anomaly_models)
    if align == "table":
        fc = forecast.horizon(forecast_models).select("connector_id", "forecast_value", "forecast_lower", "forecast_upper")
        joined = scored.join(fc, "connector_id", "left")
    elif align == "connector":
        if totals is None:
            raise ValueError("align='connector' needs the connector totals")
        at_time = scored.join(totals, ["connector_id", "sync_time"], "left").withColumnRenamed("rows_updated", "_table_rows")
        models = forecast_models.select(*forecast.MODEL_SCHEMA.fieldNames())
        with_model = at_time.join(models.drop("n_rows", "last_time"), "connector_id", "left")
        evaluated = forecast.predict_at(with_model, F.col("sync_time"))
        joined = evaluated.select(
            *[c for c in at_time.columns if c != "total_rows"],
            F.col("total_rows").alias("rows_updated"),
            "forecast_value",
            "forecast_lower",
            "forecast_upper",
        )
        v = _with_reasons(predictions.verdicts(joined))
        return v.withColumn("rows_updated", F.col("_table_rows")).drop("_table_rows")
    else:
        raise ValueError(f"align must be 'table' or 'connector', not {align!r}")
    v = predictions.verdicts(joined)
    return _with_reasons(v)


def _with_reasons(v: DataFrame) -> DataFrame:
    actual = F.coalesce(F.col("rows_updated"), F.lit(0))
    reason_list = F.array_compact(
        F.array(
            F.when(F.col("is_anomaly"), text.anomaly_reason(F.col("anomaly_score"), F.col("confidence"))),
            F.when(
                F.col("outside_bounds"),
                text.forecast_reason(actual, F.col("forecast_value"), F.col("forecast_lower"), F.col("forecast_upper")),
            ),
        )
    )
    return v.withColumn("reason_list", reason_list)


def predictions_table(spark: SparkSession, path: str, rows: DataFrame | None = None) -> stores.PartitionedTable:
    """The stored predictions under ``path``, partitioned by day; an empty table starts with ``rows``."""
    table = stores.PartitionedTable(spark, path, schemas.ML_PREDICTIONS, "day", F.date_format("sync_time", "yyyy-MM-dd"))
    if rows is not None and not table.entries():
        table.write(rows)
    return table


def upsert_into(spark: SparkSession, table: stores.PartitionedTable, batch: DataFrame, as_of) -> DataFrame:
    """Merges ``batch`` into the stored predictions and returns them; only the days in the batch are rewritten."""
    entries = table.entries()
    days = {r[0] for r in batch.select(table.part).distinct().collect()}
    touched = [e for e in entries if e["part"] in days]
    top = table.read(entries).agg(F.max("id").alias("m")).first()["m"]
    merged = predictions.upsert(table.read(touched), batch, common.as_of_col(as_of), F.lit((top or 0) + 1))
    if days:
        table.write(merged, replaced=touched)
    return table.read(table.entries())


def _batch_rows(scored: DataFrame, as_of) -> DataFrame:
    return scored.select(
        "connector_id",
        "table_name",
        "sync_time",
        common.as_of_col(as_of).alias("scored_at"),
        "rows_updated",
        "anomaly_score",
        "is_anomaly",
        "forecast_value",
        "forecast_lower",
        "forecast_upper",
        reasons_text(F.col("reason_list")).alias("alert_reasons"),
        F.lit(False).alias("alerted"),
    )


def prediction_run(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Hourly scoring: latest row per series, both models, verdicts, upsert; returns the scored rows."""
    run = fresh_dir(spark, "prediction_run")
    features = _features_once(spark, root, run)
    store = ModelStore(spark, f"{run}/models")
    a, f = train_models(spark, _window_of(features, as_of), store)
    scored = stores.materialize(spark, score_latest(_latest_vectors_of(features), a, f), f"{run}/scored")
    upsert_into(spark, predictions_table(spark, f"{run}/predictions", tables.ml_predictions(spark, root)), _batch_rows(scored, as_of), as_of)
    return scored.select(
        "connector_id",
        "table_name",
        "sync_time",
        "rows_updated",
        "anomaly_score",
        "is_anomaly",
        "confidence",
        "forecast_value",
        "forecast_lower",
        "forecast_upper",
        "outside_bounds",
        "is_alert",
        reasons_text(F.col("reason_list")).alias("alert_reasons"),
    )


def predictions_assemble(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Verdicts from fixed stand-in scores and bounds; every row is upserted, alerts are returned."""
    run = fresh_dir(spark, "predictions_assemble")
    assembled = stores.materialize(
        spark, predictions.assemble(predictions.stand_in_scores(common.latest(spark, root))), f"{run}/assembled"
    )
    batch = assembled.withColumn("reason_list", F.col("reasons"))
    upsert_into(spark, predictions_table(spark, f"{run}/predictions", tables.ml_predictions(spark, root)), _batch_rows(batch, as_of), as_of)
    assembled.filter("is_alert").write.mode("overwrite").parquet(f"{run}/alerts")
    return assembled


def upsert_stand_in_batch(stored: DataFrame, as_of) -> DataFrame:
    """Each series' newest stored row rescored (negated score), plus a copy one hour later."""
    from pyspark.sql import Window

    w = Window.partitionBy(*SERIES).orderBy(F.col("sync_time").desc())
    newest = stored.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1)
    s = -F.col("anomaly_score")
    base = newest.select(
        *SERIES,
        "sync_time",
        common.as_of_col(as_of).alias("scored_at"),
        F.lit(0).cast("long").alias("rows_updated"),
        s.alias("anomaly_score"),
        F.coalesce(s < 0, F.lit(False)).alias("is_anomaly"),
        F.lit(None).cast("double").alias("forecast_value"),
        F.lit(None).cast("double").alias("forecast_lower"),
        F.lit(None).cast("double").alias("forecast_upper"),
        F.lit("[]").alias("alert_reasons"),
        F.lit(False).alias("alerted"),
    )
    later = base.withColumn("sync_time", F.col("sync_time") + F.expr("INTERVAL 1 HOURS"))
    return base.unionByName(later)


def prediction_upsert(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Merges the stand-in batch into stored predictions and returns the merged table."""
    common.prepare(spark)
    table = predictions_table(spark, fresh_dir(spark, "prediction_upsert"), tables.ml_predictions(spark, root))
    batch = stores.materialize(spark, upsert_stand_in_batch(table.read(table.entries()), as_of), f"{table.path}/_batch")
    return upsert_into(spark, table, batch, as_of)


def forecast_check(spark: SparkSession, root: str) -> DataFrame:
    common.prepare(spark)
    return predictions.forecast_check(tables.ml_predictions(spark, root))


def model_gauges(spark: SparkSession, root: str) -> DataFrame:
    common.prepare(spark)
    return predictions.model_gauges(tables.ml_predictions(spark, root))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) for the deterministic jobs above.

_WINDOW_CTE = common.FEATURES_CTE + """,
tw AS (SELECT * FROM features WHERE sync_time >= TIMESTAMP '2025-04-01 00:00:00' - INTERVAL 90 DAY),
totals AS (
  SELECT connector_id, sync_time, CAST(coalesce(sum(rows_updated), 0) AS BIGINT) AS total_rows FROM tw GROUP BY ALL
),
gate AS (
  SELECT 'anomaly' AS model_type, connector_id, table_name, count(*) AS n_rows, count(*) >= 30 AS eligible FROM tw GROUP BY ALL
  UNION ALL
  SELECT 'forecast', connector_id, CAST(NULL AS VARCHAR), count(*) FILTER (WHERE sync_time IS NOT NULL AND total_rows IS NOT NULL),
         count(*) FILTER (WHERE sync_time IS NOT NULL AND total_rows IS NOT NULL) >= 30
  FROM totals GROUP BY connector_id
)"""

CONNECTOR_TOTALS_SQL = f"WITH {_WINDOW_CTE}\nSELECT * FROM totals"

TRAINING_GATE_SQL = f"WITH {_WINDOW_CTE}\nSELECT model_type, connector_id, table_name, CAST(n_rows AS BIGINT) AS n_rows, eligible FROM gate"

TRAINING_SUMMARY_SQL = f"""WITH {_WINDOW_CTE},
t AS (SELECT * FROM (VALUES ('anomaly'), ('forecast')) v(model_type)),
c AS (
  SELECT t.model_type, CAST(count(g.model_type) FILTER (WHERE g.eligible) AS BIGINT) AS trained,
         CAST(count(g.model_type) FILTER (WHERE NOT g.eligible) AS BIGINT) AS skipped
  FROM t LEFT JOIN gate g USING (model_type) GROUP BY t.model_type
)
SELECT model_type, trained, skipped, (SELECT sum(trained) FROM c) = 0 AS run_failed FROM c"""

STANDARDIZE_FEATURES_SQL = f"""WITH {_WINDOW_CTE},
v AS (
  SELECT connector_id, table_name,
         [CAST(rows_updated AS DOUBLE), rows_pct_change, z_score, rolling_mean_7d, rolling_std_7d, rolling_mean_30d,
          rolling_std_30d, CAST(rows_lag1 AS DOUBLE), CAST(rows_lag2 AS DOUBLE), CAST(rows_lag3 AS DOUBLE),
          CAST(day_of_week AS DOUBLE), CAST(hour_of_day AS DOUBLE), CAST(is_weekend AS DOUBLE)] AS f
  FROM tw
),
e AS (SELECT connector_id, table_name, unnest(f) AS value, generate_subscripts(f, 1) - 1 AS position FROM v),
s AS (
  SELECT connector_id, table_name, position, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS sd FROM e GROUP BY ALL
)
SELECT connector_id, table_name, CAST(position AS INTEGER) AS position,
       ['rows_updated', 'rows_pct_change', 'z_score', 'rolling_mean_7d', 'rolling_std_7d', 'rolling_mean_30d',
        'rolling_std_30d', 'rows_lag1', 'rows_lag2', 'rows_lag3', 'day_of_week', 'hour_of_day', 'is_weekend'][position + 1] AS feature,
       mean, CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS scale
FROM s WHERE n >= 30"""

FORECAST_CHECK_SQL = """SELECT connector_id, table_name, timezone('UTC', sync_time) AS sync_time,
       CAST(coalesce(rows_updated, 0) AS BIGINT) AS actual,
       CASE WHEN forecast_value > 0 THEN (coalesce(rows_updated, 0) - forecast_value) / forecast_value * 100 ELSE 0.0 END AS deviation_pct,
       coalesce(rows_updated, 0) < forecast_lower OR coalesce(rows_updated, 0) > forecast_upper AS outside_bounds
FROM ml_predictions
WHERE forecast_value IS NOT NULL AND forecast_lower IS NOT NULL AND forecast_upper IS NOT NULL"""

MODEL_GAUGES_SQL = """WITH p AS (
  SELECT connector_id, table_name, timezone('UTC', sync_time) AS sync_time, timezone('UTC', scored_at) AS scored_at,
         rows_updated, anomaly_score, forecast_value FROM ml_predictions
),
series AS (
  SELECT connector_id, table_name,
         arg_max(anomaly_score, (scored_at, sync_time)) FILTER (WHERE anomaly_score IS NOT NULL) AS latest_score
  FROM p GROUP BY ALL
),
fc AS (
  SELECT connector_id,
         arg_max(CASE WHEN forecast_value > 0 THEN (coalesce(rows_updated, 0) - forecast_value) / forecast_value * 100 ELSE 0.0 END,
                 (scored_at, table_name, sync_time)) AS dev
  FROM p WHERE forecast_value IS NOT NULL GROUP BY connector_id
)
SELECT s.connector_id, s.table_name, s.latest_score, f.dev AS connector_deviation_pct
FROM series s LEFT JOIN fc f USING (connector_id)"""

PREDICTIONS_ASSEMBLE_SQL = f"""WITH {common.FEATURES_CTE},
s AS (
  SELECT connector_id, table_name, sync_time, rows_updated, 0.15 - abs(z_score) / 10 AS anomaly_score,
         rolling_mean_30d AS forecast_value, rolling_mean_30d - 2 * rolling_std_30d AS forecast_lower,
         rolling_mean_30d + 2 * rolling_std_30d AS forecast_upper
  FROM latest
),
v AS (
  SELECT *, anomaly_score < 0 AS is_anomaly, least(1.0, greatest(0.0, 0.5 - anomaly_score)) AS confidence,
         rows_updated < forecast_lower OR rows_updated > forecast_upper AS outside_bounds
  FROM s
)
SELECT connector_id, table_name, sync_time, rows_updated, anomaly_score, is_anomaly, confidence, forecast_value,
       forecast_lower, forecast_upper, outside_bounds, is_anomaly OR outside_bounds AS is_alert,
       list_filter([CASE WHEN is_anomaly THEN 'anomaly' END, CASE WHEN outside_bounds THEN 'forecast' END], lambda x: x IS NOT NULL) AS reasons
FROM v"""

PREDICTION_UPSERT_SQL = """WITH stored AS (
  SELECT id, connector_id, table_name, timezone('UTC', sync_time) AS sync_time, timezone('UTC', scored_at) AS scored_at,
         rows_updated, anomaly_score, is_anomaly, forecast_value, forecast_lower, forecast_upper, alert_reasons, alerted,
         timezone('UTC', created_at) AS created_at
  FROM ml_predictions
),
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY connector_id, table_name ORDER BY sync_time DESC) AS rn FROM stored
  ) WHERE rn = 1
),
batch AS (
  SELECT connector_id, table_name, sync_time + INTERVAL (k) HOUR AS sync_time, TIMESTAMP '2025-04-01 00:00:00' AS scored_at,
         -anomaly_score AS anomaly_score, coalesce(-anomaly_score < 0, false) AS is_anomaly
  FROM newest, (VALUES (0), (1)) v(k)
)
SELECT s.id, s.connector_id, s.table_name, s.sync_time,
       CASE WHEN b.connector_id IS NOT NULL THEN b.scored_at ELSE s.scored_at END AS scored_at,
       s.rows_updated,
       CASE WHEN b.connector_id IS NOT NULL THEN b.anomaly_score ELSE s.anomaly_score END AS anomaly_score,
       CASE WHEN b.connector_id IS NOT NULL THEN b.is_anomaly ELSE s.is_anomaly END AS is_anomaly,
       CASE WHEN b.connector_id IS NOT NULL THEN NULL ELSE s.forecast_value END AS forecast_value,
       CASE WHEN b.connector_id IS NOT NULL THEN NULL ELSE s.forecast_lower END AS forecast_lower,
       CASE WHEN b.connector_id IS NOT NULL THEN NULL ELSE s.forecast_upper END AS forecast_upper,
       CASE WHEN b.connector_id IS NOT NULL THEN '[]' ELSE s.alert_reasons END AS alert_reasons,
       s.alerted, s.created_at
FROM stored s LEFT JOIN batch b USING (connector_id, table_name, sync_time)
UNION ALL
SELECT NULL, b.connector_id, b.table_name, b.sync_time, b.scored_at, 0, b.anomaly_score, b.is_anomaly, NULL, NULL, NULL, '[]',
       false, TIMESTAMP '2025-04-01 00:00:00'
FROM batch b WHERE NOT EXISTS (
  SELECT 1 FROM stored s WHERE s.connector_id = b.connector_id AND s.table_name = b.table_name AND s.sync_time = b.sync_time
)"""
