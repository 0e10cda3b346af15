"""Alert assembly, suppression and counters.

Candidates of one run share one schema (``ALERT_COLUMNS`` plus the facts the
reason text needs). Suppression has three forms:

* against the log: an anti join on (connector_id, issue, alert_type) with the
  log's recent rows, the time filter pushed into the log scan;
* within a run: the first alert per key by a total order (``row_number() = 1``);
* across many runs (replay): a sequential fold per key, see ``replay_passes``.
"""

from __future__ import annotations

from typing import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncwatch import params, schemas
from syncwatch.functions import text

KEY = ("connector_id", "issue", "alert_type")
ML = "ml_anomaly"


def pending_ml_alerts(
    predictions: DataFrame, as_of: Column, hours: int = params.PENDING_ML_HOURS, include_forecast: bool = False
) -> DataFrame:
    """Stored model anomalies scored in the last ``hours`` that were not alerted yet.

    Only the forest's flag is read; with ``include_forecast`` a row whose count lies
    strictly outside its stored forecast bounds is pending too.
    """
    since = as_of - F.expr(f"INTERVAL {int(hours)} HOURS")
    flagged = F.col("is_anomaly") == F.lit(True)
    if include_forecast:
        actual = F.coalesce(F.col("rows_updated"), F.lit(0))
        outside = (actual < F.col("forecast_lower")) | (actual > F.col("forecast_upper"))
        flagged = flagged | F.coalesce(outside, F.lit(False))
    return (
        predictions.filter(flagged & (F.col("alerted") == F.lit(False)))
        .filter(F.col("scored_at") >= since)
        .select(
            "connector_id",
            "table_name",
            "sync_time",
            "scored_at",
            "rows_updated",
            "anomaly_score",
            "forecast_value",
            "forecast_lower",
            "forecast_upper",
            "alert_reasons",
        )
    )


PREDICTION_FACTS = (
    "connector_id",
    "table_name",
    "sync_time",
    "scored_at",
    "rows_updated",
    "anomaly_score",
    "forecast_value",
    "forecast_lower",
    "forecast_upper",
    "alert_reasons",
)


def ml_alerts(pending: DataFrame) -> DataFrame:
    """Pending model anomalies as warnings; the name is the connector id.

    ``details`` holds the whole prediction as JSON, nulls included.
    """
    return pending.select(
        "connector_id",
        F.col("connector_id").alias("connector_name"),
        "table_name",
        "sync_time",
        "scored_at",
        F.lit(ML).alias("alert_type"),
        F.lit(ML).alias("issue"),
        F.lit("warning").alias("severity"),
        F.coalesce(F.col("alert_reasons"), F.lit("ML anomaly detected")).alias("reason"),
        F.to_json(F.struct(*PREDICTION_FACTS), {"ignoreNullFields": "false"}).alias("details"),
    )


def _typed_null(name: str, dtype: str) -> Column:
    return F.lit(None).cast(dtype).alias(name)


def candidates(rules: DataFrame, ml: DataFrame, fired_at: Column) -> DataFrame:
    """All candidate alerts of one run: rule alerts (health, then row) and model alerts.

    ``rules`` comes from ``rules.rule_candidates``; duplicates are kept. Carries
    ``reason`` and ``details`` (JSON) besides the union's columns.
    """
    src_order = F.when(F.col("source") == "health", F.lit(1)).otherwise(F.lit(2))
    r = rules.select(
        "source",
        "connector_id",
        "connector_name",
        "alert_type",
        "issue",
        "severity",
        "table_name",
        _typed_null("scored_at", "timestamp"),
        fired_at.alias("fired_at"),
        F.when(F.col("source") == "health", text.health_reason()).otherwise(text.row_reason()).alias("reason"),
        F.when(F.col("source") == "health", text.health_details()).otherwise(text.row_details()).alias("details"),
        src_order.alias("_src"),
        _typed_null("sync_time", "timestamp"),
    )
    m = ml.select(
        F.lit("ml").alias("source"),
        "connector_id",
        "connector_name",
        "alert_type",
        "issue",
        "severity",
        "table_name",
        "scored_at",
        fired_at.alias("fired_at"),
        "reason",
        "details",
        F.lit(3).alias("_src"),
        "sync_time",
    )
    return r.unionByName(m)


def mark_alerted(predictions: DataFrame, sent: DataFrame) -> DataFrame:
    """Stored predictions with ``alerted`` set for the model alerts that were sent."""
    keys = (
        sent.filter(F.col("source") == "ml")
        .select("connector_id", "table_name", "sync_time")
        .distinct()
        .withColumn("_sent", F.lit(True))
    )
    joined = predictions.join(keys, ["connector_id", "table_name", "sync_time"], "left")
    return joined.withColumn("alerted", F.when(F.col("_sent"), F.lit(True)).otherwise(F.col("alerted"))).select(
        *predictions.columns
    )


def alert_union(cands: DataFrame) -> DataFrame:
    return cands.select(*schemas.ALERT_COLUMNS)


def recent_log_keys(log: DataFrame, as_of: Column, minutes: int = params.SUPPRESS_MINUTES) -> DataFrame:
    """Keys logged at or after ``as_of - minutes`` (no upper bound)."""
    since = as_of - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return log.filter(F.col("fired_at") >= since).select(*KEY)


def suppress_logged(cands: DataFrame, log: DataFrame, as_of: Column, minutes: int = params.SUPPRESS_MINUTES) -> DataFrame:
    """Candidates whose key was not logged within the window."""
    return cands.join(recent_log_keys(log, as_of, minutes), list(KEY), "left_anti")


def batch_order() -> list:
    """Critical first, then newest score (nulls last), then table name (nulls first)."""
    return [
        F.when(F.col("severity") == "critical", F.lit(0)).otherwise(F.lit(1)).asc(),
        F.col("scored_at").desc_nulls_last(),
        F.col("table_name").asc_nulls_first(),
    ]


def suppress_in_batch(survivors: DataFrame) -> DataFrame:
    """The first alert per key within one run."""
    w = Window.partitionBy(*KEY).orderBy(*batch_order())
    return survivors.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def _fold_partitions(key_cols: Sequence[str], time_col: str, window_micros: int):
    def fold(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        last_key = None
        last_pass = None
        for pdf in batches:
            keys = list(zip(*[pdf[c].tolist() for c in key_cols]))
            ts = pdf[time_col].to_numpy(dtype="int64")
            out = np.zeros(len(pdf), dtype=bool)
            for i, k in enumerate(keys):
                if k != last_key:
                    last_key = k
                    last_pass = None
                t = ts[i]
                if last_pass is None or t > last_pass + window_micros:
                    out[i] = True
                    last_pass = t
            yield pdf.assign(_pass=out)

    return fold


LONG_SESSION = 50_000
HOT_KEY_ROWS = 200_000


def replay_passes(
    df: DataFrame,
    key_cols: Sequence[str] = KEY,
    time_col: str = "fired_at",
    order_cols: Sequence = (),
    minutes: int = params.SUPPRESS_MINUTES,
    long_session: int = LONG_SESSION,
    work_dir: str | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Adds ``passed``: one-window suppression replayed per key in time order.

    Keys with at most ``hot_key_rows`` rows are folded directly: one shuffle by key,
    a sort within partitions and one streaming pass. Hot keys (found with a partial
    aggregate of row counts per key) are split first, see ``_replay_split``.
    """
    ties = list(order_cols) if order_cols else []
    sizes = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.filter(F.col("_n") > int(hot_key_rows)).select(*key_cols)
    if hot.isEmpty():
        return _replay_direct(df, list(key_cols), time_col, ties, minutes)
    cold_rows = df.join(hot, list(key_cols), "left_anti")
    hot_rows = df.join(hot, list(key_cols), "left_semi")
    return _replay_direct(cold_rows, list(key_cols), time_col, ties, minutes).unionByName(
        _replay_split(hot_rows, key_cols, time_col, order_cols, minutes, long_session, work_dir)
    )


def _replay_direct(df: DataFrame, key_cols: list, time_col: str, ties: list, minutes: int) -> DataFrame:
    """The sequential fold over each key's rows in (time, ties) order, one task per key."""
    staged = df.withColumn("_t", F.unix_micros(F.col(time_col)))
    out_schema = T.StructType(staged.schema.fields + [T.StructField("_pass", T.BooleanType(), False)])
    folded = (
        staged.repartition(*key_cols)
        .sortWithinPartitions(*[F.col(c) for c in key_cols], F.col("_t"), *ties)
        .mapInPandas(_fold_partitions(key_cols, "_t", int(minutes) * 60_000_000), out_schema)
    )
    return folded.withColumn("passed", F.col("_pass")).drop("_t", "_pass")


def _replay_split(
    df: DataFrame,
    key_cols: Sequence[str] = KEY,
    time_col: str = "fired_at",
    order_cols: Sequence = (),
    minutes: int = params.SUPPRESS_MINUTES,
    long_session: int = LONG_SESSION,
    work_dir: str | None = None,
) -> DataFrame:
    """Replay for hot keys, cut into independent pieces before folding.

    Within a key, rows are visited by time, ties by ``order_cols``. A row passes
    when the key has no passed row yet or its time is more than the window after
    the last passed row's time; suppressed rows do not extend the window.

    The fold is sequential, so the work is cut into independent pieces first:

    1. Only the first row per (key, time) can pass (a later one at the same time
       is never more than the window after it), so the fold runs on those
       representatives; the rest are suppressed without further work.
    2. A representative more than the window after the previous one of its key
       always passes, so it starts a *session*; sessions are independent. The
       previous time is found inside (key, window bucket) partitions plus the
       previous bucket's maximum, and session starts are carried across buckets
       through a per-(key, bucket) aggregate, so no step groups a whole key.
    3. Each session is folded in one streaming pass over rows sorted within
       (key, session) partitions, keeping only the last passed time.
    4. Sessions longer than ``long_session`` distinct times (a key that alerts
       without pause) are not folded in one task: their passed rows are the orbit
       of the session start under "next row more than the window later", found by
       pointer doubling with joins (see ``_orbit_passes``), written under
       ``work_dir`` (default: the session's working store) between rounds.

    A hot key is thereby spread over tasks by its quiet gaps and, within a long
    session, by time.
    """
    w_micros = int(minutes) * 60_000_000
    ties = list(order_cols) if order_cols else []
    t = F.unix_micros(F.col(time_col))
    staged = df.withColumn("_t", t).withColumn("_b", F.floor(F.col("_t") / F.lit(w_micros)))
    at_time = Window.partitionBy(*key_cols, "_t").orderBy(*(ties or [F.col("_t")]))
    ranked = staged.withColumn("_rank", F.row_number().over(at_time))
    reps = ranked.filter(F.col("_rank") == 1).select(*key_cols, "_t", "_b")

    in_bucket = Window.partitionBy(*key_cols, "_b").orderBy("_t")
    with_prev = reps.withColumn("_prev_in", F.lag("_t").over(in_bucket))
    bucket_max = reps.groupBy(*key_cols, "_b").agg(F.max("_t").alias("_prev_bucket")).withColumn("_b", F.col("_b") + 1)
    with_prev = with_prev.join(bucket_max, [*key_cols, "_b"], "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_bucket"))
    with_gap = with_prev.withColumn("_start", F.when(prev.isNull() | (F.col("_t") - prev > F.lit(w_micros)), F.col("_t")))

    starts_in = F.max("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    with_run = with_gap.withColumn("_start_in", starts_in)
    per_bucket = with_gap.groupBy(*key_cols, "_b").agg(F.max("_start").alias("_gmax"))
    carry_w = Window.partitionBy(*key_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn("_carry", F.max("_gmax").over(carry_w)).select(*key_cols, "_b", "_carry")
    sessions = with_run.join(carried, [*key_cols, "_b"], "left").withColumn(
        "_session", F.coalesce(F.col("_start_in"), F.col("_carry"))
    )

    fold_in = sessions.select(*key_cols, "_session", "_t")
    sizes = fold_in.groupBy(*key_cols, "_session").agg(F.count(F.lit(1)).alias("_n"))
    big = sizes.filter(F.col("_n") > int(long_session)).select(*key_cols, "_session")
    if big.isEmpty():
        short_in, long_in = fold_in, None
    else:
        short_in = fold_in.join(big, [*key_cols, "_session"], "left_anti")
        long_in = fold_in.join(big, [*key_cols, "_session"], "left_semi")
    out_schema = T.StructType(short_in.schema.fields + [T.StructField("_pass", T.BooleanType(), False)])
    folded = (
        short_in.repartition(*key_cols, "_session")
        .sortWithinPartitions(*key_cols, "_session", "_t")
        .mapInPandas(_fold_partitions(list(key_cols) + ["_session"], "_t", w_micros), out_schema)
    )
    if long_in is not None:
        folded = folded.unionByName(_orbit_passes(df.sparkSession, long_in, list(key_cols), w_micros, work_dir))
    folded = folded.drop("_session")
    marked = ranked.join(folded, [*key_cols, "_t"], "left")
    passed = (F.col("_rank") == 1) & F.coalesce(F.col("_pass"), F.lit(False))
    return marked.withColumn("passed", passed).drop("_t", "_b", "_rank", "_pass")


def _orbit_passes(spark, rows: DataFrame, key_cols: list, w_micros: int, work_dir: str | None) -> DataFrame:
    """Passed rows of long sessions by pointer doubling, without a per-session task.

    ``rows`` holds (key, _session, _t) with distinct times. ``next(t)`` is the first
    time of the session more than the window after ``t``; it lies in t's next
    window bucket or the one after, so it is found inside (key, session, bucket)
    partitions plus a per-bucket minimum. Successors 2^k steps ahead come from
    self-joins; the passed rows are the start's orbit, collected level by level.
    Each round is written to the working store so plans stay small.
    """
    from syncwatch.session import fresh_dir
    from syncwatch.sources.stores import materialize

    folder = work_dir or fresh_dir(spark, "replay")
    g = [*key_cols, "_session"]
    data = rows.select(*g, "_t", F.floor(F.col("_t") / F.lit(w_micros)).alias("_b"), F.lit(0).alias("_kind"))
    probes = rows.select(
        *g,
        (F.col("_t") + F.lit(w_micros)).alias("_x"),
        F.col("_t").alias("_src"),
    )
    probes = probes.select(*g, F.col("_x").alias("_t"), F.floor(F.col("_x") / F.lit(w_micros)).alias("_b"), F.lit(1).alias("_kind"), "_src")
    both = data.withColumn("_src", F.lit(None).cast("long")).unionByName(probes)
    after = Window.partitionBy(*g, "_b").orderBy("_t", "_kind").rowsBetween(1, Window.unboundedFollowing)
    first_after = F.first(F.when(F.col("_kind") == 0, F.col("_t")), ignorenulls=True).over(after)
    same_bucket = both.withColumn("_next_in", first_after).filter(F.col("_kind") == 1)
    bucket_min = data.groupBy(*g, "_b").agg(F.min("_t").alias("_next_later")).withColumn("_b", F.col("_b") - 1)
    nxt = same_bucket.join(bucket_min, [*g, "_b"], "left").select(
        *g, "_src", F.coalesce(F.col("_next_in"), F.col("_next_later")).alias("_dst")
    )
    level = materialize(spark, nxt.filter(F.col("_dst").isNotNull()), folder)
    levels = [level]
    while True:
        a, b = level.alias("a"), level.alias("b")
        cond = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in g] + [F.col("a._dst") == F.col("b._src")]
        cond_all = cond[0]
        for c in cond[1:]:
            cond_all = cond_all & c
        nxt_level = a.join(b, cond_all).select(*[F.col(f"a.{c}") for c in g], F.col("a._src"), F.col("b._dst"))
        nxt_level = materialize(spark, nxt_level, folder)
        if nxt_level.isEmpty():
            break
        levels.append(nxt_level)
        level = nxt_level
    starts = rows.groupBy(*g).agg(F.min("_t").alias("_t"))
    reached = materialize(spark, starts, folder)
    for lv in reversed(levels):
        step = reached.join(lv.withColumnRenamed("_src", "_t"), [*g, "_t"]).select(*g, F.col("_dst").alias("_t"))
        reached = materialize(spark, reached.unionByName(step).distinct(), folder)
    return rows.join(reached.withColumn("_pass", F.lit(True)), [*g, "_t"], "left").select(
        *g, "_t", F.coalesce(F.col("_pass"), F.lit(False)).alias("_pass")
    )


def suppress_replay(log: DataFrame, minutes: int = params.SUPPRESS_MINUTES) -> DataFrame:
    """Marks which logged alerts would have passed a replay of one-window suppression."""
    marked = replay_passes(log.select("id", *KEY, "fired_at"), KEY, "fired_at", [F.col("id")], minutes)
    return marked.select("id", "connector_id", "issue", "alert_type", "fired_at", "passed")


def alert_log_rollup(log: DataFrame) -> DataFrame:
    """Daily alert volume per connector, type and issue."""
    day = F.to_date(F.col("fired_at"))
    content = F.struct("severity", "reason", "details", "fired_at")
    return log.groupBy("connector_id", day.alias("day"), "alert_type", "issue").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(content).alias("n_distinct"),
        F.count_if(F.col("severity") == "critical").cast("long").alias("n_critical"),
        F.min("fired_at").alias("first_fired"),
        F.max("fired_at").alias("last_fired"),
    )


def alert_digest(cands: DataFrame) -> DataFrame:
    """Counts by source before suppression and a green / amber / red status (one row always)."""
    src = F.col("source")
    crit_rule = (src != "ml") & (F.col("severity") == "critical")
    agg = cands.agg(
        F.count_if(src == "health").cast("long").alias("health_alerts"),
        F.count_if(src == "row").cast("long").alias("row_alerts"),
        F.count_if(src == "ml").cast("long").alias("ml_alerts"),
        F.coalesce(F.max(crit_rule.cast("int")), F.lit(0)).alias("_crit"),
    )
    total = F.col("health_alerts") + F.col("row_alerts") + F.col("ml_alerts")
    return agg.select(
        "health_alerts",
        "row_alerts",
        "ml_alerts",
        total.alias("total"),
        F.when(total == 0, F.lit("green")).when(F.col("_crit") == 1, F.lit("red")).otherwise(F.lit("amber")).alias("status"),
    )


def health_gauges(cands: DataFrame) -> DataFrame:
    """Numbers of broken, delayed and paused health alerts before suppression."""
    h = F.col("source") == "health"
    return cands.agg(
        F.count_if(h & (F.col("issue") == "broken")).cast("long").alias("broken"),
        F.count_if(h & (F.col("issue") == "delayed")).cast("long").alias("delayed"),
        F.count_if(h & (F.col("issue") == "paused")).cast("long").alias("paused"),
    )


def dispatch_counts(cands: DataFrame, fired: DataFrame) -> DataFrame:
    """Fired and suppressed counts per severity and type; suppressed = candidates - fired."""
    by = ["severity", "alert_type"]
    total = cands.groupBy(*by).agg(F.count(F.lit(1)).alias("_all"))
    sent = fired.groupBy(*by).agg(F.count(F.lit(1)).alias("_fired"))
    joined = total.join(sent, by, "left").select(*by, "_all", F.coalesce("_fired", F.lit(0)).alias("_fired"))
    rows = joined.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.lit("fired").alias("outcome"), F.col("_fired").alias("n")),
                F.struct(F.lit("suppressed").alias("outcome"), (F.col("_all") - F.col("_fired")).alias("n")),
            )
        ).alias("o"),
    )
    return rows.select(
        F.col("o.outcome").alias("outcome"), "severity", "alert_type", F.lit("all").alias("channel"), F.col("o.n").cast("long").alias("n")
    ).filter(F.col("n") > 0)
