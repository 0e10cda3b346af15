"""Connector health: status flattening, staleness and the four health rules.

All rules read one row per connector (its newest snapshot) and emit at most one
alert per connector and issue. Broken wins over paused, paused over rescheduled;
the delay rule is evaluated independently of that chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwatch import params
from syncwatch.functions.times import hours_between, minutes_between, parse_sync_time

HEALTH = "connector_health"


def connector_status(newest: DataFrame, extra=()) -> DataFrame:
    """Normalized status fields of each connector's newest snapshot.

    States are lower-cased with null as ''; the name defaults to the id and
    ``paused`` to false. ``extra`` columns are carried along.
    """
    c = F.col("connector")
    return newest.select(
        *extra,
        c["id"].alias("connector_id"),
        F.coalesce(c["schema"], c["id"]).alias("connector_name"),
        F.coalesce(F.lower(c["status"]["sync_state"]), F.lit("")).alias("sync_state"),
        F.coalesce(F.lower(c["status"]["update_state"]), F.lit("")).alias("update_state"),
        F.coalesce(c["paused"], F.lit(False)).alias("paused"),
        c["sync_frequency"].alias("sync_frequency"),
        c["succeeded_at"].alias("succeeded_at"),
        c["failed_at"].alias("failed_at"),
        F.col("ingested_ts").alias("snapshot_time"),
        c["group_id"].alias("group_id"),
    )


def with_staleness(status: DataFrame, as_of: Column, accept_offsets: bool = False) -> DataFrame:
    """Adds parsed success and failure times, minutes since success and whole hours failing.

    By default a time with a numeric offset does not parse (so it never makes a
    connector delayed); ``accept_offsets`` parses it.
    """
    success = parse_sync_time("succeeded_at", accept_offsets)
    failure = parse_sync_time("failed_at", accept_offsets)
    return (
        status.withColumn("success_ts", success)
        .withColumn("failure_ts", failure)
        .withColumn("minutes_since_success", minutes_between(as_of, F.col("success_ts")).cast("long"))
        .withColumn("hours_failing", hours_between(as_of, F.col("failure_ts")).cast("long"))
    )


def _last_success() -> Column:
    s = F.col("succeeded_at")
    return F.when(s.isNull() | (s == ""), F.lit("never")).otherwise(s)


def is_broken(states=params.BROKEN_STATES) -> Column:
    st = [s.lower() for s in states]
    return F.col("sync_state").isin(*st) | F.col("update_state").isin(*st)


def is_paused(states=params.BROKEN_STATES) -> Column:
    return ~is_broken(states) & (F.col("paused") | (F.col("sync_state") == "paused"))


def is_rescheduled(states=params.BROKEN_STATES) -> Column:
    return ~is_broken(states) & ~(F.col("paused") | (F.col("sync_state") == "paused")) & (
        F.col("sync_state") == "rescheduled"
    )


def is_delayed(as_of: Column, multiplier: float = params.DELAY_MULTIPLIER, states=params.BROKEN_STATES) -> Column:
    """Last success strictly older than frequency x multiplier minutes.

    Needs a non-zero frequency, a parsable success time, ``paused`` false and a
    sync state that is not broken; the update state is ignored.
    """
    st = [s.lower() for s in states]
    elapsed_micros = F.unix_micros(as_of) - F.unix_micros(F.col("success_ts"))
    limit_micros = F.col("sync_frequency").cast("double") * F.lit(float(multiplier)) * F.lit(60_000_000.0)
    return (
        F.col("sync_frequency").isNotNull()
        & (F.col("sync_frequency") != 0)
        & F.col("success_ts").isNotNull()
        & ~F.col("paused")
        & ~F.col("sync_state").isin(*st)
        & (elapsed_micros.cast("double") > limit_micros)
    )


def _alert_head(issue: str, severity: str):
    return [
        "connector_id",
        "connector_name",
        F.lit(HEALTH).alias("alert_type"),
        F.lit(issue).alias("issue"),
        F.lit(severity).alias("severity"),
    ]


def health_broken(stale: DataFrame, states=params.BROKEN_STATES) -> DataFrame:
    return stale.filter(is_broken(states)).select(
        *_alert_head("broken", "critical"), "sync_state", "hours_failing", _last_success().alias("last_success")
    )


def health_paused(stale: DataFrame, states=params.BROKEN_STATES) -> DataFrame:
    return stale.filter(is_paused(states)).select(*_alert_head("paused", "warning"), _last_success().alias("last_success"))


def health_rescheduled(stale: DataFrame, states=params.BROKEN_STATES) -> DataFrame:
    return stale.filter(is_rescheduled(states)).select(
        *_alert_head("rescheduled", "warning"), _last_success().alias("last_success")
    )


def health_delayed(
    stale: DataFrame, as_of: Column, multiplier: float = params.DELAY_MULTIPLIER, states=params.BROKEN_STATES
) -> DataFrame:
    return stale.filter(is_delayed(as_of, multiplier, states)).select(
        *_alert_head("delayed", "warning"),
        F.col("minutes_since_success").alias("minutes_elapsed"),
        "sync_frequency",
    )


def health_gauges(stale: DataFrame, as_of: Column) -> DataFrame:
    """Numbers of broken, delayed and paused connectors, from their status rows alone (one row always)."""
    return stale.agg(
        F.count_if(is_broken()).cast("long").alias("broken"),
        F.count_if(is_delayed(as_of)).cast("long").alias("delayed"),
        F.count_if(is_paused()).cast("long").alias("paused"),
    )


def group_health_summary(stale: DataFrame, groups: DataFrame, as_of: Column) -> DataFrame:
    """Per owning group: connectors seen and how many are broken, paused, rescheduled, delayed.

    Connector flags are aggregated by group (partial, then final), then matched to
    the group dimension; connectors of unknown groups form one extra row.
    """
    flags = stale.select(
        "group_id",
        is_broken().cast("int").alias("b"),
        is_paused().cast("int").alias("p"),
        is_rescheduled().cast("int").alias("r"),
        is_delayed(as_of).cast("int").alias("d"),
    )
    per_group = flags.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("connectors"),
        F.sum("b").cast("long").alias("broken"),
        F.sum("p").cast("long").alias("paused"),
        F.sum("r").cast("long").alias("rescheduled"),
        F.sum("d").cast("long").alias("delayed"),
    )
    counts = ["connectors", "broken", "paused", "rescheduled", "delayed"]
    known = groups.select("group_id", "name").join(per_group, "group_id", "left").select(
        "group_id", "name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )
    unknown = (
        per_group.join(groups.select("group_id"), "group_id", "left_anti")
        .agg(*[F.sum(c).cast("long").alias(c) for c in counts])
        .filter(F.col("connectors").isNotNull())
        .select(F.lit(None).cast("string").alias("group_id"), F.lit(None).cast("string").alias("name"), *counts)
    )
    return known.unionByName(unknown)
