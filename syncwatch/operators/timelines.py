"""Timelines of connectors: hours without a snapshot, and outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncwatch import params
from syncwatch.functions.times import minutes_between
from syncwatch.sources import snapshots as snap


def landing_gaps(current: DataFrame, as_of: Column) -> DataFrame:
    """Runs of hours in which a connector has no snapshot, from its first one to ``as_of``.

    ``current`` needs ``connector_id`` and ``ingested_ts``. ``n_run_hours`` counts the
    hours in which no connector landed. To count them without listing every missing
    hour, each landed hour gets its position among all landed hours: the positions
    skipped between two of a connector's hours are the runs that others had.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    landed = (
        current.filter(F.col("connector_id").isNotNull() & (F.col("ingested_ts") < as_of))
        .select("connector_id", F.date_trunc("hour", "ingested_ts").alias("hour"))
        .distinct()
    )
    # One row per hour of the calendar, however many connectors there are.
    runs = landed.select("hour").distinct()
    runs = runs.withColumns(
        {
            "position": F.row_number().over(Window.orderBy("hour")).cast("long"),
            "n_runs": F.count(F.lit(1)).over(Window.partitionBy()),
        }
    )
    end = F.date_trunc("hour", as_of - F.expr("INTERVAL 1 MICROSECOND")) + hour
    following = Window.partitionBy("connector_id").orderBy("hour")
    steps = (
        landed.join(runs, "hour")
        .withColumn("next_hour", F.lead("hour").over(following))
        .withColumn("next_position", F.coalesce(F.lead("position").over(following), F.col("n_runs") + 1))
    )
    until = F.coalesce("next_hour", end)
    missing = ((F.unix_seconds(until) - F.unix_seconds("hour")) / 3600).cast("long") - 1
    return steps.filter(missing > 0).select(
        "connector_id",
        (F.col("hour") + hour).alias("gap_start"),
        (until - hour).alias("gap_end"),
        missing.alias("n_hours"),
        (missing - (F.col("next_position") - F.col("position") - 1)).alias("n_run_hours"),
        F.col("next_hour").isNull().alias("still_open"),
    )


def connector_states(snapshots: DataFrame, states=params.BROKEN_STATES) -> DataFrame:
    """Whether each current snapshot reports a broken state; only these fields are shuffled."""
    status = F.col("connector.status")
    broken = [F.coalesce(F.lower(status[f]).isin(*states), F.lit(False)) for f in ("sync_state", "update_state")]
    return snap.pick_current(
        snap.with_run_time(snapshots).select(
            "object_key",
            "landed_at",
            "ingested_ts",
            F.struct(F.col("connector.id").alias("id")).alias("connector"),
            (broken[0] | broken[1]).alias("down"),
        )
    )


def outages(states: DataFrame, as_of: Column) -> DataFrame:
    """Series of successive broken snapshots of a connector, with the snapshot that ended each.

    Of several snapshots with one run time, the one that the health rules would read counts.
    """
    at_once = Window.partitionBy("connector_id").orderBy("ingested_ts", snap.names_connector().desc(), "object_key")
    in_time = Window.partitionBy("connector_id").orderBy("ingested_ts")
    rows = (
        states.filter(F.col("connector.id").isNotNull() & (F.col("ingested_ts") <= as_of))
        .withColumn("connector_id", F.col("connector.id"))
        .withColumn("_before", F.lag("ingested_ts").over(at_once))
        .filter(F.col("_before").isNull() | (F.col("_before") < F.col("ingested_ts")))
        .select("connector_id", "ingested_ts", "down")
    )
    numbered = rows.withColumn("next_ts", F.lead("ingested_ts").over(in_time)).withColumn(
        "n_up", F.count_if(~F.col("down")).over(in_time)
    )
    found = (
        numbered.filter("down")
        .groupBy("connector_id", "n_up")
        .agg(
            F.min("ingested_ts").alias("started_at"),
            F.max_by("next_ts", "ingested_ts").alias("recovered_at"),
            F.count(F.lit(1)).alias("n_snapshots"),
        )
    )
    minutes = minutes_between(F.coalesce("recovered_at", as_of), F.col("started_at")).cast("long")
    return found.select("connector_id", "started_at", "recovered_at", "n_snapshots", minutes.alias("down_minutes"))
