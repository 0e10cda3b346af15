"""Each connector's newest snapshot, kept as objects land.

Hourly alert runs read one row per connector from here instead of every landed hour.
An update reads only the days whose objects it touches. When an object is replaced by
one of another connector, or by one from after the reference time, its former
connector falls back to an older snapshot, which is looked up by its narrow columns first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncwatch import schemas
from syncwatch.sources import snapshots as snap
from syncwatch.sources import stores

OBJECTS = T.StructType(
    [*schemas.SNAPSHOTS.fields, T.StructField("ingested_ts", T.TimestampType()), T.StructField("day", T.StringType())]
)


def _key_day() -> Column:
    """The day in an object's key, ``YYYYMMDD``; keys of another form share one partition."""
    day = F.regexp_extract("object_key", r"^raw/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return F.when(day == "", F.lit("other")).otherwise(F.replace(day, F.lit("/"), F.lit("")))


class NewestSnapshots:
    """Current objects by day, and the newest of them per connector.

    The newest table also holds objects from after the reference time, which a later
    run may need; readers pass their own time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.objects = f"{self.path}/objects"
        self.newest = stores.VersionedTable(spark, f"{self.path}/newest")

    def _objects(self) -> DataFrame:
        rows = stores.read_or_empty(self.spark, self.objects, OBJECTS)
        return rows.withColumn("day", F.col("day").cast("string"))

    def read(self, as_of: Column) -> DataFrame:
        """The newest snapshot of each connector at or before ``as_of``."""
        return snap.newest_per_connector(self.newest.read(OBJECTS), as_of)

    def update(self, landed: DataFrame, as_of: Column) -> None:
        """Merges newly landed objects; merging the same ones again changes nothing."""
        columns = OBJECTS.fieldNames()
        fresh = snap.current_snapshots(landed).withColumn("day", _key_day()).select(*columns)
        if stores.has_data(self.spark, self.objects):
            fresh = stores.materialize(self.spark, fresh, f"{self.path}/_staging")
            days = [r["day"] for r in fresh.select("day").distinct().collect()]
            if not days:
                return
            touched = F.col("day").isin(days)
            merged = snap.pick_current(self._objects().filter(touched).unionByName(fresh))
            merged = stores.materialize(self.spark, merged.select(*columns), f"{self.path}/_staging")
            self._replace_days(merged)
        else:  # the whole history, which meets no older objects: written once
            self._replace_days(fresh)
            merged = self._objects().select(*columns)

        rows, kept = merged, self.newest.read(OBJECTS)
        if kept is not None:
            rows = rows.unionByName(kept.filter(~touched)).unionByName(self._older(kept, merged, days, as_of))
        ahead = rows.filter(F.col("ingested_ts") > as_of)
        self.newest.write(snap.newest_per_connector(rows, as_of).unionByName(ahead).select(*columns))

    def _replace_days(self, rows: DataFrame) -> None:
        writer = rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day").parquet(self.objects)

    def _older(self, kept: DataFrame, merged: DataFrame, days: list[str], as_of: Column) -> DataFrame:
        """Snapshots of untouched days for connectors whose newest object is no longer theirs."""
        owner = F.col("connector.id").alias("owner")
        still = merged.filter(F.col("ingested_ts") <= as_of).select("object_key", owner)
        held = kept.filter(F.col("day").isin(days) & (F.col("ingested_ts") <= as_of)).select("object_key", owner)
        lost = held.join(still, ["object_key", "owner"], "left_anti").select("owner").distinct()
        lost = stores.materialize(self.spark, lost, f"{self.path}/_staging")
        others = self._objects().filter(~F.col("day").isin(days))
        if lost.isEmpty():
            return others.limit(0)
        narrow = others.select("object_key", "ingested_ts", "day", F.struct(F.col("connector.id").alias("id")).alias("connector"))
        narrow = narrow.join(lost, F.col("connector.id") == F.col("owner"), "left_semi")
        found = snap.newest_per_connector(narrow, as_of).select("object_key", "day")
        found = stores.materialize(self.spark, found, f"{self.path}/_staging")
        found_days = [r["day"] for r in found.select("day").distinct().collect()]
        return others.filter(F.col("day").isin(found_days)).join(found.select("object_key"), "object_key", "left_semi")
