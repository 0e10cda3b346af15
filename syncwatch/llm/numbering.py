"""Positions of rows within their group, without any task that sees a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncwatch.sources.stores import materialize


def numbered(rows: DataFrame, group: str, order: list[Column], folder: str) -> DataFrame:
    """Adds ``position`` (from 0) in the group, which is not null, and the group's ``size``.

    Rows are dealt out by ranges, so a large group is split. The ranges are written under ``folder``
    before they are counted: dealt out again, they could fall otherwise.
    """
    dealt = rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(group, *order)
    dealt = dealt.withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
    dealt = materialize(rows.sparkSession, dealt, folder)
    parts = dealt.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(group)
    earlier = F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    shift = parts.select(
        group, "_part", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size")
    )
    placed = dealt.join(shift, [group, "_part"]).withColumn("position", F.col("_at") + F.col("_shift"))
    return placed.drop("_part", "_at", "_shift")
