"""Connected components of links between numbers, without gathering them anywhere.

Each round moves every link towards the smallest number around it (first to the larger
neighbours, then to the smaller ones) until each component is a star around its smallest
member. Rounds grow with the logarithm of a component's length. Every round's links are
written to the shared working folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwatch.session import fresh_dir
from syncwatch.sources.stores import materialize


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Links ``a > b``; tie each node's larger (or smaller) neighbours to the smallest one around it."""
    if large:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links
    least = sides.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    tied = sides.join(least, "a")
    if large:
        moved = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = tied.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x")).select("x.*")
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` of every number in ``links`` (``a, b``); the root is the smallest number of its component."""
    spark = links.sparkSession
    folder = fresh_dir(spark, "components")
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = materialize(spark, ordered, folder)
    seen = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
        current = materialize(spark, _stars(_stars(current, large=True), large=False), folder)
    roots = current.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
