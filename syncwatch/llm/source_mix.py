"""Mix sources to target weights by repeating documents.

Sizes are words. The mix as a whole is a multiple of all input, shared among sources by
weight; no source is repeated more than ``MAX_REPEATS`` times, and what a capped source cannot
take goes to the others by weight. A source's rate is its target over its size: each of its
documents is taken floor(rate) times, and once more where a hash of its id falls below the
fraction. Every source uses the one of ``SEEDS`` hash seeds that brings it nearest to its
target, so small sources are met as well, and reruns give the same mix.

A null source is a source of its own, last in order. Null text has size 0 and is taken like
any other document. Documents that share an id are taken equally often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncwatch.session import fresh_dir
from syncwatch.sources.stores import materialize

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0
SEEDS = 16
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def extra_copy(fraction: Column, seed: Column) -> Column:
    """1 with probability ``fraction``, by a hash of the seed and the document's id."""
    draw = F.pmod(F.xxhash64(seed.cast("int"), F.col("doc_id").cast("string")), F.lit(1 << 40)) / float(1 << 40)
    return F.when(draw < fraction, 1).otherwise(0)


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE, most: float = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target, rate`` from rows of ``source, size``.

    Sources fill up together, each at a speed of its weight, and stop at ``most`` times their
    size. In the order in which they stop, the first source that does not fix the level of
    all later ones. After the grouping there is one row for each source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.lit(list(weights)), (place % len(weights) + 1).cast("int"))
    sources = per_source.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    filled = sources.withColumn("level", (share * F.sum("source_size").over(whole) - before) / rest)
    free = F.col("level") * F.col("weight") <= F.col("cap")
    level = F.min(F.when(free, F.struct(F.col("cap") / F.col("weight"), F.col("level").alias("level")))).over(whole)["level"]
    target = F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    return filled.withColumn("target", target).select("source", "source_size", "target", rate.alias("rate"))


def plan_sources(sized: DataFrame) -> DataFrame:
    """``goal_source, source_size, target, rate, seed``: how each source of ``doc_id, source, size`` is taken."""
    goals = targets(sized).withColumnRenamed("source", "goal_source")
    rows = sized.join(goals, F.col("source").eqNullSafe(F.col("goal_source")))
    taken = [F.sum(F.col("size") * copies(F.lit(seed))) for seed in range(SEEDS)]
    trials = F.array(*[F.struct(F.abs(t - F.first("target")).alias("miss"), F.lit(k).alias("seed")) for k, t in enumerate(taken)])
    seeds = rows.groupBy("goal_source").agg(F.array_min(trials)["seed"].alias("seed"))
    return goals.alias("g").join(seeds.alias("s"), F.expr("g.goal_source <=> s.goal_source")).select("g.*", "seed")


def copies(seed: Column) -> Column:
    """How often a row with ``doc_id`` and its source's ``rate`` is taken."""
    whole = F.floor("rate")
    return (whole + extra_copy(F.col("rate") - whole, seed)).cast("int")


def _sized(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size``, written once to the shared working folder for the steps that read it."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return materialize(docs.sparkSession, sized, fresh_dir(docs.sparkSession, "source-mix"))


def plan_mix(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` for each row of ``docs`` (``doc_id, text, source``)."""
    sized = _sized(docs)
    rows = sized.join(plan_sources(sized), F.col("source").eqNullSafe(F.col("goal_source")))
    return rows.select("doc_id", "size", "source_size", "target", copies(F.col("seed")).alias("copies"))


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it."""
    spark = docs.sparkSession
    plan = plan_sources(_sized(docs)).select("goal_source", "rate", "seed")
    # Read from a table of known size, a short plan is joined without dealing out the texts.
    plan = materialize(spark, plan, fresh_dir(spark, "source-mix"))
    row = F.struct(*docs.columns).alias("row")
    rows = docs.select("doc_id", "source", row).join(plan, F.col("source").eqNullSafe(F.col("goal_source")))
    taken = rows.withColumn("copies", copies(F.col("seed"))).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
