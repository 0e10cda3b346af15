"""Row-volume rules: compare each connector's two newest usable syncs per table.

Everything runs inside each connector's snapshot row (array and map functions),
so the rules add no shuffle beyond picking the newest snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwatch import params

ROW = "row_anomaly"


def _usable(item: Column) -> Column:
    data = item["data"]
    return (F.lower(item["status"]) == "successful") & data.isNotNull() & (F.size(data) > 0)


def usable_pair(newest: DataFrame, depth: int = params.HISTORY_DEPTH_RULES) -> DataFrame:
    """Adds ``usable``: the two newest usable syncs, with positions, among the first ``depth`` history items.

    Call it before choosing snapshots, so that two syncs and not the whole history
    travel; rows that carry ``usable`` already are returned as they are.
    """
    if "usable" in newest.columns:
        return newest
    head = F.slice(F.coalesce(F.col("history"), F.array()), 1, depth)
    indexed = F.transform(head, lambda x, i: F.struct(i.cast("int").alias("pos"), x.alias("item")))
    return newest.withColumn("usable", F.slice(F.filter(indexed, lambda e: _usable(e["item"])), 1, 2))


def last_two_syncs(newest: DataFrame, depth: int = params.HISTORY_DEPTH_RULES) -> DataFrame:
    """The two newest usable syncs (rank 1 current, rank 2 previous) of each connector."""
    pairs = usable_pair(newest, depth).filter(F.size("usable") >= 2)
    two = F.slice(F.col("usable"), 1, 2)
    return pairs.select(F.col("connector.id").alias("connector_id"), F.posexplode(two).alias("rank0", "u")).select(
        "connector_id",
        (F.col("rank0") + 1).cast("int").alias("rank"),
        F.col("u.pos").alias("history_pos"),
        F.size("u.item.data").cast("int").alias("n_tables"),
    )


def side(stats: Column) -> Column:
    """A table's count on one side: rows_updated if non-zero, else rows_inserted if non-zero, else 0."""
    up = stats["rows_updated"]
    ins = stats["rows_inserted"]
    return (
        F.when(up.isNotNull() & (up != 0), up)
        .when(ins.isNotNull() & (ins != 0), ins)
        .otherwise(F.lit(0))
        .cast("long")
    )


def sync_pair_align(newest: DataFrame, depth: int = params.HISTORY_DEPTH_RULES, extra=()) -> DataFrame:
    """Per connector with two usable syncs, one row per table in either sync; a missing side is 0."""
    pairs = usable_pair(newest, depth).filter(F.size("usable") >= 2)
    cur = F.col("usable")[0]["item"]["data"]
    prev = F.col("usable")[1]["item"]["data"]
    exploded = pairs.select(
        *extra,
        F.col("connector.id").alias("connector_id"),
        F.coalesce(F.col("connector.schema"), F.col("connector.id")).alias("connector_name"),
        cur.alias("_cur"),
        prev.alias("_prev"),
        F.explode(F.array_union(F.map_keys(cur), F.map_keys(prev))).alias("table_name"),
    )
    return exploded.select(
        *extra,
        "connector_id",
        "connector_name",
        "table_name",
        F.coalesce(side(F.try_element_at("_prev", F.col("table_name"))), F.lit(0)).cast("long").alias("previous_rows"),
        F.coalesce(side(F.try_element_at("_cur", F.col("table_name"))), F.lit(0)).cast("long").alias("current_rows"),
    )


def pct_change() -> Column:
    """((current - previous) / previous) * 100, in that order, in double."""
    return (F.col("current_rows") - F.col("previous_rows")).cast("double") / F.col("previous_rows").cast("double") * F.lit(
        100.0
    )


def issue_expr(
    drop_pct: float = params.DROP_THRESHOLD_PCT,
    spike_pct: float = params.SPIKE_THRESHOLD_PCT,
    zero_rule: bool = params.ZERO_RULE,
) -> Column:
    """The zero / drop / spike chain over previous_rows and current_rows; previous 0 never alerts."""
    pct = F.when(F.col("previous_rows") != 0, pct_change())
    zero = F.lit(bool(zero_rule)) & (F.col("current_rows") == 0) & (F.col("previous_rows") > 0)
    return (
        F.when(F.col("previous_rows") == 0, F.lit(None).cast("string"))
        .when(zero, F.lit("zero"))
        .when(pct <= -float(drop_pct), F.lit("drop"))
        .when(pct >= float(spike_pct), F.lit("spike"))
    )


def severity_expr(critical_pct: float = params.CRITICAL_DROP_PCT) -> Column:
    """Zero is critical; a drop of at least ``critical_pct`` is critical; the rest warn."""
    return (
        F.when(F.col("issue") == "zero", F.lit("critical"))
        .when((F.col("issue") == "drop") & (F.abs(F.col("pct_change")) >= float(critical_pct)), F.lit("critical"))
        .otherwise(F.lit("warning"))
    )


def row_candidates(
    pairs: DataFrame,
    drop_pct: float = params.DROP_THRESHOLD_PCT,
    spike_pct: float = params.SPIKE_THRESHOLD_PCT,
    critical_pct: float = params.CRITICAL_DROP_PCT,
    zero_rule: bool = params.ZERO_RULE,
    extra=(),
) -> DataFrame:
    """Row-volume alerts over aligned pairs."""
    staged = pairs.withColumn("issue", issue_expr(drop_pct, spike_pct, zero_rule)).filter(F.col("issue").isNotNull())
    staged = staged.withColumn("pct_change", F.when(F.col("issue") == "zero", F.lit(-100.0)).otherwise(pct_change()))
    return staged.select(
        *extra,
        "connector_id",
        "connector_name",
        "table_name",
        F.lit(ROW).alias("alert_type"),
        "issue",
        severity_expr(critical_pct).alias("severity"),
        "previous_rows",
        "current_rows",
        "pct_change",
    )


def rows_zero(pairs: DataFrame, **kw) -> DataFrame:
    return row_candidates(pairs, **kw).filter(F.col("issue") == "zero")


def rows_drop(pairs: DataFrame, **kw) -> DataFrame:
    return row_candidates(pairs, **kw).filter(F.col("issue") == "drop")


def rows_spike(pairs: DataFrame, **kw) -> DataFrame:
    return row_candidates(pairs, **kw).filter(F.col("issue") == "spike")
