"""Health and row-volume rules on small built inputs, including boundary cases."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F
from syncwatch.operators import rowrules
from syncwatch.sources import snapshots as snap

from .builders import AS_OF, connector, snapshot_row, snapshots_df, sync


def _rows(spark, pairs, **kw):
    """pairs: {table: (previous, current)}; None means absent from that sync."""
    prev = {t: p for t, (p, c) in pairs.items() if p is not None}
    cur = {t: c for t, (p, c) in pairs.items() if c is not None}
    row = snapshot_row(connector(cid="c1", schema="conn1"), [sync(cur), sync(prev)])
    newest = snap.current_snapshots(snapshots_df(spark, [row]))
    out = rowrules.row_candidates(rowrules.sync_pair_align(newest), **kw).collect()
    return {r["table_name"]: (r["issue"], r["severity"], r["pct_change"]) for r in out}


def test_zero_rows_is_critical(spark):
    assert _rows(spark, {"s.t": (1000, 0)}) == {"s.t": ("zero", "critical", -100.0)}


def test_drop_thresholds(spark):
    got = _rows(spark, {"a": (1000, 801), "b": (1000, 800), "c": (1000, 501), "d": (1000, 500), "e": (1000, 100)})
    assert "a" not in got
    assert got["b"][:2] == ("drop", "warning")
    assert got["c"][:2] == ("drop", "warning")
    assert got["d"][:2] == ("drop", "critical")
    assert got["e"][0] == "drop"


def test_spike_threshold(spark):
    got = _rows(spark, {"a": (1000, 2999), "b": (1000, 3000)})
    assert "a" not in got and got["b"][:2] == ("spike", "warning")


def test_new_table_and_zero_previous_never_alert(spark):
    assert _rows(spark, {"a": (0, 500), "b": (None, 500)}) == {}


def test_vanished_table_counts_as_zero(spark):
    assert _rows(spark, {"s.t": (1000, None), "s.u": (5, 5)})["s.t"][:2] == ("zero", "critical")


def test_zero_rule_off_gives_full_drop(spark):
    assert _rows(spark, {"s.t": (1000, 0)}, zero_rule=False) == {"s.t": ("drop", "critical", -100.0)}


def test_rules_use_inserted_when_updated_is_zero(spark):
    row = snapshot_row(connector(cid="c1"), [sync({"t": (0, 7)}), sync({"t": (1000, None)})])
    newest = snap.current_snapshots(snapshots_df(spark, [row]))
    aligned = rowrules.sync_pair_align(newest).collect()
    assert aligned[0]["current_rows"] == 7


def test_lower_case_success_used_by_rules(spark):
    row = snapshot_row(connector(cid="c1"), [sync({"t": 100}, "successful"), sync({"t": 1000})])
    newest = snap.current_snapshots(snapshots_df(spark, [row]))
    assert rowrules.last_two_syncs(newest).count() == 2


def test_fewer_than_two_usable_syncs_yield_nothing(spark):
    row = snapshot_row(connector(cid="c1"), [sync({"t": 100}), sync(None), sync({}, "SUCCESSFUL"), sync({"t": 5}, "FAILED")])
    newest = snap.current_snapshots(snapshots_df(spark, [row]))
    assert rowrules.last_two_syncs(newest).count() == 0


def test_offset_times_parse_when_accepted(spark):
    from syncwatch.functions.times import parse_sync_time

    df = spark.createDataFrame([("2025-03-31T20:00:00+00:00",), ("2025-03-31T20:00:00Z",), ("2025-03-31T20:00:00ZZ",), ("bad",)], "s string")
    strict = [r[0] for r in df.select(parse_sync_time("s")).collect()]
    loose = [r[0] for r in df.select(parse_sync_time("s", accept_offsets=True)).collect()]
    assert strict[0] is None and strict[1] is not None and strict[2] is not None and strict[3] is None
    assert loose[0] == loose[1] and loose[3] is None
