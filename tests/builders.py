"""Small snapshot rows built inside tests. All names and values are made up for the tests."""

from __future__ import annotations

import datetime as _dt

from syncwatch import schemas

AS_OF = _dt.datetime(2025, 4, 1, 0, 0, tzinfo=_dt.timezone.utc)


def iso(t: _dt.datetime, suffix: str = "Z") -> str:
    return t.astimezone(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S") + suffix


CONNECTOR_ID = "amber_finch_low"


def connector(cid=CONNECTOR_ID, **changes) -> dict:
    """A healthy hourly connector; ``changes`` replace its fields by name, in ``status`` as well."""
    made = {
        "id": cid,
        "group_id": "north",
        "service": "ledger_feed",
        "schema": f"{cid} ledger",
        "paused": False,
        "succeeded_at": iso(AS_OF - _dt.timedelta(minutes=25)),
        "failed_at": None,
        "sync_frequency": 60,
        "status": {"sync_state": "syncing", "update_state": "in_time"},
    }
    for field, value in changes.items():
        place = made["status"] if field in made["status"] else made
        if field not in place:
            raise KeyError(field)
        place[field] = value
    return made


def sync(tables: dict | None, status: str = "SUCCESSFUL") -> dict:
    data = None if tables is None else {
        k: ({"rows_updated": v, "rows_inserted": None} if not isinstance(v, tuple) else {"rows_updated": v[0], "rows_inserted": v[1]})
        for k, v in tables.items()
    }
    return {"status": status, "data": data}


def snapshot_row(conn: dict, history: list, run: _dt.datetime = AS_OF - _dt.timedelta(minutes=58), landed_delay_s: int = 5):
    hour = run.strftime("%Y/%m/%d/%H")
    return {
        "object_key": f"raw/{hour}/{conn['id']}.json",
        "landed_at": (run + _dt.timedelta(seconds=landed_delay_s)).replace(tzinfo=None),
        "ingested_at": run.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00",
        "connector": conn,
        "history": history,
    }


def snapshots_df(spark, rows: list[dict]):
    return spark.createDataFrame(rows, schemas.SNAPSHOTS)


def series_rows(cid: str, table: str, counts: list[int], start: _dt.datetime | None = None) -> list[dict]:
    """One snapshot per hour whose newest successful sync holds ``table`` with the given counts."""
    start = start or (AS_OF - _dt.timedelta(hours=len(counts)))
    out = []
    for i, n in enumerate(counts):
        run = start + _dt.timedelta(hours=i, minutes=2)
        out.append(snapshot_row(connector(cid=cid), [sync({table: n})], run=run))
    return out
