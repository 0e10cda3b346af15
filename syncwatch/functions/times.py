"""Time parsing and partition naming as column expressions.

Parsing is written with an explicit UTC offset in the pattern, so results do not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, 'T', time, optional 1-6 digit fraction, then 'Z' or '+00:00'.
_RUN_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)$"
# After trailing 'Z' characters are removed: date 'T' time with an optional fraction.
_BARE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_run_time(c) -> Column:
    """A landing run time (``ingested_at``) as a timestamp, or null when malformed."""
    s = _col(c)
    return F.when(s.rlike(_RUN_TIME), F.try_to_timestamp(s, F.lit(_PATTERN)))


_OFFSET_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?[+-][0-9]{2}:[0-9]{2}$"


def parse_sync_time(c, accept_offsets: bool = False) -> Column:
    """A connector's success or failure time: trailing 'Z's removed, then a bare UTC time.

    Strings with a numeric offset such as '+00:00' give null unless
    ``accept_offsets`` is set, in which case the offset is applied.
    """
    s = F.regexp_replace(_col(c), "Z+$", "")
    bare = F.when(s.rlike(_BARE_TIME), F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit(_PATTERN)))
    if not accept_offsets:
        return bare
    return F.coalesce(bare, F.when(s.rlike(_OFFSET_TIME), F.try_to_timestamp(s, F.lit(_PATTERN))))


def ts_literal(value: _dt.datetime | str) -> Column:
    """A UTC timestamp literal independent of the session zone."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def minutes_between(later: Column, earlier: Column) -> Column:
    """Whole minutes from ``earlier`` to ``later``, floored."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000))


def hours_between(later: Column, earlier: Column) -> Column:
    """Whole hours from ``earlier`` to ``later``, floored."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000))


def hour_path(ts: Column) -> Column:
    """'YYYY/MM/DD/HH' of a timestamp in UTC."""
    return F.date_format(ts, "yyyy/MM/dd/HH")


def feature_partition(ts: Column) -> Column:
    """'YYYY-MM-DD-HH' of a timestamp in UTC: the feature store's ``dt``."""
    return F.date_format(ts, "yyyy-MM-dd-HH")


def raw_key(ts: Column, connector_id: Column) -> Column:
    """Object key of a landed snapshot: 'raw/<hour path>/<connector id>.json'."""
    return F.concat(F.lit("raw/"), hour_path(ts), F.lit("/"), connector_id, F.lit(".json"))


def iso_run_time(ts: Column) -> Column:
    """A run time as ISO text with microseconds and '+00:00'."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
