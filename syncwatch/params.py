"""Default parameters of the monitor.

Every operator takes these as keyword arguments; the values here are the
defaults the jobs use when nothing else is given.
"""

from __future__ import annotations

import datetime as _dt

# Reference time of the batch jobs (UTC).
AS_OF = _dt.datetime(2025, 4, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

# The second landing period: its first hour and the reference time of jobs that read it.
LATER_START = _dt.datetime(2025, 6, 29, tzinfo=_dt.timezone.utc)
LATER_AS_OF = _dt.datetime(2025, 7, 1, tzinfo=_dt.timezone.utc)

# Row-volume rules: percent thresholds and the hard critical cut of a drop.
DROP_THRESHOLD_PCT = 20.0
SPIKE_THRESHOLD_PCT = 200.0
CRITICAL_DROP_PCT = 50.0
ZERO_RULE = True

# Health rules.
DELAY_MULTIPLIER = 2.0
BROKEN_STATES = ("error", "broken", "incomplete", "failed")

# Alert suppression and pending model alerts.
SUPPRESS_MINUTES = 60
PENDING_ML_HOURS = 2
HISTORY_DEPTH_RULES = 5

# Models.
CONTAMINATION = 0.05
N_TREES = 100
ANOMALY_THRESHOLD = -0.1
FOREST_SEED = 42
FORECAST_HORIZON_HOURS = 24
INTERVAL_WIDTH = 0.95
CHANGEPOINT_PRIOR_SCALE = 0.05
LOOKBACK_DAYS = 90
MIN_SAMPLES = 30

# Rolling frames are counted in rows (the previous 7 and 30 observations).
SHORT_FRAME = 7
LONG_FRAME = 30

# The thirteen model features, in the order the vector uses.
MODEL_FEATURES = (
    "rows_updated",
    "rows_pct_change",
    "z_score",
    "rolling_mean_7d",
    "rolling_std_7d",
    "rolling_mean_30d",
    "rolling_std_30d",
    "rows_lag1",
    "rows_lag2",
    "rows_lag3",
    "day_of_week",
    "hour_of_day",
    "is_weekend",
)

# Digest e-mail lists at most this many rule alerts.
DIGEST_MAX_ROWS = 50
