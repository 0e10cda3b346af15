"""Per-series window features over observations.

All windows partition by series and order by ``sync_time``; the frames are counted
in rows and exclude the current row (the ``_7d``/``_30d`` names mean 7 and 30
rows). Selected together they plan as one exchange, one sort and one window pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncwatch import params, schemas

SERIES = ("connector_id", "table_name")
KEY = ("connector_id", "table_name", "sync_time")


def _series_window():
    return Window.partitionBy(*SERIES).orderBy("sync_time")


def lag_columns(x: str = "rows_updated") -> dict:
    w = _series_window()
    return {f"rows_lag{k}": F.lag(x, k).over(w) for k in (1, 2, 3)}


def change_columns(x: str = "rows_updated") -> dict:
    lag1 = F.lag(x, 1).over(_series_window())
    delta = F.coalesce(F.col(x) - lag1, F.lit(0)).cast("long")
    pct = F.when(lag1 > 0, (F.col(x) - lag1).cast("double") / lag1.cast("double") * F.lit(100.0)).otherwise(F.lit(0.0))
    return {"rows_delta": delta, "rows_pct_change": pct}


def _frame(size: int, frame: str):
    """The previous ``size`` rows, or with ``frame="days"`` the previous ``size`` days
    (strictly before the current row's time)."""
    if frame == "days":
        micros = F.unix_micros(F.col("sync_time"))
        return Window.partitionBy(*SERIES).orderBy(micros).rangeBetween(-int(size) * 86_400_000_000, -1)
    if frame != "rows":
        raise ValueError(f"frame must be 'rows' or 'days', not {frame!r}")
    return _series_window().rowsBetween(-int(size), -1)


def short_columns(x: str = "rows_updated", rows: int = params.SHORT_FRAME, frame: str = "rows") -> dict:
    w = _frame(rows, frame)
    return {
        "rolling_mean_7d": F.avg(x).over(w),
        "rolling_std_7d": F.stddev_samp(x).over(w),
        "rolling_min_7d": F.min(x).over(w).cast("long"),
        "rolling_max_7d": F.max(x).over(w).cast("long"),
    }


def long_columns(x: str = "rows_updated", rows: int = params.LONG_FRAME, frame: str = "rows") -> dict:
    w = _frame(rows, frame)
    return {"rolling_mean_30d": F.avg(x).over(w), "rolling_std_30d": F.stddev_samp(x).over(w)}


def z_expr(x: str = "rows_updated", mean: str = "rolling_mean_30d", std: str = "rolling_std_30d"):
    """(x - mean) / std when std is positive, else 0: a jump after a flat history scores 0."""
    return F.when(
        F.col(std).isNotNull() & (F.col(std) > 0), (F.col(x) - F.col(mean)) / F.col(std)
    ).otherwise(F.lit(0.0))


def calendar_columns(ts: str = "sync_time") -> dict:
    """Day of week (1 = Sunday), hour, weekend flag and ISO week, in UTC."""
    dow = F.dayofweek(ts)
    return {
        "day_of_week": dow.cast("int"),
        "hour_of_day": F.hour(ts).cast("int"),
        "is_weekend": F.when(dow.isin(1, 7), F.lit(1)).otherwise(F.lit(0)).cast("int"),
        "week_of_year": F.weekofyear(ts).cast("int"),
    }


def row_lags(obs: DataFrame) -> DataFrame:
    return obs.select(*KEY, "rows_updated", *[c.alias(n) for n, c in lag_columns().items()])


def row_change(obs: DataFrame) -> DataFrame:
    return obs.select(*KEY, *[c.alias(n) for n, c in change_columns().items()])


def rolling_short(obs: DataFrame) -> DataFrame:
    return obs.select(*KEY, *[c.alias(n) for n, c in short_columns().items()])


def rolling_long(obs: DataFrame) -> DataFrame:
    return obs.select(*KEY, *[c.alias(n) for n, c in long_columns().items()])


def z_score(obs: DataFrame) -> DataFrame:
    return obs.withColumns(long_columns()).select(*KEY, z_expr().alias("z_score"))


def calendar_features(obs: DataFrame) -> DataFrame:
    return obs.select(*KEY, *[c.alias(n) for n, c in calendar_columns().items()])


FILLED_WITH_ZERO = (
    "rows_lag1",
    "rows_lag2",
    "rows_lag3",
    "rolling_mean_7d",
    "rolling_std_7d",
    "rolling_mean_30d",
    "rolling_std_30d",
    "z_score",
    "rows_pct_change",
)


def feature_table(obs: DataFrame, frame: str = "rows") -> DataFrame:
    """The 22 feature columns of every observation.

    Windows read unfilled values; afterwards nulls become 0 in the lags, means,
    deviations, z-score and percent change. Rolling min and max keep their nulls.
    ``frame="days"`` measures the rolling frames in days instead of rows (the
    column names stay the same).
    """
    windowed = obs.withColumns(
        {**lag_columns(), **change_columns(), **short_columns(frame=frame), **long_columns(frame=frame)}
    )
    scored = windowed.withColumn("z_score", z_expr()).withColumns(calendar_columns())
    filled = scored.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0).cast(scored.schema[c].dataType)) for c in FILLED_WITH_ZERO}
    )
    return filled.select(*schemas.FEATURE_COLUMNS)


def latest_features(features: DataFrame) -> DataFrame:
    """Newest feature row of every series, however old, with the 17 model-input columns."""
    w = Window.partitionBy(*SERIES).orderBy(F.col("sync_time").desc())
    return (
        features.withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") == 1)
        .select(*schemas.MODEL_INPUT_COLUMNS)
    )


def furthest_from_history(latest: DataFrame, k: int = 20) -> DataFrame:
    """The k series whose latest count is furthest from their recent history (|z| descending).

    A top-k: each partition keeps its k best before one small merge. Scores are
    compared at 9 decimals so that floating-point noise in the deviation cannot
    reorder series whose scores are equal; those are ordered by name.
    """
    order = [F.round(F.abs("z_score"), 9).desc(), F.col("connector_id").asc(), F.col("table_name").asc()]
    top = latest.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "connector_id",
        "table_name",
        "sync_time",
        "rows_updated",
        "rolling_mean_30d",
        "z_score",
    )


def training_window(features: DataFrame, as_of, lookback_days: int = params.LOOKBACK_DAYS) -> DataFrame:
    """Feature rows with sync_time at or after ``as_of - lookback``, model-input columns only."""
    return features.filter(F.col("sync_time") >= as_of - F.expr(f"INTERVAL {int(lookback_days)} DAYS")).select(
        *schemas.MODEL_INPUT_COLUMNS
    )


def vector_expr(features=params.MODEL_FEATURES):
    """The model input vector: the thirteen features in fixed order as doubles, nulls as 0."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features])


def feature_vectors(window_rows: DataFrame, features=params.MODEL_FEATURES) -> DataFrame:
    """Training rows with their model input vectors."""
    return window_rows.select(*KEY, vector_expr(features).alias("features"))


def series_inventory(obs: DataFrame, min_samples: int = params.MIN_SAMPLES) -> DataFrame:
    """Per series: first and last time, count, last value, stale and trainable flags.

    Aggregated per series (partial then final), then the per-connector latest time
    is a window over the already series-partitioned aggregate.
    """
    per_series = obs.groupBy(*SERIES).agg(
        F.min("sync_time").alias("first_seen"),
        F.max("sync_time").alias("last_seen"),
        F.count(F.lit(1)).alias("n_obs"),
        F.max_by("rows_updated", "sync_time").alias("last_rows"),
    )
    connector_last = F.max("last_seen").over(Window.partitionBy("connector_id"))
    return per_series.select(
        *SERIES,
        "first_seen",
        "last_seen",
        "n_obs",
        "last_rows",
        (F.col("last_seen") < connector_last).alias("stale"),
        (F.col("n_obs") >= min_samples).alias("trainable"),
    )
