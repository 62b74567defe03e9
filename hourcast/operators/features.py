"""Lag, trailing-window and calendar features from one :class:`FeatureSpec`.

All frames of the table share one ``Window`` (partition by zone, order by time), so the
plan holds a single sort and window operator inside whole-stage code generation. Windows
look only backwards: a later count never changes an earlier row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.time import add_hours, calendar_columns, cyclical_hour, ntz_literal
from hourcast.spec import DEFAULT_SPEC, LIVE_LAGS, FeatureSpec


def _trailing(spec: FeatureSpec, k: int):
    w = Window.partitionBy(spec.key).orderBy(spec.time)
    return w.rowsBetween(-k, -1)


def _history_columns(spec: FeatureSpec) -> list[Column]:
    v = F.col(spec.value)
    w = Window.partitionBy(spec.key).orderBy(spec.time)
    zero = spec.warmup == "zero"
    cols = []
    for n in spec.lags:
        lag = F.lag(v, n).over(w)
        cols.append((F.coalesce(lag, F.lit(0)) if zero else lag).cast("long").alias(f"lag_{n}"))
    for k in spec.means:
        f = _trailing(spec, k)
        if zero:
            mean = F.coalesce(F.sum(v).over(f), F.lit(0)).cast("double") / k
        else:
            mean = F.when(F.count(v).over(f) == k, F.avg(v).over(f))
        cols.append(mean.cast("double").alias(f"rolling_mean_{k}"))
    for k in spec.stds:
        f = _trailing(spec, k)
        if zero:
            s = F.coalesce(F.sum(v).over(f), F.lit(0)).cast("double")
            s2 = F.coalesce(F.sum(v * v).over(f), F.lit(0)).cast("double")
            var = (s2 - s * s / k) / (k - 1)
            std = F.sqrt(F.when(var < 0, F.lit(0.0)).otherwise(var))
        else:
            std = F.when(F.count(v).over(f) == k, F.stddev_samp(v).over(f))
        cols.append(std.cast("double").alias(f"rolling_std_{k}"))
    return cols


def feature_table(panel: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Panel plus calendar, cyclical-hour, lag and trailing-window columns.

    The panel must be dense (one row per bucket per zone), so row offsets are hours.
    With ``warmup="drop"`` rows whose features reach before the zone's first bucket are
    removed (the first ``spec.horizon`` rows of each zone); with ``"zero"`` those hours count 0.
    """
    t = spec.time
    cal = calendar_columns(t, spec.weekday_base)
    out = panel.select(
        F.col(spec.key).cast("int").alias(spec.key), t, F.col(spec.value).cast("long").alias(spec.value),
        *cal, *_history_columns(spec), *cyclical_hour(F.hour(t)))
    if spec.warmup == "drop":
        out = out.dropna(subset=spec.feature_columns())
    return out.select(spec.key, t, spec.value, *spec.table_columns())


def snapshot_from_counts(counts: DataFrame, spec_lags=LIVE_LAGS, means=(3, 6, 12), std_k: int = 6,
                         end=None) -> DataFrame:
    """Serving record per zone rebuilt from hourly counts, as the live path emits it.

    ``B`` is each zone's latest bucket (before ``end`` when given); features use the closed
    hours before ``B`` only, with hours without trips counting 0. Built with one
    conditional aggregate per zone: the counts are joined to their zone's ``B`` (a table of
    one row per zone) and only the ``max(lags)`` hours before it contribute.
    """
    if end is not None:
        counts = counts.where(F.col("time_bucket") < ntz_literal(end))
    latest = counts.groupBy("zone_id").agg(F.max("time_bucket").alias("bucket"))
    reach = max([*spec_lags, *means, std_k])
    near = (counts.join(latest, "zone_id")
            .where(F.col("time_bucket") >= add_hours("bucket", -reach)))
    c, b, tb = F.col("trip_count").cast("double"), F.col("bucket"), F.col("time_bucket")

    def in_last(k: int) -> Column:
        return (tb >= add_hours(b, -k)) & (tb < b)

    aggs = [F.coalesce(F.sum(F.when(tb == add_hours(b, -n), F.col("trip_count"))), F.lit(0))
            .cast("long").alias(f"lag_{n}") for n in spec_lags]
    aggs += [(F.coalesce(F.sum(F.when(in_last(k), c)), F.lit(0.0)) / k).alias(f"rolling_mean_{k}")
             for k in means]
    aggs += [F.coalesce(F.sum(F.when(in_last(std_k), c)), F.lit(0.0)).alias("_s"),
             F.coalesce(F.sum(F.when(in_last(std_k), c * c)), F.lit(0.0)).alias("_s2")]
    agg = near.groupBy("zone_id", "bucket").agg(*aggs)
    var = (F.col("_s2") - F.col("_s") * F.col("_s") / std_k) / (std_k - 1)
    return _live_record(agg.withColumn(f"rolling_std_{std_k}",
                                       F.sqrt(F.when(var < 0, F.lit(0.0)).otherwise(var))),
                        spec_lags, means, std_k)


def snapshot_from_history(state: DataFrame, history: str = "history", bucket: str = "bucket",
                          spec_lags=LIVE_LAGS, means=(3, 6, 12), std_k: int = 6) -> DataFrame:
    """Serving record from a closed-hour history array (oldest first), as the stream keeps it."""
    h = F.col(history)
    aggs = [F.element_at(h, -n).cast("long").alias(f"lag_{n}") for n in spec_lags]
    for k in means:
        aggs.append((F.aggregate(F.slice(h, -k, k), F.lit(0).cast("long"), lambda acc, x: acc + x)
                     .cast("double") / k).alias(f"rolling_mean_{k}"))
    window = F.slice(h, -std_k, std_k)
    mean = F.aggregate(window, F.lit(0.0), lambda acc, x: acc + x) / std_k
    ss = F.aggregate(window, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    aggs.append(F.sqrt(ss / (std_k - 1)).alias(f"rolling_std_{std_k}"))
    return _live_record(state.select("zone_id", F.col(bucket).alias("bucket"), *aggs),
                        spec_lags, means, std_k)


def features_at_events(counts: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Lags and trailing statistics for every hour of ``counts`` (``zone_id, hour_index, events``, hours
    with events only), the hours between counting 0: ``zone_id, hour_index, lag_*, rolling_*``.

    Frames reach back by hours and not by rows, so no row is needed for an hour without events."""
    zone = Window.partitionBy("zone_id").orderBy("hour_index")
    n = F.col("events").cast("double")

    def total(value: Column, first: int, last: int) -> Column:
        return F.coalesce(F.sum(value).over(zone.rangeBetween(-first, -last)), F.lit(0.0))

    cols = [total(n, k, k).cast("long").alias(f"lag_{k}") for k in spec.lags]
    cols += [(total(n, k, 1) / k).alias(f"rolling_mean_{k}") for k in spec.means]
    cols += [F.sqrt(F.greatest(F.lit(0.0), (total(n * n, k, 1) - total(n, k, 1) * total(n, k, 1) / k) / (k - 1))).alias(f"rolling_std_{k}") for k in spec.stds]
    return counts.select("zone_id", "hour_index", *cols)


LIVE_RECORD_COLUMNS = (
    ["zone_id", "bucket", "hour_of_day", "day_of_week", "is_weekend"]
    + [f"lag_{n}" for n in LIVE_LAGS]
    + ["rolling_mean_3", "rolling_mean_6", "rolling_mean_12", "rolling_std_6", "hour_sin", "hour_cos"]
)


def _live_record(df: DataFrame, spec_lags, means, std_k) -> DataFrame:
    cal = calendar_columns("bucket", base=0, weekend_as_int=True)
    cols = (["zone_id", "bucket", *cal] + [f"lag_{n}" for n in spec_lags]
            + [f"rolling_mean_{k}" for k in means] + [f"rolling_std_{std_k}", *cyclical_hour(F.hour("bucket"))])
    return df.select(F.col("zone_id").cast("int").alias("zone_id"), *cols[1:])
