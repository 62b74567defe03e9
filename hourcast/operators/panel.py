"""Hourly counts per zone and the dense zone-by-hour demand panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.time import floor_to_bucket, ntz_literal
from hourcast.operators.cleaning import TimeRange


def hourly_counts(clean: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """``(zone_id, time_bucket, trip_count)`` for buckets with trips.

    A hash aggregate with map-side partial counts: a hot zone is combined inside each
    task before the shuffle, so skew on the zone never reaches one reducer as raw rows.
    """
    return (clean
            .select("zone_id", floor_to_bucket("pickup_datetime", bucket_hours).alias("time_bucket"))
            .groupBy("zone_id", "time_bucket")
            .agg(F.count(F.lit(1)).alias("trip_count")))


def _spine_column(rng: TimeRange, bucket_hours: int = 1):
    step = F.expr(f"make_dt_interval(0, {bucket_hours}, 0, 0)")
    start = ntz_literal(rng.start)
    last = ntz_literal(rng.end) - step
    return F.explode(F.sequence(start, last, step))


def hour_spine(spark: SparkSession, rng: TimeRange, bucket_hours: int = 1) -> DataFrame:
    """Every bucket start in ``[start, end)``; its size is fixed by the range, not the data."""
    return spark.range(1).select(_spine_column(rng, bucket_hours).alias("time_bucket"))


def demand_panel(spark: SparkSession, counts: DataFrame, rng: TimeRange,
                 zones: DataFrame | None = None, bucket_hours: int = 1) -> DataFrame:
    """Dense ``(zone_id, time_bucket, trip_count)``: every zone x every bucket of the range.

    ``counts`` may contain a bucket at the range end; its zone joins the grid but the bucket
    itself counts nowhere. ``zones`` defaults to the zones seen in ``counts`` (derived from
    the already aggregated counts, so the trips are not scanned again).

    Each zone row expands into its own hour sequence (no join), and the zero grid is
    unioned with the counts and summed: one shuffle on the panel keys.
    """
    if zones is None:
        zones = counts.select("zone_id").distinct()
    grid = zones.select("zone_id", _spine_column(rng, bucket_hours).alias("time_bucket"),
                        F.lit(0).cast("long").alias("trip_count"))
    end = ntz_literal(rng.end)
    inside = counts.where(F.col("time_bucket") < end).select("zone_id", "time_bucket", "trip_count")
    return (grid.unionByName(inside)
            .groupBy("zone_id", "time_bucket")
            .agg(F.sum("trip_count").cast("long").alias("trip_count")))


def panel_profile(counts: DataFrame, panel: DataFrame) -> DataFrame:
    """One-row load profile of a panel build: clean trips (the sum of all hourly counts,
    a bucket at the range end included), non-zero buckets, and the panel's shape."""
    n = counts.agg(F.lit(1).alias("k"), F.sum("trip_count").cast("long").alias("clean_trips"),
                   F.count(F.lit(1)).alias("nonzero_buckets"))
    p = panel.agg(
        F.lit(1).alias("k"),
        F.count(F.lit(1)).alias("panel_rows"),
        F.count_if(F.col("trip_count") == 0).alias("zero_buckets"),
        F.countDistinct("zone_id").alias("zones"),
        F.countDistinct("time_bucket").alias("hours"),
        F.min("time_bucket").alias("first_bucket"),
        F.max("time_bucket").alias("last_bucket"),
    )
    return n.join(p, "k").drop("k")
