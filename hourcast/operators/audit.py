"""Load audits and demand profiles over the trip files and the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.time import ntz_literal

from hourcast.operators.cleaning import TimeRange, file_month, valid_zone


def duplicate_trips(trips_full: DataFrame) -> DataFrame:
    """Groups of rows equal in every column but ``trip_id`` and ``source_file`` (nulls equal),
    with at least two rows.

    Two phases keep the shuffle narrow: first only a 64-bit hash of the compared columns is
    counted (8 bytes per row instead of the whole row); then the rows whose hash occurs more
    than once (the few candidates) are grouped on their actual values, so a hash collision
    can add a candidate but never merge different rows. A null-aware hash keeps null and
    value apart.
    """
    keys = [c for c in trips_full.columns if c not in ("trip_id", "source_file")]
    tagged = [F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")) for c in keys]
    h = F.xxhash64(*tagged)
    hashed = trips_full.withColumn("_h", h)
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= 2).select("_h")
    candidates = hashed.join(repeated, "_h", "left_semi")
    return (candidates.groupBy(*keys)
            .agg(F.min("trip_id").alias("first_trip_id"), F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("source_file").cast("int").alias("files"))
            .where(F.col("copies") >= 2)
            .select("first_trip_id", "copies", "files"))


def source_file_profile(trips: DataFrame, rng: TimeRange) -> DataFrame:
    """Per delivered file: rows, clean rows (bounds from all names), rows outside the month the
    name states, and pickup bounds. A handful of files hold all rows, so the map-side partial
    aggregate does the work and the shuffle carries one row per file per task."""
    t, z = F.col("pickup_datetime"), F.col("pu_location_id")
    start, end = ntz_literal(rng.start), ntz_literal(rng.end)
    clean = t.isNotNull() & z.isNotNull() & valid_zone(z) & t.between(start, end)
    month = file_month("source_file")
    outside = t.isNotNull() & ((t < month.cast("timestamp_ntz"))
                               | (t >= F.add_months(month, 1).cast("timestamp_ntz")))
    return (trips.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(clean).alias("clean_rows"),
                 F.first(month.isNotNull()).alias("_monthly"), F.count_if(outside).alias("_outside"),
                 F.min("pickup_datetime").alias("min_pickup"), F.max("pickup_datetime").alias("max_pickup"))
            .select("source_file", "rows", "clean_rows",
                    F.when(F.col("_monthly"), F.col("_outside")).alias("outside_month"),
                    "min_pickup", "max_pickup"))


def borough_hourly(counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Hourly pickups and active zones per borough (null borough: unknown or unnamed)."""
    dim = zones.select(F.col("location_id").cast("int").alias("zone_id"), "borough")
    return (counts.join(dim, "zone_id", "left")
            .groupBy("borough", "time_bucket")
            .agg(F.sum("trip_count").cast("long").alias("trips"), F.count(F.lit(1)).alias("zones")))


def weekly_profile(panel: DataFrame) -> DataFrame:
    """Mean demand per zone, ISO weekday and hour, zero hours included."""
    return (panel.groupBy("zone_id", (F.weekday("time_bucket") + 1).cast("int").alias("weekday"),
                          F.hour("time_bucket").cast("int").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("hours"), F.avg("trip_count").alias("mean_trips")))


def demand_quantiles(panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of hourly demand per zone (rank error at most n / accuracy),
    from mergeable per-task sketches: no zone's hours are gathered in one place."""
    q = F.percentile_approx("trip_count", [0.5, 0.9, 0.99], accuracy)
    return (panel.groupBy("zone_id")
            .agg(F.count(F.lit(1)).alias("hours"), q.alias("_q"))
            .select("zone_id", "hours", *[F.col("_q")[i].cast("long").alias(n)
                                          for i, n in enumerate(["p50", "p90", "p99"])]))


def hourly_volume(events: DataFrame) -> DataFrame:
    """Events per hour and the running total in hour order (one row per hour)."""
    per_hour = events.groupBy("hour").agg(F.count(F.lit(1)).alias("events"))
    running = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return per_hour.select("hour", "events", F.sum("events").over(running).alias("published"))
