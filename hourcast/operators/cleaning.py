"""Covered range from the file names, trip cleaning and the load validation record."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.time import floor_to_bucket, ntz_literal
from hourcast.spec import ZONE_MAX, ZONE_MIN

# Monthly trip file names that set the covered range: trips_YYYY-MM.parquet, month 01-12.
MONTHLY_FILE = r"^trips_(\d{4})-(0[1-9]|1[0-2])\.parquet$"


def file_month(name) -> Column:
    """First day of the month a monthly file name states, null for any other name."""
    c = F.col(name) if isinstance(name, str) else name
    matches = c.rlike(MONTHLY_FILE)
    year = F.regexp_extract(c, MONTHLY_FILE, 1).try_cast("int")
    month = F.regexp_extract(c, MONTHLY_FILE, 2).try_cast("int")
    return F.when(matches, F.make_date(year, month, F.lit(1)))


def month_range(trips: DataFrame, file_col: str = "source_file") -> DataFrame:
    """One row ``(range_start, range_end, months)`` from the distinct monthly file names.

    The aggregate is over distinct names only (partial aggregation keeps it to a handful
    of rows per task); ``range_end`` is the first day after the latest month.
    """
    months = (trips.select(file_month(file_col).alias("m")).where("m is not null").distinct())
    return months.agg(
        F.min("m").cast("timestamp_ntz").alias("range_start"),
        F.add_months(F.max("m"), 1).cast("timestamp_ntz").alias("range_end"),
        F.count("m").cast("int").alias("months"),
    )


@dataclass(frozen=True)
class TimeRange:
    start: dt.datetime
    end: dt.datetime
    months: int

    def hours(self) -> int:
        return int((self.end - self.start).total_seconds() // 3600)


def resolve_range(trips: DataFrame, file_col: str = "source_file") -> TimeRange:
    """Evaluate :func:`month_range` to literals (one aggregated row) so that later
    filters on the pickup time are pushed into the Parquet scan; fails when no name counts."""
    row = month_range(trips, file_col).first()
    if row is None or row["range_start"] is None:
        raise ValueError("no trip file name of the form trips_YYYY-MM.parquet")
    return TimeRange(row["range_start"], row["range_end"], row["months"])


def valid_zone(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.between(ZONE_MIN, ZONE_MAX)


def clean_trips(trips: DataFrame, rng: TimeRange) -> DataFrame:
    """Countable trips: known pickup time and zone, zone 1..263, pickup in [start, end]
    (both ends included). Repeated trips are kept; columns ``trip_id, zone_id, pickup_datetime``."""
    start, end = ntz_literal(rng.start), ntz_literal(rng.end)
    return (trips
            .where(F.col("pickup_datetime").isNotNull() & F.col("pu_location_id").isNotNull())
            .where(valid_zone("pu_location_id"))
            .where(F.col("pickup_datetime").between(start, end))
            .select("trip_id", F.col("pu_location_id").cast("int").alias("zone_id"),
                    "pickup_datetime"))


REASONS = ("null_pickup_time", "null_zone", "zone_out_of_range", "time_out_of_range", "kept")


def validation_summary(trips: DataFrame, rng: TimeRange) -> DataFrame:
    """Rows per first broken cleaning rule, all five reasons present (0 when none).

    One aggregate with a count per reason, then unpivoted: a single scan, no shuffle
    beyond the one-row final aggregate.
    """
    start, end = ntz_literal(rng.start), ntz_literal(rng.end)
    t, z = F.col("pickup_datetime"), F.col("pu_location_id")
    reason = (F.when(t.isNull(), "null_pickup_time")
              .when(z.isNull(), "null_zone")
              .when(~valid_zone(z), "zone_out_of_range")
              .when((t < start) | (t > end), "time_out_of_range")
              .otherwise("kept"))
    counts = trips.select(reason.alias("reason")).agg(
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS])
    stack = ", ".join(f"'{r}', `{r}`" for r in REASONS)
    return counts.selectExpr(f"stack({len(REASONS)}, {stack}) as (reason, row_count)")


def replay_events(trips: DataFrame) -> DataFrame:
    """Trips that can be published as events: known time and valid zone, no time bounds,
    so stray years reach the stream as they would in production."""
    return (trips
            .where(F.col("pickup_datetime").isNotNull() & F.col("pu_location_id").isNotNull())
            .where(valid_zone("pu_location_id"))
            .select(F.col("pu_location_id").cast("int").alias("zone_id"),
                    F.col("pickup_datetime").alias("event_time"),
                    floor_to_bucket("pickup_datetime").alias("hour")))
