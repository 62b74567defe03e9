"""The monthly load: a new trip file is merged into a stored panel and feature table.

Both tables are stored by month. A load finds the cells that the new file adds or corrects, from
that file and the few trips past the range covered so far, and rewrites only the months that
hold such a cell, or a feature that looks back on one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.time import ntz_literal
from hourcast.operators import cleaning, features, panel
from hourcast.session import ensure_checkpoint_dir, store_dir
from hourcast.sources.tables import TRIP_RECORDS, oldest_file, read_trips
from hourcast.spec import DEFAULT_SPEC

CELL_SCHEMA = "zone_id int, time_bucket timestamp_ntz, trip_count long"


def newest_file(trips: DataFrame) -> str:
    """The latest monthly file name."""
    name = trips.where(cleaning.file_month("source_file").isNotNull()).agg(F.max("source_file")).first()[0]
    if name is None:
        raise ValueError("no trip file name of the form trips_YYYY-MM.parquet")
    return name


def changed_cells(stored: DataFrame, trips: DataFrame, newest: str, old: cleaning.TimeRange | None, new: cleaning.TimeRange) -> DataFrame:
    """``zone_id, time_bucket, old_count, new_count`` of the cells that a load adds or corrects.

    ``stored`` is the panel of the ``old`` range without the newest file's trips. Only that file and
    trips from the end of the old range on are read."""
    covered = old.end if old else new.start
    added = (F.col("source_file") == newest) | (F.col("pickup_datetime") >= ntz_literal(covered))
    counts = panel.hourly_counts(cleaning.clean_trips(trips.where(added), new)).checkpoint()
    known = stored.select("zone_id").distinct().withColumn("known", F.lit(True))
    zones = counts.select("zone_id").distinct().join(known, "zone_id", "full")
    step, last = F.expr("make_dt_interval(0, 1, 0, 0)"), ntz_literal(new.end - dt.timedelta(hours=1))
    first = F.when(F.col("known"), ntz_literal(covered)).otherwise(ntz_literal(new.start))
    hours = F.when(first <= last, F.sequence(first, last, step))
    grid = zones.select("zone_id", F.explode(hours).alias("time_bucket"), F.lit(0).cast("long").alias("trip_count"))
    inside = counts.where(F.col("time_bucket") < ntz_literal(new.end)).select("zone_id", "time_bucket", "trip_count")
    more = grid.unionByName(inside).groupBy("zone_id", "time_bucket").agg(F.sum("trip_count").alias("more"))
    return more.join(stored.withColumnRenamed("trip_count", "old_count"), ["zone_id", "time_bucket"], "left").select(
        F.col("zone_id").cast("int").alias("zone_id"), "time_bucket", "old_count", (F.coalesce("old_count", F.lit(0)) + F.col("more")).alias("new_count"))


class MonthlyTables:
    """A panel and its feature table, stored by month below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def exists(self, name: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}").drop("month")

    def panel(self) -> DataFrame:
        return self.read("panel") if self.exists("panel") else self.spark.createDataFrame([], CELL_SCHEMA)

    def _replace_months(self, rows: DataFrame, name: str) -> None:
        (rows.withColumn("month", month_of("time_bucket")).repartition("month", "zone_id").sortWithinPartitions("month", "zone_id", "time_bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{self.root}/{name}"))

    def load(self, name: str, find_changes) -> DataFrame:
        """Merges the cells that ``find_changes()`` returns, once for each name, and returns them.

        The cells are stored before they are merged, so a load that was cut short goes on with them."""
        if not self.exists(f"{name}/_SUCCESS"):
            find_changes().write.mode("overwrite").parquet(f"{self.root}/{name}")
        changes = self.spark.read.parquet(f"{self.root}/{name}")
        if not self.exists(f"{name}-merged/_SUCCESS"):
            self.merge(changes)
            self.spark.range(1).write.mode("overwrite").parquet(f"{self.root}/{name}-merged")
        return changes

    def merge(self, changes: DataFrame) -> None:
        """Puts changed cells into the panel and brings the features that depend on them up to date.
        Merging the same cells again changes nothing."""
        months = sorted(r[0] for r in changes.select(month_of("time_bucket")).distinct().collect())  # as many as months
        if not months:
            return
        stored = self.panel()
        new = changes.select("zone_id", "time_bucket", F.col("new_count").alias("trip_count"))
        kept = stored.where(month_of("time_bucket").isin(months)).join(new, ["zone_id", "time_bucket"], "left_anti")
        self._replace_months(kept.unionByName(new).checkpoint(), "panel")

        reach = dt.timedelta(hours=DEFAULT_SPEC.horizon)
        touched = F.array(month_of("time_bucket"), month_of(F.col("time_bucket") + F.expr(f"make_dt_interval(0, {DEFAULT_SPEC.horizon}, 0, 0)")))
        months = sorted(r[0] for r in changes.select(F.explode(touched)).distinct().collect())
        for first, last in spans(months):
            rows = self.panel().where(F.col("time_bucket").between(ntz_literal(first - reach), ntz_literal(last)))
            table = features.feature_table(rows, DEFAULT_SPEC).where(F.col("time_bucket") >= ntz_literal(first))
            self._replace_months(table, "features")


def month_of(bucket) -> Column:
    return F.substring((F.col(bucket) if isinstance(bucket, str) else bucket).cast("string"), 1, 7)


def spans(months: list[str]) -> list[tuple[dt.datetime, dt.datetime]]:
    """First and last hour of each run of consecutive months."""
    out: list[tuple[dt.datetime, dt.datetime]] = []
    for month in months:
        start = dt.datetime.strptime(month, "%Y-%m")
        end = (start + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(hours=1)
        if out and out[-1][1] + dt.timedelta(hours=1) == start:
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out


def load_month(tables: MonthlyTables, trips: DataFrame) -> DataFrame:
    """Merges the newest file of ``trips`` and returns the changed cells.

    The panel of the files before it is built first if it isn't stored. A file that has been merged
    before changes nothing and returns the same cells."""
    newest = newest_file(trips)
    earlier, new = trips.where(F.col("source_file") != newest), cleaning.resolve_range(trips)
    old = cleaning.resolve_range(earlier) if cleaning.month_range(earlier).first()["months"] else None

    def first_panel() -> DataFrame:
        counts = panel.hourly_counts(cleaning.clean_trips(earlier, old)).checkpoint()
        return panel.demand_panel(tables.spark, counts, old).select(
            F.col("zone_id").cast("int").alias("zone_id"), "time_bucket", F.lit(None).cast("long").alias("old_count"), F.col("trip_count").alias("new_count"))

    def changes() -> DataFrame:
        return changed_cells(tables.panel(), trips, newest, old, new).where("old_count is null or new_count > old_count")

    if old and not tables.exists("panel") or tables.exists("first/_SUCCESS"):
        tables.load("first", first_panel)
    return tables.load(newest.removesuffix(".parquet"), changes)


def monthly_panel_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the newest trip file into the stored monthly tables and lists every cell of the panel
    that it added (``old_count`` null) or corrected.

    The trip table grows by new files, so its oldest file tells it from another one at the same place."""
    ensure_checkpoint_dir(spark)
    root = store_dir(spark, data_dir, f"monthly-{oldest_file(spark, data_dir, TRIP_RECORDS)}")
    return load_month(MonthlyTables(spark, root), read_trips(spark, data_dir))
