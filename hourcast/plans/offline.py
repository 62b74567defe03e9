"""Offline jobs over the trip files: range, cleaning, counts, the demand panel, features.

Each public function takes ``(spark, data_dir)`` where ``data_dir`` holds the input tables
and returns a DataFrame. Jobs that store a table write it below the session's shared
folder (:func:`hourcast.session.store_dir`), replacing the previous version.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import cleaning, features, panel
from hourcast.session import ensure_checkpoint_dir, store_dir
from hourcast.sources.tables import TRIP_RECORDS, read_trips, table_version
from hourcast.spec import CANDIDATE_SPEC, DEFAULT_SPEC, FeatureSpec


log = logging.getLogger("hourcast")


def _trips_and_range(spark: SparkSession, data_dir: str):
    trips = read_trips(spark, data_dir)
    return trips, cleaning.resolve_range(trips)


def source_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covered range of the trip data from the monthly file names; fails when none match."""
    trips = read_trips(spark, data_dir)
    rng = cleaning.resolve_range(trips)
    return spark.createDataFrame([(rng.start, rng.end, rng.months)],
                                 "range_start timestamp_ntz, range_end timestamp_ntz, months int")


def clean_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that can be counted, with the zone as ``zone_id``."""
    trips, rng = _trips_and_range(spark, data_dir)
    return cleaning.clean_trips(trips, rng)


def trip_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dropped by each cleaning rule (first rule broken) and rows kept."""
    trips, rng = _trips_and_range(spark, data_dir)
    return cleaning.validation_summary(trips, rng)


def hourly_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per zone and hour, hours with trips only (a bucket at the range end included)."""
    trips, rng = _trips_and_range(spark, data_dir)
    return panel.hourly_counts(cleaning.clean_trips(trips, rng)).select("zone_id", "time_bucket", "trip_count")


def demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense zone-by-hour panel.

    The hourly counts (at most zones x hours rows) are checkpointed to the shared folder
    first: the zone list and the counts then both come from that small table, so the trip
    files are scanned once for the counts instead of once per use.
    """
    trips, rng = _trips_and_range(spark, data_dir)
    ensure_checkpoint_dir(spark)
    counts = panel.hourly_counts(cleaning.clean_trips(trips, rng)).checkpoint()
    return panel.demand_panel(spark, counts, rng).select("zone_id", "time_bucket", "trip_count")


def panel_path(spark: SparkSession, data_dir: str) -> str:
    return store_dir(spark, data_dir, "panel")


def feature_path(spark: SparkSession, data_dir: str, candidate: bool = False) -> str:
    return store_dir(spark, data_dir, "candidate_features" if candidate else "features")


# Version of the trip files from which this process built a stored feature table.
_built: dict[str, str] = {}


def _write(df: DataFrame, path: str, order: list[str]) -> None:
    # Hash-clustered on the zone into a fixed number of files, sorted by zone and time
    # within each: the layout is the same on every run (fits that sample rows per
    # partition stay reproducible), a zone's rows sit in one file, and readers filtering
    # on a zone or a period skip row groups through Parquet min/max statistics.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(parts, order[0]).sortWithinPartitions(*order)
     .write.mode("overwrite").parquet(path))


def build_demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: build the panel from the trip files, store it (replacing the previous one) and
    return the stored table. The load profile is available from :func:`trip_data_profile`."""
    path = panel_path(spark, data_dir)
    _write(demand_panel(spark, data_dir), path, ["zone_id", "time_bucket"])
    stored = spark.read.parquet(path)
    p = stored.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("zone_id").alias("zones"),
                   F.count_if(F.col("trip_count") == 0).alias("zero"), F.sum("trip_count").alias("trips"),
                   F.min("time_bucket").alias("first"), F.max("time_bucket").alias("last")).first()
    log.info("panel %s: %d rows, %d zones, %d zero buckets, %d trips counted, %s .. %s",
             path, p["rows"], p["zones"], p["zero"], p["trips"] or 0, p["first"], p["last"])
    return stored


def trip_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of a panel build, from the checkpointed hourly counts (the clean trip
    count is their sum), so the trip files are scanned once."""
    trips, rng = _trips_and_range(spark, data_dir)
    ensure_checkpoint_dir(spark)
    counts = panel.hourly_counts(cleaning.clean_trips(trips, rng)).checkpoint()
    return panel.panel_profile(counts, panel.demand_panel(spark, counts, rng))


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored panel; an error when no panel has been built."""
    path = panel_path(spark, data_dir)
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        raise FileNotFoundError(f"panel table missing at {path}; run build_demand_panel") from exc


def build_features(spark: SparkSession, data_dir: str, spec: FeatureSpec = DEFAULT_SPEC,
                   candidate: bool = False) -> DataFrame:
    """Job: derive features from the stored panel and store them (replacing the previous table)."""
    table = features.feature_table(read_panel(spark, data_dir), spec)
    path = feature_path(spark, data_dir, candidate)
    _write(table, path, ["zone_id", "time_bucket"])
    stored = spark.read.parquet(path)
    r = feature_report(stored).first()
    log.info("feature table %s: %d rows, %d zones", path, r["rows"], r["zones"])
    _built[path] = table_version(spark, data_dir, TRIP_RECORDS)
    return stored


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline job: panel, then the feature table with ISO weekdays and the warm-up week dropped."""
    build_demand_panel(spark, data_dir)
    return build_features(spark, data_dir, DEFAULT_SPEC)


def build_candidate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table widened with a 24-hour lag, input of the feature experiments."""
    build_demand_panel(spark, data_dir)
    return build_features(spark, data_dir, CANDIDATE_SPEC, candidate=True)


def feature_report(table: DataFrame) -> DataFrame:
    """Row and zone counts of a feature table."""
    return table.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("zone_id").alias("zones"))


def feature_frame(spark: SparkSession, data_dir: str, candidate: bool = False) -> DataFrame:
    """The stored feature table; rebuilt unless this process built it from the trip files as they are."""
    path, version = feature_path(spark, data_dir, candidate), table_version(spark, data_dir, TRIP_RECORDS)
    if _built.get(path) == version:
        return spark.read.parquet(path)
    return build_candidate_feature_table(spark, data_dir) if candidate else build_feature_table(spark, data_dir)


def batch_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving record of every zone rebuilt from the trip files at its latest clean hour."""
    trips, rng = _trips_and_range(spark, data_dir)
    ensure_checkpoint_dir(spark)
    counts = panel.hourly_counts(cleaning.clean_trips(trips, rng)).checkpoint()
    return features.snapshot_from_counts(counts, end=rng.end)
