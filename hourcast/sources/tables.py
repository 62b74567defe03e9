"""Readers for the input tables, each with an explicit schema of the columns it uses.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading with a schema
prunes all other columns at the scan and fixes the types, so a file whose writer chose
int32 for a zone still loads as ``long``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIP_RECORDS = "trip_records"
TRIP_EVENTS = "trip_events"
TAXI_ZONES = "taxi_zones"
PREDICTION_LOG = "prediction_log"
FORECAST_REQUESTS = "forecast_requests"
TUNING_TRIALS = "tuning_trials"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Columns of the trip files that the demand jobs read.
TRIP_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("pu_location_id", T.LongType()),
])

# Every column of the trip files, for audits that compare whole rows.
TRIP_FULL_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("pu_location_id", T.LongType()),
    T.StructField("do_location_id", T.LongType()),
    T.StructField("ratecode_id", T.IntegerType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("event_seq", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("partition_offset", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

ZONE_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

PREDICTION_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("scored_at", T.TimestampNTZType()),
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("bucket", T.TimestampNTZType()),
    T.StructField("predicted_trip_count", T.DoubleType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("zone_list", T.StringType()),
])

TRIAL_SCHEMA = T.StructType([
    T.StructField("trial_uid", T.LongType()),
    T.StructField("study_id", T.LongType()),
    T.StructField("trial_number", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("num_leaves", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("n_estimators", T.IntegerType()),
    T.StructField("min_child_samples", T.IntegerType()),
    T.StructField("feature_fraction", T.DoubleType()),
    T.StructField("bagging_fraction", T.DoubleType()),
    T.StructField("bagging_freq", T.IntegerType()),
    T.StructField("reg_alpha", T.DoubleType()),
    T.StructField("reg_lambda", T.DoubleType()),
    T.StructField("cv_rmse", T.DoubleType()),
])


def _files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(path)
    return files.select("modificationTime", F.xxhash64("path", "length", "modificationTime").alias("id"))


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Changes whenever a file of the table is added, removed or replaced."""
    return str(_files(spark, table_path(data_dir, name)).agg(F.count("*"), F.bit_xor("id")).first())


def oldest_file_of(spark: SparkSession, path: str) -> str:
    """A name for the oldest file below ``path`` as it is."""
    oldest = _files(spark, path).agg(F.min(F.struct("modificationTime", "id")).alias("first")).first()["first"]
    return f"{oldest['id'] % 2**64:016x}" if oldest else "empty"


def oldest_file(spark: SparkSession, data_dir: str, name: str) -> str:
    """A name for the table's oldest file as it is."""
    return oldest_file_of(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str, full: bool = False) -> DataFrame:
    """Trip files: the used columns by default, every column with ``full=True``."""
    df = read_table(spark, data_dir, TRIP_RECORDS, TRIP_FULL_SCHEMA if full else TRIP_SCHEMA)
    if not df.inputFiles():
        raise FileNotFoundError(f"no trip files under {table_path(data_dir, TRIP_RECORDS)}")
    return df


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRIP_EVENTS, EVENT_SCHEMA)


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TAXI_ZONES, ZONE_SCHEMA)


def read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PREDICTION_LOG, PREDICTION_LOG_SCHEMA)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FORECAST_REQUESTS, REQUEST_SCHEMA)


def read_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TUNING_TRIALS, TRIAL_SCHEMA)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zone list delivered as CSV (``LocationID, Borough, Zone`` with padded headers)."""
    raw = spark.read.option("header", True).csv(path)
    trimmed = raw.toDF(*[c.strip() for c in raw.columns])
    return trimmed.selectExpr("try_cast(LocationID as long) as location_id",
                              "Borough as borough", "Zone as zone_name",
                              "service_zone" if "service_zone" in trimmed.columns
                              else "cast(null as string) as service_zone")
