"""Report jobs: audits, profiles, splits and folds, logged predictions and tuning logs.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.payload import encode_trip_event
from hourcast.operators import audit, cleaning, evaluation, features, serving, trials
from hourcast.plans import offline
from hourcast.session import ensure_checkpoint_dir, store_dir
from hourcast.sources.tables import PREDICTION_LOG, oldest_file, read_prediction_log, read_requests, read_trials, read_trips, read_zones
from hourcast.spec import DEFAULT_SPEC


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, checkpointed to the shared folder: the split cutoff and the report
    that follows it both read the stored rows instead of recomputing the windows."""
    ensure_checkpoint_dir(spark)
    return features.feature_table(offline.demand_panel(spark, data_dir), DEFAULT_SPEC).checkpoint()


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips delivered more than once (equal in all but trip_id and source_file)."""
    return audit.duplicate_trips(read_trips(spark, data_dir, full=True))


def source_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, clean rows, rows outside the stated month, pickup bounds."""
    trips = read_trips(spark, data_dir)
    return audit.source_file_profile(trips, cleaning.resolve_range(trips))


def borough_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups per borough."""
    return audit.borough_hourly(offline.hourly_zone_counts(spark, data_dir), read_zones(spark, data_dir))


def zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label per zone id."""
    return serving.zone_labels(read_zones(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test flag per feature row by one global cutoff two weeks before the end."""
    table = feature_table(spark, data_dir)
    return evaluation.with_split(table, evaluation.split_cutoff(table)).select("zone_id", "time_bucket", "split")


def _train_test(spark: SparkSession, data_dir: str):
    return evaluation.train_test(feature_table(spark, data_dir))


def seeded_test_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly min(5000, n) test rows chosen reproducibly with seed 42."""
    _, test = _train_test(spark, data_dir)
    return evaluation.seeded_sample(test.select("zone_id", "time_bucket"))


def expanding_window_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with their position and expanding-window validation fold."""
    train, _ = _train_test(spark, data_dir)
    return evaluation.expanding_folds(train.select("zone_id", "time_bucket"))


def naive_zone_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone errors of the same-hour-last-week prediction on the test weeks."""
    table = feature_table(spark, data_dir)
    _, test = evaluation.train_test(table)
    scored = test.select("zone_id", "trip_count", F.col("lag_168").cast("double").alias("predicted"))
    return (evaluation.zone_error_report(scored, table)
            .select("zone_id", "rmse", "mae", "mape", "avg_volume", "error_rank"))


def zone_average_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly demand per zone and overall (zone_id null) over the feature table."""
    return evaluation.zone_volume(feature_table(spark, data_dir))


def zone_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand per zone, ISO weekday and hour of day over the dense panel."""
    return audit.weekly_profile(offline.demand_panel(spark, data_dir))


def approx_zone_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of hourly demand per zone."""
    return audit.demand_quantiles(offline.demand_panel(spark, data_dir))


def logged_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well logged live predictions matched the panel's counts, per zone."""
    return serving.logged_accuracy(read_prediction_log(spark, data_dir), offline.demand_panel(spark, data_dir))


def replay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.replay_events(read_trips(spark, data_dir))


def _messages(events: DataFrame) -> DataFrame:
    return events.select("zone_id", "event_time", "hour", encode_trip_event("zone_id", "event_time").alias("payload"))


def publish(events: DataFrame, target: str) -> DataFrame:
    """Writes events as messages, one JSON text a line, and returns the events and running total of each hour.

    Files follow event time and are sorted within, so whoever reads them in name order gets all events of
    an hour before any later hour. A busy hour is cut by time into several files."""
    (_messages(events).repartitionByRange("hour", "event_time").sortWithinPartitions("hour", "event_time")
     .select(F.col("payload").alias("value")).write.mode("overwrite").text(target))
    return audit.hourly_volume(events)


def replay_trip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the cleaned trips as single-trip JSON messages (no key) below the shared folder, with a
    progress report beside them, and returns the messages with their zone, time and hour."""
    events, target = replay_events(spark, data_dir), store_dir(spark, data_dir, "replay")
    publish(events, f"{target}/messages").write.mode("overwrite").parquet(f"{target}/progress")
    return _messages(events)


def event_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay progress: events per pickup hour and the running total published."""
    return audit.hourly_volume(replay_events(spark, data_dir))


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current prediction per zone from the most recent round that scored it."""
    return serving.latest_predictions(read_prediction_log(spark, data_dir))


def merge_rounds(spark: SparkSession, rounds: DataFrame, path: str) -> DataFrame:
    """Merges scoring rounds into the history stored at ``path`` and returns it: ``zone_id, bucket,
    predicted, batch_id, log_id``. Only rounds logged since the last merge are read."""
    stored = spark.createDataFrame([], "zone_id int, bucket timestamp_ntz, predicted double, batch_id long, log_id long")
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
    # What was logged before the newest entry kept has been merged; merging the rest twice does no harm.
    last = stored.agg(F.max("log_id")).first()[0]
    merged = serving.merge_history(stored, rounds if last is None else rounds.where(F.col("log_id") > last)).checkpoint()
    merged.write.mode("overwrite").parquet(path)
    return merged


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest prediction per zone and hour, eight latest hours per zone, from the stored history after
    merging the scoring rounds that are new in the log."""
    ensure_checkpoint_dir(spark)
    path = store_dir(spark, data_dir, f"prediction-history-{oldest_file(spark, data_dir, PREDICTION_LOG)}")
    return merge_rounds(spark, read_prediction_log(spark, data_dir), path).select("zone_id", "bucket", "predicted")


def top_predicted_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 zones with the highest current prediction, with names."""
    return serving.top_predicted(serving.latest_predictions(read_prediction_log(spark, data_dir)),
                                 read_zones(spark, data_dir))


def top_tuning_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best completed trials of each logged study."""
    return trials.top_trials(read_trials(spark, data_dir))


def best_score_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running best cv_rmse across each study's trials."""
    return trials.best_so_far(read_trials(spark, data_dir))


def tuning_study_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes, best score and gain over trial 0 per logged study."""
    return trials.study_summary(read_trials(spark, data_dir))


def parameter_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cv_rmse variance each parameter explains, per logged study."""
    return trials.parameter_importance(read_trials(spark, data_dir))


def requested_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prediction request's zones in request order with the zone's current prediction;
    bad tokens have a null zone, zones without a prediction are flagged as not found."""
    parsed = serving.parse_request(read_requests(spark, data_dir))
    return serving.request_lookup(parsed, serving.latest_predictions(read_prediction_log(spark, data_dir)))
