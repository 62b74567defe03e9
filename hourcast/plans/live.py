"""Live jobs over the trip topic and the serving views built on the live snapshot.

Each function takes ``(spark, data_dir)``. The live job runs once over everything
available (``availableNow``) with its checkpoint below the session's shared folder;
calling again continues from that checkpoint, so views read a consistent store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.time import from_hour_index
from hourcast.operators import serving, skew
from hourcast.operators.live_state import zone_state
from hourcast.session import ensure_checkpoint_dir, store_dir
from hourcast.sources.tables import TRIP_EVENTS, oldest_file, read_events, read_prediction_log, read_zones, table_path
from hourcast.streaming import event_time, live


def live_paths(spark: SparkSession, data_dir: str, kind: str = "live") -> live.LivePaths:
    """The job folder of a topic; a restarted job finds its checkpoints there and goes on.

    A topic grows by new files, so its oldest file tells it from another one at the same place."""
    return live.LivePaths(store_dir(spark, data_dir, f"{kind}-{oldest_file(spark, data_dir, TRIP_EVENTS)}"))


def run(spark: SparkSession, data_dir: str, scorer=None, paths: live.LivePaths | None = None) -> live.LivePaths:
    """Run (or continue) the live job over everything available in ``data_dir``."""
    paths = paths or live_paths(spark, data_dir)
    # As a pattern, the path may be a file as well as a folder of files.
    topic = table_path(data_dir, f"{{{TRIP_EVENTS}}}")
    live.run_live_job(spark, topic, paths, scorer=scorer)
    return paths


def live_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest live feature record of every zone, from the streaming job's feature store."""
    paths = run(spark, data_dir)
    return live.feature_records(live.state_snapshot(spark, paths))


def zone_history_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-zone state: 168 closed hourly counts (oldest first), open hour and count."""
    paths = run(spark, data_dir)
    s = live.state_snapshot(spark, paths)
    return s.select("zone_id", "history", from_hour_index("open_hour").alias("open_bucket"), "open_count")


def zone_history_state_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone state when a late event counts in its own hour: the latest hour and its events, and
    the 168 hours before it. The order in which events arrive doesn't matter."""
    paths = live_paths(spark, data_dir, "event-time")
    event_time.run_job(spark, table_path(data_dir, f"{{{TRIP_EVENTS}}}"), paths)
    return event_time.histories(live.newest_batch(spark, paths.store))


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features that the live job served are from what the offline table defines for the
    same events: per feature, over every zone and hour with an event."""
    ensure_checkpoint_dir(spark)
    return skew.feature_skew(live.accepted(live.decoded(read_events(spark, data_dir))))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: accepted events, those arriving after a later hour had opened, largest lateness."""
    paths = run(spark, data_dir)
    return live.state_snapshot(spark, paths).select("zone_id", "events", "late_events", "max_late_hours")


def event_decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that could not be decoded into a zone and a time, as received."""
    paths = run(spark, data_dir)
    return live.rejected_messages(spark, paths)


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final tumbling one-hour event-time counts per zone over the whole stream."""
    paths = run(spark, data_dir)
    return live.hourly_counts(spark, paths)


def stream_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages received, processed and rejected, and zones active, over the whole stream."""
    paths = run(spark, data_dir)
    state = live.state_snapshot(spark, paths).agg(
        F.lit(1).alias("k"), F.coalesce(F.sum("events"), F.lit(0)).cast("long").alias("events_processed"),
        F.count("*").alias("zones_active"))
    rejected = live.rejected_messages(spark, paths).agg(F.lit(1).alias("k"), F.count("*").alias("events_rejected"))
    received = live.received_messages(spark, paths).select(F.lit(1).alias("k"), F.col("events").alias("events_received"))
    return received.join(state, "k").join(rejected, "k").select(
        "events_received", "events_processed", "events_rejected", "zones_active")


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_zone_features(spark, data_dir)


def busiest_recent_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine valid zones with the most trips over the last six closed hours."""
    return serving.busiest_recent(_snapshot(spark, data_dir), read_zones(spark, data_dir))


def lag_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's live lags as actual counts at their hours."""
    return serving.lag_timeline(_snapshot(spark, data_dir))


def snapshot_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours each zone's live record lags behind the newest bucket of any zone."""
    return serving.staleness(_snapshot(spark, data_dir))


def prediction_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions for the six hours before each zone's bucket against actual counts."""
    history = serving.prediction_history(read_prediction_log(spark, data_dir))
    return serving.prediction_vs_actual(_snapshot(spark, data_dir), history)


def zone_comparison_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actuals, stored predictions and the current prediction of the busiest zones."""
    snap = _snapshot(spark, data_dir)
    busiest = serving.busiest_recent(snap, read_zones(spark, data_dir))
    history = serving.prediction_history(read_prediction_log(spark, data_dir))
    return serving.comparison_series(busiest, snap, history)


def model_view(records: DataFrame) -> DataFrame:
    """Live records in the model's input convention: the live path numbers weekdays from
    Monday = 0 with a Saturday-Sunday weekend, the offline table ISO 1-7 with Friday-Sunday."""
    iso = F.col("day_of_week") + 1
    return records.withColumn("day_of_week", iso.cast("int")).withColumn("is_weekend", iso >= 5)


def continuous_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming job: every trigger scores every zone of the live snapshot with the saved
    demand model and writes the round to the prediction log under its batch id (a replayed
    trigger overwrites its own round). Returns the last round.

    Fails when no model has been saved. After a retrain, scoring starts over with the new model."""
    from hourcast.models import learner
    from hourcast.plans import modeling
    from hourcast.spec import MODEL_FEATURES

    model = modeling.load_demand_model(spark, data_dir)

    def scorer(records: DataFrame) -> DataFrame:
        return learner.score(model, model_view(records).withColumnRenamed("bucket", "time_bucket"),
                             MODEL_FEATURES).withColumnRenamed("time_bucket", "bucket")

    paths = live_paths(spark, data_dir, f"scoring-{modeling.model_version(spark, data_dir)}")
    run(spark, data_dir, scorer=scorer, paths=paths)
    return live.newest_batch(spark, paths.predictions).select("zone_id", "bucket", "predicted_trip_count")


def live_state_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rebuild of every zone's live state and feature record from the whole topic, to
    bootstrap or audit the feature store: the same rule as the stream, as a chunked prefix
    scan, so no zone's events meet in one task."""
    state = zone_state(live.accepted(live.decoded(read_events(spark, data_dir))))
    return (live.feature_records(state)
            .join(state.select("zone_id", "history", from_hour_index("open_hour").alias("open_bucket"),
                               "open_count", "events", "late_events", "max_late_hours"), "zone_id"))


def requested_zone_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prediction request's zones in request order (repeats kept) with the demand model's
    prediction on the zone's live record, clipped at 0 and rounded for serving; a zone with
    no live record is flagged as missing, a bad token has a null zone."""
    from hourcast.functions.metrics import serving_round
    from hourcast.models import learner
    from hourcast.plans import modeling
    from hourcast.sources.tables import read_requests
    from hourcast.spec import MODEL_FEATURES

    model, _ = modeling.demand_model(spark, data_dir)
    snap = model_view(live_zone_features(spark, data_dir)).withColumnRenamed("bucket", "time_bucket")
    scored = learner.score(model, snap, MODEL_FEATURES).select(
        "zone_id", F.col("time_bucket").alias("bucket"), serving_round("predicted").alias("predicted_trip_count"))
    parsed = serving.parse_request(read_requests(spark, data_dir))
    return (parsed.join(scored, "zone_id", "left")
            .select("request_id", "position", "token", "zone_id", "bucket", "predicted_trip_count",
                    F.col("predicted_trip_count").isNotNull().alias("found")))
