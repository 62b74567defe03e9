"""Predictions beyond the data: the day ahead, and a replay of the newest month as it would have gone live."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.metrics import clip_at_zero, error_aggregates, serving_round
from hourcast.functions.time import add_hours, calendar_columns, cyclical_hour, from_hour_index, hour_index, ntz_literal
from hourcast.models import learner
from hourcast.operators import cleaning, evaluation, features, panel
from hourcast.plans import modeling, offline, reports
from hourcast.plans.monthly import newest_file
from hourcast.session import ensure_checkpoint_dir, store_dir
from hourcast.sources.tables import read_trips
from hourcast.spec import DEFAULT_SPEC, MODEL_FEATURES

HOURS_AHEAD = 24


def inputs_from_history(history: Column, bucket: Column) -> list[Column]:
    """Model inputs for the hour ``bucket`` from the counts before it, oldest first."""
    def last(k: int) -> Column:
        return F.slice(history, -k, k)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    def deviation(values: Column, k: int) -> Column:
        # Summed up as the feature table does it, to the last bit: a split may lie right on a value.
        def add(a: Column, x: Column) -> Column:
            n, d = a["n"] + 1, x - a["mean"]
            return F.struct(n.alias("n"), (a["mean"] + d / n).alias("mean"), (a["squares"] + d * (d - d / n)).alias("squares"))

        nothing = F.struct(*(F.lit(0.0).alias(c) for c in ("n", "mean", "squares")))
        return F.aggregate(values, nothing, add, lambda a: F.sqrt(a["squares"] / (k - 1)))

    cols = [F.element_at(history, -n).alias(f"lag_{n}") for n in DEFAULT_SPEC.lags]
    cols += [(total(last(k)) / k).alias(f"rolling_mean_{k}") for k in DEFAULT_SPEC.means]
    cols += [deviation(last(k), k).alias(f"rolling_std_{k}") for k in DEFAULT_SPEC.stds]
    return [*calendar_columns(bucket, DEFAULT_SPEC.weekday_base), *cols, *cyclical_hour(F.hour(bucket))]


def predict_ahead(model, demand: DataFrame, start: dt.datetime, path: str, hours: int = HOURS_AHEAD, origins: int = 1) -> DataFrame:
    """``start, zone_id, time_bucket, step, lag_1, lag_168, predicted`` for each zone of the panel and each
    of the ``hours`` from ``start`` on, and again from each further hour, ``origins`` in all.

    From an origin on, the zone's own predictions stand in for its counts. Each step scores all zones and
    origins at once and appends the predictions to their histories, which are written below ``path``:
    that keeps the plan short."""
    horizon, spark = DEFAULT_SPEC.horizon, demand.sparkSession
    recent = demand.where(F.col("time_bucket") >= ntz_literal(start - dt.timedelta(hours=horizon)))
    row = F.struct("time_bucket", F.col("trip_count").cast("double").alias("n"))
    counts = recent.groupBy("zone_id").agg(F.sort_array(F.collect_list(row)).alias("rows")).select("zone_id", F.col("rows.n").alias("counts"))
    origin = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(origins - 1))).alias("later"))
    state = (origin.select("zone_id", from_hour_index(hour_index(ntz_literal(start)) + F.col("later")).alias("start"),
                           F.slice("counts", F.col("later") + 1, horizon).alias("history"))
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "zone_id", "start"))
    for step in range(hours):
        bucket = add_hours("start", step)
        rows = state.select("zone_id", "start", bucket.alias("time_bucket"), "history", *inputs_from_history(F.slice("history", -horizon, horizon), bucket))
        own = f"{path}/step={step}"
        model.transform(rows).select("zone_id", "start", F.concat("history", F.array(clip_at_zero(learner.RAW))).alias("history")).write.mode(
            "overwrite").parquet(own)
        state = spark.read.parquet(own)
    ahead = state.select("zone_id", "start", "history", F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("step"))
    at = F.size("history") - hours + F.col("step")  # place of the step's own prediction
    return ahead.select(
        "start", "zone_id", from_hour_index(hour_index("start") + F.col("step") - 1).alias("time_bucket"), "step",
        F.element_at("history", at - 1).alias("lag_1"), F.element_at("history", at - 168).cast("long").alias("lag_168"), F.element_at("history", at).alias("predicted"))


def day_ahead_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone's demand in each of the 24 hours after the data ends, by the saved demand model; an
    error when none has been saved."""
    ensure_checkpoint_dir(spark)
    model = modeling.load_demand_model(spark, data_dir)
    end = cleaning.resolve_range(read_trips(spark, data_dir)).end
    return predict_ahead(model, offline.demand_panel(spark, data_dir), end, store_dir(spark, data_dir, "day-ahead")).drop("start")


def day_ahead_backtest(spark: SparkSession, data_dir: str, settings: learner.TreeSettings = modeling.MODEL_SETTINGS) -> DataFrame:
    """How the error of day-ahead predictions grows with the hours ahead: ``step, pairs, rmse, mae,
    last_week_rmse``.

    The saved demand model predicts every zone from each hour of the test weeks that has a whole day of
    counts from it on. ``last_week_rmse`` is the error of the count a week before the predicted hour. An
    error when no model has been saved."""
    ensure_checkpoint_dir(spark)
    model = modeling.load_demand_model(spark, data_dir, settings)
    _, test = evaluation.train_test(offline.feature_frame(spark, data_dir))
    first, last = test.agg(F.min("time_bucket"), F.max("time_bucket")).first()
    origins = int((last - first) / dt.timedelta(hours=1)) + 2 - HOURS_AHEAD
    if origins < 1:
        raise ValueError("the test period is shorter than a day")
    demand = offline.demand_panel(spark, data_dir)
    ahead = predict_ahead(model, demand, first, store_dir(spark, data_dir, "day-ahead-backtest"), origins=origins)
    pairs = ahead.join(demand, ["zone_id", "time_bucket"])
    rmse, mae, _ = error_aggregates("trip_count", "predicted")
    last_week, *_ = error_aggregates("trip_count", "lag_168")
    return pairs.groupBy("step").agg(F.count("*").alias("pairs"), rmse, mae, last_week.alias("last_week_rmse"))


def replayed_hours(events: DataFrame) -> DataFrame:
    """What the live job knew of each zone as each of its hours with events opened, and the events that
    then came: ``zone_id, time_bucket, trip_count`` and the model inputs.

    Events pass in event-time order, so the live history before an hour is the counts before it, and all
    hours are found in one pass. An hour's events take no part in its own or an earlier record."""
    counts = events.groupBy("zone_id", hour_index("hour").alias("hour_index")).agg(F.count("*").alias("events")).checkpoint()
    at = from_hour_index("hour_index")
    return (features.features_at_events(counts).join(counts, ["zone_id", "hour_index"])
            .withColumn("time_bucket", at).withColumnRenamed("events", "trip_count")
            .select("*", *calendar_columns(at, DEFAULT_SPEC.weekday_base), *cyclical_hour(F.hour(at))).drop("hour_index"))


def live_replay_backtest(spark: SparkSession, data_dir: str, settings: learner.TreeSettings = modeling.MODEL_SETTINGS) -> DataFrame:
    """Trains on the earlier months, replays the newest month as events, and predicts every zone as each
    of its hours opens: ``zone_id, hour, lag_1, lag_168, actual, predicted``.

    The model, the published events, the latest record of each zone and the merged prediction history
    are stored below the shared folder."""
    ensure_checkpoint_dir(spark)
    trips = read_trips(spark, data_dir)
    newest = newest_file(trips)
    earlier = trips.where(F.col("source_file") != newest)
    if not cleaning.month_range(earlier).first()["months"]:
        raise ValueError("a replay needs trip files of two months at least")
    root = store_dir(spark, data_dir, f"replay-{newest.removesuffix('.parquet')}")

    known = cleaning.resolve_range(earlier)
    counts = panel.hourly_counts(cleaning.clean_trips(earlier, known)).checkpoint()
    table = features.feature_table(panel.demand_panel(spark, counts, known), DEFAULT_SPEC).checkpoint()
    model = learner.fit(*evaluation.train_test(table), MODEL_FEATURES, settings).model
    learner.save(model, f"{root}/model")

    events = cleaning.replay_events(trips.where(F.col("source_file") == newest))
    reports.publish(events, f"{root}/events")
    hours = replayed_hours(events)
    scored = learner.score(model, hours, MODEL_FEATURES, extra=("trip_count",)).withColumn("predicted", serving_round("predicted"))
    out = hours.join(scored.select("zone_id", "time_bucket", "predicted"), ["zone_id", "time_bucket"]).checkpoint()
    out.groupBy("zone_id").agg(F.max_by(F.struct(*(c for c in out.columns if c != "zone_id")), "time_bucket").alias("r")).select("zone_id", "r.*").write.mode(
        "overwrite").parquet(f"{root}/latest_records")
    # Each hour is a scoring round of its own.
    at = hour_index("time_bucket")
    rounds = out.select("zone_id", F.col("time_bucket").alias("bucket"), F.col("predicted").alias("predicted_trip_count"), at.alias("batch_id"), at.alias("log_id"))
    reports.merge_rounds(spark, rounds, f"{root}/prediction_history")
    return out.select("zone_id", F.col("time_bucket").alias("hour"), "lag_1", "lag_168", F.col("trip_count").alias("actual"), "predicted")
