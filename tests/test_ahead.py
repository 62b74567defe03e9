import datetime as dt
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hourcast.models import learner
from hourcast.operators.cleaning import replay_events
from hourcast.plans import ahead, modeling, reports
from hourcast.spec import MODEL_FEATURES

START = dt.datetime(2024, 3, 4)


def made_up_trips(spark, folder):
    """Trips of two zones over two months in monthly files, busier by day."""
    rng, rows = random.Random(2), []
    for month, days in ((1, 31), (2, 29)):
        for day in range(days):
            for hour in range(24):
                for zone in (5, 9):
                    for _ in range(rng.randint(0, 1 + 2 * (8 <= hour < 20))):
                        rows.append((len(rows), f"trips_2024-0{month}.parquet", dt.datetime(2024, month, day + 1, hour, rng.randint(0, 59)), zone))
    frame = spark.createDataFrame(rows, "trip_id long, source_file string, pickup_datetime timestamp_ntz, pu_location_id long")
    frame.write.parquet(f"{folder}/trip_records.parquet")
    return frame


def test_later_steps_take_predictions_for_counts(spark, scratch):
    spark.sparkContext.setCheckpointDir(scratch)
    counts = {z: [(7 * h + z) % 11 for h in range(200)] for z in (1, 2)}
    panel = spark.createDataFrame([(z, START - dt.timedelta(hours=200 - h), n) for z, own in counts.items() for h, n in enumerate(own)],
                                  "zone_id int, time_bucket timestamp_ntz, trip_count long")
    parts = "lag_1", "lag_3", "rolling_mean_6", "rolling_std_6", "hour_of_day", "day_of_week"

    class Plain:
        def transform(self, rows):
            return rows.withColumn(learner.RAW, sum(F.col(c) for c in parts) / 7)

    found = {(r.zone_id, r.step): r for r in ahead.predict_ahead(Plain(), panel, START, scratch + "/steps").collect()}
    assert len(found) == 48
    for zone, own in counts.items():
        own = list(map(float, own))
        for step in range(1, 25):
            row, time = found[zone, step], START + dt.timedelta(hours=step - 1)
            assert row.time_bucket == time and row.lag_168 == own[-168] and row.lag_1 == pytest.approx(own[-1])
            own.append((own[-1] + own[-3] + sum(own[-6:]) / 6 + statistics.stdev(own[-6:]) + time.hour + time.isoweekday()) / 7)
            assert row.predicted == pytest.approx(own[-1])


def test_replay_of_the_newest_month(spark, scratch):
    spark.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    trips = made_up_trips(spark, scratch)
    rows = ahead.live_replay_backtest(spark, scratch, learner.TreeSettings(num_leaves=8, n_estimators=3)).collect()
    events = [(r.pu_location_id, r.pickup_datetime.replace(minute=0)) for r in trips.where("source_file like '%02.parquet'").collect()]
    hour = dt.timedelta(hours=1)
    assert len(rows) == len(set(events)) and sum(r.actual for r in rows) == len(events)
    for r in rows[::50]:
        assert (r.actual, r.lag_1, r.lag_168) == tuple(events.count((r.zone_id, r.hour - n * hour)) for n in (0, 1, 168))
        assert r.predicted >= 0
    with pytest.raises(ValueError):
        spark.read.parquet(f"{scratch}/trip_records.parquet").where("source_file like '%02.parquet'").write.parquet(f"{scratch}/one/trip_records.parquet")
        ahead.live_replay_backtest(spark, f"{scratch}/one")


def test_an_hour_changes_no_record_up_to_it(spark, scratch):
    spark.sparkContext.setCheckpointDir(scratch)
    events = [(1 + i % 2, START + dt.timedelta(minutes=37 * i)) for i in range(300)]
    changed = START + dt.timedelta(hours=80)
    more = events + [(z, changed) for z in (1, 1, 2)]
    found = []
    for own in (events, more):
        frame = spark.createDataFrame(own, "zone_id int, event_time timestamp_ntz").withColumn("hour", F.date_trunc("hour", "event_time").cast("timestamp_ntz"))
        inputs = ahead.replayed_hours(frame).select("time_bucket", *MODEL_FEATURES).collect()
        found.append({(r.zone_id, r.time_bucket): tuple(r) for r in inputs})
    assert all(found[0][k] == found[1][k] for k in found[0] if k[1] <= changed)
    assert any(found[0][k] != found[1][k] for k in found[0] if k[1] > changed)


def test_messages_are_published_in_order(spark, data_root):
    folder = f"{data_root}/sf0.001"
    from hourcast.session import store_dir
    messages = reports.replay_trip_events(spark, folder)
    target = store_dir(spark, folder, "replay")
    files = sorted(spark.read.text(f"{target}/messages").inputFiles())
    published = [r.value for f in files for r in spark.read.text(f).collect()]
    hours = [p.split('"timestamp": "')[1][:13] for p in published]
    assert hours == sorted(hours) and sorted(published) == sorted(r.payload for r in messages.collect())
    progress = spark.read.parquet(f"{target}/progress").orderBy("hour").collect()
    assert progress[-1][-1] == len(published) == replay_events(spark.read.parquet(f"{folder}/trip_records.parquet")).count()


def test_new_rounds_are_merged_into_the_stored_history(spark, data_root, scratch):
    spark.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    log = spark.read.parquet(f"{data_root}/sf0.001/prediction_log.parquet")
    middle = log.approxQuantile("log_id", [0.5], 0.01)[0]
    for rounds in (log.where(F.col("log_id") <= middle), log, log):
        merged = reports.merge_rounds(spark, rounds, scratch + "/history").select("zone_id", "bucket", "predicted")
        assert sorted(merged.collect()) == sorted(reports.serving.prediction_history(rounds).collect())


def test_later_origins_see_only_what_came_before_them(spark, scratch):
    spark.sparkContext.setCheckpointDir(scratch)
    rows = [(z, START - dt.timedelta(hours=180 - h), (7 * h * z) % 11) for z in (1, 2) for h in range(210)]

    class Plain:
        def transform(self, rows):
            return rows.withColumn(learner.RAW, (F.col("lag_1") + F.col("rolling_mean_6") + F.col("lag_168")) / 3)

    def predicted(known, start, origins):
        panel = spark.createDataFrame(known, "zone_id int, time_bucket timestamp_ntz, trip_count long")
        return {(r.start, r.zone_id, r.step): r.predicted for r in ahead.predict_ahead(Plain(), panel, start, f"{scratch}/{start:%d%H}-{origins}", 4, origins).collect()}

    together = predicted(rows, START, 3)
    assert len(together) == 3 * 2 * 4
    for later in range(3):
        start = START + dt.timedelta(hours=later)
        alone = predicted([r for r in rows if r[1] < start], start, 1)
        assert alone == {k: v for k, v in together.items() if k[0] == start}


def test_backtest_and_ageing_of_the_model(spark, scratch):
    spark.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    trips, small = made_up_trips(spark, scratch), learner.TreeSettings(num_leaves=8, n_estimators=3)
    with pytest.raises(FileNotFoundError):
        ahead.day_ahead_backtest(spark, scratch, small)
    model, _ = modeling.demand_model(spark, scratch, small)
    steps = {r.step: r for r in ahead.day_ahead_backtest(spark, scratch, small).collect()}
    assert sorted(steps) == list(range(1, 25)) and {r.pairs for r in steps.values()} == {2 * 313}
    _, _, test = modeling.split_tables(spark, scratch)
    hour, n = dt.timedelta(hours=1), Counter((r.pu_location_id, r.pickup_datetime.replace(minute=0)) for r in trips.collect())
    last = dt.datetime(2024, 2, 29, 23)
    first = [r for r in learner.score(model, test, MODEL_FEATURES, extra=("trip_count",)).collect() if r.time_bucket <= last - 23 * hour]
    assert steps[1].rmse == pytest.approx(statistics.fmean((r.predicted - r.trip_count) ** 2 for r in first) ** 0.5)
    ends = [(z, last - k * hour) for z in (5, 9) for k in range(313)]
    assert steps[24].last_week_rmse == pytest.approx(statistics.fmean((n[z, t] - n[z, t - 168 * hour]) ** 2 for z, t in ends) ** 0.5)

    row, = modeling.model_ageing(spark, scratch, small).collect()
    assert row[:4] == (dt.date(2024, 1, 1), dt.date(2024, 2, 1), 1, 2 * 29 * 24)
    february = [(z, last - k * hour) for z in (5, 9) for k in range(29 * 24)]
    assert row.lag_1_rmse == pytest.approx(statistics.fmean((n[z, t] - n[z, t - hour]) ** 2 for z, t in february) ** 0.5)
    assert 0 < row.mae <= row.rmse < row.lag_1_rmse
