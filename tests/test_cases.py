"""Hand-derived cases: cleaning and gap fill, the feature ramp, metrics, folds, serving."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from hourcast.functions.time import ntz_literal
from hourcast.operators import cleaning, evaluation, features, serving
from hourcast.plans import offline
from hourcast.spec import DEFAULT_SPEC, FeatureSpec

T = dt.datetime


def _write_trips(spark, folder, rows):
    df = spark.createDataFrame(rows, "trip_id long, source_file string, pickup_datetime timestamp_ntz, pu_location_id long")
    df.write.mode("overwrite").parquet(f"{folder}/trip_records.parquet")


def test_cleaning_and_gap_fill(spark, scratch):
    f = "trips_2024-12.parquet"
    rows = [(1, f, T(2024, 12, 1, 0, 0, 0), 1), (2, f, T(2024, 12, 1, 0, 59, 59), 1),
            (3, f, T(2024, 12, 31, 23, 59, 59), 263), (4, f, T(2025, 1, 1), 5),
            (5, f, T(2024, 11, 30, 23, 59, 59), 2), (6, f, T(2024, 12, 2, 10), 0),
            (7, f, T(2024, 12, 2, 10), 264), (8, f, T(2024, 12, 2, 10), None), (9, f, None, 1)]
    _write_trips(spark, scratch, rows)
    rng = offline.source_month_range(spark, scratch).first()
    assert (rng.range_start, rng.range_end, rng.months) == (T(2024, 12, 1), T(2025, 1, 1), 1)
    assert offline.clean_trip_records(spark, scratch).count() == 4
    p = offline.demand_panel(spark, scratch)
    agg = p.agg(F.count(F.lit(1)), F.sum("trip_count"), F.countDistinct("zone_id")).first()
    assert tuple(agg) == (2232, 3, 3)
    first = p.where((F.col("zone_id") == 1) & (F.col("time_bucket") == ntz_literal(T(2024, 12, 1)))).first()
    assert first.trip_count == 2
    assert p.where(F.col("zone_id") == 5).agg(F.sum("trip_count")).first()[0] == 0
    summary = {r.reason: r.row_count for r in offline.trip_validation_summary(spark, scratch).collect()}
    assert summary == {"null_pickup_time": 1, "null_zone": 1, "zone_out_of_range": 2,
                       "time_out_of_range": 1, "kept": 4}


def test_no_monthly_file_fails(spark, scratch):
    _write_trips(spark, scratch, [(1, "trips_manual_upload.parquet", T(2024, 1, 1), 1)])
    with pytest.raises(ValueError):
        offline.source_month_range(spark, scratch)


def test_month_range_rolls_over_december_and_skips_bad_names(spark):
    names = ["trips_2023-12.parquet", "trips_2024-13.parquet", "trips_2024-02.parquet", "x.parquet"]
    df = spark.createDataFrame([(n,) for n in names], "source_file string")
    r = cleaning.month_range(df).first()
    assert (r.range_start, r.range_end, r.months) == (T(2023, 12, 1), T(2024, 3, 1), 2)


def _ramp(spark, hours=170):
    start = T(2024, 1, 5)
    rows = [(7, start + dt.timedelta(hours=h), h) for h in range(hours)]
    return spark.createDataFrame(rows, "zone_id int, time_bucket timestamp_ntz, trip_count long")


@pytest.mark.parametrize("base,dow,weekend", [(1, 5, True), (0, 4, False)])
def test_feature_ramp(spark, base, dow, weekend):
    spec = FeatureSpec(weekday_base=base)
    out = features.feature_table(_ramp(spark), spec).orderBy("time_bucket").collect()
    assert len(out) == 2
    r = out[0]
    assert r.time_bucket == T(2024, 1, 12)
    assert r.trip_count == 168
    assert (r.lag_1, r.lag_2, r.lag_3, r.lag_6, r.lag_12, r.lag_168) == (167, 166, 165, 162, 156, 0)
    assert (r.rolling_mean_3, r.rolling_mean_6, r.rolling_mean_12) == (166.0, 164.5, 161.5)
    assert math.isclose(r.rolling_std_6, 1.870829, abs_tol=1e-6)
    assert math.isclose(r.hour_sin, 0.0, abs_tol=1e-12) and r.hour_cos == 1.0
    assert (r.day_of_week, r.is_weekend) == (dow, weekend)


def test_rolling_is_null_until_the_window_is_full(spark):
    spec = FeatureSpec(lags=(1,), means=(3,), stds=(6,), warmup="keep")
    out = features.feature_table(_ramp(spark, 8), spec).orderBy("time_bucket").collect()
    assert [r.rolling_mean_3 for r in out[:4]] == [None, None, None, 1.0]
    assert out[5].rolling_std_6 is None and out[6].rolling_std_6 is not None


def test_later_counts_never_change_earlier_features(spark):
    base = _ramp(spark)
    bumped = base.withColumn("trip_count", F.when(F.col("time_bucket") == ntz_literal(T(2024, 1, 12, 1)), 999)
                             .otherwise(F.col("trip_count")))
    a = features.feature_table(base, DEFAULT_SPEC).where(F.col("time_bucket") <= ntz_literal(T(2024, 1, 12, 1)))
    b = features.feature_table(bumped, DEFAULT_SPEC).where(F.col("time_bucket") <= ntz_literal(T(2024, 1, 12, 1)))
    cols = [c for c in a.columns if c != "trip_count"]
    assert a.select(cols).collect() == b.select(cols).collect()


def test_metrics_clip_and_mape(spark):
    from hourcast.functions.metrics import clip_at_zero, error_aggregates
    df = spark.createDataFrame([(1, 0, -1.0), (1, 2, 3.0), (1, 4, 2.0), (1, 10, 10.0), (2, 0, 1.0)],
                               "zone_id int, trip_count long, raw double")
    scored = df.withColumn("predicted", clip_at_zero("raw"))
    m = scored.where("zone_id = 1").agg(*error_aggregates()).first()
    assert math.isclose(m.rmse, 1.118034, abs_tol=1e-6) and m.mae == 0.75
    assert math.isclose(m.mape, 33.333333, abs_tol=1e-6)
    z2 = scored.where("zone_id = 2").agg(*error_aggregates()).first()
    assert z2.mape is None


def test_clip_keeps_null(spark):
    from hourcast.functions.metrics import clip_at_zero
    df = spark.createDataFrame([(None,), (-2.0,), (1.5,)], "p double")
    assert [r[0] for r in df.select(clip_at_zero("p")).collect()] == [None, 0.0, 1.5]


def test_expanding_folds_twenty_rows(spark):
    rows = [(z, T(2024, 1, 1) + dt.timedelta(hours=h)) for h in range(4) for z in range(5)]
    train = spark.createDataFrame(rows, "zone_id int, time_bucket timestamp_ntz")
    out = evaluation.expanding_folds(train).orderBy("position").collect()
    assert [r.position for r in out] == list(range(20))
    assert [r.validation_fold for r in out] == [None] * 5 + [i for i in range(5) for _ in range(3)]
    assert (out[0].time_bucket, out[0].zone_id) == (T(2024, 1, 1), 0)


def test_chronological_split_cutoff(spark):
    rows = [(1, T(2024, 1, 1) + dt.timedelta(hours=h), 0) for h in range(24 * 20)]
    table = spark.createDataFrame(rows, "zone_id int, time_bucket timestamp_ntz, trip_count long")
    cut = evaluation.split_cutoff(table)
    train, test = evaluation.train_test(table)
    assert test.count() == 336 and train.count() == 24 * 20 - 336
    assert cut == T(2024, 1, 1) + dt.timedelta(hours=24 * 20 - 1) - dt.timedelta(days=14)


def test_seeded_sample_is_exact_and_reproducible(spark):
    rows = spark.range(12000).select((F.col("id") % 50).cast("int").alias("zone_id"),
                                     F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz").alias("time_bucket"))
    a = evaluation.seeded_sample(rows).collect()
    b = evaluation.seeded_sample(rows.repartition(7)).collect()
    assert len(a) == 5000 and len({tuple(r) for r in a}) == 5000
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert evaluation.seeded_sample(rows.limit(30)).count() == 30


def _log(spark, rows):
    return spark.createDataFrame(rows, "log_id long, batch_id long, zone_id int, bucket timestamp_ntz, predicted_trip_count double")


def test_history_keeps_eight_latest_and_last_write(spark):
    rows = [(i, i, 1, T(2024, 1, 1, i), float(i)) for i in range(9)]
    rows.append((100, 50, 1, T(2024, 1, 1, 5), 42.0))
    hist = serving.prediction_history(_log(spark, rows)).orderBy("bucket").collect()
    assert [r.bucket.hour for r in hist] == list(range(1, 9))
    assert [r.predicted for r in hist if r.bucket.hour == 5] == [42.0]


def test_history_merge_equals_recompute(spark):
    old = [(i, i, 1, T(2024, 1, 1, i), float(i)) for i in range(6)]
    new = [(10 + i, 10 + i, 1, T(2024, 1, 1, 3 + i), 100.0 + i) for i in range(6)]
    first = serving.merge_history(
        spark.createDataFrame([], "zone_id int, bucket timestamp_ntz, predicted double, batch_id long, log_id long"),
        _log(spark, old))
    merged = serving.merge_history(first, _log(spark, new)).select("zone_id", "bucket", "predicted")
    full = serving.prediction_history(_log(spark, old + new))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.collect()))


def test_request_lookup_keeps_order_and_duplicates(spark):
    requests = spark.createDataFrame([(1, "3, 2,3,1")], "request_id long, zone_list string")
    latest = spark.createDataFrame([(1, 5, T(2024, 1, 1), 1.0), (3, 5, T(2024, 1, 1), 3.0)],
                                   "zone_id int, batch_id long, bucket timestamp_ntz, predicted_trip_count double")
    out = serving.request_lookup(serving.parse_request(requests), latest).orderBy("position").collect()
    assert [r.zone_id for r in out] == [3, 2, 3, 1]
    assert [r.found for r in out] == [True, False, True, True]
    assert [r.predicted_trip_count for r in out if r.found] == [3.0, 3.0, 1.0]


def test_request_tokens(spark):
    # Made-up request text with the token forms a client can send.
    requests = spark.createDataFrame([(1, " 07 ,abc,7.5,-4,1e2,,٣,12")], "request_id long, zone_list string")
    out = serving.parse_request(requests).orderBy("position").collect()
    assert [r.zone_id for r in out] == [7, None, None, None, None, None, None, 12]


def test_zone_labels_render_nulls(spark):
    zones = spark.createDataFrame([(1, None, "A"), (2, "B", None)], "location_id long, borough string, zone_name string")
    out = {r.zone_id: r.label for r in serving.zone_labels(zones).collect()}
    assert out == {1: "A (nan)", 2: "nan (B)"}


def test_zone_record_and_display(spark):
    snap = spark.createDataFrame([(3, T(2024, 3, 10, 2))], "zone_id int, bucket timestamp_ntz")
    assert serving.zone_record(snap, 3).count() == 1
    with pytest.raises(LookupError):
        serving.zone_record(snap, 4)
    d = serving.display_columns(snap).first()
    assert (d.bucket_iso, d.clock, d.data_clock) == ("2024-03-10T02:00:00", "02:00", T(2024, 3, 10, 1))


def test_zone_csv_with_padded_headers(spark, scratch):
    from hourcast.sources.tables import read_zone_csv
    # A made-up zone list in the delivered CSV layout, headers padded with blanks.
    with open(f"{scratch}/zones.csv", "w") as f:
        f.write(" LocationID , Borough ,Zone \n1,Alpha,North Gate\n2,Beta,Old Pier\n")
    zones = read_zone_csv(spark, f"{scratch}/zones.csv")
    labels = {r.zone_id: r.label for r in serving.zone_labels(zones).collect()}
    assert labels == {1: "North Gate (Alpha)", 2: "Old Pier (Beta)"}


def test_published_messages_arrive_hour_by_hour(spark, scratch):
    import glob
    import json as _json
    from hourcast.plans import reports
    f = "trips_2024-01.parquet"
    rows = [(i, f, T(2024, 1, 1 + (i * 7) % 5, (i * 5) % 24, i % 60), 1 + i % 9) for i in range(60)]
    _write_trips(spark, scratch, rows)
    progress = reports.publish(reports.replay_events(spark, scratch), f"{scratch}/published").orderBy("hour").collect()
    times = []
    for part in sorted(glob.glob(f"{scratch}/published/part-*")):
        with open(part) as fh:
            times += [_json.loads(line)["timestamp"][:13] for line in fh]
    assert len(times) == 60 and times == sorted(times)
    assert progress[-1].published == 60
