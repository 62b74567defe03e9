"""Input tables that are folders of files, change while a process runs, or hold malformed messages."""

from pyspark.sql import functions as F

from hourcast.functions.payload import decode_trip_event
from hourcast.plans import live, offline
from hourcast.sources.tables import EVENT_SCHEMA


def test_topic_as_folder_equals_topic_as_file(spark, data_root, scratch):
    events = spark.read.schema(EVENT_SCHEMA).parquet(f"{data_root}/sf0.001/trip_events.parquet")
    events.repartitionByRange(3, "event_seq").write.parquet(f"{scratch}/trip_events.parquet")
    for job in (live.live_zone_features, live.event_decode_rejects, live.stream_hourly_counts, live.stream_counters):
        one, many = job(spark, f"{data_root}/sf0.001"), job(spark, scratch)
        assert one.count() > 0 and one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_replaced_trips_are_read_anew(spark, data_root, scratch):
    trips = spark.read.parquet(f"{data_root}/sf0.001/trip_records.parquet")
    trips.write.parquet(f"{scratch}/trip_records.parquet")
    before = offline.feature_frame(spark, scratch).count()
    trips.where("pu_location_id < 50").write.mode("overwrite").parquet(f"{scratch}/trip_records.parquet")
    assert 0 < offline.feature_frame(spark, scratch).count() < before


def test_only_whole_json_objects_are_decoded(spark):
    # Made-up messages, all but the first three malformed.
    good = '{"zone_id": 7, "timestamp": "2024-01-05 10:05:00"}'
    texts = [good, f" {good} ", good[:-1] + ', "more": {"a": [1, "}"]}}', good.replace('"', "'"), good + " x", good + good, good + "]", f"[{good}]", good[:-1], ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, payload string")
    zones = [r.z for r in rows.select("i", decode_trip_event("payload").alias("e")).orderBy("i").select(F.col("e.zone_id").alias("z")).collect()]
    assert zones == [7, 7, 7] + [None] * 7
