"""Live state rule, event decoding, and the streaming job across micro-batches and restarts."""

import datetime as dt
import json
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourcast.functions.payload import decode_trip_event, encode_trip_event
from hourcast.operators.live_state import HISTORY, zone_state
from hourcast.plans import live as live_plans
from hourcast.streaming import live

T = dt.datetime
H0 = 475_000  # an arbitrary hour index


def naive(hours):
    """The update rule one event at a time, as a plain loop."""
    hist, open_h, count = [0] * HISTORY, None, 0
    for h in hours:
        if open_h is None:
            open_h = h
        elif h > open_h:
            k = h - open_h
            hist.append(count)
            hist.extend([0] * min(k - 1, HISTORY))
            hist = hist[-HISTORY:]
            open_h, count = h, 0
        count += 1
    return hist, open_h, count


def _state(spark, events, **options):
    return zone_state(spark.createDataFrame(events, "zone_id int, event_seq long, hour_index long"), **options)


def test_gap_and_late_event_case(spark):
    # Zone 7 on one day: 10:05, 10:40, 11:10, 14:00, 12:30 (late), 15:01.
    hours = [10, 10, 11, 14, 12, 15]
    expected = [  # open count, lag_1..lag_5, rolling_mean_6, rolling_std_6
        (1, [0, 0, 0, 0, 0], 0.0, 0.0), (2, [0, 0, 0, 0, 0], 0.0, 0.0),
        (1, [2, 0, 0, 0, 0], 0.333333, 0.816497), (1, [0, 0, 1, 2, 0], 0.5, 0.836660),
        (2, [0, 0, 1, 2, 0], 0.5, 0.836660), (1, [2, 0, 0, 1, 2], 0.833333, 0.983192)]
    # Zone i has seen the first i + 1 events.
    seen = [(i, n, H0 + h) for i in range(len(hours)) for n, h in enumerate(hours[:i + 1])]
    states = {r.zone_id: r for r in _state(spark, seen).collect()}
    for i, (c, lags, mean6, std6) in enumerate(expected):
        hist = list(states[i].history)
        assert states[i].open_count == c
        assert hist[:-6:-1] == lags
        assert abs(statistics.mean(hist[-6:]) - mean6) < 1e-6
        assert abs(statistics.stdev(hist[-6:]) - std6) < 1e-6


def test_jump_of_168_and_169_hours(spark):
    first = _state(spark, [(z, n, H0) for z in (168, 169) for n in range(3)])
    after = {r.zone_id: r.history for r in _state(spark, [(z, 3, H0 + z) for z in (168, 169)], initial=first).collect()}
    assert after[168][0] == 3 and sum(after[168]) == 3
    assert sum(after[169]) == 0


PAYLOADS = [  # (made-up message text, accepted zone, accepted time)
    ('{"zone_id": 7, "timestamp": "2024-01-05 10:05:00"}', 7, T(2024, 1, 5, 10, 5)),
    ('{"timestamp": "2024-01-05 10:05:00", "zone_id": 7}', 7, T(2024, 1, 5, 10, 5)),
    ('{"zone_id": "7", "timestamp": "2024-01-05T10:05:00.250000"}', 7, T(2024, 1, 5, 10, 5, 0, 250000)),
    ('{"zone_id": -3, "timestamp": "2030-01-05 10:05:00", "note": "x"}', -3, T(2030, 1, 5, 10, 5)),
    ('{"zone_id": 7.5, "timestamp": "2024-01-05 10:05:00"}', None, None),
    ('{"zone_id": "abc", "timestamp": "2024-01-05 10:05:00"}', None, None),
    ('{"zone_id": null, "timestamp": "2024-01-05 10:05:00"}', None, None),
    ('{"zone_id": 7}', None, None),
    ('{"zone_id": 7, "timestamp": "2024-02-30 25:00:00"}', None, None),
    ('{"zone_id": 7, "timestamp": "not a time"}', None, None),
    ('{"zone_id": 7, "timestamp": "1706745600"}', None, None),
    ('{"zone_id": 7, "timestamp": "2024/01/05 10:05:00"}', None, None),
    ('{"zone_id": 7, "timestamp": ""}', None, None),
    ('{"zone_id": 7, "timest', None, None),
    ('', None, None),
    (None, None, None),
]


def test_decode(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(PAYLOADS)], "i int, payload string")
    out = df.select("i", decode_trip_event("payload").alias("e")).orderBy("i").collect()
    for (p, zone, ts), r in zip(PAYLOADS, out):
        assert (r.e.zone_id, r.e.event_time) == (zone, ts), p


def test_encode_round_trip(spark):
    rows = [(7, T(2024, 1, 5, 10, 5)), (263, T(2024, 3, 10, 2, 30, 0, 123)), (1, T(2024, 12, 31, 23, 59, 59, 999999))]
    df = spark.createDataFrame(rows, "zone_id int, ts timestamp_ntz")
    out = df.select("zone_id", "ts", encode_trip_event("zone_id", "ts").alias("p")).collect()
    assert out[0].p == '{"zone_id": 7, "timestamp": "2024-01-05 10:05:00"}'
    assert json.loads(out[1].p)["timestamp"] == "2024-03-10 02:30:00.000123"
    back = spark.createDataFrame([(r.p,) for r in out], "p string").select(decode_trip_event("p").alias("e")).collect()
    assert [(r.e.zone_id, r.e.event_time) for r in back] == rows


def _events(spark, folder, rows, name):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq
    cols = list(zip(*rows))
    table = pa.table({"event_seq": pa.array(cols[0], pa.int64()), "topic_partition": pa.array(cols[1], pa.int32()),
                      "partition_offset": pa.array(cols[2], pa.int64()),
                      "received_at": pa.array(cols[3], pa.timestamp("us")), "payload": pa.array(cols[4], pa.string())})
    os.makedirs(f"{folder}/topic", exist_ok=True)
    pq.write_table(table, f"{folder}/topic/{name}.parquet")


def _msgs(seq0, items):
    return [(seq0 + i, 0, seq0 + i, T(2024, 1, 5), json.dumps({"zone_id": z, "timestamp": ts}) if z is not None else "{bad")
            for i, (z, ts) in enumerate(items)]


FIRST = [(7, "2024-01-05 10:05:00"), (7, "2024-01-05 10:40:00"), (8, "2024-01-05 09:00:00"),
         (7, "2024-01-05 11:10:00"), (None, None), (7, "2024-01-05 14:00:00")]
SECOND = [(7, "2024-01-05 12:30:00"), (8, "2024-01-05 09:30:00"), (7, "2024-01-05 15:01:00"),
          (8, "2024-01-06 09:00:00")]


def _final(spark, paths):
    return sorted(tuple(r) for r in live.feature_records(live.state_snapshot(spark, paths)).collect())


def test_stream_restart_continues_from_checkpoint(spark, scratch):
    _events(spark, scratch, _msgs(0, FIRST), "part-0")
    restarted = live.LivePaths(f"{scratch}/restart")
    live.run_live_job(spark, f"{scratch}/topic", restarted, max_files_per_trigger=1)
    _events(spark, scratch, _msgs(100, SECOND), "part-1")
    live.run_live_job(spark, f"{scratch}/topic", restarted, max_files_per_trigger=1)
    once = live.LivePaths(f"{scratch}/once")
    live.run_live_job(spark, f"{scratch}/topic", once)
    assert _final(spark, restarted) == _final(spark, once)
    rec = {r.zone_id: r for r in live.feature_records(live.state_snapshot(spark, once)).collect()}
    z7 = rec[7]
    assert z7.bucket == T(2024, 1, 5, 15) and (z7.lag_1, z7.lag_2, z7.lag_3, z7.lag_4, z7.lag_5) == (2, 0, 0, 1, 2)
    assert z7.day_of_week == 4 and z7.is_weekend == 0
    for paths in (once, restarted):
        assert live.rejected_messages(spark, paths).count() == 1
        assert live.received_messages(spark, paths).first().events == len(FIRST) + len(SECOND)
        counts = {(r.zone_id, r.hour): r.events for r in live.hourly_counts(spark, paths).collect()}
        assert counts[7, T(2024, 1, 5, 10)] == 2 and counts[8, T(2024, 1, 5, 9)] == 2 and sum(counts.values()) == 9
    late = {r.zone_id: (r.events, r.late_events, r.max_late_hours)
            for r in live.state_snapshot(spark, once).collect()}
    assert late[7] == (6, 1, 2) and late[8] == (3, 0, 0)


def test_continuous_scoring_rounds_overwrite_by_batch(spark, scratch):
    _events(spark, scratch, _msgs(0, FIRST), "part-0")
    paths = live.LivePaths(f"{scratch}/scored")

    def scorer(records):
        return records.select("zone_id", "bucket", (F.col("lag_1") - 0.5).alias("predicted"))

    live.run_live_job(spark, f"{scratch}/topic", paths, scorer=scorer)
    _events(spark, scratch, _msgs(100, SECOND), "part-1")
    live.run_live_job(spark, f"{scratch}/topic", paths, scorer=scorer)
    log = spark.read.parquet(paths.predictions)
    assert sorted(r.batch_id for r in log.select("batch_id").distinct().collect()) == [0, 1]
    assert log.where("predicted_trip_count < 0").count() == 0
    assert log.groupBy("batch_id", "zone_id").count().where("count > 1").count() == 0


def test_model_view_uses_training_weekdays(spark):
    rec = spark.createDataFrame([(4, 0), (5, 1), (6, 1)], "day_of_week int, is_weekend int")
    out = live_plans.model_view(rec).collect()
    assert [(r.day_of_week, r.is_weekend) for r in out] == [(5, True), (6, True), (7, True)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 400)), min_size=1, max_size=40),
       st.integers(1, 9), st.integers(0, 40))
def test_state_in_chunks_and_batches_equals_event_loop(spark, events, chunk, cut):
    rows = [(z, seq, H0 + h) for seq, (z, h) in enumerate(events)]
    first = _state(spark, rows[:cut], chunk=chunk) if rows[:cut] else None
    got = {r.zone_id: r for r in (_state(spark, rows[cut:], chunk=chunk, initial=first) if rows[cut:] else first).collect()}
    for z in {z for z, _ in events}:
        hist, open_h, count = naive([H0 + h for zz, h in events if zz == z])
        r = got[z]
        assert (list(r.history), r.open_hour, r.open_count) == (hist, open_h, count)
