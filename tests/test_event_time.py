import math
import random
from collections import Counter

from hourcast.operators.skew import feature_skew
from hourcast.plans import live as plans
from hourcast.streaming import event_time, live

# Made-up trip messages: three zones over ten days, some late, a few far ahead.


def messages(seed=3, n=600):
    rng, now, out = random.Random(seed), 0.0, []
    for i in range(n):
        now += rng.expovariate(3)
        hour = int(now - (rng.choice([1, 2, 5, 170]) if rng.random() < 0.1 else 0))
        out.append((i, rng.choice([1, 1, 2, 300]), max(0, hour)))
    return out + [(n, 2, 4000)]


def payload(zone, hour):
    return f'{{"zone_id": {zone}, "timestamp": "2024-{1 + hour // 744:02d}-{1 + hour % 744 // 24:02d} {hour % 24:02d}:10:00"}}'


def test_any_order_and_any_batches_give_the_same_state(spark, scratch):
    events = [(i, z, h) for i, z, h in messages() if h < 744]
    found = []
    for k, cuts in enumerate((1, 5)):
        rows = [(i, 0, i, None, payload(z, h)) for i, z, h in events]
        random.Random(k).shuffle(rows)
        for c in range(cuts):
            spark.createDataFrame(rows[c::cuts], live.EVENT_SCHEMA).coalesce(1).write.parquet(f"{scratch}/{k}/events/{c}")
        paths = live.LivePaths(f"{scratch}/{k}/job")
        for _ in range(2):
            event_time.run_job(spark, f"{scratch}/{k}/events/*", paths, max_files_per_trigger=1)
        found.append(sorted(tuple(r) for r in event_time.histories(live.newest_batch(spark, paths.store)).collect()))
        kept = {f.split("batch_id=")[1].split("/")[0] for f in spark.read.parquet(paths.store).inputFiles()}
        assert len(kept) == min(cuts, 2)
    assert found[0] == found[1]
    for zone, history, _, open_count in found[0]:
        hours = Counter(h for _, z, h in events if z == zone)
        last = max(hours)
        assert open_count == hours[last] and history == [hours[last - n] for n in range(168, 0, -1)]


def test_zones_without_late_events_have_the_live_state(spark, data_root):
    folder = f"{data_root}/sf0.001"
    late = {r.zone_id for r in plans.late_event_audit(spark, folder).where("late_events > 0").collect()}
    live_state = {r.zone_id: tuple(r[c] for c in ("history", "open_bucket", "open_count")) for r in plans.zone_history_state(spark, folder).collect()}
    own = {r.zone_id: tuple(r[c] for c in ("history", "open_bucket", "open_count")) for r in plans.zone_history_state_event_time(spark, folder).collect()}
    assert own.keys() == live_state.keys() and len(late) < len(own)
    assert all(own[z] == live_state[z] for z in own if z not in late)


def history_features(counts, hour):
    back = lambda n: [counts[hour - k] for k in range(1, n + 1)]
    mean = lambda v: sum(v) / len(v)
    six = back(6)
    return {**{f"lag_{n}": counts[hour - n] for n in (1, 2, 3, 6, 12, 168)}, **{f"rolling_mean_{n}": mean(back(n)) for n in (3, 6, 12)},
            "rolling_std_6": math.sqrt(sum((x - mean(six)) ** 2 for x in six) / 5)}


def test_skew_equals_an_event_loop(spark, scratch):
    spark.sparkContext.setCheckpointDir(scratch)
    events = messages()
    credited, open_hour, served, own = {}, {}, {}, {}
    for _, zone, hour in events:
        own.setdefault(zone, Counter())[hour] += 1
        open_hour[zone] = max(hour, open_hour.get(zone, hour))
        credited.setdefault(zone, Counter())[open_hour[zone]] += 1
        served[zone, hour] = history_features(credited[zone], open_hour[zone])
    gaps = {}
    for (zone, hour), live_record in served.items():
        for name, value in history_features(own[zone], hour).items():
            gap = abs(value - live_record[name])
            gaps.setdefault(name, []).append(gap if gap > 1e-6 else 0)
    frame = spark.createDataFrame([(z, i, h) for i, z, h in events], "zone_id int, event_seq long, hour_index long")
    found = {r.feature: r for r in feature_skew(frame).collect()}
    assert len(found) == 15 and any(max(g) > 0 for g in gaps.values())
    for name, own_gaps in gaps.items():
        r = found[name]
        assert (r.pairs, r.differing) == (len(served), sum(g > 0 for g in own_gaps))
        assert math.isclose(r.mean_abs_diff, sum(own_gaps) / len(served), abs_tol=1e-9) and math.isclose(r.max_abs_diff, max(own_gaps), abs_tol=1e-9)
    fridays = sum((h // 24 + 3) % 7 == 4 for _, h in served)  # hour 0 is a Thursday
    assert found["day_of_week"].differing == len(served) and found["is_weekend"].differing == fridays
    assert not any(found[c].differing for c in ("hour_of_day", "hour_sin", "hour_cos"))
