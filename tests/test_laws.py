"""Jobs whose result is not fixed exactly keep the rules they promise."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.plans import live, offline, reports


def test_quantiles_within_rank_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = {r.zone_id: r for r in reports.approx_zone_demand_quantiles(spark, data_dir).collect()}
    panel = offline.demand_panel(spark, data_dir).groupBy("zone_id").agg(F.sort_array(F.collect_list("trip_count")).alias("v"))
    for r in panel.collect():
        v = np.asarray(r.v)
        n = len(v)
        q = got[r.zone_id]
        assert q.hours == n
        for p, value in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
            first = int(np.searchsorted(v, value, "left")) + 1
            last = int(np.searchsorted(v, value, "right"))
            target = math.ceil(p * n)
            assert first <= last, (r.zone_id, p, value)
            assert first <= target + 0.01 * n and last >= target - 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parameter_importance_shares(spark, data_root, folder):
    rows = reports.parameter_importance(spark, f"{data_root}/{folder}").collect()
    by_study = {}
    for r in rows:
        assert r.importance >= 0
        by_study.setdefault(r.study_id, []).append(r.importance)
    for values in by_study.values():
        assert len(values) == 9
        assert math.isclose(sum(values), 1.0, abs_tol=1e-9) or sum(values) == 0


def test_seeded_sample_is_exact_subset(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    sample = reports.seeded_test_sample(spark, data_dir)
    split = reports.chronological_split(spark, data_dir)
    n_test = split.where("split = 'test'").count()
    rows = sample.collect()
    assert len(rows) == min(5000, n_test) == len({tuple(r) for r in rows})
    assert sample.join(split.where("split = 'test'"), ["zone_id", "time_bucket"], "left_anti").count() == 0
    assert sorted(map(tuple, rows)) == sorted(map(tuple, reports.seeded_test_sample(spark, data_dir).collect()))


def test_backfill_equals_stream(spark, data_root):
    data_dir = f"{data_root}/odd"
    back = live.live_state_backfill(spark, data_dir)
    stream = (live.live_zone_features(spark, data_dir).join(live.zone_history_state(spark, data_dir), "zone_id")
              .join(live.late_event_audit(spark, data_dir), "zone_id"))
    assert sorted(map(tuple, back.select(*stream.columns).collect())) == sorted(map(tuple, stream.collect()))
