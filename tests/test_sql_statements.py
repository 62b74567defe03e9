"""Every job that has a DuckDB statement returns the same rows as the statement."""

import math

import duckdb
import pytest

from hourcast.plans import live, offline, reports
from hourcast.plans.sql import statements

JOBS = {
    **{n: getattr(offline, n) for n in ("source_month_range", "clean_trip_records", "trip_validation_summary",
                                        "hourly_zone_counts", "build_demand_panel", "trip_data_profile",
                                        "build_feature_table", "build_candidate_feature_table",
                                        "batch_feature_snapshot")},
    **{n: getattr(reports, n) for n in ("duplicate_trip_audit", "source_file_profile", "borough_hourly_demand",
                                        "zone_labels", "chronological_split", "expanding_window_folds",
                                        "naive_zone_metrics", "zone_average_volume", "zone_weekly_profile",
                                        "logged_prediction_accuracy", "replay_trip_events", "event_volume_by_hour",
                                        "latest_predictions", "prediction_history", "top_predicted_zones",
                                        "top_tuning_trials", "best_score_so_far", "tuning_study_summary")},
    **{n: getattr(live, n) for n in ("live_zone_features", "zone_history_state", "late_event_audit",
                                     "event_decode_rejects", "stream_hourly_counts", "stream_counters",
                                     "busiest_recent_zones", "lag_timeline", "snapshot_staleness",
                                     "prediction_vs_actual", "zone_comparison_series")},
}

TABLES = ["trip_records", "trip_events", "taxi_zones", "prediction_log", "forecast_requests", "tuning_trials"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def test_every_statement_has_a_job():
    assert set(statements()) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(statements()))
def test_job_matches_statement(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    df = JOBS[name](spark, data_dir)
    res = con.execute(statements()[name])
    assert df.columns == [d[0] for d in res.description]
    assert _rows(df.collect()) == _rows(res.fetchall())
