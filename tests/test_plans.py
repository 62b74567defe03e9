"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import re

from hourcast.operators import audit, features
from hourcast.plans import offline
from hourcast.sources.tables import read_trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trip_scan_prunes_columns_and_pushes_predicates(spark, data_root):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        offline.clean_trip_records(spark, f"{data_root}/sf0.001").explain("formatted")
    scan = out.getvalue().split("Scan parquet", 2)[2]
    pushed = re.search(r"PushedFilters: \[(.*?)\]\n", scan).group(1)
    for predicate in ("IsNotNull(pickup_datetime)", "IsNotNull(pu_location_id)", "GreaterThanOrEqual(pu_location_id,1)",
                      "LessThanOrEqual(pu_location_id,263)", "GreaterThanOrEqual(pickup_datetime",
                      "LessThanOrEqual(pickup_datetime"):
        assert predicate in pushed
    read = re.search(r"ReadSchema: struct<(.*?)>", scan).group(1)
    assert "fare_amount" not in read and "dropoff_datetime" not in read


def test_feature_table_is_one_window_over_zone(spark, data_root):
    offline.build_demand_panel(spark, f"{data_root}/sf0.001")
    plan = _plan(features.feature_table(offline.read_panel(spark, f"{data_root}/sf0.001")))
    assert len(re.findall(r"\bWindow \[", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(zone_id#\d+, \d+\)", plan)) == 1


def test_duplicate_audit_counts_hashes_before_moving_rows(spark, data_root):
    plan = _plan(audit.duplicate_trips(read_trips(spark, f"{data_root}/sf0.001", full=True)))
    first_exchange = [line for line in plan.splitlines() if "Exchange hashpartitioning(_h" in line]
    assert first_exchange, plan
