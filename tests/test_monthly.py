import datetime as dt
import random

from hourcast.operators import cleaning, features, panel
from hourcast.plans.monthly import MonthlyTables, load_month, monthly_panel_update
from hourcast.plans.offline import demand_panel
from hourcast.spec import DEFAULT_SPEC


def rebuilt(spark, trips):
    rng = cleaning.resolve_range(trips)
    return panel.demand_panel(spark, panel.hourly_counts(cleaning.clean_trips(trips, rng)), rng).select("zone_id", "time_bucket", "trip_count")


def rows(df):
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect())


def test_loads_equal_a_full_rebuild(spark, scratch):
    """Three made-up months: late trips, a trip past the old range, and a zone that the last file brings."""
    spark.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    rng, data = random.Random(1), []
    for month, zones in ((1, (4, 7)), (2, (4, 7)), (3, (4, 7, 9))):
        first = dt.datetime(2024, month, 1)
        for i in range(400):
            data.append((len(data), f"trips_2024-0{month}.parquet", first + dt.timedelta(hours=rng.uniform(-60 if month > 1 else 0, 28 * 24)), rng.choice(zones)))
    data += [(9001, "trips_2024-01.parquet", dt.datetime(2024, 3, 2, 5), 7), (9002, "trips_2024-02.parquet", dt.datetime(2024, 3, 1), 4),
             (9003, "trips_manual_upload.parquet", dt.datetime(2024, 2, 3), 4), (9004, "trips_2024-03.parquet", None, 4)]
    trips = spark.createDataFrame(data, "trip_id long, source_file string, pickup_datetime timestamp_ntz, pu_location_id long")
    tables = MonthlyTables(spark, scratch + "/monthly")
    before = rebuilt(spark, trips.where("source_file < 'trips_2024-02' or source_file > 'trips_2024-04'"))
    for known in (trips.where("source_file != 'trips_2024-03.parquet'"), trips):
        changes = load_month(tables, known)
        after = rebuilt(spark, known)
        old = {r[:2]: r[2] for r in rows(before)}
        assert rows(changes.select("zone_id", "time_bucket", "new_count")) == [r for r in rows(after) if old.get(r[:2]) != r[2]]
        assert all(r.old_count == old.get((r.zone_id, r.time_bucket)) for r in changes.collect())
        for _ in range(2):
            assert rows(tables.panel()) == rows(after)
            assert rows(tables.read("features")) == rows(features.feature_table(after, DEFAULT_SPEC))
            assert rows(load_month(tables, known)) == rows(changes)
        before = after


def test_update_of_the_trip_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    changes = monthly_panel_update(spark, folder)
    new = {r[:2]: r[2] for r in rows(demand_panel(spark, folder))}
    found = changes.collect()
    assert found and all(new[r.zone_id, r.time_bucket] == r.new_count and (r.old_count is None or r.new_count > r.old_count) for r in found)
