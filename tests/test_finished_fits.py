"""Stopped searches and experiments go on from the fits that they finished."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourcast.models import experiments, learner, tuning
from hourcast.models.finished import FinishedFits

SETTINGS = learner.TreeSettings(num_leaves=4, n_estimators=1)


@pytest.fixture(scope="module")
def rows(spark):
    start = dt.datetime(2024, 1, 1)
    found = [(z, start + dt.timedelta(hours=h), h % 24, h % 7, 10 * (h % 24 >= 12)) for z in (1, 2) for h in range(60)]
    return spark.createDataFrame(found, "zone_id int, time_bucket timestamp_ntz, hour_of_day int, lag_1 int, trip_count long").cache()


@pytest.fixture()
def fits(monkeypatch):
    """Counts the fits, whose model is the last hour's count; the one whose number is in ``fail`` breaks off."""
    seen = {"n": 0, "fail": None}

    def fit(train, evaluation, features, settings, indexer=None):
        seen["n"] += 1
        if seen["n"] == seen["fail"]:
            raise RuntimeError("stopped")
        return learner.FitResult(None, tuple(features), 1, 1, 0.0, [0.0])

    monkeypatch.setattr(learner, "fit", fit)
    monkeypatch.setattr(learner, "score", lambda model, rows, features, extra=(): rows.select(*extra, F.col("lag_1").cast("double").alias("predicted")))
    return seen


def test_stopped_search_repeats_no_fit(spark, rows, fits, scratch):
    folded, path = tuning.with_folds(rows), f"{scratch}/fits"
    search = lambda finished: tuning.search(folded, 2, 42, SETTINGS, ("hour_of_day",), parallelism=1, finished=finished)
    fits["fail"] = 8
    with pytest.raises(RuntimeError):
        search(FinishedFits(spark, path))
    stopped_at = fits["n"]
    kept = spark.read.parquet(f"{path}/*").count()
    assert kept == stopped_at - 1 == 7
    first = search(FinishedFits(spark, path))
    assert fits["n"] == stopped_at + 10 - kept
    assert search(FinishedFits(spark, path)) == first and fits["n"] == stopped_at + 10 - kept


def test_experiments_share_fits_between_processes(spark, rows, fits, scratch):
    run = lambda settings, features: experiments.FeatureSetRunner(rows, rows, settings, finished=FinishedFits(spark, f"{scratch}/fits")).evaluate(features)
    first = run(SETTINGS, ("hour_of_day", "lag_1"))
    assert run(SETTINGS, ["hour_of_day", "lag_1"]) == first and fits["n"] == 1
    assert first.features == ("hour_of_day", "lag_1") and first.train_rows == 120
    run(SETTINGS, ("lag_1",))
    run(learner.TreeSettings(num_leaves=4, n_estimators=2), ("hour_of_day", "lag_1"))
    assert fits["n"] == 3
