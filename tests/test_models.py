"""Model behaviour on a planted signal: it learns, explains additively, and the experiment
runner and early stopping follow their rules."""

import datetime as dt
import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from hourcast.functions.metrics import error_aggregates
from hourcast.models import experiments, explain, learner, tuning
from hourcast.operators import evaluation, features
from hourcast.spec import DEFAULT_SPEC, MODEL_FEATURES

SETTINGS = learner.TreeSettings(n_estimators=12)


@pytest.fixture(scope="module")
def planted(spark):
    """12 zones x 8 weeks: zone level x daily curve x weekend factor plus hash noise."""
    hours = 8 * 7 * 24
    base = spark.range(12 * hours).select(
        (F.col("id") % 12 + 1).cast("int").alias("zone_id"),
        (F.col("id") / 12).cast("long").alias("h"))
    t = F.timestamp_seconds(F.lit(1704067200) + F.col("h") * 3600).cast("timestamp_ntz")
    hour = F.col("h") % 24
    daily = 1.0 + F.sin((hour - 6) * (2 * math.pi / 24))
    weekend = F.when(((F.col("h") / 24).cast("long") + 0) % 7 >= 5, 0.6).otherwise(1.0)
    noise = (F.abs(F.xxhash64("zone_id", "h")) % 1000) / 1000.0
    count = F.round(F.col("zone_id") * 2.0 * daily * weekend + noise * 3).cast("long")
    panel = base.select("zone_id", t.alias("time_bucket"), count.alias("trip_count"))
    table = features.feature_table(panel, DEFAULT_SPEC)
    table = table.withColumn("noise", (F.abs(F.xxhash64("zone_id", "time_bucket", F.lit(7))) % 1000) / 1000.0)
    train, test = evaluation.train_test(table)
    return train.cache(), test.cache()


@pytest.fixture(scope="module")
def fitted(planted, tmp_path_factory):
    train, test = planted
    cols = list(MODEL_FEATURES) + ["noise"]
    res = learner.fit(train, test, cols, SETTINGS)
    path = str(tmp_path_factory.mktemp("model") / "m")
    learner.save(res.model, path)
    return res, cols, path


def test_model_beats_previous_hour(fitted, planted):
    res, cols, _ = fitted
    _, test = planted
    scored = learner.score(res.model, test, cols, extra=("trip_count",))
    model_rmse = scored.agg(*error_aggregates()).first().rmse
    naive = test.select("trip_count", F.col("lag_1").cast("double").alias("predicted")).agg(*error_aggregates()).first().rmse
    assert model_rmse < naive
    assert scored.where("predicted < 0").count() == 0


def test_early_stopping_rule(fitted):
    res, _, _ = fitted
    assert 1 <= res.best_iteration <= res.rounds_run <= min(SETTINGS.n_estimators, res.best_iteration + SETTINGS.patience)
    assert res.best_rmse == min(res.curve[:res.rounds_run])


def test_patience_rule():
    assert learner.patience_stop([5, 4, 4, 4, 4], 2) == (4, 2)
    assert learner.patience_stop([5, 4, 3], 50) == (3, 3)
    assert learner.patience_stop([3, 3, 3], 1) == (2, 1)


def test_fit_goes_on_from_its_own_trees(planted, monkeypatch):
    train, test = planted
    grown, plain = [], learner.TreeSettings.tree
    monkeypatch.setattr(learner, "BLOCK_ROUNDS", 3)
    monkeypatch.setattr(learner.TreeSettings, "tree", lambda self, number, bins: grown.append(number) or plain(self, number, bins))
    settings = learner.TreeSettings(num_leaves=8, learning_rate=0.8, n_estimators=40, patience=4)
    res = learner.fit(train, test, ("lag_1", "hour_of_day"), settings)
    assert grown == list(range(len(grown))) and res.rounds_run <= len(grown) < res.rounds_run + 3
    assert res.rounds_run > 3 and res.rounds_run == min(40, res.best_iteration + 4) == len(res.curve)
    assert res.model.stages[-1].getNumTrees == res.best_iteration


def test_importance_reads_a_file_address(fitted, spark):
    _, cols, path = fitted
    assert explain.importance(spark, f"file://{path}", cols).where("gain > 0").count() > 1


def test_kept_trees_have_the_best_error(fitted, planted):
    res, cols, _ = fitted
    _, test = planted
    raw = learner.score(res.model, test, cols, extra=("trip_count",)).agg(
        F.sqrt(F.avg((F.col("raw_prediction") - F.col("trip_count")) ** 2))).first()[0]
    assert math.isclose(raw, res.best_rmse, rel_tol=1e-9)


def test_importance_ranks_noise_below_the_hour(spark, fitted):
    _, cols, path = fitted
    imp = {r.feature: r for r in explain.importance(spark, path, cols).collect()}
    assert set(imp) == set(cols)
    assert imp["noise"].gain < imp["hour_of_day"].gain
    for r in imp.values():
        assert r.gain >= 0 and (r.gain == 0) == (r.split == 0)


def test_shap_is_additive_and_ranks_noise_low(spark, fitted, planted):
    res, cols, path = fitted
    _, test = planted
    rows = evaluation.seeded_sample(test, 300)
    shap = explain.shap_values(spark, res.model, path, rows, cols)
    total = shap.groupBy("zone_id", "time_bucket").agg(
        F.sum("contribution").alias("s"), F.first("base_value").alias("b"))
    raw = explain.raw_outputs(res.model, rows, cols)
    joined = total.join(raw, ["zone_id", "time_bucket"]).collect()
    assert len(joined) == 300
    for r in joined:
        assert math.isclose(r.s + r.b, r.raw_prediction, rel_tol=1e-6, abs_tol=1e-9)
    ranks = {r.feature: r.rank for r in explain.mean_abs(shap).collect()}
    assert ranks["noise"] > ranks["hour_of_day"]
    low = explain.low_importance(explain.mean_abs(shap)).collect()
    assert len(low) >= 4


def test_runner_rules_with_a_stated_learner(spark, planted, monkeypatch):
    """With a learner SQL can state (the mean of the chosen lag columns) the runner's
    errors are checked exactly, and its ranking and selection rules hold."""
    train, test = planted

    def fake_fit(tr, ev, cols, settings, indexer=None):
        return learner.FitResult(None, tuple(cols), 1, 1, 0.0, [0.0])

    def fake_score(model, rows, cols, keys=("zone_id", "time_bucket"), extra=()):
        lags = [c for c in cols if c.startswith("lag_")] or ["lag_1"]
        mean = sum(F.col(c).cast("double") for c in lags) / len(lags)
        return rows.select(*keys, *extra, mean.alias("predicted"))

    monkeypatch.setattr(learner, "fit", fake_fit)
    monkeypatch.setattr(learner, "score", fake_score)
    cand = train.withColumn("lag_24", F.col("lag_12")), test.withColumn("lag_24", F.col("lag_12"))
    runner = experiments.FeatureSetRunner(cand[0], cand[1], SETTINGS)
    loo = experiments.leave_one_out(runner)
    assert len(loo) == 11 and sorted(r["rank"] for r in loo) == list(range(1, 12))
    lag_rows = [r for r in loo if r["dropped"] == "lag_1"][0]
    mean = sum(F.col(c).cast("double") for c in ("lag_2", "lag_3", "lag_6", "lag_12", "lag_24")) / 5
    want = cand[1].select("trip_count", mean.alias("predicted")).agg(*error_aggregates()).first()
    assert math.isclose(lag_rows["rmse"], want.rmse, rel_tol=1e-12)
    rows, best = experiments.pruning(runner)
    assert sum(r["is_best"] for r in rows) == 1
    combined = experiments.combined_selection(runner)
    assert [r["feature_set"] for r in combined] == ["combined", "original"]
    assert combined[1]["n_features"] == 11


def test_cross_validation_finds_a_planted_signal(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(z, start + dt.timedelta(hours=h), h % 24, 10 * (h % 24 >= 12)) for z in (1, 2) for h in range(300)]
    folded = tuning.with_folds(spark.createDataFrame(rows, "zone_id int, time_bucket timestamp_ntz, hour_of_day int, trip_count long"))
    found = tuning.cross_validate(folded, learner.TreeSettings(num_leaves=4, n_estimators=2, feature_fraction=1.0, min_child_samples=1), ("hour_of_day",), parallelism=5)
    assert [(r["fold"], r["train_rows"], r["validation_rows"]) for r in found] == [(i, 100 * (i + 1), 100) for i in range(5)]
    assert all(r["rmse"] < 0.01 for r in found)


def test_shapley_terms_are_found_once_per_pattern():
    """Many rows cost little: a leaf's terms depend only on which of its features a row follows."""
    import numpy as np
    leaf = explain.LeafPath(6.0, np.array([0, 1]), np.array([0.5, 0.25]), [[(0, True)], [(1, False)]])
    tree = explain.Tree({0: (0, np.array([0.0]), -1), 1: (1, np.array([0.0]), -1)}, [leaf])
    phi, base = explain.shap_matrix(np.array([[-1.0, 1.0], [-1.0, -1.0], [1.0, 1.0], [1.0, -1.0]]), [tree])
    assert base == 0.75 and explain._leaf_terms(np.array([[0.5, 0.25]]), np.array([6.0])).shape == (1, 4, 2)
    assert phi.tolist() == [[1.875, 3.375], [0.375, -1.125], [-1.875, 1.125], [-0.375, -0.375]]


def test_batches_are_predicted_as_by_mllib(fitted, planted):
    res, cols, path = fitted
    rows = learner.prepare(planted[1], cols)

    def outputs(model):
        return [r[learner.RAW] for r in model.transform(rows).orderBy("zone_id", "time_bucket").select(learner.RAW).collect()]

    want = outputs(PipelineModel(res.model.stages))
    assert len(set(want)) > 50
    for model in (res.model, learner.load(path)):
        assert "ArrowEvalPython" in model.transform(rows)._jdf.queryExecution().toString()
        assert outputs(model) == pytest.approx(want)
    with pytest.raises(Exception, match="missing"):
        res.model.transform(rows.withColumn("lag_1", F.lit(None).cast("double"))).select(learner.RAW).collect()
