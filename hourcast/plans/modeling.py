"""Model jobs: train, score, report, explain, feature experiments, cross-validation, search.

Each function takes ``(spark, data_dir)``. The feature tables are built from the trip files
and stored first, so fits read Parquet instead of recomputing the windows. A trained model
is saved below the shared folder under a key of its settings; jobs that need "the model"
load it, and train and save it when it is missing.
"""

from __future__ import annotations

import hashlib
import threading
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.functions.metrics import error_aggregates
from hourcast.models import experiments, explain, learner, tuning
from hourcast.models.finished import FinishedFits
from hourcast.operators import evaluation
from hourcast.plans import offline
from hourcast.session import store_dir
from hourcast.sources.tables import TRIP_RECORDS, oldest_file_of, table_version
from hourcast.spec import MODEL_FEATURES

SEARCH_TRIALS = 20
SEARCH_SEED = 42
SAMPLE_ROWS = 5000

MODEL_SETTINGS = learner.REFERENCE_SETTINGS

_memo: dict = {}
_versions: dict[str, str] = {}
_lock = threading.RLock()


def _memoized(spark, key, build):
    """``build()`` once per key and state of the trip files; ``key`` is ``(kind, data_dir, ...)``."""
    version = table_version(spark, key[1], TRIP_RECORDS)
    with _lock:
        if _versions.get(key[1], version) != version:
            _forget(key[1])
        _versions[key[1]] = version
        if key not in _memo:
            _memo[key] = build()
        return _memo[key]


def _forget(data_dir: str) -> None:
    """Drop every table, model and result that was derived from the folder."""
    for key in [k for k in _memo if k[1] == data_dir]:
        value = _memo.pop(key)
        for item in value if isinstance(value, tuple) else (value,):
            if isinstance(item, DataFrame):
                item.unpersist()


def split_tables(spark: SparkSession, data_dir: str, candidate: bool = False):
    """``(table, train, test)`` over the stored feature table, train and test persisted."""
    def build():
        table = offline.feature_frame(spark, data_dir, candidate)
        train, test = evaluation.train_test(table)
        return table, train.persist(StorageLevel.MEMORY_AND_DISK), test.persist(StorageLevel.MEMORY_AND_DISK)
    return _memoized(spark, ("split", data_dir, candidate), build)


def model_path(spark: SparkSession, data_dir: str, settings: learner.TreeSettings = MODEL_SETTINGS) -> str:
    return store_dir(spark, data_dir, "models", f"demand-{settings.key()}")


def _train(spark, data_dir, settings):
    _, train, test = split_tables(spark, data_dir)
    res = learner.fit(train, test, MODEL_FEATURES, settings)
    path = model_path(spark, data_dir, settings)
    learner.save(res.model, path)
    spark.createDataFrame([(res.rounds_run, res.best_iteration, res.best_rmse)],
                          "rounds_run int, best_iteration int, best_rmse double").write.mode("overwrite").parquet(path + "-fit")
    return res.model, (res.rounds_run, res.best_iteration, res.best_rmse)


def demand_model(spark: SparkSession, data_dir: str, settings: learner.TreeSettings = MODEL_SETTINGS, retrain=False):
    """``(model, (rounds_run, best_iteration, best_rmse))``: trained once per process and settings."""
    key = ("model", data_dir, settings)
    with _lock:
        if retrain:
            _memo.pop(key, None)
        return _memoized(spark, key, lambda: _train(spark, data_dir, settings))


def train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training weeks (early stopping on the test weeks), save, predict the test weeks."""
    model, _ = demand_model(spark, data_dir, retrain=True)
    _, _, test = split_tables(spark, data_dir)
    return learner.score(model, test, MODEL_FEATURES, extra=("trip_count",)).select(
        "zone_id", "time_bucket", "trip_count", "predicted")


def load_demand_model(spark: SparkSession, data_dir: str, settings: learner.TreeSettings = MODEL_SETTINGS):
    """The saved model; an error when none has been saved."""
    return learner.load(model_path(spark, data_dir, settings))


def model_version(spark: SparkSession, data_dir: str) -> str:
    """Another name each time the model is saved."""
    return oldest_file_of(spark, model_path(spark, data_dir) + "/metadata")


def early_stopping_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds run, best round and its evaluation RMSE."""
    _, (rounds_run, best, rmse) = demand_model(spark, data_dir)
    return spark.createDataFrame([(rounds_run, best, rmse)], "rounds_run int, best_iteration int, best_rmse double")


def score_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model output, clipped at 0, for every feature row."""
    model, _ = demand_model(spark, data_dir)
    table, _, _ = split_tables(spark, data_dir)
    return learner.score(model, table, MODEL_FEATURES).select("zone_id", "time_bucket", "predicted")


def _report(spark, data_dir):
    model, _ = demand_model(spark, data_dir)
    table, _, test = split_tables(spark, data_dir)
    scored = learner.score(model, test, MODEL_FEATURES, extra=("trip_count",))
    zones = evaluation.zone_error_report(scored, table)
    return scored, zones.select("zone_id", "test_rows", "rmse", "mae", "mape", "avg_volume", "error_rank")


def zone_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone test errors with average volume, worst first; the report (zones plus the
    overall row) is written below the shared folder."""
    scored, zones = _report(spark, data_dir)
    overall = scored.agg(F.count(F.lit(1)).alias("test_rows"), *error_aggregates("trip_count", "predicted"))
    report = (zones.select(F.lit("zone").alias("level"), "*")
              .unionByName(overall.select(F.lit("overall").alias("level"), F.lit(None).cast("int").alias("zone_id"),
                                          "*"), allowMissingColumns=True))
    report.write.mode("overwrite").parquet(store_dir(spark, data_dir, "reports", "zone_errors"))
    return zones


def retrain_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel, features, model and report in order; the first failing step stops the run."""
    steps = {}

    def step(name, fn):
        try:
            steps[name] = fn()
        except Exception as exc:
            raise RuntimeError(f"retrain stopped at step '{name}'") from exc

    step("panel", lambda: offline.build_demand_panel(spark, data_dir).count())
    step("features", lambda: offline.build_features(spark, data_dir).count())
    with _lock:
        _forget(data_dir)
    step("train", lambda: demand_model(spark, data_dir, retrain=True))
    step("report", lambda: zone_error_report(spark, data_dir).count())
    _, train, test = split_tables(spark, data_dir)
    model, (_, best, _) = steps["train"]
    scored = learner.score(model, test, MODEL_FEATURES, extra=("trip_count",))
    m = scored.agg(*error_aggregates("trip_count", "predicted")).first()
    return spark.createDataFrame(
        [(steps["panel"], steps["features"], train.count(), test.count(), best, m["rmse"], m["mae"], m["mape"])],
        "panel_rows bigint, feature_rows bigint, train_rows bigint, test_rows bigint, best_iteration int, "
        "rmse double, mae double, mape double")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total split gain and split count per model input."""
    demand_model(spark, data_dir)
    return explain.importance(spark, model_path(spark, data_dir), list(MODEL_FEATURES))


def _sample_rows(spark, data_dir):
    _, _, test = split_tables(spark, data_dir)
    keys = evaluation.seeded_sample(test.select("zone_id", "time_bucket"), SAMPLE_ROWS)
    return test.join(F.broadcast(keys), ["zone_id", "time_bucket"], "left_semi")


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Shapley contributions of every input on the seeded test sample."""
    model, _ = demand_model(spark, data_dir)
    return explain.shap_values(spark, model, model_path(spark, data_dir), _sample_rows(spark, data_dir),
                               list(MODEL_FEATURES))


def mean_abs_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inputs ranked by mean absolute Shapley contribution."""
    return explain.mean_abs(shap_values(spark, data_dir))


def low_importance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inputs in the lowest quarter of mean absolute Shapley contribution."""
    return explain.low_importance(mean_abs_shap(spark, data_dir))


def model_ageing(spark: SparkSession, data_dir: str, settings: learner.TreeSettings = MODEL_SETTINGS) -> DataFrame:
    """How a model's error grows with its age: ``trained_month, test_month, age_months, test_rows, rmse,
    mae, lag_1_rmse``.

    At the end of every month but the last a model is fitted on the rows so far, the latest two weeks
    serving early stopping, and predicts each later month. ``lag_1_rmse`` is the error of the count an
    hour before. The fits run side by side; none is saved as the demand model."""
    month = F.trunc(F.col("time_bucket").cast("date"), "month")
    table = offline.feature_frame(spark, data_dir).withColumn("month", month)
    months = sorted(r["month"] for r in table.select("month").distinct().collect())

    def errors(trained) -> DataFrame:
        model = learner.fit(*evaluation.train_test(table.where(F.col("month") <= F.lit(trained))), MODEL_FEATURES, settings).model
        scored = learner.score(model, table.where(F.col("month") > F.lit(trained)), MODEL_FEATURES, extra=("trip_count", "lag_1"))
        rmse, mae, _ = error_aggregates("trip_count", "predicted")
        last_hour, *_ = error_aggregates("trip_count", "lag_1")
        found = scored.groupBy(month.alias("test_month")).agg(F.count("*").alias("test_rows"), rmse, mae, last_hour.alias("lag_1_rmse"))
        age = F.months_between("test_month", F.lit(trained)).cast("int")
        return found.select(F.lit(trained).alias("trained_month"), "test_month", age.alias("age_months"), "test_rows", "rmse", "mae", "lag_1_rmse")

    if len(months) < 2:
        raise ValueError("the age of a model shows from two months on")
    with ThreadPoolExecutor(max_workers=3) as pool:
        return reduce(DataFrame.union, pool.map(errors, months[:-1]))


def finished_fits(spark: SparkSession, data_dir: str) -> FinishedFits:
    """Fits over the trip files as they are now."""
    version = hashlib.sha1(table_version(spark, data_dir, TRIP_RECORDS).encode()).hexdigest()[:12]
    return FinishedFits(spark, store_dir(spark, data_dir, "fits", version))


# Feature experiments on the candidate table.

def runner(spark: SparkSession, data_dir: str) -> experiments.FeatureSetRunner:
    def build():
        _, train, test = split_tables(spark, data_dir, candidate=True)
        return experiments.FeatureSetRunner(train, test, learner.REFERENCE_SETTINGS, finished=finished_fits(spark, data_dir))
    return _memoized(spark, ("runner", data_dir), build)


def evaluate_feature_set(spark: SparkSession, data_dir: str, features=experiments.ELEVEN) -> DataFrame:
    """Train on the given inputs (default: the 11-input set) and report test errors."""
    e = runner(spark, data_dir).evaluate(features)
    return spark.createDataFrame([(e.n_features, e.train_rows, e.test_rows, e.rmse, e.mae, e.mape)],
                                 "n_features int, train_rows bigint, test_rows bigint, rmse double, mae double, mape double")


def _persist(spark, data_dir, name, df: DataFrame) -> DataFrame:
    path = store_dir(spark, data_dir, "experiments", name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def leave_one_out_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error change when each of the 11 inputs is removed on its own."""
    rows = experiments.leave_one_out(runner(spark, data_dir))
    df = experiments.results_frame(spark, rows, "dropped string, n_features int, rmse double, mae double, mape double, "
                                                "d_rmse double, d_mae double, rank int")
    return _persist(spark, data_dir, "leave_one_out", df)


def group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error without all history inputs, and without all calendar inputs."""
    rows = experiments.group_ablation(runner(spark, data_dir))
    return experiments.results_frame(spark, rows, "dropped string, n_features int, rmse double, mae double, "
                                                  "mape double, d_rmse double, d_mae double")


def feature_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five named drop sets against the 11-input baseline; the lowest error change is best."""
    rows, _ = experiments.pruning(runner(spark, data_dir))
    return experiments.results_frame(spark, rows, "experiment string, n_features int, rmse double, mae double, "
                                                  "mape double, d_rmse double, is_best boolean")


def candidate_feature_addition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate added on its own to the best pruned set."""
    rows, _ = experiments.candidate_addition(runner(spark, data_dir))
    return experiments.results_frame(spark, rows, "candidate string, n_features int, rmse double, mae double, "
                                                  "mape double, d_rmse double, d_mae double")


def combined_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best pruned set plus every helpful candidate, against the original 11 inputs."""
    rows = experiments.combined_selection(runner(spark, data_dir))
    df = experiments.results_frame(spark, rows, "feature_set string, features string, n_features int, rmse double, "
                                                "mae double, mape double")
    return _persist(spark, data_dir, "combined_selection", df)


# Cross-validation and search on the standard table's training rows.

def _folded(spark, data_dir):
    def build():
        _, train, _ = split_tables(spark, data_dir)
        return tuning.with_folds(train)
    return _memoized(spark, ("folded", data_dir), build)


def time_series_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold RMSE of the standing setting over five expanding folds."""
    rows = tuning.cross_validate(_folded(spark, data_dir), learner.REFERENCE_SETTINGS,
                                 parallelism=5, finished=finished_fits(spark, data_dir))
    return spark.createDataFrame([(r["fold"], r["train_rows"], r["validation_rows"], r["rmse"]) for r in rows],
                                 "fold int, train_rows bigint, validation_rows bigint, rmse double")


def _search(spark, data_dir):
    base = learner.REFERENCE_SETTINGS
    return _memoized(spark, ("search", data_dir), lambda: tuning.search(_folded(spark, data_dir), SEARCH_TRIALS, SEARCH_SEED, base,
                                                                              finished=finished_fits(spark, data_dir)))


TRIAL_SCHEMA = ("trial int, num_leaves int, learning_rate double, n_estimators int, min_child_samples int, "
                "feature_fraction double, bagging_fraction double, bagging_freq int, reg_alpha double, "
                "reg_lambda double, cv_rmse double")


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty seeded trials minimising cross-validated RMSE, with the running best."""
    rows = _search(spark, data_dir)
    cols = [c.strip().split(" ")[0] for c in TRIAL_SCHEMA.split(",")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], TRIAL_SCHEMA)
    running = Window.orderBy("trial").rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("best_so_far", F.min("cv_rmse").over(running))
    return _persist(spark, data_dir, "trials", df)


def refit_best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best trial on all training rows and report its test errors."""
    rows = _search(spark, data_dir)
    best = min(rows, key=lambda r: (r["cv_rmse"], r["trial"]))
    settings = tuning.settings_of(best, learner.REFERENCE_SETTINGS)
    _, train, test = split_tables(spark, data_dir)
    res = learner.fit(train, test, MODEL_FEATURES, settings)
    learner.save(res.model, model_path(spark, data_dir, settings))
    scored = learner.score(res.model, test, MODEL_FEATURES, extra=("trip_count",))
    m = scored.agg(*error_aggregates("trip_count", "predicted")).first()
    return spark.createDataFrame([(best["trial"], res.best_iteration, m["rmse"], m["mae"])],
                                 "trial int, best_iteration int, test_rmse double, test_mae double")
