"""Time-series cross-validation and a seeded random search over the tree settings.

Folds come from :func:`hourcast.operators.evaluation.expanding_folds`: fold ``i`` trains on
every position before its validation block, so no fit ever sees a later row. Each fold
fit stops early on its own validation rows. A trial's score is the unweighted mean of the
five fold RMSEs. Trials are independent distributed fits; the driver only draws settings.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.metrics import error_aggregates
from hourcast.models import learner
from hourcast.models.finished import FinishedFits
from hourcast.operators.evaluation import expanding_folds
from hourcast.spec import MODEL_FEATURES

N_FOLDS = 5

# Search ranges: (low, high, log scale, integer).
SEARCH_SPACE = {
    "num_leaves": (20, 200, False, True),
    "learning_rate": (0.01, 0.3, True, False),
    "n_estimators": (200, 2000, False, True),
    "min_child_samples": (10, 100, False, True),
    "feature_fraction": (0.5, 1.0, False, False),
    "bagging_fraction": (0.5, 1.0, False, False),
    "bagging_freq": (1, 10, False, True),
    "reg_alpha": (1e-8, 10.0, True, False),
    "reg_lambda": (1e-8, 10.0, True, False),
}


def with_folds(train: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Training rows with ``position`` and ``validation_fold`` attached (persisted: every fold reads it)."""
    folds = expanding_folds(train.select("zone_id", "time_bucket"), n_folds)
    return train.join(folds, ["zone_id", "time_bucket"]).persist(StorageLevel.MEMORY_AND_DISK)


def fold_bounds(folded: DataFrame, n_folds: int = N_FOLDS) -> list[int]:
    """First validation position of each fold (one aggregate over the folded rows)."""
    row = folded.groupBy("validation_fold").agg(F.min("position").alias("p")).collect()
    starts = {r["validation_fold"]: r["p"] for r in row if r["validation_fold"] is not None}
    return [starts[i] for i in range(n_folds)]


def cross_validate(folded: DataFrame, settings: learner.TreeSettings, feature_cols=MODEL_FEATURES,
                   n_folds: int = N_FOLDS, parallelism: int = 1, indexer=None, starts=None,
                   finished: FinishedFits | None = None) -> list[dict]:
    """``fold, train_rows, validation_rows, rmse`` of each fold. ``finished`` must hold fits over these rows only."""
    finished = finished or FinishedFits()
    starts = starts or fold_bounds(folded, n_folds)
    if indexer is None and "zone_id" in feature_cols:
        indexer = learner.zone_indexer(folded)

    def one(i: int) -> dict:
        tr = folded.where(F.col("position") < starts[i])
        va = folded.where(F.col("validation_fold") == i)
        res = learner.fit(tr, va, feature_cols, settings, indexer)
        scored = learner.score(res.model, va, feature_cols, extra=("trip_count",))
        m = scored.agg(F.count(F.lit(1)).alias("n"), *error_aggregates("trip_count", "predicted")).first()
        return dict(fold=i, train_rows=starts[i], validation_rows=m["n"], rmse=m["rmse"])

    def kept(i: int) -> dict:
        return finished.result(f"fold {i} of {n_folds} {settings.key()} {','.join(feature_cols)}", lambda: one(i))

    if parallelism > 1:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            return list(pool.map(kept, range(n_folds)))
    return [kept(i) for i in range(n_folds)]


def draw_settings(n_trials: int, seed: int, base: learner.TreeSettings) -> list[learner.TreeSettings]:
    """Trial 0 is ``base``; later trials draw every parameter from its range with a seeded generator."""
    rng = np.random.default_rng(seed)
    out = [base]
    for _ in range(1, n_trials):
        values = {}
        for name, (lo, hi, log, integer) in SEARCH_SPACE.items():
            if integer:
                values[name] = int(rng.integers(lo, hi + 1))
            elif log:
                values[name] = float(math.exp(rng.uniform(math.log(lo), math.log(hi))))
            else:
                values[name] = float(rng.uniform(lo, hi))
        out.append(replace(base, **values))
    return out


def search(folded: DataFrame, n_trials: int, seed: int, base: learner.TreeSettings,
           feature_cols=MODEL_FEATURES, parallelism: int = 5, finished: FinishedFits | None = None) -> list[dict]:
    """One row per trial: its nine values and cv_rmse. A stopped search goes on from its ``finished`` fits."""
    trials = draw_settings(n_trials, seed, base)
    indexer = learner.zone_indexer(folded) if "zone_id" in feature_cols else None
    starts = fold_bounds(folded)

    def run(t: int) -> dict:
        folds = cross_validate(folded, trials[t], feature_cols, indexer=indexer, starts=starts, finished=finished)
        cv = float(np.mean([f["rmse"] for f in folds]))
        vals = {k: v for k, v in asdict(trials[t]).items() if k in SEARCH_SPACE}
        return dict(trial=t, **vals, cv_rmse=cv)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(run, range(n_trials)))


def settings_of(trial_row: dict, base: learner.TreeSettings) -> learner.TreeSettings:
    return replace(base, **{k: trial_row[k] for k in SEARCH_SPACE})
