"""Feature-set experiments: every fit is one train-and-evaluate step on fixed split rows.

Fits are independent distributed MLlib jobs; the runner submits several at once from a
small thread pool so that short tree-growing stages of different fits share the cluster.
Results are tiny (one row per fit) and kept by settings and feature list, so experiments that
share a fit (the baseline, the pruned set) run it once, and a stopped experiment goes on.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from hourcast.functions.metrics import error_aggregates
from hourcast.models import learner
from hourcast.models.finished import FinishedFits

# The 11-input set the experiments start from.
ELEVEN = ("zone_id", "hour_of_day", "day_of_week", "is_weekend", "lag_1", "lag_2", "lag_3", "lag_6",
          "lag_12", "lag_24", "rolling_mean_6")

# Named drop sets tried against the 11-input set, in order.
DROP_SETS = (
    ("drop lag_24", ("lag_24",)),
    ("drop lag_12", ("lag_12",)),
    ("drop is_weekend", ("is_weekend",)),
    ("drop lag_24 + lag_12", ("lag_24", "lag_12")),
    ("drop lag_24 + lag_12 + is_wknd", ("lag_24", "lag_12", "is_weekend")),
)

# Candidate additions to the best pruned set, in order.
CANDIDATES = (
    ("lag_168", ("lag_168",)),
    ("rolling_mean_3", ("rolling_mean_3",)),
    ("rolling_std_6", ("rolling_std_6",)),
    ("rolling_mean_12", ("rolling_mean_12",)),
    ("hour_sin + hour_cos", ("hour_sin", "hour_cos")),
)

# Whole groups removed from the 11-input set.
GROUPS = (
    ("drop all lags + rolling", lambda c: not (c.startswith("lag_") or c.startswith("rolling_"))),
    ("drop all time features", lambda c: c not in ("hour_of_day", "day_of_week", "is_weekend")),
)


@dataclass(frozen=True)
class Evaluation:
    features: tuple[str, ...]
    n_features: int
    train_rows: int
    test_rows: int
    rmse: float
    mae: float
    mape: float | None
    best_iteration: int


class FeatureSetRunner:
    """Train on a list of inputs and report test errors, for fixed train and test rows.

    ``finished`` must hold fits over these rows only."""

    def __init__(self, train: DataFrame, test: DataFrame, settings: learner.TreeSettings, parallelism: int = 3,
                 finished: FinishedFits | None = None):
        self.train, self.test, self.settings = train, test, settings
        self.parallelism = parallelism
        self.finished = finished or FinishedFits()
        self._lock = threading.Lock()
        self._rows: tuple[int, int] | None = None
        self._indexer = None

    def rows(self) -> tuple[int, int]:
        with self._lock:
            if self._rows is None:
                self._rows = (self.train.count(), self.test.count())
            return self._rows

    def indexer(self):
        with self._lock:
            if self._indexer is None:
                self._indexer = learner.zone_indexer(self.train)
            return self._indexer

    def evaluate(self, features) -> Evaluation:
        key = tuple(features)
        kept = self.finished.result(f"features {self.settings.key()} {','.join(key)}", lambda: asdict(self._fit(key)))
        return Evaluation(**kept | {"features": key})

    def _fit(self, key: tuple[str, ...]) -> Evaluation:
        res = learner.fit(self.train, self.test, key, self.settings, self.indexer())
        scored = learner.score(res.model, self.test, key, extra=("trip_count",))
        m = scored.agg(*error_aggregates("trip_count", "predicted")).first()
        n_train, n_test = self.rows()
        return Evaluation(key, len(key), n_train, n_test, m["rmse"], m["mae"], m["mape"], res.best_iteration)

    def evaluate_all(self, sets) -> list[Evaluation]:
        with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
            return list(pool.map(self.evaluate, sets))


def without(base, dropped) -> tuple[str, ...]:
    return tuple(c for c in base if c not in dropped)


def leave_one_out(runner: FeatureSetRunner, base=ELEVEN) -> list[dict]:
    evs = runner.evaluate_all([base] + [without(base, (f,)) for f in base])
    baseline, rest = evs[0], evs[1:]
    rows = [dict(dropped=f, n_features=e.n_features, rmse=e.rmse, mae=e.mae, mape=e.mape,
                 d_rmse=e.rmse - baseline.rmse, d_mae=e.mae - baseline.mae) for f, e in zip(base, rest)]
    order = sorted(range(len(rows)), key=lambda i: (-rows[i]["d_rmse"], rows[i]["dropped"]))
    for r, i in enumerate(order, start=1):
        rows[i]["rank"] = r
    return rows


def group_ablation(runner: FeatureSetRunner, base=ELEVEN) -> list[dict]:
    sets = [tuple(c for c in base if keep(c)) for _, keep in GROUPS]
    evs = runner.evaluate_all([base] + sets)
    baseline = evs[0]
    return [dict(dropped=label, n_features=e.n_features, rmse=e.rmse, mae=e.mae, mape=e.mape,
                 d_rmse=e.rmse - baseline.rmse, d_mae=e.mae - baseline.mae)
            for (label, _), e in zip(GROUPS, evs[1:])]


def pruning(runner: FeatureSetRunner, base=ELEVEN) -> tuple[list[dict], tuple[str, ...]]:
    """Rows per drop set and the best pruned input list (lowest d_rmse, ties to the earlier)."""
    sets = [without(base, drop) for _, drop in DROP_SETS]
    evs = runner.evaluate_all([base] + sets)
    baseline = evs[0]
    rows = [dict(experiment=label, n_features=e.n_features, rmse=e.rmse, mae=e.mae, mape=e.mape,
                 d_rmse=e.rmse - baseline.rmse) for (label, _), e in zip(DROP_SETS, evs[1:])]
    best = min(range(len(rows)), key=lambda i: (rows[i]["d_rmse"], i))
    for i, r in enumerate(rows):
        r["is_best"] = i == best
    return rows, sets[best]


def candidate_addition(runner: FeatureSetRunner, base=ELEVEN) -> tuple[list[dict], tuple[str, ...]]:
    _, pruned = pruning(runner, base)
    sets = [pruned + cols for _, cols in CANDIDATES]
    evs = runner.evaluate_all([pruned] + sets)
    base_ev = evs[0]
    rows = [dict(candidate=label, n_features=e.n_features, rmse=e.rmse, mae=e.mae, mape=e.mape,
                 d_rmse=e.rmse - base_ev.rmse, d_mae=e.mae - base_ev.mae) for (label, _), e in zip(CANDIDATES, evs[1:])]
    return rows, pruned


def combined_selection(runner: FeatureSetRunner, base=ELEVEN) -> list[dict]:
    rows, pruned = candidate_addition(runner, base)
    helpful = [cols for (label, cols), r in zip(CANDIDATES, rows) if r["d_rmse"] < 0]
    combined = pruned + tuple(c for cols in helpful for c in cols)
    evs = runner.evaluate_all([combined, tuple(base)])
    return [dict(feature_set=name, features=", ".join(e.features), n_features=e.n_features,
                 rmse=e.rmse, mae=e.mae, mape=e.mape) for name, e in zip(("combined", "original"), evs)]


def results_frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    names = [f.strip().split(" ")[0] for f in schema.split(",")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)
