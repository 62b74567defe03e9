"""The demand model: one boosted ensemble of MLlib regression trees for all zones.

Settings are given in the parameter names of a leaf-wise booster and mapped onto trees that grow
level by level: 200 leaves become depth ``ceil(log2(200)) = 8``; feature fraction becomes the
per-node feature subset; bagging fraction the share of rows that a tree sees. L1/L2 leaf penalties
and the bagging period are carried but unused.

The first tree fits the label, each further one what the trees before it left over. The evaluation
error of the trees so far comes with the first sums of the next one, so a fit grows no tree twice.
It stops once the error has not fallen for ``patience`` rounds, and the model, one of MLlib's,
keeps the trees up to the best.
"""

from __future__ import annotations

import hashlib
import json
import math
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.metrics import clip_at_zero
from hourcast.models.boosting import BinnedRows, TreeLearner, mllib_model
from hourcast.models.forest import BoostedModel
from hourcast.spec import MODEL_FEATURES

LABEL = "trip_count"
RAW = "raw_prediction"
ZONE_INDEX = "zone_id_index"
#: Trees grown in one go.
BLOCK_ROUNDS = 100
#: Trees after which rows are stored again with what is left to explain, where each level is a job.
STORED_ROUNDS = 3


@dataclass(frozen=True)
class TreeSettings:
    """Booster settings; the defaults are the standing configuration."""

    num_leaves: int = 200
    learning_rate: float = 0.0355003
    n_estimators: int = 1670
    min_child_samples: int = 55
    feature_fraction: float = 0.810305
    bagging_fraction: float = 0.92132
    bagging_freq: int = 6
    reg_alpha: float = 0.224335
    reg_lambda: float = 4.80759
    seed: int = 42
    patience: int = 50

    def max_depth(self) -> int:
        return min(30, max(1, math.ceil(math.log2(max(2, self.num_leaves)))))

    def key(self) -> str:
        return hashlib.sha1(json.dumps(asdict(self), sort_keys=True).encode()).hexdigest()[:12]

    def tree(self, number: int, max_bins: int) -> TreeLearner:
        """The learner of one boosting round."""
        return TreeLearner(max_depth=self.max_depth(), min_rows=self.min_child_samples, feature_share=min(1.0, self.feature_fraction),
                           row_share=min(1.0, self.bagging_fraction), seed=self.seed + number, max_bins=max_bins)


REFERENCE_SETTINGS = TreeSettings()


def model_inputs(feature_cols) -> list[str]:
    return [ZONE_INDEX if c == "zone_id" else c for c in feature_cols]


def zone_indexer(train: DataFrame) -> StringIndexerModel:
    """Categorical zone index (alphabetical labels, unseen zones in an extra bucket)."""
    return StringIndexer(inputCol="zone_id", outputCol=ZONE_INDEX, handleInvalid="keep",
                         stringOrderType="alphabetAsc").fit(train.select("zone_id"))


def prepare(df: DataFrame, feature_cols) -> DataFrame:
    """Cast model inputs to numbers (``is_weekend`` is boolean in the table)."""
    cols = [F.col(c).cast("double").alias(c) if c not in ("zone_id",) else F.col(c) for c in feature_cols]
    keep = [c for c in ("zone_id", "time_bucket", LABEL) if c not in feature_cols and c in df.columns]
    return df.select(*keep, *cols)


@dataclass
class FitResult:
    model: PipelineModel
    feature_cols: tuple[str, ...]
    rounds_run: int
    best_iteration: int
    best_rmse: float
    curve: list[float]


def patience_stop(rmse: list[float], patience: int) -> tuple[int, int]:
    """``(rounds_run, best_iteration)`` of a per-round error curve: rounds stop once
    ``patience`` rounds in a row fail to lower the best error; the best is the earliest minimum."""
    best_i, best = 0, math.inf
    for i, e in enumerate(rmse):
        if e < best:
            best_i, best = i, e
        elif i - best_i >= patience:
            return i + 1, best_i + 1
    return len(rmse), best_i + 1


def patience_over(before: list[float], patience: float, errors: list[float]) -> bool:
    """Whether the errors since the best one use up the patience."""
    rounds_run, best = patience_stop(before + errors, patience)
    return rounds_run - best >= patience


def fit(train: DataFrame, evaluation: DataFrame | None, feature_cols=MODEL_FEATURES,
        settings: TreeSettings = REFERENCE_SETTINGS, indexer: StringIndexerModel | None = None) -> FitResult:
    """Fit the model; with ``evaluation`` rows, stop early on their RMSE. Fits over the same
    training rows can share one fitted ``indexer``."""
    feature_cols = tuple(feature_cols)
    if "zone_id" in feature_cols and indexer is None:
        indexer = zone_indexer(train)
    inputs = PipelineModel([*([indexer] if "zone_id" in feature_cols else []),
                            VectorAssembler(inputCols=model_inputs(feature_cols), outputCol="features")])
    max_bins = max(32, len(indexer.labels) + 1 if indexer is not None else 0)  # a bin for each zone

    def assembled(df: DataFrame) -> DataFrame:
        return inputs.transform(prepare(df, feature_cols)).select("features", F.col(LABEL).cast("double").alias("rest"))

    categories = {feature_cols.index("zone_id"): len(indexer.labels) + 1} if "zone_id" in feature_cols else {}
    rows = BinnedRows(assembled(train), None if evaluation is None else assembled(evaluation), categories, len(feature_cols), max_bins, STORED_ROUNDS)
    trees, weights, curve = [], [], []
    while len(trees) < settings.n_estimators and not (curve and patience_over(curve, settings.patience, [])):
        numbers = range(len(trees), min(len(trees) + BLOCK_ROUNDS, settings.n_estimators))
        stop = partial(patience_over, curve, settings.patience) if evaluation is not None else partial(patience_over, [], math.inf)
        block = [settings.learning_rate if i else 1.0 for i in numbers]
        grown, errors = rows.boost([settings.tree(i, max(rows.bins.sizes)) for i in numbers], block, stop)
        trees, weights = trees + grown, weights + block[:len(grown)]
        if evaluation is not None:
            curve = curve + errors
    rows.close()
    rounds_run, best = patience_stop(curve, settings.patience) if curve else (len(trees), len(trees))
    ensemble = mllib_model(train.sparkSession, trees[:best], weights[:best], rows.bins, f"GBTRegressor_{settings.key()}", RAW)
    model = BoostedModel([*inputs.stages, ensemble], trees[:best], rows.bins)
    return FitResult(model, feature_cols, rounds_run, best, curve[best - 1] if curve else float("nan"), curve[:rounds_run])


def score(model: PipelineModel, rows: DataFrame, feature_cols=MODEL_FEATURES, keys=("zone_id", "time_bucket"),
          extra=()) -> DataFrame:
    """Rows with ``predicted`` = model output clipped at 0 (and the unclipped ``raw_prediction``)."""
    prepared = prepare(rows, feature_cols)
    keep = [k for k in (*keys, *extra) if k in prepared.columns]
    out = model.transform(prepared)
    return out.select(*keep, F.col(RAW), clip_at_zero(RAW).alias("predicted"))


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    try:
        return BoostedModel.load(path)
    except Exception as exc:
        raise FileNotFoundError(f"no saved model at {path}") from exc
