"""Explanations of a fitted demand model: split-gain importance and exact TreeSHAP values.

Both read the trees from the saved model's node table (one Parquet row per node). The
ensemble is small and bounded by the round budget and depth (at most rounds x 2^(depth+1)
nodes), so its arrays are shipped to the tasks with the function; the rows to explain stay
distributed and are processed in Arrow batches by ``mapInPandas``.

SHAP values are the exact Shapley values of the path-dependent conditional expectation
(Lundberg, Erion and Lee, 2018): each leaf's term depends only on the features on its path,
with a zero fraction (cover of the followed child over cover of its parent, multiplied over
repeated splits on a feature) and a one fraction (the row follows the path). The Shapley sum
over subsets is evaluated as a polynomial for each leaf and each set of followed features; rows look theirs up.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.models.forest import node_table
from hourcast.models.learner import RAW, prepare


def importance(spark: SparkSession, model_path: str, feature_names: list[str]) -> DataFrame:
    """Per input: total squared-error reduction of its splits and their number; unused inputs 0.

    MLlib stores each split's gain per row of the node; multiplied by the node's cover it is
    the loss reduction of that split.
    """
    nodes = node_table(spark, model_path).where(F.col("left") >= 0)
    per = (nodes.groupBy("feature")
           .agg(F.sum(F.greatest(F.col("gain"), F.lit(0.0)) * F.col("cover")).alias("gain"),
                F.count(F.lit(1)).alias("split")))
    names = spark.createDataFrame([(i, n) for i, n in enumerate(feature_names)], "feature_idx int, feature string")
    out = (names.join(per, names.feature_idx == per.feature, "left")
           .select(names.feature, F.coalesce(per.gain, F.lit(0.0)).alias("gain"),
                   F.coalesce(per.split, F.lit(0)).cast("long").alias("split")))
    rank = F.row_number().over(Window.orderBy(F.desc("gain"), F.asc("feature")))
    return out.withColumn("rank", rank.cast("int"))


@dataclass
class LeafPath:
    value: float              # leaf prediction x tree weight
    features: np.ndarray      # unique features on the path
    zero: np.ndarray          # zero fraction per path feature
    conditions: list          # per path feature: list of (node, go_left)


@dataclass
class Tree:
    nodes: dict               # id -> (feature, split_values, n_categories)
    leaves: list


def load_trees(spark: SparkSession, model_path: str, weights: list[float]) -> list[Tree]:
    """Trees as leaf paths. The node table is at most rounds x 2^(depth+1) rows."""
    rows = node_table(spark, model_path).toPandas()
    trees = []
    for t, g in rows.groupby("tree"):
        by_id = {int(r.id): r for r in g.itertuples(index=False)}
        splits = {i: (int(r.feature), np.asarray(r.split_values, dtype=float), int(r.n_categories))
                  for i, r in by_id.items() if r.left >= 0}
        leaves = []
        w = weights[int(t)]

        def walk(i, path):
            r = by_id[i]
            if r.left < 0:
                feats, zero, conds = {}, {}, {}
                for node, go_left, frac in path:
                    f = splits[node][0]
                    zero[f] = zero.get(f, 1.0) * frac
                    conds.setdefault(f, []).append((node, go_left))
                order = sorted(feats.keys() | zero.keys())
                leaves.append(LeafPath(float(r.prediction) * w, np.asarray(order, dtype=int),
                                       np.asarray([zero[f] for f in order]), [conds[f] for f in order]))
                return
            cover = float(r.cover)
            for child, go_left in ((int(r.left), True), (int(r.right), False)):
                frac = float(by_id[child].cover) / cover if cover > 0 else 0.0
                walk(child, path + [(i, go_left, frac)])

        walk(0, [])
        trees.append(Tree(splits, leaves))
    return trees


def _goes_left(x: np.ndarray, split) -> np.ndarray:
    _, values, n_categories = split
    if n_categories >= 0:
        return np.isin(x, values)
    return x <= values[0]


def _weights(d: int) -> np.ndarray:
    return np.array([math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)])


def _leaf_terms(zero: np.ndarray, values: np.ndarray) -> np.ndarray:
    """What leaves with ``d`` path features add to the values of these: ``(leaf, pattern, feature)``. A
    pattern has a bit for each feature whose splits a row passes on the leaf's side."""
    d = zero.shape[1]
    one = (np.arange(2 ** d)[:, None] >> np.arange(d) & 1).astype(float)
    z = zero[:, None, :]
    coef = np.zeros((len(zero), 2 ** d, d + 1))
    coef[:, :, 0] = 1.0
    for k in range(d):
        shifted = np.zeros_like(coef)
        shifted[:, :, 1:] = coef[:, :, :-1] * one[None, :, k:k + 1]
        coef = coef * z[:, :, k:k + 1] + shifted
    # Divide out each feature's factor (z_i + o_i x) from the product polynomial, and weigh the rest.
    weights = _weights(d)
    quot = np.repeat(coef[:, :, d:], d, axis=2)
    total_one = quot * weights[d - 1]
    for s in range(d - 1, 0, -1):
        quot = coef[:, :, s:s + 1] - z * quot
        total_one += quot * weights[s - 1]
    total_zero = (coef[:, :, :d] @ weights)[:, :, None] / z
    return values[:, None, None] * (one - z) * np.where(one > 0.5, total_one, total_zero)


def shap_matrix(X: np.ndarray, trees: list[Tree]) -> tuple[np.ndarray, float]:
    """Exact path-dependent Shapley values ``(n, p)`` and the expected output."""
    n, p = X.shape
    phi = np.zeros((p, n))
    base = 0.0
    for tree in trees:
        left = {i: _goes_left(X[:, s[0]], s) for i, s in tree.nodes.items()}
        sides = {(i, True): x for i, x in left.items()} | {(i, False): ~x for i, x in left.items()}
        by_size: dict[int, list[LeafPath]] = {}
        for leaf in tree.leaves:
            by_size.setdefault(len(leaf.features), []).append(leaf)
            base += leaf.value * float(np.prod(leaf.zero))
        for d, leaves in by_size.items():
            if not d:
                continue
            terms = _leaf_terms(np.stack([leaf.zero for leaf in leaves]), np.array([leaf.value for leaf in leaves]))
            for leaf, term in zip(leaves, terms):
                pattern = np.zeros(n, np.int64)
                for k, (first, *more) in enumerate(leaf.conditions):
                    passed = sides[first]
                    for condition in more:
                        passed = passed & sides[condition]
                    pattern += passed.astype(np.int64) << k
                phi[leaf.features] += term.T.take(pattern, axis=1)
    return phi.T, base


def shap_values(spark: SparkSession, model: PipelineModel, model_path: str, rows: DataFrame,
                feature_cols, keys=("zone_id", "time_bucket")) -> DataFrame:
    """``(keys..., feature, contribution, base_value)`` for every row and input."""
    gbt = model.stages[-1]
    trees = load_trees(spark, model_path, list(gbt.treeWeights))
    assembled = PipelineModel(model.stages[:-1]).transform(prepare(rows, feature_cols))
    n_feat = len(feature_cols)
    x = assembled.select(*keys, vector_to_array("features").alias("x"))
    schema = ", ".join([f"{k} {dt}" for k, dt in x.dtypes if k in keys]) + ", phi array<double>, base_value double"

    def explain(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = np.vstack(pdf["x"].to_numpy()).reshape(len(pdf), n_feat)
            phi, base = shap_matrix(X, trees)
            out = pdf[list(keys)].copy()
            out["phi"] = list(phi)
            out["base_value"] = base
            yield out

    shap = x.mapInPandas(explain, schema)
    names = F.array(*[F.lit(c) for c in feature_cols])
    return shap.select(*keys, F.posexplode("phi").alias("i", "contribution"), "base_value").select(
        *keys, F.element_at(names, F.col("i") + 1).alias("feature"), "contribution", "base_value")


def raw_outputs(model: PipelineModel, rows: DataFrame, feature_cols, keys=("zone_id", "time_bucket")) -> DataFrame:
    return model.transform(prepare(rows, feature_cols)).select(*keys, RAW)


def mean_abs(shap: DataFrame) -> DataFrame:
    """Mean |contribution| per input, rank 1 the largest (ties by name)."""
    m = shap.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_shap"))
    return m.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_abs_shap"), F.asc("feature"))).cast("int"))


def low_importance(mean_abs_df: DataFrame, q: float = 0.25) -> DataFrame:
    """Inputs at or below the ``q`` percentile (linear interpolation) of mean |SHAP|."""
    thr = mean_abs_df.agg(F.lit(1).alias("_k"), F.percentile("mean_abs_shap", q).alias("threshold"))
    return (mean_abs_df.withColumn("_k", F.lit(1)).join(F.broadcast(thr), "_k")
            .where(F.col("mean_abs_shap") <= F.col("threshold"))
            .select("feature", "mean_abs_shap", "threshold"))
