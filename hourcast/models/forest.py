"""Predictions of a boosted model for whole batches of rows.

Each tree sends all rows of a batch down together, in arrays of the bins between the model's own
thresholds. The model stays one of MLlib's: its stages, its files, and the trees that they hold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.models.boosting import Bins, Tree, left_over


def node_table(spark: SparkSession, model_path: str) -> DataFrame:
    """``(tree, id, prediction, cover, gain, left, right, feature, split_values, n_categories)``."""
    nodes = spark.read.parquet(f"{model_path}/stages/*GBTRegressor*/data")
    return nodes.select(
        F.col("treeID").alias("tree"), "nodeData.id", "nodeData.prediction",
        F.element_at("nodeData.impurityStats", 1).alias("cover"), "nodeData.gain",
        F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("split_values"),
        F.col("nodeData.split.numCategories").alias("n_categories"))


def trees_of(nodes: pd.DataFrame, n_inputs: int) -> tuple[list[Tree], Bins]:
    """The trees of a node table in order, and bins that tell their thresholds apart."""
    nodes = nodes.sort_values(["tree", "id"])
    splits = nodes[nodes["left"] >= 0]
    cuts: list[np.ndarray | int] = [np.zeros(0)] * n_inputs
    for i, own in splits.groupby("feature"):
        categories = int(own["n_categories"].iloc[0])
        cuts[i] = categories if categories >= 0 else np.unique(own["split_values"].str[0].to_numpy(float))
    bins, trees = Bins(cuts), []
    width = max(bins.sizes)
    for _, own in nodes.groupby("tree"):
        first, second, value = (own[c].to_numpy() for c in ("left", "right", "prediction"))
        split = np.flatnonzero(first >= 0)
        place, child = np.zeros(len(own), np.int64), np.arange(len(own))
        place[first[split]] = 1 + 2 * np.arange(len(split))  # siblings side by side
        place[second[split]] = 2 + 2 * np.arange(len(split))
        child[place[split]] = place[first[split]]
        tree = Tree.leaves(value[place.argsort()], np.zeros(len(own)), width)
        tree.child, left = child, np.zeros((len(split), width), bool)
        tree.feature[place[split]] = own["feature"].to_numpy()[split]
        for goes_left, i, values in zip(left, own["feature"].to_numpy()[split], own["split_values"].to_numpy()[split]):
            if isinstance(cuts[i], int):
                goes_left[np.asarray(values, int)] = True
            else:
                goes_left[:np.searchsorted(cuts[i], values[0]) + 1] = True
        tree.left[place[split]] = np.packbits(left, axis=1)
        level = np.zeros(1, np.int64)
        while len(level := level[child[level] != level]):
            level, tree.depth = np.concatenate([child[level], child[level] + 1]), tree.depth + 1
        trees.append(tree)
    return trees, bins


class BoostedModel(PipelineModel):
    """Stages of MLlib, the last one a boosted ensemble, whose trees are given as arrays too."""

    def __init__(self, stages: list, trees: list[Tree], bins: Bins):
        super().__init__(stages)
        self._forest = SparkSession.active().sparkContext.broadcast((trees, list(stages[-1].treeWeights), bins))

    @classmethod
    def load(cls, path: str) -> BoostedModel:
        stages = PipelineModel.load(path).stages
        return cls(stages, *trees_of(node_table(SparkSession.active(), path).toPandas(), stages[-1].numFeatures))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        forest, inputs = self._forest, self.stages[-2].getInputCols()

        @F.pandas_udf("double")
        def predicted(*columns: pd.Series) -> pd.Series:
            trees, weights, bins = forest.value
            values = np.stack([c.to_numpy(float) for c in columns])
            if np.isnan(values).any():
                raise ValueError("an input of the model is missing")
            return pd.Series(0.0 - left_over(bins.of(values), np.zeros(values.shape[1]), zip(trees, weights)))

        rows = PipelineModel(self.stages[:-1]).transform(dataset)
        return rows.withColumn(self.stages[-1].getPredictionCol(), predicted(*(F.col(c).cast("double") for c in inputs)))
