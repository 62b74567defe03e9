"""Analyses of logged hyperparameter-search trials (one row per trial of a study)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The nine tree parameters a study searches.
PARAMETERS = ("num_leaves", "learning_rate", "n_estimators", "min_child_samples", "feature_fraction",
              "bagging_fraction", "bagging_freq", "reg_alpha", "reg_lambda")


def top_trials(trials: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best COMPLETE trials per study by cv_rmse, ties by trial number."""
    w = Window.partitionBy("study_id").orderBy(F.asc_nulls_last("cv_rmse"), F.asc("trial_number"))
    return (trials.where(F.col("state") == "COMPLETE")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("study_id", "rank", "trial_number", "cv_rmse", *PARAMETERS))


def best_so_far(trials: DataFrame) -> DataFrame:
    """Running lowest non-null cv_rmse per study in trial order (null before the first)."""
    w = Window.partitionBy("study_id").orderBy("trial_number").rowsBetween(Window.unboundedPreceding, 0)
    return trials.select("study_id", "trial_number", "state", "cv_rmse",
                         F.min("cv_rmse").over(w).alias("best_cv_rmse"))


def study_summary(trials: DataFrame) -> DataFrame:
    """Per study: trial outcomes, best score and trial, and the gain over trial 0."""
    cv, state = F.col("cv_rmse"), F.col("state")
    best = F.min(F.when(cv.isNotNull(), F.struct(cv.alias("v"), F.col("trial_number").alias("t"))))
    return (trials.groupBy("study_id")
            .agg(F.count(F.lit(1)).alias("trials"),
                 F.count_if(state == "COMPLETE").alias("complete"),
                 F.count_if(state == "FAIL").alias("failed"),
                 F.count_if(state == "PRUNED").alias("pruned"),
                 best.alias("_best"),
                 F.max(F.when(F.col("trial_number") == 0, cv)).alias("baseline_cv_rmse"))
            .select("study_id", "trials", "complete", "failed", "pruned",
                    F.col("_best.v").alias("best_cv_rmse"), F.col("_best.t").alias("best_trial"),
                    "baseline_cv_rmse", (F.col("baseline_cv_rmse") - F.col("_best.v")).alias("improvement")))


def parameter_importance(trials: DataFrame, bins: int = 4) -> DataFrame:
    """Share of cv_rmse variance explained by each parameter alone, per study.

    Main-effect estimate: each parameter's values are cut into ``bins`` equal-count bins
    within the study, and the between-bin variance of cv_rmse is normalised so a study's
    nine shares sum to 1 (all 0 with fewer than two complete trials or constant scores).
    Everything is keyed by (study, parameter), so studies spread across tasks.
    """
    done = trials.where((F.col("state") == "COMPLETE") & F.col("cv_rmse").isNotNull())
    stack = ", ".join(f"'{p}', cast(`{p}` as double)" for p in PARAMETERS)
    long = done.selectExpr("study_id", "cv_rmse", f"stack({len(PARAMETERS)}, {stack}) as (parameter, value)")
    by_param = Window.partitionBy("study_id", "parameter")
    binned = long.withColumn("_bin", F.ntile(bins).over(by_param.orderBy("value", "cv_rmse")))
    # Equal values share a bin so a constant parameter explains nothing.
    binned = binned.withColumn("_bin", F.min("_bin").over(Window.partitionBy("study_id", "parameter", "value")))
    binned = binned.withColumn("_mean", F.avg("cv_rmse").over(by_param)).withColumn("_n", F.count(F.lit(1)).over(by_param))
    per_bin = (binned.groupBy("study_id", "parameter", "_bin")
               .agg(F.count(F.lit(1)).alias("nb"), F.avg("cv_rmse").alias("mb"), F.first("_mean").alias("m"),
                    F.first("_n").alias("n"), F.min("cv_rmse").alias("low"), F.max("cv_rmse").alias("high")))
    between = (per_bin.groupBy("study_id", "parameter")
               .agg((F.sum(F.col("nb") * (F.col("mb") - F.col("m")) ** 2) / F.first("n")).alias("raw"),
                    F.min("low").alias("low"), F.max("high").alias("high")))
    total = Window.partitionBy("study_id")
    s = F.sum("raw").over(total)
    # If scores vary but no parameter explains them, all explain them equally.
    share = F.when(F.col("low") == F.col("high"), 0.0).when(s > 0, F.col("raw") / s).otherwise(1 / len(PARAMETERS))
    scored = between.select("study_id", "parameter", share.alias("importance"))
    # Studies with no complete trial still report nine zeros.
    studies = trials.select("study_id").distinct()
    params = F.explode(F.array(*[F.lit(p) for p in PARAMETERS]))
    grid = studies.select("study_id", params.alias("parameter"))
    return (grid.join(scored, ["study_id", "parameter"], "left")
            .select("study_id", "parameter", F.coalesce("importance", F.lit(0.0)).alias("importance")))
