"""Splits, folds, samples and prediction error reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.time import ntz_literal

from hourcast.functions.metrics import error_aggregates

HOLDOUT = dt.timedelta(days=14)


def split_cutoff(table: DataFrame, holdout: dt.timedelta = HOLDOUT):
    """One global cutoff: the latest bucket minus ``holdout`` (a one-row aggregate)."""
    latest = table.agg(F.max("time_bucket")).first()[0]
    if latest is None:
        raise ValueError("empty feature table")
    return latest - holdout


def with_split(table: DataFrame, cutoff) -> DataFrame:
    """Adds ``split``: 'train' at or before the cutoff, 'test' after it. The cutoff is a
    literal, so filters on the split reach the Parquet scan of a stored table."""
    c = ntz_literal(cutoff)
    return table.withColumn("split", F.when(F.col("time_bucket") <= c, "train").otherwise("test"))


def train_test(table: DataFrame, holdout: dt.timedelta = HOLDOUT):
    cutoff = split_cutoff(table, holdout)
    c = ntz_literal(cutoff)
    return table.where(F.col("time_bucket") <= c), table.where(F.col("time_bucket") > c)


def expanding_folds(train: DataFrame, n_folds: int = 5) -> DataFrame:
    """Row positions in (time_bucket, zone_id) order and their validation fold.

    With ``t = n // (n_folds + 1)``, fold i validates positions ``n - (n_folds - i) * t`` to
    ``n - (n_folds - 1 - i) * t - 1``. Positions come from a per-bucket row count turned into
    a running offset (a table of one row per bucket) plus the rank within the bucket, so no
    global sort of the rows is needed.
    """
    per_bucket = train.groupBy("time_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_bucket.select(
        "time_bucket",
        (F.sum("_n").over(Window.orderBy("time_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("_total"))
    offsets = offsets.select("time_bucket", F.coalesce("_offset", F.lit(0)).alias("_offset"), "_total")
    rank = F.row_number().over(Window.partitionBy("time_bucket").orderBy("zone_id")) - 1
    pos = (train.select("zone_id", "time_bucket", rank.alias("_r"))
           .join(offsets, "time_bucket")
           .select("zone_id", "time_bucket", (F.col("_offset") + F.col("_r")).cast("long").alias("position"),
                   "_total"))
    n, t = F.col("_total"), F.floor(F.col("_total") / (n_folds + 1))
    first = n - n_folds * t
    fold = F.when((t > 0) & (F.col("position") >= first), F.floor((F.col("position") - first) / t))
    return pos.select("zone_id", "time_bucket", "position", fold.cast("int").alias("validation_fold"))


def seeded_sample(rows: DataFrame, n: int = 5000, seed: int = 42, keys=("zone_id", "time_bucket")) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, reproducible for a seed: the rows with the
    smallest seeded hash of their key (ties by key). Planned as a per-task top-n and a
    merge of those, never a full sort."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return rows.orderBy(h, *keys).limit(n)


def zone_volume(table: DataFrame) -> DataFrame:
    """Rows and mean trip_count per zone plus the overall row (zone_id null), one pass."""
    return (table.rollup("zone_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("trip_count").alias("avg_volume")))


def zone_error_report(scored_test: DataFrame, table: DataFrame, predicted: str = "predicted") -> DataFrame:
    """Per-zone RMSE/MAE/MAPE on scored test rows, with each zone's average volume over the
    whole ``table``; ``error_rank`` 1 is the largest RMSE (ties by smaller zone)."""
    m = scored_test.groupBy("zone_id").agg(F.count(F.lit(1)).alias("test_rows"),
                                            *error_aggregates("trip_count", predicted))
    vol = table.groupBy("zone_id").agg(F.avg("trip_count").alias("avg_volume"))
    out = m.join(vol, "zone_id", "left")
    rank = F.row_number().over(Window.orderBy(F.desc("rmse"), F.asc("zone_id")))
    return out.withColumn("error_rank", rank.cast("int"))
