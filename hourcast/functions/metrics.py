"""Prediction error aggregates and prediction post-processing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip_at_zero(pred) -> Column:
    """Negative predictions become 0; null stays null (``greatest`` would turn it into 0)."""
    p = F.col(pred) if isinstance(pred, str) else pred
    return F.when(p < 0, F.lit(0.0)).otherwise(p.cast("double"))


def serving_round(pred) -> Column:
    """Round half to even to 2 places, as served and logged."""
    p = F.col(pred) if isinstance(pred, str) else pred
    return F.bround(p, 2)


def error_aggregates(actual: str = "trip_count", predicted: str = "predicted") -> list[Column]:
    """RMSE, MAE and MAPE (percent over rows with actual > 0; null when there are none)."""
    a = F.col(actual).cast("double")
    e = F.col(predicted).cast("double") - a
    return [
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.avg(F.when(a > 0, F.abs(e) / a)) * 100.0).alias("mape"),
    ]
