"""One feature specification shared by the batch table, the streaming record and scoring."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Pickup zones that can be counted: the zone list numbers them 1..263; 264 is "unknown"
# and 265 "outside the service area".
ZONE_MIN = 1
ZONE_MAX = 263

# Model inputs of the demand model, in the order the model takes them.
MODEL_FEATURES = (
    "zone_id", "hour_of_day", "day_of_week", "is_weekend", "lag_1", "lag_2", "lag_3",
    "lag_6", "lag_12", "rolling_mean_6", "lag_168", "rolling_mean_3", "rolling_std_6",
    "rolling_mean_12", "hour_sin", "hour_cos",
)

# Lags (hours) carried by the live feature record.
LIVE_LAGS = (1, 2, 3, 4, 5, 6, 12, 168)


@dataclass(frozen=True)
class FeatureSpec:
    """What the feature builders derive from an hourly series.

    ``lags``: trip_count n buckets earlier; ``means``: trailing means over k buckets, current
    excluded; ``stds``: trailing sample standard deviations; ``weekday_base``: 1 gives ISO
    Monday = 1 .. Sunday = 7 (is_weekend = Friday..Sunday, as the offline table has it),
    0 gives Monday = 0 (is_weekend = Saturday, Sunday); ``warmup``: "drop" removes rows
    whose features need hours before the series starts, "zero" treats those hours as 0, and
    any other value keeps those rows with their null features.
    """

    lags: tuple[int, ...] = (1, 2, 3, 6, 12, 168)
    means: tuple[int, ...] = (3, 6, 12)
    stds: tuple[int, ...] = (6,)
    weekday_base: int = 1
    warmup: str = "drop"
    key: str = "zone_id"
    time: str = "time_bucket"
    value: str = "trip_count"

    @property
    def horizon(self) -> int:
        return max([*self.lags, *self.means, *self.stds])

    def with_lags(self, *extra: int) -> "FeatureSpec":
        return replace(self, lags=tuple(sorted(set(self.lags) | set(extra))))

    def feature_columns(self) -> list[str]:
        cols = ["hour_of_day", "day_of_week", "is_weekend"]
        cols += [f"lag_{n}" for n in self.lags]
        cols += [f"rolling_mean_{k}" for k in self.means]
        cols += [f"rolling_std_{k}" for k in self.stds]
        return cols + ["hour_sin", "hour_cos"]

    def table_columns(self) -> list[str]:
        """Feature columns in stored-table order: the standard lags first, a 24-hour lag
        (the candidate table's extra column) last."""
        cols = ["hour_of_day", "day_of_week", "is_weekend"]
        cols += [f"lag_{n}" for n in self.lags if n != 24]
        cols += [f"rolling_mean_{k}" for k in self.means]
        cols += [f"rolling_std_{k}" for k in self.stds]
        cols += ["hour_sin", "hour_cos"]
        return cols + (["lag_24"] if 24 in self.lags else [])


DEFAULT_SPEC = FeatureSpec()
CANDIDATE_SPEC = DEFAULT_SPEC.with_lags(24)
