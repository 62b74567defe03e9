"""hourcast: hourly demand prediction per zone on Spark.

Raw trip records become a gap-free zone-by-hour demand panel, lag / trailing-window /
calendar features derived from one specification on batch and streaming inputs, MLlib
boosted-tree models with error reports, explanations and feature experiments, and
serving views over logged predictions. Every operator is a function from DataFrames to
a DataFrame (or a model); nothing on fact data is collected to the driver.
"""

from hourcast.spec import FeatureSpec, DEFAULT_SPEC, CANDIDATE_SPEC

__all__ = ["FeatureSpec", "DEFAULT_SPEC", "CANDIDATE_SPEC"]
