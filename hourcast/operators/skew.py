"""Differences between served and offline features of the same events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.time import calendar_columns, cyclical_hour, from_hour_index
from hourcast.operators.features import features_at_events
from hourcast.operators.live_state import credited_events
from hourcast.spec import DEFAULT_SPEC

#: Smaller differences are rounding.
TOLERANCE = 1e-6


def feature_skew(accepted: DataFrame) -> DataFrame:
    """``feature, pairs, differing, mean_abs_diff, max_abs_diff`` from accepted events ``zone_id,
    event_seq, hour_index``.

    A pair is a zone and an hour with an event. The live record right after the pair's last event
    holds the hours before the one then open, as the live rule credited them; closed hours don't
    change any more, so the final credited counts give it. The offline record holds the hours
    before the pair's own, each event counted in its own hour."""
    seen = (credited_events(accepted).groupBy("zone_id", "hour_index", "credited")
            .agg(F.max("event_seq").alias("event_seq"), F.count("*").alias("events")).checkpoint())
    pairs = seen.groupBy("zone_id", "hour_index").agg(F.max_by("credited", "event_seq").alias("open_hour"))

    def history(hour: str, name: str) -> DataFrame:
        counts = seen.groupBy("zone_id", F.col(hour).alias("hour_index")).agg(F.sum("events").alias("events"))
        found = features_at_events(counts)
        values = F.struct(*(c for c in found.columns if c not in ("zone_id", "hour_index")))
        return found.select("zone_id", F.col("hour_index").alias(hour if name == "offline" else "open_hour"), values.alias(name))

    both = pairs.join(history("credited", "live"), ["zone_id", "open_hour"]).join(history("hour_index", "offline"), ["zone_id", "hour_index"])
    at = from_hour_index("hour_index")
    clock = cyclical_hour(F.hour(at))
    both = both.select("live", "offline", F.struct(*calendar_columns(at, base=0), *clock).alias("live_time"), F.struct(*calendar_columns(at, base=1), *clock).alias("offline_time"))

    def compared(name: str):
        timed = name.startswith(("hour_", "day_", "is_"))
        a, b = (F.col(f"{side}{'_time' if timed else ''}.{name}").cast("double") for side in ("live", "offline"))
        gap = F.abs(a - b)
        return F.struct(F.lit(name).alias("feature"), F.when(gap > TOLERANCE, gap).otherwise(0.0).alias("gap"))

    return both.select(F.inline(F.array(*(compared(c) for c in DEFAULT_SPEC.table_columns())))).groupBy("feature").agg(
        F.count("*").alias("pairs"), F.count_if(F.col("gap") > 0).alias("differing"), F.avg("gap").alias("mean_abs_diff"), F.max("gap").alias("max_abs_diff"))
