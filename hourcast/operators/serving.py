"""Serving views: zone labels, latest predictions, prediction history and live comparisons.

The live snapshot (one feature record per zone) and the logged predictions are both keyed
by zone; every view is a keyed aggregate or join on them, never a per-zone lookup loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.metrics import error_aggregates
from hourcast.functions.time import add_hours, hours_between
from hourcast.operators.cleaning import valid_zone
from hourcast.spec import LIVE_LAGS

HISTORY_BUCKETS = 8


def zone_labels(zones: DataFrame) -> DataFrame:
    """``"<zone_name> (<borough>)"`` per zone id; a null part renders as ``nan``."""
    def part(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("nan"))
    return zones.select(F.col("location_id").cast("int").alias("zone_id"), "zone_name", "borough",
                        F.concat(part("zone_name"), F.lit(" ("), part("borough"), F.lit(")")).alias("label"))


def _newest(order_cols=("batch_id", "log_id")) -> Column:
    return F.struct(*[F.col(c) for c in order_cols])


def latest_predictions(log: DataFrame) -> DataFrame:
    """Per zone, the row of the most recent scoring round (largest batch_id, then log_id).
    ``max_by`` is a partial aggregate, so a zone scored by every round is combined map-side."""
    row = F.struct("batch_id", "bucket", "predicted_trip_count")
    return (log.groupBy("zone_id").agg(F.max_by(row, _newest()).alias("r"))
            .select("zone_id", "r.batch_id", "r.bucket", "r.predicted_trip_count"))


def last_prediction_per_bucket(log: DataFrame) -> DataFrame:
    """``(zone_id, bucket, predicted)``: the newest recording of each zone and hour."""
    return (log.groupBy("zone_id", "bucket")
            .agg(F.max_by("predicted_trip_count", _newest()).alias("predicted"),
                 F.max(_newest()).alias("_newest")))


def prediction_history(log: DataFrame, keep: int = HISTORY_BUCKETS) -> DataFrame:
    """Newest prediction per zone and hour, only the ``keep`` latest hours of each zone."""
    per_bucket = last_prediction_per_bucket(log)
    rank = F.row_number().over(Window.partitionBy("zone_id").orderBy(F.desc("bucket")))
    return (per_bucket.withColumn("_rank", rank).where(F.col("_rank") <= keep)
            .select("zone_id", "bucket", "predicted"))


def merge_history(history: DataFrame, new_rounds: DataFrame, keep: int = HISTORY_BUCKETS) -> DataFrame:
    """Fold new scoring rounds into a stored history (``zone_id, bucket, predicted, batch_id,
    log_id``): a later recording of a bucket replaces the stored value, then each zone keeps
    its ``keep`` latest hours. Equal to recomputing from the whole log."""
    cols = ["zone_id", "bucket", "batch_id", "log_id", F.col("predicted").alias("predicted_trip_count")]
    stored = history.select(*cols)
    incoming = new_rounds.select("zone_id", "bucket", "batch_id", "log_id", "predicted_trip_count")
    merged = stored.unionByName(incoming)
    per_bucket = (merged.groupBy("zone_id", "bucket")
                  .agg(F.max_by(F.struct("predicted_trip_count", "batch_id", "log_id"), _newest()).alias("r")))
    rank = F.row_number().over(Window.partitionBy("zone_id").orderBy(F.desc("bucket")))
    return (per_bucket.withColumn("_rank", rank).where(F.col("_rank") <= keep)
            .select("zone_id", "bucket", F.col("r.predicted_trip_count").alias("predicted"),
                    "r.batch_id", "r.log_id"))


def top_predicted(latest: DataFrame, zones: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` valid zones with the highest current prediction (ties by zone id), labelled
    with the zone name or, when the zone is unknown, its id as text."""
    top = (latest.where(valid_zone("zone_id"))
           .orderBy(F.desc("predicted_trip_count"), F.asc("zone_id")).limit(k))
    names = zones.select(F.col("location_id").cast("int").alias("zone_id"), "zone_name")
    rank = F.row_number().over(Window.orderBy(F.desc("predicted_trip_count"), F.asc("zone_id")))
    return (top.join(names, "zone_id", "left")
            .select(rank.cast("int").alias("rank"), "zone_id", "predicted_trip_count",
                    F.coalesce(F.col("zone_name"), F.col("zone_id").cast("string")).alias("label")))


def recent_average(snapshot: DataFrame, hours: int = 6) -> Column:
    """Mean of lag_1..lag_hours, a missing lag counting 0."""
    total = sum((F.coalesce(F.col(f"lag_{n}"), F.lit(0)) for n in range(1, hours + 1)), F.lit(0))
    return total.cast("double") / hours


def busiest_recent(snapshot: DataFrame, zones: DataFrame, k: int = 9) -> DataFrame:
    """The ``k`` valid zones with the highest recent average; zones without a zone-list row
    are dropped after the limit."""
    top = (snapshot.where(valid_zone("zone_id"))
           .select("zone_id", recent_average(snapshot).alias("recent_avg"))
           .orderBy(F.desc("recent_avg"), F.asc("zone_id")).limit(k))
    names = zones.select(F.col("location_id").cast("int").alias("zone_id"),
                                           F.col("zone_name").alias("label"))
    return top.join(names, "zone_id", "inner").select("zone_id", "recent_avg", "label")


def lag_timeline(snapshot: DataFrame, lags=LIVE_LAGS) -> DataFrame:
    """Each lag feature as the actual count at its hour: ``(zone_id, lag, hour, trip_count)``."""
    pairs = F.array(*[F.struct(F.lit(n).alias("lag"), F.col(f"lag_{n}").cast("long").alias("trip_count"))
                      for n in lags])
    return (snapshot.select("zone_id", "bucket", F.inline(pairs))
            .select("zone_id", F.col("lag").cast("int").alias("lag"), add_hours("bucket", -F.col("lag")).alias("hour"),
                    "trip_count"))


def prediction_vs_actual(snapshot: DataFrame, history: DataFrame, hours: int = 6) -> DataFrame:
    """Stored predictions for the ``hours`` closed hours before each zone's bucket, paired
    with the snapshot's lag at that hour; hours without a stored prediction are left out."""
    actual = lag_timeline(snapshot, tuple(range(1, hours + 1)))
    return (actual.join(history, (actual.zone_id == history.zone_id) & (actual.hour == history.bucket))
            .select(actual.zone_id, "hour", "predicted", F.col("trip_count").alias("actual")))


def comparison_series(busiest: DataFrame, snapshot: DataFrame, history: DataFrame, hours: int = 5) -> DataFrame:
    """For the busiest zones: actuals at B-5..B-1, stored predictions at those hours, and the
    stored prediction at B when the zone has at least one earlier stored prediction."""
    snap = snapshot.join(busiest.select("zone_id"), "zone_id", "left_semi")
    actual = (lag_timeline(snap, tuple(range(1, hours + 1)))
              .select("zone_id", "hour", F.lit("actual").alias("kind"), F.col("trip_count").cast("double").alias("value")))
    hist = history.select("zone_id", F.col("bucket").alias("hour"), F.col("predicted").alias("value"))
    predicted = (actual.select("zone_id", "hour").join(hist, ["zone_id", "hour"])
                 .select("zone_id", "hour", F.lit("predicted").alias("kind"), "value"))
    has_pred = predicted.select("zone_id").distinct()
    current = (snap.select("zone_id", F.col("bucket").alias("hour"))
               .join(hist, ["zone_id", "hour"])
               .join(has_pred, "zone_id", "left_semi")
               .select("zone_id", "hour", F.lit("current").alias("kind"), "value"))
    return actual.unionByName(predicted).unionByName(current)


def staleness(snapshot: DataFrame) -> DataFrame:
    """Hours from each zone's bucket to the newest bucket of any zone (a one-row aggregate
    joined back on a constant key)."""
    latest = snapshot.agg(F.max("bucket").alias("_latest")).withColumn("_k", F.lit(1))
    return (snapshot.withColumn("_k", F.lit(1)).join(F.broadcast(latest), "_k")
            .select("zone_id", "bucket", hours_between("_latest", "bucket").alias("hours_behind")))


def logged_accuracy(log: DataFrame, panel: DataFrame) -> DataFrame:
    """Per zone, errors of the newest logged prediction of each (zone, hour) against the
    panel's count at that hour; pairs outside the panel are left out."""
    preds = last_prediction_per_bucket(log).select("zone_id", F.col("bucket").alias("time_bucket"), "predicted")
    pairs = preds.join(panel, ["zone_id", "time_bucket"])
    return pairs.groupBy("zone_id").agg(F.count(F.lit(1)).alias("pairs"), *error_aggregates("trip_count", "predicted"))


def parse_request(requests: DataFrame) -> DataFrame:
    """Explode comma-separated zone lists into ``(request_id, position, token, zone_id)``;
    ``zone_id`` is null for a token that is not a plain decimal integer."""
    toks = requests.select("request_id", F.posexplode(F.split(F.coalesce("zone_list", F.lit("")), ",")).alias("position", "raw"))
    token = F.trim(F.col("raw"))
    zone = F.when(token.rlike(r"^[0-9]+$"), token.try_cast("int"))
    return toks.select("request_id", "position", token.alias("token"), zone.alias("zone_id"))


def request_lookup(parsed: DataFrame, latest: DataFrame) -> DataFrame:
    """Requested zones joined to their current prediction, in request order; ``found`` is
    false for a zone with no prediction (the request's missing zones)."""
    current = latest.select("zone_id", "bucket", "predicted_trip_count")
    return (parsed.join(current, "zone_id", "left")
            .select("request_id", "position", "token", "zone_id", "bucket", "predicted_trip_count",
                    F.col("predicted_trip_count").isNotNull().alias("found")))


def zone_record(snapshot: DataFrame, zone_id: int) -> DataFrame:
    """The live record of one zone; an unknown zone is an error (a one-row filter, checked
    with ``limit(1)`` so no more than one row is fetched)."""
    rec = snapshot.where(F.col("zone_id") == F.lit(zone_id))
    if not rec.limit(1).collect():
        raise LookupError(f"no live features for zone {zone_id}")
    return rec


def display_columns(snapshot: DataFrame) -> DataFrame:
    """Display fields of a live record: the bucket as ISO text, its clock time ``HH:MM``,
    and the data clock (the last closed hour, ``bucket - 1 hour``)."""
    b = F.col("bucket")
    text = F.substring(b.cast("string"), 1, 19)
    return snapshot.select(
        "zone_id", "bucket",
        F.regexp_replace(text, " ", "T").alias("bucket_iso"),
        F.substring(text, 12, 5).alias("clock"),
        add_hours(b, -1).alias("data_clock"))
