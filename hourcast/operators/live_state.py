"""The live per-zone state rebuilt in batch from a whole topic, without Python and without
gathering one zone's events in one place.

The state rule credits every accepted event (in ``event_seq`` order) to the running maximum
of its zone's hours so far. A running maximum is a prefix scan, so it splits:

1. events are cut into chunks of ``chunk`` consecutive sequence numbers; within a
   (zone, chunk) window partition each event gets the chunk-local running maximum;
2. a small table of one row per (zone, chunk) carries the maximum of all earlier chunks;
3. an event's credited hour is the larger of the two.

Window partitions hold at most ``chunk`` events, so a zone holding a third of the topic is
spread over many tasks. Credited counts are a partial aggregate; the final history keeps
at most 168 (hour, count) pairs per zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY = 168


STATE_COLUMNS = ["zone_id", "last_hour", "history", "open_hour", "open_count", "events", "late_events",
                 "max_late_hours"]


def credited_events(accepted: DataFrame, chunk: int = 1 << 20, initial: DataFrame | None = None) -> DataFrame:
    """Accepted events with ``credited``, the hour open right after the event, and how late they came.

    Once a later hour is open, nothing is credited to an hour any more. So the closed hours that the
    live state held after an event are those of the final counts before that event's ``credited``."""
    ev = accepted.select("zone_id", "event_seq", "hour_index", F.floor(F.col("event_seq") / chunk).alias("chunk"))
    local = Window.partitionBy("zone_id", "chunk").orderBy("event_seq")
    ev = ev.select("*",
                   F.max("hour_index").over(local.rowsBetween(Window.unboundedPreceding, 0)).alias("_rm"),
                   F.max("hour_index").over(local.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"))
    chunks = ev.groupBy("zone_id", "chunk").agg(F.max("hour_index").alias("_cmax"))
    carry = chunks.select(
        "zone_id", "chunk",
        F.max("_cmax").over(Window.partitionBy("zone_id").orderBy("chunk")
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    if initial is not None:
        seed = initial.select("zone_id", F.col("open_hour").alias("_seed"))
        carry = (carry.join(seed, "zone_id", "left")
                 .select("zone_id", "chunk", F.greatest("_carry", "_seed").alias("_carry")))
    ev = ev.join(carry, ["zone_id", "chunk"])
    credited = F.greatest("_rm", "_carry")
    before = F.greatest("_prev", "_carry")
    late = F.coalesce(F.col("hour_index") < before, F.lit(False))
    return ev.select("zone_id", "event_seq", "hour_index", credited.alias("credited"), late.alias("late"),
                     F.when(late, before - F.col("hour_index")).alias("late_by"))


def zone_state(accepted: DataFrame, chunk: int = 1 << 20, initial: DataFrame | None = None) -> DataFrame:
    """``(zone_id, last_hour, history, open_hour, open_count, events, late_events,
    max_late_hours)`` from accepted events ``(zone_id, event_seq, hour_index)``.

    ``initial`` is the state before these events (same columns, one row per zone); its open
    hour seeds the running maximum and its closed hours and open count are carried into the
    new history. Zones without events keep their initial row.
    """
    ev = credited_events(accepted, chunk, initial)
    per_zone = ev.groupBy("zone_id").agg(
        F.max("hour_index").alias("open_hour"),
        F.max_by("hour_index", "event_seq").alias("last_hour"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("late").alias("late_events"),
        F.coalesce(F.max("late_by"), F.lit(0)).cast("long").alias("max_late_hours"))
    counts = ev.groupBy("zone_id", "credited").agg(F.count(F.lit(1)).alias("c"))
    if initial is not None:
        p = initial.alias("p")
        per_zone = (per_zone.alias("b").join(p, "zone_id", "left").select(
            "zone_id", F.greatest("b.open_hour", "p.open_hour").alias("open_hour"), "b.last_hour",
            (F.col("b.events") + F.coalesce("p.events", F.lit(0))).alias("events"),
            (F.col("b.late_events") + F.coalesce("p.late_events", F.lit(0))).alias("late_events"),
            F.greatest("b.max_late_hours", F.coalesce("p.max_late_hours", F.lit(0))).alias("max_late_hours")))
        touched = initial.join(per_zone.select("zone_id"), "zone_id", "left_semi")
        old_closed = touched.select("zone_id", F.posexplode("history").alias("i", "c")).where(F.col("c") > 0)
        old_closed = old_closed.join(initial.select("zone_id", "open_hour"), "zone_id").select(
            "zone_id", (F.col("open_hour") - HISTORY + F.col("i")).alias("credited"), "c")
        old_open = touched.select("zone_id", F.col("open_hour").alias("credited"), F.col("open_count").alias("c"))
        counts = (counts.unionByName(old_closed).unionByName(old_open)
                  .groupBy("zone_id", "credited").agg(F.sum("c").cast("long").alias("c")))
    near = (counts.join(per_zone.select("zone_id", "open_hour"), "zone_id")
            .where(F.col("credited") >= F.col("open_hour") - HISTORY))
    closed = near.groupBy("zone_id").agg(
        F.map_from_entries(F.collect_list(F.struct("credited", "c"))).alias("_m"))
    hist = F.transform(F.sequence(F.lit(HISTORY), F.lit(1), F.lit(-1)),
                       lambda n: F.coalesce(F.element_at(F.col("_m"), F.col("open_hour") - n), F.lit(0).cast("long")))
    new = (per_zone.join(closed, "zone_id")
           .select(F.col("zone_id").cast("int").alias("zone_id"), F.col("last_hour").cast("long").alias("last_hour"),
                   hist.alias("history"), F.col("open_hour").cast("long").alias("open_hour"),
                   F.coalesce(F.element_at("_m", F.col("open_hour")), F.lit(0)).cast("long").alias("open_count"),
                   F.col("events").cast("long").alias("events"), F.col("late_events").cast("long").alias("late_events"),
                   F.col("max_late_hours").cast("long").alias("max_late_hours")))
    if initial is None:
        return new
    idle = initial.join(new.select("zone_id"), "zone_id", "left_anti").select(*STATE_COLUMNS)
    return new.unionByName(idle)
