"""The live job's state under event time: every event counts in its own hour.

The state of a zone is sparse: the events of each hour that had some, for the latest hour and the
168 before it. Two such states merge by adding up and cutting off what is too old. An hour that
is cut off can never come back, because the latest hour only moves on. So any order of arrival and
any division into micro-batches give the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.time import from_hour_index
from hourcast.operators.live_state import HISTORY
from hourcast.streaming.live import LivePaths, Snapshots, accepted, decoded, read_event_stream

COUNTS = ["zone_id", "hour_index", "events"]


def merged(counts: DataFrame) -> DataFrame:
    """Counts ``zone_id, hour_index, events`` of any number of states as those of one."""
    total = counts.groupBy("zone_id", "hour_index").agg(F.sum("events").alias("events"))
    latest = total.groupBy("zone_id").agg(F.max("hour_index").alias("open_hour"))
    return total.join(latest, "zone_id").where(F.col("hour_index") >= F.col("open_hour") - HISTORY).select(COUNTS)


def histories(state: DataFrame) -> DataFrame:
    """``zone_id, history, open_bucket, open_count``: 168 counts before the latest hour, oldest first."""
    hours = F.map_from_entries(F.collect_list(F.struct("hour_index", "events")))
    zones = state.groupBy("zone_id").agg(F.max("hour_index").alias("open_hour"), hours.alias("hours"))
    counts = F.transform(F.sequence(F.lit(HISTORY), F.lit(1), F.lit(-1)),
                         lambda n: F.coalesce(F.try_element_at("hours", F.col("open_hour") - n), F.lit(0).cast("long")))
    return zones.select("zone_id", counts.alias("history"), from_hour_index("open_hour").alias("open_bucket"),
                        F.try_element_at("hours", F.col("open_hour")).alias("open_count"))


def run_job(spark: SparkSession, source: str, paths: LivePaths, max_files_per_trigger: int | None = None) -> None:
    """Process every event available now, then stop. Rerunning continues from the checkpoint."""
    snapshots = Snapshots(spark, paths.store)

    def advance(batch: DataFrame, batch_id: int) -> None:
        counts = accepted(decoded(batch)).groupBy("zone_id", "hour_index").agg(F.count("*").alias("events"))
        if batch_id:
            counts = counts.unionByName(spark.read.parquet(f"{paths.store}/batch_id={batch_id - 1}").select(COUNTS))
        snapshots.write(merged(counts), batch_id)

    query = (read_event_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(advance)
             .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
