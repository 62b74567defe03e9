"""The live feature job on Structured Streaming.

``trip_events`` (a topic of JSON messages) is read as a stream from the earliest offset. Each
micro-batch is decoded once, and everything the job keeps is written from the decoded messages:

- the state of every zone, by the chunked prefix scan of :mod:`hourcast.operators.live_state`
  seeded with the previous batch's snapshot, so no zone's events are gathered in one task;
- the messages that could not be decoded;
- the batch's own events per zone and hour, which readers add up;
- the number of messages received.

Each sink has one sub-folder per micro-batch id. A replayed batch ``N`` starts from the snapshot
of batch ``N - 1`` again and overwrites its own folders, so a restart changes no result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.metrics import clip_at_zero, serving_round
from hourcast.functions.payload import decode_trip_event
from hourcast.functions.time import from_hour_index, hour_index
from hourcast.operators.features import LIVE_RECORD_COLUMNS, snapshot_from_history
from hourcast.operators.live_state import STATE_COLUMNS, zone_state
from hourcast.sources.tables import EVENT_SCHEMA


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the event files under ``path``, oldest first."""
    reader = spark.readStream.schema(EVENT_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def decoded(events: DataFrame) -> DataFrame:
    """``event_seq, zone_id, hour, payload``: zone and hour are null for a message that could not
    be decoded, and only such a message keeps its payload."""
    rows = events.select("event_seq", "payload", decode_trip_event("payload").alias("e"))
    return rows.select("event_seq", "e.zone_id", "e.hour", F.when(F.col("e.zone_id").isNull(), F.col("payload")).alias("payload"))


def accepted(messages: DataFrame) -> DataFrame:
    """``zone_id, event_seq, hour_index`` of the decoded messages that name a zone and a time."""
    return messages.where(F.col("zone_id").isNotNull()).select("zone_id", "event_seq", hour_index("hour").alias("hour_index"))


@dataclass(frozen=True)
class LivePaths:
    root: str

    @property
    def store(self) -> str:
        return f"{self.root}/feature_store"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def hourly(self) -> str:
        return f"{self.root}/hourly_counts"

    @property
    def received(self) -> str:
        return f"{self.root}/received"

    @property
    def predictions(self) -> str:
        return f"{self.root}/prediction_log"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def _write_batch(df: DataFrame, target: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        f"{target}/batch_id={batch_id}")


class Snapshots:
    """Full states below ``target``, one per micro-batch.

    A batch needs the state before it, also when it is replayed after a failure, so the two newest
    are kept. Older ones go once they are superseded, if this run wrote them."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target, self.written = spark, target, []

    def write(self, state: DataFrame, batch_id: int) -> None:
        _write_batch(state, self.target, batch_id)
        if batch_id not in self.written:
            self.written.append(batch_id)
        while len(self.written) > 2:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.target}/batch_id={self.written.pop(0)}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def newest_batch(spark: SparkSession, target: str) -> DataFrame:
    """What the newest micro-batch wrote below ``target``."""
    files = spark.read.parquet(target).inputFiles()
    newest = max(int(m.group(1)) for f in files if (m := re.search(r"batch_id=(\d+)", f)))
    return spark.read.parquet(f"{target}/batch_id={newest}")


def state_snapshot(spark: SparkSession, paths: LivePaths) -> DataFrame:
    """State of every zone after the newest micro-batch."""
    return newest_batch(spark, paths.store).select(*STATE_COLUMNS)


def rejected_messages(spark: SparkSession, paths: LivePaths) -> DataFrame:
    """``event_seq, payload`` of the messages that could not be decoded."""
    return spark.read.parquet(paths.rejects).select("event_seq", "payload")


def hourly_counts(spark: SparkSession, paths: LivePaths) -> DataFrame:
    """``zone_id, hour, events``: the amounts of all micro-batches added up."""
    return spark.read.parquet(paths.hourly).groupBy("zone_id", "hour").agg(F.sum("events").alias("events"))


def received_messages(spark: SparkSession, paths: LivePaths) -> DataFrame:
    """One row with ``events``, the number of messages read from the topic."""
    return spark.read.parquet(paths.received).agg(F.coalesce(F.sum("events"), F.lit(0)).alias("events"))


def feature_records(state: DataFrame) -> DataFrame:
    """Live feature record per zone: lags and trailing statistics of the closed hours,
    calendar fields of the hour of the zone's last event."""
    with_bucket = state.withColumn("bucket", from_hour_index("last_hour"))
    return snapshot_from_history(with_bucket).select(*LIVE_RECORD_COLUMNS)


def previous_state(spark: SparkSession, paths: LivePaths, batch_id: int) -> DataFrame | None:
    """Full state snapshot written by micro-batch ``batch_id - 1`` (none before the first)."""
    if batch_id == 0:
        return None
    return spark.read.parquet(f"{paths.store}/batch_id={batch_id - 1}").select(*STATE_COLUMNS)


def run_live_job(spark: SparkSession, source: str, paths: LivePaths, max_files_per_trigger: int | None = None,
                 scorer=None) -> None:
    """Process every event available now, then stop. Rerunning continues from the checkpoint.

    ``scorer`` (a function of a feature DataFrame returning ``zone_id, bucket, predicted``)
    turns the job into continuous scoring: after each batch the whole snapshot is scored
    and written to the prediction log under that batch id.
    """
    snapshots = Snapshots(spark, paths.store)

    def advance(batch: DataFrame, batch_id: int) -> None:
        messages = decoded(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            state = zone_state(accepted(messages), initial=previous_state(spark, paths, batch_id))
            snapshots.write(state, batch_id)
            _write_batch(messages.where(F.col("zone_id").isNull()).select("event_seq", "payload"), paths.rejects, batch_id)
            _write_batch(messages.where(F.col("zone_id").isNotNull()).groupBy("zone_id", "hour").agg(F.count("*").alias("events")),
                         paths.hourly, batch_id)
            _write_batch(messages.agg(F.count("*").alias("events")), paths.received, batch_id)
        finally:
            messages.unpersist()
        if scorer is not None:
            written = spark.read.parquet(f"{paths.store}/batch_id={batch_id}").select(*STATE_COLUMNS)
            predicted = serving_round(clip_at_zero("predicted")).alias("predicted_trip_count")
            _write_batch(scorer(feature_records(written)).select("zone_id", "bucket", predicted), paths.predictions, batch_id)

    query = (read_event_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(advance)
             .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
