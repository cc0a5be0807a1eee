"""Follows the events of running ingests as a stream and keeps their health mart and alerts current.

Each trigger appends its events to the run log and compacts it, which rewrites
only the days whose runs have changed. Progress lies in the streaming
checkpoint. After a crash the last trigger may bring its events again; the log
counts an event once, so nothing is lost or doubled, and no alert is raised
twice. Events count by the time at which they were recorded, however late they
arrive: the log remembers every run, so no streaming watermark drops them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from sourcehealth.plans.run_log import RunLog
from sourcehealth.sources.tables import RUN_EVENTS_SCHEMA


def follow_runs(spark: SparkSession, events_path: str, log: RunLog, checkpoint: str, max_files_per_trigger: int | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Start the stream over the event files in a folder, or over one file; by default it ends once it has read what is there."""

    def handle(batch, _) -> None:
        log.append(batch)
        log.compact()

    reader = spark.readStream.schema(RUN_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams from a single file only where the path is a pattern, so the last part is written as one.
    parent, _, name = events_path.rstrip("/").rpartition("/")
    writer = reader.parquet(f"{parent}/{{{name}}}").writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
