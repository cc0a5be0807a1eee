"""Continuous ingest: the source read as a stream of appended files, one batch per trigger.

Each micro-batch runs the same load step as the batch job (validate,
fingerprint, append raw observations, quarantine, score, stage, commit) through
``foreachBatch``.  Restarts are safe:

* progress lives in the streaming checkpoint, so a restart resumes at the first
  uncommitted file;
* the batch id is derived from the checkpoint location and the micro-batch id,
  so a replayed micro-batch rewrites its own partitions instead of adding new
  ones, and a micro-batch whose run already succeeded is skipped;
* rows become visible only with the success event, written last;
* every ``compact_every`` micro-batches the staging deltas are folded into a
  snapshot, so reading staging does not grow with the number of triggers.

Staging state lives in the store's tables (not in streaming state), because
fingerprints are remembered forever and re-sightings update the last-seen
fields.  After each trigger the daily health mart is refreshed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcehealth.contract import Contract
from sourcehealth.functions.timetext import micros_to_utc, utc_timestamp_from_text
from sourcehealth.operators import marts
from sourcehealth.plans.ingest import BatchFailed, compact_staging, current_staging, run_batch
from sourcehealth.plans.store import MonitoringStore

HEALTH_TABLE = "daily_source_health"
FILES_AT_ONCE = 16


def micro_batch_id(checkpoint: str, epoch_id: int, attempt: int = 0) -> str:
    """A stable batch id for one attempt at one micro-batch of one stream."""
    suffix = "" if attempt == 0 else f"/attempt-{attempt}"
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"{checkpoint.rstrip('/')}#{epoch_id}{suffix}"))


def _attempt_id(store: MonitoringStore, checkpoint: str, epoch_id: int) -> str | None:
    """The id to use for a micro-batch: None when an attempt already succeeded, else the first unfinished attempt.

    A replayed micro-batch whose run is still 'running' (a crash) resumes under the same id; one whose run
    failed gets the next attempt's id, because a finished run never changes state.
    """
    runs = store.runs().select("batch_id", "status")
    for attempt in count():
        candidate = micro_batch_id(checkpoint, epoch_id, attempt)
        state = runs.where(F.col("batch_id") == candidate).first()
        if state is None or state["status"] != "failed":
            return None if state is not None and state["status"] == "succeeded" else candidate


def refresh_health(store: MonitoringStore) -> None:
    """Rewrite the daily health mart from the store's ledger, results and snapshots."""
    runs = store.runs()
    mart = marts.daily_source_health(runs, store.committed("results"), store.committed("snapshots"))
    mart.write.mode("overwrite").parquet(store.path(HEALTH_TABLE))


def check_files(batch: DataFrame, contract: Contract) -> tuple[int | None, int | None, int]:
    """Check the schema of every file of a micro-batch; return its least and greatest event time (microseconds) and its row count.

    The declared schema hides drift, so each new file's own schema is checked before anything is written.
    """
    spark = batch.sparkSession
    mark = F.unix_micros(utc_timestamp_from_text(F.col(f"`{contract.watermark}`")))
    # A micro-batch is read anew by every job on it, so one job finds both its files and its times.
    files = batch.groupBy("_file").agg(F.min(mark).alias("lo"), F.max(mark).alias("hi"), F.count(F.lit(1)).alias("n")).collect()
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        list(pool.map(lambda row: contract.check_dataframe(spark.read.parquet(unquote(row["_file"]))), files))
    return (min((row["lo"] for row in files if row["lo"] is not None), default=None),
            max((row["hi"] for row in files if row["hi"] is not None), default=None), sum(row["n"] for row in files))


def process_micro_batch(batch: DataFrame, epoch_id: int, *, spark: SparkSession, contract: Contract,
                        store: MonitoringStore, source_name: str, checkpoint: str, clock=None,
                        compact_every: int = 50) -> None:
    batch_id = _attempt_id(store, checkpoint, epoch_id)
    if batch_id is None:
        return
    least, greatest, rows = check_files(batch, contract)
    if rows == 0:
        return
    now = (clock or (lambda: dt.datetime.now(dt.timezone.utc)))()
    # The micro-batch's own event-time range is its window; invalid texts are always taken.
    lo = micros_to_utc(least) if least is not None else now
    hi = micros_to_utc(greatest) if greatest is not None else now
    outcome = run_batch(spark, batch.drop("_file"), contract, store, source_name, started_at=now, initial_start=lo,
                        batch_id=batch_id, window=(lo, hi), clock=clock)
    if outcome.status != "succeeded":
        # An error keeps the stream from acknowledging the rows, so a restart reads them again.
        raise BatchFailed("the micro-batch did not pass its gate")
    if compact_every and (epoch_id + 1) % compact_every == 0:
        compact_staging(store, clock=clock)
    refresh_health(store)


def start_stream_ingest(spark: SparkSession, source_dir: str, contract: Contract, store: MonitoringStore,
                        checkpoint: str, source_name: str, *, path_glob: str | None = None,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        compact_every: int = 50):
    """Start the ingest stream over the Parquet files appended to ``source_dir``, or over one file; returns the query."""
    reader = spark.readStream.schema(contract.spark_schema())
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark streams from a single file only where the path is a pattern, so the last part is written as one.
    parent, _, name = source_dir.rstrip("/").rpartition("/")
    stream = reader.parquet(f"{parent}/{{{name}}}").select(*[f"`{n}`" for n in contract.names], F.col("_metadata.file_path").alias("_file"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        process_micro_batch(batch, epoch_id, spark=spark, contract=contract, store=store,
                            source_name=source_name, checkpoint=checkpoint, compact_every=compact_every)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def staged_fingerprints(store: MonitoringStore) -> DataFrame:
    """The stream's result: one row per staged fingerprint with its key, event time and observation count."""
    return current_staging(store, records=False).select("source_row_hash", "pkId", F.col("synced_at").alias("sync_time"),
                                                        "observation_count")
