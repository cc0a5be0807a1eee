"""Replays and recovery: re-reading a committed window, and resuming an interrupted batch.

Both rely on the store's rules: rows count only for succeeded runs, a batch
rewrites only its own partitions, and the watermark read is the greatest
committed one, so an old window can be re-read without moving it back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcehealth.contract import Contract
from sourcehealth.plans.ingest import BatchInterrupted, committed_watermark_of, current_staging, run_batch
from sourcehealth.plans.store import MonitoringStore


def store_state(store: MonitoringStore, source_name: str, seed_runs: DataFrame | None = None) -> dict:
    """Visible raw rows, quarantined rows, staged fingerprints and the committed watermark."""
    raw = store.committed("raw", seed_runs).count()
    rejected = store.committed("rejected", seed_runs).count()
    # An order-independent checksum of the staged fingerprints: a sum of per-row hashes,
    # combined partially on every task (no fingerprint list is gathered anywhere).
    summary = current_staging(store, seed_runs).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("source_row_hash").cast("decimal(38,0)")).alias("checksum"),
    ).collect()[0]
    staged, hashes = int(summary["n"]), summary["checksum"]
    return {
        "raw_rows": raw,
        "rejected_rows": rejected,
        "staged_hashes": staged,
        "staged_digest": hashes,
        "watermark": committed_watermark_of(store.runs(seed_runs), source_name),
    }


def replay_committed_window(spark: SparkSession, source: DataFrame, contract: Contract, store: MonitoringStore,
                            source_name: str, started_at: dt.datetime, initial_start: dt.datetime,
                            seed_runs: DataFrame | None = None,
                            extraction_end: dt.datetime | None = None) -> DataFrame:
    """Commit the next window once, then re-extract that same window; report the store before and after."""
    first = run_batch(spark, source, contract, store, source_name, started_at, initial_start, seed_runs=seed_runs,
                      extraction_end=extraction_end)
    before = store_state(store, source_name, seed_runs)
    replay = run_batch(spark, source, contract, store, source_name, started_at + dt.timedelta(minutes=1),
                       initial_start, seed_runs=seed_runs, window=(first.window_start, first.window_end))
    after = store_state(store, source_name, seed_runs)
    row = (
        source_name, first.window_start, first.window_end, replay.status,
        before["raw_rows"], after["raw_rows"], before["staged_hashes"], after["staged_hashes"],
        before["watermark"], after["watermark"],
        before["staged_digest"] == after["staged_digest"] and before["watermark"] == after["watermark"],
    )
    schema = ("source_name string, window_start timestamp, window_end timestamp, replay_status string, "
              "raw_rows_before bigint, raw_rows_after bigint, staged_hashes_before bigint, staged_hashes_after bigint, "
              "watermark_before timestamp, watermark_after timestamp, staging_and_watermark_unchanged boolean")
    return spark.createDataFrame([row], schema)


def resume_batch(spark: SparkSession, source: DataFrame, contract: Contract, store: MonitoringStore,
                 batch_id: str, started_at: dt.datetime, seed_runs: DataFrame | None = None):
    """Rerun a batch that never finished, under its own id and window, so that it ends as one clean run."""
    run = store.runs(seed_runs).where(F.col("batch_id") == batch_id).select(
        "source_name", "status", F.unix_micros("overlap_start_synced_at").alias("lo"),
        F.unix_micros("extraction_end_synced_at").alias("hi"),
    ).collect()
    if not run:
        raise ValueError("unknown batch")
    run = run[0]
    if run["status"] != "running":
        raise ValueError("only a batch that never finished can be resumed under its own id")
    from sourcehealth.functions.timetext import micros_to_utc

    window = (micros_to_utc(run["lo"]), micros_to_utc(run["hi"]))
    return run_batch(spark, source, contract, store, run["source_name"], started_at, window[0],
                     batch_id=batch_id, seed_runs=seed_runs, window=window)


def resume_drill(spark: SparkSession, source: DataFrame, contract: Contract, root: str, source_name: str,
                 started_at: dt.datetime, initial_start: dt.datetime, seed_runs: DataFrame | None = None) -> DataFrame:
    """Interrupt a batch after its raw write, resume it, and compare the store with a clean single run."""
    resumed_store = MonitoringStore(spark, f"{root}/resumed")
    clean_store = MonitoringStore(spark, f"{root}/clean")
    batch_id = "resume-drill-batch"
    try:
        run_batch(spark, source, contract, resumed_store, source_name, started_at, initial_start,
                  batch_id=batch_id, seed_runs=seed_runs, stop_after="raw")
    except BatchInterrupted:
        pass
    interrupted = store_state(resumed_store, source_name, seed_runs)
    outcome = resume_batch(spark, source, contract, resumed_store, batch_id, started_at, seed_runs)
    resumed = store_state(resumed_store, source_name, seed_runs)
    run_batch(spark, source, contract, clean_store, source_name, started_at, initial_start,
              batch_id=batch_id, seed_runs=seed_runs)
    clean = store_state(clean_store, source_name, seed_runs)
    same = all(resumed[k] == clean[k] for k in ("raw_rows", "rejected_rows", "staged_hashes", "staged_digest", "watermark"))
    row = (batch_id, source_name, outcome.status, interrupted["raw_rows"], resumed["raw_rows"], clean["raw_rows"],
           resumed["rejected_rows"], clean["rejected_rows"], resumed["staged_hashes"], clean["staged_hashes"],
           resumed["watermark"], clean["watermark"], same)
    schema = ("batch_id string, source_name string, status string, visible_raw_rows_while_interrupted bigint, "
              "raw_rows_resumed bigint, raw_rows_clean bigint, rejected_rows_resumed bigint, rejected_rows_clean bigint, "
              "staged_hashes_resumed bigint, staged_hashes_clean bigint, watermark_resumed timestamp, "
              "watermark_clean timestamp, matches_clean_run boolean")
    return spark.createDataFrame([row], schema)
