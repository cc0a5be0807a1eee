"""Backfill of a source's whole history, one batch per sync day.

Days are loaded in rounds of many, since a job per day would spend its time on
starting jobs. Within a round every day is a batch of its own in the ledger and
the stores. A round's success events are one file, written last: after a stop,
the next call goes on with the days that have not succeeded.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcehealth.contract import Contract
from sourcehealth.functions.timetext import is_invalid_datetime_text, micros_to_utc, utc_date, utc_timestamp_from_text
from sourcehealth.operators import extraction
from sourcehealth.operators.schema import metadata_from_dataframe
from sourcehealth.plans.ingest import current_staging, schema_snapshot_rows, staging_delta
from sourcehealth.plans.store import MonitoringStore
from sourcehealth.sources.window_scan import SYNC_TIME

DAYS_PER_ROUND = 92
BATCH_SCHEMA = "batch_id string, sync_date date, overlap_start_synced_at timestamp, extraction_end_synced_at timestamp"


def daily_batches(source: DataFrame, contract: Contract, source_name: str, name: str) -> list[tuple]:
    """``batch_id, sync_date, first and last sync time`` per day, in order; last comes the batch of all invalid sync texts."""
    mark = F.col(f"`{contract.watermark}`")
    time = utc_timestamp_from_text(mark)
    days = source.where(mark.isNotNull()).groupBy(utc_date(time).alias("day")).agg(
        F.unix_micros(F.min(time)).alias("lo"), F.unix_micros(F.max(time)).alias("hi")).orderBy(F.asc_nulls_last("day")).collect()
    return [(str(uuid.uuid5(uuid.NAMESPACE_URL, f"{source_name}/{name}/{row['day']}")), row["day"],
             *(None if at is None else micros_to_utc(at) for at in (row["lo"], row["hi"]))) for row in days]


def _load_round(source: DataFrame, contract: Contract, store: MonitoringStore, source_name: str, batches: list[tuple]) -> None:
    spark, attempt_id, started_at = source.sparkSession, uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc)
    planned = spark.createDataFrame(batches, BATCH_SCHEMA)
    run = {"source_name": F.lit(source_name), "hash_contract_version": F.lit(contract.version), "attempt_id": F.lit(attempt_id),
           "extraction_started_at": F.lit(started_at), "created_at": F.lit(started_at)}
    store.append_events(planned.withColumns({"event": F.lit("started"), "event_at": F.lit(started_at), **run}).coalesce(1))

    mark = F.col(f"`{contract.watermark}`")
    first, last = batches[0][1], batches[-1][1]
    if first is None:
        wanted = is_invalid_datetime_text(mark)
    else:
        # Valid texts sort like their times, so this range reaches the files.
        wanted = (mark >= str(first)) & (mark < str(last + dt.timedelta(days=1))) & ~is_invalid_datetime_text(mark)
    time = utc_timestamp_from_text(mark)
    extracted = source.where(wanted).select(*[f"`{n}`" for n in contract.names], time.alias(SYNC_TIME), utc_date(time).alias("_day"))
    homes = F.broadcast(planned.select("batch_id", F.col("sync_date").alias("_home")))
    placed = extracted.join(homes, F.col("_day").eqNullSafe(F.col("_home"))).drop("_day", "_home")
    numbered = extraction.numbered_rows(placed, contract)
    counts = extraction.pin(numbered.groupBy("batch_id").agg(
        F.min("source_row_number").alias("_first"), F.count(F.lit(1)).alias("extracted_count"),
        F.count_if(~F.col("rejected")).alias("loaded_count"), F.count_if("rejected").alias("rejected_count")))
    # Rows are numbered by sync text first, so each day's numbers are consecutive.
    rows = numbered.join(F.broadcast(counts.select("batch_id", "_first")), "batch_id").withColumn(
        "source_row_number", F.col("source_row_number") - F.col("_first") + 1)

    raw = extraction.raw_store_rows(rows, contract, F.col("batch_id"), started_at)
    store.write_batch("raw", raw, attempt_id=attempt_id)
    store.write_batch("rejected", extraction.quarantine_store_rows(rows, contract, F.col("batch_id"), started_at), attempt_id=attempt_id)
    snapshot = schema_snapshot_rows(metadata_from_dataframe(source), "", "source", source_name, started_at)
    store.write_batch("snapshots", snapshot.withColumn("batch_id", F.explode(F.lit([batch[0] for batch in batches]))),
                      few_rows_per_batch=True, attempt_id=attempt_id)
    store.write_batch("staging_deltas", staging_delta(raw, started_at), attempt_id=attempt_id)
    ended = F.lit(dt.datetime.now(dt.timezone.utc))
    store.append_events(planned.join(counts, "batch_id").withColumns({
        "event": F.lit("succeeded"), "event_at": ended, "extraction_ended_at": ended, "duplicate_count": F.lit(0).cast("bigint"),
        "committed_watermark": F.col("extraction_end_synced_at"), **run}).coalesce(1))


def run_backfill(source: DataFrame, contract: Contract, store: MonitoringStore, source_name: str, name: str,
                 staged: DataFrame | None = None, days_per_round: int = DAYS_PER_ROUND) -> DataFrame:
    """Load every day of the source that the backfill ``name`` has not loaded yet; report all its days.

    Per day: ``sync_date, extracted_count, loaded_count, rejected_count`` and
    ``new_fingerprint_count``, the fingerprints that neither an earlier run of
    the store nor ``staged`` (``source_row_hash``) holds. Rows whose sync text is
    invalid form one batch without a date, all of it quarantined; rows without a
    sync text are left out. Watermarks are read as the greatest committed one,
    so loading an old day never moves one back. The same name goes on after a
    stop; a new name reads everything again and stages nothing new.
    """
    contract.check_dataframe(source)
    batches = daily_batches(source, contract, source_name, name)
    done = {row["batch_id"] for row in store.runs().where(F.col("status") == "succeeded").join(
        source.sparkSession.createDataFrame(batches, BATCH_SCHEMA).select("batch_id"), "batch_id", "left_semi").select("batch_id").collect()}
    dated = [batch for batch in batches if batch[0] not in done and batch[1] is not None]
    undated = [batch for batch in batches if batch[0] not in done and batch[1] is None]
    for some in [dated[at : at + days_per_round] for at in range(0, len(dated), days_per_round)] + [undated] * bool(undated):
        _load_round(source, contract, store, source_name, some)

    first_seen = current_staging(store).select(F.col("first_seen_batch_id").alias("batch_id"), "source_row_hash")
    if staged is not None:
        first_seen = first_seen.join(staged.select("source_row_hash"), "source_row_hash", "left_anti")
    new = first_seen.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_fingerprint_count"))
    days = source.sparkSession.createDataFrame(batches, BATCH_SCHEMA).select("batch_id", "sync_date")
    return days.join(store.runs(), "batch_id").join(new, "batch_id", "left").select(
        "sync_date", "extracted_count", "loaded_count", "rejected_count",
        F.coalesce("new_fingerprint_count", F.lit(0)).cast("bigint").alias("new_fingerprint_count"))
