"""One incremental batch: choose the window, extract, validate, fingerprint, load, score, commit.

Steps, in order:

1. Check the source schema against the contract; drift stops the run before any write.
2. Choose the window: the source's committed watermark minus the overlap (or the
   initial start on a first run) up to the source's high watermark.
3. Record the run as started.
4. Validate, fingerprint and number the window's rows once, and store them so
   that every later write reads the same rows.
5. Append raw observations and quarantined rows (the batch's own partitions).
6. Score the five rules; a failed error rule (window violation, unreconciled
   counts) fails the batch, failed warnings are only counted.
7. On success, write the results, the schema snapshot and the staging delta,
   then the success event with the counts and the new watermark, last.

The driver only ever holds scalars: the window bounds, the counts and the rule
rows of this one batch.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcehealth.contract import Contract, SchemaDriftError
from sourcehealth.operators import extraction, rules
from sourcehealth.operators.schema import definition_hash, metadata_from_dataframe, observed_column_metadata, schema_drift
from sourcehealth.plans.store import STAGING_MANIFEST_SCHEMA, MonitoringStore
from sourcehealth.session import shared_dir
from sourcehealth.sources.tables import COLUMN_METADATA_FIELDS
from sourcehealth.sources.file_index import FileIndex
from sourcehealth.sources.window_scan import SYNC_TIME
from sourcehealth.functions.timetext import micros_to_utc

DEFAULT_OVERLAP_MINUTES = 10
DEFAULT_FRESHNESS_THRESHOLD_MINUTES = 1440

RESULT_COLUMNS = (
    "source_name", "status", "window_start", "window_end", "extracted_count", "loaded_count",
    "duplicate_count", "rejected_count", "committed_watermark", "quality_warning_count",
)


class BatchFailed(RuntimeError):
    """The batch ran but did not pass its gate (or raised); it is recorded as failed."""


class BatchInterrupted(RuntimeError):
    """Raised by ``stop_after`` drills: the job stops as a crash would, leaving the run 'running'."""


@dataclass(frozen=True)
class BatchOutcome:
    batch_id: str
    source_name: str
    status: str
    window_start: dt.datetime
    window_end: dt.datetime
    extracted_count: int
    loaded_count: int
    duplicate_count: int
    rejected_count: int
    committed_watermark: dt.datetime | None
    quality_warning_count: int
    error_class: str | None = None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        row = (self.source_name, self.status, self.window_start, self.window_end, self.extracted_count,
               self.loaded_count, self.duplicate_count, self.rejected_count, self.committed_watermark,
               self.quality_warning_count)
        schema = ("source_name string, status string, window_start timestamp, window_end timestamp, "
                  "extracted_count bigint, loaded_count bigint, duplicate_count bigint, rejected_count bigint, "
                  "committed_watermark timestamp, quality_warning_count int")
        return spark.createDataFrame([row], schema)


def _utc(ts: dt.datetime) -> dt.datetime:
    if ts.tzinfo is None:
        raise ValueError("timestamps must be timezone-aware")
    return ts.astimezone(dt.timezone.utc)


def committed_watermark_of(runs: DataFrame, source_name: str) -> dt.datetime | None:
    row = (
        runs.where((F.col("source_name") == source_name) & (F.col("status") == "succeeded"))
        .agg(F.unix_micros(F.max("committed_watermark")).alias("us"))
        .collect()[0]
    )
    return None if row["us"] is None else micros_to_utc(row["us"])


def choose_window(runs: DataFrame, source: DataFrame, contract: Contract, source_name: str,
                  initial_start: dt.datetime, overlap_minutes: int,
                  extraction_end: dt.datetime | None = None) -> tuple[dt.datetime, dt.datetime]:
    """Committed watermark minus the overlap (or the initial start) up to the source's high watermark."""
    if overlap_minutes < 0:
        raise ValueError("overlap_minutes must not be negative")
    committed = committed_watermark_of(runs, source_name)
    end = _utc(extraction_end) if extraction_end else extraction.require_high_watermark(source, contract.watermark)
    start = _utc(initial_start) if committed is None else committed - dt.timedelta(minutes=overlap_minutes)
    if start > end:
        raise ValueError("window start is after window end")
    return start, end


def staging_delta(raw_rows: DataFrame, run_started_at: dt.datetime) -> DataFrame:
    """Per fingerprint seen by one batch: first and last sighting within the batch, and how often."""
    first = F.struct("source_row_number", "observed_at")
    payload = F.struct("source_row_number", "observed_at", "synced_at", "source_record")
    grouped = raw_rows.groupBy("batch_id", "source_row_hash").agg(
        F.min(first).alias("f"),
        F.max_by(payload, first).alias("l"),
        F.count(F.lit(1)).alias("observation_count"),
    )
    return grouped.select(
        "source_row_hash",
        F.lit(run_started_at).cast("timestamp").alias("run_started_at"),
        F.col("f.source_row_number").alias("first_row_number"),
        F.col("l.source_row_number").alias("last_row_number"),
        F.col("f.observed_at").alias("first_seen_at"),
        F.col("l.observed_at").alias("last_seen_at"),
        F.col("l.synced_at").alias("synced_at"),
        F.col("l.source_record").alias("standardized_record"),
        F.col("l.source_record.pkId").alias("pkId"),
        "observation_count",
        "batch_id",
    )


def _delta_sightings(deltas: DataFrame) -> DataFrame:
    """Per-batch deltas in the common sighting shape: explicit first and last order keys."""
    return deltas.select(
        "source_row_hash",
        F.struct(F.col("run_started_at"), F.col("batch_id"), F.col("first_row_number")).alias("first_key"),
        F.struct(F.col("run_started_at"), F.col("batch_id"), F.col("last_row_number")).alias("last_key"),
        F.struct(F.col("batch_id"), F.col("first_seen_at").alias("at")).alias("first"),
        F.struct(F.col("batch_id"), F.col("last_seen_at").alias("at"), "synced_at", "standardized_record", "pkId").alias("last"),
        "observation_count",
    )


def _fold(sightings: DataFrame) -> DataFrame:
    folded = sightings.groupBy("source_row_hash").agg(
        F.min_by("first", "first_key").alias("first"),
        F.min("first_key").alias("first_key"),
        F.max_by("last", "last_key").alias("last"),
        F.max("last_key").alias("last_key"),
        F.sum("observation_count").cast("bigint").alias("observation_count"),
    )
    return folded


def _latest_compaction(store: MonitoringStore) -> tuple[DataFrame, DataFrame] | None:
    """The newest staging snapshot and the batch ids folded into it, if any snapshot was written."""
    manifests = store._read("staging_manifests", STAGING_MANIFEST_SCHEMA)
    latest = manifests.groupBy("snapshot_id").agg(F.max("created_at").alias("t")).orderBy(F.col("t").desc(), F.col("snapshot_id").desc()).first()
    if latest is None:
        return None
    snapshot_id = latest["snapshot_id"]
    folded_batches = manifests.where(F.col("snapshot_id") == snapshot_id).select("batch_id")
    snapshot = store.spark.read.parquet(f"{store.path('staging_snapshots')}/snapshot_id={snapshot_id}")
    return snapshot, folded_batches


def _sightings(store: MonitoringStore, seed_runs: DataFrame | None = None) -> DataFrame:
    deltas = store.committed("staging_deltas", seed_runs)
    compaction = _latest_compaction(store)
    if compaction is None:
        return _delta_sightings(deltas)
    snapshot, folded_batches = compaction
    newer = deltas.join(folded_batches, "batch_id", "left_anti")
    return snapshot.select(*_delta_sightings(newer).columns).unionByName(_delta_sightings(newer))


def current_staging(store: MonitoringStore, seed_runs: DataFrame | None = None, records: bool = True) -> DataFrame:
    """The content-deduplicated staging view: the latest compacted snapshot plus later committed deltas, folded
    by run order (first sighting by the smallest order key, last sighting by the greatest).

    Without ``records`` it lacks ``standardized_record``, and the stored records are not read.
    """
    sightings = _sightings(store, seed_runs)
    if not records:
        sightings = sightings.withColumn("last", F.struct("last.batch_id", "last.at", "last.synced_at", "last.pkId"))
    return _fold(sightings).select(
        "source_row_hash",
        F.col("first.batch_id").alias("first_seen_batch_id"),
        F.col("last.batch_id").alias("last_seen_batch_id"),
        F.col("first.at").alias("first_seen_at"),
        F.col("last.at").alias("last_seen_at"),
        F.col("last.synced_at").alias("synced_at"),
        *[F.col("last.standardized_record").alias("standardized_record")] * records,
        F.col("last.pkId").alias("pkId"),
        F.col("observation_count"),
    )


def compact_staging(store: MonitoringStore, seed_runs: DataFrame | None = None, clock=None) -> str:
    """Fold the committed staging deltas into a new snapshot, so later reads fold one table plus recent deltas.

    The snapshot is written first and its manifest (the batch ids it folds)
    last; a reader only uses a snapshot whose manifest exists, so an
    interrupted compaction changes nothing.  Nothing is deleted.  Like every
    write to a store, it assumes one writer at a time.
    """
    now = (clock or (lambda: dt.datetime.now(dt.timezone.utc)))()
    snapshot_id = uuid.uuid4().hex
    covered = store.committed("staging_deltas", seed_runs).select("batch_id").distinct()
    previous = _latest_compaction(store)
    if previous is not None:
        covered = covered.unionByName(previous[1]).distinct()
    folded = _fold(_sightings(store, seed_runs))
    (
        folded.select("source_row_hash", "first_key", "last_key", "first", "last", "observation_count")
        .write.mode("errorifexists")
        .parquet(f"{store.path('staging_snapshots')}/snapshot_id={snapshot_id}")
    )
    # The manifest goes last: one row per folded batch, written by Spark (it grows with the ledger).
    (
        covered.select(F.lit(snapshot_id).alias("snapshot_id"), "batch_id", F.lit(now).cast("timestamp").alias("created_at"))
        .coalesce(1)
        .write.mode("append")
        .parquet(store.path("staging_manifests"))
    )
    return snapshot_id


def schema_snapshot_rows(observed: DataFrame, batch_id: str, source_schema: str, source_table: str,
                         captured_at: dt.datetime) -> DataFrame:
    """The batch's schema snapshot from observed column metadata: the definition, its column count and hash."""
    cols = observed.select(*[f.name for f in COLUMN_METADATA_FIELDS])
    definition = cols.agg(F.sort_array(F.collect_list(F.struct(*[f.name for f in COLUMN_METADATA_FIELDS]))).alias("d"))
    return definition.select(
        F.lit(batch_id).alias("batch_id"),
        F.lit(source_schema).alias("source_schema"),
        F.lit(source_table).alias("source_table"),
        definition_hash(F.col("d")).alias("schema_hash"),
        F.size("d").cast("int").alias("column_count"),
        F.col("d").alias("schema_definition"),
        F.lit(captured_at).cast("timestamp").alias("captured_at"),
    )


def require_no_drift(catalog: DataFrame, contract: Contract, source_schema: str, source_table: str) -> None:
    """Raise SchemaDriftError when the table's latest capture differs from the contract in any attribute."""
    latest = observed_column_metadata(
        catalog.where((F.col("source_schema") == source_schema) & (F.col("source_table") == source_table))
    )
    if latest.limit(1).count() == 0:
        raise SchemaDriftError("no observed capture of the source table")
    first = schema_drift(latest.select(*catalog.columns), contract).orderBy("ordinal_position").first()
    if first is not None:
        # Name the position and attribute only; values could be anything.
        raise SchemaDriftError(f"schema drift at position {first['ordinal_position']}: {first['attribute']}")


def _event(batch_id: str, event: str, at: dt.datetime, **fields) -> dict:
    row = {"batch_id": batch_id, "event": event, "event_at": at}
    row.update(fields)
    return row


def run_batch(
    spark: SparkSession,
    source: DataFrame,
    contract: Contract,
    store: MonitoringStore,
    source_name: str,
    started_at: dt.datetime,
    initial_start: dt.datetime,
    *,
    overlap_minutes: int = DEFAULT_OVERLAP_MINUTES,
    freshness_threshold_minutes: float = DEFAULT_FRESHNESS_THRESHOLD_MINUTES,
    batch_id: str | None = None,
    seed_runs: DataFrame | None = None,
    window: tuple[dt.datetime, dt.datetime] | None = None,
    source_schema: str = "source",
    source_table: str = "marketplace_orders",
    stop_after: str | None = None,
    clock=None,
    catalog: DataFrame | None = None,
    extraction_end: dt.datetime | None = None,
    staged: DataFrame | None = None,
    files: FileIndex | None = None,
) -> BatchOutcome:
    """Run one batch end to end and return its outcome (see the module docstring for the steps).

    ``window`` replays an explicit window instead of choosing the next one.
    ``stop_after`` ('started', 'raw') stops the job at that point as a crash
    would, for recovery drills; the run then stays 'running' and invisible.
    ``extraction_end`` skips the high-watermark scan when the caller already
    knows it.  ``catalog`` (observed column metadata) adds the attribute-level drift check
    of the source table's latest capture.  ``staged`` (``pkId, source_row_hash``) is
    content that earlier runs staged outside this store; the collision rule counts
    it too.  ``files`` is an index of the source's files: it is brought up to date,
    and the batch then opens only the files of its window.  A gate failure is
    recorded and returned with status 'failed'.
    """
    now = clock or (lambda: dt.datetime.now(dt.timezone.utc))
    started_at = _utc(started_at)
    # 1. Drift stops the run before anything is written.
    contract.check_dataframe(source)
    if catalog is not None:
        require_no_drift(catalog, contract, source_schema, source_table)
        observed = observed_column_metadata(
            catalog.where((F.col("source_schema") == source_schema) & (F.col("source_table") == source_table)))
    else:
        observed = metadata_from_dataframe(source)
    runs = store.runs(seed_runs)
    # 2. The window.
    if files is not None:
        files.update(source)
        if window is None and extraction_end is None:
            extraction_end = files.time_range(source)[1]
    if window is None:
        start, end = choose_window(runs, source, contract, source_name, initial_start, overlap_minutes, extraction_end)
    else:
        start, end = _utc(window[0]), _utc(window[1])
        if start > end:
            raise ValueError("window start is after window end")
    if batch_id is None:
        batch_id = str(uuid.uuid4())
    else:
        ended = runs.where((F.col("batch_id") == batch_id) & F.col("status").isin("succeeded", "failed")).limit(1).count()
        if ended:
            raise ValueError("only a running batch may finish: this batch id already ended")
    attempt_id = uuid.uuid4().hex
    common = dict(source_name=source_name, hash_contract_version=contract.version, extraction_started_at=started_at,
                  overlap_start_synced_at=start, extraction_end_synced_at=end, created_at=started_at, attempt_id=attempt_id)
    # 3. Started.
    store.append_event(_event(batch_id, "started", started_at, **common))
    if stop_after == "started":
        raise BatchInterrupted("stopped after recording the start")
    try:
        # 4. Validate once; numbering stores the rows, so every later step reads the same rows.
        shared_dir(spark)
        if files is not None:
            source = files.narrow(source, start, end)
        validated = extraction.validated_window(source, contract, start, end)
        observed_at = now()
        raw_rows = extraction.raw_store_rows(validated, contract, batch_id, observed_at)
        # 5. Raw and quarantine partitions of this batch.
        store.write_batch("raw", raw_rows, attempt_id=attempt_id)
        store.write_batch("rejected", extraction.quarantine_store_rows(validated, contract, batch_id, observed_at),
                          attempt_id=attempt_id)
        if stop_after == "raw":
            raise BatchInterrupted("stopped after writing raw observations")
        # One pass over the pinned rows gives the counts and the two row-level rules.
        loaded_flag = ~F.col("rejected")
        outside = (F.col(SYNC_TIME) < F.lit(start)) | (F.col(SYNC_TIME) > F.lit(end))
        counts = validated.agg(
            F.count(F.lit(1)).alias("extracted"),
            F.count(F.when(loaded_flag, 1)).alias("loaded"),
            F.count(F.when(F.col("rejected"), 1)).alias("rejected"),
            F.count_distinct(F.when(loaded_flag, F.col("source_row_hash"))).alias("distinct_loaded"),
            F.count(F.when(loaded_flag & outside, 1)).alias("violations"),
        ).collect()[0]
        extracted, loaded, rejected = int(counts["extracted"]), int(counts["loaded"]), int(counts["rejected"])
        # 6. Rules: collisions against staging (one row per fingerprint), the rest from the counts.
        batch_raw = extraction.raw_store_rows(validated, contract, batch_id, observed_at)
        # Only (key, fingerprint) pairs of keys this batch touches are needed: the semi-join on the
        # touched keys prunes the compacted snapshot and the deltas after it before anything is shuffled.
        history = _sightings(store, seed_runs).select("last.pkId", "source_row_hash")
        if staged is not None:
            history = history.unionByName(staged)
        collision_rows = rules.collisions_against_staging(batch_raw, history).collect()
        collisions = int(collision_rows[0]["collisions"]) if collision_rows else 0
        lag = rules.lag_minutes(started_at, end)
        scored = [
            rules.rule_row(batch_id, rules.EXACT_DUPLICATES, "warning", loaded - int(counts["distinct_loaded"])),
            rules.rule_row(batch_id, rules.IDENTIFIER_COLLISIONS, "warning", collisions),
            rules.rule_row(batch_id, rules.SOURCE_FRESHNESS, "warning", lag, freshness_threshold_minutes,
                           affected=0 if lag <= freshness_threshold_minutes else 1),
            rules.rule_row(batch_id, rules.WINDOW_VIOLATIONS, "error", int(counts["violations"])),
            rules.rule_row(batch_id, rules.COUNT_RECONCILIATION, "error", extracted - (loaded + 0 + rejected)),
        ]
        evaluated_at = now()
        results_df = rules.stored_results(spark.createDataFrame(scored, rules.RESULT_SCHEMA), evaluated_at)
        results = scored
        blocked = any(r[3] == "failed" and r[2] == "error" for r in results)
        warnings = sum(1 for r in results if r[3] == "failed" and r[2] == "warning")
        if blocked:
            # Only the failed error results survive a failed batch.
            store.write_batch("results", results_df.where((F.col("status") == "failed") & (F.col("severity") == "error")),
                              attempt_id=attempt_id)
            raise BatchFailed("quality gate failed")
        # 7. Results, snapshot, staging delta, then the success event last.
        store.write_batch("results", results_df, attempt_id=attempt_id)
        store.write_batch("snapshots", schema_snapshot_rows(observed, batch_id, source_schema, source_table, started_at),
                          attempt_id=attempt_id)
        store.write_batch("staging_deltas", staging_delta(batch_raw, started_at), attempt_id=attempt_id)
        finished = now()
        store.finish(_event(batch_id, "succeeded", finished, extraction_ended_at=finished,
                                  committed_watermark=end, extracted_count=extracted, loaded_count=loaded,
                                  duplicate_count=0, rejected_count=rejected, **common))
        return BatchOutcome(batch_id, source_name, "succeeded", start, end, extracted, loaded, 0, rejected, end, warnings)
    except BatchInterrupted:
        raise
    except Exception as exc:
        # Store the error class only: Spark messages can quote row values.
        error_class = type(exc).__name__
        finished = now()
        store.finish(_event(batch_id, "failed", finished, extraction_ended_at=finished,
                                  error_summary=error_class, **common))
        if isinstance(exc, BatchFailed):
            return BatchOutcome(batch_id, source_name, "failed", start, end, 0, 0, 0, 0, None, 0, error_class)
        raise


def busiest_source(runs: DataFrame) -> str | None:
    """The source with the most runs in a ledger (ties to the smaller name)."""
    row = runs.groupBy("source_name").count().orderBy(F.col("count").desc(), F.col("source_name")).first()
    return None if row is None else row["source_name"]


__all__ = ["run_batch", "current_staging", "BatchOutcome", "SchemaDriftError", "BatchInterrupted", "busiest_source"]
