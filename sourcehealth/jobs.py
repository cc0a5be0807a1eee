"""Ready-to-run jobs: each takes a SparkSession and a data folder and returns a DataFrame.

The data folder holds one Parquet dataset per table (``<name>.parquet``).
Every job reads whole tables; parameters that a caller would normally choose
(a window, a source, a date) are derived from the data with Spark where they
are not given, so the work always grows with the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcehealth.operators import alerts, audits, extraction, fingerprint, ledger, marts, privacy, profile, rules, schema, store, timeline
from sourcehealth.sources.tables import read_contract, read_source, read_table


def _source(spark: SparkSession, data_dir: str):
    contract = read_contract(spark, data_dir)
    return read_source(spark, data_dir, contract), contract


# -- fingerprints and value audits -------------------------------------------------------------

def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    src, contract = _source(spark, data_dir)
    return fingerprint.row_fingerprint(src, contract)


def canonical_json(spark: SparkSession, data_dir: str) -> DataFrame:
    src, contract = _source(spark, data_dir)
    return fingerprint.canonical_json_rows(src, contract)


def timestamp_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    src, contract = _source(spark, data_dir)
    return fingerprint.timestamp_text_audit(src, contract)


def decimal_canonical_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    src, contract = _source(spark, data_dir)
    return fingerprint.decimal_canonical_forms(src, contract)


def nfc_string_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    src, contract = _source(spark, data_dir)
    return fingerprint.nfc_string_audit(src, contract)


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    src, contract = _source(spark, data_dir)
    return fingerprint.event_time_parse(src, contract.watermark)


# -- one extraction window ---------------------------------------------------------------------

def _window(spark: SparkSession, data_dir: str, lo: dt.datetime | None, hi: dt.datetime | None):
    src, contract = _source(spark, data_dir)
    if lo is None or hi is None:
        full_lo, full_hi = extraction.full_range(src, contract.watermark)
        lo, hi = lo or full_lo, hi or full_hi
    return src, contract, lo, hi


def validate_and_split(spark: SparkSession, data_dir: str, lo: dt.datetime | None = None,
                       hi: dt.datetime | None = None) -> DataFrame:
    src, contract, lo, hi = _window(spark, data_dir, lo, hi)
    return extraction.validate_and_split(src, contract, lo, hi)


def source_row_numbers(spark: SparkSession, data_dir: str, lo: dt.datetime | None = None,
                       hi: dt.datetime | None = None) -> DataFrame:
    src, contract, lo, hi = _window(spark, data_dir, lo, hi)
    return extraction.source_row_numbers(extraction.validated_window(src, contract, lo, hi))


DEFAULT_BATCH_ID = "00000000-0000-0000-0000-000000000000"


def _job_store(spark: SparkSession, store_root: str | None, purpose: str):
    from sourcehealth.plans.store import MonitoringStore
    from sourcehealth.session import scratch_path

    return MonitoringStore(spark, store_root or scratch_path(spark, purpose))


def quarantine_rows(spark: SparkSession, data_dir: str, lo: dt.datetime | None = None,
                    hi: dt.datetime | None = None, batch_id: str = DEFAULT_BATCH_ID,
                    store_root: str | None = None) -> DataFrame:
    """Quarantine the window's invalid rows: append them, with their full record, to the quarantine store."""
    src, contract, lo, hi = _window(spark, data_dir, lo, hi)
    validated = extraction.validated_window(src, contract, lo, hi)
    store = _job_store(spark, store_root, "quarantine")
    store.write_batch("rejected", extraction.quarantine_store_rows(validated, contract, batch_id, dt.datetime.now(dt.timezone.utc)))
    return extraction.quarantine_rows(validated, batch_id)


def raw_observation_rows(spark: SparkSession, data_dir: str, lo: dt.datetime | None = None,
                         hi: dt.datetime | None = None, batch_id: str = DEFAULT_BATCH_ID,
                         store_root: str | None = None) -> DataFrame:
    """The window's loaded rows: append them, with record and observation time, to the raw store."""
    src, contract, lo, hi = _window(spark, data_dir, lo, hi)
    validated = extraction.validated_window(src, contract, lo, hi)
    store = _job_store(spark, store_root, "raw")
    store.write_batch("raw", extraction.raw_store_rows(validated, contract, batch_id, dt.datetime.now(dt.timezone.utc)))
    return extraction.raw_observation_rows(validated, batch_id)


def source_high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    src, contract = _source(spark, data_dir)
    return extraction.source_high_watermark_checked(src, contract.watermark)


# -- ledger ------------------------------------------------------------------------------------

def committed_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.committed_watermark(read_table(spark, data_dir, "batch_runs"))


def extraction_window(spark: SparkSession, data_dir: str, extraction_end: dt.datetime | None = None,
                      initial_start: dt.datetime | None = None, overlap_minutes: int = 10) -> DataFrame:
    """Next window per source; by default it ends at the source's high watermark and a first run
    starts at the source's earliest valid event time."""
    if extraction_end is None or initial_start is None:
        src, contract = _source(spark, data_dir)
        lo, hi = extraction.full_range(src, contract.watermark)
        extraction_end = extraction_end or hi
        initial_start = initial_start or lo
    return ledger.extraction_window(read_table(spark, data_dir, "batch_runs"), extraction_end, initial_start,
                                    overlap_minutes)


def contract_version_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.contract_version_backfill(read_table(spark, data_dir, "batch_runs"))


def window_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.window_continuity(read_table(spark, data_dir, "batch_runs"))


def failure_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.failure_classes(read_table(spark, data_dir, "batch_runs"))


def concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """When several runs of one streaming source were active at once, although only one may be."""
    return timeline.concurrent_runs(ledger.run_states(read_table(spark, data_dir, "run_events")))


def run_ledger(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Record every run's start and finish in a new event ledger, and read the runs' states back from it."""
    recorded = _job_store(spark, store_root, "ledger")
    recorded.append_events(ledger.ledger_events_from_runs(read_table(spark, data_dir, "batch_runs")))
    return ledger.run_ledger(recorded.events())


# -- stores ------------------------------------------------------------------------------------

def _raw_runs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "raw_observations"), read_table(spark, data_dir, "batch_runs")


def committed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.committed_observations(*_raw_runs(spark, data_dir))


def staging_rebuild(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Rebuild staging from committed raw observations and write it as a table, one row per fingerprint."""
    from sourcehealth.session import scratch_path

    path = output_path or scratch_path(spark, "staging")
    store.staging_rebuild(*_raw_runs(spark, data_dir)).select(*store.STAGING_COLUMNS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def batch_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.batch_novelty(*_raw_runs(spark, data_dir))


def collision_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.collision_key_history(*_raw_runs(spark, data_dir))


def ledger_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, runs = _raw_runs(spark, data_dir)
    return store.ledger_store_reconciliation(runs, raw, read_table(spark, data_dir, "rejected_rows"))


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.rejection_summary(read_table(spark, data_dir, "rejected_rows"))


# -- quality rules -----------------------------------------------------------------------------

def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.exact_duplicates(*_raw_runs(spark, data_dir))


def identifier_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.identifier_collisions(*_raw_runs(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str, threshold_minutes: float = 1440) -> DataFrame:
    return rules.source_freshness(read_table(spark, data_dir, "batch_runs"), threshold_minutes)


def window_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.window_violations(*_raw_runs(spark, data_dir))


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.count_reconciliation(read_table(spark, data_dir, "batch_runs"))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.quality_gate(read_table(spark, data_dir, "rule_results"))


def batch_quality_scorecard(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Score all five rules for every succeeded batch and append them to the rule results store."""
    scored = rules.batch_quality_scorecard(*_raw_runs(spark, data_dir))
    results = _job_store(spark, store_root, "scorecard")
    results.write_batch("results", rules.stored_results(scored, dt.datetime.now(dt.timezone.utc)), few_rows_per_batch=True)
    # The store may hold results of other batches already.
    return results.table("results").join(scored.select("batch_id").distinct(), "batch_id", "left_semi").select(*rules.RESULT_COLUMNS)


def _stores(spark: SparkSession, data_dir: str):
    return [read_table(spark, data_dir, t) for t in
            ("batch_runs", "raw_observations", "rejected_rows", "rule_results", "schema_snapshots")]


def log_privacy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that quote identifying values of the source, which logs must never hold."""
    return privacy.quoted_values(read_table(spark, data_dir, "log_lines"), _plain_source(spark, data_dir))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.constraint_audit(*_stores(spark, data_dir))


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.key_integrity_audit(*_stores(spark, data_dir))


# -- marts -------------------------------------------------------------------------------------

def quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.quality_by_batch(read_table(spark, data_dir, "rule_results"))


def latest_schema_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.latest_schema_hash(read_table(spark, data_dir, "schema_snapshots"),
                                    read_table(spark, data_dir, "batch_runs"))


def daily_source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_source_health(read_table(spark, data_dir, "batch_runs"),
                                     read_table(spark, data_dir, "rule_results"),
                                     read_table(spark, data_dir, "schema_snapshots"))


def recent_source_health(spark: SparkSession, data_dir: str, source_name: str | None = None,
                         as_of: dt.date | None = None, days: int = 7, print_report: bool = True) -> DataFrame:
    """One source's recent mart rows.  By default: the source with the most runs, as of its last run day."""
    mart = daily_source_health(spark, data_dir)
    if source_name is None or as_of is None:
        busiest = (
            mart.groupBy("source_name")
            .agg(F.sum("run_count").alias("runs"), F.max("metric_date").alias("last_day"))
            .orderBy(F.col("runs").desc(), F.col("source_name"))
            .first()
        )
        if busiest is None:
            return mart.limit(0)
        source_name = source_name or busiest["source_name"]
        as_of = as_of or busiest["last_day"]
    recent = marts.recent_source_health(mart, source_name, as_of, days)
    if print_report:
        from sourcehealth.plans.report import print_health_report

        print_health_report(recent)
    return recent


def freshness_mart(spark: SparkSession, data_dir: str, threshold_minutes: float = 1440) -> DataFrame:
    return marts.freshness_mart(read_table(spark, data_dir, "batch_runs"), threshold_minutes)


# -- profiles and alerts -----------------------------------------------------------------------

def _plain_source(spark: SparkSession, data_dir: str) -> DataFrame:
    src, _ = _source(spark, data_dir)
    return src


def profile_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_volume(_plain_source(spark, data_dir))


def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_completeness(_plain_source(spark, data_dir))


def profile_numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_numeric_ranges(_plain_source(spark, data_dir))


def profile_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_status_distribution(_plain_source(spark, data_dir))


def status_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.status_drilldown(_plain_source(spark, data_dir))


def profile_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_lifecycle(_plain_source(spark, data_dir))


def profile_identifier_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_identifier_groups(_plain_source(spark, data_dir))


def profile_watermark_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_watermark_density(_plain_source(spark, data_dir))


def approx_profile_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_profile_volume(_plain_source(spark, data_dir))


def daily_profile_history(spark: SparkSession, data_dir: str, history_path: str | None = None,
                          run_id: str | None = None) -> DataFrame:
    """Profile each sync day and append this run's profile to the profile history table."""
    import uuid

    from sourcehealth.plans.report import append_profile_history
    from sourcehealth.session import scratch_path

    daily = profile.daily_profile_history(_plain_source(spark, data_dir))
    path = history_path or scratch_path(spark, "profile-history")
    run = run_id or str(uuid.uuid4())
    append_profile_history(daily, path, run, dt.datetime.now(dt.timezone.utc))
    return spark.read.parquet(path).where(F.col("profile_run_id") == run).select(*daily.columns)


def rolling_profile(spark: SparkSession, data_dir: str, profile_path: str | None = None) -> DataFrame:
    """Profile the source over trailing weeks and months, from one stored profile per sync day."""
    from sourcehealth.plans import day_profiles
    from sourcehealth.session import scratch_path

    path = profile_path or scratch_path(spark, "day-profiles")
    day_profiles.store_day_profiles(_plain_source(spark, data_dir), path)
    return day_profiles.rolling_profile(spark.read.parquet(path))


def status_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.status_drift_alerts(_plain_source(spark, data_dir))


def volume_anomaly_alerts(spark: SparkSession, data_dir: str, factor: float = 3.0) -> DataFrame:
    return alerts.volume_anomaly_alerts(_plain_source(spark, data_dir), factor)


def null_rate_drift(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    src, contract = _source(spark, data_dir)
    return alerts.null_rate_drift(src, contract, threshold)


def numeric_range_drift(spark: SparkSession, data_dir: str, factor: float = 1) -> DataFrame:
    return alerts.numeric_range_drift(_plain_source(spark, data_dir), factor)


def amount_shape_drift(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    return alerts.amount_shape_drift(_plain_source(spark, data_dir), threshold)


def sku_activity_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.sku_activity_mart(_plain_source(spark, data_dir))


# -- schema contract ---------------------------------------------------------------------------

def observed_column_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema.observed_column_metadata(read_table(spark, data_dir, "column_catalog"))


def column_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema.column_order_check(read_table(spark, data_dir, "column_catalog"), read_contract(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema.schema_drift(read_table(spark, data_dir, "column_catalog"), read_contract(spark, data_dir))


def run_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema.run_admission(read_table(spark, data_dir, "column_catalog"), read_contract(spark, data_dir),
                                read_table(spark, data_dir, "batch_runs"))


def schema_at_run_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.schema_at_run_start(read_table(spark, data_dir, "batch_runs"), read_table(spark, data_dir, "column_catalog"),
                                        read_contract(spark, data_dir))


def drifted_run_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, runs = _raw_runs(spark, data_dir)
    return schema.drifted_run_impact(read_table(spark, data_dir, "schema_snapshots"), read_contract(spark, data_dir), runs, raw)


def schema_snapshot_hash(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Hash each capture's definition and store it as a snapshot row (keyed by the capture)."""
    catalog = read_table(spark, data_dir, "column_catalog")
    hashed = schema.schema_snapshot_hash(catalog)
    snapshots = schema.capture_definitions(catalog).join(hashed.select("capture_id", "schema_hash"), "capture_id").select(
        F.concat(F.lit("capture-"), F.col("capture_id").cast("string")).alias("batch_id"),
        "source_schema", "source_table", "schema_hash",
        F.size("schema_definition").cast("int").alias("column_count"), "schema_definition", "captured_at",
    )
    _job_store(spark, store_root, "snapshots").write_batch("snapshots", snapshots, few_rows_per_batch=True)
    return hashed


def schema_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema.schema_change_history(read_table(spark, data_dir, "column_catalog"))


def snapshot_hash_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema.snapshot_hash_recheck(read_table(spark, data_dir, "schema_snapshots"))


def window_coverage(spark: SparkSession, data_dir: str, source_name: str | None = None) -> DataFrame:
    """Per sync day, source rows inside some committed window of a source (default: the busiest) and rows never read."""
    from sourcehealth.operators.coverage import window_coverage as coverage
    from sourcehealth.plans.ingest import busiest_source

    src, contract = _source(spark, data_dir)
    runs = read_table(spark, data_dir, "batch_runs")
    return coverage(src, runs, source_name or busiest_source(runs), contract.watermark)


# -- stateful jobs: these write a monitoring store under the session's shared folder -----------

def _ingest_defaults(spark: SparkSession, data_dir: str):
    from sourcehealth.plans.ingest import busiest_source

    src, contract = _source(spark, data_dir)
    runs = read_table(spark, data_dir, "batch_runs")
    lo, hi = extraction.full_range(src, contract.watermark)
    return src, contract, runs, busiest_source(runs), lo, hi


def incremental_batch_ingest(spark: SparkSession, data_dir: str, source_name: str | None = None,
                             started_at: dt.datetime | None = None, initial_start: dt.datetime | None = None,
                             store_root: str | None = None) -> DataFrame:
    """Run one incremental batch of the source against the ledger in ``batch_runs`` and the content that its runs have staged.

    Defaults: the source with the most runs, a first-run start at the earliest
    valid event time, and a start time equal to the source's high watermark.
    The store is a fresh folder under the session's shared checkpoint folder.
    """
    from sourcehealth.plans.ingest import run_batch
    from sourcehealth.plans.store import MonitoringStore
    from sourcehealth.session import scratch_path

    src, contract, runs, busiest, lo, hi = _ingest_defaults(spark, data_dir)
    target = MonitoringStore(spark, store_root or scratch_path(spark, "ingest"))
    staged = store.committed_observations(*_raw_runs(spark, data_dir)).select("source_record.pkId", "source_row_hash")
    outcome = run_batch(spark, src, contract, target, source_name or busiest,
                        started_at or hi, initial_start or lo, seed_runs=runs, extraction_end=hi, staged=staged)
    return outcome.to_frame(spark)


def indexed_batch_ingest(spark: SparkSession, data_dir: str, source_name: str | None = None) -> DataFrame:
    """Run the incremental batch on the source laid out by sync day, through an index of its files.

    The outcome is that of the plain batch; ``source_files`` and ``opened_files`` tell how
    many files there are and how many the batch's window had to open.
    """
    from sourcehealth.plans.ingest import busiest_source, run_batch
    from sourcehealth.plans.store import MonitoringStore
    from sourcehealth.session import scratch_path
    from sourcehealth.sources.file_index import FileIndex, write_by_day

    src, contract = _source(spark, data_dir)
    root = scratch_path(spark, "indexed-ingest")
    write_by_day(src, f"{root}/source", contract.watermark)
    laid_out = spark.read.schema(contract.spark_schema()).parquet(f"{root}/source").select(*[f"`{n}`" for n in contract.names])
    files = FileIndex(spark, f"{root}/files", contract.watermark)
    files.update(laid_out)
    lo, hi = files.time_range(laid_out)
    raw, runs = _raw_runs(spark, data_dir)
    staged = store.committed_observations(raw, runs).select("source_record.pkId", "source_row_hash")
    outcome = run_batch(spark, laid_out, contract, MonitoringStore(spark, f"{root}/store"), source_name or busiest_source(runs),
                        hi, lo, seed_runs=runs, staged=staged, files=files)
    opened = files.files_of_window(laid_out, outcome.window_start, outcome.window_end).count()
    return outcome.to_frame(spark).withColumns({"source_files": F.lit(files.current(laid_out).count()), "opened_files": F.lit(opened)})


def window_replay(spark: SparkSession, data_dir: str, source_name: str | None = None,
                  store_root: str | None = None) -> DataFrame:
    """Commit the source's next window once, then re-extract that committed window.

    Returns one row comparing the store before and after the replay: raw
    observations grow, while staged fingerprints and the watermark stay put.
    """
    from sourcehealth.plans.replay import replay_committed_window
    from sourcehealth.plans.store import MonitoringStore
    from sourcehealth.session import scratch_path

    src, contract, runs, busiest, lo, hi = _ingest_defaults(spark, data_dir)
    store = MonitoringStore(spark, store_root or scratch_path(spark, "replay"))
    return replay_committed_window(spark, src, contract, store, source_name or busiest,
                                   started_at=hi, initial_start=lo, seed_runs=runs, extraction_end=hi)


def resume_after_failure(spark: SparkSession, data_dir: str, source_name: str | None = None,
                         store_root: str | None = None) -> DataFrame:
    """Interrupt a batch after its raw write, resume it, and compare with a clean single run."""
    from sourcehealth.plans.replay import resume_drill
    from sourcehealth.session import scratch_path

    src, contract, runs, busiest, lo, hi = _ingest_defaults(spark, data_dir)
    root = store_root or scratch_path(spark, "resume")
    return resume_drill(spark, src, contract, root, source_name or busiest,
                        started_at=hi, initial_start=lo, seed_runs=runs)


def source_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from sourcehealth.plans.report import source_profile_report as report

    return report(_plain_source(spark, data_dir))


def ledger_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the event log of the streaming ingests into one table of run states per day, and read the states back."""
    from sourcehealth.plans.run_log import RunLog
    from sourcehealth.session import scratch_path

    log = RunLog(spark, scratch_path(spark, "run-log"))
    log.append(read_table(spark, data_dir, "run_events"))
    log.compact()
    return log.states()


def _followed_runs(spark: SparkSession, data_dir: str, purpose: str, limit_minutes: int):
    """The run log after a stream has read all run events."""
    from sourcehealth.plans.run_log import RunLog
    from sourcehealth.session import scratch_path
    from sourcehealth.sources.tables import table_path
    from sourcehealth.streaming.run_monitor import follow_runs

    root = scratch_path(spark, purpose)
    log = RunLog(spark, f"{root}/log", limit_minutes)
    follow_runs(spark, table_path(data_dir, "run_events"), log, f"{root}/checkpoint").awaitTermination()
    return log


def stream_health_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the daily health mart of the streaming ingests current from a stream of their run events."""
    return _followed_runs(spark, data_dir, "stream-health", 90).health()


def stuck_run_alerts(spark: SparkSession, data_dir: str, limit_minutes: int = 90) -> DataFrame:
    """Watch the run events as a stream; the alerts that stand after all of them."""
    return _followed_runs(spark, data_dir, "stuck-runs", limit_minutes).alerts()


def historical_backfill(spark: SparkSession, data_dir: str, source_name: str | None = None,
                        store_root: str | None = None) -> DataFrame:
    """Load the whole source in one batch per sync day; count what no succeeded run had staged before."""
    from sourcehealth.plans.backfill import run_backfill
    from sourcehealth.plans.ingest import busiest_source
    from sourcehealth.plans.store import MonitoringStore
    from sourcehealth.session import scratch_path

    src, contract = _source(spark, data_dir)
    raw, runs = _raw_runs(spark, data_dir)
    staged = store.committed_observations(raw, runs).select("source_row_hash")
    target = MonitoringStore(spark, store_root or scratch_path(spark, "backfill"))
    return run_backfill(src, contract, target, source_name or busiest_source(runs) or "source", "whole-history", staged)


def staging_repair(spark: SparkSession, data_dir: str, source_name: str = "staging-repair", store_root: str | None = None) -> DataFrame:
    """Load every source row that staging lacks although its sync time has passed; return the differences as they stood before."""
    from sourcehealth.plans.repair import repair_staging

    src, contract = _source(spark, data_dir)
    return repair_staging(src, read_table(spark, data_dir, "staged_orders"), contract, _job_store(spark, store_root, "repair"), source_name)


def streaming_ingest(spark: SparkSession, data_dir: str, source_name: str = "stream",
                     store_root: str | None = None) -> DataFrame:
    """Stream the source table's files through the ingest, then return the staged fingerprints."""
    from sourcehealth.plans.store import MonitoringStore
    from sourcehealth.session import scratch_path
    from sourcehealth.sources.tables import SOURCE_TABLE, table_path
    from sourcehealth.streaming.ingest_stream import staged_fingerprints, start_stream_ingest

    contract = read_contract(spark, data_dir)
    root = store_root or scratch_path(spark, "stream")
    store = MonitoringStore(spark, root)
    query = start_stream_ingest(spark, table_path(data_dir, SOURCE_TABLE), contract, store, f"{root}/_checkpoint", source_name)
    query.awaitTermination()
    return staged_fingerprints(store)
