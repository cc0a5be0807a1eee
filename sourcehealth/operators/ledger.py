"""The run ledger: committed watermarks, next windows, continuity and run history.

The ledger has one row per batch (a few thousand per source per year), and
every operator here is a grouped aggregate or a per-source window over it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sourcehealth.functions.timetext import minutes_between, utc_date
from sourcehealth.operators._util import count_if, order_key

SUCCEEDED = "succeeded"
FAILED = "failed"
RUNNING = "running"
DEFAULT_OVERLAP_MINUTES = 10


def committed_watermark(runs: DataFrame) -> DataFrame:
    """Per source: the greatest watermark of its succeeded runs (null if none) and how many succeeded."""
    ok = F.col("status") == SUCCEEDED
    return runs.groupBy("source_name").agg(
        F.max(F.when(ok, F.col("committed_watermark"))).alias("committed_watermark"),
        count_if(ok).alias("succeeded_run_count"),
    )


def extraction_window(runs: DataFrame, extraction_end: dt.datetime, initial_start: dt.datetime,
                      overlap_minutes: int = DEFAULT_OVERLAP_MINUTES) -> DataFrame:
    """Per source, the next window: committed watermark minus the overlap, or the initial start on a first run."""
    if overlap_minutes < 0:
        raise ValueError("overlap_minutes must not be negative")
    for ts in (extraction_end, initial_start):
        if ts.tzinfo is None:
            raise ValueError("window bounds must be timezone-aware")
    committed = committed_watermark(runs)
    start = F.when(
        F.col("committed_watermark").isNull(), F.lit(initial_start)
    ).otherwise(F.col("committed_watermark") - F.make_dt_interval(mins=F.lit(overlap_minutes)))
    return committed.select(
        "source_name",
        start.cast("timestamp").alias("window_start"),
        F.lit(extraction_end).cast("timestamp").alias("window_end"),
        F.col("committed_watermark").isNull().alias("first_run"),
        (start <= F.lit(extraction_end)).alias("window_valid"),
    )


def contract_version_backfill(runs: DataFrame) -> DataFrame:
    """Historical runs get hash-contract version 1; versions that are not positive are flagged."""
    version = F.coalesce(F.col("hash_contract_version"), F.lit(1).cast("smallint")).cast("smallint")
    return runs.select("batch_id", version.alias("hash_contract_version"), (version > 0).alias("version_valid"))


def window_continuity(runs: DataFrame) -> DataFrame:
    """Succeeded runs whose window started after the previously committed watermark of their source."""
    ok = runs.where(F.col("status") == SUCCEEDED)
    earlier = Window.partitionBy("source_name").orderBy("extraction_started_at", "batch_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_prev = ok.withColumn("previous_watermark", F.max("committed_watermark").over(earlier))
    gap = minutes_between("overlap_start_synced_at", "previous_watermark")
    return with_prev.select(
        "batch_id",
        "source_name",
        "previous_watermark",
        gap.alias("gap_minutes"),
        F.coalesce(gap > 0, F.lit(False)).alias("has_gap"),
    )


def error_class(summary: str = "error_summary"):
    text = F.col(summary)
    # Trim every kind of white space, not only spaces.
    before_colon = F.regexp_replace(F.substring_index(text, ":", 1), r"(?U)^\s+|\s+$", "")
    return F.when(text.isNull(), F.lit("unknown")).otherwise(before_colon)


def failure_classes(runs: DataFrame) -> DataFrame:
    """Per source and error class: failed runs and the start of the latest failure."""
    failed = runs.where(F.col("status") == FAILED).withColumn("error_class", error_class())
    return failed.groupBy("source_name", "error_class").agg(
        F.count(F.lit(1)).alias("failed_run_count"), F.max("extraction_started_at").alias("latest_failed_at")
    )


# Ledger events: the append-only form of the run ledger.  A batch gets one
# 'started' event and at most one terminal event; folding the events gives the
# current state of every run.
EVENT_COLUMNS = (
    "batch_id", "event", "event_at", "source_name", "hash_contract_version",
    "extraction_started_at", "extraction_ended_at", "overlap_start_synced_at", "extraction_end_synced_at",
    "committed_watermark", "extracted_count", "loaded_count", "duplicate_count", "rejected_count",
    "error_summary", "created_at",
)


def ledger_events_from_runs(runs: DataFrame) -> DataFrame:
    """Split a ledger of run rows into its start and terminal events."""
    started = runs.select(
        "batch_id", F.lit("started").alias("event"), F.col("extraction_started_at").alias("event_at"),
        "source_name", "hash_contract_version", "extraction_started_at",
        F.lit(None).cast("timestamp").alias("extraction_ended_at"),
        "overlap_start_synced_at", "extraction_end_synced_at",
        F.lit(None).cast("timestamp").alias("committed_watermark"),
        *[F.lit(None).cast("bigint").alias(c) for c in ("extracted_count", "loaded_count", "duplicate_count", "rejected_count")],
        F.lit(None).cast("string").alias("error_summary"),
        "created_at",
    )
    finished = runs.where(F.col("status").isin(SUCCEEDED, FAILED)).select(
        "batch_id", F.col("status").alias("event"),
        F.coalesce("extraction_ended_at", "extraction_started_at").alias("event_at"),
        *EVENT_COLUMNS[3:],
    )
    return started.unionByName(finished)


def fold_ledger(events: DataFrame) -> DataFrame:
    """Current state of every run from its events.

    A run is 'running' after its start event.  Only a running run may finish:
    the first terminal event after the start wins, and a later terminal event
    is reported as a conflict instead of changing the state.  Success carries
    the reconciled counts and the watermark; failure carries its error class
    and never a watermark or counts.
    """
    terminal = F.col("event").isin(SUCCEEDED, FAILED)
    g = events.groupBy("batch_id")
    start_struct = F.struct(*[F.col(c) for c in EVENT_COLUMNS])
    folded = g.agg(
        F.max_by(start_struct, F.when(F.col("event") == "started", F.col("event_at"))).alias("s"),
        F.min_by(start_struct, F.when(terminal, F.struct("event_at", "event"))).alias("t"),
        count_if(terminal).alias("terminal_events"),
        count_if(F.col("event") == "started").alias("start_events"),
    )
    has_start = F.col("start_events") > 0
    finished = F.col("t").isNotNull() & has_start
    status = F.when(~has_start, F.lit("orphan")).when(finished, F.col("t.event")).otherwise(F.lit(RUNNING))
    success = status == SUCCEEDED
    failure = status == FAILED
    return folded.select(
        "batch_id",
        F.col("s.source_name").alias("source_name"),
        F.coalesce(F.col("s.hash_contract_version"), F.lit(1).cast("smallint")).alias("hash_contract_version"),
        status.alias("status"),
        F.col("s.extraction_started_at").alias("extraction_started_at"),
        F.when(finished, F.col("t.extraction_ended_at")).alias("extraction_ended_at"),
        F.col("s.overlap_start_synced_at").alias("overlap_start_synced_at"),
        F.col("s.extraction_end_synced_at").alias("extraction_end_synced_at"),
        F.when(success, F.col("t.committed_watermark")).alias("committed_watermark"),
        *[F.when(success, F.col(f"t.{c}")).alias(c) for c in ("extracted_count", "loaded_count", "duplicate_count", "rejected_count")],
        F.when(failure, F.col("t.error_summary")).alias("error_summary"),
        F.col("s.created_at").alias("created_at"),
        (F.col("terminal_events") > 1).alias("conflicting_finish"),
    )


def run_ledger(events: DataFrame) -> DataFrame:
    """The ledger read from its append-only events: one row per batch with its current state,
    the error class of a failure, and whether a second terminal event tried to change a finished run."""
    folded = fold_ledger(events)
    return folded.withColumn("error_class", F.when(F.col("status") == FAILED, error_class()))


def run_states(events: DataFrame) -> DataFrame:
    """The state of every started run, from the event log of a continuous ingest.

    Events count by ``recorded_at``, then ``event_id``. The first start opens a
    run; the first valid finish after it closes the run for good. A success is
    valid with a watermark and counts that add up, a failure with an error text.
    Every other event is refused and only counted. Batches without a start have
    no row. ``period`` is the UTC date on which the run opened.
    """
    order = F.struct("recorded_at", "event_id")
    parts = [F.col(f"{kind}_count") for kind in ("loaded", "duplicate", "rejected")]
    reconciled = (F.least("extracted_count", *parts) >= 0) & (F.col("extracted_count") == sum(parts[1:], parts[0]))
    valid_finish = F.when(F.col("event_type") == SUCCEEDED, F.col("committed_watermark").isNotNull() & reconciled).when(
        F.col("event_type") == FAILED, F.col("error_summary").rlike(r"(?U)\S"))
    start = F.when(F.col("event_type") == "started", order)
    opened = events.groupBy("batch_id").agg(
        F.min(start).alias("opened"),
        F.min_by(F.struct("source_name", "overlap_start_synced_at", "extraction_end_synced_at"), start).alias("run"),
        F.count(F.lit(1)).alias("event_count"),
    ).where("opened is not null")
    outcome = ("committed_watermark", "extracted_count", "loaded_count", "duplicate_count", "rejected_count")
    closed = events.where(valid_finish).join(opened.select("batch_id", "opened"), "batch_id").where(order > F.col("opened")).groupBy(
        "batch_id").agg(F.min_by(F.struct("event_type", "recorded_at", *outcome, "error_summary"), order).alias("end"))
    succeeded = F.col("end.event_type") == SUCCEEDED
    return opened.join(closed, "batch_id", "left").select(
        utc_date("opened.recorded_at").alias("period"),
        "batch_id",
        "run.source_name",
        F.coalesce("end.event_type", F.lit(RUNNING)).alias("status"),
        F.col("opened.recorded_at").alias("started_at"),
        F.col("end.recorded_at").alias("ended_at"),
        "run.overlap_start_synced_at",
        "run.extraction_end_synced_at",
        *[F.when(succeeded, F.col(f"end.{name}")).alias(name) for name in outcome],
        F.when(~succeeded, F.col("end.error_summary")).alias("error_summary"),
        (F.col("event_count") - 1 - F.col("end").isNotNull().cast("bigint")).alias("refused_event_count"),
    )
