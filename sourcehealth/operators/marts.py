"""The daily source-health mart and its building blocks.

Children (rule results, schema snapshots) are reduced to one row per batch
before they meet the ledger, so the joins never fan out; the mart then groups
runs by UTC start date and source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcehealth.functions.timetext import minutes_between, utc_date
from sourcehealth.operators._util import count_if
from sourcehealth.operators.ledger import FAILED, SUCCEEDED

MART_COLUMNS = (
    "metric_date", "source_name", "run_count", "succeeded_run_count", "failed_run_count",
    "extracted_record_count", "loaded_record_count", "rejected_record_count",
    "failed_quality_rule_count", "warning_quality_failure_count", "error_quality_failure_count",
    "latest_committed_watermark", "latest_schema_hash",
)


def quality_by_batch(results: DataFrame) -> DataFrame:
    """Per batch: failed rules in total, failed warnings and failed errors (text compared exactly)."""
    failed = F.col("status") == "failed"
    return results.groupBy("batch_id").agg(
        count_if(failed).alias("failed_quality_rule_count"),
        count_if(failed & (F.col("severity") == "warning")).alias("warning_quality_failure_count"),
        count_if(failed & (F.col("severity") == "error")).alias("error_quality_failure_count"),
    )


def batch_schema_hash(snapshots: DataFrame) -> DataFrame:
    """One hash per batch: the greatest among its snapshot rows."""
    return snapshots.groupBy("batch_id").agg(F.max("schema_hash").alias("schema_hash"))


def _latest_hash_expr():
    # The hash of the latest started run that has one; ties go to the greater batch id.
    return F.max_by(
        F.col("schema_hash"),
        F.when(F.col("schema_hash").isNotNull(), F.struct(F.col("extraction_started_at"), F.col("batch_id"))),
    )


def latest_schema_hash(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Per UTC day and source: the schema hash of the latest run that has a snapshot."""
    joined = runs.select("batch_id", "source_name", "extraction_started_at").join(
        batch_schema_hash(snapshots), "batch_id", "left"
    )
    return joined.groupBy(utc_date("extraction_started_at").alias("metric_date"), "source_name").agg(
        _latest_hash_expr().alias("latest_schema_hash")
    )


def daily_source_health(runs: DataFrame, results: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The mart: per UTC start date and source, run outcomes, record counts, rule failures, watermark, schema hash."""
    joined = (
        runs.join(quality_by_batch(results), "batch_id", "left")
        .join(batch_schema_hash(snapshots), "batch_id", "left")
    )

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return joined.groupBy(utc_date("extraction_started_at").alias("metric_date"), "source_name").agg(
        F.count(F.lit(1)).alias("run_count"),
        count_if(F.col("status") == "succeeded").alias("succeeded_run_count"),
        count_if(F.col("status") == "failed").alias("failed_run_count"),
        total("extracted_count").alias("extracted_record_count"),
        total("loaded_count").alias("loaded_record_count"),
        total("rejected_count").alias("rejected_record_count"),
        total("failed_quality_rule_count").alias("failed_quality_rule_count"),
        total("warning_quality_failure_count").alias("warning_quality_failure_count"),
        total("error_quality_failure_count").alias("error_quality_failure_count"),
        F.max("committed_watermark").alias("latest_committed_watermark"),
        _latest_hash_expr().alias("latest_schema_hash"),
    ).select(*MART_COLUMNS)


def recent_source_health(mart: DataFrame, source_name: str, as_of: dt.date, days: int = 7) -> DataFrame:
    """One source's mart rows from ``as_of - (days - 1)`` onwards, newest first."""
    if days < 1:
        raise ValueError("days must be at least 1")
    since = as_of - dt.timedelta(days=days - 1)
    return (
        mart.where((F.col("source_name") == source_name) & (F.col("metric_date") >= F.lit(since)))
        .orderBy(F.col("metric_date").desc())
    )


def format_health_report(rows) -> str:
    """Tab-separated text of collected mart rows, header first."""
    lines = ["\t".join(MART_COLUMNS)]
    for row in rows:
        lines.append("\t".join("" if row[c] is None else str(row[c]) for c in MART_COLUMNS))
    return "\n".join(lines)


def freshness_mart(runs: DataFrame, threshold_minutes: float = 1440) -> DataFrame:
    """Per UTC day and source: worst and latest source lag and how many runs were stale."""
    lagged = runs.where(F.col("extraction_end_synced_at").isNotNull()).withColumn(
        "lag", minutes_between("extraction_started_at", "extraction_end_synced_at")
    )
    threshold = F.lit(threshold_minutes).cast("decimal(38,9)")
    return lagged.groupBy(utc_date("extraction_started_at").alias("metric_date"), "source_name").agg(
        F.max("lag").alias("max_lag_minutes"),
        F.max_by("lag", F.struct("extraction_started_at", "batch_id")).alias("latest_lag_minutes"),
        count_if(F.col("lag") > threshold).alias("stale_run_count"),
    )


def stream_health(states: DataFrame) -> DataFrame:
    """Daily health of continuous ingests: per UTC day on which runs opened and source, outcomes, record sums and greatest watermark."""
    sums = {"extracted_record_count": "extracted_count", "loaded_record_count": "loaded_count", "rejected_record_count": "rejected_count"}
    return states.groupBy(F.col("period").alias("metric_date"), "source_name").agg(
        F.count(F.lit(1)).alias("run_count"),
        count_if(F.col("status") == SUCCEEDED).alias("succeeded_run_count"),
        count_if(F.col("status") == FAILED).alias("failed_run_count"),
        *[F.coalesce(F.sum(column), F.lit(0)).alias(name) for name, column in sums.items()],
        F.max("committed_watermark").alias("latest_committed_watermark"))
