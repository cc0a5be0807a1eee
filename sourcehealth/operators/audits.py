"""Audits of stores that have no enforced constraints.

Each audit is one aggregate per table (a scan with conditional counts), and a
null predicate passes, as a SQL CHECK constraint would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcehealth.operators._util import count_if

HASH_PATTERN = r"\A[0-9a-f]{64}\z"


def _violations(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    # A row violates a constraint only when the predicate is false (null passes).
    aggs = [count_if(~F.coalesce(pred, F.lit(True))).alias(f"c{i}") for i, pred in enumerate(checks.values())]
    one_row = df.agg(*aggs)
    structs = [
        F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), F.col(f"c{i}").alias("violation_count"))
        for i, name in enumerate(checks)
    ]
    return one_row.select(F.inline(F.array(*structs)))


def constraint_audit(runs: DataFrame, raw: DataFrame, rejected: DataFrame, results: DataFrame,
                     snapshots: DataFrame) -> DataFrame:
    """Per table and declared row constraint: how many rows break it."""
    counts = ["extracted_count", "loaded_count", "duplicate_count", "rejected_count"]
    all_null = F.col(counts[0]).isNull()
    all_set = F.lit(True)
    for c in counts[1:]:
        all_null = all_null & F.col(c).isNull()
    for c in counts:
        all_set = all_set & F.col(c).isNotNull()
    reconciled = F.col("extracted_count") == F.col("loaded_count") + F.col("duplicate_count") + F.col("rejected_count")
    nonneg = F.lit(True)
    for c in counts:
        nonneg = nonneg & (F.col(c) >= 0)
    succeeded = F.col("status") == "succeeded"
    run_checks = {
        "status_values": F.col("status").isin("running", "succeeded", "failed"),
        "time_order": F.col("extraction_ended_at") >= F.col("extraction_started_at"),
        "nonnegative_counts": nonneg,
        "reconciliation": all_null | (all_set & reconciled),
        "watermark_on_success": F.col("committed_watermark").isNull() | succeeded,
        "success_complete": ~succeeded | (
            F.col("extraction_ended_at").isNotNull() & F.col("committed_watermark").isNotNull()
            & F.col("extracted_count").isNotNull()
        ),
        "version_positive": F.col("hash_contract_version") > 0,
    }
    raw_checks = {
        "row_number_positive": F.col("source_row_number") > 0,
        "hash_format": F.col("source_row_hash").rlike(HASH_PATTERN),
    }
    rejected_checks = {
        "row_number_positive": F.col("source_row_number") > 0,
        "hash_format": F.col("source_row_hash").isNull() | F.col("source_row_hash").rlike(HASH_PATTERN),
    }
    result_checks = {
        "severity_values": F.col("severity").isin("info", "warning", "error"),
        "status_values": F.col("status").isin("passed", "failed"),
        "affected_nonnegative": F.col("affected_row_count") >= 0,
    }
    snapshot_checks = {
        "hash_format": F.col("schema_hash").rlike(HASH_PATTERN),
        "column_count_positive": F.col("column_count") > 0,
    }
    return (
        _violations(runs, "batch_runs", run_checks)
        .unionByName(_violations(raw, "raw_observations", raw_checks))
        .unionByName(_violations(rejected, "rejected_rows", rejected_checks))
        .unionByName(_violations(results, "rule_results", result_checks))
        .unionByName(_violations(snapshots, "schema_snapshots", snapshot_checks))
    )


def _key_integrity(df: DataFrame, table: str, keys: list[str], runs: DataFrame | None) -> DataFrame:
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    dup = groups.agg(
        count_if(F.col("n") > 1).alias("duplicate_key_groups"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_in_duplicate_groups"),
    )
    if runs is None:
        orphans = df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("orphan_rows"))
    else:
        orphans = df.select("batch_id").join(runs.select("batch_id"), "batch_id", "left_anti").agg(
            F.count(F.lit(1)).alias("orphan_rows")
        )
    # Both sides are single-row global aggregates, joined on a constant key.
    a = dup.withColumn("_k", F.lit(1))
    b = orphans.withColumn("_k", F.lit(1))
    return a.join(b, "_k").select(
        F.lit(table).alias("table_name"), "duplicate_key_groups", "rows_in_duplicate_groups", "orphan_rows"
    )


def key_integrity_audit(runs: DataFrame, raw: DataFrame, rejected: DataFrame, results: DataFrame,
                        snapshots: DataFrame) -> DataFrame:
    """Per table: repeated natural keys and rows whose batch is not in the ledger."""
    return (
        _key_integrity(runs, "batch_runs", ["batch_id"], None)
        .unionByName(_key_integrity(raw, "raw_observations", ["batch_id", "source_row_number"], runs))
        .unionByName(_key_integrity(rejected, "rejected_rows", ["batch_id", "source_row_number"], runs))
        .unionByName(_key_integrity(results, "rule_results", ["batch_id", "rule_code"], runs))
        .unionByName(_key_integrity(snapshots, "schema_snapshots", ["batch_id", "source_schema", "source_table"], runs))
    )
